"""Settings of the streaming ingest job."""

from __future__ import annotations

from cartwheel.streaming.ingest_job import IngestJob


def test_window_state_has_its_own_number_of_partitions(spark, scratch):
    """Shuffles of the session may have many partitions; state writes files for each in every micro-batch."""
    spark.range(20).selectExpr("timestamp_seconds(id) AS event_ts").write.parquet(f"{scratch}/in")
    source = spark.readStream.schema("event_ts timestamp").parquet(f"{scratch}/in").withWatermark("event_ts", "1 second")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    try:
        for given, expected in ((None, spark.sparkContext.defaultParallelism), (3, 3)):
            job = IngestJob(spark, source, f"{scratch}/out-{given}", f"{scratch}/ckpt-{given}", available_now=True, state_partitions=given)
            job._start_windows("sales_windows", source.groupBy("event_ts").count())
            job.drain()
            used = [op.numShufflePartitions for p in job.queries["sales_windows"].recentProgress for op in p.stateOperators]
            assert used and set(used) == {expected}
            assert spark.conf.get("spark.sql.shuffle.partitions") == "23"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
