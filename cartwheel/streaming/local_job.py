"""Local streaming variant: earliest offsets, no validation beyond an event_id.

Records are decoded by topic and kept when they carry an ``event_id``
(``validate.drop_malformed``'s rule); the processed tables are written with
checkpoints, and one more query prints a short untruncated preview of each
micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import enrich, validate
from ..plans import lake
from ..sources import schemas

TRIGGER = "10 seconds"
PREVIEW_ROWS = 5


def kept_events(source: DataFrame, topic: str) -> DataFrame:
    """Decoded events of ``topic`` that carry an event_id."""
    decoded = validate.decode(validate.parse(source), topic)
    return decoded.where(F.col("event_id").isNotNull()).drop("broker_ts")


def print_preview(batch: DataFrame, number: int) -> None:
    """Print the first rows of a micro-batch; only these reach the driver, however large the batch is."""
    print(f"Batch: {number}")
    batch.show(PREVIEW_ROWS, truncate=False)


def start_local_job(spark: SparkSession, source: DataFrame, out_root: str, checkpoint_root: str,
                    trigger: str = TRIGGER, preview: bool = True) -> dict[str, StreamingQuery]:
    out_root, checkpoint_root = out_root.rstrip("/"), checkpoint_root.rstrip("/")
    activity = enrich.enrich_activity(kept_events(source, schemas.TOPIC_ACTIVITY))
    purchases = enrich.enrich_purchases(kept_events(source, schemas.TOPIC_PURCHASES))
    sinks = {"user_activity": (activity, lake.PROCESSED_PARTITIONS),
             "purchases": (purchases, lake.PROCESSED_PARTITIONS),
             "order_items": (lake.order_items_table(purchases), lake.ITEMS_PARTITIONS)}
    queries = {}
    for name, (df, parts) in sinks.items():
        queries[name] = (df.writeStream.format("parquet").outputMode("append")
                         .option("path", f"{out_root}/{lake.PROCESSED[name]}")
                         .option("checkpointLocation", f"{checkpoint_root}/local_{name}")
                         .partitionBy(*parts).trigger(processingTime=trigger).start())
    if preview:
        queries["preview"] = (activity.writeStream.foreachBatch(print_preview)
                              .option("checkpointLocation", f"{checkpoint_root}/local_preview")
                              .trigger(processingTime=trigger).start())
    return queries


def drain(queries: dict[str, StreamingQuery]) -> None:
    for q in queries.values():
        q.processAllAvailable()


def stop(queries: dict[str, StreamingQuery]) -> None:
    for q in queries.values():
        if q.isActive:
            q.stop()
