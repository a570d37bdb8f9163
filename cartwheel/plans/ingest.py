"""Batch ingest of the raw event log: validate, decode, land and route rejects.

Parsing and checking JSON is the expensive step. It is done once for each record: the *checked log*
holds every record's decoded event, or its text and what is wrong with it. The raw tables, the
processed tables, the dead letters and the ingest counts all read from there, in a batch over a whole
log (backfills, replays, audits) as in the streaming job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import enrich, validate
from ..sources import schemas
from . import lake

SINKS = ("raw_activity", "user_activity", "raw_purchases", "purchases", "order_items",
         "dead_letters")


def validated(feed: DataFrame) -> DataFrame:
    """Parsed records with their error codes (``value_text``, ``doc``, ``errors``, ``is_valid``)."""
    return validate.with_errors(validate.parse(feed))


def valid_events(checked: DataFrame, topic: str) -> DataFrame:
    """Decoded wire fields plus log position of the valid records of one topic."""
    return validate.decode(checked.where(F.col("is_valid")), topic).drop(
        "errors", "is_valid", "broker_ts")


_EVENT = {schemas.TOPIC_ACTIVITY: ("activity", schemas.ACTIVITY_FIELDS), schemas.TOPIC_PURCHASES: ("purchase", schemas.PURCHASE_FIELDS)}
CHECKED_LOG = T.StructType([
    *schemas.FEED.fields[:3], schemas.FEED["broker_ts"], T.StructField("activity", schemas.ACTIVITY),
    T.StructField("purchase", schemas.PURCHASE), T.StructField("original_event", T.StringType()), T.StructField("error", T.StringType())])


def checked_log(feed: DataFrame) -> DataFrame:
    """One row for each record: its position, and its event if it is valid, else its text and error codes."""
    valid = F.col("is_valid")
    events = [F.coalesce(validate.PLAIN[topic], F.when(valid & (F.col("topic") == topic),
                                                       F.struct(*validate.decode_fields("doc", fields)))).alias(name)
              for topic, (name, fields) in _EVENT.items()]
    return validated(feed).select("topic", "kafka_partition", "kafka_offset", "broker_ts", *events,
                                  F.when(~valid, F.col("value_text")).alias("original_event"),
                                  F.when(~valid, F.array_join("errors", "; ")).alias("error"))


def stored_log(feed: DataFrame, root: str) -> DataFrame:
    """Check a log once, and read it from where it is stored."""
    path = lake.path_of(root, "checked_log")
    checked_log(feed).write.mode("overwrite").parquet(path)
    return feed.sparkSession.read.schema(CHECKED_LOG).parquet(path)


def events_of(log: DataFrame, topic: str, *more: str) -> DataFrame:
    """Valid events of one topic in a checked log, with their log position."""
    name = _EVENT[topic][0]
    return log.where(F.col(name).isNotNull()).select(f"{name}.*", "kafka_partition", "kafka_offset", *more)


def decoded_of(log: DataFrame, topic: str) -> DataFrame:
    """Every record of one topic in a checked log, with ``broker_ts`` and ``is_valid``; only rejects are parsed again."""
    rejects = log.where(F.col("error").isNotNull() & (F.col("topic") == topic)).select(
        "topic", "kafka_partition", "kafka_offset", "broker_ts", F.col("original_event").alias("value"))
    return (events_of(log, topic, "broker_ts").withColumn("is_valid", F.lit(True))
            .unionByName(validate.decode(validate.parse(rejects), topic).withColumn("is_valid", F.lit(False))))


def dead_letters_of(log: DataFrame) -> DataFrame:
    """Invalid records of a checked log, stamped when written."""
    return log.where("error IS NOT NULL").select("topic", "kafka_partition", "kafka_offset", "original_event", "error",
                                                 F.current_timestamp().alias("dlq_timestamp"))


def counts_of(log: DataFrame) -> DataFrame:
    """Valid activity, valid purchases and invalid records of a checked log; total leaves errors out."""
    counts = log.agg(*[F.count_if(F.col("error").isNull() & (F.col("topic") == topic)).alias(name)
                       for topic, name in ((schemas.TOPIC_ACTIVITY, "activity"), (schemas.TOPIC_PURCHASES, "purchases"))],
                     F.count_if(F.col("error").isNotNull()).alias("errors"))
    return counts.withColumn("total", F.col("activity") + F.col("purchases"))


def _land(log: DataFrame, root: str) -> dict[str, str]:
    out = {}
    for topic, rel in lake.RAW.items():
        out[topic] = lake.path_of(root, rel)
        lake.write_partitioned(lake.with_raw_partitions(events_of(log, topic)), out[topic], lake.RAW_PARTITIONS)
    out["dead_letters"] = lake.path_of(root, "dead_letters")
    dead_letters_of(log).write.mode("append").parquet(out["dead_letters"])
    return out


def land_raw(feed: DataFrame, root: str) -> dict[str, str]:
    """Write valid records, still nested, to the hour-partitioned raw tables;
    rejects go to the dead-letter folder. Returns the folders written."""
    return _land(stored_log(feed, root), root)


def raw_partition_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Rows per written raw partition, read back from storage."""
    frames = [lake.partition_counts(spark, paths[t], "topic", t, lake.RAW_PARTITIONS)
              for t in (schemas.TOPIC_ACTIVITY, schemas.TOPIC_PURCHASES)]
    return frames[0].unionByName(frames[1])


def replay(feed: DataFrame, root: str) -> dict[str, str]:
    """Whole-log batch replay into fresh folders: raw, processed, order lines, dead letters."""
    log = stored_log(feed, root)
    paths = _land(log, root)
    return {"raw_activity": paths[schemas.TOPIC_ACTIVITY], "raw_purchases": paths[schemas.TOPIC_PURCHASES],
            "dead_letters": paths["dead_letters"],
            **lake.write_processed(enrich.enrich_activity(events_of(log, schemas.TOPIC_ACTIVITY)),
                                   enrich.enrich_purchases(events_of(log, schemas.TOPIC_PURCHASES)), root)}


def sink_counts(spark: SparkSession, sinks: dict[str, DataFrame]) -> DataFrame:
    """One row per row-level sink with the rows it holds."""
    return spark.createDataFrame([(name, sinks[name].count()) for name in SINKS], "sink string, rows bigint")
