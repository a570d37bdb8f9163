"""Encode landed events as log records: JSON value, user id key, one topic per event type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources import schemas


def encode(events: DataFrame, topic: str) -> DataFrame:
    """Records ``(topic, key, value)`` for rows with an event_id.

    ``value`` holds exactly the wire fields, NULLs written as ``null``.
    """
    fields = schemas.ACTIVITY_FIELDS if topic == schemas.TOPIC_ACTIVITY else schemas.PURCHASE_FIELDS
    body = F.to_json(F.struct(*[F.col(n) for n, _ in fields]), {"ignoreNullFields": "false"})
    return (events.where(F.col("event_id").isNotNull())
            .select(F.lit(topic).alias("topic"),
                    F.encode(F.col("user_id"), "UTF-8").alias("key"),
                    F.encode(body, "UTF-8").alias("value")))


def publish_records(activity: DataFrame, purchases: DataFrame) -> DataFrame:
    return encode(activity, schemas.TOPIC_ACTIVITY).unionByName(
        encode(purchases, schemas.TOPIC_PURCHASES))


def write_log(records: DataFrame, folder: str) -> None:
    """File log sink for the records of both topics, each in its folder (the Kafka sink takes the same columns).

    Each topic has its own write: partitioning by topic would sort all records of a task, whole values included.
    """
    for topic in (schemas.TOPIC_ACTIVITY, schemas.TOPIC_PURCHASES):
        records.where(F.col("topic") == topic).drop("topic").write.mode("append").parquet(f"{folder}/topic={topic}")


def write_kafka(records: DataFrame, bootstrap_servers: str) -> None:
    """Send records to the broker; the ``topic`` column routes each one."""
    (records.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save())
