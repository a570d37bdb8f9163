"""Deduplication of re-sent and re-landed events.

The survivor of each ``event_id`` is the copy at the smallest log position
(``kafka_partition``, then ``kafka_offset``). It is a ranking window filtered
to the first row: Spark turns that into a group limit applied on both sides
of the shuffle (map-side, each task forwards at most one copy per id), and
unlike an aggregate over a struct of every column it lets Catalyst prune the
columns the caller never reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

POSITION = ("kafka_partition", "kafka_offset")


def first_copy(df: DataFrame, key: str = "event_id", order=POSITION, within=()) -> DataFrame:
    """One row per non-NULL ``key``: the copy with the smallest ``order`` tuple.

    ``within`` adds partitioning columns that every copy shares (such as the
    partition columns of the event's day); filters on them then reach the scan.
    """
    rank = F.row_number().over(Window.partitionBy(*within, key).orderBy(*order))
    return (df.where(F.col(key).isNotNull())
            .withColumn("_copy", rank).where(F.col("_copy") == 1).drop("_copy"))


def mark_first_copy(df: DataFrame) -> DataFrame:
    """Add ``first_copy``: whether the row is the one that ``first_copy()`` keeps.

    Stored with the rows, it lets a job that reads one day know about copies on other days.
    """
    known = F.col("event_id").isNotNull()
    # Rows without an id are apart from each other, so that they don't meet in one task.
    apart = F.when(~known, F.struct(*POSITION))
    rank = F.row_number().over(Window.partitionBy("event_id", apart).orderBy(*POSITION))
    return df.withColumn("first_copy", known & (rank == 1))


def dedup_summary(activity: DataFrame, purchases: DataFrame) -> DataFrame:
    """Survivors of both landed tables, tagged with their source."""
    cols = ["event_id", "event_type", "user_id", "timestamp", "kafka_partition", "kafka_offset"]
    a = first_copy(activity.select(*cols)).select(F.lit("activity").alias("source"), *cols)
    p = first_copy(purchases.select(*cols)).select(F.lit("purchase").alias("source"), *cols)
    return a.unionByName(p)
