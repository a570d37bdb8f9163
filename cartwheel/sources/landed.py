"""Readers for the landed event tables and the warehouse tables as stored.

Every reader takes an explicit folder; nothing here knows where data lives.
Landed tables are read with their fixed schema, so a mistyped file fails
fast instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from . import schemas

ACTIVITY = "activity_events"
PURCHASES = "purchase_events"
FEED = "event_feed"
DW_PRODUCTS = "dw_products"
DW_DAILY_SALES = "dw_daily_sales"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_activity(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(schemas.ACTIVITY_LANDED).parquet(table_path(root, ACTIVITY))


def read_purchases(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(schemas.PURCHASE_LANDED).parquet(table_path(root, PURCHASES))


def read_feed(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(schemas.FEED).parquet(table_path(root, FEED))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def spread(df: DataFrame) -> DataFrame:
    """Give a CPU-heavy stage (JSON parsing) at least one partition per core.

    Large inputs already arrive in more splits than there are cores and pass
    through untouched; a small log stored in a single file would otherwise be
    parsed by a single task.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (Spark Connect) keep their splits
        return df
    return df.repartition(cores) if splits < cores else df
