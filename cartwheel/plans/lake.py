"""The layered Parquet lake: raw, processed and curated folders.

Layout under a lake root::

    raw/user_activity   raw/purchases          by year/month/day/hour of event time
    processed/user_activity  processed/purchases   by year/month/day
    processed/order_items                      by year/month/day/category
    curated                                    three daily summaries by date (see ``daytables``)
    dead_letters                               rejected log records
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import eventtime
from ..operators import enrich
from ..sources import schemas
from .streamtable import StreamTable
from .versions import write_partitioned

RAW_PARTITIONS = ("year", "month", "day", "hour")
PROCESSED_PARTITIONS = ("year", "month", "day")
ITEMS_PARTITIONS = ("year", "month", "day", "category")

RAW = {schemas.TOPIC_ACTIVITY: "raw/user_activity", schemas.TOPIC_PURCHASES: "raw/purchases"}
PROCESSED = {"user_activity": "processed/user_activity", "purchases": "processed/purchases",
             "order_items": "processed/order_items"}
CURATED = "curated"


def path_of(root: str, rel: str) -> str:
    return f"{root.rstrip('/')}/{rel}"


def with_raw_partitions(events: DataFrame) -> DataFrame:
    """Wire fields plus the UTC year/month/day/hour of event time (NULL when unparsable)."""
    ts = eventtime.event_time(F.col("timestamp"))
    return events.select("*", F.year(ts).alias("year"), F.month(ts).alias("month"),
                         F.dayofmonth(ts).alias("day"), F.hour(ts).alias("hour"))


def order_items_table(enriched_purchases: DataFrame) -> DataFrame:
    """Processed order_items rows: every order column plus the line, with date parts."""
    return enrich.explode_lines(enriched_purchases)


_PROCESSED_PARTITIONS = {"user_activity": PROCESSED_PARTITIONS, "purchases": PROCESSED_PARTITIONS,
                         "order_items": ITEMS_PARTITIONS}


def store_processed(df: DataFrame, root: str, name: str, mode: str = "append") -> DataFrame:
    """Write rows to a processed table and read that table back, with the columns of ``df`` in their order.

    An empty category reads back as NULL: folder names can't tell them apart.
    """
    path, parts = path_of(root, PROCESSED[name]), _PROCESSED_PARTITIONS[name]
    write_partitioned(df, path, parts, mode)
    schema = df.select(*[c for c in df.columns if c not in parts], *parts).schema
    return read_partitioned(df.sparkSession, path, schema).select(*df.columns)


def write_processed(activity: DataFrame, purchases: DataFrame, root: str,
                    mode: str = "append") -> dict[str, str]:
    """Write enriched activity, purchases and their order lines; returns the folders."""
    tables = {"user_activity": activity, "purchases": purchases, "order_items": order_items_table(purchases)}
    for name, df in tables.items():
        store_processed(df, root, name, mode)
    return {name: path_of(root, rel) for name, rel in PROCESSED.items()}


def read_partitioned(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a partitioned folder; with ``schema`` partition values keep their declared types."""
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


_SCHEMAS: dict = {}


def processed_schema(spark: SparkSession, name: str):
    """Schema of a processed table, partition columns last, as it is read back."""
    if name not in _SCHEMAS:
        _SCHEMAS[name] = _derive_schema(spark, name)
    return _SCHEMAS[name]


def _derive_schema(spark: SparkSession, name: str):
    empty_a = spark.createDataFrame([], schemas.ACTIVITY_LANDED)
    empty_p = spark.createDataFrame([], schemas.PURCHASE_LANDED)
    if name == "user_activity":
        df, parts = enrich.enrich_activity(empty_a), PROCESSED_PARTITIONS
    elif name == "purchases":
        df, parts = enrich.enrich_purchases(empty_p), PROCESSED_PARTITIONS
    else:
        df, parts = order_items_table(enrich.enrich_purchases(empty_p)), ITEMS_PARTITIONS
    # Absent, and so NULL, in tables that a stream wrote: it doesn't know the copies still to come.
    df = df.withColumn("first_copy", F.lit(None).cast("boolean"))
    return df.select(*[c for c in df.columns if c not in parts], *parts).schema


def read_processed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A processed table, written in batch or by a stream."""
    if exists(spark, path_of(root, f"{PROCESSED[name]}/_versions")):
        return stream_table(spark, root, name).read(processed_schema(spark, name))
    return read_partitioned(spark, path_of(root, PROCESSED[name]), processed_schema(spark, name))


def stream_table(spark: SparkSession, root: str, name: str) -> StreamTable:
    """A processed table that a stream writes."""
    return StreamTable(spark, path_of(root, PROCESSED[name]), _PROCESSED_PARTITIONS[name])


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def day_filter(day) -> "F.Column":
    """Predicate on the year/month/day partition columns selecting one day."""
    d = dt.date.fromisoformat(str(day))
    return (F.col("year") == d.year) & (F.col("month") == d.month) & (F.col("day") == d.day)


def partition_counts(spark: SparkSession, path: str, name_col: str, name: str,
                     partition_by) -> DataFrame:
    """Rows stored per partition of a folder, read back from storage."""
    return (read_partitioned(spark, path).groupBy(*partition_by).count()
            .select(F.lit(name).alias(name_col), *partition_by, F.col("count").alias("rows")))
