"""The daily curation job and the warehouse loads.

``run_daily`` handles one processing date: it reads only that day's
partitions of the processed lake, profiles and deduplicates the day, builds
the three curated summaries, replaces that day in the curated lake and in the
warehouse, each as one change of all three tables, and returns the day's
quality profile. Running it twice for a day leaves the same stored state as
running it once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ..operators import curated, dedup, warehouse
from . import lake
from .daytables import DayTables

_CONFORM = {"daily_sales": warehouse.conform_daily_sales,
            "category_performance": warehouse.conform_category_performance,
            "funnel_metrics": warehouse.conform_funnel_metrics}

_DAY = list(lake.PROCESSED_PARTITIONS)


def curated_tables(spark: SparkSession, lake_root: str) -> DayTables:
    """The curated summaries of a lake."""
    return DayTables(spark, lake.path_of(lake_root, lake.CURATED))


def warehouse_tables(spark: SparkSession, warehouse_root: str) -> DayTables:
    """The warehouse's daily summaries."""
    return DayTables(spark, lake.path_of(warehouse_root, "summaries"))


def conformed(summaries: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The curated summaries with the warehouse's types."""
    return {name: _CONFORM[name](df) for name, df in summaries.items()}


def _profile(df: DataFrame, table: str, ids: list[str]) -> DataFrame:
    """total_rows, null_ids and duplicates per lake day (rows with a NULL id share one id)."""
    agg = df.groupBy(*_DAY).agg(F.count(F.lit(1)).alias("total_rows"),
                                F.count_if(F.col("event_id").isNull()).alias("null_ids"),
                                F.count_distinct(*[F.col(c) for c in ids]).alias("_ids"))
    return agg.select(*_DAY, F.lit(table).alias("table_name"),
                      F.make_date(*_DAY).alias("date"), "total_rows", "null_ids",
                      (F.col("total_rows") - F.col("_ids")
                       - F.when(F.col("null_ids") > 0, 1).otherwise(0)).alias("duplicates"))


class DailyJob:
    """The daily curation job over one lake.

    Plans are built once over the whole processed tables, keyed by the lake's
    year/month/day partition columns; a run for date D filters on those
    columns, which Catalyst pushes through the aggregates into the scan, so
    each run reads only D's partitions and the table listing is done once.
    """

    def __init__(self, spark: SparkSession, lake_root: str, warehouse_root: str | None = None,
                 log=print):
        self.spark, self.lake_root, self.warehouse_root, self.log = spark, lake_root, warehouse_root, log
        activity, purchases, lines = (lake.read_processed(spark, lake_root, n)
                                      for n in ("user_activity", "purchases", "order_items"))
        self.profile = (_profile(activity, "activity", ["event_id"])
                        .unionByName(_profile(purchases, "purchases", ["event_id"]))
                        .unionByName(_profile(lines, "order_items", ["event_id", "line_no"])))
        # Where the lake marks the first copy among all days, the summaries equal those of the whole
        # tables; where it doesn't, copies are found within the day.
        activity, purchases, lines = (df.where(F.coalesce("first_copy", F.lit(True)))
                                      for df in (activity, purchases, lines))
        line_key = lines.where(F.col("event_id").isNotNull()).withColumn(
            "_line_key", F.struct("event_id", "line_no"))
        first_lines = dedup.first_copy(line_key, key="_line_key", within=_DAY).drop("_line_key")
        self.summaries = {
            "daily_sales": curated.daily_sales(dedup.first_copy(purchases, within=_DAY), _DAY),
            "category_performance": curated.category_performance(first_lines, _DAY),
            "funnel_metrics": curated.funnel_metrics(dedup.first_copy(activity, within=_DAY), _DAY)}

    def run(self, day) -> DataFrame:
        """Curate one processing date and replace it in the curated lake and the warehouse."""
        day = dt.date.fromisoformat(str(day))
        pick = lake.day_filter(day)
        profile = self.profile.where(pick).drop(*_DAY)
        found = {r.table_name: r for r in profile.collect()}  # at most three rows: the job's data-quality log
        rows = [found.get(name) or Row(table_name=name, date=day, total_rows=0, null_ids=0, duplicates=0)
                for name in ("activity", "purchases", "order_items")]
        for row in rows:
            self.log(f"quality {row.table_name} {day}: rows={row.total_rows} "
                     f"null_ids={row.null_ids} duplicates={row.duplicates}")
        stored = curated_tables(self.spark, self.lake_root)
        stored.replace({name: df.where(pick).drop(*_DAY) for name, df in self.summaries.items()}, [day])
        if self.warehouse_root:
            fresh = {name: stored.read(name).where(F.col("date") == F.lit(day)) for name in self.summaries}
            warehouse_tables(self.spark, self.warehouse_root).replace(conformed(fresh), [day])
        return self.spark.createDataFrame(rows, profile.schema)


def run_daily(spark: SparkSession, lake_root: str, day, warehouse_root: str | None = None,
              log=print) -> DataFrame:
    """Curate one processing date; returns the day's quality profile."""
    return DailyJob(spark, lake_root, warehouse_root, log).run(day)


def backfill(spark: SparkSession, lake_root: str, start, end, warehouse_root: str | None = None,
             log=print) -> None:
    """Run the daily job for every date from ``start`` to ``end`` in date order."""
    job = DailyJob(spark, lake_root, warehouse_root, log)
    day, last = dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(end))
    while day <= last:
        job.run(day)
        day += dt.timedelta(days=1)
