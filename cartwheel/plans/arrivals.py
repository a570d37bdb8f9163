"""Daily summaries that follow the log: each day's arrivals rebuild the event dates they touch.

Events arrive late, some by days, and some arrive again. The first arrival of every event is kept by
arrival day. That is at once the index that tells a copy from a new event, and the place from which a
touched date is rebuilt.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import eventtime
from ..operators import curated, dedup, enrich
from ..sources import schemas
from . import daily, ingest, lake
from .daytables import DayTables

TOPICS = {"activity": schemas.TOPIC_ACTIVITY, "purchases": schemas.TOPIC_PURCHASES}
FIRST = ("broker_ts", *dedup.POSITION)


def valid_arrivals(log: DataFrame, topic: str) -> DataFrame:
    """Valid events of a checked log that have an event time, with the UTC date of their arrival."""
    events = ingest.events_of(log, topic, "broker_ts")
    return events.where(eventtime.event_time(F.col("timestamp")).isNotNull()).withColumn("arrival_date", F.to_date("broker_ts"))


class ArrivingSummaries:
    """Curated summaries of a lake, kept current arrival day by arrival day."""

    def __init__(self, spark: SparkSession, lake_root: str):
        self.spark = spark
        self.events = DayTables(spark, lake.path_of(lake_root, "first_arrivals"), "arrival_date")
        self.curated = daily.curated_tables(spark, lake_root)
        #: Events of each event date that each arrival day added: {arrival day: {date: (activity, purchases)}}.
        self.added: dict[dt.date, dict[dt.date, tuple[int, int]]] = {}
        if self.events.current()[0]:
            self.added = {day: {} for day in self.events.days("taken")}
            self._note(self._counts())

    def _counts(self, days: list[dt.date] | None = None) -> DataFrame:
        keys = ["arrival_date", "date"]
        activity, purchases = (self.events.read(name, days).select(*keys, F.lit(name).alias("topic")) for name in TOPICS)
        return activity.unionByName(purchases).groupBy(*keys).agg(
            *[F.count_if(F.col("topic") == name).alias(name) for name in TOPICS])

    def _note(self, counts: DataFrame) -> None:
        for row in counts.collect():  # a row for each arrival day and event date
            self.added.setdefault(row.arrival_date, {})[row.date] = (row.activity, row.purchases)

    def take(self, arrived: dict[str, DataFrame], day: dt.date, copies: bool = True) -> str | None:
        """Take the arrivals of one day: keep first arrivals, and rebuild the dates they touch.

        ``arrived`` has the ``valid_arrivals`` of each topic. Days are taken in order; taking one
        again changes nothing. Without ``copies``, ``arrived`` has first arrivals alone, and none is looked up
        among those of earlier days. Returns the id of the load that rebuilt the summaries, None if copies
        alone arrived.
        """
        if day not in self.added and any(other > day for other in self.added):
            raise ValueError(f"arrivals of {day} can't be taken after those of later days")
        new = {}
        for name, events in arrived.items():
            first = events.where(F.col("arrival_date") == F.lit(day))
            if copies:
                first = dedup.first_copy(first, order=FIRST)
            if copies and self.added and min(self.added) < day:
                known = self.events.read(name).where(F.col("arrival_date") < F.lit(day)).select("event_id")
                first = first.join(known, "event_id", "left_anti")
            rows = enrich.enrich_activity(first) if name == "activity" else enrich.enrich_purchases(first)
            new[name] = rows.withColumn("arrival_date", F.lit(day))
        new["taken"] = self.spark.range(1).select(F.lit(day).alias("arrival_date"), F.current_timestamp().alias("taken_at"))
        self.events.replace(new, [day])
        self.added[day] = {}
        self._note(self._counts([day]))
        dates = sorted(self.added[day])
        return self.rebuild(dates) if dates else None

    def rebuild(self, dates: list[dt.date]) -> str:
        """Build the summaries of some event dates anew, from the arrival days that have events of them."""
        days = [day for day, added in self.added.items() if not added.keys().isdisjoint(dates)]
        activity, purchases = (self.events.read(name, days).where(F.col("date").isin(dates))
                               for name in TOPICS)
        return self.curated.replace({
            "daily_sales": curated.daily_sales(purchases),
            "category_performance": curated.category_performance(enrich.explode_lines(purchases)),
            "funnel_metrics": curated.funnel_metrics(activity)}, dates)


def refresh(spark: SparkSession, log: DataFrame, lake_root: str) -> DataFrame:
    """Take a checked log into the summaries of a lake, one arrival day after the other.

    Returns, for each arrival day and event date touched, the events added, and the date's orders and
    revenue as they stood after that day.
    """
    staged, summaries, rows = DayTables(spark, lake.path_of(lake_root, "arrivals"), "arrival_date"), ArrivingSummaries(spark, lake_root), []
    arrived, copies = {name: valid_arrivals(log, topic) for name, topic in TOPICS.items()}, bool(summaries.added)
    days = reduce(DataFrame.union, [events.select("arrival_date") for events in arrived.values()]).distinct().collect()
    if not copies:  # a lake without arrivals: copies are found once in the whole log, not day by day
        arrived = {name: dedup.first_copy(events, order=FIRST) for name, events in arrived.items()}
    staged.replace(arrived)
    for day in sorted(row.arrival_date for row in days if row.arrival_date is not None):
        load = summaries.take({name: staged.read(name, [day]) for name in TOPICS}, day, copies)
        rows += [(day, date, load, *counts) for date, counts in summaries.added[day].items()]
    touched = spark.createDataFrame(rows, "arrival_date date, date date, load string, new_activity bigint, new_purchases bigint")
    if not rows:
        return touched.selectExpr("arrival_date", "date", "new_activity", "new_purchases", "0L AS orders", "CAST(NULL AS double) AS gross_revenue")
    sales = summaries.curated.history("daily_sales").groupBy("load", "date").agg(
        F.sum("orders").alias("orders"), F.sum(F.col("gross_revenue").cast("decimal(24,6)")).cast("double").alias("gross_revenue"))
    return touched.join(sales, ["load", "date"], "left").select(
        "arrival_date", "date", "new_activity", "new_purchases", F.coalesce("orders", F.lit(0)).alias("orders"), "gross_revenue")
