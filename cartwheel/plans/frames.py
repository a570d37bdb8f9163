"""Standard derived frames over one folder of landed tables.

``Landed(spark, root)`` hands out the enriched, deduplicated and curated
frames every report and job starts from. Frames are lazy; nothing is read
until an action runs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import curated, dedup, enrich
from ..session import use_utc
from ..sources import landed


class Landed:
    """Derived frames over the landed tables in ``root``.

    ``bound`` is a condition on the landed rows that a report's dates imply; its row groups alone are read.
    """

    def __init__(self, spark: SparkSession, root: str, bound: Column | None = None):
        use_utc(spark)
        self.spark, self.root = spark, root
        self.bound = F.lit(True) if bound is None else bound

    # raw wire tables
    @cached_property
    def activity_raw(self) -> DataFrame:
        return landed.read_activity(self.spark, self.root).where(self.bound)

    @cached_property
    def purchases_raw(self) -> DataFrame:
        return landed.read_purchases(self.spark, self.root).where(self.bound)

    @cached_property
    def feed(self) -> DataFrame:
        return landed.spread(landed.read_feed(self.spark, self.root))

    # every row, repeats kept (the reports' input)
    @cached_property
    def activity(self) -> DataFrame:
        return enrich.enrich_activity(self.activity_raw)

    @cached_property
    def purchases(self) -> DataFrame:
        return enrich.enrich_purchases(self.purchases_raw)

    @cached_property
    def lines(self) -> DataFrame:
        return enrich.order_items(self.purchases)

    @cached_property
    def lines_full(self) -> DataFrame:
        """Order lines carrying every order column (for the dimension and facts)."""
        return enrich.explode_lines(self.purchases)

    # one copy per event_id (the curated and warehouse input)
    @cached_property
    def activity_dedup(self) -> DataFrame:
        return enrich.enrich_activity(dedup.first_copy(self.activity_raw))

    @cached_property
    def purchases_dedup(self) -> DataFrame:
        return enrich.enrich_purchases(dedup.first_copy(self.purchases_raw))

    @cached_property
    def lines_dedup(self) -> DataFrame:
        return enrich.explode_lines(self.purchases_dedup)

    @cached_property
    def event_dates(self) -> DataFrame:
        """The dates of all events, repeats and NULL included."""
        return self.activity.select("date").unionByName(self.purchases.select("date"))

    # curated summaries
    @cached_property
    def daily_sales(self) -> DataFrame:
        return curated.daily_sales(self.purchases_dedup)

    @cached_property
    def category_performance(self) -> DataFrame:
        return curated.category_performance(self.lines_dedup)

    @cached_property
    def funnel_metrics(self) -> DataFrame:
        return curated.funnel_metrics(self.activity_dedup)

    @property
    def summaries(self) -> dict[str, DataFrame]:
        return {"daily_sales": self.daily_sales, "category_performance": self.category_performance,
                "funnel_metrics": self.funnel_metrics}


def dedup_order_lines(purchases_raw: DataFrame) -> DataFrame:
    """One row per (event_id, line position) from the first copy of each purchase."""
    first = dedup.first_copy(purchases_raw.select("event_id", "order_id", "items",
                                                  "kafka_partition", "kafka_offset"))
    lines = enrich.explode_lines(first, ["event_id", "order_id"])
    return lines.select("event_id", "line_no", "order_id", "product_id", "quantity",
                        "unit_price", "discount_pct", "item_revenue")
