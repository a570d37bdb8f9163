"""The whole flow from the raw log to the reports, each step from what the one before it stored.

Stored under one root: the checked log and dead letters, the processed tables by event date, the
curated summaries by date, the warehouse's star schema and summaries, and each report's result. A
second run replaces them all.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import curated, dedup, enrich, warehouse
from ..sources import schemas
from . import daily, ingest, lake, reports

#: Partition column of each fact table; dimensions have none.
STAR_PARTITIONS = {"fact_orders": "order_date", "fact_order_items": "order_date", "fact_user_activity": "date_key"}

#: The reports, and which of their columns adds up to revenue.
REVENUE = {"daily_revenue_trend": "gross_revenue", "top_products": "total_revenue", "conversion_funnel": None,
           "revenue_by_device_channel": "revenue", "customer_segments": "segment_revenue", "payment_methods": "gross_revenue",
           "geo_revenue": "revenue", "hourly_traffic": None, "coupon_effectiveness": "total_revenue_after_discount",
           "ab_test_results": None, "revenue_growth": "daily_revenue", "month_over_month": "mtd_revenue",
           "top_customers": "total_spend", "category_share": "category_revenue"}


class StoredTables:
    """The stored tables under a root, as the reports read them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _processed(self, name: str) -> DataFrame:
        """A processed table whose date is that of its folders, so that a report's date bound picks folders."""
        return lake.read_processed(self.spark, self.root, name).withColumn("date", F.make_date("year", "month", "day"))

    @cached_property
    def activity(self) -> DataFrame:
        return self._processed("user_activity")

    @cached_property
    def purchases(self) -> DataFrame:
        return self._processed("purchases")

    @cached_property
    def lines(self) -> DataFrame:
        return self._processed("order_items")

    def star(self, name: str) -> DataFrame:
        return self.spark.read.parquet(lake.path_of(self.root, f"warehouse/star/{name}"))

    def summary(self, name: str) -> DataFrame:
        return daily.curated_tables(self.spark, self.root).read(name)

    def report(self, name: str, as_of=reports.DEFAULT_AS_OF) -> DataFrame:
        """One of the fourteen reports."""
        inputs = {
            "top_products": lambda: [self.lines],
            "conversion_funnel": lambda: [self.activity], "hourly_traffic": lambda: [self.activity],
            "ab_test_results": lambda: [self.activity],
            "revenue_by_device_channel": lambda: [self.purchases, self.activity],
            "customer_segments": lambda: [self.purchases, self.star("dim_user")],
            "revenue_growth": lambda: [self.summary("daily_sales")], "month_over_month": lambda: [self.summary("daily_sales")],
            "top_customers": lambda: [self.star("fact_orders"), self.star("dim_user")],
            "category_share": lambda: [self.summary("category_performance")]}
        function = reports.top_customers_of if name == "top_customers" else getattr(reports, name)
        return function(*inputs.get(name, lambda: [self.purchases])(), as_of)


def store_tables(feed: DataFrame, root: str) -> StoredTables:
    """Ingest a log, curate every day and load the warehouse."""
    spark = feed.sparkSession
    log = ingest.stored_log(feed, root)
    ingest.dead_letters_of(log).write.mode("overwrite").parquet(lake.path_of(root, "dead_letters"))
    lake.write_processed(dedup.mark_first_copy(enrich.enrich_activity(ingest.events_of(log, schemas.TOPIC_ACTIVITY))),
                         dedup.mark_first_copy(enrich.enrich_purchases(ingest.events_of(log, schemas.TOPIC_PURCHASES))),
                         root, mode="overwrite")
    stored = StoredTables(spark, root)
    activity, purchases, lines = (df.where("first_copy") for df in (stored.activity, stored.purchases, stored.lines))
    summaries = daily.curated_tables(spark, root)
    summaries.replace({"daily_sales": curated.daily_sales(purchases), "category_performance": curated.category_performance(lines),
                       "funnel_metrics": curated.funnel_metrics(activity)})
    daily.warehouse_tables(spark, lake.path_of(root, "warehouse")).replace(
        daily.conformed({name: summaries.read(name) for name in ("daily_sales", "category_performance", "funnel_metrics")}))
    star = {"dim_product": warehouse.dim_product(stored.lines), "dim_user": warehouse.dim_user(stored.activity),
            "dim_date": warehouse.dim_date(stored.activity.select("date").unionByName(stored.purchases.select("date"))),
            "fact_orders": warehouse.fact_orders(purchases), "fact_order_items": warehouse.fact_order_items(lines),
            "fact_user_activity": warehouse.fact_user_activity(activity)}
    for name, df in star.items():
        path = lake.path_of(root, f"warehouse/star/{name}")
        if name in STAR_PARTITIONS:
            lake.write_partitioned(df, path, [STAR_PARTITIONS[name]], "overwrite")
        else:
            df.write.mode("overwrite").parquet(path)
    return stored


def feed_to_reports(feed: DataFrame, root: str, as_of=reports.DEFAULT_AS_OF) -> DataFrame:
    """Store all tables from a log, then each report's result; returns the reports' rows and revenue."""
    stored, rows = store_tables(feed, root), []
    for name, amount in REVENUE.items():
        path = lake.path_of(root, f"reports/{name}")
        stored.report(name, as_of).write.mode("overwrite").parquet(path)
        total = F.sum(F.col(amount).cast("decimal(24,6)")).cast("double") if amount else F.lit(None).cast("double")
        rows.append((name, *feed.sparkSession.read.parquet(path).agg(F.count("*"), total).first()))
    return feed.sparkSession.createDataFrame(rows, "report string, rows bigint, revenue double")
