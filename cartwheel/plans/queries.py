"""Ready-to-run queries over a folder of landed tables.

Every function takes ``(spark, root)`` - the session and the folder holding
``activity_events``, ``purchase_events``, ``event_feed``, ``dw_products`` and
``dw_daily_sales`` - and returns a DataFrame. They are the entry points of the
command line (``python -m cartwheel``) and of the test suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import eventtime, money
from ..operators import dedup, enrich, gaps, quality, validate, warehouse, windows
from ..session import scratch_path
from ..sources import landed, schemas
from . import arrivals, audience, catalog, daily, flow, ingest, journeys, lake, publish, reconcile, reports
from .frames import Landed, dedup_order_lines

AS_OF = reports.DEFAULT_AS_OF


# --- processed tables -------------------------------------------------------

def enrich_activity(spark: SparkSession, root: str) -> DataFrame:
    return lake.store_processed(Landed(spark, root).activity, scratch_path(spark, "lake"), "user_activity")


def enrich_purchases(spark: SparkSession, root: str) -> DataFrame:
    return lake.store_processed(Landed(spark, root).purchases, scratch_path(spark, "lake"), "purchases")


def order_items(spark: SparkSession, root: str) -> DataFrame:
    stored = lake.store_processed(Landed(spark, root).lines_full, scratch_path(spark, "lake"), "order_items")
    return stored.select(*enrich.ORDER_LINE_ORDER_COLUMNS, *enrich.LINE_COLUMNS)


# --- quality and dedup ------------------------------------------------------

def quality_profile(spark: SparkSession, root: str) -> DataFrame:
    t = Landed(spark, root)
    return quality.quality_profile(t.activity_raw, t.purchases_raw)


def dedup_events(spark: SparkSession, root: str) -> DataFrame:
    t = Landed(spark, root)
    return dedup.dedup_summary(t.activity_raw, t.purchases_raw)


def dedup_order_items(spark: SparkSession, root: str) -> DataFrame:
    return dedup_order_lines(Landed(spark, root).purchases_raw)


# --- curated summaries ------------------------------------------------------

def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    return Landed(spark, root).daily_sales


def category_performance(spark: SparkSession, root: str) -> DataFrame:
    return Landed(spark, root).category_performance


def funnel_metrics(spark: SparkSession, root: str) -> DataFrame:
    return Landed(spark, root).funnel_metrics


# --- windows ----------------------------------------------------------------

def sales_windows(spark: SparkSession, root: str) -> DataFrame:
    return windows.sales_windows(Landed(spark, root).purchases)


def funnel_windows(spark: SparkSession, root: str) -> DataFrame:
    return windows.funnel_windows(Landed(spark, root).activity)


def approx_sales_windows(spark: SparkSession, root: str) -> DataFrame:
    return windows.approx_sales_windows(Landed(spark, root).purchases)


def approx_funnel_windows(spark: SparkSession, root: str) -> DataFrame:
    return windows.approx_funnel_windows(Landed(spark, root).activity)


def approx_daily_uniques(spark: SparkSession, root: str) -> DataFrame:
    t = Landed(spark, root)
    return windows.approx_daily_uniques(t.activity, t.purchases)


# --- reports ----------------------------------------------------------------

def _recent(spark: SparkSession, root: str, as_of, days: int) -> Landed:
    return Landed(spark, root, eventtime.text_between(as_of, days))


def _of_month(spark: SparkSession, root: str, as_of) -> Landed:
    return Landed(spark, root, eventtime.text_between(as_of))


def daily_revenue_trend(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return reports.daily_revenue_trend(_recent(spark, root, as_of, 30).purchases, as_of)


def top_products(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return reports.top_products(_of_month(spark, root, as_of).lines, as_of)


def conversion_funnel(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return reports.conversion_funnel(_recent(spark, root, as_of, 7).activity, as_of)


def revenue_by_device_channel(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    orders = _recent(spark, root, as_of, 14).purchases
    return reports.revenue_by_device_channel(orders, Landed(spark, root).activity, as_of)


def customer_segments(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    orders = _recent(spark, root, as_of, 30).purchases
    return reports.customer_segments(orders, warehouse.dim_user(Landed(spark, root).activity), as_of)


def payment_methods(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return reports.payment_methods(_recent(spark, root, as_of, 7).purchases, as_of)


def geo_revenue(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return reports.geo_revenue(_of_month(spark, root, as_of).purchases, as_of)


def hourly_traffic(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return reports.hourly_traffic(_recent(spark, root, as_of, 2).activity, as_of)


def coupon_effectiveness(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return reports.coupon_effectiveness(_recent(spark, root, as_of, 30).purchases, as_of)


def ab_test_results(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return reports.ab_test_results(_recent(spark, root, as_of, 14).activity, as_of)


def revenue_growth(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return reports.revenue_growth(Landed(spark, root).daily_sales, as_of)


def month_over_month(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return reports.month_over_month(Landed(spark, root).daily_sales, as_of)


def top_customers(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    t = Landed(spark, root)
    return reports.top_customers(warehouse.fact_orders(t.purchases_dedup), t.activity, as_of)


def category_share(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    return reports.category_share(Landed(spark, root).category_performance, as_of)


# --- warehouse --------------------------------------------------------------

def dim_user(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.dim_user(Landed(spark, root).activity)


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.dim_product(Landed(spark, root).lines_full)


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.dim_date(Landed(spark, root).event_dates)


def fact_orders(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.fact_orders(Landed(spark, root).purchases_dedup)


def fact_order_items(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.fact_order_items(Landed(spark, root).lines_dedup)


def fact_user_activity(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.fact_user_activity(Landed(spark, root).activity_dedup)


# --- visitors and buyers over time -------------------------------------------

def session_journeys(spark: SparkSession, root: str) -> DataFrame:
    t = Landed(spark, root)
    return journeys.session_journeys(t.activity_dedup, warehouse.fact_orders(t.purchases_dedup))


def abandoned_carts(spark: SparkSession, root: str) -> DataFrame:
    t = Landed(spark, root)
    return journeys.abandoned_carts(t.activity_dedup, t.lines_dedup, warehouse.dim_product(t.lines_full))


def _timed_orders(t: Landed) -> DataFrame:
    return t.purchases_dedup.select("event_id", "order_id", "user_id", "payment_status", F.col("event_ts").alias("order_ts"),
                                    money.to_cents(F.col("order_total")).alias("order_total"))


def order_attribution(spark: SparkSession, root: str) -> DataFrame:
    t = Landed(spark, root)
    return journeys.order_attribution(_timed_orders(t), t.activity_dedup)


def product_pairs(spark: SparkSession, root: str) -> DataFrame:
    return journeys.product_pairs(Landed(spark, root).purchases_dedup)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return journeys.cohort_retention(warehouse.fact_orders(Landed(spark, root).purchases_dedup))


def search_terms(spark: SparkSession, root: str) -> DataFrame:
    return audience.search_terms(Landed(spark, root).activity_dedup)


def user_segment_history(spark: SparkSession, root: str) -> DataFrame:
    t = Landed(spark, root)
    return audience.user_segment_history(t.activity_dedup, _timed_orders(t))


def experiment_outcome(spark: SparkSession, root: str) -> DataFrame:
    t = Landed(spark, root)
    return audience.experiment_outcome(t.activity_dedup, _timed_orders(t))


# --- raw event log ----------------------------------------------------------

def _checked(spark: SparkSession, root: str) -> DataFrame:
    return ingest.validated(Landed(spark, root).feed)


def decode_activity(spark: SparkSession, root: str) -> DataFrame:
    parsed = validate.parse(Landed(spark, root).feed)
    return validate.decode(parsed, schemas.TOPIC_ACTIVITY).drop("broker_ts")


def decode_purchases(spark: SparkSession, root: str) -> DataFrame:
    parsed = validate.parse(Landed(spark, root).feed)
    return validate.decode(parsed, schemas.TOPIC_PURCHASES).drop("broker_ts")


def validate_events(spark: SparkSession, root: str) -> DataFrame:
    return validate.validate_events(Landed(spark, root).feed)


def dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """Rejected records written to their own sink, read back."""
    out = scratch_path(spark, "dead-letters")
    validate.dead_letters(_checked(spark, root)).write.mode("append").parquet(out)
    return spark.read.parquet(out)


def ingest_counts(spark: SparkSession, root: str) -> DataFrame:
    return validate.ingest_counts(_checked(spark, root))


def lost_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Records that the log numbered but that never landed."""
    t = Landed(spark, root)
    position = ["kafka_partition", "kafka_offset", "event_ts"]
    return gaps.lost_offsets(t.activity.select(F.lit(schemas.TOPIC_ACTIVITY).alias("topic"), *position)
                             .unionByName(t.purchases.select(F.lit(schemas.TOPIC_PURCHASES).alias("topic"), *position)))


def drop_malformed(spark: SparkSession, root: str) -> DataFrame:
    return validate.drop_malformed(validate.parse(Landed(spark, root).feed))


def land_raw(spark: SparkSession, root: str) -> DataFrame:
    paths = ingest.land_raw(Landed(spark, root).feed, scratch_path(spark, "raw"))
    return ingest.raw_partition_counts(spark, paths)


def feed_batch_backfill(spark: SparkSession, root: str) -> DataFrame:
    paths = ingest.replay(Landed(spark, root).feed, scratch_path(spark, "backfill"))
    return ingest.sink_counts(spark, {name: spark.read.parquet(path) for name, path in paths.items()})


def event_publish_job(spark: SparkSession, root: str) -> DataFrame:
    """Records encoded for the log, written to a file log sink and read back."""
    t = Landed(spark, root)
    out = scratch_path(spark, "published")
    publish.write_log(publish.publish_records(t.activity_raw, t.purchases_raw), out)
    return spark.read.parquet(out).select("topic", "key", "value")


# --- lake, catalog and daily jobs -------------------------------------------

PROCESSING_DATE = "2026-11-29"


def _lake_with_processed(spark: SparkSession, root: str) -> str:
    t = Landed(spark, root)
    lake_root = scratch_path(spark, "lake")
    lake.write_processed(dedup.mark_first_copy(t.activity), dedup.mark_first_copy(t.purchases), lake_root)
    return lake_root


def register_tables(spark: SparkSession, root: str) -> DataFrame:
    t = Landed(spark, root)
    lake_root = _lake_with_processed(spark, root)
    daily.curated_tables(spark, lake_root).replace(t.summaries)
    return catalog.partition_summary(spark, catalog.register_lake(spark, lake_root))


def catalog_day_scan(spark: SparkSession, root: str, day=PROCESSING_DATE) -> DataFrame:
    lake_root = _lake_with_processed(spark, root)
    tables = catalog.register_lake(spark, lake_root, databases=(catalog.PROCESSED_DB,))
    purchases = [t for t in tables if t.endswith(".purchases")][0]
    return catalog.scan_day(spark, purchases, day).select(
        "event_id", "order_id", "user_id", "payment_status", "order_total", "date",
        "kafka_partition", "kafka_offset")


def curated_replace_day(spark: SparkSession, root: str, day=PROCESSING_DATE) -> DataFrame:
    """Curated tables for every date, then ``day`` rewritten twice; counts read back."""
    t = Landed(spark, root)
    stored = daily.curated_tables(spark, scratch_path(spark, "curated"))
    stored.replace(t.summaries)
    for _ in range(2):
        stored.replace(t.summaries, [day])
    return stored.counts()


def daily_curation_job(spark: SparkSession, root: str, day=PROCESSING_DATE) -> DataFrame:
    lake_root = _lake_with_processed(spark, root)
    wh_root = scratch_path(spark, "warehouse")
    daily.run_daily(spark, lake_root, day, wh_root)
    return daily.run_daily(spark, lake_root, day, wh_root)


def daily_backfill(spark: SparkSession, root: str, start="2026-08-01", end="2026-11-30") -> DataFrame:
    lake_root = _lake_with_processed(spark, root)
    daily.backfill(spark, lake_root, start, end, scratch_path(spark, "warehouse"))
    return daily.curated_tables(spark, lake_root).counts()


def late_refresh_job(spark: SparkSession, root: str) -> DataFrame:
    """The feed taken arrival day by arrival day; what each day added and did to the dates it touched."""
    lake_root = scratch_path(spark, "lake")
    return arrivals.refresh(spark, ingest.stored_log(Landed(spark, root).feed, lake_root), lake_root)


# --- warehouse loads --------------------------------------------------------

def warehouse_summaries(spark: SparkSession, root: str) -> DataFrame:
    stored = daily.warehouse_tables(spark, scratch_path(spark, "warehouse"))
    stored.replace(daily.conformed(Landed(spark, root).summaries))
    return stored.counts()


def warehouse_replace_day(spark: SparkSession, root: str, day="2026-08-18") -> DataFrame:
    """The warehouse daily sales table after replacing ``day`` with freshly curated rows."""
    stored = daily.warehouse_tables(spark, scratch_path(spark, "warehouse"))
    stored.replace({"daily_sales": landed.read_table(spark, root, landed.DW_DAILY_SALES)})
    stored.replace({"daily_sales": warehouse.conform_daily_sales(Landed(spark, root).daily_sales)}, [day])
    return stored.read("daily_sales")


def warehouse_reconcile_job(spark: SparkSession, root: str) -> DataFrame:
    """How the warehouse's daily sales deviated from the lake before the dates concerned were loaded again."""
    wh_root = scratch_path(spark, "warehouse")
    stored = daily.warehouse_tables(spark, wh_root)
    stored.replace({"daily_sales": landed.read_table(spark, root, landed.DW_DAILY_SALES)})
    return reconcile.reconcile(stored, warehouse.conform_daily_sales(Landed(spark, root).daily_sales),
                               lake.path_of(wh_root, "reports/reconciled"))


def dim_product_upsert(spark: SparkSession, root: str) -> DataFrame:
    t = Landed(spark, root)
    current = warehouse.dim_product(t.lines_full)
    existing = landed.read_table(spark, root, landed.DW_PRODUCTS)
    merged = warehouse.upsert_products(existing, current)
    out = scratch_path(spark, "dw-products")
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def warehouse_build_job(spark: SparkSession, root: str) -> DataFrame:
    t = Landed(spark, root)
    wh_root = scratch_path(spark, "warehouse")
    tables = warehouse_tables(t)
    rows = []
    for name, df in tables.items():
        path = lake.path_of(wh_root, f"star/{name}")
        df.write.mode("overwrite").parquet(path)
        rows.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def warehouse_tables(t: Landed) -> dict:
    """The nine warehouse tables with their declared types."""
    return {"dim_product": warehouse.dim_product(t.lines_full),
            "dim_user": warehouse.dim_user(t.activity),
            "dim_date": warehouse.dim_date(t.event_dates),
            "fact_orders": warehouse.fact_orders(t.purchases_dedup),
            "fact_order_items": warehouse.fact_order_items(t.lines_dedup),
            "fact_user_activity": warehouse.fact_user_activity(t.activity_dedup),
            "daily_sales": warehouse.conform_daily_sales(t.daily_sales),
            "category_performance": warehouse.conform_category_performance(t.category_performance),
            "funnel_metrics": warehouse.conform_funnel_metrics(t.funnel_metrics)}


# --- all reports ------------------------------------------------------------

REPORTS = ("daily_revenue_trend", "top_products", "conversion_funnel", "revenue_by_device_channel",
           "customer_segments", "payment_methods", "geo_revenue", "hourly_traffic",
           "coupon_effectiveness", "ab_test_results", "revenue_growth", "month_over_month",
           "top_customers", "category_share")


def report_suite(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """All fourteen reports for one as_of, each stored as a catalog table; rows per report."""
    out_root = scratch_path(spark, "reports")
    rows = []
    for name in REPORTS:
        result = globals()[name](spark, root, as_of)
        table = catalog.publish_result(result, catalog.REPORTS_DB, name, f"{out_root}/{name}")
        rows.append((name, spark.table(table).count()))
    return spark.createDataFrame(rows, "report string, rows bigint")


def feed_to_reports_job(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """The fourteen reports from the raw feed, answered from stored tables alone."""
    return flow.feed_to_reports(Landed(spark, root).feed, scratch_path(spark, "flow"), as_of)


# --- lateness audit ---------------------------------------------------------
