"""Lake writes, the daily job, approximate counts, and every query over odd tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import  windows
from cartwheel.plans import daily, queries
from cartwheel.plans.daytables import DayTables
from cartwheel.plans.frames import Landed

from .conftest import data_root


def test_days_are_replaced_and_empty_days_go(spark, scratch):
    tables = DayTables(spark, f"{scratch}/tables")
    rows = [(d and dt.date(2024, 1, d), i) for d in (1, 2, None) for i in range(3)]
    df = spark.createDataFrame(rows, "date date, v int")
    tables.replace({"t": df})

    def stored():
        return {r.date: r.rows for r in tables.counts().collect()}

    for _ in range(2):
        tables.replace({"t": df}, ["2024-01-02"])
        assert stored() == {dt.date(2024, 1, 1): 3, dt.date(2024, 1, 2): 3, None: 3}
    assert sorted(tables.register("daytables_test")) == ["daytables_test.t"]
    assert spark.table("daytables_test.t").where("date = DATE'2024-01-02'").count() == 3
    tables.replace({"t": df.where("false")}, ["2024-01-02"])
    assert stored() == {dt.date(2024, 1, 1): 3, None: 3}
    plan = tables.read("t").where("date = DATE'2024-01-01'")._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(date" in plan
    tables.replace({"t": df.where("false")})
    assert tables.read("t").count() == 0 and tables.read("t").schema == df.schema


def test_a_load_shows_in_all_tables_or_in_none(spark, scratch):
    # The second table's rows are made to fail while they are written.
    tables = DayTables(spark, f"{scratch}/tables")
    old = spark.createDataFrame([(dt.date(2024, 1, 1), 1)], "date date, v int")
    tables.replace({"a": old, "b": old})
    reader = tables.read("a")
    new = old.withColumn("v", F.lit(2))
    broken = old.withColumn("v", F.raise_error(F.lit("made to fail")).cast("int"))
    with pytest.raises(Exception, match="made to fail"):
        tables.replace({"a": new, "b": broken}, ["2024-01-01"])
    assert [tables.read(name).first().v for name in ("a", "b")] == [1, 1]
    tables.replace({"a": new, "b": new}, ["2024-01-01"])
    assert [tables.read(name).first().v for name in ("a", "b")] == [2, 2]
    assert reader.first().v == 1


def test_a_load_goes_on_top_of_one_that_came_first(spark, scratch, monkeypatch):
    tables = DayTables(spark, f"{scratch}/tables")
    days = [dt.date(2024, 1, d) for d in (1, 2, 3)]
    df = spark.createDataFrame([(d, 1) for d in days], "date date, v int")
    tables.replace({"t": df}, days[:1])
    seen, current = [tables.current()], tables.current
    tables.replace({"t": df}, days[1:2])
    monkeypatch.setattr(tables, "current", lambda: seen.pop() if seen else current())  # read before the second load
    tables.replace({"t": df}, days[2:])
    assert sorted(r.date for r in tables.read("t").collect()) == days


def test_daily_job_is_idempotent_and_matches_summaries(spark, sf0001):
    t = Landed(spark, sf0001)
    lake_root = queries._lake_with_processed(spark, sf0001)
    wh = lake_root + "-wh"
    day = t.daily_sales.groupBy("date").count().orderBy(F.desc("count"), "date").first().date
    first = daily.run_daily(spark, lake_root, day, wh, log=lambda m: None).collect()
    daily.run_daily(spark, lake_root, day, wh, log=lambda m: None)
    stored = daily.curated_tables(spark, lake_root).read("daily_sales")
    want = t.daily_sales.where(F.col("date") == day).drop("date")
    assert sorted(map(tuple, stored.drop("date").select(*want.columns).collect())) == \
        sorted(map(tuple, want.collect()))
    assert {r.table_name for r in first} == {"activity", "purchases", "order_items"}


def test_approximate_counts_within_tolerance(spark, sf001):
    t = Landed(spark, sf001)
    keys = ["window_start", "event_type", "country_code", "device_type"]
    exact = windows.funnel_windows(t.activity)
    approx = windows.approx_funnel_windows(t.activity)
    joined = exact.join(approx, [exact[k].eqNullSafe(approx[k]) for k in keys])
    rows = joined.select(exact.unique_users.alias("x"), approx.unique_users_approx.alias("y")).collect()
    assert len(rows) == exact.count() == approx.count()
    for r in rows:
        assert (abs(r.y - r.x) <= 5) if r.x < 100 else (abs(r.y - r.x) <= 0.1 * r.x)


BATCH_QUERIES = [n for n in (
    "enrich_activity", "enrich_purchases", "order_items", "quality_profile", "dedup_events",
    "dedup_order_items", "daily_sales", "category_performance", "funnel_metrics", "sales_windows",
    "funnel_windows", "approx_sales_windows", "approx_funnel_windows", "approx_daily_uniques",
    "daily_revenue_trend", "top_products", "conversion_funnel", "revenue_by_device_channel",
    "customer_segments", "payment_methods", "geo_revenue", "hourly_traffic", "coupon_effectiveness",
    "ab_test_results", "revenue_growth", "month_over_month", "top_customers", "category_share",
    "dim_user", "dim_product", "dim_date", "session_journeys", "abandoned_carts",
    "order_attribution", "product_pairs", "cohort_retention", "fact_orders", "fact_order_items", "fact_user_activity",
    "decode_activity", "decode_purchases", "validate_events", "dead_letters", "ingest_counts",
    "drop_malformed", "land_raw", "feed_batch_backfill", "event_publish_job", "warehouse_summaries",
    "warehouse_replace_day", "dim_product_upsert", "warehouse_build_job", "curated_replace_day",
    "catalog_day_scan", "register_tables", "report_suite", "daily_curation_job",
    "search_terms", "user_segment_history", "experiment_outcome", "lost_offsets", "warehouse_reconcile_job")]


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_query_runs_on_odd_tables(spark, name):
    odd = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    assert getattr(queries, name)(spark, odd).count() >= 0
