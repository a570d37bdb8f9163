"""The flow from the log to the reports, against the same reports over landed tables."""

from __future__ import annotations

import pytest

from cartwheel.plans import flow, ingest, queries
from cartwheel.plans.frames import Landed
from cartwheel.sources import landed, schemas


@pytest.fixture(scope="module")
def stored(spark, sf0001, tmp_path_factory):
    return flow.store_tables(Landed(spark, sf0001).feed, str(tmp_path_factory.mktemp("flow")))


@pytest.fixture(scope="module")
def events(spark, stored, tmp_path_factory):
    """The log's valid events as landed tables."""
    folder = str(tmp_path_factory.mktemp("landed"))
    log = spark.read.schema(ingest.CHECKED_LOG).parquet(f"{stored.root}/checked_log")
    for name, topic in ((landed.ACTIVITY, schemas.TOPIC_ACTIVITY), (landed.PURCHASES, schemas.TOPIC_PURCHASES)):
        ingest.events_of(log, topic).write.parquet(landed.table_path(folder, name))
    return folder


@pytest.mark.parametrize("name", flow.REVENUE)
def test_reports_from_stored_tables(spark, stored, events, name):
    as_of = "2026-11-15"
    want = getattr(queries, name)(spark, events, as_of)
    got = stored.report(name, as_of)
    assert got.columns == want.columns
    assert list(map(str, got.collect())) == list(map(str, want.collect()))


def test_reports_read_only_the_partitions_of_their_dates(spark, stored):
    spark.conf.set("spark.sql.maxMetadataStringLength", "5000")
    try:
        for name in flow.REVENUE.keys() - {"top_customers", "month_over_month"}:
            plan = stored.report(name, "2026-11-15")._jdf.queryExecution().toString()
            filters = [line for line in plan.splitlines() if "FileScan" in line]
            by_date = [line for line in filters if "PartitionFilters: []" not in line and "2026-1" in line.split("PartitionFilters: ")[1]]
            assert by_date, (name, filters)
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_a_second_run_gives_the_same(spark, stored, sf0001):
    feed = Landed(spark, sf0001).feed
    first = flow.feed_to_reports(feed, stored.root).collect()
    counts = {name: stored.star(name).count() for name in ("dim_user", "fact_orders", "fact_order_items")}
    assert [r.report for r in first] == list(flow.REVENUE)
    assert flow.feed_to_reports(feed, stored.root).collect() == first
    assert {name: stored.star(name).count() for name in counts} == counts
