"""Operators on hand-made rows: explode, dedup, quality profile, summaries and reports."""

from __future__ import annotations

import datetime as dt

from cartwheel.operators import curated, dedup, quality, windows
from cartwheel.plans import reports
from cartwheel.plans.frames import Landed


def test_windows_in_steps_equal_plain_ones(spark, sf0001):
    t = Landed(spark, sf0001)
    for build, frame in ((windows.sales_windows, t.purchases), (windows.funnel_windows, t.activity)):
        want, got = build(frame), build(frame, distinct="steps")
        assert got.dtypes == want.dtypes
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_growth_skips_gaps_and_zero_previous(spark):
    daily = spark.createDataFrame(
        [(dt.date(2024, 3, 10), 0.0, 1), (dt.date(2024, 3, 12), 50.0, 2), (dt.date(2024, 3, 13), 75.0, 3)],
        "date date, gross_revenue double, orders bigint")
    rows = reports.revenue_growth(daily, "2024-03-15").collect()
    assert [r.prev_day_revenue for r in rows] == [None, 0.0, 50.0]
    assert [r.revenue_growth_pct for r in rows] == [None, None, 50.0]


def test_month_over_month_in_january(spark):
    daily = spark.createDataFrame(
        [(dt.date(2023, 12, 5), 100.0, 1), (dt.date(2024, 1, 3), 150.0, 2)],
        "date date, gross_revenue double, orders bigint")
    row = reports.month_over_month(daily, "2024-01-20").first()
    assert (row.mtd_revenue, row.mtd_orders, row.prev_month_revenue, row.mom_growth_pct) == \
        (150.0, 2, 100.0, 50.0)
