"""Summaries that follow the log's arrivals."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import curated, dedup, enrich
from cartwheel.plans import arrivals, ingest, lake
from cartwheel.plans.frames import Landed

D = dt.date


def test_refreshed_tables_equal_the_summaries_of_all_first_arrivals(spark, sf0001, scratch):
    checked = ingest.stored_log(Landed(spark, sf0001).feed, scratch)
    rows = arrivals.refresh(spark, checked, scratch).collect()
    assert len({(r.arrival_date, r.date) for r in rows}) == len(rows) > 0
    first = {name: dedup.first_copy(arrivals.valid_arrivals(checked, topic), order=arrivals.FIRST)
             for name, topic in arrivals.TOPICS.items()}
    assert sum(r.new_activity for r in rows) == first["activity"].count()
    assert sum(r.new_purchases for r in rows) == first["purchases"].count()
    purchases = enrich.enrich_purchases(first["purchases"])
    want = {"daily_sales": curated.daily_sales(purchases),
            "category_performance": curated.category_performance(enrich.explode_lines(purchases)),
            "funnel_metrics": curated.funnel_metrics(enrich.enrich_activity(first["activity"]))}
    stored = arrivals.daily.curated_tables(spark, scratch)
    for name, df in want.items():
        assert sorted(map(str, stored.read(name).collect())) == sorted(map(str, df.collect())), name
    last = {r.date: r for r in sorted(rows, key=lambda r: r.arrival_date)}
    sales = {r.date: r.orders for r in want["daily_sales"].groupBy("date").agg(F.sum("orders").alias("orders")).collect()}
    assert {date: r.orders for date, r in last.items() if r.orders} == sales
    assert lake.exists(spark, f"{scratch}/curated/_versions")
