"""Search terms, segment history, experiments, lost records and reconciliation on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from cartwheel.operators import gaps
from cartwheel.operators.enrich import enrich_activity
from cartwheel.plans import daily, reconcile


def at(hour, minute=0, day=1):
    return f"2025-03-{day:02d}T{hour:02d}:{minute:02d}:00+00:00"


def orders(spark, *rows):
    return spark.createDataFrame([(user, status, dt.datetime(2025, 3, day, 12), total) for user, status, day, total in rows],
                                 "user_id string, payment_status string, order_ts timestamp, order_total double"
                                 ).selectExpr("user_id", "payment_status", "order_ts", "CAST(order_total AS decimal(12,2)) AS order_total")


def test_lost_offsets_within_and_across_blocks(spark):
    edge = gaps.BLOCK
    offsets = [3, 3, 4, 7, edge - 1, edge, 3 * edge + 1]
    log = spark.createDataFrame([("t", 0, o, None) for o in offsets] + [("t", 1, 5, None)],
                                "topic string, kafka_partition int, kafka_offset long, event_ts timestamp")
    found = [(r.first_lost, r.last_lost, r.lost) for r in gaps.lost_offsets(log).orderBy("first_lost").collect()]
    assert found == [(5, 6, 2), (8, edge - 2, edge - 9), (edge + 1, 3 * edge, 2 * edge)]
    assert len(set(offsets)) + sum(lost for *_, lost in found) == offsets[-1] - offsets[0] + 1


def test_reconciled_dates_are_loaded_again_as_a_whole(spark, scratch):
    def sales(*rows):
        return spark.createDataFrame([(day and dt.date(2025, 3, day), country, "EUR", n, run) for day, country, n, run in rows],
                                     "date date, country_code string, payment_currency string, orders int, processing_date int"
                                     ).selectExpr("*", "CAST(orders * 10 AS decimal(14,2)) AS gross_revenue")

    warehouse = daily.warehouse_tables(spark, scratch)
    warehouse.replace({"daily_sales": sales((1, "DE", 1, 1), (2, "DE", 1, 1), (2, "FR", 5, 1), (3, "DE", 2, 1), (3, "DE", 2, 1), (4, None, 3, 1))})
    expected = sales((1, "DE", 1, 2), (2, "DE", 1, 2), (2, "FR", 6, 2), (3, "DE", 2, 2), (None, "DE", 1, 2))
    found = reconcile.reconcile(warehouse, expected, f"{scratch}/first").collect()
    assert {(r.date and r.date.day, r.country_code): (r.status, r.stored_rows) for r in found} == {
        (1, "DE"): ("equal", 1), (2, "DE"): ("equal", 1), (2, "FR"): ("changed", 1), (3, "DE"): ("repeated", 2),
        (4, None): ("unexpected", 1), (None, "DE"): ("missing", 0)}
    stored = {(r.date and r.date.day, r.country_code): (r.orders, r.processing_date) for r in warehouse.read("daily_sales").collect()}
    assert stored == {(1, "DE"): (1, 1), (2, "DE"): (1, 2), (2, "FR"): (6, 2), (3, "DE"): (2, 2), (None, "DE"): (1, 2)}
    load = warehouse.current()
    again = reconcile.reconcile(warehouse, expected, f"{scratch}/second").collect()
    assert {r.status for r in again} == {"equal"} and warehouse.current() == load
