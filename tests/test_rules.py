"""Column rules on hand-made rows: event time, channel, session value, discounts, sizes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from cartwheel.functions import eventtime, money, rules
from cartwheel.plans import queries


def test_event_time_offsets_and_junk(spark):
    df = spark.createDataFrame([(t,) for t in ["2024-03-15T23:05:10-02:00", "junk", "",
                                               "2026-02-30T01:00:00.000000+00:00",
                                               "2024-03-15T09:41:12.005Z",
                                               "2024-03-15 09:41:12", None]], "t string")
    out = df.select(*eventtime.time_parts(eventtime.event_time(F.col("t")))).collect()
    assert out[0]["date"] == dt.date(2024, 3, 16) and out[0]["hour"] == 1
    assert all(r["event_ts"] is None for r in out[1:4])
    assert out[4]["event_ts"] == dt.datetime(2024, 3, 15, 9, 41, 12, 5000)
    assert out[5]["event_ts"] is None and out[6]["event_ts"] is None


def test_channel_rules(spark):
    refs = [None, "", "GOOGLE", "plumbing.example", "https://l.facebook.example/x", "email_campaign",
            " email_campaign", "Email_Campaign", "https://partner.example"]
    df = spark.createDataFrame([(r,) for r in refs], "r string")
    got = [row[0] for row in df.select(rules.channel(F.col("r"))).collect()]
    assert got == ["direct", "referral", "referral", "organic_search", "social", "email",
                   "referral", "referral", "referral"]


def test_high_value_session_three_valued(spark):
    cases = [(300, 6, False), (301, 5, False), (301, 6, False), (301, 6, None), (10, 6, None)]
    df = spark.createDataFrame(cases, "d int, p int, b boolean")
    got = [r[0] for r in df.select(rules.high_value_session(F.col("d"), F.col("p"), F.col("b"))).collect()]
    assert got == [False, False, True, None, False]


def test_effective_discount_and_order_size(spark):
    df = spark.createDataFrame([(0.0, 5.0, 49.99), (-1.0, 5.0, 50.0), (None, 5.0, 200.0),
                                (100.0, None, 500.0), (80.0, 12.0, None)],
                               "subtotal double, discount double, total double")
    got = df.select(rules.effective_discount(F.col("discount"), F.col("subtotal")).alias("e"),
                    rules.order_size(F.col("total")).alias("s")).collect()
    assert [r.e for r in got[:4]] == [0.0, 0.0, 0.0, None]
    assert abs(got[4].e - 0.15) < 1e-12
    assert [r.s for r in got] == ["small", "medium", "large", "whale", "whale"]


def test_round_half_up_on_decimal_form(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (-1.005,)], "x double")
    got = [r[0] for r in df.select(money.round_half_up(F.col("x"), 2)).collect()]
    assert got == [1.01, 2.68, -1.01]


def test_ratios_are_rounded_once(spark):
    rows = [("123449.996", "10000", 12.34), ("12.345", "1", 12.35), ("-12.345", "1", -12.35), ("1", "3", 0.33),
            ("1", "0", None), (None, "2", None), ("0", "7", 0.0)]
    df = spark.createDataFrame([(a and Decimal(a), Decimal(b), w) for a, b, w in rows],
                               "a decimal(20,7), b decimal(20,7), want double")
    got = df.select(money.ratio(F.col("a"), F.col("b"), 2).alias("got"), "want").collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_amounts_too_large_for_their_type_are_errors(spark):
    df = spark.createDataFrame([(150_000_000_000.0,)], "x double")
    assert df.select(money.to_cents(F.col("x"), 14)).first()[0] == Decimal("150000000000.00")
    with pytest.raises(ArithmeticException):
        df.select(money.to_cents(F.col("x"), 12)).collect()


def test_text_bounds_hold_every_event_of_their_dates(spark):
    # Made up: hours around the edges of the window and of the month, in the widest offsets.
    texts = [f"2024-{day}T{hour}:30:00{offset}" for day in ("02-27", "02-28", "02-29", "03-01", "03-02", "03-31", "04-01", "04-02")
             for hour in ("00", "12", "23") for offset in ("Z", "+14:00", "-12:00")]
    df = spark.createDataFrame([(t,) for t in texts], "timestamp string").withColumn(
        "date", F.to_date(eventtime.event_time(F.col("timestamp"))))
    for wanted, bound in ((eventtime.since("date", "2024-03-08", 7), eventtime.text_between("2024-03-08", 7)),
                          (eventtime.in_month_of("date", "2024-03-08"), eventtime.text_between("2024-03-08"))):
        assert 0 < df.where(wanted).count() == df.where(wanted & bound).count() < df.where(bound).count() < len(texts)


def test_reports_let_parquet_skip_rows_by_date(spark, sf0001):
    for name, bound in (("payment_methods", "GreaterThanOrEqual(timestamp,2026-11-22)"), ("top_products", "LessThan(timestamp,2026-12-02)")):
        spark.conf.set("spark.sql.maxMetadataStringLength", "5000")
        plan = getattr(queries, name)(spark, sf0001)._jdf.queryExecution().toString()
        spark.conf.unset("spark.sql.maxMetadataStringLength")
        assert bound in plan
