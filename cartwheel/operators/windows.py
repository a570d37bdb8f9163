"""Tumbling event-time windows of sales and funnel activity.

The same builders serve batch and streaming. Distinct counts come in three
flavours:

* ``"exact"``  - ``count(DISTINCT x)``; batch only (Spark plans it as a two-level
  aggregate with map-side combine).
* ``"steps"``  - exact and for streams: a first aggregate keeps one state row for
  each distinct id of a group, a second one counts them when the window closes.
  No state row grows with its group, and the ids of a hot group lie in many tasks.
* ``"approx"`` - HyperLogLog++ (``approx_count_distinct``); fixed-size state per
  group whatever the window holds, and deterministic for the same input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import money, rules

SALES_WINDOW = "5 minutes"
FUNNEL_WINDOW = "10 minutes"
# Relative standard deviation of the approximate distinct counts.
APPROX_RSD = 0.02


def distinct_count(col: str, mode: str) -> Column:
    c = F.col(col)
    if mode == "exact":
        return F.count_distinct(c)
    if mode == "approx":
        return F.approx_count_distinct(c, APPROX_RSD)
    raise ValueError(f"unknown distinct mode {mode!r}")


def _window_columns():
    return [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")]


def _in_steps(rows: DataFrame, duration: str, keys: list[str], ids: dict[str, str], measures: dict[str, Column]) -> DataFrame:
    """Sums of ``measures`` and exact distinct counts of ``ids`` (name by column) per window and keys, in two aggregates.

    Every row is dealt into one part with its measures and one for each id.
    """
    parts = F.array(F.struct(F.lit("").alias("name"), F.lit(None).cast("string").alias("id")),
                    *[F.struct(F.lit(name).alias("name"), F.col(column).alias("id")) for column, name in ids.items()])
    own = F.col("part.name") == ""
    dealt = (rows.select("event_ts", *keys, *[value.alias(f"_{name}") for name, value in measures.items()], F.explode(parts).alias("part"))
             .where(own | F.col("part.id").isNotNull()))
    first = (dealt.groupBy(F.window("event_ts", duration).alias("window"), *keys, "part")
             .agg(*[F.sum(F.when(own, F.col(f"_{name}"))).alias(name) for name in measures]))
    return (first.groupBy(F.window(F.window_time("window"), duration).alias("window"), *keys)
            .agg(*[F.sum(name).alias(name) for name in measures],
                 *[F.count_if(F.col("part.name") == name).alias(name) for name in ids.values()]))


def _present(col: str) -> Column:
    return F.col(col).isNotNull().cast("bigint")


def sales_windows(purchases: DataFrame, duration: str = SALES_WINDOW, distinct: str = "exact",
                  buyers_name: str = "unique_buyers") -> DataFrame:
    """Paid orders per tumbling window, country and currency."""
    c = F.col
    paid = purchases.where(rules.is_paid(c("payment_status")) & c("event_ts").isNotNull())
    keys = ["country_code", "payment_currency"]
    if distinct == "steps":
        agg = _in_steps(paid, duration, keys, {"user_id": buyers_name}, {
            "order_count": _present("order_id"), "_total": money.exact(c("order_total")), "_totals": _present("order_total"),
            "items_sold": c("item_count").cast("bigint")})
        average = F.try_divide(c("_total").cast("decimal(28,6)"), c("_totals")).cast("decimal(32,10)")  # as far as avg() goes
        agg = agg.withColumns({"total_revenue": money.to_double(c("_total")), "avg_order_value": money.to_double(average)})
    else:
        agg = (paid.groupBy(F.window("event_ts", duration).alias("window"), *keys)
               .agg(F.count("order_id").alias("order_count"),
                    money.to_double(money.sum_exact(c("order_total"))).alias("total_revenue"),
                    money.to_double(money.avg_exact(c("order_total"))).alias("avg_order_value"),
                    F.sum("item_count").cast("bigint").alias("items_sold"),
                    distinct_count("user_id", distinct).alias(buyers_name)))
    return agg.select(*_window_columns(), *keys, "order_count", "total_revenue", "avg_order_value", "items_sold", buyers_name)


def funnel_windows(activity: DataFrame, duration: str = FUNNEL_WINDOW, distinct: str = "exact",
                   suffix: str = "") -> DataFrame:
    """Events of every type per tumbling window, event type, country and device."""
    c = F.col
    rows = activity.where(c("event_ts").isNotNull())
    sessions, users = f"unique_sessions{suffix}", f"unique_users{suffix}"
    keys = ["event_type", "country_code", "device_type"]
    if distinct == "steps":
        agg = _in_steps(rows, duration, keys, {"session_id": sessions, "user_id": users}, {
            "event_count": _present("event_id"), "_seconds": c("session_duration_sec").cast("double"),
            "_timed": _present("session_duration_sec"), "bounce_count": F.coalesce("is_bounce", F.lit(False)).cast("bigint")})
        agg = agg.withColumn("avg_session_sec", F.try_divide(c("_seconds"), c("_timed")))
    else:
        agg = (rows.groupBy(F.window("event_ts", duration).alias("window"), *keys)
               .agg(F.count("event_id").alias("event_count"),
                    distinct_count("session_id", distinct).alias(sessions),
                    distinct_count("user_id", distinct).alias(users),
                    F.avg("session_duration_sec").alias("avg_session_sec"),
                    F.count_if(c("is_bounce")).alias("bounce_count")))
    return agg.select(*_window_columns(), *keys, "event_count", sessions, users, "avg_session_sec", "bounce_count")


def approx_sales_windows(purchases: DataFrame, duration: str = SALES_WINDOW) -> DataFrame:
    return sales_windows(purchases, duration, "approx", "unique_buyers_approx")


def approx_funnel_windows(activity: DataFrame, duration: str = FUNNEL_WINDOW) -> DataFrame:
    return funnel_windows(activity, duration, "approx", "_approx")


def approx_daily_uniques(activity: DataFrame, purchases: DataFrame) -> DataFrame:
    """Approximate daily distinct users, sessions and paid buyers per country.

    Both inputs are tagged and unioned, then aggregated once: a single shuffle
    of fixed-size sketches instead of two aggregates and an outer join.
    """
    c = F.col
    a = activity.select("date", "country_code", F.lit(True).alias("_act"), "user_id",
                        "session_id", F.lit(None).cast("string").alias("_buyer"))
    p = purchases.select("date", "country_code", F.lit(False).alias("_act"),
                         F.lit(None).cast("string").alias("user_id"),
                         F.lit(None).cast("string").alias("session_id"),
                         F.when(rules.is_paid(c("payment_status")), c("user_id")).alias("_buyer"))
    both = a.unionByName(p).where(c("date").isNotNull())
    return (both.groupBy("date", "country_code")
            .agg(F.count_if(c("_act")).alias("events"),
                 F.approx_count_distinct("user_id", APPROX_RSD).alias("users_approx"),
                 F.approx_count_distinct("session_id", APPROX_RSD).alias("sessions_approx"),
                 F.approx_count_distinct("_buyer", APPROX_RSD).alias("buyers_approx")))
