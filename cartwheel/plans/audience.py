"""What visitors look for, which segments they went through, and what an experiment changed.

Inputs are one copy per event, enriched. The events of one user or session may be a large share of
all, so their order is settled in two steps: within a day or an hour first, then over one row for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import money, rules

c = F.col

#: A variant differs from the control if its z-score is at least this far from zero (95 % confidence).
SIGNIFICANT_Z = 1.96


def search_terms(activity: DataFrame) -> DataFrame:
    """Per search term: how often, by whom, and how many searches led to a product view or a cart.

    A view or an add to cart counts for the session's latest search before it.
    """
    term = F.trim(F.regexp_replace(F.lower("search_query"), r"[ \t\r\n]+", " "))
    rows = (activity.where(c("event_type").isin("search", "product_view", "add_to_cart"))
            .select("event_type", "event_id", "event_ts", "user_id", "session_id",
                    F.when(c("event_type") == "search", term).alias("term")))
    totals = (rows.where(c("term").isNotNull()).groupBy("term")
              .agg(F.count(F.lit(1)).alias("searches"), F.count_distinct("user_id").alias("users"),
                   F.count_distinct("session_id").alias("sessions")))

    ordered = (rows.where(c("session_id").isNotNull() & c("event_ts").isNotNull())
               .withColumn("_hour", F.date_trunc("hour", "event_ts"))
               .withColumn("_search", F.when(c("event_type") == "search", F.struct("event_ts", "event_id", "term"))))
    so_far = (Window.partitionBy("session_id", "_hour").orderBy("event_ts", "event_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    hours_before = Window.partitionBy("session_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (ordered.groupBy("session_id", "_hour").agg(F.max("_search").alias("_last"))
               .select("session_id", "_hour", F.max("_last").over(hours_before).alias("_earlier")))
    led = (ordered.withColumn("_now", F.max("_search").over(so_far)).where(c("event_type") != "search")
           .join(earlier, ["session_id", "_hour"])
           .select("event_type", F.coalesce("_now", "_earlier").alias("_s"))
           .where(c("_s.term").isNotNull())
           .groupBy("_s.event_id", "_s.term")
           .agg(F.max((c("event_type") == "product_view").cast("int")).alias("viewed"),
                F.max((c("event_type") == "add_to_cart").cast("int")).alias("carted"))
           .groupBy("term").agg(F.sum("viewed").alias("viewed"), F.sum("carted").alias("carted")))
    return (totals.join(led, "term", "left").fillna(0, ["viewed", "carted"])
            .select("term", "searches", "users", "sessions", "viewed", "carted",
                    money.pct(c("viewed"), c("searches")).alias("view_pct")))


def segment_changes(activity: DataFrame) -> DataFrame:
    """Every segment that a user has held: user_id, version (from 1), user_segment, valid_from, valid_to."""
    day = ["user_id", "_day"]
    in_day, over_days = Window.partitionBy(*day).orderBy("event_ts", "event_id"), Window.partitionBy("user_id").orderBy("_day")
    seen = (activity.where(c("user_id").isNotNull() & c("user_segment").isNotNull() & c("event_ts").isNotNull())
            .select("user_id", "user_segment", "event_ts", "event_id", F.to_date("event_ts").alias("_day")))
    before = (seen.groupBy(*day).agg(F.max_by("user_segment", F.struct("event_ts", "event_id")).alias("_last"))
              .select(*day, F.lag("_last").over(over_days).alias("_before")))
    changes = (seen.withColumn("_previous", F.lag("user_segment").over(in_day))
               .where(c("_previous").isNull() | (c("_previous") != c("user_segment")))
               .join(before, day)
               .where(~F.coalesce("_previous", "_before").eqNullSafe(c("user_segment"))))
    days = (changes.groupBy(*day).agg(F.count(F.lit(1)).alias("_n"), F.min("event_ts").alias("_first"))
            .select(*day, F.lead("_first").over(over_days).alias("_next"),
                    F.coalesce(F.sum("_n").over(over_days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_so_far")))
    return (changes.withColumn("_rank", F.row_number().over(in_day)).withColumn("_to", F.lead("event_ts").over(in_day))
            .join(days, day)
            .select("user_id", (c("_so_far") + c("_rank")).cast("int").alias("version"), "user_segment",
                    c("event_ts").alias("valid_from"), F.coalesce("_to", "_next").alias("valid_to")))


def user_segment_history(activity: DataFrame, orders: DataFrame) -> DataFrame:
    """``segment_changes`` with the paid orders placed meanwhile.

    ``orders`` have user_id, payment_status, order_ts and order_total. One that is earlier than all of
    its user's activity counts for the first segment.
    """
    history = segment_changes(activity)
    placed = (orders.where(rules.is_paid(c("payment_status")) & c("user_id").isNotNull() & c("order_ts").isNotNull())
              .select("user_id", c("order_ts").alias("_ts"), F.struct("order_total").alias("_order")))
    both = (history.select("user_id", c("valid_from").alias("_ts"), "version")
            .unionByName(placed, allowMissingColumns=True).withColumn("_day", F.to_date("_ts")))
    # A range frame: a segment that starts at the order's own instant already counts.
    so_far = (Window.partitionBy("user_id", "_day").orderBy("_ts")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    days_before = Window.partitionBy("user_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (both.groupBy("user_id", "_day").agg(F.max("version").alias("_last"))
               .select("user_id", "_day", F.max("_last").over(days_before).alias("_earlier")))
    bought = (both.withColumn("_today", F.max("version").over(so_far)).where(c("_order").isNotNull())
              .join(earlier, ["user_id", "_day"])
              .groupBy("user_id", F.coalesce("_today", "_earlier", F.lit(1)).alias("version"))
              .agg(F.count(F.lit(1)).alias("orders"), F.sum("_order.order_total").alias("revenue")))
    return (history.join(bought, ["user_id", "version"], "left").fillna(0, ["orders"])
            .select("user_id", "version", "user_segment", "valid_from", "valid_to", "orders",
                    c("revenue").cast("decimal(22,2)").alias("revenue")))


def experiment_outcome(activity: DataFrame, orders: DataFrame, control: str = "control") -> DataFrame:
    """Per test variant: who bought after first seeing it, compared with the control by a two-proportion z-test.

    ``orders`` are as in ``user_segment_history``. Users who saw several variants say nothing about any.
    """
    exposed = (activity.where(c("user_id").isNotNull() & c("ab_test_variant").isNotNull() & c("event_ts").isNotNull())
               .groupBy("user_id").agg(F.min("ab_test_variant").alias("ab_test_variant"),
                                       F.max("ab_test_variant").alias("_other"), F.min("event_ts").alias("_since"))
               .where(c("ab_test_variant") == c("_other")).drop("_other"))
    paid = orders.where(rules.is_paid(c("payment_status"))).select("user_id", "order_ts", "order_total")
    # Users and orders are counted apart, so that users without orders need no outer join.
    bought = (paid.join(exposed, "user_id").where(c("order_ts") >= c("_since"))
              .groupBy("user_id", "ab_test_variant").agg(F.sum("order_total").alias("_revenue"))
              .groupBy("ab_test_variant").agg(F.count(F.lit(1)).alias("buyers"), F.sum("_revenue").alias("_revenue")))
    variants = (exposed.groupBy("ab_test_variant").agg(F.count(F.lit(1)).alias("users"))
                .join(bought, "ab_test_variant", "left").fillna(0, ["buyers"]))

    everything = Window.partitionBy()  # one row for each variant
    is_control = c("ab_test_variant") == control
    rate, usual = c("buyers") / c("users"), c("_buyers0") / c("_users0")
    pooled = (c("buyers") + c("_buyers0")) / (c("users") + c("_users0"))
    error = F.sqrt(pooled * (1 - pooled) * (1 / c("users") + 1 / c("_users0")))
    return (variants.withColumn("_users0", F.max(F.when(is_control, c("users"))).over(everything))
            .withColumn("_buyers0", F.max(F.when(is_control, c("buyers"))).over(everything))
            .withColumn("uplift_pct", F.when(~is_control, 100 * (F.try_divide(rate, usual) - 1)))
            .withColumn("z_score", F.when(~is_control, F.try_divide(rate - usual, error)))
            .select("ab_test_variant", "users", "buyers", (100 * rate).alias("conversion_pct"),
                    (F.coalesce(c("_revenue").cast("double"), F.lit(0.0)) / c("users")).alias("revenue_per_user"),
                    "uplift_pct", "z_score", (F.abs("z_score") >= SIGNIFICANT_Z).alias("significant")))
