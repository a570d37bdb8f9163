"""What visitors and buyers did over time: sessions, carts, attribution, baskets, cohorts.

Inputs are the warehouse facts' frames: one copy per event, enriched. A bot user or a very
popular product may hold a large share of the rows, so everything is combined map-side before
it is shuffled, and no window spans the whole history of one user's events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import money, rules
from ..session import checkpoint_root

c = F.col

#: The order in which a visitor goes down the funnel.
STEPS = ("page_view", "product_view", "add_to_cart", "checkout_start")


def furthest_steps(activity: DataFrame) -> DataFrame:
    """session_id and how many funnel steps it took in order; sessions without the first are absent.

    The earliest time at which step n can be reached is the earliest n-th event at or after
    that of step n - 1, so each step is one join and one minimum.
    """
    checkpoint_root(activity.sparkSession)
    times = (activity.where(c("event_type").isin(*STEPS)).select("session_id", "event_type", "event_ts")
             .distinct().checkpoint())  # read once per step
    reached = times.where(c("event_type") == STEPS[0]).groupBy("session_id").agg(F.min("event_ts").alias("_at"))
    levels = reached.select("session_id", F.lit(1).alias("furthest_step"))
    for n, step in enumerate(STEPS[1:], 2):
        reached = (times.where(c("event_type") == step).join(reached, "session_id")
                   .where(c("event_ts") >= c("_at")).groupBy("session_id").agg(F.min("event_ts").alias("_at")))
        levels = levels.unionByName(reached.select("session_id", F.lit(n).alias("furthest_step")))
    return levels.groupBy("session_id").agg(F.max("furthest_step").alias("furthest_step"))


def session_journeys(activity: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per session with activity: span, entry, funnel progress, and its paid orders.

    ``orders`` are fact orders. A session without a page view has furthest_step 0.
    """
    seen = activity.where(c("session_id").isNotNull() & c("event_ts").isNotNull())
    entry = F.min_by(F.struct("channel", "page_url"), F.struct("event_ts", "event_id"))
    sessions = seen.groupBy("session_id").agg(
        F.min("event_ts").alias("started_at"), F.max("event_ts").alias("ended_at"),
        F.count(F.lit(1)).alias("events"), entry.alias("_entry"))
    bought = (orders.where(rules.is_paid(c("payment_status")) & c("session_id").isNotNull())
              .groupBy("session_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("order_total").alias("revenue")))
    return (sessions.join(furthest_steps(seen), "session_id", "left").join(bought, "session_id", "left")
            .select("session_id", "started_at", "ended_at", "events",
                    c("_entry.channel").alias("entry_channel"), c("_entry.page_url").alias("landing_page"),
                    F.coalesce("furthest_step", F.lit(0)).alias("furthest_step"),
                    F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    c("revenue").cast("decimal(22,2)").alias("revenue")))


def abandoned_carts(activity: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Products whose latest cart event of a user is an add with no paid line at or after it.

    ``lines`` are order lines with their order's ``event_ts``; ``products`` describes them.
    """
    key = ["user_id", "product_id"]
    carts = activity.where(c("event_type").isin("add_to_cart", "remove_from_cart") & c("user_id").isNotNull()
                           & c("product_id").isNotNull() & c("event_ts").isNotNull())
    latest = (carts.groupBy(*key)
              .agg(F.max_by(F.struct("event_type", "event_ts", "session_id"),
                            F.struct("event_ts", "event_id")).alias("_last"))
              .where(c("_last.event_type") == "add_to_cart"))
    bought = (lines.where(rules.is_paid(c("payment_status"))).groupBy(*key)
              .agg(F.max("event_ts").alias("_bought_at")))
    left = (latest.join(bought, key, "left")
            .where(c("_bought_at").isNull() | (c("_bought_at") < c("_last.event_ts"))))
    return (left.join(products.select("product_id", "product_name", "base_price"), "product_id", "left")
            .select("user_id", "product_id", c("_last.event_ts").alias("added_at"),
                    c("_last.session_id").alias("session_id"), "product_name", "base_price"))


def order_attribution(orders: DataFrame, activity: DataFrame) -> DataFrame:
    """Each paid order with the buyer's latest visit through a channel other than direct.

    ``orders`` are fact orders with ``order_ts``. The search runs within each user's day first,
    then over one row per user and day, so a user with very many events spreads over their days.
    """
    kept = ["event_id", "order_id", "user_id", "order_ts", "order_total"]
    paid = orders.where(rules.is_paid(c("payment_status"))).select(*kept)
    known = c("user_id").isNotNull() & c("order_ts").isNotNull()
    touches = (activity.where(c("user_id").isNotNull() & c("event_ts").isNotNull() & (c("channel") != "direct"))
               .select("user_id", c("event_ts").alias("_ts"),
                       F.struct("event_ts", "event_id", "channel", "session_id").alias("_touch"))
               .join(paid.where(known).select("user_id").distinct(), "user_id", "left_semi"))  # most visitors never buy
    both = (touches.unionByName(paid.where(known).select("user_id", c("order_ts").alias("_ts"),
                                                         F.struct(*kept).alias("_order")), allowMissingColumns=True)
            .withColumn("_day", F.to_date("_ts")))
    # Rows at the same instant are peers in a range frame: a visit at the order's own instant counts.
    so_far = (Window.partitionBy("user_id", "_day").orderBy("_ts")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    same_day = both.withColumn("_today", F.max("_touch").over(so_far)).where(c("_order").isNotNull())
    days_before = Window.partitionBy("user_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (both.groupBy("user_id", "_day").agg(F.max("_touch").alias("_last"))
               .select("user_id", "_day", F.max("_last").over(days_before).alias("_earlier")))
    found = (same_day.join(earlier, ["user_id", "_day"], "left")
             .select("_order.*", F.coalesce("_today", "_earlier").alias("_t"))
             .select(*kept, F.coalesce("_t.channel", F.lit("direct")).alias("channel"),
                     c("_t.event_ts").alias("touch_ts"), c("_t.session_id").alias("touch_session_id")))
    return found.unionByName(paid.where(~known), allowMissingColumns=True)


def product_pairs(purchases: DataFrame) -> DataFrame:
    """Pairs of products in one paid order, with their lift over independent buying.

    ``purchases`` still hold their ``items``, so baskets and pairs are made without a shuffle.
    """
    ids = F.array_sort(F.array_distinct(F.array_compact("items.product_id")))
    baskets = purchases.where(rules.is_paid(c("payment_status"))).select(ids.alias("_ids")).where(F.size("_ids") > 0)
    single = baskets.select(F.explode("_ids").alias("_id")).groupBy("_id").agg(F.count(F.lit(1)).alias("_n"))
    pairs = (baskets.select("_ids", F.posexplode("_ids").alias("_at", "product_a"))
             .select("product_a", F.explode(F.expr("slice(_ids, _at + 2, size(_ids))")).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets")))
    total = baskets.agg(F.count(F.lit(1)).cast("double")).scalar()
    return (pairs.join(single.select(c("_id").alias("product_a"), c("_n").alias("baskets_a")), "product_a")
            .join(single.select(c("_id").alias("product_b"), c("_n").alias("baskets_b")), "product_b")
            .select("product_a", "product_b", "baskets", "baskets_a", "baskets_b",
                    (c("baskets") * total / (c("baskets_a").cast("double") * c("baskets_b"))).alias("lift")))


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Per month of first paid order and months since: how many of those buyers ordered again."""
    monthly = (orders.where(rules.is_paid(c("payment_status")) & c("user_id").isNotNull() & c("order_date").isNotNull())
               .groupBy("user_id", F.trunc("order_date", "month").alias("_month"))
               .agg(F.sum("order_total").alias("_total")))
    first = F.min("_month").over(Window.partitionBy("user_id"))
    later = (F.year("_month") - F.year("cohort_month")) * 12 + F.month("_month") - F.month("cohort_month")
    cohorts = (monthly.withColumn("cohort_month", first).withColumn("months_later", later)
               .groupBy("cohort_month", "months_later")
               .agg(F.count(F.lit(1)).alias("buyers"), F.sum("_total").cast("decimal(22,2)").alias("revenue")))
    size = F.max(F.when(c("months_later") == 0, c("buyers"))).over(Window.partitionBy("cohort_month"))
    return (cohorts.withColumn("cohort_size", size)
            .select("cohort_month", "months_later", "buyers", "cohort_size",
                    money.pct(c("buyers"), c("cohort_size")).alias("retention_pct"), "revenue"))
