"""The fourteen business reports.

Each report is a function of enriched frames (or curated summaries) and an
``as_of`` date that replaces "today", so results are reproducible. Frames
may come straight from the landed tables or from the date-partitioned lake,
where the date bounds choose the folders that are read (see ``flow``).

Large inputs are aggregated *before* they are joined: a report that needs a
user's segment first reduces the orders to one row per user, and top-k
reports pick their winners before describing them, so joins only ever see
reduced inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import money, rules
from ..functions.eventtime import in_month_of, since
from ..operators import warehouse
from ..session import checkpoint_root

DEFAULT_AS_OF = "2026-11-30"

c = F.col


def r2(x):
    """Rounded half away from zero to 2 decimals."""
    return money.round_half_up(x, 2)


def r1(x):
    """Rounded half away from zero to 1 decimal."""
    return money.round_half_up(x, 1)


def _paid(df: DataFrame) -> DataFrame:
    return df.where(rules.is_paid(c("payment_status")))


def daily_revenue_trend(purchases: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Paid revenue, orders, buyers and units per day, country and currency."""
    rows = _paid(purchases).where(since("date", as_of, days))
    return (rows.groupBy("date", "country_code", "payment_currency")
            .agg(F.count_distinct("order_id").alias("orders"),
                 r2(money.sum_exact(c("order_total"))).alias("gross_revenue"),
                 money.mean(c("order_total"), 2).alias("avg_order_value"),
                 F.count_distinct("user_id").alias("unique_buyers"),
                 F.sum("item_count").cast("bigint").alias("units_sold"))
            .orderBy(c("date").desc(), c("gross_revenue").desc_nulls_last(),
                     c("country_code").asc_nulls_first(), c("payment_currency").asc_nulls_first()))


def top_products(lines: DataFrame, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """The k products with the highest paid line revenue in the month of ``as_of``."""
    keys = ["product_id", "product_name", "category", "brand"]
    rows = _paid(lines).where(in_month_of("date", as_of))
    return (rows.groupBy(*keys)
            .agg(F.sum("quantity").cast("bigint").alias("total_units_sold"),
                 r2(money.sum_exact(c("item_revenue"))).alias("total_revenue"),
                 money.mean(c("unit_price"), 2).alias("avg_unit_price"),
                 money.mean(c("discount_pct"), 1, times=100).alias("avg_discount_pct"))
            .orderBy(c("total_revenue").desc_nulls_last(), *[c(k_).asc_nulls_first() for k_ in keys])
            .limit(k))


def conversion_funnel(activity: DataFrame, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Distinct sessions per funnel step and day, with step-to-step rates.

    Sessions are first reduced to distinct (date, step, session) - combined
    map-side - and only the per-day counts are pivoted.
    """
    steps = activity.where(since("date", as_of, days) & c("event_type").isin(*rules.FUNNEL_STEPS))
    per_step = (steps.groupBy("date", "event_type")
                .agg(F.count_distinct("session_id").alias("n")))
    names = ["page_views", "product_views", "add_to_cart", "checkout_start"]
    wide = per_step.groupBy("date").agg(
        *[F.max(F.when(c("event_type") == step, c("n"))).alias(name)
          for step, name in zip(rules.FUNNEL_STEPS, names)])
    return (wide.select("date", *names,
                        money.pct(c("product_views"), c("page_views")).alias("page_to_pdp_pct"),
                        money.pct(c("add_to_cart"), c("product_views")).alias("pdp_to_cart_pct"),
                        money.pct(c("checkout_start"), c("add_to_cart")).alias("cart_to_checkout_pct"))
            .orderBy(c("date").desc()))


def revenue_by_device_channel(purchases: DataFrame, activity: DataFrame, as_of=DEFAULT_AS_OF,
                              days: int = 14) -> DataFrame:
    """Paid revenue by the order's device and the channel of its session's checkouts.

    An order counts once per matching checkout row. Checkouts are first
    reduced to (session, channel, multiplicity), so the join never sees the
    repeated checkout rows of a long session.
    """
    orders = (_paid(purchases).where(since("date", as_of, days) & c("session_id").isNotNull())
              .select("session_id", "order_id", "device_type", "order_total"))
    checkouts = (activity.where((c("event_type") == "checkout_start") & c("session_id").isNotNull())
                 .groupBy("session_id", "channel").agg(F.count(F.lit(1)).alias("_n")))
    pairs = orders.join(checkouts, "session_id", "inner")
    total = money.exact(c("order_total")) * c("_n")
    return (pairs.groupBy("device_type", "channel")
            .agg(F.count_distinct("order_id").alias("orders"),
                 r2(F.sum(total)).alias("revenue"),
                 money.ratio(F.sum(total), F.sum(F.when(c("order_total").isNotNull(), c("_n"))), 2)
                 .alias("avg_order_value"))
            .orderBy(c("revenue").desc_nulls_last(), c("device_type").asc_nulls_first(),
                     c("channel").asc_nulls_first()))


def customer_segments(purchases: DataFrame, users: DataFrame, as_of=DEFAULT_AS_OF,
                      days: int = 30) -> DataFrame:
    """Paid orders of the last ``days`` by the buyer's current segment (``users`` is dim_user).

    Orders are reduced to one row per buyer before the join with the user
    dimension; means stay per order by carrying sums and counts.
    """
    per_buyer = (_paid(purchases).where(since("date", as_of, days))
                 .groupBy("user_id")
                 .agg(F.sum("customer_order_count").alias("_coc_sum"),
                      F.count("customer_order_count").alias("_coc_n"),
                      money.sum_exact(c("customer_total_spend")).alias("_ltv_sum"),
                      F.count("customer_total_spend").alias("_ltv_n"),
                      money.sum_exact(c("order_total")).alias("_rev")))
    seg = per_buyer.join(users.select("user_id", "user_segment"), "user_id", "left")
    return (seg.groupBy("user_segment")
            .agg(F.count("user_id").alias("user_count"),
                 money.ratio(F.sum("_coc_sum"), F.sum("_coc_n"), 1).alias("avg_orders"),
                 money.ratio(F.sum("_ltv_sum"), F.sum("_ltv_n"), 2).alias("avg_ltv"),
                 r2(F.sum("_rev")).alias("segment_revenue"))
            .orderBy(c("segment_revenue").desc_nulls_last(), c("user_segment").asc_nulls_first()))


def payment_methods(purchases: DataFrame, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Orders of every status by method and currency: successes, failures and paid revenue."""
    rows = purchases.where(since("date", as_of, days))
    paid = rules.is_paid(c("payment_status"))
    return (rows.groupBy("payment_method", "payment_currency")
            .agg(F.count("order_id").alias("total_orders"),
                 F.count_if(paid).alias("successful"),
                 F.count_if(c("payment_status") == "failed").alias("failed"),
                 money.sum_exact(F.when(paid, c("order_total"))).alias("_rev"))
            .select("payment_method", "payment_currency", "total_orders", "successful", "failed",
                    money.pct(c("failed"), c("total_orders")).alias("failure_rate_pct"),
                    F.coalesce(r2(c("_rev")), F.lit(0.0)).alias("gross_revenue"))
            .orderBy(c("gross_revenue").desc(), c("payment_method").asc_nulls_first(),
                     c("payment_currency").asc_nulls_first()))


def geo_revenue(purchases: DataFrame, as_of=DEFAULT_AS_OF, k: int = 50) -> DataFrame:
    """The k (country, city) groups with the highest paid revenue in the month of ``as_of``."""
    keys = ["country", "country_code", "city"]
    rows = _paid(purchases).where(in_month_of("date", as_of))
    return (rows.groupBy(*keys)
            .agg(F.count_distinct("order_id").alias("orders"),
                 r2(money.sum_exact(c("order_total"))).alias("revenue"),
                 F.count_distinct("user_id").alias("buyers"),
                 money.mean(c("order_total"), 2).alias("avg_order_value"))
            .orderBy(c("revenue").desc_nulls_last(), *[c(k_).asc_nulls_first() for k_ in keys])
            .limit(k))


def hourly_traffic(activity: DataFrame, as_of=DEFAULT_AS_OF, days: int = 2) -> DataFrame:
    """Events, sessions, users and mean session minutes per date, hour and event type."""
    rows = activity.where(since("date", as_of, days))
    return (rows.groupBy("date", "hour", "event_type")
            .agg(F.count("event_id").alias("events"),
                 F.count_distinct("session_id").alias("sessions"),
                 F.count_distinct("user_id").alias("users"),
                 money.mean(c("session_duration_sec"), 2, per=60).alias("avg_session_min"))
            .orderBy(c("date").desc(), c("hour").desc_nulls_last(), c("events").desc(),
                     c("event_type").asc_nulls_first()))


def coupon_effectiveness(purchases: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30,
                         min_orders: int = 5) -> DataFrame:
    """Coupons used on more than ``min_orders`` distinct paid orders, with discount figures."""
    rows = _paid(purchases).where(since("date", as_of, days) & c("coupon_code").isNotNull())
    return (rows.groupBy("coupon_code")
            .agg(F.count_distinct("order_id").alias("orders_used"),
                 money.mean(c("discount_amount"), 2).alias("avg_discount"),
                 r1(F.avg("effective_discount_pct") * 100).alias("avg_discount_pct"),
                 r2(money.sum_exact(c("order_total"))).alias("total_revenue_after_discount"),
                 r2(money.sum_exact(c("subtotal"))).alias("total_pre_discount_revenue"))
            .where(c("orders_used") > min_orders)
            .orderBy(c("total_revenue_after_discount").desc_nulls_last(), c("coupon_code")))


def ab_test_results(activity: DataFrame, as_of=DEFAULT_AS_OF, days: int = 14) -> DataFrame:
    """Sessions, users and add-to-cart rate per A/B variant (no significance test)."""
    rows = activity.where(since("date", as_of, days) & c("ab_test_variant").isNotNull())
    return (rows.groupBy("ab_test_variant")
            .agg(F.count_distinct("session_id").alias("sessions"),
                 F.count_distinct("user_id").alias("users"),
                 F.count_if(c("event_type") == "add_to_cart").alias("add_to_cart_events"))
            .withColumn("add_to_cart_rate_pct", money.pct(c("add_to_cart_events"), c("sessions")))
            .orderBy(c("add_to_cart_rate_pct").desc_nulls_last(), c("ab_test_variant")))


def revenue_growth(daily_sales: DataFrame, as_of=DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Daily paid revenue with growth against the previous date present.

    The lag runs over at most ``days + 1`` aggregated rows, so its single
    window partition is bounded.
    """
    per_day = (daily_sales.where(since("date", as_of, days))
               .groupBy("date")
               .agg(money.sum_exact(c("gross_revenue")).alias("_rev"),
                    F.sum("orders").cast("bigint").alias("daily_orders")))
    prev = F.lag("_rev").over(Window.orderBy("date"))
    return (per_day.select("date", "_rev", "daily_orders", prev.alias("_prev"))
            .select("date", money.to_double(c("_rev")).alias("daily_revenue"), "daily_orders",
                    money.to_double(c("_prev")).alias("prev_day_revenue"),
                    money.pct(c("_rev") - c("_prev"), c("_prev")).alias("revenue_growth_pct"))
            .orderBy("date"))


def month_over_month(daily_sales: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Month-to-date revenue and orders against the whole previous month, as one row.

    One pass with conditional sums instead of joining two one-row aggregates.
    """
    this_month, last_month = in_month_of("date", as_of), in_month_of("date", as_of, 1)
    agg = daily_sales.agg(
        money.sum_exact(F.when(this_month, c("gross_revenue"))).alias("_mtd"),
        F.sum(F.when(this_month, c("orders"))).cast("bigint").alias("mtd_orders"),
        money.sum_exact(F.when(last_month, c("gross_revenue"))).alias("_prev"))
    return agg.select(money.to_double(c("_mtd")).alias("mtd_revenue"), "mtd_orders",
                      money.to_double(c("_prev")).alias("prev_month_revenue"),
                      money.pct(c("_mtd") - c("_prev"), c("_prev")).alias("mom_growth_pct"))


def _top_spenders(orders: DataFrame, as_of, days: int, k: int) -> DataFrame:
    per_user = (orders.where(rules.is_paid(c("payment_status")) & since("order_date", as_of, days))
                .groupBy("user_id")
                .agg(F.count_distinct("order_id").alias("order_count"),
                     F.sum("order_total").alias("total_spend"),
                     F.avg("order_total").cast("double").alias("avg_order_value"),
                     F.min("order_date").alias("first_order_date"),
                     F.max("order_date").alias("last_order_date")))
    checkpoint_root(orders.sparkSession)
    # k rows, used twice (as the result and as the ids to describe): checkpointed so
    # the spend ranking over all orders runs once.
    return (per_user.orderBy(c("total_spend").desc_nulls_last(), c("user_id").asc_nulls_first())
            .limit(k).checkpoint())


def _described(winners: DataFrame, users: DataFrame) -> DataFrame:
    out = winners.join(F.broadcast(users.select("user_id", "user_segment", "country_code")), "user_id", "left")
    return (out.select("user_id", "user_segment", "country_code", "order_count", "total_spend",
                       "avg_order_value", "first_order_date", "last_order_date",
                       F.datediff("last_order_date", "first_order_date").alias("customer_lifespan_days"))
            .orderBy(c("total_spend").desc_nulls_last(), c("user_id").asc_nulls_first()))


def top_customers(orders: DataFrame, activity: DataFrame, as_of=DEFAULT_AS_OF, days: int = 90,
                  k: int = 100) -> DataFrame:
    """The k buyers with the highest paid spend (``orders`` is fact_orders).

    Spend is ranked per user first; only the k winners are then described
    from the activity stream, through a broadcast of exactly k ids, so the
    user dimension is never built for everyone.
    """
    winners = _top_spenders(orders, as_of, days, k)
    ids = winners.select("user_id").where(c("user_id").isNotNull())
    return _described(winners, warehouse.dim_user(activity.join(F.broadcast(ids), "user_id", "left_semi")))


def top_customers_of(orders: DataFrame, users: DataFrame, as_of=DEFAULT_AS_OF, days: int = 90, k: int = 100) -> DataFrame:
    """The same report with a stored user dimension."""
    winners = _top_spenders(orders, as_of, days, k)
    return _described(winners, users.join(F.broadcast(winners.select("user_id")), "user_id", "left_semi"))


def category_share(category_performance: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Category revenue with its share of the total and its mean daily discount."""
    per_cat = (category_performance.where(since("date", as_of, days))
               .groupBy("category")
               .agg(money.sum_exact(c("revenue")).alias("_rev"),
                    F.sum("units_sold").cast("bigint").alias("units_sold"),
                    F.avg("avg_discount_pct").alias("_disc")))
    # The grand total spans one row per category: a bounded, single-partition window.
    total = F.sum("_rev").over(Window.partitionBy())
    return (per_cat.select("category", money.to_double(c("_rev")).alias("category_revenue"),
                           "units_sold", money.pct(c("_rev"), total).alias("revenue_share_pct"),
                           r1(c("_disc") * 100).alias("avg_discount_pct"))
            .orderBy(c("category_revenue").desc_nulls_last(), c("category").asc_nulls_first()))
