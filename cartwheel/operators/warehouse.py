"""Star schema: dimensions, facts and the conformed daily summaries.

Dimensions keep the *latest* description of each key with ``max_by`` over a
ranking struct. It is an aggregate, so rows of a very active key (a bot user,
a best-selling product) are combined map-side and never pile up in one task.

A count or amount too large for its declared type stops the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import eventtime, money


def _latest(ts: Column, event_id: Column, *more: Column) -> Column:
    """Ranking of a describing row: rows lacking event time or id rank below all others.

    Copies of one event can differ in content; the one first in the log wins.
    """
    return F.struct((ts.isNotNull() & event_id.isNotNull()).alias("_ok"), ts.alias("_ts"),
                    event_id.alias("_id"), *more, (-F.col("kafka_partition")).alias("_partition"),
                    (-F.col("kafka_offset")).alias("_offset"))


def dim_user(activity: DataFrame) -> DataFrame:
    """One row per user seen in activity, described by the user's latest event.

    ``activity`` is enriched (``event_ts``, ``country_code``, ``city`` flat).
    """
    c = F.col
    return (activity.where(c("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.max_by(F.struct("user_segment", "account_age_days", "country_code", "city"),
                          _latest(c("event_ts"), c("event_id"))).alias("_u"))
            .select("user_id", "_u.user_segment", "_u.account_age_days", "_u.country_code",
                    "_u.city"))


def dim_product(lines: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """One row per product seen in order lines, described by its latest line.

    ``lines`` carries ``event_ts``, ``event_id`` and ``line_no`` of each line.
    """
    c = F.col
    loaded_at = loaded_at if loaded_at is not None else F.current_timestamp()
    latest = (lines.where(c("product_id").isNotNull())
              .groupBy("product_id")
              .agg(F.max_by(F.struct("product_name", "category", "subcategory", "brand", "sku",
                                     c("unit_price").alias("price")),
                            _latest(c("event_ts"), c("event_id"), c("line_no"))).alias("_p")))
    return latest.select("product_id", "_p.product_name", "_p.category", "_p.subcategory",
                         "_p.brand", "_p.sku",
                         money.to_cents(c("_p.price"), 10).alias("base_price"),
                         loaded_at.alias("created_at"), loaded_at.alias("updated_at"))


def dim_date(dates: DataFrame) -> DataFrame:
    """Calendar rows from the least to the greatest ``date``; ISO weeks, Monday = 1.

    Without any date there are no rows.
    """
    c = F.col
    days = (dates.agg(F.min("date").alias("_from"), F.max("date").alias("_to"))
            .select(F.explode(F.sequence("_from", "_to")).alias("d")))
    return days.select(
        eventtime.date_key(c("d")).alias("date_key"), c("d").alias("full_date"),
        F.year("d").cast("smallint").alias("year"), F.quarter("d").cast("smallint").alias("quarter"),
        F.month("d").cast("smallint").alias("month"), F.date_format("d", "MMMM").alias("month_name"),
        F.weekofyear("d").cast("smallint").alias("week_of_year"),
        F.dayofmonth("d").cast("smallint").alias("day_of_month"),
        (F.weekday("d") + 1).cast("smallint").alias("day_of_week"),
        F.date_format("d", "EEEE").alias("day_name"),
        (F.weekday("d") >= 5).alias("is_weekend"))


FACT_ORDER_COLUMNS = ("event_id", "order_id", "user_id", "session_id", "order_date", "date_key",
                      "item_count", "subtotal", "tax", "shipping_cost", "discount_amount",
                      "order_total", "coupon_code", "shipping_method", "warehouse_id", "is_gift",
                      "payment_method", "payment_status", "payment_currency", "transaction_id",
                      "device_type", "country_code", "city", "order_size",
                      "customer_order_count", "customer_total_spend")


def fact_orders(purchases: DataFrame) -> DataFrame:
    """Deduplicated, enriched purchases of every status with decimal money."""
    c = F.col
    money_types = {"subtotal": 12, "tax": 10, "shipping_cost": 10, "discount_amount": 10,
                   "order_total": 12, "customer_total_spend": 14}
    cols = []
    for name in FACT_ORDER_COLUMNS:
        if name == "order_date":
            cols.append(c("date").alias("order_date"))
        elif name == "date_key":
            cols.append(eventtime.date_key(c("date")).alias("date_key"))
        elif name in money_types:
            cols.append(money.to_cents(c(name), money_types[name]).alias(name))
        else:
            cols.append(c(name))
    return purchases.select(*cols)


FACT_ITEM_COLUMNS = ("item_surrogate_key", "event_id", "line_no", "order_id", "user_id",
                     "order_date", "date_key", "product_id", "sku", "category", "subcategory",
                     "brand", "unit_price", "quantity", "discount_pct", "item_revenue",
                     "payment_status", "country_code")


def surrogate_key(partition: Column, offset: Column, line_no: Column) -> Column:
    """Key of an order line from its record's log position: unique, and the same on every rebuild.

    It holds 11 bits of partition, 40 of offset and 12 of line; a value that doesn't fit is an error.
    """
    fits = (partition.between(0, (1 << 11) - 1) & offset.between(0, (1 << 40) - 1)
            & line_no.between(0, (1 << 12) - 1))
    key = partition.cast("bigint") * F.lit(1 << 52) + offset * F.lit(1 << 12) + line_no
    return F.when(fits, key).otherwise(F.raise_error(F.lit("log position or line too large for a line key")).cast("bigint"))


def fact_order_items(lines: DataFrame) -> DataFrame:
    """Deduplicated order lines with a surrogate key and decimal amounts."""
    c = F.col
    return lines.select(
        surrogate_key(c("kafka_partition"), c("kafka_offset"), c("line_no")).alias("item_surrogate_key"),
        "event_id", "line_no", "order_id", "user_id", c("date").alias("order_date"),
        eventtime.date_key(c("date")).alias("date_key"), "product_id", "sku", "category",
        "subcategory", "brand", money.to_cents(c("unit_price"), 10).alias("unit_price"),
        "quantity",
        F.round(c("discount_pct").cast("decimal(38,10)"), 4).cast("decimal(5,4)").alias("discount_pct"),
        money.to_cents(c("item_revenue"), 12).alias("item_revenue"), "payment_status",
        "country_code")


FACT_ACTIVITY_COLUMNS = ("event_id", "event_type", "event_ts", "date_key", "user_id",
                         "session_id", "anonymous", "user_segment", "page_url", "referrer",
                         "search_query", "product_id", "category", "session_duration_sec",
                         "page_views_in_session", "is_bounce", "is_high_value_session",
                         "channel", "device_type", "os", "browser", "country_code", "city",
                         "ab_test_variant")


def fact_user_activity(activity: DataFrame) -> DataFrame:
    """Deduplicated, enriched activity with a date key."""
    return activity.select(*[eventtime.date_key(F.col("date")).alias(n) if n == "date_key"
                             else F.col(n) for n in FACT_ACTIVITY_COLUMNS])


def conform_daily_sales(daily: DataFrame) -> DataFrame:
    """Warehouse types for daily sales: int counts, decimal money rounded half up."""
    c = F.col
    return daily.select(
        "date", "country_code", "payment_currency", c("orders").cast("int").alias("orders"),
        money.to_cents(c("gross_revenue"), 14).alias("gross_revenue"),
        money.to_cents(c("total_discounts"), 14).alias("total_discounts"),
        money.to_cents(c("net_revenue"), 14).alias("net_revenue"),
        money.to_cents(c("avg_order_value"), 10).alias("avg_order_value"),
        c("unique_buyers").cast("int").alias("unique_buyers"),
        c("units_sold").cast("int").alias("units_sold"),
        c("gift_orders").cast("int").alias("gift_orders"), "processing_date")


def conform_category_performance(cat: DataFrame) -> DataFrame:
    c = F.col
    return cat.select(
        "date", "category", "subcategory", money.to_cents(c("revenue"), 14).alias("revenue"),
        c("units_sold").cast("int").alias("units_sold"),
        c("orders_with_category").cast("int").alias("orders_with_category"),
        F.round(c("avg_discount_pct").cast("decimal(38,10)"), 4).cast("decimal(5,4)")
        .alias("avg_discount_pct"),
        c("unique_buyers").cast("int").alias("unique_buyers"), "processing_date")


def conform_funnel_metrics(funnel: DataFrame) -> DataFrame:
    c = F.col
    return funnel.select(
        "date", "event_type", "country_code", "device_type", "channel",
        c("event_count").cast("int").alias("event_count"),
        c("sessions").cast("int").alias("sessions"), c("users").cast("int").alias("users"),
        money.to_cents(c("avg_session_sec"), 10).alias("avg_session_sec"),
        c("bounces").cast("int").alias("bounces"),
        F.round(c("bounce_rate").cast("decimal(38,10)"), 4).cast("decimal(12,4)")
        .alias("bounce_rate"), "processing_date")


def upsert_products(existing: DataFrame, current: DataFrame) -> DataFrame:
    """Merge the current product dimension into the stored one.

    Known products take the current description and keep their earliest
    ``created_at``; new products are inserted; products absent from
    ``current`` stay exactly as stored, duplicates included.
    """
    c = F.col
    first_seen = existing.groupBy("product_id").agg(F.min("created_at").alias("_created"))
    updated = (current.join(first_seen, "product_id", "left")
               .select("product_id", "product_name", "category", "subcategory", "brand", "sku",
                       "base_price", F.coalesce(c("_created"), c("created_at")).alias("created_at"),
                       "updated_at"))
    kept = existing.join(current.select("product_id"), "product_id", "left_anti")
    return kept.select(*updated.columns).unionByName(updated)
