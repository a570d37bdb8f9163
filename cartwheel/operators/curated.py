"""Curated daily summaries: sales, category performance and funnel traffic.

Inputs are deduplicated, enriched frames; each summary drops rows without a
date and keys on the date, so a single day can be rebuilt and replaced alone.
``within`` adds grouping columns that are functions of the date (the lake's
year/month/day partition columns): a filter on them then prunes the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import money, rules

DAILY_SALES_KEYS = ("date", "country_code", "payment_currency")
CATEGORY_KEYS = ("date", "category", "subcategory")
FUNNEL_KEYS = ("date", "event_type", "country_code", "device_type", "channel")


def daily_sales(purchases: DataFrame, within=()) -> DataFrame:
    """Paid orders per date, country and currency (amounts never mixed across currencies)."""
    c = F.col
    paid = purchases.where(rules.is_paid(c("payment_status")) & c("date").isNotNull())
    gross = money.to_double(money.sum_exact(c("order_total")))
    return (paid.groupBy(*within, *DAILY_SALES_KEYS)
            .agg(F.count("order_id").alias("orders"),
                 gross.alias("gross_revenue"),
                 money.to_double(money.sum_exact(c("discount_amount"))).alias("total_discounts"),
                 gross.alias("net_revenue"),
                 money.to_double(money.avg_exact(c("order_total"))).alias("avg_order_value"),
                 F.count_distinct("user_id").alias("unique_buyers"),
                 F.sum("item_count").cast("bigint").alias("units_sold"),
                 F.count_if(c("is_gift")).alias("gift_orders"))
            .withColumn("processing_date", c("date")))


def category_performance(lines: DataFrame, within=()) -> DataFrame:
    """Paid order lines per date, category and subcategory."""
    c = F.col
    paid = lines.where(rules.is_paid(c("payment_status")) & c("date").isNotNull())
    return (paid.groupBy(*within, *CATEGORY_KEYS)
            .agg(money.to_double(money.sum_exact(c("item_revenue"))).alias("revenue"),
                 F.sum("quantity").cast("bigint").alias("units_sold"),
                 F.count_distinct("order_id").alias("orders_with_category"),
                 money.to_double(money.avg_exact(c("discount_pct"))).alias("avg_discount_pct"),
                 F.count_distinct("user_id").alias("unique_buyers"))
            .withColumn("processing_date", c("date")))


def funnel_metrics(activity: DataFrame, within=()) -> DataFrame:
    """Funnel-step traffic per date, step, country, device and channel.

    ``bounce_rate`` divides bounce events by distinct sessions, so it can exceed 1.
    """
    c = F.col
    steps = activity.where(c("date").isNotNull() & c("event_type").isin(*rules.FUNNEL_STEPS))
    return (steps.groupBy(*within, *FUNNEL_KEYS)
            .agg(F.count(F.lit(1)).alias("event_count"),
                 F.count_distinct("session_id").alias("sessions"),
                 F.count_distinct("user_id").alias("users"),
                 F.avg("session_duration_sec").alias("avg_session_sec"),
                 F.count_if(c("is_bounce")).alias("bounces"))
            .withColumn("bounce_rate", F.try_divide(c("bounces").cast("double"),
                                                    F.nullif(c("sessions"), F.lit(0))))
            .select(*within, *FUNNEL_KEYS, "event_count", "sessions", "users", "avg_session_sec",
                    "bounces", "bounce_rate", c("date").alias("processing_date")))
