"""Flatten and enrich decoded events into the processed tables.

One ``select`` per table so Catalyst sees a single projection: nested struct
fields that a later step does not use are pruned at the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import eventtime, rules
from ..sources import schemas

_ACTIVITY_KEEP = [n for n, _ in schemas.ACTIVITY_FIELDS if n not in ("timestamp", "device", "geo")]
_PURCHASE_KEEP = [n for n, _ in schemas.PURCHASE_FIELDS
                  if n not in ("timestamp", "payment", "device", "geo")]
_POSITION = [n for n, _ in schemas.LOG_POSITION]


def enrich_activity(events: DataFrame) -> DataFrame:
    """Processed ``user_activity``: event-time parts, channel, session value, device and geo.

    Keeps every wire column except ``timestamp``, ``device`` and ``geo``.
    """
    ts = eventtime.event_time(F.col("timestamp"))
    c = F.col
    return events.select(
        *_ACTIVITY_KEEP, *_POSITION, *eventtime.time_parts(ts),
        rules.channel(c("referrer")).alias("channel"),
        rules.high_value_session(c("session_duration_sec"), c("page_views_in_session"),
                                 c("is_bounce")).alias("is_high_value_session"),
        c("device.device_type").alias("device_type"), c("device.os").alias("os"),
        c("device.browser").alias("browser"), c("geo.country").alias("country"),
        c("geo.country_code").alias("country_code"), c("geo.city").alias("city"),
    )


def enrich_purchases(events: DataFrame) -> DataFrame:
    """Processed ``purchases``: event-time parts, effective discount, order size,
    payment, device and geo. ``items`` stays as stored."""
    ts = eventtime.event_time(F.col("timestamp"))
    c = F.col
    return events.select(
        *_PURCHASE_KEEP, *_POSITION, *eventtime.time_parts(ts),
        rules.effective_discount(c("discount_amount"), c("subtotal")).alias("effective_discount_pct"),
        rules.order_size(c("order_total")).alias("order_size"),
        c("payment.method").alias("payment_method"), c("payment.status").alias("payment_status"),
        c("payment.currency").alias("payment_currency"),
        c("payment.transaction_id").alias("transaction_id"),
        c("device.device_type").alias("device_type"), c("geo.country").alias("country"),
        c("geo.country_code").alias("country_code"), c("geo.city").alias("city"),
    )


# Order-level columns carried onto every order line.
ORDER_LINE_ORDER_COLUMNS = ("event_id", "order_id", "user_id", "date", "payment_status",
                            "payment_currency", "country_code")
LINE_COLUMNS = ("line_no", "product_id", "product_name", "category", "subcategory", "brand",
                "sku", "unit_price", "quantity", "discount_pct", "item_revenue")


def explode_lines(purchases: DataFrame, carry: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """One row per element of ``items`` with its 0-based position as ``line_no``.

    ``carry`` names the order columns to copy (default: every column but ``items``).
    Empty or NULL arrays give no rows; a product on two lines gives two rows.
    """
    keep = [n for n in purchases.columns if n != "items"] if carry is None else list(carry)
    exploded = purchases.select(*keep, F.posexplode("items").alias("line_no", "line"))
    return exploded.select(
        *keep, F.col("line_no").cast("int").alias("line_no"),
        *[F.col(f"line.{n}").alias(n) for n in
          ("product_id", "product_name", "category", "subcategory", "brand", "sku")],
        F.col("line.price").alias("unit_price"), F.col("line.quantity").alias("quantity"),
        F.col("line.discount_pct").alias("discount_pct"),
        F.col("line.final_price").alias("item_revenue"),
    )


def order_items(enriched_purchases: DataFrame, carry=ORDER_LINE_ORDER_COLUMNS) -> DataFrame:
    """Processed ``order_items``: one row per order line with the order's key columns."""
    return explode_lines(enriched_purchases, carry)
