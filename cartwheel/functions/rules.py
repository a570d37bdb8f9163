"""Business rules as column expressions: channel, session value, discounts, order size."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PAID_STATUS = "success"

# Funnel steps in order, as the curated funnel and the conversion report use them.
FUNNEL_STEPS = ("page_view", "product_view", "add_to_cart", "checkout_start")


def channel(referrer: Column) -> Column:
    """Marketing channel of a referrer: first matching rule wins, case-sensitive."""
    return (F.when(referrer.contains("google") | referrer.contains("bing"), "organic_search")
            .when(referrer.contains("facebook") | referrer.contains("instagram")
                  | referrer.contains("youtube"), "social")
            .when(referrer == "email_campaign", "email")
            .when(referrer.isNull(), "direct")
            .otherwise("referral"))


def high_value_session(duration: Column, page_views: Column, bounce: Column) -> Column:
    """Long, deep, non-bounce session; SQL three-valued AND."""
    return (duration > 300) & (page_views > 5) & ~bounce


def effective_discount(discount: Column, subtotal: Column) -> Column:
    """Order discount as a fraction of the subtotal; 0.0 without a positive subtotal."""
    return F.when(subtotal > 0, discount / subtotal).otherwise(F.lit(0.0))


def order_size(total: Column) -> Column:
    """Size band of an order total; NULL totals fall through to 'whale'."""
    return (F.when(total < 50, "small").when(total < 200, "medium")
            .when(total < 500, "large").otherwise("whale"))


def is_paid(status: Column) -> Column:
    """Paid means the payment status is exactly 'success' (case and spaces count)."""
    return status == PAID_STATUS
