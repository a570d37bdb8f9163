"""Fixed wire schemas of the two event types.

Ingest never infers a schema: every reader and decoder uses these. Each field
is nullable on decode; which fields an event *must* carry is decided by the
validator (``operators.validate``), not by the schema.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()


def _struct(fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DEVICE_FIELDS = [("device_type", S), ("os", S), ("browser", S), ("app_version", S),
                 ("screen_resolution", S)]
GEO_FIELDS = [("country", S), ("country_code", S), ("city", S), ("state", S),
              ("latitude", D), ("longitude", D), ("timezone", S)]
ITEM_FIELDS = [("product_id", S), ("product_name", S), ("category", S), ("subcategory", S),
               ("brand", S), ("sku", S), ("price", D), ("quantity", I), ("discount_pct", D),
               ("final_price", D)]
PAYMENT_FIELDS = [("method", S), ("provider", S), ("last_four", S), ("transaction_id", S),
                  ("currency", S), ("status", S)]

DEVICE = _struct(DEVICE_FIELDS)
GEO = _struct(GEO_FIELDS)
ITEM = _struct(ITEM_FIELDS)
ITEMS = T.ArrayType(ITEM, True)
PAYMENT = _struct(PAYMENT_FIELDS)

# Activity event, in wire order (19 fields).
ACTIVITY_FIELDS = [
    ("event_id", S), ("event_type", S), ("timestamp", S), ("user_id", S), ("session_id", S),
    ("anonymous", B), ("user_segment", S), ("account_age_days", I), ("page_url", S),
    ("referrer", S), ("search_query", S), ("product_id", S), ("category", S),
    ("session_duration_sec", I), ("page_views_in_session", I), ("is_bounce", B),
    ("device", DEVICE), ("geo", GEO), ("ab_test_variant", S),
]

# Purchase event, in wire order (23 fields).
PURCHASE_FIELDS = [
    ("event_id", S), ("event_type", S), ("timestamp", S), ("user_id", S), ("session_id", S),
    ("order_id", S), ("items", ITEMS), ("item_count", I), ("subtotal", D), ("tax", D),
    ("shipping_cost", D), ("discount_amount", D), ("order_total", D), ("coupon_code", S),
    ("shipping_method", S), ("estimated_delivery_days", I), ("warehouse_id", S),
    ("is_gift", B), ("payment", PAYMENT), ("device", DEVICE), ("geo", GEO),
    ("customer_order_count", I), ("customer_total_spend", D),
]

ACTIVITY = _struct(ACTIVITY_FIELDS)
PURCHASE = _struct(PURCHASE_FIELDS)

# Log position carried by every landed or decoded event.
LOG_POSITION = [("kafka_partition", I), ("kafka_offset", L)]

ACTIVITY_LANDED = _struct(ACTIVITY_FIELDS + LOG_POSITION)
PURCHASE_LANDED = _struct(PURCHASE_FIELDS + LOG_POSITION)

# Raw log record as a message broker delivers it.
FEED = _struct([("topic", S), ("kafka_partition", I), ("kafka_offset", L),
                ("key", T.BinaryType()), ("value", T.BinaryType()),
                ("broker_ts", T.TimestampType())])

# Optional (nullable by contract) top-level fields; all others are required.
ACTIVITY_OPTIONAL = ("user_segment", "account_age_days", "referrer", "search_query",
                     "product_id", "category", "ab_test_variant")
PURCHASE_OPTIONAL = ("coupon_code",)
PAYMENT_OPTIONAL = ("last_four",)

TOPIC_ACTIVITY = "user_activity"
TOPIC_PURCHASES = "purchases"
