"""Column names, types and vocabularies of the event log and its reports."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine columns of a delivered event log, in delivery order.
LOG_COLUMNS = (
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
)

RAW_LOG_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("category_code", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_session", T.StringType()),
    ]
)

# Typed log produced from CSV deliveries (times parsed, money as decimal).
TYPED_LOG_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("category_code", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("price", T.DecimalType(18, 2)),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_session", T.StringType()),
    ]
)

PRICE_TYPE = T.DecimalType(18, 2)

# The four logged event types, in report order.
EVENT_TYPES = ("view", "cart", "remove_from_cart", "purchase")

# The five count metrics: one per event type, then all typed events.
COUNT_METRICS = (
    "num_views",
    "num_carts",
    "num_remove_from_carts",
    "num_purchases",
    "num_events",
)

# Product attributes that purchases are ranked by.
DIMENSIONS = ("product_id", "brand", "category_code")

# Period grains: calendar day, calendar month, or the whole log.
GRAINS = ("day", "month", "all")
PERIOD_COLUMN = {"day": "date", "month": "month"}
