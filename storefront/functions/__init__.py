"""Scalar column functions: event time parsing, period keys, type flags."""

from storefront.functions.events import (
    count_aggregates,
    is_type,
    metric_name,
    price_decimal,
    purchase_price,
    sum_aggregates,
    type_flag,
    type_flags,
)
from storefront.functions.time import (
    day_key,
    month_key,
    month_start,
    parse_event_time,
    period_key,
)

__all__ = [
    "count_aggregates",
    "day_key",
    "is_type",
    "metric_name",
    "month_key",
    "month_start",
    "parse_event_time",
    "period_key",
    "price_decimal",
    "purchase_price",
    "sum_aggregates",
    "type_flag",
    "type_flags",
]
