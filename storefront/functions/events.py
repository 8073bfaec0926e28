"""Column functions over event types, counts and money."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storefront.schema import COUNT_METRICS, EVENT_TYPES, PRICE_TYPE


def metric_name(event_type: str) -> str:
    """Count column of an event type: ``view`` -> ``num_views``."""
    return f"num_{event_type}s"


def is_type(event_type: str, column: str = "event_type") -> Column:
    """True when the event type equals ``event_type`` exactly.

    Case and surrounding spaces matter: ``Purchase`` and `` view`` are other
    types.  NULL types give false.
    """
    return F.coalesce(F.col(column) == F.lit(event_type), F.lit(False))


def type_flag(event_type: str, column: str = "event_type") -> Column:
    """0/1 indicator of an exact event type match."""
    return F.when(is_type(event_type, column), F.lit(1)).otherwise(F.lit(0))


def type_flags(df, types=EVENT_TYPES, column: str = "event_type"):
    """Add one ``is_<type>`` 0/1 column per event type."""
    return df.select(
        F.col(column), *[type_flag(t, column).alias(f"is_{t}") for t in types]
    )


def count_aggregates(types=EVENT_TYPES, column: str = "event_type") -> list[Column]:
    """Aggregates of the five count metrics.

    One count per exact event type, then ``num_events``: the number of rows
    with any non-NULL type, so unknown types count there and NULL types do not.
    """
    per_type = [F.count_if(is_type(t, column)).alias(metric_name(t)) for t in types]
    return per_type + [F.count(column).alias("num_events")]


def sum_aggregates(metrics=COUNT_METRICS) -> list[Column]:
    """Roll finer count rows up to a coarser grain by summing each metric."""
    return [F.sum(m).cast("bigint").alias(m) for m in metrics]


def price_decimal(column: str = "price", scale: int = 2) -> Column:
    """Money as a fixed-point decimal so sums are exact and order independent.

    A value that does not fit becomes NULL instead of failing the job.
    """
    target = PRICE_TYPE if scale == 2 else f"decimal(18,{scale})"
    return F.col(column).try_cast(target)


def purchase_price(column: str = "price") -> Column:
    """The price of purchase rows, NULL on every other row."""
    return F.when(is_type("purchase"), F.col(column))
