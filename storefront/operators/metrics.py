"""Aggregations of the event log: counts, turnover, spending, purchases.

Every function is one hash aggregate that Spark splits into a map-side
partial step and a final step, so the shuffle carries at most one row per key
and map partition.  Hot keys (a bot user, a popular day) are therefore
combined before they reach the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefront.functions.events import count_aggregates, sum_aggregates
from storefront.schema import COUNT_METRICS, DIMENSIONS, PERIOD_COLUMN


def period_columns(grain: str) -> list[str]:
    """Grouping columns of a grain: ``date``, ``month`` or none for ``all``."""
    if grain == "all":
        return []
    try:
        return [PERIOD_COLUMN[grain]]
    except KeyError:
        raise ValueError(f"unknown grain {grain!r}; use day, month or all") from None


def purchases(log: DataFrame) -> DataFrame:
    """Rows whose event type is exactly ``purchase``."""
    return log.where(F.col("event_type") == F.lit("purchase"))


def with_dimension(log: DataFrame, dim: str, present: bool = True) -> DataFrame:
    """Rows where ``dim`` is present (not NULL), or the complement.

    An empty string counts as present.
    """
    cond = F.col(dim).isNotNull()
    return log.where(cond if present else ~cond)


def flag_dimension(log: DataFrame, dim: str) -> DataFrame:
    """Every row with a ``present`` flag: whether ``dim`` is not NULL."""
    return log.withColumn("present", F.col(dim).isNotNull())


def event_counts(log: DataFrame, grain: str, by: Sequence[str] = ()) -> DataFrame:
    """The five count metrics per period (and per ``by`` keys).

    Columns are the keys (``by`` then the period), then ``num_views``,
    ``num_carts``, ``num_remove_from_carts``, ``num_purchases``,
    ``num_events``.  NULL keys form their own group.  With grain ``all`` and
    no keys the result is exactly one row, zeros for an empty log.
    """
    keys = [*by, *period_columns(grain)]
    aggs = count_aggregates()
    if not keys:
        return log.agg(*aggs)
    return log.groupBy(*keys).agg(*aggs)


def roll_up_counts(counts: DataFrame, grain: str, by: Sequence[str] = ()) -> DataFrame:
    """Sum finer count rows (for example days) into a coarser grain.

    Months are derived from a ``date`` column when the input has no
    ``month`` column.  This lets a suite scan the log once for the finest
    rollup and derive the rest from it.
    """
    src = counts
    if grain == "month" and "month" not in counts.columns:
        src = counts.withColumn("month", F.date_format("date", "yyyy-MM"))
    keys = [*by, *period_columns(grain)]
    if not keys:
        # An empty input still gives one row, with zero counts.
        return src.agg(
            *[F.coalesce(F.sum(m), F.lit(0)).cast("bigint").alias(m) for m in COUNT_METRICS]
        )
    return src.groupBy(*keys).agg(*sum_aggregates())


def _money_sum(name: str) -> Column:
    # decimal(18,2) sums to decimal(28,2); NULL prices are skipped and a group
    # whose prices are all NULL sums to NULL.
    return F.sum("price").alias(name)


def turnover(log: DataFrame, grain: str) -> DataFrame:
    """Sum of purchase prices per period: ``turnover`` then the period.

    Periods without purchases have no row; grain ``all`` gives one row, NULL
    when there is no purchase with a price.
    """
    keys = period_columns(grain)
    p = purchases(log)
    if not keys:
        return p.agg(_money_sum("turnover"))
    return p.groupBy(*keys).agg(_money_sum("turnover")).select("turnover", *keys)


def spending(log: DataFrame, grain: str) -> DataFrame:
    """Sum of purchase prices per user and period: ``user_id, spending`` then the period."""
    keys = ["user_id", *period_columns(grain)]
    return purchases(log).groupBy(*keys).agg(_money_sum("spending")).select(
        "user_id", "spending", *period_columns(grain)
    )


def null_counts(log: DataFrame, dims: Sequence[str] = DIMENSIONS) -> DataFrame:
    """Number of rows where each attribute is NULL, over every event type.

    One pass computes all counts; the result is one row per dimension,
    ``(dimension, null_count)``.
    """
    wide = log.agg(*[F.count_if(F.col(d).isNull()).alias(d) for d in dims])
    return wide.unpivot([], list(dims), "dimension", "null_count")


def purchase_counts(log: DataFrame, dim: str, grain: str) -> DataFrame:
    """Purchase rows with a product id per non-NULL value of ``dim`` and period.

    Columns ``dim``, the period, ``purchase_count``.  The count is of
    ``product_id``, so a value seen only on purchases without a product id
    scores 0.
    """
    keys = [dim, *period_columns(grain)]
    return (
        with_dimension(purchases(log), dim)
        .groupBy(*keys)
        .agg(F.count("product_id").alias("purchase_count"))
    )


def purchase_counts_long(
    log: DataFrame, grain: str, dims: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Purchase counts for several dimensions at once, in long form.

    Columns ``dimension, value`` (the value as text), the period, and
    ``purchase_count``.  The purchases are expanded to one row per dimension
    inside the scan stage and aggregated once, so the log is read a single
    time for all dimensions.
    """
    keys = period_columns(grain)
    stacked = purchases(log).select(
        *keys,
        "product_id",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
                    for d in dims
                ]
            )
        ).alias("dv"),
    )
    return (
        stacked.where(F.col("dv.value").isNotNull())
        .groupBy(F.col("dv.dimension").alias("dimension"), F.col("dv.value").alias("value"), *keys)
        .agg(F.count("product_id").alias("purchase_count"))
    )
