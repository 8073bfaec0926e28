"""Leaderboards and top-k lists.

Three shapes appear in the reports:

* **Period leaders** – for each period, every key whose value equals the
  period's maximum (ties kept, zeros qualify).  Computed as a per-period
  maximum, a size-checked broadcast of those maxima, and a filter.  The big
  rollup is never shuffled by period, so a day with millions of tied users
  is still written by many tasks.
* **Ranked top-k per period** – ``rank() <= k`` over a window partitioned by
  period.  Spark inserts a ``WindowGroupLimit`` before the shuffle, so each
  map task forwards only its local top-k (with ties) per period.
* **Overall top-k** – sort with a full tie-break and ``limit``; Spark plans
  ``TakeOrderedAndProject`` (per-partition top-k, then one small merge).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storefront.operators.bounded import DEFAULT_BROADCAST_ROWS, broadcast_if_bounded
from storefront.schema import COUNT_METRICS


def period_leaders(
    rollup: DataFrame,
    period: str,
    metrics: Sequence[str],
    key: str = "user_id",
    max_periods: int = DEFAULT_BROADCAST_ROWS,
    cached: list[DataFrame] | None = None,
    positive_only: bool = False,
) -> DataFrame:
    """Keys holding each period's maximum of each metric.

    ``rollup`` has one row per (key, period) with the metric columns.  The
    result has ``metric, key, value, period``: for every metric and period
    (NULL is a period too), each key whose value equals the period maximum.
    NULL values rank below every number; if all values of a period are NULL,
    every key of the period is returned with NULL.  A maximum of 0 makes
    every key of the period a leader; ``positive_only`` drops such rows.
    """
    top = {m: f"__top_{i}" for i, m in enumerate(metrics)}
    maxima = rollup.groupBy(F.col(period).alias("__period")).agg(
        *[F.max(m).alias(top[m]) for m in metrics]
    )
    maxima = broadcast_if_bounded(maxima, max_periods, cached)
    joined = rollup.join(maxima, rollup[period].eqNullSafe(maxima["__period"]))
    candidates = F.array(
        *[
            F.struct(
                F.lit(m).alias("metric"), F.col(m).alias("value"), F.col(top[m]).alias("top")
            )
            for m in metrics
        ]
    )
    if positive_only:
        hits = F.filter(candidates, lambda s: s["value"].eqNullSafe(s["top"]) & (s["value"] > 0))
    else:
        hits = F.filter(candidates, lambda s: s["value"].eqNullSafe(s["top"]))
    return joined.select(F.explode(hits).alias("__hit"), key, period).select(
        F.col("__hit.metric").alias("metric"),
        F.col(key),
        F.col("__hit.value").alias("value"),
        F.col(period),
    )


def ranked_per_period(
    counts: DataFrame, key: str, period: str, measure: str, k: int
) -> DataFrame:
    """Rows ranked ``k`` or better within each period, ties kept.

    ``rank = 1 +`` the number of rows of the period with a strictly higher
    ``measure``, so a period can return more than ``k`` rows.  Columns:
    ``measure, key, rank, period``.
    """
    w = Window.partitionBy(period).orderBy(F.desc(measure))
    return (
        counts.withColumn("rank", F.rank().over(w))
        .where(F.col("rank") <= F.lit(k))
        .select(measure, key, "rank", period)
    )


def top_k(
    df: DataFrame,
    order: Sequence[Column],
    k: int,
    columns: Sequence[str],
    position: str = "position",
) -> DataFrame:
    """The first ``k`` rows in a total ``order``, numbered 1..k.

    ``order`` must break every tie (end with the key), so the cut is
    deterministic.  Planned as ``TakeOrderedAndProject``; the numbering
    window then runs over at most ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.select(
        F.row_number().over(Window.orderBy(*order)).alias(position), *columns
    )


def top_k_per_group(
    df: DataFrame,
    group: str,
    order: Sequence[Column],
    k: int,
    columns: Sequence[str],
    position: str = "position",
) -> DataFrame:
    """The first ``k`` rows of each group in a total ``order``, numbered 1..k.

    ``row_number() <= k`` over a window partitioned by ``group`` lets Spark
    keep only each map task's local top-k before the shuffle.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return (
        df.withColumn(position, F.row_number().over(w))
        .where(F.col(position) <= F.lit(k))
        .select(group, position, *columns)
    )


def most_active(
    user_totals: DataFrame, metrics: Sequence[str] = COUNT_METRICS, k: int = 10
) -> DataFrame:
    """Top ``k`` users of each count metric over the whole log.

    Order: value descending, then ``user_id`` ascending with NULL last.  Zero
    counts qualify.  Columns ``metric, position, user_id, value``.
    """
    long = user_totals.unpivot(["user_id"], list(metrics), "metric", "value")
    return top_k_per_group(
        long,
        "metric",
        [F.desc("value"), F.asc_nulls_last("user_id")],
        k,
        ["user_id", "value"],
    )


def top_spenders(user_spending: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-spending users: ``position, user_id, spending``.

    NULL spending sorts last, ties break by ``user_id`` ascending, NULL last.
    """
    return top_k(
        user_spending,
        [F.desc_nulls_last("spending"), F.asc_nulls_last("user_id")],
        k,
        ["user_id", "spending"],
    )


def top_values(purchase_totals: DataFrame, dim: str, k: int) -> DataFrame:
    """The ``k`` most purchased values of ``dim``: ``position, dim, purchase_count``.

    Ties break by the value ascending (UTF-8 byte order for text).
    """
    return top_k(
        purchase_totals,
        [F.desc("purchase_count"), F.asc_nulls_last(dim)],
        k,
        [dim, "purchase_count"],
    )


def approx_top_values(
    df: DataFrame,
    item: str,
    k: int,
    max_items_tracked: int,
    estimate: str,
    buckets: int = 128,
) -> DataFrame:
    """Estimated ``k`` most frequent values of ``item`` from frequent-items sketches.

    NULL is a value like any other; its rows are counted exactly.  The others
    are hashed into ``buckets`` disjoint groups.  Each map task folds
    its rows into one sketch per group (at most ``max_items_tracked``
    entries); the sketches of a group are merged by one task per group, so no
    task merges the sketches of the whole log.  Every group yields its own
    top ``k``; because the groups share no value, the overall top ``k`` is
    among those ``buckets * k`` candidates and is taken with
    ``TakeOrderedAndProject``.  A group's counts are exact while its distinct
    values fit in the sketch, and otherwise off by at most about
    ``3.5 * group rows / max_items_tracked``.  Columns
    ``position, item, estimate``, ordered by the estimate, ties by value.
    """
    keyed = df.where(F.col(item).isNotNull()).select(
        F.col(item), F.pmod(F.xxhash64(item), F.lit(int(buckets))).alias("__bucket")
    )
    sketches = keyed.groupBy("__bucket").agg(
        F.expr(f"approx_top_k_accumulate(`{item}`, {int(max_items_tracked)})").alias("__sketch")
    )
    candidates = sketches.select(
        F.explode(F.expr(f"approx_top_k_estimate(__sketch, {int(k)})")).alias("__e")
    ).select(
        F.col("__e.item").alias(item),
        F.col("__e.count").cast("double").alias(estimate),
    )
    missing = df.agg(F.count_if(F.col(item).isNull()).cast("double").alias(estimate)).where(F.col(estimate) > 0)
    missing = missing.select(F.lit(None).cast(df.schema[item].dataType).alias(item), estimate)
    return top_k(candidates.unionAll(missing), [F.desc(estimate), F.asc_nulls_last(item)], k, [item, estimate])


def _period(grain: str) -> str:
    if grain not in ("day", "month"):
        raise ValueError("leaderboards need grain day or month")
    return "date" if grain == "day" else "month"


def activity_leaders(
    log: DataFrame, metric: str = "num_events", grain: str = "day", positive_only: bool = False
) -> DataFrame:
    """Users with the highest ``metric`` count in each day or month, ties kept.

    Columns ``user_id``, ``metric`` (the count) and the period.
    """
    from storefront.operators.metrics import event_counts

    period = _period(grain)
    rollup = event_counts(log, grain, by=["user_id"])
    leaders = period_leaders(rollup, period, [metric], positive_only=positive_only)
    return leaders.select("user_id", F.col("value").alias(metric), period)


def spending_leaders(log: DataFrame, grain: str = "day") -> DataFrame:
    """Users whose purchases sum highest in each day or month, ties kept.

    Columns ``user_id, spending`` and the period.
    """
    from storefront.operators.metrics import spending

    period = _period(grain)
    leaders = period_leaders(spending(log, grain), period, ["spending"])
    return leaders.select("user_id", F.col("value").alias("spending"), period)


def popular(log: DataFrame, dim: str, grain: str, k: int) -> DataFrame:
    """Most purchased values of ``dim``: ranked per month, or the overall top ``k``.

    Grain ``month`` gives ``purchase_count, dim, rank, month`` with ties kept;
    grain ``all`` gives ``position, dim, purchase_count`` with ties broken by
    the value.
    """
    from storefront.operators.metrics import purchase_counts

    counts = purchase_counts(log, dim, grain)
    if grain == "all":
        return top_values(counts, dim, k)
    return ranked_per_period(counts, dim, _period(grain), "purchase_count", k)
