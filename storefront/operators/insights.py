"""Follow-up analyses over the reports: series, shares, records, peaks.

These operators take the report DataFrames directly, so a follow-up question
needs no trip through report files or the driver.  Inputs are small rollups
(one row per day, month or leader row) except where noted.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storefront.functions.events import count_aggregates, purchase_price
from storefront.functions.time import month_start
from storefront.operators.metrics import period_columns
from storefront.schema import COUNT_METRICS, EVENT_TYPES

SERIES_VALUE_TYPE = "decimal(28,2)"
MINUTES_PER_DAY = 1440


def metric_series(report: DataFrame, grain: str, metrics: Sequence[str]) -> DataFrame:
    """Long, time-keyed series ``(grain, metric, period_start, value)``.

    ``report`` is a daily (``date``) or monthly (``month``) report.  Months
    start on their first day.  Rows with a NULL period are left out; NULL
    values stay.
    """
    if grain == "day":
        start = F.col("date")
    elif grain == "month":
        start = month_start("month")
    else:
        raise ValueError("metric series need grain day or month")
    wide = report.select(
        start.alias("period_start"),
        *[F.col(m).cast(SERIES_VALUE_TYPE).alias(m) for m in metrics],
    ).where(F.col("period_start").isNotNull())
    return wide.unpivot(["period_start"], list(metrics), "metric", "value").select(
        F.lit(grain).alias("grain"), "metric", "period_start", "value"
    )


def first_periods(series: DataFrame, n: int) -> DataFrame:
    """The first ``n`` periods of each (grain, metric) series, in time order.

    A preview of a long series; ``row_number() <= n`` per series lets Spark
    keep only each task's first rows before the shuffle.
    """
    w = Window.partitionBy("grain", "metric").orderBy("period_start")
    return (
        series.withColumn("__n", F.row_number().over(w))
        .where(F.col("__n") <= F.lit(n))
        .drop("__n")
    )


def event_mix(totals: DataFrame, types: Sequence[str] = EVENT_TYPES) -> DataFrame:
    """Each event type's share of the four types' combined count.

    ``totals`` is the one-row count report.  Output rows
    ``(event_type, count, share)``; the share is NULL when the four counts sum
    to 0.  Other and NULL types (only in ``num_events``) are not the base.
    """
    cols = {t: f"num_{t}s" for t in types}
    base = sum((F.col(c) for c in cols.values()), F.lit(0))
    wide = totals.select(
        base.alias("__base"), *[F.col(c).alias(t) for t, c in cols.items()]
    )
    return wide.unpivot(["__base"], list(types), "event_type", "count").select(
        "event_type",
        F.col("count").cast("bigint").alias("count"),
        F.try_divide(F.col("count").cast("double"), F.col("__base").cast("double")).alias(
            "share"
        ),
    )


def win_counts(leaders: DataFrame, key: str = "user_id") -> DataFrame:
    """Number of leader rows per key, most first; a shared lead counts for each."""
    return leaders.groupBy(key).agg(F.count(F.lit(1)).alias("wins"))


def record_rows(leaders: DataFrame, value: str) -> DataFrame:
    """Leader rows whose ``value`` equals the board's largest non-NULL value.

    The maximum is a one-row global aggregate, broadcast to an equi-join.
    """
    best = leaders.agg(F.max(value).alias("__best"))
    return leaders.join(F.broadcast(best), F.col(value) == F.col("__best")).drop("__best")


def matching_best(leaders: DataFrame, value: str, user_id: int, key: str = "user_id") -> DataFrame:
    """Leader rows of any key that equal ``user_id``'s best leading value.

    Empty when that user never led.
    """
    best = leaders.where(F.col(key) == F.lit(user_id)).agg(F.max(value).alias("__best"))
    return leaders.join(F.broadcast(best), F.col(value) == F.col("__best")).drop("__best")


def user_rows(leaders: DataFrame, user_id: int, key: str = "user_id") -> DataFrame:
    """One user's rows of a leaderboard."""
    return leaders.where(F.col(key) == F.lit(user_id))


def peaks(series: DataFrame, period: str = "date") -> DataFrame:
    """For each metric, every period whose value equals the metric's maximum.

    ``series`` has ``metric``, ``period`` and ``value``; NULL values never
    peak, and a metric whose values are all NULL has no row.  The maximum is
    a window per metric; a window partition holds one row per period of the
    calendar span, so it stays small however large the log is.
    """
    w = Window.partitionBy("metric")
    return (
        series.withColumn("__best", F.max("value").over(w))
        .where(F.col("value") == F.col("__best"))
        .select("metric", period, "value")
    )


def daily_change(series: DataFrame) -> DataFrame:
    """Relative change of each metric from the previous calendar day.

    ``series`` has ``metric, date, value``.  ``prev_value`` is the value on
    ``date - 1`` (NULL when that day has no row); ``change`` is
    ``(value - prev_value) / prev_value``, NULL when either is NULL or the
    previous value is 0.  A ``lag`` over a window per metric ordered by date,
    kept only when the previous row is exactly the day before; a window
    partition holds one row per day of the calendar span.
    """
    w = Window.partitionBy("metric").orderBy("date")
    prev_date = F.lag("date").over(w)
    prev = F.when(prev_date == F.date_sub(F.col("date"), 1), F.lag("value").over(w))
    with_prev = series.select("metric", "date", "value", prev.alias("prev_value"))
    change = F.when(
        F.col("prev_value").isNotNull() & (F.col("prev_value") != 0) & F.col("value").isNotNull(),
        (F.col("value") - F.col("prev_value")).cast("double") / F.col("prev_value").cast("double"),
    )
    return with_prev.select("metric", "date", "value", "prev_value", change.alias("change"))


def weekday_deviation(series: DataFrame, weeks: int = 4) -> DataFrame:
    """How far each value of a daily ``series`` (metric, date, value) lies from its usual level on that weekday.

    ``expected`` is the mean value of the same weekday in the ``weeks`` before;
    days without a row and NULL values are skipped, and it is NULL if none is
    left.  ``deviation`` is relative to it, and NULL if it is 0.
    """
    week = Window.partitionBy("metric", F.weekday("date")).orderBy(F.unix_date("date")).rangeBetween(-7 * weeks, -7)
    usual = series.select("metric", "date", "value", F.avg(F.col("value").cast("double")).over(week).alias("expected"))
    off = F.try_divide(F.col("value").cast("double") - F.col("expected"), F.col("expected"))
    return usual.withColumn("deviation", off)


def activity_rate(user_day_counts: DataFrame) -> DataFrame:
    """Evidence of automated activity per user, with no threshold applied.

    From the user-by-day counts: the busiest day's ``num_events``, that
    count per minute of a day, and the number of non-NULL active dates.
    """
    return user_day_counts.groupBy("user_id").agg(
        F.max("num_events").alias("max_daily_events"),
        (F.max("num_events") / F.lit(MINUTES_PER_DAY)).alias("events_per_minute"),
        F.count("date").alias("active_days"),
    )


def always_ranked(ranked: DataFrame, key: str, period: str = "month") -> DataFrame:
    """Keys present in the ranked list of every (non-NULL) period.

    An N-way intersection done as one aggregation with two grouping sets:
    per key, the number of distinct periods it is ranked in, and over all
    rows, the number of periods.  Keys whose count equals the period count
    are returned (the period count is one row, broadcast to an equi-join).
    Columns ``key, months_ranked``.
    """
    known = ranked.where(F.col(period).isNotNull()).select(key, period)
    counted = known.groupingSets([[key], []], key).agg(
        F.count_distinct(period).alias("months_ranked"), F.grouping_id().alias("__gid")
    )
    per_key = counted.where(F.col("__gid") == 0)
    periods = counted.where(F.col("__gid") == 1).select(F.col("months_ranked").alias("__periods"))
    return per_key.join(
        F.broadcast(periods), F.col("months_ranked") == F.col("__periods")
    ).select(key, F.col("months_ranked").cast("bigint").alias("months_ranked"))


def month_column_name(month: str) -> str:
    """Pivot column name of a ``yyyy-MM`` month: ``2019-10`` -> ``m2019_10``."""
    return "m" + month.replace("-", "_")


def rank_matrix(
    ranked: DataFrame,
    key: str,
    periods: Sequence[str] | None = None,
    period: str = "month",
) -> DataFrame:
    """Position by period matrix of a ranked list.

    Each period's rows are numbered 1, 2, ... by ``rank`` then ``key``; the
    result has one row per position and one column per period (named
    ``m<yyyy>_<MM>``), NULL where a period is shorter.  ``periods`` fixes the
    columns; without it Spark finds the distinct periods itself.
    """
    w = Window.partitionBy(period).orderBy("rank", key)
    numbered = ranked.where(F.col(period).isNotNull()).withColumn(
        "position", F.row_number().over(w)
    )
    grouped = numbered.groupBy("position")
    pivoted = (
        grouped.pivot(period, list(periods)) if periods is not None else grouped.pivot(period)
    ).agg(F.max(key))
    renamed = [F.col("position").cast("int").alias("position")] + [
        F.col(f"`{c}`").alias(month_column_name(c)) for c in pivoted.columns if c != "position"
    ]
    return pivoted.select(*renamed)


def overview(log: DataFrame, grain: str) -> DataFrame:
    """Dashboard rows per period: the five counts and the turnover.

    One aggregation computes both, so the counts and the turnover come from a
    single scan without a join.  Turnover is NULL for a period without
    purchases (or whose purchases all lack a price).
    """
    keys = period_columns(grain)
    aggs = count_aggregates() + [F.sum(purchase_price()).alias("turnover")]
    out = log.groupBy(*keys).agg(*aggs) if keys else log.agg(*aggs)
    return out.select(*keys, *COUNT_METRICS, "turnover")


def user_overview(log: DataFrame) -> DataFrame:
    """Per user: lifetime counts, spending and the number of active days.

    A two-level rollup: user by day first (counts and purchase sums), then
    user.  Spending is NULL for a user without purchases.
    """
    per_day = log.groupBy("user_id", "date").agg(
        *count_aggregates(),
        F.sum(purchase_price()).alias("spending"),
    )
    return per_day.groupBy("user_id").agg(
        *[F.sum(m).cast("bigint").alias(m) for m in COUNT_METRICS],
        F.sum("spending").cast(SERIES_VALUE_TYPE).alias("spending"),
        F.count("date").alias("active_days"),
    ).select("user_id", *COUNT_METRICS, "spending", "active_days")


def session_funnel(log: DataFrame, grain: str = "day") -> DataFrame:
    """Per period, how many shopping sessions reached each step.

    A session (non-NULL ``user_session``) counts in every period where it has
    events.  ``viewed``, ``carted`` and ``purchased`` count the sessions with
    at least one exact ``view``, ``cart`` or ``purchase`` in the period;
    ``view_to_cart = carted / viewed`` and ``cart_to_purchase = purchased /
    carted`` (NULL when the base is 0).  Two aggregations: session by period,
    then period.
    """
    keys = period_columns(grain)
    per_session = (
        log.where(F.col("user_session").isNotNull())
        .groupBy(*keys, "user_session")
        .agg(
            F.max(F.col("event_type") == F.lit("view")).alias("v"),
            F.max(F.col("event_type") == F.lit("cart")).alias("c"),
            F.max(F.col("event_type") == F.lit("purchase")).alias("p"),
        )
    )
    counts = per_session.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.coalesce("v", F.lit(False))).alias("viewed"),
        F.count_if(F.coalesce("c", F.lit(False))).alias("carted"),
        F.count_if(F.coalesce("p", F.lit(False))).alias("purchased"),
    )
    return counts.select(
        *keys,
        "sessions",
        "viewed",
        "carted",
        "purchased",
        F.try_divide(F.col("carted").cast("double"), F.col("viewed").cast("double")).alias("view_to_cart"),
        F.try_divide(F.col("purchased").cast("double"), F.col("carted").cast("double")).alias(
            "cart_to_purchase"
        ),
    )


def turnover_ranking(log: DataFrame, dim: str, grain: str = "month") -> DataFrame:
    """Turnover per non-NULL ``dim`` value and period, ranked within the period.

    ``rank`` is 1 + the number of values of the period with a strictly higher
    turnover (ties share a rank); NULL turnover ranks last.  Every value is
    returned.  Values are ranked within bands of similar turnover, behind the
    values of all higher bands, so no task sorts a whole period.
    """
    keys = period_columns(grain)
    money = (
        log.where((F.col("event_type") == F.lit("purchase")) & F.col(dim).isNotNull())
        .groupBy(*keys, dim)
        .agg(F.sum("price").alias("turnover"))
    )
    # A band is the number of digits before the point and the first two of them.
    whole = F.floor("turnover").cast("string")
    band = F.when(F.col("turnover") >= 0, F.length(whole) * 100 + F.left(whole, F.lit(2)).cast("int"))
    money = money.withColumn("__band", F.coalesce(band, F.when(F.col("turnover") < 0, -1), F.lit(-2)))
    higher = Window.partitionBy(*keys).orderBy(F.desc("__band")).rowsBetween(Window.unboundedPreceding, -1)
    bands = money.groupBy(*keys, "__band").agg(F.count("*").alias("__n"))
    bands = bands.select(
        *[F.col(k).alias(f"__{k}") for k in keys],
        F.col("__band").alias("__of"),
        F.coalesce(F.sum("__n").over(higher), F.lit(0)).alias("__before"),
    )
    within = Window.partitionBy(*keys, "__band").orderBy(F.desc_nulls_last("turnover"))
    ranked = money.withColumn("__rank", F.rank().over(within))
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys], F.col("__band") == F.col("__of"))
    return ranked.join(bands, same).select(*keys, dim, "turnover", (F.col("__before") + F.col("__rank")).cast("int").alias("rank"))


def delivery_comparison(first: DataFrame, late: DataFrame, grain: str = "day") -> DataFrame:
    """Per period, what a late delivery adds to the first one.

    Typed events (``num_events``) and turnover of each delivery and the late
    delivery's share of the combined events (NULL when there are none).  The
    two deliveries are tagged and aggregated together in one pass; nothing is
    joined or deduplicated.
    """
    keys = period_columns(grain)
    tagged = first.withColumn("__late", F.lit(False)).unionByName(
        late.withColumn("__late", F.lit(True)), allowMissingColumns=True
    )
    typed = F.col("event_type").isNotNull()
    out = tagged.groupBy(*keys).agg(
        F.count_if(~F.col("__late") & typed).alias("first_events"),
        F.count_if(F.col("__late") & typed).alias("late_events"),
        F.sum(F.when(~F.col("__late"), purchase_price())).alias("first_turnover"),
        F.sum(F.when(F.col("__late"), purchase_price())).alias("late_turnover"),
    )
    return out.select(
        *keys,
        "first_events",
        "late_events",
        "first_turnover",
        "late_turnover",
        F.try_divide(
            F.col("late_events").cast("double"),
            (F.col("first_events") + F.col("late_events")).cast("double"),
        ).alias("late_share"),
    )


def hourly_profile(log: DataFrame) -> DataFrame:
    """The five counts per hour of the day (0-23) over the whole log.

    Rows with an unreadable time form the NULL hour.  One aggregation with at
    most 25 groups, combined map-side.
    """
    return (
        log.groupBy(F.hour("event_ts").alias("hour"))
        .agg(*count_aggregates())
        .select("hour", *COUNT_METRICS)
    )


def category_levels(log: DataFrame, grain: str = "month") -> DataFrame:
    """Purchases per period at every level of the dotted category path.

    A purchase with code ``a.b.c`` counts for ``a`` (level 1), ``a.b``
    (level 2) and ``a.b.c`` (level 3).  Counts are purchase rows with a
    product id, as in the popularity reports; codes compare exactly.  The
    prefixes are generated inside the scan stage and aggregated once.
    Columns: ``level, category_prefix``, the period, ``purchase_count``.
    """
    keys = period_columns(grain)
    parts = F.split(F.col("category_code"), r"\.", -1)
    bought = log.where(
        (F.col("event_type") == F.lit("purchase")) & F.col("category_code").isNotNull()
    ).select(*keys, "product_id", parts.alias("__parts"))
    levels = bought.select(
        *keys,
        "product_id",
        "__parts",
        F.explode(F.sequence(F.lit(1), F.size("__parts"))).alias("level"),
    ).select(
        *keys,
        "product_id",
        "level",
        F.array_join(F.slice("__parts", 1, F.col("level")), ".").alias("category_prefix"),
    )
    return (
        levels.groupBy("level", "category_prefix", *keys)
        .agg(F.count("product_id").alias("purchase_count"))
        .select(F.col("level").cast("int").alias("level"), "category_prefix", *keys, "purchase_count")
    )


def retention(log: DataFrame) -> DataFrame:
    """Per first-activity month (cohort), its users active in each month.

    A user's cohort is the first month with any readable event.  Users are
    reduced to distinct (user, month) pairs first; the cohort is a minimum
    over a window per user, whose partition holds one row per active month,
    so even a user with a third of all events is a handful of rows.
    Columns ``cohort, month, months_since, active_users``.
    """
    pairs = log.where(F.col("month").isNotNull()).select("user_id", "month").distinct()
    w = Window.partitionBy("user_id")
    with_cohort = pairs.withColumn("cohort", F.min("month").over(w))
    since = F.months_between(F.to_date("month", "yyyy-MM"), F.to_date("cohort", "yyyy-MM")).cast("int")
    return (
        with_cohort.groupBy("cohort", "month")
        .agg(F.count(F.lit(1)).alias("active_users"))
        .select("cohort", "month", since.alias("months_since"), "active_users")
    )


def price_drift(log: DataFrame, grain: str = "month") -> DataFrame:
    """Per product and period: lowest, highest and mean price, and events priced.

    Over every event with a product id and a price; ``spread`` is the highest
    minus the lowest price.
    """
    keys = period_columns(grain)
    return (
        log.where(F.col("product_id").isNotNull() & F.col("price").isNotNull())
        .groupBy("product_id", *keys)
        .agg(
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.avg("price").cast("decimal(22,6)").alias("mean_price"),
            F.count(F.lit(1)).alias("events"),
        )
        .select(
            "product_id",
            *keys,
            "min_price",
            "max_price",
            (F.col("max_price") - F.col("min_price")).alias("spread"),
            "mean_price",
            "events",
        )
    )
