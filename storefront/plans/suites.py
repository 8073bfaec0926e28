"""The event and purchase report suites.

Each suite builds its reports from one shared rollup, so the raw log is
scanned once per suite instead of once per report:

* one scan of the log builds the **user-by-day rollup** (the five counts,
  the purchase sum and the NULL counts of each attribute); every event
  report, every turnover and spending report and the missing-attribute audit
  derive from it;
* one scan of the purchase rows builds the **popularity rollup** (purchases
  per product, brand and category code and month), which feeds the
  popularity reports.

Both rollups are aggregates, so what is kept between reports is far smaller
than the log.

A suite returns its reports as lazy DataFrames keyed by report name, with
columns in report order (the reports are headerless, so order is part of
the format).  The caller decides what to persist and when to run them; see
:mod:`storefront.plans.runner`.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.functions.events import count_aggregates, metric_name, purchase_price
from storefront.operators import histograms, metrics, rankings
from storefront.schema import COUNT_METRICS, DIMENSIONS, EVENT_TYPES

# Report names use the camel-case name of each event type or dimension.
TYPE_LABELS = {
    "view": "View",
    "cart": "Cart",
    "remove_from_cart": "RemoveFromCart",
    "purchase": "Purchase",
    "event": "Event",
}
DIMENSION_LABELS = {"product_id": "ProductId", "brand": "Brand", "category_code": "CategoryCode"}
POPULAR_K = {"product_id": 50, "brand": 20, "category_code": 10}
TOP_USERS = 10

# (metric column, label) of the five count metrics.
METRIC_LABELS = [(metric_name(t), TYPE_LABELS[t]) for t in EVENT_TYPES] + [
    ("num_events", TYPE_LABELS["event"])
]


@dataclass
class Suite:
    """Reports of a suite, the tables it cached (to release later) and the
    cached tables worth filling before the reports that read them are written."""

    reports: dict[str, DataFrame]
    cached: list[DataFrame] = field(default_factory=list)
    fill: list[tuple[list[str], DataFrame]] = field(default_factory=list)


def event_report_names() -> list[str]:
    names = ["eventsAggByDay", "eventsAggByMonth", "eventsAgg"]
    for kind in ("total{}sHist", "topUser{}PerDayResult", "topUser{}PerMonthResult", "topUser{}Result"):
        names += [kind.format(label) for _, label in METRIC_LABELS]
    return names


def purchase_report_names() -> list[str]:
    names = [
        "turnoverAggByDay",
        "turnoverAggByMonth",
        "turnoverAgg",
        "turnoverPerDayHist",
        "topUserSpendingPerDayResult",
        "topUserSpendingPerMonthResult",
        "topUserSpendingResult",
    ]
    for d in DIMENSIONS:
        names += [f"mostPopular{DIMENSION_LABELS[d]}ByMonth", f"mostPopular{DIMENSION_LABELS[d]}"]
    return names + ["nullCounts"]


def report_rollup(log: DataFrame) -> DataFrame:
    """The shared rollup of both suites: one row per user and day.

    The five counts, the purchase sum (``spending``) and, per attribute, the
    rows where it is NULL.  One scan of the log and one shuffle of
    map-side-combined rows feed every event report, every turnover and
    spending report and the missing-attribute audit.
    """
    return log.groupBy("user_id", "date").agg(
        *count_aggregates(),
        F.sum(purchase_price()).alias("spending"),
        *[F.count_if(F.col(d).isNull()).alias(f"null_{d}") for d in DIMENSIONS],
    )


def popularity_rollup(log: DataFrame) -> DataFrame:
    """Purchase counts per dimension value and month (the popularity reports' input)."""
    return metrics.purchase_counts_long(log, "month")


def event_suite(log: DataFrame, user_day: DataFrame | None = None) -> Suite:
    """The 23 event reports from the user-by-day :func:`report_rollup` of ``log``.

    Building the suite runs the small size checks of the leaderboards, so
    ``user_day`` should already be persisted when it is passed in.
    """
    if user_day is None:
        user_day = report_rollup(log)
    cached: list[DataFrame] = []
    # Each grain is aggregated once and feeds all its reports.
    level = StorageLevel.MEMORY_AND_DISK
    daily = metrics.roll_up_counts(user_day, "day").persist(level)
    monthly = metrics.roll_up_counts(daily, "month")
    total = metrics.roll_up_counts(monthly, "all")
    user_month = metrics.roll_up_counts(user_day, "month", by=["user_id"]).persist(level)
    cached += [daily, user_month]
    user_total = metrics.roll_up_counts(user_day, "all", by=["user_id"])

    reports: dict[str, DataFrame] = {
        "eventsAggByDay": daily.select(*COUNT_METRICS, "date"),
        "eventsAggByMonth": monthly.select(*COUNT_METRICS, "month"),
        "eventsAgg": total.select(*COUNT_METRICS),
    }
    values = daily.unpivot(["date"], list(COUNT_METRICS), "metric", "value")
    hist = histograms.count_histogram(values)
    day_leaders = rankings.period_leaders(user_day, "date", COUNT_METRICS, cached=cached)
    month_leaders = rankings.period_leaders(user_month, "month", COUNT_METRICS, cached=cached)
    top_users = rankings.most_active(user_total, COUNT_METRICS, TOP_USERS)
    # Each of these feeds five reports (one per metric): compute it once.
    groups = [df.persist(StorageLevel.MEMORY_AND_DISK) for df in (hist, day_leaders, month_leaders, top_users)]
    cached += groups
    hist, day_leaders, month_leaders, top_users = groups
    for metric, label in METRIC_LABELS:
        reports[f"total{label}sHist"] = hist.where(F.col("metric") == metric).select(
            "bin", "lower", "upper", "count"
        )
    for metric, label in METRIC_LABELS:
        reports[f"topUser{label}PerDayResult"] = day_leaders.where(
            F.col("metric") == metric
        ).select("user_id", F.col("value").alias(metric), "date")
    for metric, label in METRIC_LABELS:
        reports[f"topUser{label}PerMonthResult"] = month_leaders.where(
            F.col("metric") == metric
        ).select("user_id", F.col("value").alias(metric), "month")
    for metric, label in METRIC_LABELS:
        reports[f"topUser{label}Result"] = (
            top_users.where(F.col("metric") == metric)
            .orderBy("position")
            .select(F.col("value").alias(metric), "user_id")
        )
    names = event_report_names()[3:]  # five for each of the groups, in their order
    return Suite(reports, cached, [(names[5 * i : 5 * i + 5], df) for i, df in enumerate(groups)])


def purchase_suite(
    log: DataFrame,
    user_day: DataFrame | None = None,
    popularity: DataFrame | None = None,
    audit: DataFrame | None = None,
) -> Suite:
    """The 13 purchase reports and the missing-attribute audit.

    ``user_day`` is the (persisted) :func:`report_rollup` and ``popularity``
    the (persisted) :func:`popularity_rollup` of ``log``.  A user and day
    with purchases is a rollup row with ``num_purchases > 0``.  ``audit`` holds
    the missing-attribute counts if ``user_day`` covers purchases only.
    """
    if user_day is None:
        user_day = report_rollup(log)
    if popularity is None:
        popularity = popularity_rollup(log)
    cached: list[DataFrame] = []
    money = "decimal(28,2)"
    bought = user_day.where(F.col("num_purchases") > 0).select(
        "user_id", "date", F.date_format("date", "yyyy-MM").alias("month"), "spending"
    )
    level = StorageLevel.MEMORY_AND_DISK
    daily = bought.groupBy("date").agg(F.sum("spending").cast(money).alias("turnover")).persist(level)
    monthly = bought.groupBy("month").agg(F.sum("spending").cast(money).alias("turnover"))
    total = bought.agg(F.sum("spending").cast(money).alias("turnover"))
    user_month = bought.groupBy("user_id", "month").agg(
        F.sum("spending").cast(money).alias("spending")
    ).persist(level)
    cached += [daily, user_month]
    user_total = bought.groupBy("user_id").agg(F.sum("spending").cast(money).alias("spending"))
    reports: dict[str, DataFrame] = {
        "turnoverAggByDay": daily.select("turnover", "date"),
        "turnoverAggByMonth": monthly.select("turnover", "month"),
        "turnoverAgg": total.select("turnover"),
    }
    values = daily.select(F.lit("turnover").alias("metric"), F.col("turnover").alias("value"))
    reports["turnoverPerDayHist"] = histograms.equal_width_histogram(values).select(
        "bin", "lower", "upper", "count"
    )
    day_spend = bought.select("user_id", "spending", "date")
    reports["topUserSpendingPerDayResult"] = rankings.period_leaders(
        day_spend, "date", ["spending"], cached=cached
    ).select("user_id", F.col("value").alias("spending"), "date")
    reports["topUserSpendingPerMonthResult"] = rankings.period_leaders(
        user_month, "month", ["spending"], cached=cached
    ).select("user_id", F.col("value").alias("spending"), "month")
    reports["topUserSpendingResult"] = (
        rankings.top_spenders(user_total, TOP_USERS).orderBy("position").select("spending", "user_id")
    )
    types = dict((f.name, f.dataType) for f in log.schema.fields)
    for d in DIMENSIONS:
        label = DIMENSION_LABELS[d]
        by_month = popularity.where(F.col("dimension") == F.lit(d)).select(
            F.col("value").cast(types[d]).alias(d), "month", "purchase_count"
        )
        reports[f"mostPopular{label}ByMonth"] = rankings.ranked_per_period(
            by_month, d, "month", "purchase_count", POPULAR_K[d]
        )
        overall = by_month.groupBy(d).agg(F.sum("purchase_count").cast("bigint").alias("purchase_count"))
        reports[f"mostPopular{label}"] = (
            rankings.top_values(overall, d, POPULAR_K[d]).orderBy("position").select("purchase_count", d)
        )
    if audit is None:
        nulls = user_day.agg(*[F.coalesce(F.sum(f"null_{d}"), F.lit(0)).cast("bigint").alias(d) for d in DIMENSIONS])
        audit = nulls.unpivot([], list(DIMENSIONS), "dimension", "null_count")
    reports["nullCounts"] = audit
    return Suite(reports, cached)
