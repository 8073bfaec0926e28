"""What the stored reports say: trends, records, dominant users and steady products.

The findings read a finished run's report folders and never the log, so they take
seconds however large the log is.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storefront.operators import insights
from storefront.plans.runner import report_state
from storefront.schema import COUNT_METRICS
from storefront.sources.reports import read_report

_COUNTS = ", ".join(f"{m} bigint" for m in COUNT_METRICS)

# The reports that are read, and their columns.
REPORTS = {
    "eventsAggByDay": f"{_COUNTS}, date date",
    "eventsAgg": _COUNTS,
    "turnoverAggByDay": "turnover decimal(28,2), date date",
    "topUserEventPerDayResult": "user_id bigint, value decimal(28,2), date date",
    "topUserSpendingPerDayResult": "user_id bigint, value decimal(28,2), date date",
    "mostPopularProductIdByMonth": "purchase_count bigint, product_id bigint, rank int, month string",
}

MAIN_FINDINGS = ("peak", "drop", "share", "most_wins", "record", "steady_product")
ALL_FINDINGS = (*MAIN_FINDINGS, "surge", "rate")


def read_reports(spark: SparkSession, output_root: str) -> dict[str, DataFrame]:
    """The reports of `REPORTS`; fails if one is missing or was not completely written."""
    root = output_root.rstrip("/")
    lacking = [name for name in REPORTS if report_state(spark, f"{root}/{name}") != "complete"]
    if lacking:
        raise FileNotFoundError(f"missing or unfinished reports under {root}: {lacking}")
    return {name: read_report(spark, f"{root}/{name}", schema) for name, schema in REPORTS.items()}


def _extreme(change: DataFrame, best) -> DataFrame:
    """The rows of each metric's lowest or highest change; one row per day, so a metric fits a task."""
    top = best("change").over(Window.partitionBy("metric"))
    return change.withColumn("__top", top).where(F.col("change") == F.col("__top"))


def stored_findings(spark: SparkSession, output_root: str, findings: Sequence[str] = MAIN_FINDINGS) -> DataFrame:
    """One row per fact: ``finding, subject, date, id, value``, columns that do not apply being NULL.

    * ``peak``: the day or days on which each daily metric is highest;
    * ``drop``, ``surge``: each metric's largest relative fall and rise from one day to the next;
    * ``share``: each event type's share of the four types;
    * ``most_wins``: who led the daily board of events or spending most often;
    * ``record``: the highest values of either board, with user and day;
    * ``rate``: the users with the most events per minute of one day, a sign of automated activity;
    * ``steady_product``: products in the top list of every month.

    All ties are kept, and the NULL user is a user.
    """
    stored = read_reports(spark, output_root)
    series = insights.metric_series(stored["eventsAggByDay"], "day", COUNT_METRICS).unionByName(
        insights.metric_series(stored["turnoverAggByDay"], "day", ["turnover"])
    )
    series = series.select("metric", F.col("period_start").alias("date"), "value")
    change = insights.daily_change(series)
    events, spending = stored["topUserEventPerDayResult"], stored["topUserSpendingPerDayResult"]
    record = insights.record_rows(events, "value")

    def facts(df: DataFrame, finding: str, subject: Column, value: str | Column, date: Column = F.lit(None), id_: Column = F.lit(None)) -> DataFrame:
        value = F.col(value) if isinstance(value, str) else value
        return df.select(
            F.lit(finding).alias("finding"),
            subject.alias("subject"),
            date.cast("date").alias("date"),
            id_.cast("bigint").alias("id"),
            value.cast("double").alias("value"),
        )

    metric, day, user = F.col("metric"), F.col("date"), F.col("user_id")
    parts = [
        facts(insights.peaks(series), "peak", metric, "value", day),
        facts(_extreme(change, F.min).where("change < 0"), "drop", metric, "change", day),
        facts(_extreme(change, F.max), "surge", metric, "change", day),
        facts(insights.event_mix(stored["eventsAgg"]), "share", F.col("event_type"), "share"),
        facts(record.select("user_id", "value").distinct(), "rate", F.lit("events"), F.col("value").cast("double") / insights.MINUTES_PER_DAY, id_=user),
        facts(
            insights.always_ranked(stored["mostPopularProductIdByMonth"], "product_id"),
            "steady_product",
            F.lit("product_id"),
            "months_ranked",
            id_=F.col("product_id"),
        ),
    ]
    for board, name in ((events, "events"), (spending, "spending")):
        parts.append(facts(insights.record_rows(insights.win_counts(board), "wins"), "most_wins", F.lit(name), "wins", id_=user))
        parts.append(facts(insights.record_rows(board, "value"), "record", F.lit(name), "value", day, user))
    return reduce(DataFrame.unionByName, parts).where(F.col("finding").isin(*findings))
