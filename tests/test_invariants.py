"""Rollup invariants over the sf0.01 tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from storefront.operators import histograms, metrics
from storefront.schema import COUNT_METRICS
from storefront.sources.tables import shop_log


def _sums(df, keys):
    return {
        tuple(r[k] for k in keys): tuple(r[m] for m in COUNT_METRICS)
        for r in df.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in COUNT_METRICS]).collect()
    }


def test_days_sum_to_months_and_months_to_total(spark, sf_dir):
    log = shop_log(spark, sf_dir)
    daily = metrics.event_counts(log, "day").withColumn("month", F.date_format("date", "yyyy-MM"))
    monthly = metrics.event_counts(log, "month")
    assert _sums(daily, ["month"]) == {
        (r["month"],): tuple(r[m] for m in COUNT_METRICS) for r in monthly.collect()
    }
    total = metrics.event_counts(log, "all").collect()[0]
    assert _sums(monthly, []) == {(): tuple(total[m] for m in COUNT_METRICS)}


def test_users_sum_to_days(spark, sf_dir):
    log = shop_log(spark, sf_dir)
    per_user = metrics.event_counts(log, "day", by=["user_id"])
    daily = metrics.event_counts(log, "day")
    assert _sums(per_user, ["date"]) == {
        (r["date"],): tuple(r[m] for m in COUNT_METRICS) for r in daily.collect()
    }


def test_spending_sums_to_turnover_per_month(spark, sf_dir):
    log = shop_log(spark, sf_dir)
    per_user = {
        r["month"]: r["s"]
        for r in metrics.spending(log, "month").groupBy("month").agg(F.sum("spending").alias("s")).collect()
    }
    monthly = {r["month"]: r["turnover"] for r in metrics.turnover(log, "month").collect()}
    assert per_user == monthly


def test_histogram_counts_every_day(spark, sf_dir):
    log = shop_log(spark, sf_dir)
    daily = metrics.event_counts(log, "day")
    days = daily.count()
    values = daily.unpivot(["date"], list(COUNT_METRICS), "metric", "value")
    per_metric = {
        r["metric"]: r["n"]
        for r in histograms.count_histogram(values).groupBy("metric").agg(F.sum("count").alias("n")).collect()
    }
    assert per_metric == {m: days for m in COUNT_METRICS}
    turnover_days = metrics.turnover(log, "day").where(F.col("turnover").isNotNull()).count()
    tv = metrics.turnover(log, "day").select(F.lit("t").alias("metric"), F.col("turnover").alias("value"))
    assert histograms.equal_width_histogram(tv).agg(F.sum("count")).collect()[0][0] == turnover_days
