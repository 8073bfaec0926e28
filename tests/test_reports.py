"""The report job: every report holds the rows of its matching query."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from storefront.plans import jobs
from storefront.plans.runner import read_log, run_store_reports
from storefront.plans.suites import METRIC_LABELS, event_report_names, purchase_report_names
from storefront.sources.reports import read_report
from storefront.sources.tables import table_path

DIM_LABELS = {"product_id": "ProductId", "brand": "Brand", "category_code": "CategoryCode"}
PLURAL = {"product_id": "products", "brand": "brands", "category_code": "categories"}


@pytest.fixture(scope="module")
def run(spark, small_dir):
    root = tempfile.mkdtemp(prefix="reports-") + "/out"
    log = read_log(spark, [table_path(small_dir, "shop_events")])
    counts = dict(map(tuple, run_store_reports(spark, log, root).collect()))
    return root, counts


def n(df) -> int:
    return df.count()


def expected_counts(spark, d):
    out = {
        "eventsAggByDay": n(jobs.event_counts_daily(spark, d)),
        "eventsAggByMonth": n(jobs.event_counts_monthly(spark, d)),
        "eventsAgg": 1,
        "turnoverAggByDay": n(jobs.turnover_daily(spark, d)),
        "turnoverAggByMonth": n(jobs.turnover_monthly(spark, d)),
        "turnoverAgg": 1,
        "turnoverPerDayHist": n(jobs.daily_turnover_histogram(spark, d)),
        "topUserSpendingPerDayResult": n(jobs.top_spender_daily(spark, d)),
        "topUserSpendingPerMonthResult": n(jobs.top_spender_monthly(spark, d)),
        "topUserSpendingResult": n(jobs.top_spenders_overall(spark, d)),
        "nullCounts": 3,
    }
    hist = jobs.daily_event_histogram(spark, d)
    day = jobs.top_user_events_daily(spark, d)
    month = jobs.top_user_events_monthly(spark, d)
    active = jobs.most_active_users(spark, d)
    for metric, label in METRIC_LABELS:
        out[f"total{label}sHist"] = n(hist.where(F.col("metric") == metric))
        out[f"topUser{label}PerDayResult"] = n(day.where(F.col("metric") == metric))
        out[f"topUser{label}PerMonthResult"] = n(month.where(F.col("metric") == metric))
        out[f"topUser{label}Result"] = n(active.where(F.col("metric") == metric))
    for dim, label in DIM_LABELS.items():
        out[f"mostPopular{label}ByMonth"] = n(getattr(jobs, f"top_{PLURAL[dim]}_monthly")(spark, d))
        out[f"mostPopular{label}"] = n(getattr(jobs, f"top_{PLURAL[dim]}_overall")(spark, d))
    return out


def test_all_37_reports_with_query_row_counts(spark, small_dir, run):
    _, counts = run
    assert list(counts) == event_report_names() + purchase_report_names()
    assert counts == expected_counts(spark, small_dir)


def test_report_contents_match_queries(spark, small_dir, run):
    root, _ = run
    daily = jobs.event_counts_daily(spark, small_dir)
    back = read_report(spark, f"{root}/eventsAggByDay", daily.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, daily.collect()), key=repr)
    top = jobs.top_spenders_overall(spark, small_dir).orderBy("position")
    stored = read_report(spark, f"{root}/topUserSpendingResult", "spending decimal(28,2), user_id bigint")
    assert [tuple(r) for r in stored.collect()] == [(r["spending"], r["user_id"]) for r in top.collect()]


def test_existing_reports_are_refused_unless_asked(spark, small_dir, run):
    root, counts = run
    log = read_log(spark, [table_path(small_dir, "shop_events")])
    with pytest.raises(FileExistsError):
        run_store_reports(spark, log, root)
    again = dict(map(tuple, run_store_reports(spark, log, root, mode="resume").collect()))
    assert again == counts


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_purchase_report_contents_match_queries(spark, small_dir, run):
    root, _ = run
    checks = {
        "turnoverAggByDay": jobs.turnover_daily(spark, small_dir),
        "turnoverAggByMonth": jobs.turnover_monthly(spark, small_dir),
        "turnoverAgg": jobs.turnover_total(spark, small_dir),
        "nullCounts": jobs.dimension_null_counts(spark, small_dir),
        "mostPopularBrandByMonth": jobs.top_brands_monthly(spark, small_dir),
        "mostPopularProductIdByMonth": jobs.top_products_monthly(spark, small_dir),
        "topUserSpendingPerDayResult": jobs.top_spender_daily(spark, small_dir),
        "topUserSpendingPerMonthResult": jobs.top_spender_monthly(spark, small_dir),
        "turnoverPerDayHist": jobs.daily_turnover_histogram(spark, small_dir),
    }
    for name, query in checks.items():
        stored = read_report(spark, f"{root}/{name}", query.schema)
        assert _multiset(stored) == _multiset(query), name


def test_event_report_contents_match_queries(spark, small_dir, run):
    root, _ = run
    day = jobs.top_user_events_daily(spark, small_dir)
    hist = jobs.daily_event_histogram(spark, small_dir)
    for metric, label in METRIC_LABELS:
        want = day.where(F.col("metric") == metric).select("user_id", F.col("value").alias(metric), "date")
        stored = read_report(spark, f"{root}/topUser{label}PerDayResult", want.schema)
        assert _multiset(stored) == _multiset(want), label
        bins = hist.where(F.col("metric") == metric).drop("metric")
        stored = read_report(spark, f"{root}/total{label}sHist", bins.schema)
        assert _multiset(stored) == _multiset(bins), label
