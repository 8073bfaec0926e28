"""Physical plan checks: pushdown, pruning, top-k shapes, no Python in the hot path."""

from __future__ import annotations

import pytest

from storefront.plans.catalog import QUERIES


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def plan(spark, sf_dir):
    def make(name):
        return plan_of(QUERIES[name](spark, sf_dir))

    return make


def test_purchase_filter_reaches_the_scan(plan):
    p = plan("turnover_daily")
    assert "EqualTo(event_type,purchase)" in p


def test_scan_reads_only_needed_columns(plan):
    p = plan("event_counts_daily")
    assert "ReadSchema: struct<event_time:string,event_type:string>" in p


def test_overall_top_k_is_take_ordered(plan):
    assert "TakeOrderedAndProject" in plan("top_products_overall")


def test_monthly_top_k_limits_before_shuffle(plan):
    assert "WindowGroupLimit" in plan("top_products_monthly")


def test_leaders_broadcast_the_period_maxima(plan):
    assert "BroadcastHashJoin" in plan("top_user_events_daily")


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_no_python_functions_in_plans(spark, sf_dir, name):
    if name.startswith("streaming_") or name in {"store_report_run", "event_report_suite", "purchase_report_suite"}:
        pytest.skip("runs its own jobs")
    p = plan_of(QUERIES[name](spark, sf_dir))
    assert "PythonUDF" not in p and "BatchEvalPython" not in p and "ArrowEvalPython" not in p
