"""Estimated top lists against exact counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from storefront.plans.catalog import QUERIES
from storefront.sources.tables import shop_log


def _check(est_rows, exact, k, est_col, key):
    true = dict(exact)
    ranked = sorted(true.values(), reverse=True)
    ck = ranked[min(k, len(ranked)) - 1]
    returned = {r[key]: r[est_col] for r in est_rows}
    assert len(returned) == min(k, len(true))
    for item, count in true.items():
        if count > 1.02 * ck:
            assert item in returned
    for item, est in returned.items():
        assert true[item] >= 0.98 * ck
        assert abs(est - true[item]) <= 0.01 * true[item]
    positions = [r["position"] for r in sorted(est_rows, key=lambda r: r["position"])]
    assert positions == list(range(1, len(positions) + 1))


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_approx_top_products(spark, request, folder):
    d = request.getfixturevalue(folder)
    log = shop_log(spark, d)
    exact = (
        log.where("event_type = 'purchase' AND product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(F.count("product_id").alias("n"))
        .collect()
    )
    est = QUERIES["approx_top_products_overall"](spark, d).collect()
    _check(est, [(r[0], r[1]) for r in exact], 50, "est_count", "product_id")


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_approx_most_active_users(spark, request, folder):
    d = request.getfixturevalue(folder)
    exact = shop_log(spark, d).groupBy("user_id").agg(F.count("event_type").alias("n")).collect()
    est = QUERIES["approx_most_active_users"](spark, d).collect()
    _check(est, [(r[0], r[1]) for r in exact], 10, "est_events", "user_id")
