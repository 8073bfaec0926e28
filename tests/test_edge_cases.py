"""Hand-written rows with known answers: NULL keys, unknown types, ties."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from storefront.operators import histograms, insights, metrics, rankings
from storefront.schema import COUNT_METRICS, RAW_LOG_SCHEMA
from storefront.sources.tables import event_log

# Eleven made-up events: a purchase without product, an unknown and a NULL
# type, a NULL price, a NULL category and brand, and one unreadable time.
EDGE_ROWS = [
    ("2019-10-01 00:00:00 UTC", "view", 1, 11, "a.x", "acme", 10.00, 1, "s1"),
    ("2019-10-01 08:00:00 UTC", "purchase", 1, 11, "a.x", "acme", 10.00, 1, "s1"),
    ("2019-10-01 09:00:00 UTC", "purchase", 2, 11, None, "bolt", 10.00, 2, "s2"),
    ("2019-10-01 10:00:00 UTC", "cart", 2, 11, None, "bolt", 10.00, 2, "s2"),
    ("2019-10-31 23:59:59 UTC", "view", 3, 12, "b.y", None, 5.00, 3, "s3"),
    ("2019-11-01 00:00:00 UTC", "purchase", 1, 11, "a.x", "acme", 20.00, 1, "s4"),
    ("2019-11-01 01:00:00 UTC", "purchase", None, 11, "a.x", "solo", 7.50, 3, "s5"),
    ("2019-11-01 02:00:00 UTC", "wishlist", 3, 12, "b.y", None, 5.00, 3, "s5"),
    ("2019-11-01 03:00:00 UTC", None, 3, 12, "b.y", None, 5.00, 2, "s6"),
    ("2019-11-02 12:00:00 UTC", "purchase", 3, 12, "b.y", None, None, 2, "s7"),
    ("junk", "view", 1, 11, "a.x", "acme", 10.00, 1, "s8"),
]

D = dt.date


@pytest.fixture(scope="module")
def edge(spark):
    return event_log(spark.createDataFrame(EDGE_ROWS, RAW_LOG_SCHEMA))


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_daily_counts(edge):
    got = {r["date"]: tuple(r[m] for m in COUNT_METRICS) for r in metrics.event_counts(edge, "day").collect()}
    assert got == {
        D(2019, 10, 1): (1, 1, 0, 2, 4),
        D(2019, 10, 31): (1, 0, 0, 0, 1),
        D(2019, 11, 1): (0, 0, 0, 2, 3),
        D(2019, 11, 2): (0, 0, 0, 1, 1),
        None: (1, 0, 0, 0, 1),
    }


def test_monthly_and_total_counts(edge):
    got = {r["month"]: tuple(r[m] for m in COUNT_METRICS) for r in metrics.event_counts(edge, "month").collect()}
    assert got == {"2019-10": (2, 1, 0, 2, 5), "2019-11": (0, 0, 0, 3, 4), None: (1, 0, 0, 0, 1)}
    total = metrics.event_counts(edge, "all").collect()
    assert [tuple(total[0][m] for m in COUNT_METRICS)] == [(3, 1, 0, 5, 10)]


def test_rollups_of_days_match_direct_months(edge):
    daily = metrics.event_counts(edge, "day")
    assert rows(metrics.roll_up_counts(daily, "month"), "month", *COUNT_METRICS) == rows(
        metrics.event_counts(edge, "month"), "month", *COUNT_METRICS
    )


def test_empty_log_totals_are_zero_and_turnover_null(spark):
    empty = event_log(spark.createDataFrame([], RAW_LOG_SCHEMA))
    total = metrics.event_counts(empty, "all").collect()
    assert [tuple(total[0])] == [(0, 0, 0, 0, 0)]
    assert metrics.turnover(empty, "all").collect()[0]["turnover"] is None
    assert metrics.event_counts(empty, "day").count() == 0


def test_turnover(edge):
    got = {r["date"]: r["turnover"] for r in metrics.turnover(edge, "day").collect()}
    assert got == {
        D(2019, 10, 1): Decimal("20.00"),
        D(2019, 11, 1): Decimal("27.50"),
        D(2019, 11, 2): None,
    }
    assert metrics.turnover(edge, "all").collect()[0]["turnover"] == Decimal("47.50")


def test_null_counts(edge):
    got = {r["dimension"]: r["null_count"] for r in metrics.null_counts(edge).collect()}
    assert got == {"product_id": 1, "brand": 4, "category_code": 2}


def test_daily_event_leaders_keep_ties_and_null_day(edge):
    rollup = metrics.event_counts(edge, "day", by=["user_id"])
    leaders = rankings.period_leaders(rollup, "date", COUNT_METRICS)
    ev = rows(leaders.where("metric = 'num_events'"), "date", "user_id", "value")
    assert ev == sorted(
        [
            (D(2019, 10, 1), 1, 2),
            (D(2019, 10, 1), 2, 2),
            (D(2019, 10, 31), 3, 1),
            (D(2019, 11, 1), 3, 2),
            (D(2019, 11, 2), 2, 1),
            (None, 1, 1),
        ],
        key=repr,
    )
    removals = leaders.where("metric = 'num_remove_from_carts'").collect()
    assert len(removals) == 8 and all(r["value"] == 0 for r in removals)


def test_spending_leaders_null_spending(edge):
    spend = metrics.spending(edge, "day")
    leaders = rankings.period_leaders(spend, "date", ["spending"])
    got = rows(leaders, "date", "user_id", "value")
    assert got == sorted(
        [
            (D(2019, 10, 1), 1, Decimal("10.00")),
            (D(2019, 10, 1), 2, Decimal("10.00")),
            (D(2019, 11, 1), 1, Decimal("20.00")),
            (D(2019, 11, 2), 2, None),
        ],
        key=repr,
    )


def test_monthly_popularity_ranks_and_intersection(edge):
    products = rankings.ranked_per_period(
        metrics.purchase_counts(edge, "product_id", "month"), "product_id", "month", "purchase_count", 50
    )
    assert rows(products, "month", "product_id", "rank") == [
        ("2019-10", 1, 1),
        ("2019-10", 2, 1),
        ("2019-11", 1, 1),
        ("2019-11", 3, 1),
    ]
    assert rows(insights.always_ranked(products, "product_id"), "product_id", "months_ranked") == [(1, 2)]
    brands = rankings.ranked_per_period(
        metrics.purchase_counts(edge, "brand", "month"), "brand", "month", "purchase_count", 20
    )
    assert rows(brands, "month", "brand", "rank", "purchase_count") == [
        ("2019-10", "acme", 1, 1),
        ("2019-10", "bolt", 1, 1),
        ("2019-11", "acme", 1, 1),
        ("2019-11", "solo", 2, 0),
    ]


def test_top_spenders_order(edge):
    top = rankings.top_spenders(metrics.spending(edge, "all"), 10).orderBy("position")
    assert [(r["position"], r["user_id"], r["spending"]) for r in top.collect()] == [
        (1, 1, Decimal("30.00")),
        (2, 2, Decimal("10.00")),
        (3, 3, Decimal("7.50")),
    ]


def test_event_mix_ignores_other_types(edge):
    got = {r["event_type"]: (r["count"], r["share"]) for r in insights.event_mix(metrics.event_counts(edge, "all")).collect()}
    assert got["remove_from_cart"] == (0, 0.0)
    assert got["purchase"] == (5, 5 / 9)


@pytest.mark.parametrize(
    "maximum, width, bins, last",
    [(0, 1, 1, (0, 1)), (1, 1, 1, (0, 1)), (7, 1, 7, (6, 7)), (39, 1, 39, (38, 39)),
     (40, 2, 20, (38, 40)), (45, 2, 23, (44, 45)), (1001, 50, 21, (1000, 1001))],
)
def test_count_bin_edges(spark, maximum, width, bins, last):
    values = spark.createDataFrame([("m", 0), ("m", maximum)], "metric string, value bigint")
    edges = histograms.count_bin_edges(values).orderBy("bin").collect()
    assert len(edges) == bins
    assert edges[0]["upper"] - edges[0]["lower"] == width or bins == 1
    assert (edges[-1]["lower"], edges[-1]["upper"]) == last


def test_count_histogram_counts_every_value(spark):
    values = spark.createDataFrame([("m", v) for v in [0, 3, 19, 20, 39, 40, 45]], "metric string, value bigint")
    hist = histograms.count_histogram(values).orderBy("bin").collect()
    assert sum(r["count"] for r in hist) == 7
    # width 2: 45 falls in the narrower last bin [44, 45]
    assert hist[-1]["count"] == 1 and hist[0]["count"] == 1


def test_equal_width_edges(spark):
    two = spark.createDataFrame([("t", Decimal("0")), ("t", Decimal("10"))], "metric string, value decimal(28,2)")
    hist = histograms.equal_width_histogram(two).orderBy("bin").collect()
    assert len(hist) == 20 and hist[0]["count"] == 1 and hist[19]["count"] == 1
    same = spark.createDataFrame([("t", Decimal("5")), ("t", Decimal("5"))], "metric string, value decimal(28,2)")
    hist = histograms.equal_width_histogram(same).collect()
    assert [(r["bin"], r["lower"], r["upper"], r["count"]) for r in hist] == [(0, 5.0, 5.0, 2)]
    empty = spark.createDataFrame([], "metric string, value decimal(28,2)")
    assert histograms.equal_width_histogram(empty).count() == 0


def test_rebin_keeps_total_and_passes_single_bin(spark):
    hist = spark.createDataFrame(
        [("m", 0, 0, 10, 3), ("m", 1, 10, 20, 0), ("m", 2, 20, 25, 4)],
        "metric string, bin int, lower bigint, upper bigint, count bigint",
    )
    out = histograms.rebin(hist).orderBy("bin").collect()
    assert sum(r["count"] for r in out) == 7 and len(out) == 3
    one = spark.createDataFrame([("m", 0, 5, 5, 2)], "metric string, bin int, lower bigint, upper bigint, count bigint")
    assert [(r["lower"], r["upper"], r["count"]) for r in histograms.rebin(one).collect()] == [(5.0, 5.0, 2)]


def test_results_survive_repartitioning(edge):
    a = rows(metrics.event_counts(edge, "day", by=["user_id"]), "user_id", "date", *COUNT_METRICS)
    b = rows(metrics.event_counts(edge.repartition(5, "brand"), "day", by=["user_id"]), "user_id", "date", *COUNT_METRICS)
    assert a == b


def test_parse_ignores_zone_and_rejects_iso(spark):
    from storefront.functions.time import parse_event_time

    df = spark.createDataFrame(
        [("2019-10-01 08:00:00.123 UTC",), ("2019-10-01T08:00:00Z",), ("2019-13-01 00:00:00",), (None,)],
        "s string",
    )
    got = [r[0] for r in df.select(parse_event_time("s")).collect()]
    assert got == [dt.datetime(2019, 10, 1, 8, 0), None, None, None]


def test_spending_sums_to_turnover(spark, sf_dir):
    from storefront.sources.tables import shop_log

    log = shop_log(spark, sf_dir)
    per_user = metrics.spending(log, "day").agg(F.sum("spending")).collect()[0][0]
    total = metrics.turnover(log, "all").collect()[0][0]
    assert per_user == total


def test_positive_only_drops_zero_leaders(edge):
    rollup = metrics.event_counts(edge, "day", by=["user_id"])
    leaders = rankings.period_leaders(rollup, "date", ["num_remove_from_carts"], positive_only=True)
    assert leaders.count() == 0


def test_series_preview_keeps_first_periods(spark, sf_dir):
    from storefront.plans.catalog import QUERIES

    series = QUERIES["metric_series"](spark, sf_dir)
    head = insights.first_periods(series, 3).where("grain = 'day' AND metric = 'num_views'")
    dates = [r["period_start"] for r in head.orderBy("period_start").collect()]
    first = [r["period_start"] for r in series.where("grain = 'day' AND metric = 'num_views'").orderBy("period_start").limit(3).collect()]
    assert dates == first


def test_tuning_bounds_shuffle_partitions(spark):
    from storefront.session import tune_for_input

    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes")}
    try:
        assert tune_for_input(spark, 10 * 1024**2)["spark.sql.shuffle.partitions"] == "200"
        assert tune_for_input(spark, 100 * 1024**4)["spark.sql.shuffle.partitions"] == "20000"
        assert tune_for_input(spark, 10 * 1024**4)["spark.sql.shuffle.partitions"] == "2560"
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_log_level_leaderboards(edge):
    got = rows(rankings.activity_leaders(edge, "num_events", "day"), "date", "user_id", "num_events")
    assert (D(2019, 10, 1), 1, 2) in got and (None, 1, 1) in got and len(got) == 6
    spend = rows(rankings.spending_leaders(edge, "month"), "month", "user_id", "spending")
    assert spend == sorted(
        [("2019-10", 1, Decimal("10.00")), ("2019-10", 2, Decimal("10.00")), ("2019-11", 1, Decimal("20.00"))],
        key=repr,
    )
    top = rankings.popular(edge, "brand", "all", 2).orderBy("position").collect()
    assert [(r["position"], r["brand"], r["purchase_count"]) for r in top] == [(1, "acme", 2), (2, "bolt", 1)]
    monthly = rows(rankings.popular(edge, "product_id", "month", 50), "month", "product_id", "rank")
    assert monthly == [("2019-10", 1, 1), ("2019-10", 2, 1), ("2019-11", 1, 1), ("2019-11", 3, 1)]
