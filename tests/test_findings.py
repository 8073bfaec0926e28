"""The findings table agrees with the queries each finding summarizes."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import defaultdict

import pytest

from storefront.operators import insights
from storefront.plans import jobs
from storefront.plans.findings import stored_findings
from storefront.plans.runner import refresh_store_reports, run_store_reports, store_reports_without_suspects
from storefront.schema import RAW_LOG_SCHEMA
from storefront.sources.tables import event_log


@pytest.fixture(scope="module")
def findings(spark, sf_dir):
    out = defaultdict(set)
    for r in jobs.notebook_findings(spark, sf_dir).collect():
        value = None if r["value"] is None else round(r["value"], 6)
        out[r["finding"]].add((r["subject"], r["date"], r["id"], value))
    return out


def _r(v):
    return None if v is None else round(float(v), 6)


def test_peaks(spark, sf_dir, findings):
    want = {(r["metric"], r["date"], None, _r(r["value"])) for r in jobs.peak_periods(spark, sf_dir).collect()}
    assert findings["peak"] == want


def test_event_shares(spark, sf_dir, findings):
    want = {(r["event_type"], None, None, _r(r["share"])) for r in jobs.event_type_share(spark, sf_dir).collect()}
    assert findings["share"] == want


def test_records(spark, sf_dir, findings):
    rows = jobs.record_holders(spark, sf_dir).collect()
    assert findings["record"] == {(r["board"], r["date"], r["user_id"], _r(r["value"])) for r in rows}


def test_most_days_led(spark, sf_dir, findings):
    rows = jobs.leader_win_counts(spark, sf_dir).collect()
    best = {board: max(r["wins"] for r in rows if r["board"] == board) for board in ("events", "spending")}
    want = {(r["board"], None, r["user_id"], float(r["wins"])) for r in rows if r["wins"] == best[r["board"]]}
    assert findings["most_wins"] == want


def test_busiest_user(spark, sf_dir, findings):
    rows = jobs.user_activity_rate(spark, sf_dir).collect()
    best = max(r["events_per_minute"] for r in rows)
    want = {("events", None, r["user_id"], _r(best)) for r in rows if r["events_per_minute"] == best}
    assert findings["rate"] == want


def test_surges_and_drops(spark, sf_dir, findings):
    rows = [r for r in jobs.daily_change(spark, sf_dir).collect() if r["change"] is not None]
    by_metric = defaultdict(list)
    for r in rows:
        by_metric[r["metric"]].append(r)
    surges, drops = set(), set()
    for metric, rs in by_metric.items():
        hi = max(r["change"] for r in rs)
        lo = min(r["change"] for r in rs)
        surges |= {(metric, r["date"], None, _r(r["change"])) for r in rs if r["change"] == hi}
        if lo < 0:
            drops |= {(metric, r["date"], None, _r(r["change"])) for r in rs if r["change"] == lo}
    assert findings["surge"] == surges
    assert findings["drop"] == drops


def test_always_top_products(spark, sf_dir, findings):
    want = {
        ("product_id", None, r["product_id"], float(r["months_ranked"]))
        for r in jobs.always_top_products(spark, sf_dir).collect()
    }
    assert findings["steady_product"] == want


def _log(spark, rows):
    """Rows of (day of October 2019, type, product, brand, price, user)."""
    full = [(f"2019-10-{d:02d} 08:00:00 UTC", kind, p, 5, "a.b", brand, price, u, "s") for d, kind, p, brand, price, u in rows]
    return event_log(spark.createDataFrame(full, RAW_LOG_SCHEMA))


ROWS = [
    (1, "view", 1, "x", 1.0, 7),
    (1, "view", 1, "x", 1.0, 7),
    (1, "purchase", 2, "x", 4.0, None),
    (2, "purchase", 2, " y", 1.0, 7),
]


def test_findings_of_stored_reports(spark):
    root = tempfile.mkdtemp(prefix="findings-")
    with pytest.raises(FileNotFoundError):
        stored_findings(spark, root)
    run_store_reports(spark, _log(spark, ROWS), root)
    one, two = dt.date(2019, 10, 1), dt.date(2019, 10, 2)
    got = {tuple(r) for r in stored_findings(spark, root).collect()}
    assert {r for r in got if r[0] == "peak" and r[1] in ("num_views", "num_purchases", "turnover")} == {
        ("peak", "num_views", one, None, 2.0),
        ("peak", "num_purchases", one, None, 1.0),
        ("peak", "num_purchases", two, None, 1.0),
        ("peak", "turnover", one, None, 4.0),
    }
    drops = {(subject, date, round(value, 6)) for finding, subject, date, _, value in got if finding == "drop"}
    assert drops == {("num_views", two, -1.0), ("num_events", two, -0.666667), ("turnover", two, -0.75)}
    assert {r for r in got if r[0] in ("most_wins", "record", "steady_product")} == {
        ("most_wins", "events", None, 7, 2.0),
        ("most_wins", "spending", None, None, 1.0),
        ("most_wins", "spending", None, 7, 1.0),
        ("record", "events", one, 7, 2.0),
        ("record", "spending", one, None, 4.0),
        ("steady_product", "product_id", None, 2, 1.0),
    }


def test_refreshed_reports_tell_their_changes(spark):
    root, fresh = tempfile.mkdtemp(prefix="refresh-"), tempfile.mkdtemp(prefix="fresh-")
    run_store_reports(spark, _log(spark, ROWS), root)
    same = refresh_store_reports(spark, _log(spark, ROWS), root).collect()
    assert len(same) == 37 and all((r.added, r.removed) == (0, 0) for r in same)
    grown = _log(spark, [*ROWS, (2, "purchase", 3, " y", 1.0, 8)])
    got = {r.report: (r.rows, r.added, r.removed) for r in refresh_store_reports(spark, grown, root).collect()}
    assert got["turnoverAggByDay"] == (2, 1, 1)
    assert got["mostPopularProductId"] == (2, 1, 0)
    assert got["topUserSpendingPerDayResult"] == (3, 1, 0)
    assert got["topUserViewResult"] == (3, 1, 0)
    assert {n: v[0] for n, v in got.items()} == dict(map(tuple, run_store_reports(spark, grown, fresh).collect()))


def test_refresh_reads_only_the_new_delivery(spark):
    root = tempfile.mkdtemp(prefix="rollups-")
    late = [ROWS[0], (2, "purchase", 3, None, None, None), (99, "view", None, " y", 1.0, 8)]
    run_store_reports(spark, _log(spark, ROWS), f"{root}/out", rollup_root=f"{root}/sums")
    got = refresh_store_reports(spark, _log(spark, late), f"{root}/out", f"{root}/sums").collect()
    assert any(r.added for r in got)
    whole = run_store_reports(spark, _log(spark, [*ROWS, *late]), f"{root}/whole", former_root=f"{root}/out")
    assert {r.report: (r.rows, 0, 0) for r in got} == {r.report: (r.rows, r.added, r.removed) for r in whole.collect()}
    # The same delivery, sent again, counts once.
    again = refresh_store_reports(spark, _log(spark, late), f"{root}/out", f"{root}/sums").collect()
    assert all((r.added, r.removed) == (0, 0) for r in again)


def test_reports_without_suspects(spark):
    root = tempfile.mkdtemp(prefix="suspects-")
    rows = [(1, "view", 1, "x", 1.0, user) for user in (7, 7, 8, 9, None, None, None)]
    got = {r.report: (r.rows, r.added, r.removed) for r in store_reports_without_suspects(spark, _log(spark, rows), root, 2 / 7).collect()}
    assert [tuple(r) for r in spark.read.parquet(f"{root}/suspects").collect()] == [(7, 2)]
    assert got["eventsAgg"] == (1, 1, 1)
    assert got["topUserViewResult"] == (3, 0, 1)
    assert got["topUserViewPerDayResult"] == (1, 0, 0)
    assert got["turnoverAggByDay"] == (0, 0, 0)


def test_deviation_from_the_weekday(spark):
    start = dt.date(2020, 1, 1)
    values = {0: 10, 1: 99, 7: None, 14: 20, 21: 0, 35: 30, 70: 5, 77: 0, 105: 1}
    rows = [("m", start + dt.timedelta(day), value) for day, value in values.items()]
    found = insights.weekday_deviation(spark.createDataFrame(rows, "metric string, date date, value long")).collect()
    got = {(r.date - start).days: (r.expected, r.deviation) for r in found}
    # Day 7 has no value; day 35 sees days 7, 14 and 21; day 105 sees day 77 only.
    assert got == {
        0: (None, None), 1: (None, None), 7: (10, None), 14: (10, 1), 21: (15, -1),
        35: (10, 2), 70: (None, None), 77: (5, -1), 105: (0, None),
    }


def test_turnover_ranks_within_a_month(spark):
    prices = {"a": 1250.0, "b": 1249.0, "c": 99.0, "d": 99.0, "e": 7.0, "f": 0.5, "g": -3.0, "h": None}
    log = _log(spark, [(1, "purchase", 1, brand, price, 1) for brand, price in prices.items()])
    got = {r.brand: r["rank"] for r in insights.turnover_ranking(log, "brand").collect()}
    assert got == {"a": 1, "b": 2, "c": 3, "d": 3, "e": 5, "f": 6, "g": 7, "h": 8}
