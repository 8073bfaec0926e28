"""Products with common buyers, recommendations, cart times and bursts."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from storefront.functions.time import month_key, parse_event_time
from storefront.operators import journeys, recommendations
from storefront.plans import jobs
from storefront.schema import LOG_COLUMNS
from storefront.sources.tables import raw_log

SCHEMA = (
    "event_time string, event_type string, product_id long, category_id long, category_code string, "
    "brand string, price double, user_id long, user_session string"
)


def _log(spark, rows):
    """Made-up log rows of (time, type, product, category, price, user)."""
    return spark.createDataFrame([(t, kind, p, 1, c, "b", price, u, "s") for t, kind, p, c, price, u in rows], SCHEMA).select(*LOG_COLUMNS)


def test_one_user_who_bought_everything_is_split(spark):
    r = random.Random(3)
    pairs = {(1, p) for p in range(40)} | {(u, r.randrange(40)) for u in range(2, 30) for _ in range(r.randint(1, 6))} | {(99, 77)}
    rows = [("", "purchase", p, None, 1.0, u) for u, p in pairs for _ in range(r.randint(1, 2))]
    rows += [("", "purchase", None, None, 1.0, 1), ("", "purchase", 5, None, 1.0, None), ("", "view", 78, None, 1.0, 1)]
    buyers = defaultdict(set)
    for u, p in pairs:
        buyers[p].add(u)
    want = set()
    for p, own in buyers.items():
        ranked = sorted((-len(own & other), q) for q, other in buyers.items() if q != p and own & other)
        want |= {(p, i, q, -n, len(own)) for i, (n, q) in enumerate(ranked[:10], 1)}
    got = recommendations.also_bought(_log(spark, rows), basket=7).collect()
    assert {tuple(row) for row in got} == want and len(got) == len(want)


def test_recommendations_foretell_the_last_month(spark, sf_dir):
    log = raw_log(spark, sf_dir.replace("sf0.01", "sf0.1")).withColumn("month", month_key(parse_event_time("event_time"))).cache()
    last = log.agg(F.max("month")).first()[0]
    before = log.where(~F.coalesce(F.col("month") == last, F.lit(False)))
    bought = before.where("event_type = 'purchase'").select("user_id", "product_id").distinct()
    lists = recommendations.recommend(before).cache()
    products = before.where("event_type IN ('view', 'cart', 'purchase')").select("product_id").distinct()
    held = log.where((F.col("month") == last) & (F.col("event_type") == "purchase")).select("user_id", "product_id").distinct()
    held = held.join(bought, ["user_id", "product_id"], "left_anti").join(products, "product_id", "left_semi").join(lists, "user_id", "left_semi")
    pairs, found = held.count(), held.join(lists, ["user_id", "product_id"], "left_semi").count()
    assert pairs >= 1000 and found / pairs >= 100 / products.count(), (found, pairs, products.count())
    assert lists.join(bought, ["user_id", "product_id"], "left_semi").isEmpty()
    rows = lists.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("position", "score", "product_id"))).alias("l")).collect()
    for row in rows:
        assert [x.position for x in row.l] == list(range(1, 11))
        assert [x.score for x in row.l] == sorted((x.score for x in row.l), reverse=True)
        assert len({x.product_id for x in row.l}) == 10
    log.unpersist()


def test_recommendations_leave_out_what_was_bought(spark):
    rows = [("", kind, p, None, 1.0, u) for u in range(1, 8) for p in range(5) for kind in ("view", "purchase") if kind == "view" or p < u - 2]
    got = defaultdict(set)
    for row in recommendations.recommend(_log(spark, rows)).collect():
        got[row.user_id].add(row.product_id)
    assert got == {u: set(range(max(u - 2, 0), 5)) for u in range(1, 7)}
    assert recommendations.recommend(_log(spark, rows).limit(0)).count() == 0


def test_recommendations_do_not_depend_on_blocks(spark):
    r = random.Random(4)
    rows = [("", r.choice(["view", "cart", "purchase"]), int(30 * r.random() ** 2), None, 1.0, r.randrange(40)) for _ in range(500)]
    log = _log(spark, rows)
    whole, dealt = ({(row.user_id, row.position): (row.product_id, round(row.score, 5)) for row in recommendations.recommend(log, block=n).collect()} for n in (1000, 12))
    assert whole == dealt and len(whole) > 300


def test_products_that_cannot_reach_a_list_are_not_scored():
    r = np.random.default_rng(6)
    ids, factors = np.arange(5000), r.normal(size=(5000, recommendations.RANK)).astype(np.float32)
    factors[300:] *= 1e-4
    lengths = np.linalg.norm(factors, axis=1)
    order = np.argsort(-lengths)
    factors, lengths = factors[order], lengths[order]
    users = r.normal(size=(20, recommendations.RANK)).astype(np.float32)
    liking = users @ factors.T
    bought = [[int(n) for n in np.argsort(-row)[:3]] for row in liking]
    batch = pa.RecordBatch.from_arrays([pa.array(range(20)), pa.array(list(users)), pa.array(bought, pa.list_(pa.int64())), pa.array([-np.inf] * 20)], ["user_id", "features", "bought", "least"])
    factors[1000:] = np.nan  # Scoring one of these would spoil the list.
    best, scores = recommendations._best_products(batch, (ids, factors, lengths, ids), 10)
    assert (best == np.argsort(-liking, axis=1)[:, 3:13]).all()
    assert np.allclose(scores, -np.sort(-liking, axis=1)[:, 3:13], atol=1e-5)


def _second(n):
    return (datetime(2020, 1, 1, 23, 58) + timedelta(seconds=n)).strftime("%Y-%m-%d %H:%M:%S UTC")


def test_cart_times_match_brute_force(spark):
    r = random.Random(8)
    rows = [(_second(r.randrange(400)), r.choice(["cart", "cart", "purchase", "view"]), r.randrange(4), r.choice(["a", "A", None]), 1.0, r.randrange(5)) for _ in range(300)]
    rows += [("junk", "cart", 1, "b", 1.0, 1), (_second(1), "cart", None, "b", 1.0, 1), (_second(999), "cart", 1, "c", 1.0, 1)]
    waits = defaultdict(list)
    for t, _, p, c, _, u in {row for row in rows if row[1] == "cart" and row[3] and row[2] is not None and row[0] != "junk"}:
        later = [x[0] for x in rows if x[1] == "purchase" and x[2] == p and x[5] == u and x[0] >= t]
        day = [datetime.strptime(x[:19], "%Y-%m-%d %H:%M:%S") for x in (min(later, default=t), t)]
        waits[c].append((day[0] - day[1]).total_seconds() if later else None)
    got = {row.category_code: row for row in journeys.cart_to_purchase_time(_log(spark, rows)).collect()}
    assert got.keys() == waits.keys() == {"a", "A", "c"}
    for category, times in waits.items():
        done, row = sorted(t for t in times if t is not None), got[category]
        assert (row.carts, row.purchased) == (len(times), len(done))
        for share in (10, 25, 50, 75, 90):
            p = row[f"p{share}"]
            assert (p is None) if not done else sum(t <= p for t in done) >= share / 100 * len(done) - 1e-9 and sum(t >= p for t in done) >= (99 - share) / 100 * len(done)


def test_bursts_cross_midnight(spark):
    r = random.Random(9)
    times = [(r.choice([1, 2, None]), r.randrange(300)) for _ in range(200)] + [(3, 100), (3, 160), (3, 159)]
    rows = [(_second(s), "view", 1, None, 1.0, u) for u, s in times] + [("", "view", 1, None, 1.0, 4), (_second(1), None, 1, None, 1.0, 5)]
    got = {row.user_id: (row.max_events, row.burst_start) for row in journeys.busiest_span(_log(spark, rows)).collect()}
    for user in (1, 2, 3, None):
        own = [s for u, s in times if u == user]
        most, start = min((-sum(a <= b < a + 60 for b in own), a) for a in own)
        assert got.pop(user) == (-most, datetime(2020, 1, 1, 23, 58) + timedelta(seconds=start))
    assert not got


@pytest.mark.parametrize("query", [journeys.abandoned_carts, journeys.product_catalogue])
def test_prices_beyond_all_bounds_are_unknown(spark, query):
    rows = [(_second(1), "cart", 1, "a", 1e17, 1), (_second(1), "cart", 2, "a", 2.5, 1)]
    assert sorted((row.product_id, row.price and float(row.price)) for row in query(_log(spark, rows)).collect()) == [(1, None), (2, 2.5)]


def test_odd_rows(spark, odd_dir):
    assert jobs.product_recommendations(spark, odd_dir).count() > 0
    assert jobs.cart_to_purchase_time(spark, odd_dir).count() > 0
