"""Delivered files with awkward shapes, and merging of deliveries, against answers written by hand."""

from __future__ import annotations

import os
import tempfile
import time

from storefront.operators import deliveries, journeys
from storefront.schema import RAW_LOG_SCHEMA
from storefront.sources.reports import read_report, write_report
from storefront.streaming import aggregates

HEADER = "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session"
ROW = "2019-10-01 08:00:00 UTC,view,1,2,a.b,acme,3.50,7,s"


def test_stream_reads_a_table_stored_as_a_folder(spark, small_dir):
    work = tempfile.mkdtemp(prefix="table-")
    spark.read.parquet(f"{small_dir}/shop_events.parquet").repartition(3).write.parquet(f"{work}/shop_events.parquet")
    counts = []
    for folder in (work, small_dir):
        stream = aggregates.table_stream(spark, folder, "shop_events.parquet")
        root = tempfile.mkdtemp(prefix="sink-")
        counts.append(sorted(map(tuple, aggregates.run_available(spark, stream, aggregates.EVENT_COUNTS_DAILY, f"{root}/s", f"{root}/c").collect()), key=str))
    assert counts[0] == counts[1] and counts[0]


def test_report_text_keeps_its_spaces(spark):
    path = tempfile.mkdtemp(prefix="report-") + "/r"
    write_report(spark.createDataFrame([(" acme ", 1), (None, 2)], "brand string, n int"), path)
    assert sorted(map(tuple, read_report(spark, path, "brand string, n int").collect()), key=lambda r: r[1]) == [(" acme ", 1), (None, 2)]


def _log(spark, rows):
    """Rows of (time of day, type, product, price, user, session) on 2019-10-01; None as time is unreadable."""
    full = [(t and f"2019-10-01 {t} UTC", kind, p, 5, "c", f"b{price}", price, u, s) for t, kind, p, price, u, s in rows]
    return spark.createDataFrame(full, RAW_LOG_SCHEMA)


def test_merge_adds_only_what_the_log_lacks(spark):
    a, b, c = (("08:00:00", "view", n, 1.0, 1, None) for n in (1, 2, None))
    first, late = _log(spark, [a, a, b]), _log(spark, [a, b, b, c])
    merged = deliveries.merge(first, late)
    assert sorted((r.product_id or 0) for r in merged.collect()) == [0, 1, 1, 2, 2]
    assert deliveries.merge(merged, late).count() == 5
    assert tuple(deliveries.resent_rows(first, late).first())[1:] == (4, 2, 0.5)


def test_carts_paths_and_catalogue(spark):
    log = _log(
        spark,
        [
            ("08:00:00", "view", 1, 2.0, 1, "s"),
            ("08:00:00", "cart", 1, 2.0, 1, "s"),
            ("08:00:00", "cart", 1, 3.0, 1, "s"),
            ("08:00:01", "cart", 2, 2.0, 1, "s"),
            ("08:00:01", "purchase", 2, 2.0, 1, "s"),
            ("09:00:00", "view", 2, 9.0, 2, "t"),
            (None, "cart", 3, 4.0, 2, "t"),
        ],
    )
    assert [(r.user_id, r.product_id, float(r.price)) for r in journeys.abandoned_carts(log).collect()] == [(1, 1, 3.0)]
    paths = {(r.path, r.sessions, r["rank"]) for r in journeys.session_paths(log).collect()}
    assert paths == {("view>cart>cart>cart>purchase", 1, 1), ("view", 1, 1)}
    known = {r.product_id: (r.brand, float(r.price), r.first_seen is None) for r in journeys.product_catalogue(log).collect()}
    assert known == {1: ("b3.0", 3.0, False), 2: ("b9.0", 9.0, False), 3: ("b4.0", 4.0, True)}


def test_large_deliveries_are_merged_by_more_tasks(spark, monkeypatch):
    rows = [(f"t{n % 30}", "view", n % 3, None, None, "b", (0.0, -0.0, None)[n % 3], 7, None) for n in range(60)]
    first, late = spark.createDataFrame(rows, RAW_LOG_SCHEMA), spark.createDataFrame(rows[:30] * 3, RAW_LOG_SCHEMA)
    want = sorted(map(str, deliveries.merge(first, late).collect()))
    monkeypatch.setattr(deliveries, "ROWS_PER_TASK", 5)
    merged = deliveries.merge(first, late)
    assert merged.rdd.getNumPartitions() == 30
    assert sorted(map(str, merged.collect())) == want and len(want) == 90
