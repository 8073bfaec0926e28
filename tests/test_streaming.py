"""Streams: results equal the batch query across batches, stops and replays."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from storefront.operators import metrics
from storefront.schema import RAW_LOG_SCHEMA
from storefront.sources.tables import event_log, raw_log
from storefront.streaming import aggregates


@pytest.fixture()
def landing(spark, small_dir):
    """The smallest log split into four files, landing in row order."""
    folder = tempfile.mkdtemp(prefix="landing-")
    raw = raw_log(spark, small_dir).withColumn("__i", F.monotonically_increasing_id())
    parts = raw.withColumn("__part", (F.percent_rank().over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("__i")) * 4).cast("int"))
    for p in range(5):
        chunk = parts.where(F.col("__part") == p).drop("__i", "__part")
        if chunk.count():
            chunk.coalesce(1).write.parquet(f"{folder}/batch-{p}")
    return folder


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def _stop_after_first_batch(query, timeout_s=120.0):
    """Stop a running query once it has committed a micro-batch with input."""
    import time

    deadline = time.time() + timeout_s
    while query.isActive and time.time() < deadline:
        progress = query.lastProgress
        if progress is not None and progress["numInputRows"] > 0:
            break
        time.sleep(0.05)
    query.stop()


def _stream(spark, folder):
    reader = spark.readStream.schema(RAW_LOG_SCHEMA).option("maxFilesPerTrigger", 1)
    return reader.option("recursiveFileLookup", "true").parquet(folder)


@pytest.mark.parametrize(
    "rollup",
    [
        aggregates.EVENT_COUNTS_DAILY,
        aggregates.TURNOVER_DAILY,
        aggregates.USER_SPENDING_DAILY,
        aggregates.PURCHASE_COUNTS_MONTHLY,
        aggregates.SESSION_RESULTS,
    ],
    ids=lambda r: r.name,
)
def test_stream_with_restart_equals_batch(spark, small_dir, landing, rollup):
    work = tempfile.mkdtemp(prefix="stream-")
    sink, ck = f"{work}/sink", f"{work}/ck"
    query = aggregates.start_rollup(_stream(spark, landing), rollup, sink, ck)
    _stop_after_first_batch(query)
    # Restart on the same checkpoint: nothing is reprocessed or lost.
    result = aggregates.run_available(spark, _stream(spark, landing), rollup, sink, ck)
    batch = rollup.partial(event_log(raw_log(spark, small_dir)))
    batch = batch.groupBy(*rollup.keys).agg(*rollup.merge()).select(*rollup.columns)
    assert _rows(result, rollup.columns) == _rows(batch, rollup.columns)


def test_replayed_batch_is_not_counted_twice(spark, small_dir):
    work = tempfile.mkdtemp(prefix="replay-")
    write = aggregates.batch_writer(aggregates.EVENT_COUNTS_DAILY, f"{work}/sink")
    raw = raw_log(spark, small_dir)
    write(raw, 0)
    write(raw, 0)
    result = aggregates.current_result(spark, aggregates.EVENT_COUNTS_DAILY, f"{work}/sink")
    direct = metrics.event_counts(event_log(raw), "day")
    cols = aggregates.EVENT_COUNTS_DAILY.columns
    assert _rows(result, cols) == _rows(direct, cols)


def test_empty_sink_gives_empty_result(spark):
    work = tempfile.mkdtemp(prefix="empty-")
    result = aggregates.current_result(spark, aggregates.TURNOVER_DAILY, f"{work}/sink")
    assert result.count() == 0 and result.columns == ["turnover", "date"]


@pytest.mark.parametrize(
    "rollup", [aggregates.EVENT_COUNTS_DAILY, aggregates.TURNOVER_DAILY], ids=lambda r: r.name
)
def test_stateful_stream_with_restart_equals_batch(spark, small_dir, landing, rollup):
    work = tempfile.mkdtemp(prefix="stateful-")
    sink, ck = f"{work}/sink", f"{work}/ck"
    query = aggregates.start_stateful_rollup(_stream(spark, landing), rollup, sink, ck)
    _stop_after_first_batch(query)
    query = aggregates.start_stateful_rollup(_stream(spark, landing), rollup, sink, ck, available_now=True)
    query.awaitTermination()
    result = aggregates.current_stateful_result(spark, rollup, sink)
    batch = rollup.partial(event_log(raw_log(spark, small_dir))).select(*rollup.columns)
    assert _rows(result, rollup.columns) == _rows(batch, rollup.columns)


def test_compaction_keeps_results_and_reads_newer_batches_only(spark, small_dir, landing):
    rollup = aggregates.USER_SPENDING_DAILY
    work = tempfile.mkdtemp(prefix="compact-")
    sink, ck, snaps = f"{work}/sink", f"{work}/ck", f"{work}/snapshots"
    query = aggregates.start_rollup(_stream(spark, landing), rollup, sink, ck)
    _stop_after_first_batch(query)
    first = aggregates.compact(spark, rollup, sink, snaps)
    assert first is not None
    assert aggregates.compact(spark, rollup, sink, snaps) == first
    query = aggregates.start_rollup(_stream(spark, landing), rollup, sink, ck, available_now=True)
    query.awaitTermination()
    batch = rollup.partial(event_log(raw_log(spark, small_dir)))
    batch = batch.groupBy(*rollup.keys).agg(*rollup.merge()).select(*rollup.columns)
    with_snapshot = aggregates.current_result(spark, rollup, sink, snaps)
    assert _rows(with_snapshot, rollup.columns) == _rows(batch, rollup.columns)
    last = aggregates.compact(spark, rollup, sink, snaps)
    assert last > first
    assert _rows(aggregates.current_result(spark, rollup, sink, snaps), rollup.columns) == _rows(
        batch, rollup.columns
    )
