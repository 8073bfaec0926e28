"""Continuously updated rollups of an event log arriving as a stream.

Late events must count whatever their delay, so no watermark can ever
close a period, and a state-store aggregation would keep every key of every
period forever.  Instead, each micro-batch is aggregated on its own and its
partial result is stored in the sink table under its batch id:

* the stream's checkpoint records which input each batch id covered, so a
  restart resumes after the last committed batch;
* a batch that is replayed after a failure rewrites its own partition
  (dynamic partition overwrite), so nothing is lost or counted twice;
* the current result is the partials summed per key; sums and counts merge
  exactly, and NULL sums stay NULL only when every partial is NULL.

Each rollup is described by a :class:`Rollup`: how to shape the raw rows,
the keys, the per-batch aggregates and how partials merge.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storefront.functions.events import count_aggregates, purchase_price
from storefront.operators import metrics
from storefront.schema import COUNT_METRICS, RAW_LOG_SCHEMA
from storefront.session import path_exists
from storefront.sources.tables import event_log

BATCH_COLUMN = "batch_id"


@dataclass(frozen=True)
class Rollup:
    """An aggregate that can be computed per batch and merged later."""

    name: str
    keys: Sequence[str]
    partial: Callable[[DataFrame], DataFrame]
    merge: Callable[[], list[Column]]
    columns: Sequence[str]


def _sum_counts() -> list[Column]:
    return [F.sum(m).cast("bigint").alias(m) for m in COUNT_METRICS]


def _sum_money(name: str) -> Callable[[], list[Column]]:
    return lambda: [F.sum(name).cast("decimal(28,2)").alias(name)]


EVENT_COUNTS_DAILY = Rollup(
    "event_counts_daily",
    ["date"],
    lambda log: log.groupBy("date").agg(*count_aggregates()),
    _sum_counts,
    [*COUNT_METRICS, "date"],
)

TURNOVER_DAILY = Rollup(
    "turnover_daily",
    ["date"],
    lambda log: metrics.turnover(log, "day"),
    _sum_money("turnover"),
    ["turnover", "date"],
)

USER_SPENDING_DAILY = Rollup(
    "user_spending_daily",
    ["user_id", "date"],
    lambda log: metrics.spending(log, "day"),
    _sum_money("spending"),
    ["user_id", "spending", "date"],
)

PURCHASE_COUNTS_MONTHLY = Rollup(
    "purchase_counts_monthly",
    ["dimension", "value", "month"],
    lambda log: metrics.purchase_counts_long(log, "month"),
    lambda: [F.sum("purchase_count").cast("bigint").alias("purchase_count")],
    ["dimension", "value", "month", "purchase_count"],
)

# A session's row is right after every batch, without knowing whether the session has ended: a
# row that comes late, however much, only adds a partial result that is merged in.
SESSION_RESULTS = Rollup(
    "session_results",
    ["user_session"],
    lambda log: log.where("user_session is not null and event_ts is not null")
    .groupBy("user_session")
    .agg(
        F.min("event_ts").alias("started_at"),
        F.max("event_ts").alias("ended_at"),
        *count_aggregates(),
        F.sum(purchase_price()).cast("decimal(28,2)").alias("spending"),
    ),
    lambda: [F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), *_sum_counts(), *_sum_money("spending")()],
    ["user_session", "started_at", "ended_at", *COUNT_METRICS, "spending"],
)


# Files are read however old they are: the source skips older ones than this.
ANY_AGE = "36500d"


def log_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str = "*.parquet",
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """The raw log files landing in ``folder`` as a stream, in file order."""
    reader = spark.readStream.schema(RAW_LOG_SCHEMA).option("pathGlobFilter", file_glob).option("maxFileAge", ANY_AGE)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_batch))
    return reader.parquet(folder)


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_batch: int | None = None) -> DataFrame:
    """The log table ``name`` in ``folder`` as a stream, be it a file or a folder of part files."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(path).isDirectory():
        return log_stream(spark, f"{folder}/{name}", max_files_per_batch=max_files_per_batch)
    return log_stream(spark, folder, name, max_files_per_batch)


def batch_writer(rollup: Rollup, sink_path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function storing one batch's partial rollup idempotently."""

    def write(batch: DataFrame, batch_id: int) -> None:
        partial = rollup.partial(event_log(batch)).withColumn(
            BATCH_COLUMN, F.lit(batch_id).cast("bigint")
        )
        (
            partial.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(sink_path)
        )

    return write


def start_rollup(
    stream: DataFrame,
    rollup: Rollup,
    sink_path: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start maintaining ``rollup`` over a raw log stream.

    ``checkpoint`` and ``sink_path`` must be on shared storage.  Restarting
    with the same checkpoint resumes after the last committed batch.
    """
    writer = (
        stream.writeStream.foreachBatch(batch_writer(rollup, sink_path))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


SNAPSHOT_PREFIX = "upto="


def latest_snapshot(spark: SparkSession, snapshot_root: str | None) -> int | None:
    """Last batch id folded into a complete snapshot under ``snapshot_root``."""
    if snapshot_root is None or not path_exists(spark, snapshot_root):
        return None
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(snapshot_root)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith(SNAPSHOT_PREFIX) and fs.exists(
            jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        ):
            done.append(int(name[len(SNAPSHOT_PREFIX) :]))
    return max(done) if done else None


def _merged(parts: DataFrame, rollup: Rollup) -> DataFrame:
    return parts.groupBy(*rollup.keys).agg(*rollup.merge()).select(*rollup.columns)


def current_result(
    spark: SparkSession, rollup: Rollup, sink_path: str, snapshot_root: str | None = None
) -> DataFrame:
    """The rollup over everything committed so far: partials merged per key.

    With ``snapshot_root``, the latest snapshot (see :func:`compact`) stands
    for every batch it folded, and only newer partials are read.
    """
    empty = rollup.partial(event_log(spark.createDataFrame([], RAW_LOG_SCHEMA)))
    upto = latest_snapshot(spark, snapshot_root)
    parts = []
    if upto is not None:
        parts.append(spark.read.parquet(f"{snapshot_root}/{SNAPSHOT_PREFIX}{upto}"))
    if path_exists(spark, sink_path):
        partials = spark.read.parquet(sink_path)
        if upto is not None:
            partials = partials.where(F.col(BATCH_COLUMN) > F.lit(upto))
        parts.append(partials.drop(BATCH_COLUMN))
    if not parts:
        return empty.select(*rollup.columns)
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return _merged(union, rollup)


def compact(spark: SparkSession, rollup: Rollup, sink_path: str, snapshot_root: str) -> int | None:
    """Fold every partial written so far into a new snapshot; return its batch id.

    The snapshot ``<snapshot_root>/upto=<N>`` holds the merged rollup of all
    batches up to ``N`` (one row per key), so readers no longer re-aggregate
    old partials.  Nothing is deleted: older snapshots and folded partials stay
    until an operator removes them.  A batch replayed after the snapshot
    rewrites its own partition with the same rows, which the snapshot already
    covers, so nothing is counted twice.
    """
    if not path_exists(spark, sink_path):
        return latest_snapshot(spark, snapshot_root)
    newest = spark.read.parquet(sink_path).agg(F.max(BATCH_COLUMN)).first()[0]
    previous = latest_snapshot(spark, snapshot_root)
    if newest is None or (previous is not None and newest <= previous):
        return previous
    parts = spark.read.parquet(sink_path).where(F.col(BATCH_COLUMN) <= F.lit(newest))
    if previous is not None:
        parts = parts.where(F.col(BATCH_COLUMN) > F.lit(previous)).drop(BATCH_COLUMN).unionByName(
            spark.read.parquet(f"{snapshot_root}/{SNAPSHOT_PREFIX}{previous}")
        )
    else:
        parts = parts.drop(BATCH_COLUMN)
    _merged(parts, rollup).write.parquet(f"{snapshot_root}/{SNAPSHOT_PREFIX}{newest}")
    return int(newest)


def run_available(
    spark: SparkSession,
    stream: DataFrame,
    rollup: Rollup,
    sink_path: str,
    checkpoint: str,
) -> DataFrame:
    """Process all input available now, stop, and return the current result."""
    query = start_rollup(stream, rollup, sink_path, checkpoint, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return current_result(spark, rollup, sink_path)


# --------------------------------------------------------- stateful variant
#
# For rollups with few keys (days, months), Spark's own stateful aggregation
# is the simpler engine: the state store (in the checkpoint) holds one row per
# key, updated as rows arrive, and each micro-batch emits only the keys it
# changed ("update" mode).  Without a watermark no key is ever dropped, so
# late rows count whatever their delay; the state grows with the number of
# keys, which is why user-level rollups use the partial-merge form above.


def start_stateful_rollup(
    stream: DataFrame,
    rollup: Rollup,
    sink_path: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Maintain ``rollup`` with a stateful streaming aggregation.

    Every micro-batch writes the rows it changed under its batch id (a
    replayed batch overwrites its own partition); the current result is the
    latest row of every key, see :func:`current_stateful_result`.
    """
    updates = rollup.partial(event_log(stream))

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(sink_path)
        )

    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_stateful_result(spark: SparkSession, rollup: Rollup, sink_path: str) -> DataFrame:
    """The latest emitted row of every key of a stateful rollup."""
    if not path_exists(spark, sink_path):
        empty = spark.createDataFrame([], RAW_LOG_SCHEMA)
        return rollup.partial(event_log(empty)).select(*rollup.columns)
    values = [c for c in rollup.columns if c not in rollup.keys]
    latest = spark.read.parquet(sink_path).groupBy(*rollup.keys).agg(
        F.max_by(F.struct(*values), BATCH_COLUMN).alias("__latest")
    )
    return latest.select(*rollup.keys, "__latest.*").select(*rollup.columns)
