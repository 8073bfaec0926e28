"""The batch job: read the log, build both suites, write every report.

The runner builds and persists the two shared rollups (user by day,
purchases by value and month; one scan of the log each), writes the reports
concurrently (independent Spark jobs share the cluster), counts the rows of
every written report, and releases everything it cached at the end.

Save modes:

* ``errorifexists`` (default) – refuse to start if any report exists;
* ``overwrite`` – replace every report;
* ``resume`` – keep reports that were completely written (their folder has
  the committer's ``_SUCCESS`` marker) and rewrite the others, so a job that
  stopped part way finishes without doubled or partial reports.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.operators import metrics
from storefront.plans.rollups import add_delivery, stored_rollups
from storefront.plans.suites import (
    event_report_names,
    event_suite,
    popularity_rollup,
    purchase_report_names,
    purchase_suite,
    report_rollup,
)
from storefront.schema import COUNT_METRICS
from storefront.session import checkpoint_root, path_exists, use_utc
from storefront.sources.reports import read_report, write_report
from storefront.sources.tables import event_log

MODES = ("errorifexists", "overwrite", "resume")
SUCCESS_MARKER = "_SUCCESS"


def report_state(spark: SparkSession, path: str) -> str:
    """``missing``, ``partial`` (no commit marker) or ``complete``."""
    if not path_exists(spark, path):
        return "missing"
    if path_exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}"):
        return "complete"
    return "partial"


def write_reports(
    spark: SparkSession,
    reports: dict[str, DataFrame],
    output_root: str,
    mode: str = "errorifexists",
    parallelism: int = 8,
    totals: bool = False,
) -> DataFrame:
    """Write each report to ``<output_root>/<name>``, several at a time.

    Returns a lazy ``(report, rows)`` table that counts the stored rows of
    every report when it is read.
    """
    states = check_outputs(spark, list(reports), output_root, mode)
    root = output_root.rstrip("/")

    def one(name: str) -> None:
        if not (mode == "resume" and states[name] == "complete"):
            target_mode = "errorifexists" if mode == "errorifexists" else "overwrite"
            write_report(reports[name], f"{root}/{name}", mode=target_mode)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        list(pool.map(one, list(reports)))
    return stored_row_counts(spark, {n: reports[n].schema for n in reports}, root, totals)


def check_outputs(
    spark: SparkSession, names: Sequence[str], output_root: str, mode: str
) -> dict[str, str]:
    """State of every report folder; fails up front if the mode forbids reuse."""
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; use one of {MODES}")
    root = output_root.rstrip("/")
    states = {name: report_state(spark, f"{root}/{name}") for name in names}
    if mode == "errorifexists":
        existing = [n for n, s in states.items() if s != "missing"]
        if existing:
            raise FileExistsError(f"reports already exist under {root}: {existing}")
    return states


def measure(columns: Sequence[str]) -> str:
    """The column of a report that its total adds up."""
    if set(COUNT_METRICS) <= set(columns):
        return "num_events"
    known = ("count", "spending", "turnover", "purchase_count", "null_count", *COUNT_METRICS)
    return next(c for c in columns if c in known)


def stored_row_counts(spark: SparkSession, schemas: dict, output_root: str, totals: bool = False) -> DataFrame:
    """``(report, rows)`` counted from the stored report folders, and ``total`` on request.

    One lazy union: the counts of all reports run as one action.
    """
    parts = [
        read_report(spark, f"{output_root}/{name}", schema)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            *([F.sum(measure(schema.names)).cast("decimal(28,2)").alias("total")] if totals else []),
        )
        .select(F.lit(name).alias("report"), "*")
        for name, schema in schemas.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def read_log(
    spark: SparkSession, paths: Sequence[str] | str, fmt: str = "parquet", quarantine_path: str | None = None
) -> DataFrame:
    """Read every input path of the log into its analysis view.

    ``parquet`` inputs are read as one relation (columns matched by name);
    ``csv`` inputs are delivered CSV files parsed by their own headers; broken
    lines are left out, and kept in the table ``quarantine_path`` if it is given.
    """
    use_utc(spark)
    paths = [paths] if isinstance(paths, str) else list(paths)
    if fmt == "parquet":
        return event_log(spark.read.parquet(*paths))
    if fmt == "csv":
        from storefront.sources.csv_log import parse_lines
        from storefront.sources.ingest import write_by_file
        from storefront.sources.lines import read_delivery

        lines, heads = read_delivery(spark, paths, _common_root(paths))
        rows, quarantine = parse_lines(lines, heads)
        if quarantine_path:
            write_by_file(quarantine, quarantine_path)
        return event_log(rows.drop("file_name", "line_no"))
    raise ValueError(f"unsupported log format {fmt!r}")


def _common_root(paths: Iterable[str]) -> str:
    parts = [p.rstrip("/").split("/")[:-1] for p in paths]
    common = parts[0]
    for p in parts[1:]:
        n = 0
        while n < min(len(common), len(p)) and common[n] == p[n]:
            n += 1
        common = common[:n]
    return "/".join(common) or "/"


def run_store_reports(
    spark: SparkSession,
    log: DataFrame,
    output_root: str,
    mode: str = "errorifexists",
    only: Sequence[str] | None = None,
    parallelism: int = 8,
    totals: bool = False,
    former_root: str | None = None,
    rollup_root: str | None = None,
    delivery: str = "first",
) -> DataFrame:
    """Build and write every event and purchase report of ``log``.

    The two shared rollups (user by day, purchases by value and month) are
    persisted and filled first, one scan of the log each; the suites, which
    run small size checks while they are built, then read them from the
    cache.  ``only`` restricts the run to some report names.  Returns
    ``(report, rows)`` per report, in catalogue order, counted from the
    stored reports; with ``former_root``, the folder of earlier reports, also
    how many rows each has ``added`` and ``removed`` compared with them.

    With ``rollup_root``, ``log`` holds one ``delivery`` only: its rollups are
    stored in that folder, and the reports cover all deliveries stored there.
    """
    use_utc(spark)
    wanted = [n for n in event_report_names() + purchase_report_names() if only is None or n in only]
    check_outputs(spark, wanted, output_root, mode)
    need_events = any(n in event_report_names() for n in wanted)
    need_buys = any(n in purchase_report_names() for n in wanted)
    cached: list[DataFrame] = []
    try:
        reports: dict[str, DataFrame] = {}
        level = StorageLevel.MEMORY_AND_DISK
        if rollup_root:
            add_delivery(spark, log, rollup_root, delivery)
            user_day, popularity = stored_rollups(spark, rollup_root)
        else:
            user_day, popularity = report_rollup(log if need_events else metrics.purchases(log)), popularity_rollup(log)
        rollups = [user_day.persist(level)]
        if need_buys:
            rollups.append(popularity.persist(level))
        cached += rollups
        with ThreadPoolExecutor(max_workers=2) as pool:
            list(pool.map(lambda df: df.count(), rollups))

        def build(kind: str):
            if kind == "events":
                return event_suite(log, user_day)
            audit = None if need_events or rollup_root else metrics.null_counts(log)
            return purchase_suite(log, user_day, popularity, audit)

        kinds = (["events"] if need_events else []) + (["purchases"] if need_buys else [])
        with ThreadPoolExecutor(max_workers=2) as pool:
            suites = list(pool.map(build, kinds))
        for suite in suites:
            cached += suite.cached
            reports.update(suite.reports)
        fill = [df for suite in suites for names, df in suite.fill if set(names) & set(wanted)]
        with ThreadPoolExecutor(max_workers=max(1, len(fill))) as pool:
            list(pool.map(lambda df: df.count(), fill))
        schemas = {n: reports[n].schema for n in wanted}
        if former_root:
            checkpoint_root(spark)
            former = stored_rows(spark, schemas, former_root).checkpoint(eager=True)
        counts = write_reports(
            spark, {n: reports[n] for n in wanted}, output_root, mode, parallelism, totals
        )
    finally:
        for df in cached:
            df.unpersist()
    return changed_rows(former, stored_rows(spark, schemas, output_root), wanted) if former_root else counts


def stored_rows(spark: SparkSession, schemas: dict, output_root: str) -> DataFrame:
    """All rows of the stored reports as text: ``(report, row)``."""
    root = output_root.rstrip("/")
    parts = [
        read_report(spark, f"{root}/{name}", schema).select(F.lit(name).alias("report"), F.to_json(F.struct("*")).alias("row"))
        for name, schema in schemas.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def changed_rows(former: DataFrame, current: DataFrame, names: Sequence[str]) -> DataFrame:
    """Per report its ``rows`` now, and those ``added`` and ``removed`` since; equal rows cancel one by one."""
    both = current.withColumn("step", F.lit(1)).unionByName(former.withColumn("step", F.lit(-1)))
    net = both.groupBy("report", "row").agg(F.sum("step").alias("more"), F.count_if(F.col("step") > 0).alias("now"))
    sums = {"rows": F.col("now"), "added": F.greatest("more", F.lit(0)), "removed": F.greatest(-F.col("more"), F.lit(0))}
    found = net.groupBy("report").agg(*[F.sum(c).alias(name) for name, c in sums.items()])
    all_ = current.sparkSession.createDataFrame([(n,) for n in names], "report string")
    return all_.join(found, "report", "left").na.fill(0)


def refresh_store_reports(
    spark: SparkSession, log: DataFrame, output_root: str, rollup_root: str | None = None, delivery: str = "late"
) -> DataFrame:
    """Replace stored reports by those of a grown log: ``(report, rows, added, removed)``.

    ``log`` is the whole log; or, if the reports were written with a
    ``rollup_root``, only the new ``delivery``, and nothing else is read.
    Fails before it changes anything if a report is missing.
    """
    return run_store_reports(
        spark, log, output_root, mode="overwrite", former_root=output_root, rollup_root=rollup_root, delivery=delivery
    )


def store_reports_without_suspects(
    spark: SparkSession, log: DataFrame, output_root: str, share: float = 0.05
) -> DataFrame:
    """Write all reports twice, over the whole log and without suspected bots, and compare them.

    Suspects are the users who hold at least ``share`` of all rows; rows without a
    user stay.  The folder ``all`` holds the reports of the whole log, ``clean`` those
    without suspects, and ``suspects`` the suspects with their number of ``rows``.
    Returns ``(report, rows, added, removed)`` of the clean reports.
    """
    use_utc(spark)
    root = output_root.rstrip("/")
    per_user = log.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"))
    part = F.col("rows") / max(log.count(), 1)
    per_user.where(F.col("user_id").isNotNull() & (part >= share)).write.parquet(f"{root}/suspects")
    # At most 1 / share users.
    suspects = F.broadcast(spark.read.schema(per_user.schema).parquet(f"{root}/suspects").select("user_id"))
    run_store_reports(spark, log, f"{root}/all")
    return run_store_reports(spark, log.join(suspects, "user_id", "left_anti"), f"{root}/clean", former_root=f"{root}/all")


def run_suite(
    spark: SparkSession,
    log: DataFrame,
    output_root: str,
    names: Sequence[str],
    mode: str = "errorifexists",
    parallelism: int = 8,
) -> DataFrame:
    """Write one suite's reports (``names``) and return ``(report, rows)``."""
    return run_store_reports(spark, log, output_root, mode, only=names, parallelism=parallelism)
