"""Ready-to-run queries over a folder of source tables.

Each function takes a ``SparkSession`` and the folder holding the Parquet
tables (``shop_events``, ``late_events``, ``log_lines``) and returns a lazy
``DataFrame`` with the columns documented on it.  They are thin compositions
of the operators in :mod:`storefront.operators`; jobs that must store a
result write it under the shared checkpoint folder and return what was
stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.functions.events import count_aggregates, purchase_price, type_flags
from storefront.functions.time import day_key, month_key, month_start, parse_event_time
from storefront.operators import buyers, deliveries, histograms, insights, journeys, metrics, rankings, recommendations
from storefront.schema import COUNT_METRICS
from storefront.session import checkpoint_root, use_utc, work_path
from storefront.sources import reports
from storefront.sources.tables import (
    JOURNEY_EVENTS,
    LATE_EVENTS,
    SHOP_EVENTS,
    combined_log,
    raw_log,
    shop_log,
    union_logs,
)

# The user singled out by the follow-up analysis of the daily leaderboard:
# a suspected bot whose leading days and record matches are reported.
FOCUS_USER_ID = 518734262

# Leaderboard sizes of the popularity reports.
TOP_PRODUCTS = 50
TOP_BRANDS = 20
TOP_CATEGORIES = 10
TOP_USERS = 10

# The months of the log, columns of the position matrix whether or not they have purchases.
LOG_MONTHS = ("2019-10", "2019-11", "2019-12", "2020-01", "2020-02", "2020-03", "2020-04")

POPULAR_K = {"product_id": TOP_PRODUCTS, "brand": TOP_BRANDS, "category_code": TOP_CATEGORIES}


def _log(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return shop_log(spark, source_dir)


# ---------------------------------------------------------------- scalars


def parse_event_time_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw event time text and its parsed timestamp ``t``, one row per event."""
    use_utc(spark)
    raw = raw_log(spark, source_dir)
    return raw.select("event_time", parse_event_time("event_time").alias("t"))


def day_key_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw event time and its calendar date, one row per event."""
    use_utc(spark)
    raw = raw_log(spark, source_dir)
    return raw.select("event_time", day_key(parse_event_time("event_time")).alias("date"))


def month_key_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw event time and its ``yyyy-MM`` month, one row per event."""
    use_utc(spark)
    raw = raw_log(spark, source_dir)
    return raw.select("event_time", month_key(parse_event_time("event_time")).alias("month"))


def event_type_flags_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event type and its four exact-match 0/1 indicators, one row per event."""
    return type_flags(raw_log(spark, source_dir))


def filter_purchases_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every purchase row of the log, nine columns unchanged."""
    return metrics.purchases(raw_log(spark, source_dir))


def filter_known_dimension_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every row with a ``present`` flag telling whether ``brand`` is known."""
    return metrics.flag_dimension(raw_log(spark, source_dir), "brand")


def union_monthly_logs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both deliveries of the log concatenated, duplicates kept."""
    return union_logs(raw_log(spark, source_dir, SHOP_EVENTS), raw_log(spark, source_dir, LATE_EVENTS))


# ------------------------------------------------------------ event counts


def event_counts_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five counts per calendar day (NULL day for unreadable times)."""
    return metrics.event_counts(_log(spark, source_dir), "day").select(*COUNT_METRICS, "date")


def event_counts_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five counts per calendar month."""
    return metrics.event_counts(_log(spark, source_dir), "month").select(*COUNT_METRICS, "month")


def event_counts_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row of the five counts over the whole log."""
    return metrics.event_counts(_log(spark, source_dir), "all")


def user_event_counts_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five counts per user and day."""
    return metrics.event_counts(_log(spark, source_dir), "day", by=["user_id"])


def user_event_counts_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five counts per user and month."""
    return metrics.event_counts(_log(spark, source_dir), "month", by=["user_id"])


def user_event_counts_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five counts per user over the whole log."""
    return metrics.event_counts(_log(spark, source_dir), "all", by=["user_id"])


def combined_delivery_counts_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily counts over the main and late deliveries together."""
    use_utc(spark)
    log = combined_log(spark, source_dir)
    return metrics.event_counts(log, "day").select(*COUNT_METRICS, "date")


def dimension_null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many events lack a product id, a brand or a category code.

    The audit is written as its own report folder and read back.
    """
    audit = metrics.null_counts(_log(spark, source_dir))
    path = work_path(spark, "null-counts")
    reports.write_report(audit, path)
    return reports.read_report(spark, path, "dimension string, null_count bigint")


# ------------------------------------------------------- turnover, spending


def turnover_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum of purchase prices per day: ``turnover, date``."""
    return metrics.turnover(_log(spark, source_dir), "day")


def turnover_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum of purchase prices per month: ``turnover, month``."""
    return metrics.turnover(_log(spark, source_dir), "month")


def turnover_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum of all purchase prices: one row ``turnover``."""
    return metrics.turnover(_log(spark, source_dir), "all")


def user_spending_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase sums per user and day: ``user_id, spending, date``."""
    return metrics.spending(_log(spark, source_dir), "day")


def user_spending_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase sums per user and month: ``user_id, spending, month``."""
    return metrics.spending(_log(spark, source_dir), "month")


def user_spending_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase sums per user: ``user_id, spending``."""
    return metrics.spending(_log(spark, source_dir), "all")


# ------------------------------------------------------ purchase popularity


def purchase_counts_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchases per product, brand and category code and month, long form."""
    return metrics.purchase_counts_long(_log(spark, source_dir), "month").select(
        "dimension", "value", "month", "purchase_count"
    )


def purchase_counts_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchases per product, brand and category code over the whole log."""
    return metrics.purchase_counts_long(_log(spark, source_dir), "all")


def _ranked_monthly(log: DataFrame, dim: str) -> DataFrame:
    counts = metrics.purchase_counts(log, dim, "month")
    return rankings.ranked_per_period(counts, dim, "month", "purchase_count", POPULAR_K[dim])


def top_products_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's 50 most purchased products with rank, ties kept."""
    return _ranked_monthly(_log(spark, source_dir), "product_id")


def top_brands_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's 20 most purchased brands with rank, ties kept."""
    return _ranked_monthly(_log(spark, source_dir), "brand")


def top_categories_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's 10 most purchased category codes with rank, ties kept."""
    return _ranked_monthly(_log(spark, source_dir), "category_code")


def _top_overall(log: DataFrame, dim: str) -> DataFrame:
    totals = metrics.purchase_counts(log, dim, "all")
    return rankings.top_values(totals, dim, POPULAR_K[dim])


def top_products_overall(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50 most purchased products: ``position, product_id, purchase_count``."""
    return _top_overall(_log(spark, source_dir), "product_id")


def top_brands_overall(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 most purchased brands: ``position, brand, purchase_count``."""
    return _top_overall(_log(spark, source_dir), "brand")


def top_categories_overall(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 10 most purchased category codes: ``position, category_code, purchase_count``."""
    return _top_overall(_log(spark, source_dir), "category_code")


def always_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products in the monthly top 50 of every month: ``product_id, months_ranked``.

    The ranked list (at most the top 50 and ties per month) is stored once
    and read twice, instead of ranking the log twice.
    """
    ranked = _stored_rollup(_ranked_monthly(_log(spark, source_dir), "product_id"))
    return insights.always_ranked(ranked, "product_id")


def product_rank_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Position by month matrix of each month's ranked top products."""
    ranked = _ranked_monthly(_log(spark, source_dir), "product_id")
    return insights.rank_matrix(ranked, "product_id", LOG_MONTHS)


# -------------------------------------------------------------- leaderboards


def _stored_rollup(rollup: DataFrame) -> DataFrame:
    """A rollup written once to the shared checkpoint folder.

    For rollups a query reads twice (leaderboards: per-period maxima, then the
    rows at the maximum; the intersection of ranked months): reading a stored
    rollup twice is far cheaper than scanning the log twice, and it cuts the
    lineage, so a lost executor costs a re-read of stored files rather than a
    re-scan.
    """
    checkpoint_root(rollup.sparkSession)
    return rollup.checkpoint(eager=True)


def _activity_leaders(log: DataFrame, grain: str) -> DataFrame:
    period = "date" if grain == "day" else "month"
    rollup = _stored_rollup(metrics.event_counts(log, grain, by=["user_id"]))
    return rankings.period_leaders(rollup, period, COUNT_METRICS)


def _spending_leaders(log: DataFrame, grain: str) -> DataFrame:
    period = "date" if grain == "day" else "month"
    rollup = _stored_rollup(metrics.spending(log, grain))
    return rankings.period_leaders(rollup, period, ["spending"]).select(
        "user_id", F.col("value").alias("spending"), period
    )


def top_user_events_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day and count metric, the user or users with the day's highest count."""
    return _activity_leaders(_log(spark, source_dir), "day")


def top_user_events_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month and count metric, the user or users with the month's highest count."""
    return _activity_leaders(_log(spark, source_dir), "month")


def top_spender_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, the user or users whose purchases sum highest."""
    return _spending_leaders(_log(spark, source_dir), "day")


def top_spender_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month, the user or users whose purchases sum highest."""
    return _spending_leaders(_log(spark, source_dir), "month")


def most_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten most active users per count metric: ``metric, position, user_id, value``."""
    totals = metrics.event_counts(_log(spark, source_dir), "all", by=["user_id"])
    return rankings.most_active(totals, COUNT_METRICS, TOP_USERS)


def top_spenders_overall(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten highest-spending users: ``position, user_id, spending``."""
    return rankings.top_spenders(metrics.spending(_log(spark, source_dir), "all"), TOP_USERS)


def approx_top_products_overall(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated 50 most purchased products from frequent-items sketches."""
    buys = metrics.purchases(_log(spark, source_dir)).where(F.col("product_id").isNotNull())
    return rankings.approx_top_values(
        buys.select("product_id"),
        "product_id",
        TOP_PRODUCTS,
        1 << 16,
        "est_count",
    )


def approx_most_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated ten most active users by typed events from frequent-items sketches."""
    typed = _log(spark, source_dir).where(F.col("event_type").isNotNull())
    return rankings.approx_top_values(
        typed.select("user_id"),
        "user_id",
        TOP_USERS,
        1 << 16,
        "est_events",
    )


# ------------------------------------------------------------- follow-ups


def _board_rollup(log: DataFrame) -> DataFrame:
    """User-by-day typed events, purchase sum and purchase rows, stored once."""
    return _stored_rollup(
        log.groupBy("user_id", "date").agg(
            F.count("event_type").alias("num_events"),
            F.sum(purchase_price()).alias("spending"),
            F.count_if(F.col("event_type") == F.lit("purchase")).alias("purchases"),
        )
    )


def _events_board(rollup: DataFrame) -> DataFrame:
    return rankings.period_leaders(rollup, "date", ["num_events"]).select("user_id", "date", "value")


def _leader_boards(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Daily ``num_events`` leaders and daily spending leaders as ``user_id, date, value``.

    Both boards come from one user-by-day rollup (typed events, purchase
    sum, purchase rows), stored once, so the log is scanned once for both.
    """
    rollup = _board_rollup(log)
    return _events_board(rollup), rankings.period_leaders(
        rollup.where(F.col("purchases") > 0), "date", ["spending"]
    ).select("user_id", "date", "value")


def leader_win_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days led per user on the daily events and spending boards."""
    events, spend = _leader_boards(_log(spark, source_dir))
    return insights.win_counts(events).select(F.lit("events").alias("board"), "user_id", "wins").unionByName(
        insights.win_counts(spend).select(F.lit("spending").alias("board"), "user_id", "wins")
    )


def record_holders(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-time record rows of the daily events and spending boards."""
    events, spend = _leader_boards(_log(spark, source_dir))
    value_type = insights.SERIES_VALUE_TYPE
    ev = insights.record_rows(events, "value").select(
        F.lit("events").alias("board"), "user_id", "date", F.col("value").cast(value_type)
    )
    sp = insights.record_rows(spend, "value").select(
        F.lit("spending").alias("board"), "user_id", "date", F.col("value").cast(value_type)
    )
    return ev.unionByName(sp)


def user_best_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily events leader rows equal to the focus user's best leading count."""
    events = _events_board(_stored_rollup(metrics.event_counts(_log(spark, source_dir), "day", by=["user_id"])))
    return insights.matching_best(events, "value", FOCUS_USER_ID)


def user_leader_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The days on which the focus user led the daily events board."""
    events = _events_board(_stored_rollup(metrics.event_counts(_log(spark, source_dir), "day", by=["user_id"])))
    return insights.user_rows(events, FOCUS_USER_ID)


SERIES_METRICS = (*COUNT_METRICS, "turnover")


def _series(log: DataFrame, grains=("day", "month")) -> DataFrame:
    """Long series of the five counts and turnover per day and/or month.

    One aggregation (grouping sets by date and by month when both grains
    are wanted) computes every value from a single scan.  Turnover rows
    exist only where purchases exist; NULL periods are left out.
    """
    aggs = [
        *count_aggregates(),
        F.sum(purchase_price()).cast(insights.SERIES_VALUE_TYPE).alias("turnover"),
    ]
    if tuple(grains) == ("day",):
        wide = log.groupBy("date").agg(*aggs).select(
            F.lit("day").alias("grain"), F.col("date").alias("period_start"), "*"
        )
    elif tuple(grains) == ("month",):
        wide = log.groupBy("month").agg(*aggs).select(
            F.lit("month").alias("grain"), month_start("month").alias("period_start"), "*"
        )
    else:
        both = log.groupingSets([["date"], ["month"]], "date", "month").agg(
            *aggs, F.grouping_id().alias("__gid")
        )
        by_day = F.col("__gid") == 1
        wide = both.select(
            F.when(by_day, F.lit("day")).otherwise(F.lit("month")).alias("grain"),
            F.when(by_day, F.col("date")).otherwise(month_start("month")).alias("period_start"),
            "*",
        )
    wide = wide.where(F.col("period_start").isNotNull()).select(
        "grain",
        "period_start",
        F.col("num_purchases").alias("__purchases"),
        *[F.col(m).cast(insights.SERIES_VALUE_TYPE).alias(m) for m in SERIES_METRICS],
    )
    long = wide.unpivot(["grain", "period_start", "__purchases"], list(SERIES_METRICS), "metric", "value")
    return long.where(
        (F.col("metric") != F.lit("turnover")) | (F.col("__purchases") > 0)
    ).select("grain", "metric", "period_start", "value")


def metric_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily and monthly counts and turnover as one long time series."""
    return _series(_log(spark, source_dir))


def _day_series(log: DataFrame) -> DataFrame:
    return _series(log, ("day",)).select("metric", F.col("period_start").alias("date"), "value")


def peak_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """The date or dates on which each daily metric peaks."""
    return insights.peaks(_day_series(_log(spark, source_dir)))


def daily_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Relative day-over-day change of each daily metric."""
    return insights.daily_change(_day_series(_log(spark, source_dir)))


def weekday_deviation_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each daily metric lies from its usual level on that weekday: surges and drops beyond the weekly rhythm."""
    return insights.weekday_deviation(_day_series(_log(spark, source_dir)))


def event_type_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each event type's share of the four types' combined count."""
    return insights.event_mix(metrics.event_counts(_log(spark, source_dir), "all"))


def user_activity_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user: busiest-day events, that per minute, and active days."""
    rollup = metrics.event_counts(_log(spark, source_dir), "day", by=["user_id"])
    return insights.activity_rate(rollup)


def daily_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """One dashboard row per day: the five counts and turnover."""
    return insights.overview(_log(spark, source_dir), "day")


def monthly_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """One dashboard row per month: the five counts and turnover."""
    return insights.overview(_log(spark, source_dir), "month")


def user_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per user: lifetime counts, spending and active days."""
    return insights.user_overview(_log(spark, source_dir))


# --------------------------------------------------------------- histograms


def _daily_values(log: DataFrame) -> DataFrame:
    """Daily counts in long form, stored once: the histograms read them several
    times (bounds, bin counts, edges) and they hold one row per day."""
    daily = _stored_rollup(metrics.event_counts(log, "day"))
    return daily.unpivot(["date"], list(COUNT_METRICS), "metric", "value")


def count_histogram_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bin edges of the daily count histograms: ``metric, bin, lower, upper``."""
    return histograms.count_bin_edges(_daily_values(_log(spark, source_dir))).select(
        "metric", "bin", "lower", "upper"
    )


def _stored_histograms(spark: SparkSession, hist: DataFrame, edge_type: str) -> DataFrame:
    """Write each metric's histogram as its own table of bins and read them back."""
    root = work_path(spark, "histograms")
    reports.write_histograms(hist, root)
    return reports.read_histograms(spark, root, edge_type)


def daily_event_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Histogram of days by each daily count metric, stored as bins."""
    hist = histograms.count_histogram(_daily_values(_log(spark, source_dir)))
    return _stored_histograms(spark, hist, "bigint")


def daily_turnover_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Histogram of days by turnover in 20 equal-width bins, stored as bins."""
    hist = _turnover_histogram(_log(spark, source_dir))
    return _stored_histograms(spark, hist, "double").drop("metric")


def _turnover_histogram(log: DataFrame) -> DataFrame:
    daily = _stored_rollup(metrics.turnover(log, "day"))
    values = daily.select(F.lit("turnover").alias("metric"), F.col("turnover").alias("value"))
    return histograms.equal_width_histogram(values)


def histogram_rebin(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily ``num_events`` histogram redrawn on equal-width bins."""
    hist = histograms.count_histogram(_daily_values(_log(spark, source_dir)))
    return histograms.rebin(hist.where(F.col("metric") == F.lit("num_events"))).drop("metric")


def write_histogram_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the daily ``num_events`` histogram and read the stored bins back."""
    hist = histograms.count_histogram(_daily_values(_log(spark, source_dir)))
    path = work_path(spark, "histogram")
    reports.write_histogram(hist.where(F.col("metric") == F.lit("num_events")), path)
    return reports.read_histogram(spark, path, "bigint")


def write_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the daily counts as a headerless report and read it back."""
    daily = event_counts_daily(spark, source_dir)
    path = work_path(spark, "report")
    reports.write_report(daily, path)
    return reports.read_report(spark, path, daily.schema)


ANALYSIS_COLUMNS = (
    "event_ts",
    "date",
    "month",
    "event_type",
    "product_id",
    "category_code",
    "brand",
    "price",
    "user_id",
)


def cached_sql_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily counts by SQL over the parsed log registered as a cached view.

    The view holds the analysis columns (parsed time, date, month, type,
    product attributes, price, user); the raw time text, session id and
    category id are not cached.
    """
    from storefront.plans.views import DAILY_COUNTS_SQL, register

    register(_log(spark, source_dir).select(*ANALYSIS_COLUMNS), "shop_log", cache=True)
    return spark.sql(DAILY_COUNTS_SQL.format(view="shop_log"))


# ------------------------------------------------------------ CSV deliveries


def _log_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    from storefront.sources.tables import LOG_LINES, read_table

    use_utc(spark)
    return read_table(spark, source_dir, LOG_LINES).select("file_name", "line_no", "line")


def scan_csv_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the delivered CSV lines into the typed log and store it.

    Broken lines go to a quarantine table beside the typed log; the stored
    typed log is returned.
    """
    from storefront.sources.ingest import load_csv_lines

    root = work_path(spark, "csv-log")
    table = load_csv_lines(_log_lines(spark, source_dir), f"{root}/log", f"{root}/quarantine")
    return table


def csv_header_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivered file: header shape and counts of data and bad lines."""
    from storefront.sources.csv_log import header_report

    return header_report(_log_lines(spark, source_dir))


# ------------------------------------------------------------ report suites


def _run(spark: SparkSession, source_dir: str, names=None) -> DataFrame:
    from storefront.plans.runner import read_log, run_store_reports
    from storefront.sources.tables import table_path

    log = read_log(spark, [table_path(source_dir, SHOP_EVENTS)])
    return run_store_reports(spark, log, work_path(spark, "reports"), only=names)


def store_report_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole batch job: write all 37 reports and return their row counts."""
    return _run(spark, source_dir)


def event_report_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the 23 event reports and return their row counts."""
    from storefront.plans.suites import event_report_names

    return _run(spark, source_dir, event_report_names())


def purchase_report_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the 13 purchase reports and the audit, returning their row counts."""
    from storefront.plans.suites import purchase_report_names

    return _run(spark, source_dir, purchase_report_names())


# ---------------------------------------------------------------- streaming


def _streamed(spark: SparkSession, source_dir: str, rollup_name: str) -> DataFrame:
    """Run a streaming rollup over the log table read as a stream, to the end."""
    from storefront.streaming import aggregates

    use_utc(spark)
    rollup = getattr(aggregates, rollup_name)
    stream = aggregates.table_stream(spark, source_dir, f"{SHOP_EVENTS}.parquet")
    root = work_path(spark, "stream", rollup.name)
    return aggregates.run_available(spark, stream, rollup, f"{root}/sink", f"{root}/checkpoint")


def streaming_event_counts_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily event counts maintained by a stream over the log."""
    return _streamed(spark, source_dir, "EVENT_COUNTS_DAILY")


def streaming_turnover_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily turnover maintained by a stream over the log."""
    return _streamed(spark, source_dir, "TURNOVER_DAILY")


def streaming_user_spending_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily spending per user maintained by a stream over the log."""
    return _streamed(spark, source_dir, "USER_SPENDING_DAILY")


def streaming_purchase_counts_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly purchase counts per dimension value maintained by a stream."""
    return _streamed(spark, source_dir, "PURCHASE_COUNTS_MONTHLY")


def live_session_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duration, events and spending of every session, maintained by a stream that late rows correct."""
    return _streamed(spark, source_dir, "SESSION_RESULTS")


# ------------------------------------------------------------------ findings


def notebook_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The follow-up findings of the reports, one row per stated fact.

    The reports behind them are written first, and everything is computed from
    the stored reports; see :func:`storefront.plans.findings.stored_findings`.
    """
    from storefront.plans.findings import ALL_FINDINGS, REPORTS, stored_findings
    from storefront.plans.runner import run_store_reports

    root = work_path(spark, "findings")
    run_store_reports(spark, _log(spark, source_dir), root, only=list(REPORTS))
    return stored_findings(spark, root, ALL_FINDINGS)


# ------------------------------------------------------------ more analyses


def session_funnel_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, sessions that viewed, carted and purchased, with step rates."""
    return insights.session_funnel(_log(spark, source_dir), "day")


def brand_turnover_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Turnover per brand and month, ranked within each month."""
    return insights.turnover_ranking(_log(spark, source_dir), "brand", "month")


def late_delivery_impact_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, events and turnover of the first and the late delivery."""
    from storefront.sources.tables import event_log

    use_utc(spark)
    first = event_log(raw_log(spark, source_dir, SHOP_EVENTS))
    late = event_log(raw_log(spark, source_dir, LATE_EVENTS))
    return insights.delivery_comparison(first, late, "day")


def resent_rows_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day of the late delivery, its rows and how many repeat first-delivery rows."""
    use_utc(spark)
    return deliveries.resent_rows(raw_log(spark, source_dir, SHOP_EVENTS), raw_log(spark, source_dir, LATE_EVENTS))


def late_delivery_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """The log with the late delivery merged in; rows it merely re-sends stay single."""
    return deliveries.merge(raw_log(spark, source_dir, SHOP_EVENTS), raw_log(spark, source_dir, LATE_EVENTS))


def monthly_log_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """The log stored by month, then the late delivery merged in: each month's rows, and how many of them were added."""
    from storefront.sources.log_store import MonthlyLog

    use_utc(spark)
    store = MonthlyLog(work_path(spark, "monthly-log"))
    store.merge(spark, raw_log(spark, source_dir, SHOP_EVENTS))
    former = store.months(spark).select(F.col("month").alias("m"), F.col("rows").alias("former")).checkpoint()
    store.merge(spark, raw_log(spark, source_dir, LATE_EVENTS))
    months = store.months(spark).join(former, F.col("month").eqNullSafe(F.col("m")), "left")
    added = F.col("rows") - F.coalesce("former", F.lit(0))
    return months.select("month", "rows", added.alias("added"), "users", "first_t", "last_t")


def product_buyers_by_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many different users bought each product between any two months, from stored daily sketches."""
    path = work_path(spark, "daily-buyers")
    buyers.store_daily_buyers(_log(spark, source_dir), path)
    found = buyers.buyers_in_ranges(spark, path, buyers.month_ranges(spark, path))
    return found.select("from_month", "to_month", "product_id", "buyers")


def reports_without_suspects(spark: SparkSession, source_dir: str) -> DataFrame:
    """All reports rebuilt without suspected bots, and how many rows of each that changes."""
    from storefront.plans.runner import store_reports_without_suspects

    return store_reports_without_suspects(spark, _log(spark, source_dir), work_path(spark, "without-suspects"))


def abandoned_carts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products left in users' carts at the end of the log, for reminders."""
    use_utc(spark)
    return journeys.abandoned_carts(raw_log(spark, source_dir))


def session_paths_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, how often each sequence of event types is a whole session."""
    use_utc(spark)
    return journeys.session_paths(raw_log(spark, source_dir))


def product_catalogue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Master list of products with their latest known attributes."""
    use_utc(spark)
    return journeys.product_catalogue(raw_log(spark, source_dir))


def also_bought_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each product, the ten others that most of its buyers also bought."""
    return recommendations.also_bought(raw_log(spark, source_dir))


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every user, ten products they have never bought and are likeliest to buy next."""
    return recommendations.recommend(raw_log(spark, source_dir))


def cart_to_purchase_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per category, how many carts end in a purchase, and after what time."""
    use_utc(spark)
    return journeys.cart_to_purchase_time(raw_log(spark, source_dir, JOURNEY_EVENTS))


def user_busiest_minute(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user, the most events within any 60 seconds: bots act in bursts that daily averages hide."""
    use_utc(spark)
    return journeys.busiest_span(raw_log(spark, source_dir), 60)


def delivered_files_report_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The batch job on delivered CSV files: all 37 reports, with the row count and total of each.

    Broken lines are kept in a quarantine table beside the reports.
    """
    from storefront.plans.runner import run_store_reports
    from storefront.sources.csv_log import parse_lines
    from storefront.sources.ingest import write_by_file
    from storefront.sources.tables import event_log

    root = work_path(spark, "delivered-reports")
    rows, quarantine = parse_lines(_log_lines(spark, source_dir))
    write_by_file(quarantine, f"{root}/quarantine")
    return run_store_reports(spark, event_log(rows.drop("file_name", "line_no")), f"{root}/reports", totals=True)


def hourly_event_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five counts per hour of the day over the whole log."""
    return insights.hourly_profile(_log(spark, source_dir))


def category_level_purchases_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly purchases at every level of the dotted category path."""
    return insights.category_levels(_log(spark, source_dir), "month")


def user_retention_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users of each first-activity month who are active in each month."""
    return insights.retention(_log(spark, source_dir))


def price_drift_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product and month: lowest, highest and mean price of its events."""
    return insights.price_drift(_log(spark, source_dir), "month")
