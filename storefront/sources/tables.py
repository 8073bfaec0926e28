"""Loading delivered event logs and shaping them for analysis."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storefront.functions.events import price_decimal
from storefront.functions.time import day_key, month_key, parse_event_time
from storefront.schema import LOG_COLUMNS

SHOP_EVENTS = "shop_events"
LATE_EVENTS = "late_events"
LOG_LINES = "log_lines"
JOURNEY_EVENTS = "journey_events"


def table_path(source_dir: str, name: str) -> str:
    """Path of a Parquet table ``name`` inside a source folder."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a source folder."""
    return spark.read.parquet(table_path(source_dir, name))


def union_logs(*logs: DataFrame) -> DataFrame:
    """Concatenate deliveries of the log by column name, duplicates kept.

    A multiset sum: nothing is deduplicated or changed, so the row count is the
    sum of the inputs' counts.  Columns missing from a delivery become NULL.
    """
    if not logs:
        raise ValueError("union_logs needs at least one log")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), logs)


def event_log(raw: DataFrame, price_scale: int = 2) -> DataFrame:
    """The analysis view of a delivered log.

    Adds ``event_ts`` (the parsed time, NULL when unreadable), ``date`` and
    ``month`` (NULL with the time), and turns ``price`` into a decimal.  The
    other columns pass through unchanged.  Everything is a projection, so
    Catalyst prunes whatever a query does not use down to the file scan.
    """
    fields = dict((f.name, f.dataType) for f in raw.schema.fields)
    if isinstance(fields.get("event_time"), (T.TimestampType, T.TimestampNTZType)):
        ts = F.col("event_time").cast("timestamp")
    else:
        ts = parse_event_time("event_time")
    cols = [F.col(c) for c in raw.columns if c != "price"]
    if "price" in fields:
        cols.append(price_decimal("price", price_scale).alias("price"))
    return (
        raw.select(*cols, ts.alias("event_ts"))
        .withColumn("date", day_key("event_ts"))
        .withColumn("month", month_key("event_ts"))
    )


def raw_log(spark: SparkSession, source_dir: str, name: str = SHOP_EVENTS) -> DataFrame:
    """The delivered log table as it is, nine columns."""
    return read_table(spark, source_dir, name).select(*LOG_COLUMNS)


def shop_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main delivery of the log, shaped by :func:`event_log`."""
    return event_log(raw_log(spark, source_dir, SHOP_EVENTS))


def combined_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main and late deliveries together, never deduplicated."""
    return event_log(
        union_logs(
            raw_log(spark, source_dir, SHOP_EVENTS),
            raw_log(spark, source_dir, LATE_EVENTS),
        )
    )
