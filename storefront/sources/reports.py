"""Report folders: headerless CSV results and histogram tables.

A report is a folder of CSV part files without a header, written by Spark's
committer (parts first, then ``_SUCCESS``).  The reader supplies the column
names and types, and a part that cannot be parsed fails the read instead of
being treated as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storefront.functions.time import month_start

HISTOGRAM_COLUMNS = ("bin", "lower", "upper", "count")
# Stands for a quoted empty field while a report is parsed.
EMPTY_MARK = "\u0001"


def write_report(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    fmt: str = "csv",
    header: bool = False,
) -> None:
    """Write ``df`` as a report folder, columns in their current order.

    The default mode fails when the folder exists and leaves it unchanged;
    ``overwrite`` replaces it.  NULL is written as an empty field.
    """
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", header).option("nullValue", "")
        # Spaces around a text belong to it.
        writer = writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    writer.save(path)


def read_report(
    spark: SparkSession, path: str, schema: T.StructType | str, fmt: str = "csv"
) -> DataFrame:
    """Read every part of a report folder as one table with the given schema.

    Malformed content fails the job (``FAILFAST``) rather than vanishing.
    """
    reader = spark.read.schema(schema).format(fmt)
    if fmt != "csv":
        return reader.load(path)
    # Quoted fields may span lines; parts are small, so whole-file parsing is
    # cheap.  A quoted empty field is an empty string and a bare empty field
    # is NULL; the marker keeps the two apart while parsing.
    df = (
        reader.option("header", False)
        .option("mode", "FAILFAST")
        .option("multiLine", True)
        .option("emptyValue", EMPTY_MARK)
        .load(path)
    )
    return df.select(
        *[
            F.when(F.col(f.name) == F.lit(EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def histogram_schema(edge_type: str = "double") -> T.StructType:
    """Schema of a stored histogram: ``bin int, lower, upper, count bigint``."""
    return T.StructType(
        [
            T.StructField("bin", T.IntegerType()),
            T.StructField("lower", T.DataType.fromDDL(edge_type)),
            T.StructField("upper", T.DataType.fromDDL(edge_type)),
            T.StructField("count", T.LongType()),
        ]
    )


def write_histogram(hist: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store a histogram as a table of bins, one row per bin."""
    write_report(hist.select(*HISTOGRAM_COLUMNS), path, mode=mode)


def read_histogram(spark: SparkSession, path: str, edge_type: str = "double") -> DataFrame:
    """Load a stored histogram with typed edges and counts, ordered by bin."""
    return read_report(spark, path, histogram_schema(edge_type)).orderBy("bin")


def write_histograms(hist: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store several histograms at once, one folder of bins per ``metric``.

    One job writes ``<path>/metric=<name>/`` for every metric.
    """
    (
        hist.select("metric", *HISTOGRAM_COLUMNS)
        .write.mode(mode)
        .partitionBy("metric")
        .option("header", False)
        .option("nullValue", "")
        .csv(path)
    )


def read_histograms(spark: SparkSession, path: str, edge_type: str = "double") -> DataFrame:
    """Load histograms stored by :func:`write_histograms`, with their metric."""
    stored = read_report(
        spark, path, histogram_schema(edge_type).add("metric", T.StringType())
    )
    return stored.select("metric", *HISTOGRAM_COLUMNS)


def typed_report(report: DataFrame, grain: str, metrics) -> DataFrame:
    """Cast a count report read as text back to numbers and dates.

    Counts become ``bigint``; the period becomes ``period_start``: the date,
    or the first day of a ``yyyy-MM`` month.  Empty or NULL periods give NULL.
    """
    if grain == "day":
        start = F.try_to_date(F.nullif(F.col("date"), F.lit("")), "yyyy-MM-dd")
    elif grain == "month":
        start = month_start(F.nullif(F.col("month"), F.lit("")))
    else:
        raise ValueError("typed reports need grain day or month")
    return report.select(
        F.lit(grain).alias("grain"),
        start.alias("period_start"),
        *[F.col(m).cast("bigint").alias(m) for m in metrics],
    )
