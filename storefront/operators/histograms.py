"""Histograms as tables of bins ``(bin, lower, upper, count)``.

Bins are ``[lower, upper)`` except the last, which is closed; empty bins are
returned with count 0.  Inputs are long tables with a ``metric`` column, so
one pass builds the histograms of several metrics.  Bin assignment uses exact
integer or decimal arithmetic, so no value moves across an edge by rounding.
The bound tables hold one row per metric and the joins are equi-joins on
``metric``; adaptive execution broadcasts them at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Target number of bins of the integer-width count histograms.
COUNT_BIN_TARGET = 20
# Number of bins of the equal-width money histograms.
EQUAL_WIDTH_BINS = 20


def count_bin_edges(values: DataFrame, target: int = COUNT_BIN_TARGET) -> DataFrame:
    """Integer-width bins from 0 to the maximum value of each metric.

    ``values`` has ``metric`` and non-negative integer ``value``.  With
    ``m = max(maximum, 1)``, ``w = max(m div target, 1)`` and
    ``n = ceil(m / w)``, bin ``b`` spans ``[b*w, (b+1)*w)`` and the last bin
    ends at ``m``; so there are between 1 and ``2*target - 1`` bins.  Columns
    ``metric, bin, lower, upper`` plus the helper ``width`` and ``bins``.
    """
    m = F.greatest(F.max("value").cast("bigint"), F.lit(1).cast("bigint"))
    bounds = (
        values.groupBy("metric")
        .agg(m.alias("top"))
        .withColumn("width", F.expr(f"greatest(top div {int(target)}, 1)"))
        .withColumn("bins", F.expr("(top + width - 1) div width"))
    )
    return bounds.select(
        "metric",
        "width",
        "bins",
        "top",
        F.explode(F.sequence(F.lit(0), F.col("bins").cast("int") - 1)).alias("bin"),
    ).select(
        "metric",
        F.col("bin").cast("int").alias("bin"),
        (F.col("bin") * F.col("width")).cast("bigint").alias("lower"),
        F.when(F.col("bin") == F.col("bins") - 1, F.col("top"))
        .otherwise((F.col("bin") + 1) * F.col("width"))
        .cast("bigint")
        .alias("upper"),
        "width",
        "bins",
    )


def count_histogram(values: DataFrame, target: int = COUNT_BIN_TARGET) -> DataFrame:
    """Histogram of integer values on :func:`count_bin_edges` bins.

    A value ``v`` falls in bin ``min(v div w, n - 1)``.  Columns
    ``metric, bin, lower, upper, count``; counts per metric sum to the
    number of input rows with a non-NULL value.
    """
    vals = values.where(F.col("value").isNotNull())
    edges = count_bin_edges(vals, target)
    params = edges.select("metric", "width", "bins").distinct()
    counted = (
        vals.join(params, "metric")
        .select(
            "metric",
            F.least(
                F.expr("value div width"), F.col("bins") - F.lit(1)
            ).cast("int").alias("bin"),
        )
        .groupBy("metric", "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return (
        edges.join(counted, ["metric", "bin"], "left")
        .select(
            "metric",
            "bin",
            "lower",
            "upper",
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
    )


def equal_width_histogram(values: DataFrame, bins: int = EQUAL_WIDTH_BINS) -> DataFrame:
    """Histogram on ``bins`` equal bins from the minimum to the maximum value.

    ``values`` has ``metric`` and a numeric (decimal) ``value``; NULL values
    are skipped.  Bin ``b`` spans ``lo + b(hi-lo)/bins`` to
    ``lo + (b+1)(hi-lo)/bins``.  A value falls in
    ``min((v - lo) * bins div (hi - lo), bins - 1)``, computed exactly.  When
    ``lo = hi`` there is a single bin ``[lo, lo]`` holding every value.  A
    metric without values has no rows.  Columns
    ``metric, bin, lower, upper, count`` with double edges.
    """
    vals = values.where(F.col("value").isNotNull())
    bounds = vals.groupBy("metric").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    bounds = bounds.withColumn(
        "nbins", F.when(F.col("lo") == F.col("hi"), F.lit(1)).otherwise(F.lit(bins))
    )
    edges = bounds.select(
        "metric",
        "lo",
        "hi",
        "nbins",
        F.explode(F.sequence(F.lit(0), F.col("nbins") - 1)).alias("bin"),
    ).select(
        "metric",
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("hi") - F.col("lo")) * F.col("bin") / F.col("nbins"))
        .cast("double")
        .alias("lower"),
        F.when(F.col("bin") == F.col("nbins") - 1, F.col("hi"))
        .otherwise(F.col("lo") + (F.col("hi") - F.col("lo")) * (F.col("bin") + 1) / F.col("nbins"))
        .cast("double")
        .alias("upper"),
    )
    counted = (
        vals.join(bounds, "metric")
        .select(
            "metric",
            F.when(F.col("lo") == F.col("hi"), F.lit(0))
            .otherwise(
                F.least(
                    F.expr(f"((value - lo) * {int(bins)}) div (hi - lo)"),
                    F.lit(bins - 1),
                )
            )
            .cast("int")
            .alias("bin"),
        )
        .groupBy("metric", "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return edges.join(counted, ["metric", "bin"], "left").select(
        "metric",
        "bin",
        "lower",
        "upper",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def rebin(hist: DataFrame, bins: int | None = None) -> DataFrame:
    """Redraw a histogram on equal-width bins, each count at its bin midpoint.

    ``hist`` has ``metric, bin, lower, upper, count``.  Per metric, with
    ``lo`` the smallest lower edge and ``hi`` the largest upper edge, the
    output has ``bins`` (default: as many as the input) equal bins from
    ``lo`` to ``hi``; an input count lands in the bin of its midpoint
    ``(lower + upper) / 2``, computed exactly on doubled integer edges.  A
    metric whose ``lo = hi`` passes through unchanged.  Total counts are
    preserved.  Columns ``metric, bin, lower, upper, count`` with double edges.
    """
    stats = hist.groupBy("metric").agg(
        F.min("lower").alias("lo"),
        F.max("upper").alias("hi"),
        F.count(F.lit(1)).alias("n_in"),
    )
    nb = F.lit(bins) if bins is not None else F.col("n_in")
    stats = stats.withColumn("nbins", F.when(F.col("lo") == F.col("hi"), F.lit(1)).otherwise(nb))
    edges = stats.select(
        "metric",
        "lo",
        "hi",
        "nbins",
        F.explode(F.sequence(F.lit(0), F.col("nbins").cast("int") - 1)).alias("bin"),
    ).select(
        "metric",
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("hi") - F.col("lo")) * F.col("bin") / F.col("nbins"))
        .cast("double")
        .alias("lower"),
        F.when(F.col("bin") == F.col("nbins") - 1, F.col("hi").cast("double"))
        .otherwise(
            F.col("lo") + (F.col("hi") - F.col("lo")) * (F.col("bin") + 1) / F.col("nbins")
        )
        .cast("double")
        .alias("upper"),
    )
    # Midpoint m = (lower + upper) / 2 falls in floor((m - lo) * nbins / (hi - lo)),
    # i.e. ((lower + upper) - 2*lo) * nbins div (2 * (hi - lo)), exact in decimals.
    placed = (
        hist.join(stats, "metric")
        .select(
            "metric",
            F.when(F.col("lo") == F.col("hi"), F.lit(0))
            .otherwise(
                F.least(
                    F.expr(
                        "((cast(lower as decimal(38,6)) + cast(upper as decimal(38,6)) "
                        "- 2 * cast(lo as decimal(38,6))) * nbins) "
                        "div (2 * (cast(hi as decimal(38,6)) - cast(lo as decimal(38,6))))"
                    ),
                    F.col("nbins") - 1,
                )
            )
            .cast("int")
            .alias("bin"),
            "count",
        )
        .groupBy("metric", "bin")
        .agg(F.sum("count").alias("count"))
    )
    return edges.join(placed, ["metric", "bin"], "left").select(
        "metric",
        "bin",
        "lower",
        "upper",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )
