"""How many different users bought a product in any range of dates.

Buyers of several days cannot be added up, since the same user may buy on each.  So a
small sketch of the buyers is stored per product and day; sketches of any days merge
into one that counts every buyer once.  A sketch also takes in the same buyers twice
without a change, so days may be stored again, and late rows added to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.operators.metrics import purchases

# 2 ** PRECISION registers: the standard error is 0.8 percent, and small numbers are exact.
PRECISION = 14


def store_daily_buyers(log: DataFrame, path: str) -> None:
    """Add the buyers per product and day in ``log`` to those stored at ``path``.

    Only the rows given are read.  Purchases without a user, product or date are left out.
    """
    bought = purchases(log).where("user_id is not null and product_id is not null and date is not null")
    daily = bought.groupBy("date", "product_id").agg(F.hll_sketch_agg("user_id", F.lit(PRECISION)).alias("buyers"))
    daily.repartitionByRange("date", "product_id").write.mode("append").partitionBy("date").parquet(path)


def buyers_in_ranges(spark: SparkSession, path: str, ranges: DataFrame) -> DataFrame:
    """The estimated number of ``buyers`` of each product in each of the ``ranges`` (from_date, to_date, ...).

    Both dates belong to the range.  Further columns of ``ranges`` are returned
    with it; products without a buyer in a range have no row.  ``ranges`` are few.
    """
    days = spark.read.schema("product_id bigint, buyers binary, date date").parquet(path)
    # Sketches of days that the same ranges cover are merged once, before they go to each range.
    dates = days.select("date").distinct()
    covering = dates.join(F.broadcast(ranges), F.col("date").between(F.col("from_date"), F.col("to_date")))
    groups = covering.groupBy("date").agg(F.array_sort(F.collect_set(F.struct(*ranges.columns))).alias("ranges"))
    merged = days.join(F.broadcast(groups), "date").groupBy("ranges", "product_id").agg(F.hll_union_agg("buyers").alias("buyers"))
    each = merged.select(F.explode("ranges").alias("range"), "product_id", "buyers")
    found = each.groupBy("range", "product_id").agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).cast("double").alias("buyers"))
    return found.select("range.*", "product_id", "buyers")


def month_ranges(spark: SparkSession, path: str) -> DataFrame:
    """Every pair of months with stored buyers, the first not after the second, and the dates they span."""
    months = spark.read.schema("date date").parquet(path).select(F.trunc("date", "month").alias("month")).distinct()
    pairs = months.select(F.col("month").alias("from_date")).join(months, F.col("from_date") <= F.col("month"))
    return pairs.select(
        F.date_format("from_date", "yyyy-MM").alias("from_month"),
        F.date_format("month", "yyyy-MM").alias("to_month"),
        "from_date",
        F.last_day("month").alias("to_date"),
    )
