"""Comparing and merging deliveries of the log that may re-send rows.

Deliveries are tagged, put together and grouped once by their whole content, so
a row with many copies is one row with a count, and copies are never paired.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.functions.time import day_key, parse_event_time
from storefront.schema import LOG_COLUMNS

# Rows that one task groups at most, on average: it holds all their different texts in memory.
ROWS_PER_TASK = 1_000_000


def copy_counts(first: DataFrame, late: DataFrame) -> DataFrame:
    """Every distinct raw log row with its copies in each delivery, ``first_n`` and ``late_n``."""
    columns = list(LOG_COLUMNS)
    tagged = first.select(*columns, F.lit(False).alias("__late")).unionAll(late.select(*columns, F.lit(True).alias("__late")))
    tasks = math.ceil(tagged.count() / ROWS_PER_TASK)
    if tasks > int(first.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        # Without the price: Spark groups by a normalized one and would deal the rows out again.
        tagged = tagged.repartition(tasks, *[c for c in columns if c != "price"])
    return tagged.groupBy(*columns).agg(F.count_if(~F.col("__late")).alias("first_n"), F.count_if("__late").alias("late_n"))


def merge(first: DataFrame, late: DataFrame) -> DataFrame:
    """The log with what a late delivery adds to it: of each row, as many copies as the richer delivery has."""
    counts = copy_counts(first, late)
    return counts.select(*LOG_COLUMNS, F.explode(F.sequence(F.lit(1).cast("bigint"), F.greatest("first_n", "late_n"))).alias("__copy")).drop("__copy")


def resent_rows(first: DataFrame, late: DataFrame) -> DataFrame:
    """Per day, how many rows of a late delivery repeat rows of the first one.

    A late row counts as re-sent up to the number of identical rows of the first
    delivery.  Columns: ``date, late_rows, resent_rows, resent_share``.
    """
    sent = copy_counts(first, late).where("late_n > 0")
    daily = sent.groupBy(day_key(parse_event_time("event_time")).alias("date")).agg(
        F.sum("late_n").alias("late_rows"), F.sum(F.least("first_n", "late_n")).alias("resent_rows")
    )
    return daily.withColumn("resent_share", F.col("resent_rows").cast("double") / F.col("late_rows"))
