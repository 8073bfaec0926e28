"""The log kept by month, so that a question about one month or one user reads few files.

Rows lie in folders by month and, within a month, by group of users; inside a file
they are sorted by user.  Spark lists only the folders that a filter on ``month`` or
``user_group`` allows, and skips blocks of a file by their lowest and highest user.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storefront.functions.time import month_key, parse_event_time
from storefront.operators.deliveries import copy_counts
from storefront.schema import LOG_COLUMNS, RAW_LOG_SCHEMA
from storefront.session import path_exists

FOLDERS = ["month", "user_group"]
SCHEMA = T.StructType([*RAW_LOG_SCHEMA, T.StructField("t", T.TimestampType()), T.StructField("month", T.StringType()), T.StructField("user_group", T.IntegerType())])


@dataclass(frozen=True)
class MonthlyLog:
    """The raw log at ``path``, with the time ``t`` and ``month`` of each row; unreadable times have month NULL.

    ``groups`` is the number of user groups per month, and must stay the same for a store.
    """

    path: str
    groups: int = 16

    def read(self, spark: SparkSession) -> DataFrame:
        """All stored rows; filters on ``month`` choose the folders that are read."""
        if not path_exists(spark, self.path):
            return spark.createDataFrame([], SCHEMA)
        return spark.read.schema(SCHEMA).parquet(self.path)

    def of_user(self, spark: SparkSession, user_id: int) -> DataFrame:
        """The rows of one user, read from the folders of the user's group only."""
        group = F.lit(user_id % self.groups)
        return self.read(spark).where((F.col("user_group") == group) & (F.col("user_id") == user_id))

    def merge(self, spark: SparkSession, delivery: DataFrame) -> None:
        """Add what a ``delivery`` of raw rows has beyond the stored log.

        Of equal rows, as many are kept as the store or the delivery has, whichever
        has more.  New rows go to new files, and no stored file is changed.  Merging
        the same delivery again adds nothing, or what a stopped merge left out.
        Merge one delivery at a time.
        """
        rows = delivery.select(*LOG_COLUMNS)
        if path_exists(spark, self.path):
            months = [r.month for r in rows.select(self._month()).distinct().collect()]
            touched = F.col("month").isin([m for m in months if m is not None])
            if None in months:
                touched = F.coalesce(touched, F.lit(True))
            counts = copy_counts(self.read(spark).where(touched), rows)
            more = F.sequence(F.lit(1).cast("bigint"), F.col("late_n") - F.col("first_n"))
            rows = counts.where("late_n > first_n").select(*LOG_COLUMNS, F.explode(more).alias("copy")).drop("copy")
        shaped = rows.withColumns(
            {"t": parse_event_time("event_time"), "month": self._month(), "user_group": F.pmod("user_id", F.lit(self.groups)).cast("int")}
        )
        # Ranges also split the rows of one user over several tasks.
        order = [*FOLDERS, "user_id", "t"]
        spread = shaped.repartitionByRange(*order, "product_id", "user_session").sortWithinPartitions(*order)
        spread.write.mode("append").partitionBy(*FOLDERS).parquet(self.path)

    def months(self, spark: SparkSession) -> DataFrame:
        """Per month: stored ``rows``, distinct ``users``, and the first and last time."""
        return self.read(spark).groupBy("month").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("user_id").alias("users"),
            F.min("t").alias("first_t"),
            F.max("t").alias("last_t"),
        )

    @staticmethod
    def _month() -> Column:
        return month_key(parse_event_time("event_time")).alias("month")
