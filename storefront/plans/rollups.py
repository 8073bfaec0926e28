"""The rollups behind the reports, stored per delivery of the log.

Every report derives from two rollups that are sums over the rows of the log.
Those of a new delivery are therefore stored beside those of earlier ones, and
adding them up gives the rollups of the whole log: rows that were delivered
before are never read again.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.plans.suites import popularity_rollup, report_rollup
from storefront.session import path_exists

KEYS = {"user_day": ["user_id", "date"], "popularity": ["dimension", "value", "month"]}
DELIVERY = "delivery"


def add_delivery(spark: SparkSession, log: DataFrame, root: str, delivery: str) -> None:
    """Store the rollups of ``log``, the rows of one ``delivery``, under ``root``.

    A delivery whose rollups are complete is left as it is, so that it counts
    once however often it is added; what a stopped run left of it is replaced.
    """

    def store(name: str, rollup: DataFrame) -> None:
        path = f"{root.rstrip('/')}/{name}/{DELIVERY}={delivery}"
        if not path_exists(spark, f"{path}/_SUCCESS"):
            rollup.write.mode("overwrite").parquet(path)

    with ThreadPoolExecutor(max_workers=2) as pool:
        list(pool.map(store, KEYS, (report_rollup(log), popularity_rollup(log))))


def stored_rollups(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The report rollup and the popularity rollup over all deliveries stored under ``root``."""

    def merged(name: str) -> DataFrame:
        parts = spark.read.parquet(f"{root.rstrip('/')}/{name}").drop(DELIVERY)
        sums = [F.sum(f.name).cast(f.dataType).alias(f.name) for f in parts.schema if f.name not in KEYS[name]]
        return parts.groupBy(*KEYS[name]).agg(*sums)

    return merged("user_day"), merged("popularity")
