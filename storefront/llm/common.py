"""Helpers shared by the text operators: reading tables, storing intermediate
results in the shared folder, and cutting long texts natively."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.session import work_path

# Code points per block when a long text is cut up; see `blocks`.
BLOCK = 4096


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a source folder."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_path(name: str, path: str | None = None) -> str:
    """``path``, or the file ``name`` in the folder that TOKENIZER_DIR names."""
    if path:
        return path
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"give the path of {name}, or name its folder in TOKENIZER_DIR")
    return os.path.join(folder, name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Cuts the lineage: later steps reread the table when executors are lost,
    and nothing upstream runs twice.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def drop_stored(df: DataFrame) -> None:
    """Delete the table behind ``df``, which `stored` wrote earlier in this run."""
    spark = df.sparkSession
    folders = {f.rsplit("/", 1)[0] for f in df.inputFiles()}
    for folder in folders:
        if "/storefront-work/" in folder:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def blocks(text: Column) -> Column:
    """``text`` as an array of pieces of `BLOCK` code points (the last is shorter)."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))


def cut(pieces: Column, start: Column, end: Column) -> Column:
    """Code points ``start`` to ``end`` (exclusive) of the text behind `blocks`.

    Touches only the blocks concerned, so that cutting a whole text into many
    spans takes time in proportion to its length.
    """
    first = F.floor(start / BLOCK).cast("int")
    last = F.floor((end - 1) / BLOCK).cast("int")
    near = F.array_join(F.slice(pieces, first + 1, last - first + 1), "")
    return F.when(end > start, F.substring(near, (start - first * BLOCK + 1).cast("int"), (end - start).cast("int"))).otherwise("")


def running(values: Column, combine=lambda a, b: a + b) -> Column:
    """For each element of an array of non-negative bigints, the combination of
    those before it: by default their sum, 0 for the first.

    Works in groups of `GROUP`, since an array that grows by one element at a
    time is copied each time.
    """
    zero = F.lit(0).cast("bigint")

    def scan(items: Column, start: Column) -> Column:
        empty = F.array().cast("array<bigint>")
        return F.aggregate(
            items,
            F.struct(start.alias("at"), empty.alias("out")),
            lambda acc, v: F.struct(combine(acc["at"], v).alias("at"), F.concat(acc["out"], F.array(acc["at"])).alias("out")),
            lambda acc: acc["out"],
        )

    groups = F.transform(F.sequence(F.lit(0), F.floor(F.size(values) / GROUP).cast("int")), lambda g: F.slice(values, g * GROUP + 1, GROUP))
    totals = F.transform(groups, lambda g: F.aggregate(g, zero, combine))
    return F.flatten(F.zip_with(groups, scan(totals, zero), scan))


GROUP = 256
