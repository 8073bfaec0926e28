"""From raw documents to packed training sequences.

Every stage works on all documents that the one before kept.  All but the last
return the columns of ``documents``; each result is stored as Parquet before the
next stage reads it.

Run with ``spark-submit corpus_pipeline.py SOURCE_DIR OUTPUT_DIR``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.llm import decontamination, near_duplicates, packing, personal_data, quality
from storefront.llm.common import stored, table, tokenizer_path
from storefront.llm.queries import GOOD, held_out


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality network, trained on the folder's labels, rejects."""
    labels = table(spark, sf_dir, "labels").filter(~held_out(F.col("doc_id")))
    network = quality.fit(table(spark, sf_dir, "documents"), labels)
    return quality.score(docs, network, into="_score").filter(F.col("_score") >= GOOD).drop("_score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of lowest id of each group that shares four fifths of its five-word shingles.

    An id names one document: of rows that repeat it, as when a partition is
    delivered twice, one stays.  Rows without an id cannot be told apart and all stay.
    """
    groups = near_duplicates.near_duplicates(docs, words=5, percent=80)
    kept = docs.join(groups.filter(~F.col("kept")).select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    repeated = groups.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    found = decontamination.leaks(docs, table(spark, sf_dir, "benchmark"))
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and count their characters anew."""
    return personal_data.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 1024 tokens."""
    return packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the documents of a source folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs


if __name__ == "__main__":
    source, output = sys.argv[1:]
    run(SparkSession.builder.appName("corpus pipeline").getOrCreate(), source).write.parquet(output)
