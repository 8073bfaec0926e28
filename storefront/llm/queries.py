"""The text operators applied to the tables of a source folder.

Each function takes a ``SparkSession`` and the folder holding the Parquet
tables and returns a DataFrame over the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.llm import byte_pairs, chat_format, decontamination, language_id, near_duplicates, packing, personal_data, quality, ranked_search, token_files, top_scores, url_rules
from storefront.llm.common import table, tokenizer_path
from storefront.session import work_path

# URL rules of the crawl, and sites that serve nothing but advertising.
CRAWL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
SPAM_SITES = ("spam-farm.example.org/", "cheap-pills.example.com/")


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    pages = table(spark, source_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, CRAWL_RULES, SPAM_SITES).drop("url")


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the base kinds, all spans, and the highest score."""
    found = personal_data.find_spans(table(spark, source_dir, "documents").select("doc_id", "text"))
    kinds = personal_data.BASE_KINDS
    places = F.transform("pii_spans", lambda s: s["place"])
    counts = {f"n_{kind}": (F.size(places) - F.size(F.array_remove(places, i))).cast("long") for i, kind in enumerate(kinds)}
    base = F.filter("pii_spans", lambda s: s["place"] < len(kinds))
    return found.withColumns(
        counts
        | {
            "base_sha256": F.sha2(personal_data.describe(base), 256),
            "spans": personal_data.describe(F.col("pii_spans")),
            "top_score": F.array_max(F.transform("pii_spans", lambda s: s["score"])),
        }
    ).drop("text", "pii_spans")


def chat_digests(rows: DataFrame) -> DataFrame:
    """Rows of conversations formatted as training text, and digests of what is read back from it."""
    records = chat_format.records_of_rows(rows)
    formatted = chat_format.format_turns(records, chat_format.turns_of_struct(records, "record")).drop("record")
    read = chat_format.learned_text(formatted).withColumn("turns", chat_format.read_turns(F.col("formatted")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def token_file_contents(spark: SparkSession, source_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents written to a token file and read back: their places, lengths and checksums."""
    path = work_path(spark, "token-file")
    documents = table(spark, source_dir, "documents")
    token_files.write_tokens(documents, path, tokenizer_path("word_bpe_49k.json", tokenizer), end_id=1)
    return token_files.read_tokens(spark, path).drop("ids")


def packed_documents(spark: SparkSession, source_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into training sequences of 1024 tokens: the place and checksum of every piece."""
    documents = table(spark, source_dir, "documents")
    return packing.pack_documents(documents, tokenizer_path("byte_bpe_50k.json", tokenizer), end_id=0).drop("ids")


def held_out(key: Column) -> Column:
    """Whether a document is kept apart from training, to measure classifiers."""
    return F.crc32(key.cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from the texts and languages of those not held out."""
    documents = table(spark, source_dir, "documents")
    learned = language_id.fit(documents.filter(~held_out(F.col("doc_id"))))
    out = documents.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out"))
    return language_id.predict(out, learned).drop("text")


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten vectors of highest inner product for every hundredth embedding, in steps of 1/1024."""
    rows = table(spark, source_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    whole = F.transform("vector", lambda x: F.floor(x * 1024))
    rows = rows.withColumn("vector", F.when(top_scores.usable(F.col("vector")), whole))
    return top_scores.top_scores(rows, F.col("vec_id") % 100 == 0, 10)


# Documents that score less are rejected.
GOOD = 0.7


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels of those not held out."""
    documents = table(spark, source_dir, "documents").select("doc_id", "text")
    labels = table(spark, source_dir, "labels").filter(~held_out(F.col("doc_id")))
    scored = quality.score(documents, quality.fit(documents, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document: 85 percent of the shingles of three words are shared."""
    return near_duplicates.near_duplicates(table(spark, source_dir, "documents"), words=3, percent=85)


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that contain items of the benchmark, and which ones."""
    return decontamination.leaks(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def byte_pair_round_trip(spark: SparkSession, source_dir: str, ranks: str | None = None) -> DataFrame:
    """Number and digest of the byte-level BPE ids of every document, and the digest of what they decode to."""
    known = byte_pairs.read_ranks(tokenizer_path("byte_bpe_50k.tiktoken", ranks))
    coded = byte_pairs.encode(table(spark, source_dir, "documents").select("doc_id", "text"), known)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(byte_pairs.little_endian(F.col("ids")), 256).alias("ids_sha256"),
        F.sha2(byte_pairs.decode(F.col("ids"), known), 256).alias("decoded_sha256"),
    )


def documents_for_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their terms."""
    return ranked_search.search(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"), 10)
