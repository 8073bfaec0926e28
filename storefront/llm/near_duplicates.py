"""Groups of near-duplicate texts by circulant MinHash, confirmed exactly.

A text is the set of its word shingles.  Two random permutations make its whole
signature: one scrambles the shingles, the other, shifted by k places, gives
coordinate k as the smallest value.  Texts that agree on a band of coordinates
are candidates, and pairs are linked only by the Jaccard similarity of their
full sets.

Equal sets are one text from the start.  Small buckets of candidates are
compared pair by pair.  In a large bucket every text is compared with one
central text, the pivot.  Texts linked to it are in one group already; any
other link within the bucket must share one of the few shingles that come first
when those outside the pivot are listed first (a text may lack only so many of
another's shingles), so only texts that share such a shingle are compared.
No bucket is cut short, and none is expanded into all its pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefront.llm.common import drop_stored, stored
from storefront.llm.components import components
from storefront.llm.tokens import text_chunks
from storefront.llm.words import byte_values, hash_words, mix, shingles

# Coordinates per band, and the chance of missing a pair of just the wanted similarity.
ROWS, MISS = 5, 1e-7

# Buckets of up to so many texts are compared pair by pair.
SMALL = 8

# A pivot is compared in tasks of its own for each so many bucket places of its partners.
PARTNERS = 10_000

# Sizes that differ by less than this factor are one class.
CLASS = 1.02

# Chosen ids up to this number are sent to all tasks (8 bytes each).
BROADCAST_IDS = 2_000_000


def band_count(percent: int) -> int:
    """Bands needed to find pairs of ``percent`` similarity but for a chance of `MISS`."""
    return math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** ROWS))


def _permute(x: np.ndarray) -> np.ndarray:
    """A bijection of 32-bit numbers, in place."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x85EBCA6B)
    x ^= x >> np.uint32(13)
    x *= np.uint32(0xC2B2AE35)
    return x


def signature(items: np.ndarray, size: int) -> np.ndarray:
    """``size`` MinHash coordinates of a non-empty set of 64-bit hashes."""
    first = _permute((items >> np.uint64(32)).astype(np.uint32) ^ np.uint32(0x5BD1E995))
    shifts = np.arange(size, dtype=np.uint32)[:, None]
    low = np.full(size, 2**32 - 1, np.uint32)
    for i in range(0, len(first), 1024):
        np.minimum(low, _permute(first[None, i : i + 1024] + shifts).min(axis=1), out=low)
    return low


def _sets(batch: pa.RecordBatch, words: int) -> Iterator[tuple[object, np.ndarray]]:
    """Key and sorted distinct shingles of each row."""
    values, keys = byte_values(), batch.column(0)
    for first, texts in text_chunks(batch.column(1), 1 << 21):
        hashes, bounds = hash_words(texts, values)
        for i in range(len(texts)):
            yield keys[first + i].as_py(), np.unique(shingles(hashes[bounds[i] : bounds[i + 1]], words))


def sketches(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Of (id, text): id, n (shingles), digest of the set, and a hash per band; no bands for an empty set."""
    bands = band_count(percent)
    odd = np.random.default_rng(21).integers(1, 2**63, ROWS, np.uint64) | np.uint64(1)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, digests, keys = [], [], [], []
            for key, items in _sets(batch, words):
                ids.append(key)
                sizes.append(len(items))
                digests.append(hashlib.blake2b(items.tobytes(), digest_size=16).digest())
                if len(items):
                    rows = signature(items, bands * ROWS).reshape(bands, ROWS).astype(np.uint64)
                    keys.append(mix(mix(rows @ odd) + np.arange(bands, dtype=np.uint64)).view(np.int64))
                else:
                    keys.append(np.zeros(0, np.int64))
            names = ["id", "n", "digest", "bands"]
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip((ids, sizes, digests, keys), kinds)], names)

    return texts.mapInArrow(work, "id long, n long, digest binary, bands array<long>")


def full_sets(texts: DataFrame, words: int) -> DataFrame:
    """Of (id, text): id and the text's shingles."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sets = [], []
            for key, items in _sets(batch, words):
                ids.append(key)
                sets.append(items.view(np.int64))
                if sum(map(len, sets)) > 1 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sets, pa.list_(pa.int64()))], ["id", "items"])
                    ids, sets = [], []
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sets, pa.list_(pa.int64()))], ["id", "items"])

    return texts.mapInArrow(work, "id long, items array<long>")


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (a, b) with both sets and whether they are linked.

    With a column ``parts``, equal for all pairs of a ``b``, these are dealt to as many
    parts, and the set of ``b`` is sent to each.
    """
    left, right = (sets.select(F.col("id").alias(c), F.col("items").alias(f"items_{c}")) for c in "ab")
    key = ["b"]
    if "parts" in pairs.columns:
        each = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
        right = right.join(pairs.select("b", "parts").distinct().select("b", each.alias("part")), "b")
        pairs, key = pairs.withColumn("part", F.pmod(F.xxhash64("a"), "parts")), ["b", "part"]
    both = pairs.join(left, "a").join(right, key)
    common = F.size(F.array_intersect("items_a", "items_b"))
    return both.withColumn("linked", 100 * common >= percent * (F.size("items_a") + F.size("items_b") - common))


def _size_class(n: Column) -> Column:
    return F.floor(F.log(n) / math.log(CLASS)).cast("int")


def _beyond_pivots(compared: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of texts compared with the same pivot that may be linked though they are in different groups.

    ``compared`` holds texts ``a`` with their pivots ``b``.  Let s and l be the
    sizes of a smaller and a larger set with similarity t.  They share at least
    t / (1 + t) * (s + l) shingles, so in any common order the first shared one
    has at most (s - t * l) / (1 + t) others before it in the smaller set, and
    (l - t * s) / (1 + t) in the larger.
    """
    t = percent / 100
    slack = 1e-6
    rows = compared.join(groups.withColumnRenamed("id", "a"), "a", "left").select(
        F.col("b").alias("pivot"),
        F.col("a").alias("id"),
        F.coalesce("component", "a").alias("component"),
        F.size("items_a").alias("n"),
        "linked",
        F.concat(F.array_except("items_a", "items_b"), F.array_intersect("items_a", "items_b")).alias("items"),
        F.size(F.array_except("items_a", "items_b")).alias("outside"),
    )
    open_ = rows.groupBy("pivot").agg(F.collect_set(_size_class(F.col("n"))).alias("classes"), F.bool_and("linked").alias("done"))
    rows = rows.join(open_.filter("not done").drop("done"), "pivot")
    first = F.slice("items", 1, F.floor((F.col("n") - t * t * F.col("n")) / (1 + t) + slack).cast("int") + 1)
    rows = rows.select("pivot", "id", "component", "n", "classes", F.posexplode(first).alias("place", "item"))
    small = rows.filter(F.col("place") <= F.col("n") * (1 - t) / (1 + t) + slack).withColumn("class", _size_class(F.col("n")))
    most = F.least(F.col("n"), F.floor((F.col("n") - (1 + t) * F.col("place")) / t + slack))
    fits = F.filter("classes", lambda c: c.between(_size_class(F.ceil(t * F.col("n") - slack)), _size_class(most)))
    large = rows.filter(most >= t * F.col("n") - slack).withColumn("class", F.explode(fits))
    columns = ["pivot", "item", "class", "id", "component", "n", "place"]
    small, large = small.select(columns), large.select(columns)
    key = ["pivot", "item", "class"]
    mixed = small.unionAll(large).groupBy(key).agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low <> high").select(key)
    s, b = small.join(mixed, key).alias("s"), large.join(mixed, key).alias("l")
    met = s.join(b, key).filter(
        (F.col("s.component") != F.col("l.component"))
        & ((F.col("s.n") < F.col("l.n")) | ((F.col("s.n") == F.col("l.n")) & (F.col("s.id") < F.col("l.id"))))
        & (F.col("s.place") <= (F.col("s.n") - t * F.col("l.n")) / (1 + t) + slack)
        & (F.col("l.place") <= (F.col("l.n") - t * F.col("s.n")) / (1 + t) + slack)
    )
    return met.select(F.col("s.id").alias("a"), F.col("l.id").alias("b")).distinct()


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """The group of every document: ``key``, n_shingles, component_id and kept.

    Documents are linked when their shingles' Jaccard similarity is ``percent``
    or more; component_id is the smallest key that links lead to, and kept says
    whether it is the document's own.  Words are runs of bytes other than ASCII
    white space, without regard to the case of A-Z.  A text with fewer than
    ``words`` words is one shingle; one without words, or NULL, has none and is
    linked with nothing.  Rows that repeat a key are returned as often.
    """
    texts = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sketched = stored(sketches(texts, words, percent), "sketches")
    owner = sketched.filter("n > 0").groupBy("digest").agg(F.min("id").alias("owner"))
    distinct_ = sketched.select("id", "bands").join(owner.select(F.col("owner").alias("id")), "id", "left_semi")
    entries = distinct_.select("id", F.explode("bands").alias("bucket")).distinct()
    sizes = entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    buckets = stored(entries.join(sizes, "bucket"), "buckets")

    chosen = buckets.select("id").distinct()
    if chosen.count() <= BROADCAST_IDS:
        chosen = F.broadcast(chosen)
    sets = stored(full_sets(texts.join(chosen, "id", "left_semi"), words).dropDuplicates(["id"]), "sets")

    few = buckets.filter(F.col("size") <= SMALL).select("bucket", "id")
    pairs = few.withColumnRenamed("id", "a").join(few.withColumnRenamed("id", "b"), "bucket").filter("a < b").select("a", "b").distinct()
    many = buckets.filter(F.col("size") > SMALL)
    weight = many.groupBy("id").agg(F.sum("size").alias("weight"))
    pivot = many.join(weight, "id").groupBy("bucket").agg(F.max(F.struct("weight", (-F.col("id")).alias("minus"))).alias("top"))
    parts = F.ceil(F.col("top.weight") / PARTNERS).alias("parts")
    stars = many.join(pivot, "bucket").select(F.col("id").alias("a"), (-F.col("top.minus")).alias("b"), parts).filter("a <> b").distinct()

    linked = _compared(pairs, sets, percent).filter("linked").select("a", "b")
    central = stored(_compared(stars, sets, percent).select("a", "b", "parts", "linked"), "stars")
    links = stored(linked.unionAll(central.filter("linked").select("a", "b")), "links")
    groups = components(links)
    if not central.filter("not linked").isEmpty():
        more = _beyond_pivots(_compared(central.select("a", "b", "parts"), sets, percent), groups, percent)
        found = _compared(more, sets, percent).filter("linked").select("a", "b")
        groups = components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).unionAll(found))

    # A component's smallest distinct text is not in `groups`; each text's copies follow its owner.
    owners = owner.join(groups.withColumnRenamed("id", "owner"), "owner", "left").select("digest", F.coalesce("component", "owner").alias("component"))
    out = sketched.select("id", "n", "digest").join(owners, "digest", "left")
    component = F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id"))
    for done in (buckets, sets, central, links):
        drop_stored(done)
    return out.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"), (component == F.col("id")).alias("kept"))
