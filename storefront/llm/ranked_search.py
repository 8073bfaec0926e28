"""Ranked search for the best documents by their terms, with bit-sliced Bloom signatures.

The index holds one bitmap per signature bit, with a bit for every document of a block.
A term is hashed to `PROBES` bits; where all of their bitmaps are set, a document may
hold the term, and where one is not, it surely does not.  Terms are entered once more
for every doubling of their number in the document, which bounds that number as well.
Weighted sums of the bitmaps thus give an upper bound of every document's score.

The documents of highest bounds are scored first.  The k-th best of their scores is a
cutoff that the result surely reaches: all documents whose bound reaches it, too, are
scored exactly, from their texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storefront.llm.common import drop_stored, stored
from storefront.llm.decontamination import SEPARATORS, Terms
from storefront.llm.tokens import text_chunks
from storefront.llm.words import byte_values, hash_words, mix
from storefront.operators.bounded import broadcast_if_bounded

# Bitmaps per term, and bits of a signature per entry: about one term in a hundred seems present but is not.
PROBES, BITS = 3, 12

# Signatures have a power of two of bits, so that blocks hold documents of similar length.
LEAST_BITS, MOST_BITS = 256, 1 << 21

# Documents per block, and queries searched for at a time (their terms and weights take some tens of MB).
BLOCK, QUERIES = 1024, 500

LEVEL_STEP = np.uint64(0x9E3779B97F4A7C15)


def _probes(terms: np.ndarray, level: int | np.ndarray, width: int) -> list[np.ndarray]:
    """The bits of terms that occur 2 ** ``level`` times or more."""
    mixed = mix(terms + np.asarray(level).astype(np.uint64) * LEVEL_STEP)
    return [((mixed >> np.uint64(21 * i)) & np.uint64(width - 1)).astype(np.int64) for i in range(PROBES)]


def _entries(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct terms of a text, once for every doubling of their number, and these levels."""
    terms, counts = np.unique(words, return_counts=True)
    levels = np.frexp(counts)[1]
    return np.repeat(terms, levels), np.concatenate([np.arange(n) for n in levels]) if levels.max() > 1 else np.zeros(len(terms), np.int64)


def _block(ids: list[int], sizes: list[int], entries: list[tuple[np.ndarray, np.ndarray]], width: int) -> pa.RecordBatch:
    bits = np.zeros((width, len(ids)), bool)
    for i, (terms, levels) in enumerate(entries):
        for at in _probes(terms, levels, width):
            bits[at, i] = True
    columns = [pa.array([ids], pa.list_(pa.int64())), pa.array([sizes], pa.list_(pa.int64())), pa.array([np.packbits(bits, axis=1).tobytes()], pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["ids", "sizes", "bitmaps"])


def index(documents: DataFrame) -> DataFrame:
    """The signatures of ``documents`` (id, text) in blocks; texts without terms have none."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = byte_values(SEPARATORS)
        for batch in batches:
            for first, texts in text_chunks(batch.column(1)):
                words, bounds = hash_words(texts, values)
                blocks: dict[int, tuple[list, list, list]] = {}
                for i in np.flatnonzero(np.diff(bounds)):
                    own = _entries(words[bounds[i] : bounds[i + 1]])
                    width = min(max(1 << int(BITS * len(own[0]) - 1).bit_length(), LEAST_BITS), MOST_BITS)
                    ids, sizes, entries = blocks.setdefault(width, ([], [], []))
                    ids.append(batch.column(0)[first + int(i)].as_py())
                    sizes.append(int(bounds[i + 1] - bounds[i]))
                    entries.append(own)
                    if len(ids) == BLOCK:
                        yield _block(*blocks.pop(width), width)
                for width, block in blocks.items():
                    yield _block(*block, width)

    return documents.mapInArrow(work, "ids array<long>, sizes array<long>, bitmaps binary")


class Queries:
    """Queries as terms with weights, and the scores they give."""

    def __init__(self, texts: list[str]):
        words, bounds = hash_words(pa.array(texts, pa.large_string()), byte_values(SEPARATORS))
        self.terms = Terms(words)
        places = np.searchsorted(self.terms.hashes, words)
        self.places = [places[a:b] for a, b in zip(bounds[:-1], bounds[1:])]

    def count(self, documents: DataFrame) -> None:
        """Take the number of texts with terms, of all terms, and of texts with each term from all of ``documents``."""
        terms = self.terms

        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            values = byte_values(SEPARATORS)
            found, texts_, words_ = np.zeros(len(terms.hashes), np.int64), 0, 0
            for batch in batches:
                for _, texts in text_chunks(batch.column(0)):
                    words, bounds = hash_words(texts, values)
                    at, term = terms.find(words)
                    text = np.searchsorted(bounds, at, "right")
                    found += np.bincount(np.unique(text * len(found) + term) % len(found), minlength=len(found))
                    texts_ += np.count_nonzero(np.diff(bounds))
                    words_ += len(words)
            seen = np.flatnonzero(found)
            columns = [np.concatenate([[-2, -1], seen]), np.concatenate([[texts_, words_], found[seen]])]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["term", "n"])

        totals = dict(documents.select("text").mapInArrow(work, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
        self.texts, self.words = totals.get(-2, 0), max(totals.get(-1, 0), 1)
        ratio = ((2 * self.texts + 2) / (2 * totals.get(i, 0) + 1) for i in range(len(terms.hashes)))
        self.weights = np.array([math.floor(1000 * math.log(r)) for r in ratio], np.int64)
        self.sums = np.zeros((len(self.places), len(terms.hashes)), np.float32)
        for i, places in enumerate(self.places):
            np.add.at(self.sums[i], places, self.weights[places])

    def share(self, times, size):
        """The part of its weight that a term gives when it occurs ``times`` times in a text of ``size`` terms."""
        return 1_000_000_000 * times // (1000 * times + 8 * (25 + 75 * size * self.texts // self.words))

    def score(self, query: int, counts: np.ndarray, size: int) -> int:
        places = self.places[query]
        return int((self.weights[places] * self.share(counts[places], size)).sum())

    def bounds(self, sizes: np.ndarray, bitmaps: bytes) -> np.ndarray:
        """Upper bounds of the scores of a block: a row per query, a column per document."""
        maps = np.frombuffer(bitmaps, np.uint8).reshape(-1, -(-len(sizes) // 8))
        rows, before, out = np.arange(len(self.terms.hashes)), 0, np.zeros((len(self.places), len(sizes)))
        held = np.full((len(rows), maps.shape[1]), 255, np.uint8)
        for level in range(int(sizes.max()).bit_length()):
            for at in _probes(self.terms.hashes[rows], level, len(maps)):
                held &= maps[at]
            some = held.any(axis=1)
            rows, held = rows[some], held[some]
            if not len(rows):
                break
            share = self.share(2 ** (level + 1) - 1, sizes)
            bits = np.unpackbits(held, axis=1, count=len(sizes)).astype(np.float32)
            out += (self.sums[:, rows] @ bits) * (share - before)
            before = share
        return out * (1 + 1e-5)  # sums in single precision may be a little low


def _search(documents: DataFrame, signatures: DataFrame, texts: list[str], k: int) -> DataFrame:
    queries = Queries(texts)
    queries.count(documents)
    context = documents.sparkSession.sparkContext
    shared = context.broadcast(queries)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for ids, sizes, bitmaps in zip(*batch.columns):
                yield ids.values.to_numpy(), shared.value.bounds(sizes.values.to_numpy(), bitmaps.as_py())

    def pairs(query: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(ids, pa.int64())], ["query", "id"])

    def highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The k documents of highest bounds for each query, of all blocks of a task."""
        best, owner = np.zeros((len(texts), k)), np.zeros((len(texts), k), np.int64)
        for ids, bounds in blocks(batches):
            best = np.concatenate([best, bounds], axis=1)
            owner = np.concatenate([owner, np.broadcast_to(ids, bounds.shape)], axis=1)
            top = np.argpartition(-best, k - 1, axis=1)[:, :k]
            best, owner = np.take_along_axis(best, top, 1), np.take_along_axis(owner, top, 1)
        query, at = np.nonzero(best)
        out = pairs(query, owner[query, at])
        yield out.append_column("bound", pa.array(best[query, at]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, values = shared.value, byte_values(SEPARATORS)
        for batch in batches:
            found = []
            for first, chunk in text_chunks(batch.column(1)):
                words, bounds = hash_words(chunk, values)
                for i in range(len(chunk)):
                    counts = np.bincount(queries.terms.find(words[bounds[i] : bounds[i + 1]])[1], minlength=len(queries.weights))
                    key, size = batch.column(0)[first + i].as_py(), int(bounds[i + 1] - bounds[i])
                    found += [(q, key, queries.score(q, counts, size)) for q in batch.column(2)[first + i].as_py()]
            kinds = [("query", pa.int32()), ("id", pa.int64()), ("score", pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], kind) for i, (_, kind) in enumerate(kinds)], [n for n, _ in kinds])

    def scores(wanted: DataFrame) -> DataFrame:
        asked = wanted.groupBy("id").agg(F.collect_set("query").alias("queries"))
        return documents.join(broadcast_if_bounded(asked), "id").mapInArrow(score, "query int, id long, score long").filter("score > 0")

    order = Window.partitionBy("query")
    top = signatures.mapInArrow(highest, "query int, id long, bound double")
    top = top.withColumn("place", F.row_number().over(order.orderBy(F.desc("bound"), "id"))).filter(F.col("place") <= 2 * k)
    kth = F.get(F.sort_array(F.collect_list("score"), asc=False), F.lit(k - 1))
    known = dict(scores(top).groupBy("query").agg(kth).collect())  # one number per query
    # Without k documents that share a term, all that may share one are scored.
    cutoffs = np.array([known.get(q) or 1 for q in range(len(texts))]).reshape(-1, 1)

    def reaching(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, bounds in blocks(batches):
            query, at = np.nonzero(bounds >= cutoffs)
            yield pairs(query, ids[at])

    rank = F.row_number().over(order.orderBy(F.desc("score"), "id"))
    return scores(signatures.mapInArrow(reaching, "query int, id long")).withColumn("rank", rank).filter(F.col("rank") <= k)


def search(documents: DataFrame, queries: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text", query_key: str = "item_id") -> DataFrame:
    """The ``k`` documents of highest score for each of ``queries`` (``query_key``, text): ``query_key``, rank from 1, ``key`` and score.

    Terms are runs of ASCII letters, digits and all characters beyond ASCII, without
    regard to the case of A-Z.  A term counts by its rarity, with less gain from every
    repetition in a document, and less in long documents; a query's repeated terms count
    as often.  Equal scores are ranked by ``key``.  Documents without a common term are
    left out, and so are NULL texts.  Queries that are repeated are searched for once.
    """
    documents = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    asked = queries.select(F.col(query_key).cast("long").alias("key"), F.col(text).alias("text")).filter("text is not null").distinct()
    signatures = stored(index(documents), "signatures")
    blocks = max(1, -(-asked.count() // QUERIES))
    found = []
    for block in range(blocks):
        rows = asked.filter(F.pmod(F.xxhash64("key", "text"), F.lit(blocks)) == block).collect()  # about `QUERIES`
        names = documents.sparkSession.createDataFrame([(i, r[0]) for i, r in enumerate(rows)], f"query int, {query_key} long")
        best = _search(documents, signatures, [r[1] for r in rows], k)
        found.append(best.join(F.broadcast(names), "query").select(query_key, "rank", F.col("id").alias(key), "score"))
    out = stored(reduce(DataFrame.unionAll, found), "ranked")
    drop_stored(signatures)
    return out
