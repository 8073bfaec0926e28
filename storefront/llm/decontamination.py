"""Benchmark passages in documents, found in a latent semantic space.

Texts are read in passages of `PASSAGE` words, weighted by TF-IDF over the words
of the benchmark; a word counts once in a passage, so that no repeated word drowns
the others.  A randomised SVD over the passages of all documents and of the
benchmark gives the space: every task adds up its share of the product of the
term matrix, its transpose and a random matrix, and the sum is made orthogonal.
Windows of documents that point in an item's direction are candidates, and so
are all that hold enough of an item's rarest words: a copy can lack only some of
its words, so none is missed, however short the item or crowded the space.  The
longest common subsequence of words confirms a copy; a looser paraphrase, found
by its direction alone, must also contain the item's answer, its last words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.llm.tokens import text_chunks
from storefront.llm.words import byte_values, hash_words

# Words of a passage, and passages of a window; windows begin at every passage.
PASSAGE, SPAN = 32, 3

# An item is looked up in parts that surely fit into a window.
PART = PASSAGE * (SPAN - 1)

# Dimensions of the latent space, and the cosine that makes a candidate.
RANK, COSINE = 128, 0.35

# Words that make up a larger share of all text say nothing about a passage.
COMMON = 0.001

# Shares of an item's words that a copy and a paraphrase have in order, words of the answer, and their share.
COPY, PARAPHRASE, ANSWER, ANSWER_SHARE = 0.7, 0.5, 8, 0.75

# Rare words that a copy surely has, among one more than it can lack and those that follow in rarity.
RARE = 4

# Items searched for at a time; their terms and vectors go to every task (some tens of MB).
ITEMS = 4000

CHUNK = 1 << 20

SEPARATORS = [i for i in range(128) if not chr(i).isalnum()]


class Terms:
    """The benchmark's terms, looked up by hash."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.hashes & np.uint64((1 << 20) - 1)] = True

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the words that are terms, and which terms."""
        at = np.flatnonzero(self.maybe[words & np.uint64((1 << 20) - 1)])
        term = np.minimum(np.searchsorted(self.hashes, words[at]), len(self.hashes) - 1)
        same = self.hashes[term] == words[at]
        return at[same], term[same]


def passages(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The passage of each word, and the first passage of each text (and one beyond the last)."""
    sizes = np.diff(bounds)
    first = np.append(0, np.cumsum(-(-sizes // PASSAGE)))
    place = np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)
    return np.repeat(first[:-1], sizes) + place // PASSAGE, first


def distinct(passage: np.ndarray, term: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Each passage's terms (of ``count``) once, by ascending passage."""
    return np.divmod(np.unique(passage * count + term), count)


def sums(table: np.ndarray, rows: np.ndarray, group: np.ndarray, count: int) -> np.ndarray:
    """Sums of the given rows of ``table`` by ascending ``group``, zero for groups without rows."""
    out = np.zeros((count, table.shape[1]), np.float32)
    if len(rows):
        starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        sizes = np.diff(np.append(starts, len(rows)))
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = starts[order], sizes[order]
        total = table[rows[starts]]
        for i in range(1, int(sizes[0])):  # the i-th row of every group that has one
            n = int(np.searchsorted(-sizes, -i))
            total[:n] += table[rows[starts[:n] + i]]
        out[group[starts]] = total
    return out


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray, np.ndarray]]:
    values = byte_values(SEPARATORS)
    for batch in batches:
        for first, texts in text_chunks(batch.column("text"), CHUNK):
            yield batch, first, *hash_words(texts, values)


def _total(parts: DataFrame, count: int, width: int) -> np.ndarray:
    """The sum of (part, values) over all tasks: ``count`` rows of ``width``, 1000 in each part."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, values in zip(batch.column(0).to_pylist(), batch.column(1)):
                values = np.frombuffer(values.as_buffer(), np.float64)
                total[part] = total[part] + values if part in total else values
        yield _parts(total)

    found = parts.repartition("part").mapInArrow(add, parts.schema).collect()
    out = np.zeros((count, width))
    for part, values in found:
        rows = np.frombuffer(values, np.float64).reshape(-1, width)
        out[part * 1000 : part * 1000 + len(rows)] += rows
    return out


def _parts(total: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([v.tobytes() for v in total.values()], pa.binary())], ["part", "values"])


def _per_task(documents: DataFrame, terms: Terms, width: int, add) -> np.ndarray:
    """A matrix with a row per term, to which ``add(total, words, bounds)`` adds for each chunk of text."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(terms.hashes), width))
        for _, _, words, bounds in _chunks(batches):
            add(total, words, bounds)
        yield _parts({i // 1000: total[i : i + 1000] for i in range(0, len(total), 1000)})

    return _total(documents.select("text").mapInArrow(work, "part int, values binary"), len(terms.hashes), width)


def common_length(item: dict[int, int], size: int, words: list[int]) -> int:
    """The length of the longest common subsequence of ``words`` and an item of ``size`` words.

    ``item`` gives the places of each word as bits; all places advance at once.
    """
    full = (1 << size) - 1
    free = full
    for word in words:
        hit = free & item.get(word, 0)
        free = ((free + hit) | (free - hit)) & full
    return size - free.bit_count()


def _places(words: list[int]) -> dict[int, int]:
    places: dict[int, int] = {}
    for i, word in enumerate(words):
        places[word] = places.get(word, 0) | 1 << i
    return places


class RareWords:
    """The rarest words of each part, so many that every copy has some of them."""

    def __init__(self, parts: list[np.ndarray], share: np.ndarray):
        chosen, self.least = [], np.zeros(len(parts), np.int64)
        for i, terms in enumerate(parts):
            lacking = int((1 - COPY) * len(terms) + 1e-6)
            self.least[i] = min(RARE, len(terms) - lacking)
            chosen.append(terms[np.argsort(share[terms], kind="stable")][: lacking + self.least[i]])
        terms = np.concatenate(chosen)
        order = np.argsort(terms, kind="stable")
        self.parts = np.repeat(np.arange(len(parts)), [len(c) for c in chosen])[order]
        self.starts = np.searchsorted(terms[order], np.arange(len(share) + 1))

    def windows(self, passage: np.ndarray, term: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows and parts of all possible copies, from the distinct terms of each passage and each passage's text."""
        sizes = self.starts[term + 1] - self.starts[term]
        rows = np.repeat(self.starts[term] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        width = len(self.least)
        found, counts = np.unique(np.repeat(passage, sizes) * width + self.parts[rows], return_counts=True)
        at = found // width
        keys, hits = [found], [counts]
        for i in range(1, SPAN):  # a passage also belongs to the windows that begin before it
            same = (at >= i) & (text[at - i] == text[at])
            keys.append(found[same] - i * width)
            hits.append(counts[same])
        found, place = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(place, np.concatenate(hits), len(found))
        window, part = np.divmod(found, width)
        enough = total >= self.least[part]
        return window[enough], part[enough]


def _search(documents: DataFrame, key: str, items: list[tuple[int, str]]) -> DataFrame:
    words, bounds = hash_words(pa.array([t for _, t in items], pa.large_string()), byte_values(SEPARATORS))
    parts = []  # item and the words of one part
    for (item, _), a, b in zip(items, bounds[:-1], bounds[1:]):
        starts = [*range(int(a), max(int(a) + 1, int(b) - PART + 1), PART)] if b > a else []
        if b - a > PART and (b - a) % PART:
            starts.append(int(b) - PART)
        parts += [(item, words[s : min(s + PART, int(b))]) for s in starts]
    schema = f"{key} long, item_id long, cosine double, shared double, answer boolean"
    if not parts:
        return documents.sparkSession.createDataFrame([], schema)
    terms = Terms(np.concatenate([p for _, p in parts]))

    def count(total: np.ndarray, words: np.ndarray, bounds: np.ndarray) -> None:
        total[:, 0] += np.bincount(terms.find(words)[1], minlength=len(total))
        total[0, 1] += len(words)

    counts = _per_task(documents, terms, 2, count)
    share = (counts[:, 0] + 1) / (counts[0, 1] + len(terms.hashes))
    weights = -np.log(share).astype(np.float32)
    keep = share <= COMMON
    found = [terms.find(p)[1] for _, p in parts]
    for places in found:
        if keep[places].sum() < 3:
            keep[places] = True  # an item of common words only
    weights[~keep] = 0
    keep[np.flatnonzero(np.diff(RareWords(found, share).starts))] = True  # looked up, but without weight
    kept = Terms(terms.hashes[keep])
    rare = RareWords([kept.find(p)[1] for _, p in parts], share[keep])
    weights = weights[keep]
    rank = min(RANK, len(kept.hashes))
    start = weights[:, None] * np.random.default_rng(5).normal(size=(len(weights), rank)).astype(np.float32)

    def product(total: np.ndarray, words: np.ndarray, bounds: np.ndarray) -> None:
        at, term = kept.find(words)
        passage, first = passages(bounds)
        passage, term = distinct(passage[at], term, len(total))
        rows = sums(start, term, passage, int(first[-1]))
        order = np.argsort(term, kind="stable")
        total += sums(rows, passage[order], term[order], len(total))

    corpus = _per_task(documents, kept, rank, product)
    own = np.zeros_like(corpus)
    for _, part in parts:
        product(own, part, np.array([0, len(part)]))
    # The benchmark counts as much as all documents: its directions must not be lost among theirs.
    balance = np.linalg.norm(corpus) / max(np.linalg.norm(own), 1e-9)
    basis, _ = np.linalg.qr(weights[:, None] * (corpus + max(balance, 1.0) * own))
    space = (weights[:, None] * basis).astype(np.float32)
    targets = np.stack([space[np.unique(kept.find(p)[1])].sum(axis=0) for _, p in parts])
    targets /= np.maximum(np.linalg.norm(targets, axis=1, keepdims=True), 1e-9)
    lookups = [(item, len(p), _places(p.tolist()), _places(p[-ANSWER:].tolist()), len(p[-ANSWER:])) for item, p in parts]
    shared = documents.sparkSession.sparkContext.broadcast((kept, space, targets, lookups, rare))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, space, targets, lookups, rare = shared.value
        for batch, first_text, words, bounds in _chunks(batches):
            at, term = kept.find(words)
            passage, first = passages(bounds)
            count = int(first[-1])
            passage, term = distinct(passage[at], term, len(space))
            rows = sums(space, term, passage, count)
            text = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
            windows = rows.copy()
            for i in range(1, SPAN):
                same = text[i:] == text[:-i]
                windows[:-i][same] += rows[i:][same]
            windows /= np.maximum(np.linalg.norm(windows, axis=1, keepdims=True), 1e-9)
            cosines = windows @ targets.T
            near = cosines >= COSINE
            near[rare.windows(passage, term, text)] = True
            best: dict[tuple[int, int], tuple[float, float, bool]] = {}
            for w, t in zip(*np.nonzero(near)):
                item, size, places, answer, answer_size = lookups[t]
                doc = int(text[w])
                from_ = int(bounds[doc] + (w - first[doc]) * PASSAGE)
                seen = words[from_ : min(from_ + PASSAGE * SPAN, int(bounds[doc + 1]))].tolist()
                common = common_length(places, size, seen) / size
                if common < PARAPHRASE:
                    continue
                told = common_length(answer, answer_size, seen) >= ANSWER_SHARE * answer_size
                if common >= COPY or told:
                    best[doc, item] = max(best.get((doc, item), (0.0, 0.0, False)), (common, float(cosines[w, t]), told))
            keys = batch.column(key)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([keys[first_text + d].as_py() for d, _ in best], pa.int64()),
                    pa.array([i for _, i in best], pa.int64()),
                    pa.array([v[1] for v in best.values()], pa.float64()),
                    pa.array([v[0] for v in best.values()], pa.float64()),
                    pa.array([v[2] for v in best.values()], pa.bool_()),
                ],
                [key, "item_id", "cosine", "shared", "answer"],
            )

    return documents.mapInArrow(search, schema)


def leaks(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """Benchmark items (item_id, text) that occur in ``documents`` (``key``, text), copied or paraphrased.

    One row per document and item: the cosine of the best window, the share of
    the item's words that it has in order, and whether it has the answer.
    Documents without such passages have no row; texts that are NULL or empty
    match nothing.  The items are searched for `ITEMS` at a time.
    """
    documents = documents.select(F.col(key).cast("long").alias(key), F.lower("text").alias("text"))
    items = benchmark.filter(F.col("text").isNotNull()).select(F.col("item_id").cast("long").alias("item_id"), F.lower("text").alias("text"))
    blocks = max(1, -(-items.count() // ITEMS))
    found = []
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        found.append(_search(documents, key, sorted((r[0] or 0, r[1]) for r in rows)))
    return reduce(DataFrame.unionAll, found)
