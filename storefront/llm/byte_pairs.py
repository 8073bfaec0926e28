"""Byte-level BPE, with frequent words merged by Spark's higher-order functions.

A text is split into words, and each word starts as its bytes.  Again and again, the
two neighbours whose joint bytes have the lowest rank become one, until no two
neighbours have a rank; the ranks left are the ids.

The frequent distinct words, which make up nearly all text, are merged once: a fold
over the cuts between their bytes looks ranks up in a literal of the plan, an array of
small maps found by checksum, since Spark searches a map from its start.  Tasks then
put the texts together from these words, and merge the words that are not among them
with a queue, so that a word of any length takes time in proportion to it.  Which words
are frequent never changes an id; they are chosen from a sample of `SAMPLE` texts.
"""

from __future__ import annotations

import base64
import heapq
import json
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from storefront.llm.tokens import text_chunks

# Characters of white space; not all of them are ASCII.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# Contractions, letters, digits or marks with the blank before them, and white space without its last blank.
WORDS = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"

# The fold looks at all neighbours in every step: longer words are left to the queue.
LONG = 64

# Words merged beforehand, texts that they are chosen from, and words that a worker remembers besides.
KNOWN, SAMPLE, MORE = 100_000, 20_000, 300_000

# Maps per literal; each holds a few entries.
MAPS = 1 << 14


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _literal(entries: dict[str, object], kind: str) -> Column:
    maps: list[dict[str, object]] = [{} for _ in range(MAPS)]
    for key, value in entries.items():
        maps[zlib.crc32(key.encode()) % MAPS][key] = value
    return F.from_json(F.lit(json.dumps(maps, ensure_ascii=False, separators=(",", ":"))), f"array<map<string,{kind}>>")


def _find(maps: Column, key: Column) -> Column:
    """The value of ``key`` in a literal, or NULL."""
    return F.element_at(F.get(maps, (F.crc32(key.cast("binary")) % MAPS).cast("int")), key)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once and written once into the plan."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _characters(word: Column) -> Column:
    """The UTF-8 bytes of a word as characters 0 to 255."""
    return F.decode(F.encode(word, "UTF-8"), "ISO-8859-1")


def _rank_literal(ranks: dict[bytes, int]) -> Column:
    return _literal({token.decode("latin-1"): rank for token, rank in ranks.items()}, "int")


def merge(word: Column, ranks: Column) -> Column:
    """The ids of a non-empty ``word``, merged from its bytes by the literal ``ranks``."""

    def tokens(data: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            return _find(ranks, F.substring(data, start + 1, end - start))

        def join_best(cuts: Column, _: Column) -> Column:
            # The rank that removing each inner cut gives, and the cut: the least is the first of the lowest rank.
            choices = F.transform(cuts, lambda cut, i: between(cut, F.get(cuts, i + 2)).cast("bigint") * 65536 + F.get(cuts, i + 1))
            return F.coalesce(F.array_remove(cuts, (F.array_min(choices) % 65536).cast("int")), cuts)

        all_cuts = F.sequence(F.lit(0), F.length(data))
        cuts = F.aggregate(F.slice(all_cuts, 3, F.length(data)), all_cuts, join_best)
        return _with(cuts, lambda c: F.transform(F.slice(c, 1, F.size(c) - 1), lambda cut, i: between(cut, F.get(c, i + 1))))

    return _with(_characters(word), tokens)


def merge_any(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of a word of any length, with the neighbours that have a rank in a queue."""
    ends = list(range(1, len(word) + 1))  # of the token that starts here; 0 once it belongs to another
    before = list(range(-1, len(word) - 1))
    queue = [(rank, i, i + 2) for i in range(len(word) - 1) if (rank := ranks.get(word[i : i + 2])) is not None]
    heapq.heapify(queue)
    while queue:
        _, start, end = heapq.heappop(queue)
        middle = ends[start]
        if not middle or middle >= end or ends[middle] != end:
            continue  # one of the two has changed since
        ends[start], ends[middle] = end, 0
        pairs = [(before[start], end)] if start else []
        if end < len(word):
            before[end] = start
            pairs.append((start, ends[end]))
        for first, last in pairs:
            if (rank := ranks.get(word[first:last])) is not None:
                heapq.heappush(queue, (rank, first, last))
    out, start = [], 0
    while start < len(word):
        out.append(ranks[word[start : ends[start]]])
        start = ends[start]
    return out


class _Words(dict):
    """The ids of known words; others are merged when asked for, and up to `MORE` of them remembered."""

    def __init__(self, known: pa.Table, ranks: dict[bytes, int]):
        super().__init__(zip(*(column.to_pylist() for column in known.columns)))
        self.ranks, self.room = ranks, MORE

    def __missing__(self, word: str) -> list[int]:
        ids = merge_any(word.encode(), self.ranks)
        if self.room and len(word) <= LONG:
            self.room -= 1
            self[word] = ids
        return ids


def frequent(texts: DataFrame, ranks: dict[bytes, int]) -> pa.Table:
    """(word, ids) of up to `KNOWN` of the most frequent words of ``texts`` (text)."""
    word = F.explode(F.regexp_extract_all("text", F.lit(WORDS), F.lit(0))).alias("word")
    counts = texts.select(word).filter(F.length("word") <= LONG).groupBy("word").count()
    often = counts.filter("count > 1").orderBy(F.desc("count"), "word").limit(KNOWN).select("word")
    # Few words per task: merging takes longer than sending them.
    spread = often.repartition(2 * texts.sparkSession.sparkContext.defaultParallelism)
    return spread.select("word", _with(_rank_literal(ranks), partial(merge, F.col("word"))).alias("ids")).toArrow()


def encode(documents: DataFrame, ranks: dict[bytes, int], text: str = "text", into: str = "ids") -> DataFrame:
    """``documents`` with the ids of every whole text as an array in column ``into``.

    A NULL or empty text has no ids.  Strings that other tokenizers reserve are ordinary text.
    """
    share = min(1.0, SAMPLE / max(documents.count(), 1))
    known = frequent(documents.sample(share, 7).select(F.col(text).alias("text")), ranks)
    shared = documents.sparkSession.sparkContext.broadcast(_Words(known, ranks))  # a worker's tasks share what they add

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, split = shared.value.__getitem__, regex.compile(WORDS).findall
        for batch in batches:
            for first, texts in text_chunks(batch.column(text), 1 << 20):
                parts = [np.fromiter(chain.from_iterable(map(find, split(t))), np.int32) for t in texts.to_pylist()]
                ends = np.cumsum([0, *map(len, parts)])
                found = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(parts)))
                rest = batch.slice(first, len(texts)).select(kept)
                yield pa.RecordBatch.from_arrays([*rest.columns, found], [*kept, into])

    kept = [c for c in documents.columns if c != into]
    schema = StructType([documents.schema[c] for c in kept]).add(into, ArrayType(IntegerType()))
    return documents.mapInArrow(work, schema)


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that an array of ids stands for: the pieces of all ids, one after the other."""
    pieces = [""] * (max(ranks.values(), default=0) + 1)
    for token, rank in ranks.items():
        pieces[rank] = token.decode("latin-1")
    literal = F.from_json(F.lit(json.dumps(pieces, ensure_ascii=False)), "array<string>")
    joined = _with(literal, lambda p: F.array_join(F.transform(ids, lambda i: F.get(p, i)), ""))
    return F.encode(joined, "ISO-8859-1")


def little_endian(ids: Column) -> Column:
    """An array of ids as bytes, four for each, the lowest first."""
    halves = F.from_json(F.lit(json.dumps([chr(i % 256) + chr(i // 256) for i in range(65536)], ensure_ascii=False)), "array<string>")
    joined = _with(halves, lambda h: F.array_join(F.transform(ids, lambda i: F.concat(F.get(h, i % 65536), F.get(h, F.shiftright(i, 16)))), ""))
    return F.encode(joined, "ISO-8859-1")
