"""Packing of tokenized documents into training sequences of balanced cost.

The cost of a piece of n tokens is estimated as ``LINEAR * n + QUADRATIC * n²``:
feed-forward work plus attention, which stays within a piece.  Documents give
full sequences as long as they can; what is left of them is assigned in
descending order to the sequence of lowest cost with enough room.  When no
sequence has enough, the piece is cut.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from storefront.llm.tokens import encoder, text_chunks

LINEAR, QUADRATIC = 1.0, 1.0 / 2048

SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"


def assign(sizes: np.ndarray, limit: int) -> np.ndarray:
    """Rows (document, start, length, sequence, offset) that hold every token once.

    The sequences have ``limit`` tokens each, but for the last ones: what the
    others leave over fills sequences of distinct powers of two.  None has any
    padding then.
    """
    total = int(sizes.sum())
    full = sizes // limit
    doc = np.repeat(np.arange(len(sizes)), full)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(full) - full, full)) * limit
    rows = [np.stack([doc, start, np.full_like(doc, limit), np.arange(len(doc)), np.zeros_like(doc)], axis=1)]
    left = total - limit * len(doc)
    tail = [1 << i for i in range(limit.bit_length(), -1, -1) if left % limit >> i & 1]
    size = np.array([limit] * (left // limit) + tail, np.int64)
    room, cost = size.copy(), np.zeros(len(size))
    rest = sizes % limit
    cuts = []
    for d in np.argsort(-rest, kind="stable"):
        need = int(rest[d])
        while need:
            fits = room >= need
            s = int(np.where(fits, cost, np.inf).argmin()) if fits.any() else int(room.argmax())
            n = min(need, int(room[s]))
            cuts.append((d, sizes[d] - need, n, len(doc) + s, size[s] - room[s]))
            room[s] -= n
            cost[s] += LINEAR * n + QUADRATIC * n * n
            need -= n
    return np.concatenate([*rows, np.array(cuts, np.int64).reshape(-1, 5)])


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int, limit: int = 1024) -> DataFrame:
    """Pieces of all ``documents`` (doc_id, text) and their places in sequences of up to ``limit`` tokens.

    Each document is its ids and ``end_id``; a NULL text is empty.  Per piece:
    the document, the piece's start in it, its length and the crc32 of its ids,
    the document's length, the sequence, the offset in it, and the ids as
    little-endian unsigned 32-bit integers.  ``limit`` is a power of two.

    Documents are packed with those around them, some megabytes of text at a
    time, so no rows move and no task holds more than that.  Pieces of one
    sequence are neighbours in the result.
    """
    if limit & (limit - 1):
        raise ValueError("limit must be a power of two")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer)
        sequence = TaskContext.get().partitionId() << 40
        for batch in batches:
            keys = batch.column("doc_id")
            for first, texts in text_chunks(batch.column("text")):
                ids, counts = tokens.encode(texts)
                ids = np.insert(ids, np.cumsum(counts), end_id)
                counts = counts + 1
                starts = np.cumsum(counts) - counts
                doc, start, length, place, offset = assign(counts, limit)[:, :].T
                order = np.lexsort((offset, place))
                doc, start, length, place, offset = (x[order] for x in (doc, start, length, place, offset))
                parts = [ids[a : a + n].tobytes() for a, n in zip(starts[doc] + start, length)]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": keys.take(pa.array(first + doc)),
                        "start": start,
                        "length": length,
                        "ids_crc32": pa.array([zlib.crc32(p) for p in parts], pa.int64()),
                        "doc_tokens": counts[doc],
                        "sequence_id": sequence + place,
                        "offset": offset,
                        "ids": pa.array(parts, pa.binary()),
                    }
                )
                sequence += int(place.max()) + 1

    return documents.select("doc_id", "text").mapInArrow(pieces, SCHEMA)
