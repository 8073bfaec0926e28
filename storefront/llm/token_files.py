"""Token files: ids packed in patched frame-of-reference blocks.

A file is a Parquet folder whose rows are segments of whole documents in
ascending order of id; Spark's commit protocol makes writes safe when tasks are
repeated.  The payload of a segment packs `BLOCK` ids at a time: the block's
minimum is subtracted, the rest is packed at the width that holds `FIT` of the
values, and the others go to an exception list.  Block starts are indexed, so a
reader can unpack any block alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.llm.tokens import encoder, text_chunks

BLOCK, FIT = 256, 0.9

# A segment ends with the document that brings it to this many ids.
SEGMENT_IDS = 1 << 17

SCHEMA = "shard int, before long, doc_id array<long>, n_tokens array<long>, payload binary"


def pack(ids: np.ndarray) -> bytes:
    """``ids`` (unsigned 32-bit) as a payload."""
    n = len(ids)
    count = -(-n // BLOCK)
    values = np.full(count * BLOCK, ids[-1] if n else 0, np.uint32)
    values[:n] = ids
    values = values.reshape(count, BLOCK)
    low = values.min(axis=1, initial=2**32 - 1)
    values = values - low[:, None]
    fit = np.partition(values, int(FIT * BLOCK) - 1, axis=1)[:, int(FIT * BLOCK) - 1]
    width = np.ceil(np.log2(fit + 1.0)).astype(np.uint8)
    over = values >= (np.uint64(1) << width.astype(np.uint64))[:, None]
    block, place = np.nonzero(over)
    exceptions = values[over]
    values[over] = 0
    starts = np.append(0, np.cumsum(width.astype(np.int64) * (BLOCK // 8))).astype(np.uint32)
    packed = np.zeros(int(starts[-1]), np.uint8)
    for w in np.unique(width[width > 0]):
        rows = np.flatnonzero(width == w)
        bits = np.empty((len(rows), BLOCK, w), np.uint8)
        for i in range(w):
            bits[:, :, i] = (values[rows] >> np.uint32(i)) & 1
        at = starts[rows].astype(np.int64)[:, None] + np.arange(int(w) * BLOCK // 8)
        packed[at] = np.packbits(bits.reshape(len(rows), -1), axis=1, bitorder="little")
    firsts = np.searchsorted(block, np.arange(count + 1)).astype(np.uint32)
    head = np.array([n, count], np.uint32)
    return b"".join(x.tobytes() for x in (head, low, width, starts, firsts, packed, place.astype(np.uint8), exceptions))


def unpack(payload: bytes) -> np.ndarray:
    """The ids that `pack` was given."""
    n, count = (int(x) for x in np.frombuffer(payload, np.uint32, 2))
    at = 8

    def take(kind: type, size: int) -> np.ndarray:
        nonlocal at
        part = np.frombuffer(payload, kind, size, at)
        at += part.nbytes
        return part

    low, width = take(np.uint32, count), take(np.uint8, count)
    starts, firsts = take(np.uint32, count + 1), take(np.uint32, count + 1)
    packed = take(np.uint8, int(starts[-1]))
    place, exceptions = take(np.uint8, int(firsts[-1])), take(np.uint32, int(firsts[-1]))
    values = np.zeros((count, BLOCK), np.uint32)
    for w in np.unique(width[width > 0]):
        rows = np.flatnonzero(width == w)
        from_ = starts[rows].astype(np.int64)[:, None] + np.arange(int(w) * BLOCK // 8)
        bits = np.unpackbits(packed[from_], axis=1, bitorder="little").reshape(len(rows), BLOCK, w)
        part = np.zeros((len(rows), BLOCK), np.uint32)
        for i in range(w):
            part |= bits[:, :, i].astype(np.uint32) << np.uint32(i)
        values[rows] = part
    values[np.repeat(np.arange(count), np.diff(firsts)), place] = exceptions
    return (values + low[:, None]).reshape(-1)[:n]


def write_tokens(documents: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Tokenize ``documents`` (doc_id, text) and write them to the token file ``path``.

    A NULL text is empty; every document ends with ``end_id``.  Documents are
    dealt out by ranges of doc_id; rows with equal doc_id follow each other in
    any order.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer)
        shard, before = TaskContext.get().partitionId(), 0
        parts, docs, sizes, held = [], [], [], 0

        def segment() -> pa.RecordBatch:
            row = [shard, before, np.concatenate(docs), np.concatenate(sizes), pack(np.concatenate(parts))]
            names = ["shard", "before", "doc_id", "n_tokens", "payload"]
            kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip(row, kinds)], names)

        for batch in batches:
            keys = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for first, texts in text_chunks(batch.column("text")):
                ids, counts = tokens.encode(texts)
                ids = np.insert(ids, np.cumsum(counts), end_id)
                counts, at = counts + 1, 0
                ends = np.cumsum(counts)
                while at < len(counts):
                    done = int(ends[at - 1]) if at else 0
                    to = min(len(counts), int(np.searchsorted(ends, done + SEGMENT_IDS - held)) + 1)
                    parts.append(ids[done : int(ends[to - 1])])
                    docs.append(keys[first + at : first + to])
                    sizes.append(counts[at:to])
                    held += len(parts[-1])
                    at = to
                    if held >= SEGMENT_IDS:
                        yield segment()
                        before, parts, docs, sizes, held = before + held, [], [], [], 0
        if held:
            yield segment()

    ranges = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ranges.mapInArrow(segments, SCHEMA).write.option("compression", "none").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token file: doc_id, start (ids of all documents before it), n_tokens, ids_crc32 and ids.

    ``ids`` holds the ids as little-endian unsigned 32-bit integers.
    """
    rows = spark.read.schema(SCHEMA).parquet(path)
    # One number per file part, so the driver can add them up.
    totals = rows.groupBy("shard").agg(F.max(F.col("before") + F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b))).collect()
    shards, ends = [s for s, _ in sorted(totals)], np.cumsum([0] + [n for _, n in sorted(totals)])
    offsets = dict(zip(shards, ends.tolist()))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, counts = unpack(row["payload"]), np.array(row["n_tokens"])
                starts = np.cumsum(counts) - counts
                texts = [ids[a : a + n].tobytes() for a, n in zip(starts, counts)]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array(row["doc_id"], pa.int64()),
                        "start": offsets[row["shard"]] + row["before"] + starts,
                        "n_tokens": counts,
                        "ids_crc32": pa.array([zlib.crc32(t) for t in texts], pa.int64()),
                        "ids": pa.array(texts, pa.binary()),
                    }
                )

    return rows.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")
