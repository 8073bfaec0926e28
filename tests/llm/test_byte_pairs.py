"""Byte-level BPE against the tiktoken library, and back to the text."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from storefront.llm import byte_pairs

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_both_ways_of_merging_match_the_library(spark, ranks, library):
    r = random.Random(1)
    words = ["".join(r.choice("aabnether éß日\u0000") for _ in range(r.randint(1, 60))).replace(" ", "") or "a" for _ in range(400)]
    rows = spark.createDataFrame([(w,) for w in words for _ in range(2)], "text string")
    assert all(byte_pairs.merge_any(w.encode(), ranks) == library._core_bpe.encode_single_piece(w.encode()) for w in words)
    known = dict(byte_pairs._Words(byte_pairs.frequent(rows, ranks), ranks))
    assert len(known) > 300
    assert all(ids == library._core_bpe.encode_single_piece(word.encode()) for word, ids in known.items())


def test_texts_match_the_library_and_come_back(spark, ranks, library):
    texts = [None, "", " ", "  a  b\n\n c \t", "it's we'LL <|endoftext|> x", "a" * 50_000, "=" * 3000, "　 x\u0085 y\u001c1", "déjà vu 日本語 ١٢٣ 🙂🙂", "a b " * 9]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    coded = byte_pairs.encode(docs, ranks)
    rows = coded.withColumn("back", byte_pairs.decode(F.col("ids"), ranks)).withColumn("bytes", byte_pairs.little_endian(F.col("ids"))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.ids == library.encode_ordinary(row.text or "")
        assert bytes(row.back).decode() == (row.text or "")
        assert bytes(row.bytes) == b"".join(i.to_bytes(4, "little") for i in row.ids)
    assert byte_pairs.encode(docs.limit(0), ranks).count() == 0
