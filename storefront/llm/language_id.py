"""Language identification by compression.

A text is compressed once per language, with a raw-content zstandard dictionary
of texts in that language; the smallest result names the language.  A narrow
margin to the second smallest marks the answer as uncertain.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"

# Fitting looks at this many texts per language, a slice of so many characters of each,
# and keeps so many bytes as the language's dictionary.
FIT_TEXTS, FIT_CHARS, DICTIONARY_BYTES = 400, 2000, 48 << 10

# Parts of a language's rows when texts are chosen.
PARTS = 64

# Texts are compressed in pieces of so many bytes, lest a long text becomes its own dictionary.
PIECE_BYTES, LEVEL = 4096, 6

# A smaller saving against the second-best language, as a share of its size, is a narrow margin.
NARROW = 0.01

_NO_LETTERS = re.compile(r"[\W\d_]+")


def letters(text: str | None) -> bytes:
    """The text's words in lower case, with single blanks around them; empty without letters."""
    words = _NO_LETTERS.sub(" ", (text or "").lower())
    return f" {words.strip()} ".encode("utf-8", "replace") if any(c.isalpha() for c in words) else b""


def fit(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> dict[str, bytes]:
    """A dictionary per language from rows with a text and a language; others are skipped.

    Uses up to `FIT_TEXTS` rows of each language, chosen by a hash of ``key``.
    """
    known = labelled.filter(F.col(text).isNotNull() & F.col(lang).isNotNull())
    # Ranked in parts first, since one task ranks all that is left of a language.
    picked = known.select(key, F.col(lang).alias("_lang"), F.xxhash64(key).alias("_hash"))
    for part in (F.pmod(F.xxhash64("_hash"), F.lit(PARTS)), F.lit(0)):
        order = Window.partitionBy("_lang", part).orderBy("_hash", key)
        picked = picked.withColumn("_place", F.row_number().over(order)).filter(F.col("_place") <= FIT_TEXTS)
    start = F.pmod(F.xxhash64(key), F.greatest(F.length(text) - FIT_CHARS, F.lit(1))).cast("int") + 1
    rows = known.join(F.broadcast(picked.select(key).distinct()), key).select(lang, F.substring(F.col(text), start, F.lit(FIT_CHARS)), key)
    texts: dict[str, bytes] = {}
    for name, part, _ in sorted(rows.collect(), key=lambda r: (str(r[0]), str(r[2]))):
        # Each word once per text: the dictionary then holds more different ones.
        texts[name] = texts.get(name, b"") + b" ".join(dict.fromkeys(letters(part).split())) + b" "
    return {name: data[:DICTIONARY_BYTES] for name, data in texts.items() if data.strip()}


def predict(df: DataFrame, dictionaries: dict[str, bytes], text: str = "text") -> DataFrame:
    """``df`` with ``lang_pred``, ``score`` and ``certain`` (columns of these names are replaced).

    ``und`` with score 0 for a text that is NULL or has no letter, or when no
    language was learned.  Otherwise the score compares the sizes: near 1 when
    one language compresses far better, 1/n when all n do equally well; equal
    sizes go to the first language by name.
    """

    @F.pandas_udf("lang_pred string, score double, certain boolean")
    def guess(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = sorted(dictionaries)
        settings = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, source_size=PIECE_BYTES, dict_size=DICTIONARY_BYTES, write_content_size=0, write_dict_id=0
        )
        raw = {n: zstandard.ZstdCompressionDict(dictionaries[n], dict_type=zstandard.DICT_TYPE_RAWCONTENT) for n in names}
        tools = [zstandard.ZstdCompressor(dict_data=raw[n], compression_params=settings) for n in names]
        for texts in batches:
            rows = []
            for data in map(letters, texts):
                if not data or not names:
                    rows.append((UNKNOWN, 0.0, False))
                    continue
                pieces = [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
                sizes = np.array([sum(len(tool.compress(p)) for p in pieces) for tool in tools], float)
                best = int(sizes.argmin())
                second = np.partition(sizes, 1)[1] if len(sizes) > 1 else np.inf
                score = 1 / np.exp((sizes[best] - sizes) / (1 + NARROW * sizes[best])).sum()
                rows.append((names[best], float(score), bool(second - sizes[best] >= NARROW * sizes[best])))
            yield pd.DataFrame(rows, columns=["lang_pred", "score", "certain"])

    out = df.withColumn("lang_pred", guess(F.col(text)))
    return out.withColumns({c: F.col(f"lang_pred.{c}") for c in ("lang_pred", "score", "certain")})
