"""Whole-text tokenization that encodes each distinct word of a batch once.

BPE tokenizers split a text at white space and between letters and marks before
they merge anything, so the ids of a text are those of its pieces in order.  Texts with white space beyond
ASCII or with one of the tokenizer's special strings are encoded as a whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# White space that tokenizers split at and that is not ASCII.
WIDE_SPACE = "\u0085   -     　"

# Bytes of text taken at a time, distinct pieces per call of the tokenizer, and pieces remembered.
CHUNK_BYTES, CALL_PIECES, KEPT_PIECES = 4 << 20, 20_000, 200_000

# Kinds of bytes: 1 white space, 2 ASCII letters, 3 ASCII marks; 0 all others and the apostrophe ('s, 't).
_KIND = np.zeros(256, np.uint8)
_KIND[[9, 10, 11, 12, 13, 32]] = 1
_KIND[[*range(65, 91), *range(97, 123)]] = 2
_KIND[[i for i in range(33, 127) if not chr(i).isalnum() and chr(i) != "'"]] = 3


def text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive slices of ``texts`` (NULL as empty) of about ``limit`` bytes, with their first index."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
        yield start, texts[start:end]
        start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a large_string array without NULLs, and where each text starts and the last one ends."""
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the ranges of ``lengths`` from ``starts``, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - ends + lengths, lengths) + np.arange(total)


class Encoder:
    """A tokenizer file of the tokenizers library."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = "|".join([f"[{WIDE_SPACE}]", *special])
        self.known, self.ids, self.sizes = {}, np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Words with the blank before them, runs of other white space, and how many each text has."""
        raw, bounds = text_bytes(texts)
        if not len(raw):
            return pa.array([], pa.large_string()), np.zeros(len(texts), np.int64)
        kind = _KIND[raw]
        space = kind == 1
        first = np.zeros(len(raw) + 1, bool)
        first[bounds[:-1]] = True
        change = np.empty(len(raw), bool)
        change[0] = True
        np.not_equal(space[1:], space[:-1], out=change[1:])
        cuts = change & space  # a run of white space begins
        words = np.flatnonzero(change & ~space & ~first[:-1])
        words = words[words > 0]
        cuts[words - 1] = True  # its last character stands alone or belongs to the word
        cuts[words[raw[words - 1] != 32]] = True
        cuts[1:] |= (kind[1:] * kind[:-1]) == 6  # between a letter and a mark
        cuts |= first[:-1]
        for i in np.flatnonzero(pc.match_substring_regex(texts, self.whole).to_numpy(zero_copy_only=False)):
            cuts[bounds[i] + 1 : bounds[i + 1]] = False
        at = np.append(np.flatnonzero(cuts), len(raw))
        counts = np.diff(np.searchsorted(at[:-1], bounds))
        pieces = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(raw))
        return pieces, counts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a large_string array without NULLs, and the number of ids of each text."""
        pieces, counts = self._pieces(texts)
        if not len(pieces):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        coded = pieces.dictionary_encode()
        indices = coded.indices.to_numpy()
        place, known, sizes = self._places(coded.dictionary.to_pylist(), np.bincount(indices))
        place = place[indices]
        lengths = sizes[place]
        done = np.append(0, np.cumsum(lengths))
        ends = np.append(0, np.cumsum(counts))
        return known[gather((np.cumsum(sizes) - sizes)[place], lengths)], np.diff(done[ends])

    def _places(self, pieces: list[str], uses: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the ids of each piece are in a list of ids, that list, and the number of ids in each place.

        Up to `KEPT_PIECES` pieces with several ``uses`` are remembered; the many that occur once would only fill memory.
        """
        place = np.fromiter((self.known.get(p, -1) for p in pieces), np.int64, len(pieces))
        missing = np.flatnonzero(place < 0)
        place[missing] = len(self.sizes) + np.arange(len(missing))
        new = [pieces[i] for i in missing]
        ids, sizes = [self.ids], [self.sizes]
        for i in range(0, len(new), CALL_PIECES):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(new[i : i + CALL_PIECES], add_special_tokens=False)]
            sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), np.uint32, int(sizes[-1].sum())))
        ids, sizes = np.concatenate(ids), np.concatenate(sizes)
        often = np.flatnonzero(uses[missing] > 1)[: max(KEPT_PIECES - len(self.sizes), 0)]
        if len(often):
            old = len(self.sizes)
            self.known.update((new[i], old + n) for n, i in enumerate(often))
            kept = np.append(np.arange(old), old + often)
            self.ids, self.sizes = ids[gather((np.cumsum(sizes) - sizes)[kept], sizes[kept])], sizes[kept]
        return place, ids, sizes


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a file, kept with the pieces it remembers for a worker's next tasks."""
    return Encoder(path)
