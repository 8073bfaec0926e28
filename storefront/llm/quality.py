"""Text quality by a small convolutional network over bytes, in numpy.

Learned filters slide over all bytes of a text.  Their mean activity within
overlapping chunks of two blocks, and the share of the chunk that repeats
itself, feed a second layer; its maxima over all chunks combine into one
probability that the text is good.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefront.llm.tokens import gather, text_bytes, text_chunks

# Bytes a filter sees, bytes of a block (a chunk is two), filters, and units of the second layer.
WIDTH, BLOCK, FILTERS, UNITS = 3, 256, 8, 8

# Length of the byte strings whose repetition within a chunk counts.
REPEAT = 8

# Training: up to so many labelled texts of each label, texts per step, steps and their size.
FIT_TEXTS, BATCH, STEPS, RATE = 1500, 48, 500, 0.02


class Blocks:
    """The texts' bytes in blocks; a text has one at least, and `REPEAT` empty bytes or more at its end."""

    def __init__(self, texts: pa.Array):
        raw, bounds = text_bytes(texts)
        sizes = np.diff(bounds)
        self.counts = -(-(sizes + REPEAT) // BLOCK)
        self.first = np.cumsum(self.counts) - self.counts
        total = int(self.counts.sum()) * BLOCK
        self.bytes = np.zeros(total + REPEAT, np.uint8)
        real = np.zeros(total, bool)
        to = gather(self.first * BLOCK, sizes)
        self.bytes[to], real[to] = raw, True
        self.real = real.reshape(-1, BLOCK)
        # Chunk i is block i and the next one of the same text, if any.
        self.text = np.repeat(np.arange(len(sizes)), self.counts)
        self.next = np.minimum(np.arange(len(self.text)) + 1, np.repeat(self.first + self.counts - 1, self.counts))
        self.size = np.maximum(self.over_chunks(self.real.sum(axis=1).astype(np.float32)), 1)
        self.repeats = self._repeats()

    def over_chunks(self, per_block: np.ndarray) -> np.ndarray:
        alone = self.next == np.arange(len(self.next))
        return per_block + np.where(alone.reshape((-1,) + (1,) * (per_block.ndim - 1)), 0, per_block[self.next])

    def _repeats(self) -> np.ndarray:
        """The share of each chunk's byte strings that occur in it before."""
        strings = np.ndarray((len(self.bytes) - REPEAT,), "<u8", self.bytes, strides=(1,))
        keys = ((strings * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)).astype(np.uint32).reshape(-1, BLOCK)
        # Places without text get keys of their own.
        own = np.arange(BLOCK, dtype=np.uint32) + np.uint32(2**31)
        keys = np.where(self.real, keys, own)
        both = np.concatenate([keys, np.where((self.next == np.arange(len(keys)))[:, None], own + np.uint32(BLOCK), keys[self.next])], axis=1)
        both.sort(axis=1)
        return ((both[:, 1:] == both[:, :-1]) & (both[:, 1:] < 2**31)).sum(axis=1).astype(np.float32) / self.size


class Network:
    """The weights, and the network's value and gradient."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed).normal
        self.weights = {
            "filters": draw(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32),
            "bias": np.zeros(FILTERS, np.float32),
            "units": draw(0, 0.5, (FILTERS + 1, UNITS)).astype(np.float32),
            "unit_bias": np.zeros(UNITS, np.float32),
            "out": draw(0, 0.5, UNITS).astype(np.float32),
            "out_bias": np.zeros(1, np.float32),
        }

    def active(self, b: Blocks, rows: slice) -> np.ndarray:
        """The filters' activity at every byte of some blocks."""
        w = self.weights
        at = np.arange(rows.start * BLOCK, rows.stop * BLOCK)
        total = w["filters"][0].take(b.bytes[at], axis=0)
        for i in range(1, WIDTH):
            total += w["filters"][i].take(b.bytes[at + i], axis=0)
        total += w["bias"]
        np.maximum(total, 0, out=total)
        return total.reshape(-1, BLOCK, FILTERS) * b.real[rows, :, None]

    def pool(self, b: Blocks, mean: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Chunk features, second-layer values, and each text's highest ones."""
        w = self.weights
        features = np.concatenate([b.over_chunks(mean) / b.size[:, None], b.repeats[:, None]], axis=1)
        units = np.maximum(features @ w["units"] + w["unit_bias"], 0)
        return features, units, np.maximum.reduceat(units, b.first, axis=0)

    def score(self, b: Blocks) -> np.ndarray:
        """The probability of each text."""
        step = 2048  # blocks at a time, to stay within the cache
        sums = [self.active(b, slice(i, min(i + step, len(b.text)))).sum(axis=1) for i in range(0, len(b.text), step)]
        *_, top = self.pool(b, np.concatenate(sums))
        return 1 / (1 + np.exp(-(top @ self.weights["out"] + self.weights["out_bias"][0]).astype(float)))

    def gradient(self, b: Blocks, labels: np.ndarray) -> dict[str, np.ndarray]:
        """The gradient of the mean log loss."""
        w = self.weights
        active = self.active(b, slice(0, len(b.text)))
        features, units, top = self.pool(b, active.sum(axis=1))
        error = (1 / (1 + np.exp(-(top @ w["out"] + w["out_bias"][0]))) - labels) / len(labels)
        d_top = error[:, None] * w["out"]
        # Each maximum passes its gradient to the chunks that reach it.
        reached = (units == top[b.text]) & (units > 0)
        ties = np.add.reduceat(reached, b.first, axis=0, dtype=np.float32)
        d_units = np.where(reached, (d_top / np.maximum(ties, 1))[b.text], 0)
        d_mean = (d_units @ w["units"].T)[:, :FILTERS] / b.size[:, None]
        d_block = d_mean.copy()
        inner = b.next != np.arange(len(b.next))
        d_block[b.next[inner]] += d_mean[inner]
        d_active = ((active > 0) * d_block[:, None, :]).reshape(-1, FILTERS)
        filters = np.empty_like(w["filters"])
        for i in range(WIDTH):
            value = b.bytes[i : i + len(d_active)]
            for f in range(FILTERS):
                filters[i, :, f] = np.bincount(value, d_active[:, f], 256)
        return {
            "filters": filters,
            "bias": d_active.sum(axis=0),
            "units": features.T @ d_units,
            "unit_bias": d_units.sum(axis=0),
            "out": top.T @ error,
            "out_bias": np.array([error.sum()]),
        }


def train(texts: list[str], labels: list[int]) -> Network:
    """A network fitted to labelled texts by Adam; both labels count the same number of texts per step."""
    net, rng, y = Network(), np.random.default_rng(1), np.array(labels)
    sides = [np.flatnonzero(y == side) for side in (0, 1)]
    if not all(map(len, sides)):
        net.weights["out"][:] = 0  # nothing to tell apart: one score for all
        net.weights["out_bias"][:] = 4.0 if len(sides[1]) or not len(y) else -4.0
        return net
    data = pa.array(texts, pa.large_string())
    mean = {k: np.zeros_like(v) for k, v in net.weights.items()}
    square = {k: np.zeros_like(v) for k, v in net.weights.items()}
    for step in range(1, STEPS + 1):
        pick = np.concatenate([rng.choice(side, BATCH // 2) for side in sides])
        slope = net.gradient(Blocks(data.take(pa.array(pick))), y[pick].astype(np.float32))
        rate = RATE * (1 - step / (STEPS + 1))
        for k, g in slope.items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            net.weights[k] -= rate * (mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return net


def fit(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", fit_chars: int = 8000) -> Network:
    """A network trained on the texts of ``documents`` that ``labels`` marks 0 or 1.

    Uses up to `FIT_TEXTS` rows of each label, chosen by a hash of ``key``, and
    of longer texts a slice of ``fit_chars``.  Rows without a text or with
    another label are skipped.
    """
    hashed = labels.select(key, F.col(label).alias("_label"), F.xxhash64(key).alias("_hash"))
    sides = [hashed.filter(F.col("_label") == side).orderBy("_hash", key).limit(FIT_TEXTS) for side in (0, 1)]
    start = F.pmod("_hash", F.greatest(F.length(text) - fit_chars, F.lit(1))).cast("int") + 1
    # The chosen labels are few by `FIT_TEXTS`.
    found = documents.select(key, text).join(F.broadcast(sides[0].unionAll(sides[1])), key).filter(F.col(text).isNotNull())
    rows = sorted(found.select("_hash", key, F.substring(F.col(text), start, F.lit(fit_chars)), "_label").collect())
    return train([r[2] for r in rows], [r[3] for r in rows])


def score(df: DataFrame, network: Network, text: str = "text", into: str = "score") -> DataFrame:
    """``df`` with the probability, in column ``into``, that each whole text is good; NULL counts as empty."""
    weights = network.weights

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        net = Network()
        net.weights = weights
        for texts in batches:
            parts = [net.score(Blocks(chunk)) for _, chunk in text_chunks(pa.array(texts, pa.large_string(), from_pandas=True), 1 << 20)]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype=float)

    return df.withColumn(into, scores(F.col(text)))
