"""Allow and block rules for URLs, looked up in a sorted array of digests.

Rules and listed sites are compiled into one file: 64-bit xxhash keys in
ascending order, then the full strings.  Every executor maps the file into
memory, probes it with a vectorised binary search and confirms each hit against
the stored string, so equal digests of different strings do no harm.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.session import checkpoint_root

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# What an entry of the array says.
RULE_ALLOW, RULE_BLOCK, LISTED = 1, 2, 3


def compile_rules(rules: Iterable[tuple[str, str]], listed: Iterable[str] = ()) -> bytes:
    """The digest array of ``rules``, pairs of verdict and host/path, and of ``listed`` sites.

    A host/path such as ``example.com/en/`` splits at its first slash.  Of
    several rules with the same host/path, the last one counts.
    """
    entries = {("l", site): LISTED for site in listed}
    for verdict, rule in rules:
        if verdict not in ("allow", "block") or "/" not in rule:
            raise ValueError(f"not a rule: {verdict} {rule}")
        entries["r", rule] = RULE_ALLOW if verdict == "allow" else RULE_BLOCK
    rows = sorted((xxhash.xxh64_intdigest(kind + text), (kind + text).encode(), code) for (kind, text), code in entries.items())
    texts = [text for _, text, _ in rows]
    sizes = np.array([len(rows), max((t.decode().split("/")[0].count(".") + 1 for t in texts), default=0)], np.uint64)
    lengths = np.unique([len(t.decode().partition("/")[2]) + 1 for t in texts]).astype(np.uint64)
    return b"".join(
        part.tobytes()
        for part in (
            np.append(sizes, np.uint64(len(lengths))),
            lengths,
            np.array([key for key, _, _ in rows], np.uint64),
            np.cumsum([0] + [len(t) for t in texts]).astype(np.uint64),
            np.array([code for _, _, code in rows], np.uint64),
        )
    ) + b"".join(texts)


class DigestArray:
    """A compiled file, mapped into memory."""

    def __init__(self, path: str):
        words = np.memmap(path, np.uint64, "r", shape=(os.path.getsize(path) // 8,))
        n, self.labels, k = (int(x) for x in words[:3])
        self.path_lengths = [int(x) for x in words[3 : 3 + k]]
        at = 3 + k
        self.keys, self.starts, self.codes = words[at : at + n], words[at + n : at + 2 * n + 1], words[at + 2 * n + 1 : at + 3 * n + 1]
        self.texts = np.memmap(path, np.uint8, "r")[8 * (at + 3 * n + 1) :]

    def find(self, texts: list[str]) -> np.ndarray:
        """The code of each text, 0 where the array does not hold it."""
        out = np.zeros(len(texts), np.uint8)
        if not len(self.keys) or not texts:
            return out
        keys = np.array([xxhash.xxh64_intdigest(t) for t in texts], np.uint64)
        at = np.searchsorted(self.keys, keys)
        open_ = np.flatnonzero(at < len(self.keys))
        while len(open_):
            open_ = open_[self.keys[at[open_]] == keys[open_]]
            for i in open_:
                j = at[i]
                if self.texts[int(self.starts[j]) : int(self.starts[j + 1])].tobytes() == texts[i].encode():
                    out[i] = self.codes[j]
            at[open_] += 1  # the next entry may have the same digest
            open_ = open_[(out[open_] == 0) & (at[open_] < len(self.keys))]
        return out

    def candidates(self, host: str, path: str) -> list[str]:
        """Every host/path string that could fit, longest first, longer hosts first among equals."""
        labels = host.rsplit(".", self.labels)[-self.labels :] if self.labels else []
        hosts = [".".join(labels[i:]) for i in range(len(labels))] if host else []
        paths = [path[:n] for n in self.path_lengths if len(path) >= n]
        return sorted((h + p for h in hosts for p in paths), key=len, reverse=True)


def _publish(spark: SparkSession, data: bytes) -> str:
    """Put the compiled file where executors fetch it; returns its name."""
    name = f"url-rules-{hashlib.sha256(data).hexdigest()[:20]}.bin"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{checkpoint_root(spark)}/storefront-work/{name}")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        out = fs.create(path, True)
        out.write(data)
        out.close()
    spark.sparkContext.addFile(fs.makeQualified(path).toString())
    return name


def judge_urls(urls: DataFrame, rules: Iterable[tuple[str, str]], listed: Iterable[str] = (), url: str = "url") -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule`` and ``verdict`` (columns of these names are replaced).

    The host follows the first ``://`` and ends at ``/``, ``?`` or ``#``; its
    letters A-Z become lower case.  The path follows up to ``?`` or ``#``.  Both
    are empty for a NULL URL or one without ``://``.  A rule fits its host and
    the hosts below it when the path starts with the rule's path; the longest
    rule wins.  Without a rule, a URL under one of the ``listed`` sites is
    blocked and any other allowed; ``rule`` is then NULL.
    """
    name = _publish(urls.sparkSession, compile_rules(rules, listed))

    @F.pandas_udf("rule string, verdict string")
    def verdicts(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        array = DigestArray(SparkFiles.get(name))
        for hosts, paths in batches:
            tries = [array.candidates(h, p) for h, p in zip(hosts, paths)]
            known = sorted({t for row in tries for t in row})
            codes = array.find(["r" + t for t in known] + ["l" + t for t in known])
            rule = {t: c for t, c in zip(known, codes) if c}
            bad = {t for t, c in zip(known, codes[len(known) :]) if c}
            found = [next((t for t in row if t in rule), None) for row in tries]
            block = [rule[r] == RULE_BLOCK if r is not None else any(t in bad for t in row) for r, row in zip(found, tries)]
            yield pd.DataFrame({"rule": pd.Series(found, dtype=object), "verdict": ["block" if b else "allow" for b in block]})

    at = F.locate("://", F.col(url))
    rest = F.when(at > 0, F.substring(F.col(url), at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*+", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*+", 0)
    parts = urls.withColumns({"host": F.coalesce(F.translate(host, UPPER, LOWER), F.lit("")), "path": F.coalesce(path, F.lit(""))})
    judged = parts.withColumn("verdict", verdicts("host", "path"))
    return judged.withColumns({"rule": F.col("verdict.rule"), "verdict": F.col("verdict.verdict")})
