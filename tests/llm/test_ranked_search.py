"""Ranked search against scores computed for all documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from storefront.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def _brute_force(texts, queries, k):
    counts = {i: Counter(_terms(t)) for i, t in texts.items() if _terms(t)}
    n, total = len(counts), sum(sum(c.values()) for c in counts.values())
    held = Counter(t for c in counts.values() for t in c)
    out = set()
    for q, text in queries.items():
        scored = []
        for i, c in counts.items():
            m = 25 + 75 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in _terms(text))
            if score > 0:
                scored.append((-score, i))
        out |= {(q, r, i, -s) for r, (s, i) in enumerate(sorted(scored)[:k], 1)}
    return out


def test_best_documents_match_brute_force(spark):
    r = random.Random(5)
    words = [f"w{int(r.paretovariate(0.7))}" for _ in range(20_000)]
    texts = {i: " ".join(r.choice(words) for _ in range(r.choice([1, 5, 40, 300]))) for i in range(300)}
    texts |= {300: None, 301: "", 302: "...", 303: "ÉTÉ_été", 304: "w1 " * 30_000, 305: texts[7], 306: texts[7].upper()}
    queries = {i: " ".join(r.choice(words) for _ in range(20)) for i in range(12)}
    queries |= {20: "Été w1 w1", 21: "nowhere", 22: "", 23: texts[7], 24: None}
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], "doc_id long, text string, id string, score int")
    asked = spark.createDataFrame([*queries.items(), (20, queries[20])], "item_id long, text string")
    got = ranked_search.search(docs, asked, 10).collect()
    assert sorted(tuple(g) for g in got) == sorted(_brute_force(texts, queries, 10))
    assert ranked_search.search(docs.limit(0), asked).count() == 0
    assert ranked_search.search(docs, asked.limit(0)).count() == 0
