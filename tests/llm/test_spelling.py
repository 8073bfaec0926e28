"""Spelling variants against brute force."""

from __future__ import annotations

import random

from storefront.llm import spelling


def _one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)) :] == b[i + (len(b) >= len(a)) :]


def _made_up_words(seed):
    """Invented words with invented misspellings, many of one family, and some of one letter."""
    r = random.Random(seed)
    base = ["international" + "".join(r.choice("abcé") for _ in range(r.randint(0, 5))) for _ in range(60)]
    base += ["".join(r.choice("abc") for _ in range(r.randint(5, 10))) for _ in range(60)]
    base += ["a" * n for n in (7, 8, 9, 11, 40)] + ["ab" * 5, "ba" * 5, "ab" * 4 + "a"]
    words = {w: r.choice([1, 2, 3, 20, 30, 400]) for w in base}
    for w in base:
        at = r.randrange(len(w))
        words.setdefault(r.choice([w[:at] + w[at + 1 :], w[:at] + "b" + w[at:], w[:at] + "ß" + w[at + 1 :]]), r.choice([1, 2, 4]))
    return words


def test_variants_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling, "FEW", 3)  # so that some grams of these few words are frequent
    words = _made_up_words(4)
    rows = spark.createDataFrame([(w, i) for w, n in words.items() for i in range(n)] + [(None, 0), ("", 0)], "word string, n int")
    got = {r.word: r for r in spelling.variants(rows).collect()}
    known = {w: n for w, n in words.items() if n > 1 and len(w) > 6}
    near = {w: [v for v in known if _one_edit(w, v)] for w in known}
    forms = {w: min(near[w], key=lambda v: (-known[v], v)) for w in known if near[w]}
    forms = {w: f for w, f in forms.items() if known[f] >= 10 * known[w]}
    assert got.keys() == known.keys() and forms
    for w, row in got.items():
        root = w
        while root in forms:
            root = forms[root]
        assert (row.n, row.n_near, row.form, row.form_n, row.root) == (known[w], len(near[w]), forms.get(w), known.get(forms.get(w)), root)


def test_words_of_texts(spark):
    texts = [None, "", "Straßen-Überwachung short THOUSANDS d'éléphants", "x" * 100_000 + " " + "x" * 100_000]
    docs = spark.createDataFrame([(i, t, "y") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    rows = spelling.words_of(docs).collect()
    assert sorted((r.doc_id, r.word) for r in rows if r.doc_id < 3) == [(2, "straßen"), (2, "thousands"), (2, "Überwachung"), (2, "éléphants")]
    assert [r.n for r in spelling.variants(spelling.words_of(docs)).collect()] == [2]
    assert spelling.variants(spelling.words_of(docs.limit(0))).count() == 0
