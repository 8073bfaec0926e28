"""The text operators on small rows: exact round trips, brute force, and odd inputs."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from storefront.llm import chat_format, decontamination, language_id, near_duplicates, packing, personal_data
from storefront.llm import quality, token_files, top_scores, url_rules
from storefront.llm.tokens import Encoder
from storefront.session import work_path

# Clashing column names, NULL, empty, repeated and long texts.
SCHEMA = "doc_id long, text string, score string, id string, component string"


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", None, "y") for i, t in enumerate(texts)], SCHEMA)


def _tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _words(seed, n):
    r = random.Random(seed)
    return ["".join(r.choice("abcdefghijklmnop") for _ in range(r.randint(2, 7))) for _ in range(n)]


ODD = ["", None, " ", "a", "a b", "A  B", "x" * 100_000, "é ñ 日本　x \u0085 y", "<|endoftext|> b"]


@pytest.mark.parametrize("partners", [near_duplicates.PARTNERS, 50])
def test_near_duplicates_match_brute_force(spark, monkeypatch, partners):
    monkeypatch.setattr(near_duplicates, "PARTNERS", partners)  # with few, a pivot's partners are dealt to several tasks
    base, r = _words(1, 60), random.Random(2)
    near = [" ".join(w if r.random() > share else "new" + str(r.random()) for w in base) for share in [0.01, 0.03, 0.05, 0.1] * 10]
    texts = ODD + near + near[:3] + [" ".join(_words(i, 30)) for i in range(20)]

    def shingles(t):
        w = (t or "").lower().split()  # the texts' white space is ASCII but for one
        return {tuple(w)} - {()} if len(w) < 3 else set(zip(w, w[1:], w[2:]))

    sets = [shingles(t) if t != ODD[7] else {"own"} for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = min(group[i], group[j])
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(_docs(spark, texts), words=3, percent=85).collect()}
    assert [got[i].component_id for i in range(len(texts))] == group
    assert all(got[i].kept == (group[i] == i) for i in got)
    assert got[0].n_shingles == 0 and got[4].component_id == got[5].component_id == 4
    assert near_duplicates.near_duplicates(_docs(spark, []).limit(0)).count() == 0


def test_rows_delivered_twice_stay_once(spark):
    texts = [" ".join(_words(i, 30)) for i in (1, 2, 1)]
    docs = _docs(spark, texts)
    unnamed = docs.limit(1).withColumn("doc_id", F.lit(None).cast("long"))
    rows = docs.unionAll(docs).unionAll(unnamed).unionAll(unnamed)
    kept = corpus_pipeline.drop_near_duplicates(spark, rows, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept.collect()) == [(False, 0), (False, 1), (True, 0), (True, 0)]


def test_signature_estimates_similarity():
    items = np.random.default_rng(3).integers(0, 2**63, 3000, np.uint64)
    a, b = (near_duplicates.signature(x, 512) for x in (items[:2000], items[1000:]))
    assert abs((a == b).mean() - 1 / 3) < 0.07


def test_personal_data_spans_and_redaction(spark):
    # Made-up addresses and numbers: a test card, documentation IPs and a sample IBAN.
    text = "é a.b@c.example, 192.0.2.7 999.1.1.1, 4111 1111 1111 1111; 4111-1111-1111-1112 +1 (202) 555-0143. IBAN GB82 WEST 1234 5698 7654 32"
    docs = _docs(spark, [text, None, "", "1.2.3.4.5.6.7.8", "1.2.3.4 " * 1000])
    rows = {r.doc_id: r for r in personal_data.find_spans(docs).withColumn("found", personal_data.describe(F.col("pii_spans"))).collect()}
    found = [part.split(":") for part in rows[0].found.split(",")]
    assert [(k, text[int(a) : int(b)]) for k, a, b in found] == [
        ("email", "a.b@c.example"),
        ("ip", "192.0.2.7"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (202) 555-0143"),
        ("iban", "GB82 WEST 1234 5698 7654 32"),
    ]
    assert rows[1].found == rows[2].found == ""
    assert rows[3].found == "ip:0:7,ip:8:15"
    assert len(rows[4].pii_spans) == 1000 and rows[4].pii_spans[-1].start == 8 * 999
    clean = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert clean[0].startswith("é [EMAIL], [IP] 999.1.1.1, [CARD]; 4111-") and "[PHONE]. IBAN [IBAN]" in clean[0]
    assert clean[1] is None and clean[3] == "[IP].[IP]" and clean[4] == "[IP] " * 1000


def test_one_heading_holds_for_a_list_of_numbers(spark):
    # Made-up social-security numbers.
    numbers = [f"123-45-{i}" for i in range(6000, 6600)]
    texts = ["SSN: " + ", ".join(numbers), "SSN: 123-45-6789 and 123-45-6780", "SSN " + "-" * 50 + " 123-45-6789", ", ".join(numbers)]
    rows = personal_data.find_spans(_docs(spark, texts)).orderBy("doc_id").collect()
    assert [len(r.pii_spans) for r in rows] == [600, 2, 0, 0]


def test_ibans_end_before_the_next_word_or_iban(spark):
    # Sample IBANs of the public registry.
    ibans = ["ES91 2100 0418 4502 0005 1332", "DE89 3704 0044 0532 0130 00", "NO93 8601 1117 947", "BE68539007547034"]
    texts = [f"{i} BIC CAIXESBB" for i in ibans] + [" ".join(ibans), "ES91 2100 0418 4502 0005 1333 BIC"]
    clean = [r.text for r in personal_data.redact(_docs(spark, texts)).orderBy("doc_id").collect()]
    assert clean == ["[IBAN] BIC CAIXESBB"] * 4 + ["[IBAN] [IBAN] [IBAN] [IBAN]", texts[-1]]


def test_top_scores_match_brute_force(spark):
    r = np.random.default_rng(4)
    vectors = [r.integers(-9, 9, 5).tolist() for _ in range(60)] + [[1, 1, 1, 1, 1]] * 20 + [None]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, vector array<long>")
    got = {(x.query_id, x["rank"]): (x.vec_id, x.score) for x in top_scores.top_scores(df, F.col("vec_id") % 10 == 0, 5).collect()}
    want = {}
    for q in range(0, 80, 10):
        scores = sorted((-int(np.dot(vectors[q], v)), i) for i, v in enumerate(vectors) if v and i != q)
        want |= {(q, n + 1): (i, -s) for n, (s, i) in enumerate(scores[:5])}
    assert got == want
    assert top_scores.top_scores(df.limit(1), F.lit(True), 5).count() == 0


def test_leaks_are_found_and_clean_texts_left_alone(spark):
    items = [_words(100 + i, n) for i, n in enumerate((15, 40, 59, 150))]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(9, None), (8, "")], "item_id long, text string")
    noise = [" ".join(_words(200 + i, 300)) for i in range(30)]
    texts = ODD + noise + [f"{noise[i]} {' '.join(w).upper()}, {noise[i + 5]}" for i, w in enumerate(items)]
    paraphrase = [w for i, w in enumerate(items[1]) if i % 4 or i > 30]
    texts.append(noise[9] + " " + " ".join(paraphrase))
    got = {(r.doc_id, r.item_id) for r in decontamination.leaks(_docs(spark, texts), benchmark).collect()}
    first = len(ODD) + len(noise)
    assert got == {(first + i, i) for i in range(4)} | {(first + 4, 1)}
    assert decontamination.leaks(_docs(spark, texts), benchmark.limit(0)).count() == 0


def test_short_items_copied_one_after_another_are_all_found(spark):
    r, usual = random.Random(10), [f"usual{i}" for i in range(1500)]
    items = [[f"rare{i}" for i in range(15 * n, 15 * n + 15)] for n in range(20)]
    items[10] = usual[:15]  # its words weigh less than those of its neighbours
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    texts = [" ".join(r.choices(usual, k=1000)) for _ in range(100)] + [" ".join(sum(items, []))]
    got = {(x.doc_id, x.item_id) for x in decontamination.leaks(_docs(spark, texts), benchmark).collect()}
    assert got == {(100, i) for i in range(20)}


def test_repeated_word_does_not_drown_a_copy(spark):
    items = [_words(300 + i, 20) for i in range(5)]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    noise = [" ".join(_words(400 + i, 2000)) for i in range(30)]
    texts = [*noise, " ".join([items[1][0]] * 20 + items[0] + [items[1][0]] * 25)]
    (found,) = decontamination.leaks(_docs(spark, texts), benchmark).collect()
    assert (found.doc_id, found.item_id) == (30, 0) and found.cosine > 0.7


def test_common_length():
    places = decontamination._places([1, 2, 3, 2, 5])
    assert decontamination.common_length(places, 5, [2, 9, 3, 2, 1, 5]) == 4


@pytest.mark.parametrize("values", [[], [7], [3] * 600, list(range(1000)), [2**32 - 1, 0] * 300, [5] * 255 + [2**31]])
def test_blocks_round_trip(values):
    ids = np.array(values, np.uint32)
    assert token_files.unpack(token_files.pack(ids)).tolist() == values


def test_encoder_equals_the_tokenizer():
    r = random.Random(5)
    texts = [t or "" for t in ODD] + ["".join(r.choice(" \n\t.,'éaBs1\u0301<|>") for _ in range(r.randint(0, 40))) for _ in range(500)]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        encoder = Encoder(_tokenizer(name))
        # The later calls use pieces remembered from the first.
        for some in (texts[:200], texts[100:], texts):
            ids, counts = encoder.encode(pa.array(some, pa.large_string()))
            parts = np.split(ids, np.cumsum(counts)[:-1])
            assert [p.tolist() for p in parts] == [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in some]


def test_token_files_keep_all_documents_in_order(spark):
    docs, path, name = _docs(spark, ODD * 3), work_path(spark, "tokens"), _tokenizer("word_bpe_49k.json")
    token_files.write_tokens(docs.orderBy(F.desc("doc_id")), path, name, end_id=1)
    encoder, start = Encoder(name), 0
    rows = sorted(token_files.read_tokens(spark, path).collect())
    for row, text in zip(rows, ODD * 3, strict=True):
        ids = [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(row.ids)
        start += len(ids)


def test_packing_holds_every_token_once_without_padding(spark):
    texts = ODD + [" ".join(_words(i, 10 * i)) for i in range(60)]
    rows = packing.pack_documents(_docs(spark, texts), _tokenizer("byte_bpe_50k.json"), end_id=0, limit=256).collect()
    encoder = Encoder(_tokenizer("byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        pieces = sorted((r.start, r.ids) for r in rows if r.doc_id == i)
        assert np.frombuffer(b"".join(p for _, p in pieces), "<u4").tolist() == [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    used = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert used.get(r.sequence_id, 0) == r.offset
        used[r.sequence_id] = r.offset + r.length
    assert all(n <= 256 and n & (n - 1) == 0 for n in used.values())


def test_quality_network_learns_and_scores_whole_texts():
    good = [" ".join(_words(i, 80)) for i in range(120)]
    bad = [t.upper().replace(" ", "!! ") for t in good[:40]] + [" ".join(_words(i, 3) * 60) for i in range(40)]
    net = quality.train(good[:100] + bad[:30] + bad[40:70], [1] * 100 + [0] * 60)
    scores = net.score(quality.Blocks(pa.array([*good[100:], *bad[30:40], *bad[70:], "", good[0] * 30 + bad[0] * 3], pa.large_string())))
    assert (scores[:20] > 0.7).all() and (scores[20:40] < 0.7).all() and scores[-1] < 0.7 and 0 <= scores[-2] <= 1
    alone = net.score(quality.Blocks(pa.array([good[100]], pa.large_string())))
    assert abs(alone[0] - scores[0]) < 1e-6


def test_languages_by_compression(spark):
    r = random.Random(6)
    words = {"aa": _words(7, 300), "bb": [w[::-1] + "o" for w in _words(8, 300)]}
    rows = [(i, " ".join(r.choice(words[lang]) for _ in range(40)), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    df = spark.createDataFrame(rows + [(900, None, "aa"), (901, "12 ?", None), (902, "", "bb")], "doc_id long, text string, lang string")
    learned = language_id.fit(df.where("doc_id < 60"))
    got = {r.doc_id: r for r in language_id.predict(df, learned).collect()}
    assert np.mean([got[i].lang_pred == lang for i, _, lang in rows[60:]]) > 0.95
    assert {got[i].lang_pred for i in (900, 901, 902)} == {"und"}
    assert {r.lang_pred for r in language_id.predict(df, language_id.fit(df.limit(0))).collect()} == {"und"}


def test_url_rules(spark):
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/")]
    urls = {
        "http://a.EXAMPLE.com/en/1?q#f": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "x://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://b.spam.org/x": ("b.spam.org", "/x", None, "block"),
        "no url": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    df = spark.createDataFrame([(u, "own") for u in urls], "url string, rule string")
    assert {r.url: (r.host, r.path, r["rule"], r.verdict) for r in url_rules.judge_urls(df, rules, ["spam.org/"]).collect()} == urls


def test_chat_format_round_trip(spark):
    # Made-up turns that contain control strings of chat templates.
    texts = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>user\n", "<\\|im_end|>", "", None, "é\n" * 5000]
    roles = ["user", "assistant", "assistant", "a\nb", None, "assistant"]
    rows = [(1, i, role, text) for i, (role, text) in enumerate(zip(roles, texts))] + [(2, None, "user", "x"), (2, None, "user", "x")]
    records = chat_format.records_of_rows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    out = chat_format.learned_text(chat_format.format_turns(records, chat_format.turns_of_struct(records, "record")))
    got = {r.conv_id: r for r in out.withColumn("turns", chat_format.read_turns(F.col("formatted"))).collect()}
    assert [tuple(t) for t in got[1].turns] == [(r or "", t or "") for r, t in zip(roles, texts)]
    assert got[1].learned == texts[1] + texts[2] + texts[5]
    assert len(got[2].turns) == 2


def test_json_records_of_several_layouts(spark):
    records = {
        '{"messages":[{"role":"user","content":"a"},{"role":"assistant","content":null}]}': [("user", "a"), ("assistant", "")],
        '{"conversations":[{"from":"human","value":"a"},{"from":"gpt","value":"b"}]}': [("user", "a"), ("assistant", "b")],
        '{"output":"b","instruction":"a"}': [("user", "a"), ("assistant", "b")],
        '{"other":1}': None,
        "{broken": None,
    }
    df = spark.createDataFrame([(r,) for r in records], "r string").withColumn("turns", chat_format.turns_of_json(F.col("r")))
    assert {r.r: r.turns and [tuple(t) for t in r.turns] for r in df.collect()} == records


def test_digest_of_base_spans_is_over_the_joined_text(spark):
    df = personal_data.find_spans(_docs(spark, ["a@b.co"])).select(F.sha2(personal_data.describe(F.col("pii_spans")), 256))
    assert df.first()[0] == hashlib.sha256(b"email:0:6").hexdigest()
