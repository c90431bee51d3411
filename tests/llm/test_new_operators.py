"""Exact duplicates, vector codes, collocations and pipeline stages against plain-Python versions. All rows are made up."""

from __future__ import annotations

import hashlib
import random
import re
import tempfile
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerworks.llm import decontamination, exact_dedup, personal_data, phrases, scratch, vector_codes, warc

TEXTS = ["Same Text", "same text", "ſame text", None, "", "É", "é", "x" * 300_000, "X" * 300_000, "a b", "A B", "a b"]
#: Extra columns with names that the operators also use inside.
CLASHING = "doc_id LONG, text STRING, lang STRING, row LONG, entry INT, n STRING, key STRING, w0 INT"


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, lang, 1, 2, "n", "k", 3) for i, t, lang in rows], CLASHING)


def _folded(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("key", [exact_dedup.text_key, lambda digest: digest[0] & 3, lambda digest: 1 << 63])
def test_exact_duplicates_whatever_the_keys(spark, key):
    rows = list(enumerate(TEXTS * 3, 1))
    docs = _docs(spark, [(i, t, None) for i, t in rows] + [(None, "a b", None), (5, "", None), (5, "", None)])
    found, _ = exact_dedup.exact_duplicates(docs, key)
    groups = defaultdict(list)
    for i, t in [*rows, (0, "a b"), (5, ""), (5, "")]:
        groups[_folded(t)].append(i)
    expected = Counter(
        (i or None, max(ids), len(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids
    )
    got = found.collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == expected
    assert sorted(r.doc_id for r in got if r.kept) == sorted(map(max, groups.values()))


def test_stored_texts_are_found_again(spark):
    docs = _docs(spark, [(i, f"Text {i % 500}" * 30, None) for i in range(1500)])
    _, index = exact_dedup.exact_duplicates(docs)
    asked = _docs(spark, [(1, "text 7" * 30, None), (2, "text 7", None), (3, None, None), (4, "Text 499" * 30, None)])
    assert {r.doc_id: r.known for r in exact_dedup.look_up(asked, index).collect()} == {1: True, 2: False, 3: False, 4: True}
    nothing = exact_dedup.exact_duplicates(docs.limit(0))
    assert nothing[0].count() == nothing[1].count() == 0
    assert [r.known for r in exact_dedup.look_up(asked.limit(1), nothing[1]).collect()] == [False]


def test_buckets_split_and_chain():
    table = exact_dedup.Buckets(capacity=50)
    texts = {n: b"%d" % n * 10 for n in range(300)}
    for n, text in texts.items():
        assert table.add(n // 2, text, n) == n
    assert table.depth > 4 and len(table.slots) == 1 << table.depth
    assert all(table.find(n // 2, text) == n for n, text in texts.items())
    assert table.find(0, b"other") is None and table.add(0, texts[1], 999) == 1


def test_nearest_entries_equal_full_search():
    rng = np.random.default_rng(3)
    for scale, entries in ((3, 40), (1000, 256), (1 << 26, 7), (1, 1)):
        points, book = rng.integers(-scale, scale + 1, (5000, 4)), rng.integers(-scale, scale + 1, (entries, 4))
        distances = ((points[:, None] - book) ** 2).sum(2)
        code, best = vector_codes.nearest(points, book)
        assert (code == distances.argmin(1)).all() and (best == distances.min(1)).all()


def test_vector_codes(spark):
    rng = np.random.default_rng(4)
    good = {i: rng.normal(size=8).astype(np.float32).tolist() for i in range(300)}
    good[7] = good[8]
    odd = {900: None, 901: [None] * 8, 902: [float("nan")] * 8, 903: [float("inf")] + [0.0] * 7, 904: [1.0] * 4, 905: []}
    table = spark.createDataFrame([(i, v, "x") for i, v in (good | odd).items()], "vec_id LONG, embedding ARRAY<FLOAT>, codes STRING")
    vectors = vector_codes.usable(table)
    books = vector_codes.fit(vectors, parts=4, entries=16, rounds=2)
    whole = np.floor(np.array([good[i] for i in sorted(good)], float) * 1024).astype(int).reshape(300, 4, 2).transpose(1, 0, 2)
    expected = whole[:, :16].copy()
    for _ in range(2):
        for part, book in zip(whole, expected, strict=True):
            code = ((part[:, None] - book) ** 2).sum(2).argmin(1)
            book[:] = [part[code == k].sum(0) // (code == k).sum() if (code == k).any() else old for k, old in enumerate(book)]
    assert (books == expected).all()
    got = {r.vec_id: (r.codes, r.error) for r in vector_codes.encode(vectors, books).collect()}
    assert set(got) == set(good) and got[7] == got[8]
    shown = vector_codes.decode(np.array([got[i][0] for i in sorted(good)]), books)
    errors = ((shown * 1024 - whole.transpose(1, 0, 2).reshape(300, 8)) ** 2).sum(1)
    assert [got[i][1] for i in sorted(good)] == errors.tolist()
    assert vector_codes.fit(vectors.limit(0)) is None


def test_collocations_equal_brute_force(spark, monkeypatch):
    rng = random.Random(5)
    words = ["New", "york", "city", "the", "ÄB", "'", "x\x01", "1"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ". ", "\n", ",", "\r"]) for _ in range(40)) for _ in range(60)]
    texts += ["new york city hall", "New York City Hall", None, "", " .,; ", "one two " * 3000]
    docs = [(i, t, rng.choice(["en", None, "und", "de"])) for i, t in enumerate(texts)]
    monkeypatch.setattr(phrases, "WORDS_HELD", 4)  # several pieces of the vocabulary and several tries
    monkeypatch.setattr(phrases, "PHRASES_HELD", 9)
    counts = defaultdict(Counter)
    for _, text, lang in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", _folded(text)):
            w = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"].update(tuple(w[a : a + k]) for k in range(1, 6) for a in range(len(w) - k + 1))
    expected = set()
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        rows = []
        for p, a in f.items():
            longer = (q for q in f if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))))
            if len(p) > 1 and a >= 6 and not any(f[q] >= a for q in longer):
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:25], 1):
            expected.add((lang, rank, p.decode(), -a, left, right, n, -score))
    got = phrases.collocations(_docs(spark, docs), min_count=6, best=25)
    assert {tuple(r) for r in got.collect()} == expected
    assert phrases.collocations(_docs(spark, docs).limit(0)).count() == 0


def test_longer_phrases_need_both_parts_in_any_piece(spark):
    known = [(0, 1, 1, 2), (1, 2, 5, 6), (1, 4, 6, 7)]
    stored = phrases.store_phrases(spark.createDataFrame(known, "piece int, id long, w0 long, w1 long"))
    assert len(stored) == 2
    texts = spark.createDataFrame([([1, 2, 3, 0, 5, 6, 7, 0, 1, 2, 0],)], "ids array<int>")
    assert [tuple(r) for r in phrases.count_longer(texts, stored, 2).collect()] == [(2, 7, 1)]


def test_benchmark_words_with_final_sigma(spark):
    docs = spark.createDataFrame([(1, "x ΑΣ.Β y"), (2, "ΑΣ Β"), (3, "ας β")], "doc_id LONG, text STRING")
    items = spark.createDataFrame([(1, "ΑΣ Β")], "item_id LONG, text STRING")
    got = {r.doc_id: r.n_hit for r in decontamination.find_contamination(docs, items).collect()}
    assert got == {1: 2, 2: 2, 3: 0}


def test_very_long_numbers_in_addresses():
    zeros = "0" * 5000
    assert [s[0] for s in personal_data.pattern_spans(f"{zeros}1.2.3.4")] == ["ip"]
    assert not [s for s in personal_data.pattern_spans(f"9{zeros}.2.3.4") if s[0] == "ip"]


def test_pages_without_an_id_have_no_record(spark):
    pages = spark.createDataFrame([(None, "u", "a"), (1, None, "a"), (1, None, "a")], "page_id LONG, url STRING, html STRING")
    archives = warc.write_monolithic(pages, scratch.new_dir(spark, "warc"))
    read = warc.read_pages(warc.normalise(archives, scratch.new_dir(spark, "warc")))
    assert [(r.page_id, r.record_type) for r in read.collect()] == [(1, "response")] * 2


def test_pipeline_stages_keep_what_they_should(spark):
    rng = random.Random(6)

    def prose(n):
        return " ".join("".join(rng.choices("abcdefgh", k=6)).capitalize() + " is here." for _ in range(n))

    base = prose(100)
    rows = [(1, base), (2, base + " More words."), (3, prose(90)), (3, prose(90)), (None, prose(80)), (None, base), (4, "short")]
    docs = spark.createDataFrame(
        [(i, t, "en", "web", 5, "mine") for i, t in rows],
        "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG, clean_text STRING",
    )
    cleaned = corpus_pipeline.clean_lines(spark, docs, "")
    assert cleaned.columns == docs.columns
    assert sorted((r.doc_id or 0, r.clean_text) for r in cleaned.collect()) == [(i, "mine") for i in (0, 0, 1, 2, 3, 3)]
    single = corpus_pipeline.keep_one_of_each(spark, cleaned, "")
    assert single.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in single.collect()) == [0, 0, 1, 3]
    mixed = corpus_pipeline.mix_sources(spark, single, "")
    assert mixed.columns == docs.columns
    assert {r.doc_id for r in mixed.collect()} == {None, 1, 3}


def test_short_lists_of_copies_leave_the_texts_in_place(spark):
    path = f"{tempfile.mkdtemp(prefix='copies-')}/docs"
    texts = [(i, f"one two three four five six {i % 3}") for i in range(9)]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(path)
    kept = corpus_pipeline.keep_one_of_each(spark, spark.read.parquet(path), "")
    assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()
    assert {r.doc_id for r in kept.collect()} == {0, 1, 2}
