"""Corpus operators on small invented texts, against plain-Python versions. All texts and personal data are made up."""

from __future__ import annotations

import os
import random
import re
import tempfile
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerworks.llm import (
    decontamination,
    language,
    mixing,
    near_dedup,
    passage_dedup,
    personal_data,
    quality,
    sharding,
    token_files,
    warc,
)

WORD = r"[^\x20\x09-\x0D]+"
#: Extra columns with names that the operators also use inside.
SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, pack INT, bucket STRING, words STRING, n LONG"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def _prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeéßñ", k=rng.randrange(2, 7))) for _ in range(n)) + "."


def _texts() -> dict[int, str | None]:
    base = _prose(1, 120)
    edited = base.split()
    edited[60] = "changed"
    shared = _prose(2, 40)
    texts = [
        base, " ".join(edited), base, None, "", " \t\r\n\x0b", "one", "One two\nthree", "x" * 5000,
        f"{_prose(3, 30)}\n{shared} {_prose(4, 30)}", f"{_prose(5, 60)} {shared}",
        "Ha " * 200, f"{shared}\n{shared}", _prose(6, 4000), "a | b | c | d\n" * 20, "   ok",
    ]
    return dict(enumerate(texts, 1))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "aa" if i % 2 else None, None if i % 3 else "s", 1, "b", "w", 2) for i, t in _texts().items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_near_duplicates_equal_exact_components(docs):
    sets = {}
    for i, text in _texts().items():
        w = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[a : a + 5]) for a in range(max(1, len(w) - 4))} if w else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    component[a] = component[b] = min(component[a], component[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs).collect()}
    assert got == {i: (len(s), component[i], component[i] == i) for i, s in sets.items()}
    assert component[2] == component[3] == 1


def _edited_pages(chains: int, length: int) -> dict[int, str]:
    """Pages on one template, most of them just too different; each page of a chain keeps five of the 16 edits before it."""
    rng, template, pages = random.Random(7), _prose(11, 800).split(), []
    for chain in range(chains):
        edits = {}
        for step in range(length):
            edits = dict(rng.sample(sorted(edits.items()), 5)) if edits else {}
            free = [place for place in range(5, 800, 10) if place not in edits]
            edits |= {place: f"edit{chain}x{step}x{place}" for place in rng.sample(free, 16 - len(edits))}
            pages.append(" ".join(edits.get(place, word) for place, word in enumerate(template)))
    rng.shuffle(pages)
    return dict(enumerate(pages, 1))


@pytest.mark.parametrize(("chains", "length"), [(300, 2), (150, 4)])
def test_links_in_a_large_group_equal_exact_components(spark, chains, length):
    pages = _edited_pages(chains, length)
    sets = {i: {hash(tuple(w[a : a + 5])) for a in range(len(w) - 4)} for i, w in ((i, t.split()) for i, t in pages.items())}
    component = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if 100 * (n := len(sets[a] & sets[b])) >= 75 * (len(sets[a]) + len(sets[b]) - n) and component[a] != component[b]:
            old, new = sorted((component[a], component[b]), reverse=True)
            component = {i: new if c == old else c for i, c in component.items()}
    found = near_dedup.near_duplicates(spark.createDataFrame(list(pages.items()), "doc_id LONG, text STRING"))
    assert {r.doc_id: r.component_id for r in found.collect()} == component
    assert chains / 2 < len(set(component.values())) < len(pages)


def test_repeated_passages_equal_brute_force(docs):
    words = {i: re.findall(WORD, t or "") for i, t in _texts().items()}
    count = Counter(tuple(w[a : a + 35]) for w in words.values() for a in range(len(w) - 34))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in passage_dedup.remove_repeated_passages(docs).collect()}
    for i, w in words.items():
        gone = {a + j for a in range(len(w) - 34) if count[tuple(w[a : a + 35])] > 1 for j in range(35)}
        assert got[i] == (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))


def test_benchmark_passages_of_any_length_are_found(spark, docs):
    long_item = " ".join(_texts()[1].split()[20:45])
    items = spark.createDataFrame(
        [(1, long_item), (2, "One TWO, three"), (3, None), (4, " ,"), (None, _prose(3, 30)), (1, long_item)],
        "item_id LONG, text STRING",
    )
    got = {r.doc_id: (r.n_hit, r["items"]) for r in decontamination.find_contamination(docs, items).collect()}
    assert got[1] == got[2] == got[3] == (25, ["1"])
    assert got[8] == (3, ["2"])
    assert got[10] == (30, [])
    assert got[4] == got[7] == (0, [])


def test_quality_measures_and_verdict(docs):
    got = {r.doc_id: r for r in quality.judge(docs, carry=docs.columns).collect()}
    for i, text in _texts().items():
        w = re.findall(WORD, text or "")
        grams = [tuple(w[a : a + 3]) for a in range(len(w) - 2)]
        repeated = {a + j for a, g in enumerate(grams) if Counter(grams)[g] > 1 for j in range(3)} if i != 14 else None
        assert (got[i].n_words, got[i].word_chars) == (len(w), sum(map(len, w)))
        assert repeated is None or got[i].n_repeat_words == len(repeated)
    assert got[1].kept and not got[4].kept and not got[12].kept and not got[15].kept
    assert got[15].n_dup_lines == 19


def test_a_phrase_fails_only_lines_that_it_makes_up(spark):
    long_line, footer = f"{_prose(21, 300)} See the privacy policy or click here. {_prose(22, 300)}", "Privacy policy and terms of use."
    docs = spark.createDataFrame([(1, long_line), (2, f"{long_line}\n{footer}")], "doc_id LONG, text STRING")
    got = {r.doc_id: r for r in quality.judge(docs).collect()}
    assert got[1].kept and got[2].kept and got[1].clean_text == got[2].clean_text == long_line


def test_text_without_sentence_marks_stays_and_menus_go(spark):
    verses = "\n".join(_prose(i, 7)[:-1] for i in range(40, 52))
    rng = random.Random(3)
    thai = "\n".join(" ".join("".join(rng.choices("กขคงจชซดตถทนบปพมยรลวสหอ", k=8)) for _ in range(10)) for _ in range(8))
    menu = "Home\nAbout us\nLog in\n12 34 56 78 90 12 34 56"
    rows = [(1, verses), (2, thai), (3, f"{menu}\n{verses}"), (4, "\n".join(f"Entry {i}" for i in range(60)))]
    got = {r.doc_id: r for r in quality.judge(spark.createDataFrame(rows, "doc_id LONG, text STRING")).collect()}
    assert [got[i].kept for i in (1, 2, 3, 4)] == [True, True, True, False]
    assert (got[1].clean_text, got[2].clean_text, got[3].clean_text) == (verses, thai, verses)


def test_personal_data_patterns_and_respelled_data(spark):
    text = "é a.b@x.org, 1.2.3.4 256.1.1.1 or 4111 1111 1111 1111 and +1 (202) 555-0143."
    assert [(k, text[a:b]) for k, a, b in personal_data.pattern_spans(text)] == [
        ("email", "a.b@x.org"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (202) 555-0143"),
    ]
    rng = random.Random(0)
    rows = [(i, f"{_prose(i, 20)} +1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)} {_prose(i + 500, 20)}")
            for i in range(150)]
    learned = personal_data.fit(spark.createDataFrame(rows, "doc_id LONG, text STRING"))
    odd = spark.createDataFrame([(1, f"{_prose(901, 9)} 1 (303) 555-0199 {_prose(902, 9)}"), (2, None), (3, "")], "doc_id LONG, text STRING")
    found = {r.doc_id: r for r in personal_data.find_personal_data(odd, learned).collect()}
    assert [s.kind for s in found[1].by_tagger] == ["phone"] and not found[1].by_pattern
    assert not found[2].by_pattern and not found[3].by_tagger


def test_addresses_with_spelled_at_signs_are_found(spark):
    """All names and addresses are made up."""
    rng = random.Random(1)
    name = lambda: "".join(rng.choices("abcdefghijklmnoprstuvwyz", k=rng.randrange(4, 9)))
    rows = [(i, f"{_prose(i, 20)} {name()}.{name()}@{name()}.{rng.choice(['com', 'org'])} {_prose(i + 500, 20)}") for i in range(200)]
    learned = personal_data.fit(spark.createDataFrame(rows, "doc_id LONG, text STRING"))
    shown = ["jane.miller [at] example.com", "jane.miller(at)example.org", "jane.miller at example.com"]
    odd = [(i, f"{_prose(901, 20)} {address} {_prose(902, 20)}") for i, address in enumerate(shown)]
    found = personal_data.find_personal_data(spark.createDataFrame(odd, "doc_id LONG, text STRING"), learned).collect()
    got = {r.doc_id: [(s.kind, odd[r.doc_id][1][s.start : s.end]) for s in r.by_tagger] for r in found}
    assert got == {i: [("email", address)] for i, address in enumerate(shown)}


def test_languages_of_held_out_and_mixed_texts(spark):
    rng = random.Random(3)
    make = lambda letters, n: " ".join("".join(rng.choices(letters, k=5)) for _ in range(n))
    train = [(i, make("abcde" if i % 2 else "vwxyz", 50), "first" if i % 2 else "second") for i in range(40)]
    model = language.fit(spark.createDataFrame(train, "doc_id LONG, text STRING, lang STRING"))
    texts = [make("abcde", 30), make("vwxyz", 30), make("abcde", 40) + " " + make("vwxyz", 20), None, "12 ?!", "語"]
    got = [r for r in language.identify(spark.createDataFrame(list(enumerate(texts)), "doc_id LONG, text STRING"), model).collect()]
    got.sort(key=lambda r: r.doc_id)
    assert [r.lang_pred for r in got[:5]] == ["first", "second", "first", "und", "und"]
    assert [(s.start, s.end) for s in got[2].spans] == [(0, 40), (40, 60)]
    assert got[5].lang_pred in model.languages and all(0 <= r.score <= 1 for r in got)


def test_two_languages_that_pay_for_one_change_together():
    first, second = [0.0, -10.0, -1.6], [-10.0, 0.0, -1.6]
    assert language.label_words(np.array([first] * 5 + [second] * 5), penalty=12).tolist() == [0] * 5 + [1] * 5


def test_a_new_shard_takes_rows_only_into_itself(spark):
    placed = spark.range(4000).select(
        F.col("id"), sharding.place(F.col("id"), sharding.layout(40)).alias("shard"),
        sharding.place(F.col("id"), sharding.layout(41)).alias("grown"),
    )
    rows = sharding.number_rows(placed, "shard", "id", slices=4).collect()
    assert all(r.grown in (r.shard, 40) for r in rows) and any(r.grown == 40 for r in rows)
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(slots) == 40 and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_siblings_make_up_shortages_first(spark):
    rows = [(i, "a", "x", 10) for i in range(2)] + [(10 + i, "a", "y", 10) for i in range(50)]
    rows += [(100 + i, "b", None, 10) for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id LONG, domain STRING, lang STRING, n_tokens LONG")
    used = mixing.mix(docs, ["domain", "lang"], F.lit(400), max_epochs=1).groupBy("domain", "lang").agg(F.sum("n_tokens"))
    assert {tuple(r) for r in used.collect()} == {("a", "x", 20), ("a", "y", 180), ("b", None, 200)}


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs TOKENIZER_DIR")
def test_token_files_hold_what_the_tokenizer_gives(docs):
    written = token_files.write(docs, tempfile.mkdtemp(prefix="tokens-"), TOKENIZER, length=64)
    got, start, tokenizer = {r.doc_id: tuple(r)[1:] for r in token_files.read_documents(written).collect()}, 0, Tokenizer.from_file(TOKENIZER)
    for i, text in _texts().items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert got[i] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    ids, mask = token_files.sequence(written.orderBy("part").first().path, 0)
    assert len(ids) == len(mask) == 64 and mask.all()


def test_archives_give_pages_back(spark):
    html = {1: "<p>é</p>", 2: "same", 3: None, 4: "same", 5: "", 6: "\r\n\r\nWARC/1.0\r\n" * 90_000}
    pages = spark.createDataFrame([(i, None if i == 1 else "http://a/\n", h) for i, h in html.items()], "page_id LONG, url STRING, html STRING")
    archives = warc.write_monolithic(pages, tempfile.mkdtemp(prefix="warc-"))
    got = {r.page_id: r for r in warc.read_pages(warc.normalise(archives, tempfile.mkdtemp(prefix="warc-"))).collect()}
    assert {i: r.payload_bytes for i, r in got.items()} == {i: len((h or "").encode()) for i, h in html.items()}
    assert {i: r.refers_to for i, r in got.items()} == {1: None, 2: 4, 3: 5, 4: None, 5: None, 6: None}


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id LONG, text STRING")
    results = [
        near_dedup.near_duplicates(none), passage_dedup.remove_repeated_passages(none), quality.judge(none),
        decontamination.find_contamination(none, items), language.identify(none, language.fit(none)),
        personal_data.find_personal_data(none, personal_data.fit(none)),
        mixing.mix(mixing.with_form(none), mixing.FORM_LEVELS, F.col("total")),
    ]
    assert [r.count() for r in results] == [0] * len(results)
