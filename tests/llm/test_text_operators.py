"""Text operators against brute-force versions on small rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import itertools
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from quizlens.llm import byte_bpe, html_text, ngram_model
from quizlens.llm.contamination import find_contamination
from quizlens.llm.exact_search import nearest_vectors
from quizlens.llm.language_id import language_prototypes, predict_language
from quizlens.llm.license_scan import scan_licenses
from quizlens.llm.near_duplicates import near_duplicate_groups
from quizlens.llm.quality import learn_quality, score_quality
from quizlens.llm.token_counts import count_document_tokens

ODD = [None, "", "   ", "one", "One", "a b c", "wörd " * 4000]


def texts(spark, rows, schema="doc_id long, text string, text_ string"):
    """Documents with an extra column whose name is close to one in use."""
    return spark.createDataFrame([(i, t, "x") for i, t in rows], schema)


def words_of(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def near_copies(seed=3):
    rng = random.Random(seed)
    base = [[f"w{rng.randrange(500)}" for _ in range(60)] for _ in range(4)]
    rows = list(ODD)
    for original in base:
        for changes in [0, 0, 1, 1, 2, 2, 3, 4, 6, 9] * 3:
            copy = list(original)
            for _ in range(changes):
                copy[rng.randrange(60)] = f"x{rng.randrange(10**6)}"
            rows.append(" ".join(copy))
    return list(enumerate(rows))


def test_near_duplicates_match_brute_force(spark):
    rows = near_copies()
    sets = {}
    for i, text in rows:
        w = words_of(text)
        sets[i] = {tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    component = {i: i for i in sets}
    for a, b in itertools.chain(*[itertools.combinations(sets, 2)] * 6):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            component[a] = component[b] = min(component[a], component[b])
    found = near_duplicate_groups(texts(spark, rows), shingle_words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(s), component[i], component[i] == i) for i, s in sets.items()}
    assert near_duplicate_groups(texts(spark, []), shingle_words=4).count() == 0


def test_near_duplicates_keep_rows_without_id(spark):
    found = near_duplicate_groups(texts(spark, [(None, "a b c d e"), (2, "a b c d e"), (2, "a b c d e")]), shingle_words=5).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in found) == [(0, None, True), (2, 2, True), (2, 2, True)]


def test_search_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = {i: rng.normal(size=20).tolist() for i in range(60)}
    vectors[7] = vectors[8] = vectors[9]
    odd = [(100, None), (101, [1.0, None]), (102, [float("nan")]), (103, [float("inf")]), (None, [1.0])]
    rows = spark.createDataFrame([*vectors.items(), (7, vectors[7]), *odd], "vec_id long, embedding array<double>")
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in nearest_vectors(rows, rows.vec_id % 10 == 0).collect()}
    whole = {i: [int(np.floor(256 * x)) for x in v] for i, v in vectors.items()}
    expected = {}
    for q in range(0, 60, 10):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        expected |= {(q, k + 1): (i, -s) for k, (s, i) in enumerate(scores[:5])}
    assert found == expected


def test_search_broadcasts_no_vectors(spark, capsys):
    rows = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(20)], "vec_id long, embedding array<float>")
    nearest_vectors(rows, rows.vec_id % 10 == 0).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_contamination_matches_brute_force(spark):
    rng = random.Random(7)
    make = lambda n: " ".join(rng.choice("the of and red fox dog cat ran sat hid".split()) for _ in range(n))
    items = [(i, make(n)) for i, n in enumerate([30, 12, 10, 4, 1])] + [(8, None), (9, ""), (None, "lost item")]
    docs = [(i, f"{make(15)} {items[i % 3][1].upper()} {make(9)}" if i % 2 else make(25)) for i in range(20)] + list(enumerate(ODD, 50))
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    expected = {}
    for i, text in docs:
        w, hit, ids = words_of(text, pattern), set(), set()
        for item, t in items:
            own = words_of(t, pattern)
            for at in range(max(1, len(own) - 9) if own and item is not None else 0):
                window = own[at : at + 10]
                for k in range(len(w) - len(window) + 1):
                    if w[k : k + len(window)] == window:
                        hit.update(range(k, k + len(window)))
                        ids.add(str(item))
        expected[i] = (len(w), len(hit), len(ids), hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest(), bool(hit))
    found = find_contamination(texts(spark, docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in found} == expected
    assert all(r.n_near_items >= 0 for r in found)


def test_near_items_are_exact(spark):
    items = spark.createDataFrame([(1, "red fox dog"), (2, "red fox unicorn"), (3, "cat")], "item_id long, text string")
    docs = [(1, "a dog red fox a"), (2, "dog a red fox"), (3, "red fox"), (4, "fox red fox dog red cat"), (5, None)]
    found = {r.doc_id: (r.n_near_items, [tuple(m) for m in r.near_matches]) for r in find_contamination(texts(spark, docs), items).collect()}
    assert found == {1: (1, [(1, 1, 3)]), 2: (0, []), 3: (0, []), 4: (2, [(1, 1, 3), (1, 2, 3), (3, 5, 1)]), 5: (0, [])}


def test_places_in_long_items_of_few_words(spark):
    rng = random.Random(5)
    item = " ".join(rng.choices("the of and red fox".split(), k=5000))
    docs = [(1, item), (2, " ".join(item.split()[700:760])), (3, "the of and")]
    found = {r.doc_id: r for r in find_contamination(texts(spark, docs), spark.createDataFrame([(1, item)], "item_id long, text string")).collect()}
    assert [found[i].n_hit for i in (1, 2, 3)] == [5000, 60, 0]


def test_licence_phrases_and_notices(spark):
    rows = [
        (1, "Intro\nReleased under the MIT License.\nmore"), (2, "all rights reserved all rights reserved"), (3, "CC-BY cc by"),
        (4, "This work is licensed under the GNU General Public License, version 3."), (5, None), (6, "the license was under the table"), (7, "acc by"),
    ]
    found = {r.doc_id: tuple(r)[1:] for r in scan_licenses(texts(spark, rows)).collect()}
    assert found[1] == (7, 0, None, None, "", "mit", 1.0)
    assert found[2] == (6, 2, 0, 3, "reserved", "reserved", 1.0)
    assert found[3] == (4, 2, 0, 2, "cc-by", "cc-by", 1.0)
    assert found[4] == (12, 1, 7, 7, "gpl", "gpl", 1.0)
    assert found[5] == (0, 0, None, None, "", "", 0.0)
    assert found[6][5:] == found[7][5:] == ("", 0.0)


def test_all_licence_notices_of_a_text(spark):
    rows = {
        "Released under the MIT License. Licensed under the Apache License, Version 2.0.": "apache-2.0,mit",
        "x\n * Licensed under the Apache License,\n * Version 2.0\ny": "apache-2.0", "licensed\nunder\nthe Apache\n\nLicense\nVersion\n2.0": "apache-2.0",
        "Released under the Apache License, Version 2.0": "apache-2.0", "distributed under the MIT License": "mit",
        "Permission is hereby granted, free of charge, to any\nperson obtaining a copy of this software and associated files": "mit",
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that": "bsd",
        "// SPDX-License-Identifier: MIT": "mit", "# SPDX-License-Identifier: GPL-2.0-only": "gpl", "permission to copy this software": "",
        "licensed under CC BY-SA 4.0": "cc-by,cc-by-sa", "licensed under the GNU Lesser General Public License, version 3": "gpl,lgpl",
    }
    found = scan_licenses(texts(spark, enumerate(rows))).collect()
    assert {list(rows)[r.doc_id]: r.labels for r in found} == rows


def test_model_probabilities_add_up_to_one(spark):
    known = ["a b a c", "b a b", "a a c d", None]
    model = ngram_model.train(texts(spark, enumerate(known)))
    assert (model.tokens, model.words) == (15, 5)
    single = ngram_model.score_texts(texts(spark, enumerate(["a", "b", "c", "d", "zzz", ""])), model).orderBy("doc_id").collect()
    assert [r.n_tokens for r in single] == [2, 2, 2, 2, 2, 1] and [r.n_known for r in single] == [2, 2, 2, 2, 1, 1]
    # after every context, the chances of all words, of the end and of an unknown word add up
    scorer = ngram_model.Scorer(model)
    _, _, tokens, _, _ = next(ngram_model._tokens(pa.array(["a b c d zzz"])))
    for context in tokens[:3]:
        line = np.column_stack([np.full(len(tokens), context), tokens]).ravel()
        before = np.append(ngram_model.START, line[:-1])
        assert (10 ** scorer.score(line, before)[2][1::2]).sum() == pytest.approx(1, abs=1e-9)


def test_languages_and_quality_on_held_out_texts(spark):
    rng = random.Random(2)
    syllables = {"xx": ["ba", "lo", "ti", "run"], "yy": ["sch", "ei", "gum", "ack"]}
    make = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(30))
    rows = [(i, make(lang), lang) for i, lang in enumerate(["xx", "yy"] * 30)]
    docs = spark.createDataFrame([*rows, (98, None, "xx"), (99, "12 !?", None)], "doc_id long, text string, lang string")
    prototypes = language_prototypes(docs.where("doc_id < 20"))
    found = predict_language(docs, prototypes).collect()
    assert all(r.lang_pred == (r.lang if r.doc_id < 98 else "und") and 0 <= r.score <= 1 for r in found)
    assert {r.lang_pred for r in predict_language(docs, {}).collect()} == {"und"}

    judged = docs.selectExpr("doc_id", "if(doc_id % 3 = 0, upper(text) || '!!', text) as text")
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(0, 50)] + [(51, None), (None, 1)], "doc_id long, quality int")
    scored = {r.doc_id: r for r in score_quality(judged, learn_quality(judged, labels)).collect()}
    assert all(scored[i].predicted == (i % 3 != 0) for i in range(50, 60))
    assert {r.score for r in score_quality(judged, learn_quality(judged, labels.limit(0))).collect()} == {0.5}


def test_letters_outside_ascii_tell_languages_apart(spark):
    rng = random.Random(4)
    make = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(20))
    rows = [(make(letters), lang) for lang, letters in {"aa": "àèò", "bb": "ąęś", "cc": "漢字文", "dd": "かなも"}.items() for _ in range(12)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert all(r.lang_pred == r.lang for r in predict_language(docs, language_prototypes(docs.limit(48))).collect())


def test_documents_stay_where_no_language_is_named(spark):
    rows = [(1, "a clean text", None), (2, "ein Text", None), (3, None, None), (4, "12 !?", None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_byte_bpe_matches_a_regular_expression_tokenizer(spark):
    tiktoken = pytest.importorskip("tiktoken")
    vocabulary = byte_bpe.read_vocabulary()
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines())}
    other = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    bits = ["'", "s", "re", "ll", " ", "  ", "\n", " ", "1", "é", "漢字", "!", "<|endoftext|>", "😀", "the"]
    rows = list(enumerate([*(t or "" for t in ODD), "a" * 3000, " " * 500, *("".join(rng.choices(bits, k=rng.randrange(15))) for _ in range(3000))]))
    texts_of = dict(rows)
    for r in byte_bpe.encode_texts(texts(spark, rows), vocabulary).collect():
        assert r.ids == other.encode_ordinary(texts_of[r.doc_id])
        assert r.n_tokens == len(r.ids) and (r.ends[-1:] or [0])[0] == len(texts_of[r.doc_id].encode())
    for r in byte_bpe.round_trip_digests(texts(spark, rows[:50]), vocabulary).collect():
        assert r.decoded_sha256 == hashlib.sha256(texts_of[r.doc_id].encode()).hexdigest()


def test_token_counts_across_blocks(spark, tmp_path):
    rng, expected = np.random.default_rng(1), {}
    for name, size in (("a.bin", 0), ("b.bin", 1000), ("c.bin", 777)):
        ids = rng.choice([7, 1, 2, 3], size=size).astype("<u2")
        ids.tofile(tmp_path / name)
        pieces = "".join("|" if i == 7 else "x" for i in ids).split("|")
        expected |= {(name, k): len(p) for k, p in enumerate(pieces) if k < len(pieces) - 1 or p}
    found = count_document_tokens(spark, f"file://{tmp_path}", 7, block_tokens=10).collect()
    assert {(os.path.basename(r.path), r.document): r.n_tokens for r in found} == expected


def test_page_text(spark):
    long = "A long paragraph of the article with many words. " * 4
    page = (
        f"<html><head><title>T</title><script>var x='</p>';</script></head><body><header>Site</header><nav><a href=/>Home</a></nav>"
        f"<div class='ad'>Buy &amp; save</div><article><h1>Head&shy;line</h1><p>{long}<br>next <b>bold<p>Tiny.</p><p>{long}</p></article>"
        f"<div id='comments'><p>{long} says a reader</p></div><footer>&copy; site</footer>"
    )
    joined = " ".join(long.split())
    assert html_text.main_text(page) == f"Head­line {joined} next bold Tiny. {joined}"
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", ""), (4, "w", "<p>only</p"), (5, "x", "<<<>>&#0;")], "page_id long, url string, html string")
    found = {r.page_id: r for r in html_text.extract_text(rows).collect()}
    assert len(found) == 5 and found[1].n_chars == len(found[1].text) and found[2].text == found[3].text == "" and found[4].text == "only"


@pytest.mark.parametrize("menu", [
    "<form><select>" + "<option>Country" * 300 + "</select></form>", "<nav><ul>" + "<li><a>Page</a>" * 300 + "</ul></nav>",
    "<nav>" + "<span>Page" * 300 + "</nav>", "<ul><li class=ad>Buy<li>", "<table><tr><td class=ad>Buy<td>", "<dl><dt class=ad>Buy<dd>", "<p class=ad>Buy",
])
def test_page_text_after_elements_left_open(menu):
    long = " ".join(["A long paragraph of the article with many words."] * 4)
    assert html_text.main_text(f"<head><title>T</title><body>{menu}<div><p>{long}</p><p>{long}</p></div>") == f"{long} {long}"


@pytest.mark.parametrize("around", ["article", "main", "div"])
def test_page_text_keeps_short_parts(around):
    long = " ".join(["A long paragraph of the article with many words."] * 10)
    cells = "".join(f"<tr><td>cell{i}</td><td>unit{i}</td></tr>" for i in range(3))
    parts = f"<p>{long}</p><table>{cells}</table><div><p>{long}</p></div><div><p>Short.</p></div><section><h2>Note</h2><p>Brief.</p></section><p>{long}</p>"
    page = f"<body><div><a href=/>Home</a></div><div><a href=/a>About</a></div><div><a href=/b>Help</a></div><{around}>{parts}</{around}></body>"
    assert html_text.main_text(page) == f"{long} cell0 unit0 cell1 unit1 cell2 unit2 {long} Short. Note Brief. {long}"


def test_page_text_keeps_named_parts_of_an_article():
    long = " ".join(["A long paragraph of the article with many words."] * 4)
    inside = '<section id="related-work"><h2 id="search">Searching</h2><p>Earlier work.</p></section><div class="widget">A widget.</div><h3 id="comments">On comments</h3>'
    page = f'<body><div class="related">Other pages</div><article><p>{long}</p>{inside}<div class="ad">Buy!</div><div id="comments">Nice!</div><p>{long}</p></article>'
    assert html_text.main_text(page) == f"{long} Searching Earlier work. A widget. On comments {long}"


def test_page_text_of_many_open_elements_takes_no_longer_for_each():
    long = "A long paragraph of the article with many words. " * 4
    began = time.process_time()
    assert html_text.main_text("<p><button>" + "<div>" * 100_000 + "</button>" + f"<p>{long}") == long.strip()
    assert time.process_time() - began < 20


def test_language_stage_names_languages_and_contamination_stage_needs_no_ids(spark, tmp_path):
    rows = [(i, text, lang, "s", 1) for i, (text, lang) in enumerate([("the cat and the dog", "en"), ("der Hund und die Katze", "de")] * 8)]
    rows += [(90, "the dog and the cat", None, "s", 1), (None, "die Katze und der Hund", None, "s", 1), (91, "?!", "en", "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    named = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert named.columns == docs.columns and named.count() == 18
    assert {r.lang for r in named.where("doc_id = 90").collect()} == {"en"} and {r.lang for r in named.where("doc_id is null").collect()} == {"de"}

    passage = " ".join(f"w{i}" for i in range(12))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    mixed = spark.createDataFrame([(None, f"a {passage} b"), (1, f"a {passage} b"), (2, "a b"), (None, "c"), (None, None), (2, "a b")], "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_passages(spark, mixed, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, ""), (0, "c"), (2, "a b"), (2, "a b")]
