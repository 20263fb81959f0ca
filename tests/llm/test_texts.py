"""Operators on single texts. Texts, pages and credentials are made up for the tests."""

from __future__ import annotations

import itertools
import os
import random
import re
import time
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import decontaminate, html_text, language_id, licenses, piece_trie, secret_scan, sentencepieces

MODEL = Path(os.environ.get("TOKENIZER_DIR", "")) / "piece_bpe_32k.model"
ODD = [None, "", " ", "a", "  two  spaces ", "line\nend\r\n\t", "日本語 ﬁ é 🙂\x00", "x" * 3000, "漢字x" * 50_000, "▁ mark", "same", "same"]


def _texts(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


@pytest.mark.skipif(not MODEL.is_file(), reason="needs a SentencePiece model in TOKENIZER_DIR")
def test_ids_equal_the_librarys_and_decode_exactly(spark):
    import sentencepiece

    pieces, library = sentencepieces.read_vocabulary(MODEL), sentencepiece.SentencePieceProcessor(model_file=str(MODEL))
    rows = sentencepieces.decoded(sentencepieces.encoded(_texts(spark, ODD), pieces), pieces).collect()
    for row in rows:
        assert row.decoded_text == row.text
        if row.text is not None and "▁" not in row.text:
            assert row.token_ids == library.encode(row.text)


def test_unigram_scores_choose_the_best_sum():
    scores = {" ": -3.0, "a": -2.0, "b": -2.0, "ab": -5.0, " a": -1.0, " ab": -4.0}
    vocabulary = sentencepieces.Vocabulary({p: k for k, p in enumerate(scores)}, scores, [], -1, 99, merges=False)
    assert [list(x) for x in vocabulary.encode(["ab", "ac"])] == [[4, 2], [4, 99]]


def _merged(scores, word):
    """The word's pieces by one merge after another: the best-ranked neighbours first, then from the left."""
    parts = list(word)
    while ranks := [(scores[a + b], -k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in scores]:
        k = -max(ranks)[1]
        parts[k : k + 2] = [parts[k] + parts[k + 1]]
    return parts


def test_short_words_are_segmented_together_as_by_single_merges():
    pieces = ["ab", "bc", "aa", " a", "abc", "aab", "ca", " ab", "cab", "abab", " aab", "bcca", *" abc"]
    ids, scores = {p: k for k, p in enumerate(pieces)}, {p: -float(k) for k, p in enumerate(pieces)}
    vocabulary = sentencepieces.Vocabulary(ids, scores, [], -1, 99, merges=True)
    words = sorted({mark + "".join(w) for mark in ("", " ") for n in range(1, 7) for w in itertools.product("abc", repeat=n)})
    trie = piece_trie.PieceTrie(ids, vocabulary.apart)
    assert trie.takes(["ab", "a" * 32, "a" * 33, "abx"]).tolist() == [True, True, False, False]
    expected = {w: [ids[p] for p in _merged(scores, w)] for w in words}
    assert {w: np.frombuffer(own, dtype=np.int32).tolist() for w, own in zip(words, trie.encode(words))} == expected
    long = "abcab" * 8  # one of the words that are segmented one by one
    found = vocabulary.encode_words([*words, long, "abx"])
    assert {w: np.frombuffer(own, dtype=np.int32).tolist() for w, own in found.items()} == expected | {
        long: [ids[p] for p in _merged(scores, long)], "abx": [ids["ab"], 99]}


@pytest.mark.parametrize("text", ["", "a", "a b", "a  b ", " a", "\n", "a\n\nb c \n d", "a\0 b", "a\tb\r\n"])
def test_marked_words_keep_every_character(text):
    found = sentencepieces.marked_words(text)
    assert "".join(found) == " " + text
    assert found == re.findall(r" *[^ \n]+| +|\n", " " + text)


def test_reordered_passages_are_found_and_clean_texts_kept(spark):
    words = [f"w{k}" for k in range(40)]
    item = " ".join(words)
    docs = _texts(spark, [f"before {item.upper()} after", " ".join(words[20:] + ["x"] + words[:20]), " ".join(words[:12]), " ".join(reversed(words)), None, "", item])
    benchmark = spark.createDataFrame([(5, item), (3, item), (7, None), (8, ""), (9, "short one")], "item_id long, text string")
    found = {r.doc_id: r.benchmark_hits for r in decontaminate.contaminated(docs, benchmark).collect()}
    assert {k: [(h.item_id, h.coverage, h.tiles) for h in v] for k, v in found.items()} == {0: [(3, 1.0, 1)], 1: [(3, 1.0, 2)], 6: [(3, 1.0, 1)]}
    assert sorted(r.doc_id for r in decontaminate.clean(docs, benchmark).collect()) == [2, 3, 4, 5]
    assert decontaminate.contaminated(docs, benchmark.limit(0)).count() == 0


def test_tiles_take_the_longest_match_first():
    doc, item = np.array([1, 2, 3, 9, 2, 3, 4, 5]), np.array([1, 2, 3, 4, 5])
    pairs = [(i, j) for i in range(7) for j in range(4) if (doc[i : i + 2] == item[j : j + 2]).all()]
    starts, places = map(np.array, zip(*pairs))
    assert decontaminate.tiles(doc, item, starts, places, 2) == [(4, 1, 4)]


def test_patterns_find_secrets_and_prose_has_none(spark):
    value, access, code = "q7" * 6, "AKIA" + "Z9" * 8, "0a" * 20
    texts = [f'é Password: "{value}" and', f"{access} {code}", "the token is short: token=abc", None, "", "call 555-1234 on 2026-01-02"]
    docs = _texts(spark, texts)
    model = secret_scan.fit(docs, made_up=600)
    rows = docs.select("doc_id", secret_scan.scanner(model)("text").alias("spans")).orderBy("doc_id").collect()
    spans = [[tuple(s) for s in r.spans] for r in rows]
    assert ("assign", 2, 2 + len(f'Password: "{value}')) in spans[0]
    assert [s[0] for s in spans[1]] == ["access", "hex"] and spans[1][1][1:] == (21, 61)
    assert spans[2:] == [[], [], [], []]
    clean = {r.doc_id: r.text for r in secret_scan.redacted(docs, model).collect()}
    assert clean[0] == 'é Password: "[secret]" and' and clean[1] == "[secret] [secret]"
    assert [clean[k] for k in range(2, 6)] == texts[2:]


def test_secrets_of_letters_and_of_several_lines(spark):
    # The key and the passwords are made up for the test.
    rng = np.random.default_rng(3)
    some = lambda n: "".join(rng.choice(list("abcdefghijkABCDEFGHIJK0123456789+/"), n))
    lines = [some(64), some(64), some(64), "Qk9="]
    key = "-----BEGIN RSA PRIVATE KEY-----\n" + "\n".join(lines) + "\n-----END RSA PRIVATE KEY-----\n"
    prose = ["Your password must be changed after the first login to the page.", "The secret of good bread is time. Pass the salt, please."]
    docs = _texts(spark, ["we log in with pwd: CorrectHorse and go on", f"The key:\n{key}is old.", *prose])
    model = secret_scan.fit(docs)
    clean = {r.doc_id: r.text for r in secret_scan.redacted(docs, model).collect()}
    assert clean[0] == "we log in with pwd: [secret] and go on"
    assert clean[1] == f"The key:\n{key}is old.".replace("\n".join(lines), "[secret]")
    assert [clean[2], clean[3]] == prose


def test_notices_are_matched_as_sequences():
    text = "Intro.\nPermission is hereby granted, free of charge, to any person obtaining\na copy of this software. The above copyright notice and this permission notice shall be included in all copies of it."
    assert [n[0] for n in licenses.notices(text)] == ["MIT"]
    assert licenses.notices("Some text\nLicensed under CC BY-NC 4.0.")[0] == ("CC-BY-NC", "4.0", 10, 38)
    assert licenses.notices("A driving license costs money.") == licenses.notices(None) == licenses.notices("") == []


GPL_HEADER = """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.

You should have received a copy of the GNU General Public License along
with this program; if not, write to the Free Software Foundation, Inc.,
51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA."""
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""
MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""


@pytest.mark.parametrize("mark", ["", "# ", " * ", "// "])
@pytest.mark.parametrize(
    "header, licence, version",
    [
        (GPL_HEADER, "GPL", "2"),
        (GPL_HEADER.replace("GNU General", "GNU Lesser General").replace("version 2", "version 2.1"), "LGPL", "2.1"),
        (APACHE_HEADER, "Apache-2.0", "2.0"),
        (MPL_HEADER, "MPL", "2.0"),
        ("Released under the MIT License.", "MIT", ""),
        ("SPDX-License-Identifier: BSD-3-Clause\nimport os", "BSD-3-Clause", "3"),
    ],
)
def test_standard_headers_below_a_copyright_line(header, licence, version, mark):
    for between in ("\n", "\n\n"):
        text = "\n".join((mark + line).rstrip() for line in f"Copyright (c) 2020 Jane Doe{between}{header}".split("\n"))
        (found,) = licenses.notices(text)
        assert found[:2] == (licence, version)
        assert text[found[2] :].startswith(header[:20])
    (found,) = licenses.notices(f"A tool. Copyright 2020 Jane Doe\n{header}")
    assert found[0] == licence


def test_languages_on_held_out_texts(spark):
    some = {"en": "the house and the river with that thing", "de": "das haus und der fluss mit dem ding", "fr": "la maison et le fleuve avec cette chose", "es": "la casa y el río con esa cosa año"}
    rng = np.random.default_rng(1)
    make = lambda lang: " ".join(rng.choice(some[lang].split(), 12))
    rows = [(k, make(lang), lang) for k, lang in enumerate(list(some) * 30)]
    model = language_id.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tests = [make(lang) for lang in some] + [None, "", "123 !?"]
    found = _texts(spark, tests).select("doc_id", language_id.identifier(model)(F.col("text")).alias("x")).orderBy("doc_id").collect()
    assert [r.x.lang for r in found] == [*some, "und", "und", "und"]
    assert all(0 <= r.x.score <= 1 for r in found)


def test_texts_in_no_known_language_are_not_recognised(spark):
    some = {"en": "the house and the river with that thing", "de": "das haus und der fluss mit dem ding", "fr": "la maison et le fleuve avec cette chose"}
    rng = np.random.default_rng(2)
    make = lambda lang: " ".join(rng.choice(some[lang].split(), 12))
    rows = [(k, make(lang), lang) for k, lang in enumerate(list(some) * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    tests = [*map(make, some), "A.", "азохьгксшяжнфывйрчюе " * 4, "123 !?", None]
    of = lambda model: [r.x for r in _texts(spark, tests).select("doc_id", language_id.recognised(model)(F.col("text")).alias("x")).orderBy("doc_id").collect()]
    assert [bool(x) for x in of(language_id.fit(docs))] == [True] * 4 + [False] * 3
    unlabelled = language_id.fit(docs.withColumn("lang", F.lit(None).cast("string")))
    assert of(unlabelled) == [True] * 5 + [False] * 2


def test_text_after_empty_and_unclosed_elements_stays():
    texts = lambda page: [b.text for b in html_text.blocks(page)]
    assert texts("<p>one<svg width='1'/><p>two<svg-icon></svg-icon><p>three<svg><text>no</text></svg>") == ["one", "two", "three"]
    assert texts("<button>Go<p>one<button>no</button><p>two") == ["Go", "one", "two"]
    assert texts("<p>one<script>no <p>no") == ["one"]


def test_article_text_of_a_page(spark):
    page = "<html><body><nav><a href='/'>Home</a></nav><div class='cookie-notice'>We use cookies.</div><article><h1>Title &amp; more</h1><p>First  line<br>goes on.<p>Second paragraph of the text.</article><section class='comments'><p>Nice post!</p></section><script>x='</p>'</script><footer>Imprint</footer>"
    pages = spark.createDataFrame([(k, page) for k in range(3)] + [(3, None), (4, "")], "page_id long, html string")
    rows = pages.select("page_id", html_text.extractor(html_text.fit(pages, made_up=1000, rounds=6))("html").alias("text")).orderBy("page_id").collect()
    assert [r.text for r in rows] == ["Title & more\n\nFirst line goes on.\n\nSecond paragraph of the text."] * 3 + ["", ""]


@pytest.mark.parametrize(
    "notice, licence, version",
    [
        ("This library is released under the MIT license.", "MIT", ""),
        ("The code is MIT licensed.", "MIT", ""),
        ("This project is licensed under the Apache-2.0 license.", "Apache-2.0", "2.0"),
        ("It is licensed under the GPLv3", "GPL", "3"),
        ("This is free and unencumbered software released into the public domain.", "Unlicense", ""),
        ("Permission is granted to anyone to use this software for any purpose,\nincluding commercial applications.", "Zlib", ""),
        ("This program is made available under the terms of the Eclipse Public License 2.0", "EPL", "2.0"),
        ("Licensed under CC BY-ND 4.0", "CC-BY-ND", "4.0"),
        ("    Apache License\n    Version 2.0, January 2004\n", "Apache-2.0", "2.0"),
        ("GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n", "GPL", "3"),
        (
            "Redistribution and use in source and binary forms are permitted provided that:\n1. Redistributions of source "
            "code must retain the notice.\n2. Redistributions in binary form must reproduce the notice.",
            "BSD-2-Clause",
            "",
        ),
    ],
)
def test_short_notices_and_titles(notice, licence, version):
    assert [n[:2] for n in licenses.notices(notice)] == [(licence, version)]


def test_articles_under_names_that_say_nothing(spark, data_root):
    """Layouts of other kinds than those learned from, around texts of pages not learned from."""
    pages = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")
    model = html_text.fit(pages.where("page_id % 5 > 0"))
    texts = [b.text for r in pages.where("page_id % 5 = 0").collect() for b in html_text.blocks(r.html) if len(b.text) > 60]
    rng, right = random.Random(8), {"article": [], "comment": []}
    for n in range(80):
        own = rng.sample(texts, 8)
        menu = "<ul>" + "".join(f"<li><a href='/{k}'>{own[0].split()[k]}</a></li>" for k in range(4)) + "</ul>"
        article = f"<h1>{own[1][:30]}</h1>" + "".join(f"<div class='x{k}'><p>{t}</p></div>" for k, t in enumerate(own[2:6]))
        comments = "<ol class='commentlist'>" + "".join(f"<li>{t[:80]}</li>" for t in own[6:]) + "</ol>"
        page = html_text.blocks(f"<html><body>{menu}{article}{comments}<div class='footer'>{own[0][:20]}</div></body></html>")
        keep = model.decide([page])[0].tolist()
        right["article"] += keep[4:9]
        right["comment"] += [not k for k in keep[9:11]]
    shares = {kind: sum(found) / len(found) for kind, found in right.items()}
    assert min(shares.values()) >= 0.95, shares


def test_unclosed_tags_and_deep_pages_take_linear_time():
    for tag in ("<a ", "<svg ", "<script", "<!-"):
        began = time.process_time()
        html_text.blocks(tag * (1_000_000 // len(tag)))
        assert time.process_time() - began < 5
    deep = html_text.blocks("<div>" * 3000 + "<p>in</p>" + "</section>" + "</div>" * 3000 + "out")
    assert [(b.text, b.tag) for b in deep] == [("in", "p"), ("out", "")]
    assert [b.text for b in html_text.blocks("a<!-- x > y")] == [b.text for b in html_text.blocks("a<script> 1 > 2; z")] == ["a"]
