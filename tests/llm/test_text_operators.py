"""Operators on texts, against brute force, the tokenizer libraries and planted cases."""

import base64
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from obsflow.llm import bpe, licenses, mixing, quality, secrets, shingle_join, style_tree, token_counts
from obsflow.llm.queries import source_mix
from obsflow.llm.text import PRE_TOKEN, tokenizer_file

SCHEMA = "doc_id long, text string, source string, score string"

#: Texts made up for this test, with rare code points, special strings and odd white space.
TEXTS = [None, "", " ", "a", "\n\n  b\t", "one two three four", "naïve café 漢字 🙂 'll 12345", "x<|endoftext|>y z",
         "aaaa " * 500, "Ա՘Ა ⿿ ẞ", "ends in space  "]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "s", "kept") for i, t in enumerate(TEXTS)], SCHEMA)


def test_token_counts_equal_the_library(docs):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    found = {r.doc_id: r.n_tokens for r in token_counts.with_token_counts(docs, path).collect()}
    library = Tokenizer.from_file(path)
    assert found == {i: len(library.encode(t or "", add_special_tokens=False)) for i, t in enumerate(TEXTS)}


def test_bpe_equals_the_library_and_decodes_back(docs):
    import tiktoken

    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={})
    encoded = bpe.encode(docs, path)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {
        i: library.encode_ordinary(t or "") for i, t in enumerate(TEXTS)}
    assert {r.doc_id: bytes(r.decoded) for r in bpe.decode(encoded, path).collect()} == {
        i: (t or "").encode() for i, t in enumerate(TEXTS)}


def test_secrets(spark):
    # Credentials made up for this test.
    body = "a1B2c3D4e5F6g7H8i9J0k1L2m3N4o5"
    good, bad = f"ghp_{body}{secrets.checksum(body)}", f"ghp_{body}000000"
    texts = ["PassWord = \"hunter22\" token:abc", "AKIA" + "Z" * 16 + " AKIA1", "İ " + "0a" * 12, f"{good} {bad}", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secrets.with_secrets(df).collect()}
    assert found == {0: [("assign", 0, 20)], 1: [("access", 0, 20)], 2: [("hex", 2, 26)],
                     3: [("github", 0, len(good))], 4: []}
    clean = {r.doc_id: r.text for r in secrets.redact(df).collect()}
    assert clean[3] == f"[secret] {bad}" and clean[4] is None


def test_license_notices(spark):
    texts = ["Prose.\nThis work is licensed under the GNU General Public License, version 3.", "Driving license expired.",
             "licensed under cc by-nc 4.0", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(x.license, x.start) for x in r.licenses] for r in licenses.with_licenses(df).collect()}
    assert found == {0: [("GPL-3.0", 7)], 1: [], 2: [("CC-BY-NC-4.0", 0)], 3: []}


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (1 + i % 40), ("b", None, "a", "tiny")[3 if i < 20 else i % 3], "") for i in range(3000)]
    found = mixing.mix(spark.createDataFrame(rows, SCHEMA))
    per = {r.source: r for r in found.groupBy("source").agg(
        F.first("target").alias("target"), F.first("source_size").alias("size"), F.sum("taken").alias("taken")).collect()}
    total = sum(r["size"] for r in per.values())
    assert per["tiny"].target == 3 * per["tiny"]["size"]
    assert per["b"].target == pytest.approx(2 * per["a"].target) and sum(r.target for r in per.values()) == pytest.approx(total)
    assert all(abs(r.taken - r.target) < 0.02 * r.target + 40 for r in per.values())
    assert found.filter("taken > 3 * size").isEmpty()
    assert mixing.mix(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_mix_of_given_documents(spark, sf001):
    rows = [r.asDict() for r in source_mix(spark, sf001).collect()]
    words = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in
             spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    assert {r["doc_id"]: r["size"] for r in rows} == words and len(rows) == len(words)
    size, taken, largest = Counter(), Counter(), Counter()
    for r in rows:
        assert r["taken"] in (0, r["size"], 2 * r["size"], 3 * r["size"])
        size[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        largest[r["source"]] = max(largest[r["source"]], r["size"])
    weight = {s: 1 + i % 3 for i, s in enumerate(sorted(size, key=lambda s: (s is None, s)))}
    target: dict = {}
    while True:  # share by weight, fix sources that would exceed their limit, and share the rest again
        free = {s: w for s, w in weight.items() if s not in target}
        left = sum(size.values()) - sum(target.values())
        over = [s for s, w in free.items() if left * w / sum(free.values()) > 3 * size[s]]
        target |= {s: 3 * size[s] for s in over} or {s: left * w / sum(free.values()) for s, w in free.items()}
        if len(target) == len(weight):
            break
    for r in rows:
        assert r["source_size"] == size[r["source"]] and r["target"] == pytest.approx(target[r["source"]])
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in size)


def test_mix_is_the_same_in_any_order(spark):
    # Documents made up for this test; many share an id or lack one.
    rows = [(i % 7 or None, f"w{i} " * (1 + i * 37 % 90), f"s{i % 4}", "") for i in range(300)] * 2
    found = []
    for seed in range(3):
        random.Random(seed).shuffle(rows)
        mixed = mixing.mix(spark.createDataFrame(rows, SCHEMA).repartition(1 + 2 * seed))
        found.append(sorted(map(repr, mixed.select("doc_id", "size", "source", "copies").collect())))
    assert found[0] == found[1] == found[2]


def test_mix_with_a_share_across_sources(spark):
    # Documents made up for this test: English is rare in one source and common in the other.
    rows = [(i, "word " * (1 + i % 50), "en" if i % 10 < (2 if i % 2 else 7) else "fr", f"s{i % 2}") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixed = mixing.mix(docs, weights=(1, 1), shares={"lang": {"en": 0.6}}).cache()
    lang = {r[0]: r[2] for r in rows}
    taken, sources = Counter(), Counter()
    for r in mixed.collect():
        taken[lang[r.doc_id]] += r.taken
        sources[r.source] += r.taken
    total = sum(taken.values())
    assert total == pytest.approx(sum(1 + i % 50 for i in range(4000)), rel=0.002)
    assert taken["en"] / total == pytest.approx(0.6, abs=0.002)
    assert sources["s0"] / total == pytest.approx(0.5, abs=0.002)
    rates = {(r.source, lang[r.doc_id]): r.rate for r in mixed.collect()}
    assert rates["s0", "en"] / rates["s0", "fr"] == pytest.approx(rates["s1", "en"] / rates["s1", "fr"])


def brute_groups(texts):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) for i, t in texts.items()}
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for i, w in words.items()}
    group = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] > group[b]:
                    group[a], changed = group[b], True
    return {i: (len(sets[i]), group[i]) for i in texts}


def test_near_duplicates_with_repeated_and_missing_keys(spark):
    one = " ".join(f"a{i}" for i in range(60))
    other = " ".join(f"b{i}" for i in range(60))
    rows = [(5, one), (5, one), (5, other), (7, one + " more"), (9, other + " more"), (None, one), (None, None)]
    found = shingle_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in found if r.n_shingles) == [
        (0, 56, 5), (5, 56, 5), (5, 56, 5), (5, 56, 5), (7, 57, 5), (9, 57, 5)]
    assert len(found) == len(rows)
    far = [(5, one), (5, other), (7, one + " more"), (3, other + " more")]
    found = shingle_join.near_duplicates(spark.createDataFrame(far, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(3, 3), (5, 3), (5, 5), (7, 5)]


@pytest.mark.parametrize("part", [128, 8])
def test_near_duplicate_groups(spark, monkeypatch, part):
    monkeypatch.setattr(shingle_join, "PART", part)  # small parts make the groups span tasks
    rng = random.Random(7)
    texts = {0: None, 1: "", 2: "One two", 3: "one TWO", 4: " \n"}
    for base in range(3):
        words = [f"w{rng.randrange(400)}" for _ in range(90)]
        for _ in range(22):
            copy = list(words)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(90)] = f"x{rng.randrange(10**6)}"
            texts[len(texts)] = " ".join(copy)
    df = spark.createDataFrame([(i, t, "", "") for i, t in texts.items()], SCHEMA)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.near_duplicates(df).collect()}
    assert found == brute_groups(texts)


def test_quality_on_held_out_rows(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scored = quality.with_scores(docs, quality.fit(docs, labels), keep_text=False).filter(quality.held_out("doc_id"))
    right = scored.join(labels, "doc_id").select(F.avg(((F.col("score") >= 0.5) == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.9


def test_page_text(spark):
    # Pages made up for this test: one with plain roles, and a site that only uses div.
    article = ("<body><nav>menu</nav><main><h1>Head</h1><p>One &amp;\n two<br>three<p>Four <b>five</b>"
               "<div class='comments'>nice</div></main><footer>foot</footer>")
    pages = [(1, "http://a/1", article), (2, "http://a/2", None)]
    pages += [(10 + i, "http://b/x", f"<div><div class=top>Same line</div><div class=body>Text {i} here</div></div>")
              for i in range(30)]
    found = {r.page_id: r.text for r in style_tree.extract(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[1] == "Head\n\nOne & two three\n\nFour five" and found[2] == ""
    assert all(found[10 + i] == f"Text {i} here" for i in range(30))


@pytest.mark.parametrize("page,texts", [
    ("<head><title>T</title><body><article><p>One</article>", ["One"]),
    ("<head><meta charset=utf-8><main><p>One</main>", ["One"]),
    ("<article><p>A <svg viewBox='0'/> b <math/> c<p>D</article>", ["A b c", "D"]),
    ("<article><p>A <svg><title>t</title></svg>b<button>x<p>C<select><option>y<p>D</article>", ["A b", "C", "D"]),
    ("<article><p>A</p><textarea><p>x</textarea><iframe src=y><p>B</article><script>'<p>x'", ["A", "B"]),
])
def test_elements_without_text_end_where_html_ends_them(page, texts):
    # Pages made up for this test, with end tags left out.
    assert [b["text"] for b in style_tree.blocks(page)] == texts


def test_page_text_by_importance(spark):
    # Sites made up for this test: wrappers with a frame's name, and a template line inside the article.
    shapes = {
        "a": "<div class='layout has-sidebar'><article><p>Text {i} here</p><div>Read more from us</div></article>"
             "<div class=sidebar>Side {i}</div></div>",
        "b": "<form><div class='page with-sidebar'><div>Text {i} here</div><div class=ad>Buy {i}</div></div></form>",
        "c": "<main><p>Text {i} here</p></main><div class=related><p>Other {i}</p></div>",
    }
    pages = [(f"{host}{i}", f"http://{host}/{i}", shape.format(i=i)) for host, shape in shapes.items() for i in range(30)]
    pages += [(f"copy{i}", f"http://d/{i}", "<article><p>One page under many addresses</article>") for i in range(30)]
    found = {r.page_id: r.text for r in style_tree.extract(
        spark.createDataFrame(pages, "page_id string, url string, html string")).collect()}
    assert found == {f"{host}{i}": f"Text {i} here" for host in shapes for i in range(30)} | {
        f"copy{i}": "One page under many addresses" for i in range(30)}


BSD_HEADER = """Copyright (c) 2020, Some Body. All rights reserved.

# Redistribution and use in source and binary forms, with or
# without modification, are permitted provided that"""
GPL_HEADER = """/* This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version. */"""


@pytest.mark.parametrize("text,names", [
    ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and", ["MIT"]),
    (licenses.MIT + licenses.WARRANTY, ["MIT"]),
    (licenses.BSD + licenses.DISCLAIMER, ["BSD-2-Clause"]),
    (licenses.BSD + licenses.ENDORSE.replace("the copyright holder", "Some Body Inc") + licenses.DISCLAIMER, ["BSD-3-Clause"]),
    (BSD_HEADER, ["BSD-3-Clause"]),
    (GPL_HEADER, ["GPL-3.0"]),
    (GPL_HEADER.replace("General", "Lesser General"), ["LGPL-3.0"]),
    ("# SPDX-License-Identifier: MIT", ["MIT"]),
    ("// SPDX-License-Identifier: (GPL-2.0-only WITH Classpath-exception-2.0) OR Zlib */", ["GPL-2.0", "Zlib"]),
    ("MIT License\n\nCopyright (c) 2020 Some Body", ["MIT"]),
    ("Released under the MIT License. Licensed under CC BY-NC 4.0.", ["MIT", "CC-BY-NC-4.0"]),
    ("(c) Some Body. All rights reserved.", ["proprietary"]),
    ("Some rights reserved. The license of the driver is 2 years old.", []),
])
def test_licenses_in_their_usual_forms(text, names):
    # Copyright holders made up for this test.
    assert [x["license"] for x in licenses.Scanner().scan("Prose.\n" + text)] == names


def test_headings_that_many_articles_share_stay(spark):
    """However large the site, and whether or not markup names the article."""
    def words(i):
        return f"Step {i} takes {i * 7} minutes"

    shapes = {
        "few": lambda i: (f"<div class=top>Menu</div><div class=body><p>{words(i)}</p>"
                          + ("<h2>Ingredients</h2>" if i % 10 == 0 else "") + f"<p>Dish {i}</p></div><div>Imprint</div>"),
        "all": lambda i: (f"<div class=top>Menu</div><div class=body><p>{words(i)}</p><h2>Ingredients</h2>"
                          f"<p>Dish {i}</p></div><div>Imprint</div>"),
        "half": lambda i: (f"<nav>Menu</nav><article><p>{words(i)}</p>" + ("<h2>References</h2>" if i % 2 else "")
                           + f"<ul><li>Book {i}</ul><p>Read our magazine</p></article>"),
    }
    for size in (20, 400):
        pages = [(f"{name}{i}", f"http://{name}/{i}", shape(i)) for name, shape in shapes.items() for i in range(size)]
        found = {r.page_id: r.text for r in style_tree.extract(
            spark.createDataFrame(pages, "page_id string, url string, html string")).collect()}
        for i in range(size):
            few = ["Ingredients"] if i % 10 == 0 else []
            assert found[f"few{i}"].split("\n\n") == [words(i), *few, f"Dish {i}"]
            assert found[f"all{i}"].split("\n\n") == [words(i), "Ingredients", f"Dish {i}"]
            half = ["References"] if i % 2 else []
            assert found[f"half{i}"].split("\n\n") == [words(i), *half, f"Book {i}"]


def test_quotes_in_bare_attribute_values():
    page = "<p data-x=it's>One</p><p title = \"a > b\">Two</p><p title='c > d' \">Three</p>"
    assert [b["text"] for b in style_tree.blocks(page)] == ["One", "Two", "Three"]


def test_compression_ranks_licenses():
    class Constant:
        def compress(self, data):
            return b""

    text = f"Copyright (c) 2020 Ann\n\n{licenses.MIT}{licenses.WARRANTY}\n"
    scanner = licenses.Scanner()
    whole = scanner.scan(text)
    assert [(x["license"], text[x["start"] : x["end"]]) for x in whole] == [("MIT", text[text.index("Permission") : -1])]
    assert whole[0]["saved"] > 400
    scanner.plain = Constant()
    scanner.templates = [(name, words, Constant()) for name, words, _ in scanner.templates]
    assert [x["end"] for x in scanner.scan(text)] != [x["end"] for x in whole]
