"""Ranked documents against the same ranking in SQL and by brute force."""

import math
import os
import re
from collections import Counter

import duckdb
import pytest

from obsflow.llm import lexical_search
from obsflow.llm.queries import ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in TERM.findall(text or "")]


def ranking(items, docs, k):
    """(query text, its best (document, score) pairs) by scoring every document."""
    counts = [(key, Counter(words(text))) for key, text in docs if words(text)]
    total, length = len(counts), sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    for _, text in items:
        scored = []
        for key, c in counts:
            m = 100 - 90 + 90 * sum(c.values()) * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(words(text)) if c[t])
            if score > 0:
                scored.append((-score, math.inf if key is None else key))
        yield text, [(None if key == math.inf else key, -score) for score, key in sorted(scored)[:k]]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_same_as_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    for table in ("documents", "benchmark"):
        duckdb.sql(f"CREATE OR REPLACE VIEW {table} AS FROM '{path}/{table}.parquet'")
    expected = duckdb.sql(lexical_search.RANKED_DOCUMENTS_SQL).fetchall()
    assert sorted(map(tuple, ranked_documents(spark, path).collect())) == sorted(expected)
    assert expected


@pytest.mark.parametrize("block, cells, together", [(16384, 1 << 25, 64), (7, 12, 1)])
def test_odd_rows(spark, monkeypatch, block, cells, together):
    monkeypatch.setattr(lexical_search, "BLOCK", block)
    monkeypatch.setattr(lexical_search, "CELLS", cells)
    monkeypatch.setattr(lexical_search, "TOGETHER", together)
    docs = [(i, f"alpha {'beta ' * (i % 4)}{'gamma ' * (i % 3)} w{i % 5}") for i in range(40)]
    docs += [(None, "Gamma-delta"), (None, "delta"), (7, "delta delta"), (90, None), (91, ""), (92, "!?"),
             (93, "ÉCOLE école x\x00y _z_"), (94, "delta " * 5000)]
    items = [(1, "alpha beta BETA"), (2, "w1 gamma delta"), (2, "école École y z"), (3, None), (4, "nowhere"),
             (None, "beta w3")]
    found = lexical_search.search(
        spark.createDataFrame(items, "item_id long, text string"),
        spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int").repartition(3), k=6)
    expected = {}
    for (item, _), (_, best) in zip(items, ranking(items, docs, 6)):
        expected.setdefault(item, []).extend((rank, *b) for rank, b in enumerate(best, 1))
    got = {}
    for row in found.collect():
        got.setdefault(row.item_id, []).append((row["rank"], row.doc_id, row.score))
    assert {i: sorted(b, key=repr) for i, b in got.items()} == {i: sorted(b, key=repr) for i, b in expected.items() if b}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, doc_id long, text string")
    some = spark.createDataFrame([(1, 1, "a b")], "item_id long, doc_id long, text string")
    for items, docs in ((none, some), (some, none), (none, none)):
        assert lexical_search.search(items, docs).collect() == []
