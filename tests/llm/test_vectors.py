"""Operators on embeddings, against brute force."""

import numpy as np
import pytest

from obsflow.llm import near_vectors, vector_search

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(2)
    rows = rng.standard_normal((300, 16))
    rows[100:180] = rows[5] + 0.05 * rng.standard_normal((80, 16))
    rows[200:210] = rows[7]
    return rows.astype(np.float32)


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1)]
    return spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)] + odd, SCHEMA)


@pytest.mark.parametrize("part", [1024, 16])
def test_near_duplicates(table, vectors, monkeypatch, part):
    monkeypatch.setattr(near_vectors, "PART", part)
    x = vectors.astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.95
    found = {r.vec_id: r for r in near_vectors.near_duplicates(table).collect()}
    assert len(found) == 304
    for i in range(300):
        assert found[i].n_links == near[i].sum() - 1
        assert found[i].component_id == np.flatnonzero(near[i])[0] or near[i].sum() > 60
    assert all(found[i].n_links == 0 and found[i].kept for i in (900, 901, 902, 903))


def test_search_recall_and_ties(table, vectors):
    x = vectors.astype(float)
    found = vector_search.search(table.filter("vec_id % 20 = 0"), table, candidates=200).orderBy("query_id", "rank").collect()
    hits = total = 0
    for q in range(0, 300, 20):
        score = (x * x[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(300), -score)) if i != q][:20]
        got = [r.vec_id for r in found if r.query_id == q]
        hits += len(set(best) & set(got))
        total += 20
        assert len(got) == 20
    assert hits / total >= 0.9
