"""Every operator and pipeline stage on empty tables, odd rows and columns with clashing names."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from obsflow.llm import (bpe, lexical_search, licenses, mixing, near_vectors, packing, quality, secrets, shingle_join,
                         style_tree, token_counts, vector_search, whitening)
from obsflow.llm.text import tokenizer_file

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
#: Columns of a user's own that bear the names operators use inside.
CLASHING = ["id", "class", "n", "size", "band", "rate", "s", "k", "label", "rows", "part", "ids", "score", "host"]

OPERATORS = {
    "near duplicates": shingle_join.near_duplicates,
    "mix": mixing.mix,
    "quality": lambda docs: quality.with_scores(docs, quality.fit(docs, docs.select("doc_id", F.lit(1).alias("quality")))),
    "licenses": licenses.with_licenses,
    "token counts": lambda docs: token_counts.with_token_counts(docs, tokenizer_file("byte_bpe_50k.json")),
    "secrets": secrets.with_secrets,
    "redact": secrets.redact,
    "encode and decode": lambda docs: bpe.decode(
        bpe.encode(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken")), tokenizer_file("byte_bpe_multi_50k.tiktoken")),
    "packing": lambda docs: packing.pack(docs, tokenizer_file("byte_bpe_50k.json")).filter("start + length = doc_tokens"),
    "page text": lambda docs: style_tree.extract(docs, key="doc_id", url="source", page="text"),
}


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(1, None, None, None, None), (2, "", "en", "", 0), (3, "word " * 200_000, "en", "a", 1_000_000),
            (4, "same text here for two rows", None, "a", 27), (4, "same text here for two rows", None, "a", 27),
            (5, "same text here for two rows", "en", None, 27), (None, "no key", "en", "b", 6)]
    return spark.createDataFrame(rows, DOCS)


@pytest.mark.parametrize("name", OPERATORS)
def test_text_operators(spark, odd_docs, name):
    clashing = odd_docs.withColumns({c: F.lit("own") for c in CLASHING})
    assert OPERATORS[name](clashing).count() == odd_docs.count()
    assert OPERATORS[name](clashing.limit(0)).count() == 0


def test_lexical_search(odd_docs):
    clashing = odd_docs.withColumns({c: F.lit("own") for c in [*CLASHING, "doc", "query", "terms", "rank"]})
    found = lexical_search.search(clashing, clashing, query_key="n_chars")
    assert found.filter("n_chars = 6").select("rank", "doc_id").collect() == [(1, None)]
    assert found.filter("n_chars = 1000000").select("doc_id").collect() == [(3,)]


def test_vector_operators(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, id string, v string, copies string")
    assert near_vectors.near_duplicates(empty).isEmpty() and vector_search.search(empty, empty).isEmpty()
    assert whitening.whiten(empty).isEmpty()
    one = spark.createDataFrame([(1, [1.0, 0.0], "x", "y", "z")], empty.schema)
    assert near_vectors.near_duplicates(one).count() == 1 and vector_search.search(one, one).isEmpty()


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages(spark, odd_docs, sf0001, name, stage):
    found = stage(spark, odd_docs, sf0001)
    if name != corpus_pipeline.STAGES[-1][0]:
        assert found.columns == odd_docs.columns
    found.collect()
    assert stage(spark, odd_docs.limit(0), sf0001).isEmpty()


def test_stages_keep_rows_with_missing_and_repeated_ids(spark, sf0001):
    # Documents made up for this test.
    one, other, third, fourth = (" ".join(f"{c}{i}" for i in range(60)) for c in "abcd")
    rows = [(5, one), (5, other), (7, one + " more"), (3, other + " more"), (None, third), (None, fourth), (5, None)]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t or "")) for i, t in rows], DOCS)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, sf0001)
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted(
        [(5, one), (3, other + " more"), (0, third), (0, fourth), (5, "")])
    # A single source is taken once as a whole.
    mixed = corpus_pipeline.mix_sources(spark, docs, sf0001)
    assert sorted((r.doc_id or 0, r.text or "") for r in mixed.collect()) == sorted((i or 0, t or "") for i, t in rows)


def test_pipeline_keeps_one_document_of_each_group_and_encodes_the_rest(spark, sf0001):
    found = corpus_pipeline.run(spark, sf0001)
    assert found.filter("not intact or n_tokens != size(ids)").isEmpty()
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    groups = shingle_join.near_duplicates(documents).select("doc_id", "component_id")
    kept = found.select("doc_id").distinct().join(groups, "doc_id")
    assert kept.count() > 0
    assert kept.groupBy("component_id").count().filter("count > 1").isEmpty()
