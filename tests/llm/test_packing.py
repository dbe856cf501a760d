"""Packed sequences hold every token of every document once, and hardly any padding."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from obsflow.llm import packing
from obsflow.llm.queries import packed_documents
from obsflow.llm.text import tokenizer_file
from obsflow.llm.tokenizer import encoder


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))


@given(st.lists(st.integers(0, 100)), st.sets(st.integers(1, 40), min_size=1))
def test_fill(sizes, contexts):
    full, left = packing.fill(sizes, sorted(contexts))
    for context, pieces in full:
        assert context in contexts and sum(n for *_, n in pieces) == context
    assert sum(n for *_, n in left) < max(contexts)
    pieces = sorted(p for _, some in full for p in some) + left
    tokens = Counter((doc, at) for doc, start, n in pieces for at in range(start, start + n))
    assert tokens == Counter((doc, at) for doc, size in enumerate(sizes) for at in range(size))


def test_documents_that_fit_are_seldom_cut():
    sizes = np.random.default_rng(4).exponential(250, 3000).astype(int).clip(1, 1023).tolist()
    full, _ = packing.fill(sizes, (256, 512, 1024))
    parts = Counter(doc for _, pieces in full for doc, *_ in pieces)
    assert sum(n > 1 for n in parts.values()) < len(full) / 4
    assert {context for context, _ in full} == {256, 512, 1024}


def test_steps_are_alike():
    sizes = np.random.default_rng(5).integers(1, 3000, 4000).tolist()
    full, _ = packing.fill(sizes, (256, 512, 1024))
    steps = packing.deal(full, 64 * 1024)
    tokens, work = defaultdict(int), defaultdict(int)
    for step, (context, pieces) in zip(steps, full):
        tokens[step] += context
        work[step] += sum(n * n for *_, n in pieces)
    for totals in (tokens, work):
        assert max(totals.values()) < 1.05 * min(totals.values())


def check(pieces, texts, library, contexts=(256, 512, 1024)):
    """Every document whole, every sequence without gaps; returns the padded sequences."""
    docs, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        docs[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    assert docs.keys() == {key for key, _ in texts}
    for key, text in texts:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for p in sorted(docs[key], key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(ids[at : at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    padded = 0
    for some in sequences.values():
        at = 0
        for p in sorted(some, key=lambda p: p.offset):
            assert p.offset == at and p.length > 0
            at += p.length
        assert at <= max(contexts)
        padded += at not in contexts
    return padded


def test_given_documents(spark, data_root, library):
    folder = os.path.join(data_root, "sf0.001")
    texts = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    assert check(packed_documents(spark, folder).collect(), texts, library) <= 1


@pytest.mark.parametrize("block, most", [(4 << 20, 1), (3000, 14)])
def test_many_small_partitions(spark, tmp_path, library, monkeypatch, block, most):
    monkeypatch.setattr(packing, "BLOCK", block)  # also bounds the rests that are packed together
    texts = [(i, f"text number {i} " * (i % 90)) for i in range(300)]
    texts += [(1000, None), (1001, ""), (1002, "a" + " " * 5000 + "b"), (1003, "one <|endoftext|> two"), (1004, "ꟊ𞤀 x")]
    rows = spark.createDataFrame([(*t, "", 1, 2) for t in texts],
                                 "doc_id long, text string, ids string, start int, length int")
    rows.repartition(40).write.parquet(str(tmp_path / "documents.parquet"))
    assert check(packed_documents(spark, str(tmp_path)).collect(), texts, library) <= most


def test_missing_and_repeated_keys(spark):
    rows = [(None, "a b"), (None, "c"), (1, "d"), (1, "d"), (1, None)]
    pieces = packing.pack(spark.createDataFrame(rows, "doc_id long, text string"),
                          tokenizer_file("byte_bpe_50k.json")).collect()
    assert sorted((p.doc_id or 0, p.doc_tokens) for p in pieces) == [(0, 2), (0, 3), (1, 1), (1, 2), (1, 2)]
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(empty, tokenizer_file("byte_bpe_50k.json")).collect() == []


def test_encoder_equals_library(library):
    texts = ["", "Hello's  world\n\n x", " " * 3000, "ñandú 12³ ☃", "<|endoftext|>", "͸ᲀ ꟊ", "a b\x85c", "日本語 text"]
    ids = encoder(tokenizer_file("byte_bpe_50k.json"))(texts)
    assert [i.tolist() for i in ids] == [library.encode(t, add_special_tokens=False).ids for t in texts]
