"""Rank documents for a set of queries by the words they share.

Documents are first reduced to the words that any query asks for.  A task then
takes them in blocks.  For each query, bitmaps over the block say which
document holds which word, and documents with the same words form a group.  A
group's score cannot exceed the sum of the best scores its words reach in the
block.  Groups are scored from the highest such bound down, until none left can
reach the best documents the task has found so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsflow.llm.text import bound_batches, slices
from obsflow.session import stored

#: The ten best documents of each benchmark passage, over tables ``benchmark`` and ``documents``.
RANKED_DOCUMENTS_SQL = r"""
WITH words AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                           '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM documents),
asked AS (
  SELECT DISTINCT item_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM benchmark),
sizes AS (SELECT doc_id, count(*)::BIGINT AS n FROM words GROUP BY ALL),
corpus AS (SELECT count(*)::BIGINT AS docs, sum(n)::BIGINT AS length FROM sizes),
held AS (SELECT doc_id, term, count(*)::BIGINT AS tf FROM words GROUP BY ALL),
weights AS (
  SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w
  FROM held, corpus GROUP BY term),
scored AS (
  SELECT item_id, doc_id,
         sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * docs) // length))))::BIGINT AS score
  FROM asked JOIN held USING (term) JOIN weights USING (term) JOIN sizes USING (doc_id), corpus GROUP BY ALL)
SELECT item_id, (row_number() OVER best)::INT AS rank, doc_id, score
FROM scored WHERE score > 0
WINDOW best AS (PARTITION BY item_id ORDER BY score DESC, doc_id)
QUALIFY rank <= 10
"""

#: Text bytes of the queries answered in one pass over the documents.
PASS_BYTES = 4 << 20

#: Documents of a block, and cells (words x documents) of a query's bitmaps.
BLOCK, CELLS = 16384, 1 << 25

#: A document is scored together with at least as many others.
TOGETHER = 64

#: Maps bytes to lower case, and those that separate terms to a space.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())

NO_KEY = np.iinfo(np.int64).max


def terms(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and all other characters beyond ASCII; A-Z become lower case."""
    return text.translate(TERM_BYTES).split()


def weight(holding: int, total: int) -> int:
    """Weight of a term that ``holding`` of ``total`` documents hold."""
    return math.floor(1000 * math.log((2 * total + 2) / (2 * holding + 1)))


def term_scores(tf: np.ndarray, size: np.ndarray, weights: np.ndarray, total: int, length: int) -> np.ndarray:
    """What terms that occur ``tf`` times add to the scores of documents of ``size`` terms."""
    wide = object if 90 * int(size.max(initial=0)) * total >= 2**63 else np.int64
    norm = (10 + 90 * size.astype(wide) * total // length).astype(np.int64)
    return weights * (1_000_000_000 * tf // (1000 * tf + 8 * norm))


class Block:
    """Documents in memory: for each term, the places and scores of those that hold it."""

    def __init__(self, keys: np.ndarray, places: np.ndarray, term: np.ndarray, score: np.ndarray) -> None:
        order = np.argsort(term, kind="stable")
        self.keys, self.places, self.score = keys, places[order], score[order]
        found, starts = np.unique(term[order], return_index=True)
        self.spans = {t: slice(a, b) for t, a, b in zip(found.tolist(), starts, [*starts[1:], len(term)])}

    def best(self, asked: list[int], k: int, known: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best (scores, keys) among the ``known`` ones and this block's."""
        spans = [self.spans[t] for t in asked if t in self.spans]
        if not spans:
            return known
        most = np.array([self.score[s].max() for s in spans], np.float64)
        width = max(1, CELLS // len(spans))
        for low in range(0, len(self.keys), width):
            known = self._best(spans, most, low, min(low + width, len(self.keys)), k, known)
        return known

    def _best(self, spans, most, low, high, k, known):
        holds = np.zeros((len(spans), high - low), bool)
        for row, span in zip(holds, spans):
            at = self.places[span]
            row[at[np.searchsorted(at, low) : np.searchsorted(at, high)] - low] = True
        bound = most @ holds  # whole numbers below 2^53, so exact
        least = known[0][-1] if len(known[0]) == k else 1
        near = np.flatnonzero(bound >= max(least, 1))
        if not len(near):
            return known
        masks = np.ascontiguousarray(np.packbits(holds[:, near], axis=0).T)
        _, group = np.unique(masks.view(f"V{masks.shape[1]}").ravel(), return_inverse=True)
        near = near[np.lexsort((group, -bound[near]))]
        bound, at = bound[near], 0
        while at < len(near) and bound[at] >= (known[0][-1] if len(known[0]) == k else 1):
            # Whole groups: all with the bound of the last one taken.
            end = np.searchsorted(-bound, -bound[min(at + TOGETHER, len(near)) - 1], side="right")
            docs = np.sort(near[at:end]) + low
            score = np.zeros(len(docs), np.int64)
            for span in spans:
                held = self.places[span]
                place = np.minimum(np.searchsorted(held, docs), len(held) - 1)
                score += np.where(held[place] == docs, self.score[span][place], 0)
            scores, keys = np.append(known[0], score), np.append(known[1], self.keys[docs])
            first = np.lexsort((keys, -scores))[:k]
            first = first[scores[first] > 0]
            known, at = (scores[first], keys[first]), end
        return known


def search(queries: DataFrame, docs: DataFrame, k: int = 10, query_key: str = "item_id",
           doc_key: str = "doc_id", text: str = "text") -> DataFrame:
    """(query_key, rank, doc_key, score): the ``k`` best documents of each query.

    The score of a document sums, over the query's distinct terms, a weight
    that falls with the number of documents holding the term, times a factor
    that grows with its occurrences and falls with the document's length.  It
    is exact, and only documents with a score above 0 are ranked; equal scores
    go to the smaller key, null keys last.  Keys of documents are integers.

    A null or empty text has no terms.  Rows that share a key are documents, or
    queries, of their own; the ranks of queries that share a key start from 1
    for each.
    """
    bound_batches(docs.sparkSession)
    asked = stored(queries.select(F.col(query_key).alias("key"), F.col(text).cast("binary").alias("text"))
                   .withColumn("query", F.monotonically_increasing_id()), "queries")
    passes = 1 + (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES
    found = [search_part(asked.filter(F.pmod(F.xxhash64("query"), F.lit(passes)) == part), docs, k, doc_key, text)
             for part in range(passes)]
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.join(asked.select("query", "key"), "query").select(
        F.col("key").alias(query_key), "rank", F.col("doc").alias(doc_key), "score")


def search_part(asked: DataFrame, docs: DataFrame, k: int, doc_key: str, text: str) -> DataFrame:
    """(query, doc, score) with at least the ``k`` best documents of each query."""
    numbers: dict[bytes, int] = {}
    wanted = {row.query: [numbers.setdefault(t, len(numbers)) for t in dict.fromkeys(terms(bytes(row.text or b"")))]
              for row in asked.collect()}

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sizes, found, times = [], [], []
                for content in pc.fill_null(part.column("text"), b"").to_pylist():
                    words = terms(content)
                    held = [(numbers[t], n) for t, n in Counter(words).items() if t in numbers]
                    sizes.append(len(words))
                    found.append([t for t, _ in held])
                    times.append([n for _, n in held])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc"), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int32())),
                     pa.array(times, pa.list_(pa.int32()))], names=["doc", "size", "terms", "times"])

    rows = docs.select(F.col(doc_key).cast("long").alias("doc"), F.col(text).cast("binary").alias("text"))
    held = stored(rows.mapInArrow(reduced, "doc long, size long, terms array<int>, times array<int>")
                  .filter("size > 0"), "terms")
    total, length = held.agg(F.count("*"), F.sum("size")).first()
    holding = np.zeros(len(numbers), np.int64)
    for row in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[row.term] = row["count"]
    weights = np.array([weight(h, total) for h in holding.tolist()], np.int64)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = {query: (np.empty(0, np.int64), np.empty(0, np.int64)) for query in wanted}

        def take(rows: pa.Table) -> None:
            rows = rows.combine_chunks()
            listed = rows["terms"].combine_chunks()
            each = pc.list_value_length(listed).to_numpy()
            term = listed.flatten().to_numpy()
            times = rows["times"].combine_chunks().flatten().to_numpy().astype(np.int64)
            size = np.repeat(rows["size"].to_numpy(), each)
            block = Block(pc.fill_null(rows["doc"], NO_KEY).to_numpy(), np.repeat(np.arange(len(rows)), each), term,
                          term_scores(times, size, weights[term], total, length))
            for query, asked_terms in wanted.items():
                top[query] = block.best(asked_terms, k, top[query])

        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= BLOCK:
                take(pa.Table.from_batches(waiting))
                waiting = []
        if waiting:
            take(pa.Table.from_batches(waiting))
        query = np.repeat(np.array(list(top), np.int64), [len(keys) for _, keys in top.values()])
        scores, keys = (np.concatenate([np.empty(0, np.int64), *(t[i] for t in top.values())]) for i in (0, 1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), pa.array(keys, mask=keys == NO_KEY), pa.array(scores)], names=["query", "doc", "score"])

    return held.select("doc", "size", "terms", "times").mapInArrow(best, "query long, doc long, score long")
