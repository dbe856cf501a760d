"""Approximate nearest neighbours by a forest of hash prefixes.

The index is cut into blocks.  In each block, every tree is a sorted array of
long hashes.  A query descends to the longest prefixes it shares with any row,
then ascends in all trees together, one bit at a time, until enough rows share
a prefix with it.  Those rows are ranked by exact inner product, and the best
of all blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsflow.llm.vectors import matrix, sign_hashes, usable
from obsflow.session import stored


def search(queries: DataFrame, index: DataFrame, k: int = 20, trees: int = 32, bits: int = 24,
           candidates: int = 2400, block: int = 4096, key: str = "vec_id",
           vector: str = "embedding", seed: int = 23) -> DataFrame:
    """(query_id, rank, key, score): the ``k`` nearest rows found for each query.

    Nearness is the inner product in double precision; ties go to the smaller
    key.  The row with the query's own key is left out.  ``candidates`` is how
    many rows a query gathers at least from each block of about ``block`` rows
    (all of a smaller one).  Vectors that are null, zero or hold null or
    non-finite components take no part, nor do rows of another length than
    the query.  Empty tables give no rows.
    """
    def rows(table: DataFrame) -> DataFrame:
        return table.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v")).filter(usable("v"))

    asked, held = stored(rows(queries), "queries"), stored(rows(index), "index")
    n_chunks, n_blocks = (max(1, -(-table.count() // block)) for table in (asked, held))

    def cells(table: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        """One copy of each row for every part of the other side."""
        return (table.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))))
                .withColumn("size", F.size("v")))

    cell = ["block", "chunk", "size"]
    left = cells(asked, "chunk", n_chunks, "block", n_blocks).groupBy(*cell)
    right = cells(held, "block", n_blocks, "chunk", n_chunks).groupBy(*cell)

    def nearest(ask: pa.Table, own: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(ask) and len(own):
            q, x = matrix(ask["v"]), matrix(own["v"])
            ask_id, own_id = ask["id"].to_numpy(), own["id"].to_numpy()
            for at, rows in gather(q, x):
                rows = rows[own_id[rows] != ask_id[at]]
                score = x[rows] @ q[at]
                if len(rows) > k:
                    edge = np.partition(score, len(score) - k)[len(score) - k]
                    rows = rows[score >= edge - 1e-9]
                score = (x[rows] * q[at]).sum(axis=1)  # equal rows get equal scores
                best = np.lexsort((own_id[rows], -score))[:k]
                out.append((np.full(len(best), ask_id[at]), own_id[rows[best]], score[best]))
        return pa.table(dict(zip(("query_id", "id", "score"), map(np.concatenate, zip(*out)))))

    def gather(q: np.ndarray, x: np.ndarray):
        """For each query, the rows of a block that its prefixes lead to."""
        theirs, mine = sign_hashes(x, trees, bits, seed), sign_hashes(q, trees, bits, seed)
        order = np.argsort(theirs, axis=0, kind="stable")
        ranked = np.take_along_axis(theirs, order, axis=0)
        low, high = np.zeros((bits + 1, *mine.shape), np.int32), np.zeros((bits + 1, *mine.shape), np.int32)
        for up in range(bits + 1):  # bits given up at the end of the prefix
            prefix = mine >> up
            for tree in range(trees):
                low[up, :, tree] = np.searchsorted(ranked[:, tree], prefix[:, tree] << up)
                high[up, :, tree] = np.searchsorted(ranked[:, tree], prefix[:, tree] + 1 << up)
        for at in range(len(q)):
            seen, count = np.zeros(len(x), bool), 0
            for up in range(bits + 1):
                if (high[up, at] - low[up, at]).sum() < min(candidates, len(x)):
                    continue
                for tree in range(trees):
                    seen[order[low[up, at, tree] : high[up, at, tree], tree]] = True
                count = np.count_nonzero(seen)
                if count >= min(candidates, len(x)):
                    break
            yield at, np.flatnonzero(seen)

    found = left.cogroup(right).applyInArrow(nearest, "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))
