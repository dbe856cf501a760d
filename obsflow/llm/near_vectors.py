"""Find near-duplicate embeddings and the groups they form.

Each vector is hashed by the signs of random projections, in several tables.
Vectors that share a hash in any table are compared by exact cosine, and the
linked ones form connected components.  Equal vectors are compared once, for
all their copies.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.llm.vectors import matrix, sign_hashes, usable
from obsflow.operators.graph import components
from obsflow.session import stored

#: Vectors that a bucket holds on average, and that one task compares at most with as many.
BUCKET, PART = 256, 1024


def table_plan(rows: int, cosine: float, missed: float) -> tuple[int, int]:
    """Bits per hash and number of tables.

    Bits keep buckets at a constant average size however many rows there are;
    tables make the chance to miss a pair at the threshold at most ``missed``.
    """
    bits = min(60, max(4, math.ceil(math.log2(max(rows, 2) / BUCKET))))
    same = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(missed) / math.log(1 - same))


def near_duplicates(vectors: DataFrame, cosine: float = 0.95, missed: float = 0.001,
                    key: str = "vec_id", vector: str = "embedding", seed: int = 17) -> DataFrame:
    """(key, n_links, component_id, kept) for every row.

    Rows whose cosine is at least ``cosine`` are linked; ``n_links`` counts
    the rows linked directly, ``component_id`` is the smallest key reachable
    and ``kept`` marks that row.  A vector that is null, zero or holds null or
    non-finite components has no links.  Vectors of different lengths are
    never linked.  A repeated key counts as one more copy.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v"))
    # Equal vectors form a class; its smallest key stands for it.
    classes = stored(rows.filter(usable("v")).groupBy("v")
                     .agg(F.min("id").alias("rep"), F.count("*").alias("copies"))
                     .select("rep", "copies", "v"), "vectors")
    total = classes.count()
    bits, tables = table_plan(total, cosine, missed)

    def hashes(batches):
        for batch in batches:
            sizes = np.array([len(x) for x in batch.column("v")])
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                found = sign_hashes(matrix(part.column("v")), tables, bits, seed)
                for table in range(tables):
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns, pa.array(np.full(len(part), size * 1000 + table, np.int64)),
                         pa.array(found[:, table])], names=["rep", "copies", "v", "table", "hash"])

    hashed = classes.mapInArrow(hashes, "rep long, copies long, v array<double>, table long, hash long")
    # A large bucket is cut into parts; every two parts meet in one task.
    large = (hashed.select("table", "hash").groupBy("table", "hash").count()
             .filter(F.col("count") > PART)
             .select("table", "hash", F.ceil(F.col("count") / PART).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("rep"), F.col("parts")).cast("int")
    dealt = (hashed.join(stored(large, "buckets"), ["table", "hash"], "left")
             .fillna(1, ["parts"]).withColumn("part", part)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}))

    def compare(group: pa.Table) -> pa.Table:
        x = matrix(group["v"])
        hashed = sign_hashes(x, tables, bits, seed)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        rep, copies = group["rep"].to_numpy(), group["copies"].to_numpy()
        low, high = group["low"][0].as_py(), group["high"][0].as_py()
        near = x @ x.T >= cosine
        if low != high:  # pairs within one part belong to another task
            part = group["part"].to_numpy()
            near &= part[:, None] != part
        np.fill_diagonal(near, False)
        label = rep.copy()
        while near.any():
            least = np.minimum(label, np.where(near, label, np.iinfo(np.int64).max).min(axis=1))
            if (least == label).all():
                break
            label = least
        for table in range(group["table"][0].as_py() % 1000):  # counted in an earlier table
            near &= hashed[:, None, table] != hashed[:, table]
        return pa.table({"rep": rep, "n": near @ copies, "root": label})

    found = stored(dealt.groupBy("table", "hash", "low", "high")
                   .applyInArrow(compare, "rep long, n long, root long")
                   .filter("n > 0 or root != rep"), "found")
    groups = components(found.filter("root != rep"), "rep", "root")
    linked = (classes.select("rep", "copies", "v")
              .join(found.groupBy("rep").agg(F.sum("n").alias("n")), "rep", "left")
              .join(groups.withColumnRenamed("node", "rep"), "rep", "left")
              .select(F.col("v").alias("w"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "rep").alias("component_id")))
    return (rows.join(linked, F.col("v") == F.col("w"), "left")
            .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(key) == F.col("component_id")))
