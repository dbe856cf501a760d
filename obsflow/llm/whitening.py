"""Whiten embeddings: rotate and scale them so that their dimensions are uncorrelated.

Entries become integers on a fixed grid, so the scatter matrix is exact however
the rows are dealt over tasks.  A task shifts the integers of a block of rows to
start at zero and slices them into bits: one bit plane per dimension and bit,
with 64 rows to a word.  The cross-product of two dimensions is the weighted
sum of the bits that any two of their planes have in common.  The shift is
taken out again, Spark adds the blocks up, and the matrix is centred as
integers before its eigenvectors are found.
"""

from __future__ import annotations

import decimal
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.session import stored

#: An entry ``c`` becomes ``floor(GRID * c) + OFFSET``.
GRID, OFFSET = 1024, 100_000

#: Larger entries count as this large, which keeps all sums exact.
LARGEST = 2.0**35

#: Rows whose bits are compared at once, at least.
BLOCK = 8192

#: Components with a smaller share of the largest variance are rounding errors.
FLAT = 1e-12

#: Bits in the lower part of a sum.
LIMB = 60


def on_grid(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as rows of integers."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    entries = np.floor(GRID * np.clip(entries, -LARGEST, LARGEST))
    return entries.astype(np.int64).reshape(len(vectors), -1) + OFFSET


def cross_products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` of non-negative integers, from the bits that columns share."""
    rows, width = x.shape
    bits = int(x.max(initial=0)).bit_length()
    padded = np.zeros((-(-rows // 64) * 64, width), np.int64)
    padded[:rows] = x
    padded = np.ascontiguousarray(padded.T)
    planes = [np.packbits((padded >> bit & 1).astype(np.uint8), axis=1).view(np.uint64) for bit in range(bits)]
    # Sums of products may exceed 64 bits for very large entries only.
    exact = np.int64 if 2 * bits + rows.bit_length() < 63 else object
    total = np.zeros((width, width), exact)
    for a, left in enumerate(planes):
        for b, right in enumerate(planes[: a + 1]):
            shared = np.empty((width, width), np.int64)
            for i in range(width):
                shared[i] = np.bitwise_count(left[i] & right).sum(axis=1, dtype=np.int64)
            pair = shared.astype(exact) * (1 << a + b)
            total += pair if a == b else pair + pair.T
    return total


def scatter(x: np.ndarray) -> np.ndarray:
    """Exact ``[x.T @ x | sums]`` of a block of rows, as Python integers."""
    low = x.min(axis=0)
    y = x - low
    products, shift, sums = cross_products(y).astype(object), low.astype(object), y.sum(axis=0).astype(object)
    products += np.outer(shift, sums) + np.outer(sums, shift) + len(x) * np.outer(shift, shift)
    return np.column_stack([products, sums + len(x) * shift])


@dataclass(frozen=True)
class Whitening:
    """Statistics of ``n`` rows: exact sums, and components by falling variance."""

    n: int
    sums: list[int]
    directions: np.ndarray  # one component a column
    variances: np.ndarray
    explained: np.ndarray  # share of the total variance


def complete(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is of the most frequent length and holds finite entries only."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    rows = vectors.filter(F.coalesce(finite & (F.size(vector) > 0), F.lit(False)))
    width = rows.groupBy(F.size(vector).alias("width")).count().orderBy(F.desc("count"), "width").first()
    return rows.filter(F.size(vector) == (width.width if width else 0))


def fit(rows: DataFrame, vector: str = "embedding") -> Whitening | None:
    """Sums and components of ``complete`` rows; None without rows."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n, held = 0, 0, []
        for batch in batches:
            held.append(on_grid(batch.column(0)))
            if sum(map(len, held)) >= BLOCK:
                total, n, held = total + scatter(np.concatenate(held)), n + sum(map(len, held)), []
        if held:
            total, n = total + scatter(np.concatenate(held)), n + sum(map(len, held))
        if n:
            i, j = np.indices(total.shape)
            once = (j <= i) | (j == total.shape[1] - 1)  # each pair of dimensions, and the sums
            flat = total[once]
            yield pa.RecordBatch.from_arrays(
                [pa.array(i[once]), pa.array(j[once]), pa.array(np.full(len(flat), n)),
                 pa.array((flat >> LIMB).astype(np.int64)), pa.array((flat & (1 << LIMB) - 1).astype(np.int64))],
                names=["i", "j", "n", "high", "low"])

    # The sums may exceed 64 bits, so they travel in two parts.
    added = [F.sum("n").alias("n")] + [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("high", "low")]
    found = (rows.select(vector).mapInArrow(blocks, "i long, j long, n long, high long, low long")
             .groupBy("i", "j").agg(*added).collect())
    if not found:
        return None
    n, width = found[0].n, max(r.i for r in found) + 1
    total = np.zeros((width, width + 1), object)
    for r in found:
        total[r.i, r.j] = (int(r.high) << LIMB) + int(r.low)
        if r.j < r.i:
            total[r.j, r.i] = total[r.i, r.j]
    products, sums = total[:, :-1], total[:, -1]
    centred = n * products - np.outer(sums, sums)
    covariance = np.array([[v / n**2 for v in row] for row in centred.tolist()])
    variances, directions = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")
    variances, directions = variances[order], directions[:, order]
    varied = int((variances > FLAT * max(variances[0], 0)).sum())
    return Whitening(n, sums.tolist(), directions[:, :varied], variances[:varied],
                     variances[:varied] / max(np.trace(covariance), np.finfo(float).tiny))


def whiten(vectors: DataFrame, components: int = 8, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(key, n, deviation, whitened, explained, identity_error) for every complete row.

    ``whitened`` holds the row's coordinates on the first components, each with
    mean 0 and variance 1 over all rows; ``explained`` is each component's share
    of the total variance.  ``deviation`` is the exact sum of ``(n * x - S)^2``
    over the dimensions, with sums ``S`` of the integer entries ``x`` of all
    ``n`` rows; null beyond 38 digits.  ``identity_error`` is the largest difference between the
    covariance of the whitened rows and the identity matrix.

    A vector that is null, empty, or holds null or non-finite entries takes no
    part, nor does one whose length is not the most frequent (the smaller one
    if several are).  There are fewer components if the rows vary in fewer
    directions, and none if all are equal.  Repeated rows count each time.
    """
    rows = complete(vectors.select(F.col(key).alias("key"), F.col(vector).alias("v")), "v")
    model = fit(rows, "v")
    key_type = rows.schema["key"].dataType.simpleString()
    if model is None:
        return rows.sparkSession.createDataFrame(
            [], f"`{key}` {key_type}, n long, deviation decimal(38,0), whitened array<double>, "
                "explained array<double>, identity_error double")
    n, sums = model.n, model.sums
    kept = min(components, len(model.variances))
    scaled = model.directions[:, :kept] / np.sqrt(model.variances[:kept])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = on_grid(batch.column("v"))
            fits = n * len(sums) * max(int(x.max()), -int(x.min()), 1) < 2**62
            from_mean = x.astype(np.int64 if fits else object) * n - np.array(sums, np.int64 if fits else object)
            # Squares are added in 64 bits where they fit, else as Python integers.
            largest = int(np.abs(from_mean).max())
            squares = from_mean.astype(np.int64 if largest**2 * len(sums) < 2**62 else object) ** 2
            deviation = [decimal.Decimal(int(d)) if d < 10**38 else None for d in squares.sum(axis=1)]
            white = from_mean.astype(np.float64) / n @ scaled
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(deviation, pa.decimal128(38, 0)), pa.array(list(white), pa.list_(pa.float64()))],
                names=["key", "deviation", "whitened"])

    made = stored(rows.mapInArrow(project, f"key {key_type}, deviation decimal(38,0), whitened array<double>"), "whitened")
    pairs = [(a, b) for a in range(kept) for b in range(a + 1)]
    found = made.agg(F.count("*"), *(F.covar_pop(F.col("whitened")[a], F.col("whitened")[b]) for a, b in pairs)).first()
    error = max((abs(c - (a == b)) for (a, b), c in zip(pairs, found[1:])), default=0.0)
    return made.select(F.col("key").alias(key), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                       F.lit(model.explained[:kept].tolist()).cast("array<double>").alias("explained"),
                       F.lit(float(error)).alias("identity_error"))
