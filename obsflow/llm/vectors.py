"""Shared pieces of the operators on embeddings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """True for vectors that have a direction: not null, not all zero, every component finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as rows of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def planes(width: int, count: int, seed: int) -> np.ndarray:
    """Random hyperplanes through the origin, one per column."""
    return np.random.default_rng(seed).standard_normal((width, count))


def sign_hashes(rows: np.ndarray, tables: int, bits: int, seed: int) -> np.ndarray:
    """For each row and table, the side of ``bits`` hyperplanes as one integer."""
    sides = rows @ planes(rows.shape[1], tables * bits, seed) > 0
    return sides.reshape(len(rows), tables, bits) @ (1 << np.arange(bits, dtype=np.int64)[::-1])
