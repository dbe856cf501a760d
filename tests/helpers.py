"""Comparison helpers for test results."""

from __future__ import annotations

import datetime as dt
import math

import pyarrow.parquet as pq


def read_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return repr(tuple(round(v, 3) if isinstance(v, float) else v for v in row))


def norm_rows(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in (r.asDict().values() if hasattr(r, "asDict") else r)) for r in rows]
    return sorted(out, key=_sort_key)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got, expected):
    g, e = norm_rows(got), norm_rows(expected)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    diffs = [(a, b) for a, b in zip(g, e) if not _close(a, b)]
    assert not diffs, f"{len(diffs)} differing rows, first: {diffs[:3]}"
