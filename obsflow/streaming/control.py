"""Running several streaming queries as one job."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql.streaming import StreamingQuery


def run_until_any_ends(queries: Sequence[StreamingQuery], poll_seconds: float = 0.5) -> None:
    """Block until one query ends, then stop the others and surface any error."""
    try:
        while all(q.isActive for q in queries):
            time.sleep(poll_seconds)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        err = q.exception()
        if err is not None:
            raise err


def run_all_to_completion(queries: Sequence[StreamingQuery], poll_seconds: float = 0.1) -> None:
    """Wait for every query (for example ``availableNow`` catch-up runs).

    If one fails, the others are stopped at once and its error is raised.
    """
    while any(q.isActive for q in queries) and not any(q.exception() for q in queries):
        time.sleep(poll_seconds)
    for q in queries:
        if q.isActive:
            q.stop()
    for q in queries:
        if (err := q.exception()) is not None:
            raise err
