"""Serving queries over the stored aggregate table (the revision log).

The table is append-only: each micro-batch appends a new revision of every
window it touched.  ``latest``/``history`` read the log as stored; the current
view keeps one row per window, its newest revision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow import schemas

LATEST_ROWS = 10
HISTORY_ROWS = 50


def top_rows(aggs: DataFrame, by: str, n: int) -> DataFrame:
    """The ``n`` rows with the greatest ``by``, newest first, NULL ranked first.

    Rows tied on ``by`` are ordered by the other served columns, so the
    answer is repeatable.  Sort plus limit plans as a single top-k
    (TakeOrderedAndProject): each task keeps ``n`` rows and only those reach
    the final merge.
    """
    order = [by] + [c for c in schemas.SERVING_COLUMNS if c != by]
    return aggs.orderBy(*[F.col(c).desc_nulls_first() for c in order]).limit(n).select(
        *schemas.SERVING_COLUMNS
    )


def latest(aggs: DataFrame, n: int = LATEST_ROWS) -> DataFrame:
    """Stored rows with the newest window end (the API's latest query)."""
    return top_rows(aggs, "window_end", n)


def history(aggs: DataFrame, n: int = HISTORY_ROWS) -> DataFrame:
    """Stored rows with the newest window start (the API's history query)."""
    return top_rows(aggs, "window_start", n)


def current_windows(aggs: DataFrame) -> DataFrame:
    """Newest stored revision of each window, ignoring rows without a batch id.

    ``max_by`` over the batch id aggregates partially before the shuffle, so a
    window revised by thousands of batches ships one buffer per task.
    """
    cols = [c for c in schemas.AGGREGATE.fieldNames()]
    kept = aggs.filter(
        F.col("window_start").isNotNull() & F.col("window_end").isNotNull() & F.col("batch_id").isNotNull()
    )
    rest = [c for c in cols if c not in ("window_start", "window_end")]
    newest = kept.groupBy("window_start", "window_end").agg(
        F.max_by(F.struct(*rest), F.col("batch_id")).alias("_row")
    )
    return newest.select("window_start", "window_end", *[F.col("_row").getField(c).alias(c) for c in rest])


def current_history(aggs: DataFrame, n: int = HISTORY_ROWS) -> DataFrame:
    """The ``n`` newest windows of the current view, one row each."""
    return (
        current_windows(aggs)
        .orderBy(F.col("window_start").desc(), F.col("window_end").desc())
        .limit(n)
        .select(*schemas.SERVING_COLUMNS)
    )


# Reference SQL (DuckDB dialect) of the serving queries, over the stored table
# registered as ``stream_aggregates``.  Ties are broken by the remaining
# columns so that results compare row for row.
LATEST_SQL = """
SELECT window_start, window_end, avg_temperature, avg_windspeed
FROM stream_aggregates
ORDER BY window_end DESC NULLS FIRST, window_start DESC NULLS FIRST,
         avg_temperature DESC NULLS FIRST, avg_windspeed DESC NULLS FIRST
LIMIT 10
"""

HISTORY_SQL = """
SELECT window_start, window_end, avg_temperature, avg_windspeed
FROM stream_aggregates
ORDER BY window_start DESC NULLS FIRST, window_end DESC NULLS FIRST,
         avg_temperature DESC NULLS FIRST, avg_windspeed DESC NULLS FIRST
LIMIT 50
"""

CURRENT_WINDOWS_SQL = """
SELECT * FROM stream_aggregates
WHERE window_start IS NOT NULL AND window_end IS NOT NULL AND batch_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY window_start, window_end ORDER BY batch_id DESC) = 1
"""

CURRENT_HISTORY_SQL = f"""
SELECT window_start, window_end, avg_temperature, avg_windspeed
FROM ({CURRENT_WINDOWS_SQL})
ORDER BY window_start DESC, window_end DESC
LIMIT 50
"""
