"""Audits of the stored revision log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow import schemas
from obsflow.operators import serving as S


def _distinct_rows(aggs: DataFrame) -> DataFrame:
    # Grouping treats NULL as equal to NULL and NaN as equal to NaN.
    return aggs.groupBy(*schemas.AGGREGATE.fieldNames()).agg(F.count(F.lit(1)).alias("_n"))


def window_revision_counts(aggs: DataFrame) -> DataFrame:
    """Per window: rows, distinct batches, first and last batch, exact repeats."""
    windowed = aggs.filter(F.col("window_start").isNotNull() & F.col("window_end").isNotNull())
    out = _distinct_rows(windowed).groupBy("window_start", "window_end").agg(
        F.sum("_n").alias("rows"),
        F.count_distinct("batch_id").alias("batches"),
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
        F.count(F.lit(1)).alias("_distinct"),
    )
    return out.select(
        "window_start", "window_end", "rows", "batches", "first_batch", "last_batch",
        (F.col("rows") - F.col("_distinct")).alias("repeated_rows"),
    )


def replayed_batches(aggs: DataFrame) -> DataFrame:
    """Batches holding at least one row stored more than once."""
    out = (
        _distinct_rows(aggs.filter(F.col("batch_id").isNotNull()))
        .groupBy("batch_id")
        .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    )
    return out.filter(F.col("rows") > F.col("distinct_rows"))


def reconcile(expected: DataFrame, stored: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Compare expected window summaries with stored ones, one row per window of either.

    ``status`` is missing (not stored), unexpected (only stored), equal or
    different; ``differs`` lists the measures that disagree by more than
    ``tolerance`` of the larger value.  Labels are not compared.
    """
    bounds, measures = schemas.AGGREGATE_COLUMNS[:2], schemas.AGGREGATE_COLUMNS[2:6]
    left = expected.select(*bounds, F.struct(*measures).alias("_expected"))
    right = stored.select(*bounds, F.struct(*measures).alias("_stored"))

    def differing(measure: str):
        a, b = F.col("_expected")[measure], F.col("_stored")[measure]
        larger = F.greatest(F.abs(a), F.abs(b))  # NaN is the greatest double
        close = (larger < float("inf")) & (F.abs(a - b) <= tolerance * larger)
        both = a.isNotNull() & b.isNotNull()
        return F.when(~(a.eqNullSafe(b) | (both & F.coalesce(close, F.lit(False)))), F.lit(measure))

    differs = F.array_compact(F.array(*map(differing, measures)))
    status = (
        F.when(F.col("_stored").isNull(), F.lit("missing"))
        .when(F.col("_expected").isNull(), F.lit("unexpected"))
        .when(F.size(differs) == 0, F.lit("equal"))
        .otherwise(F.lit("different"))
    )
    nothing = F.array().cast("array<string>")
    return left.join(right, list(bounds), "full").select(
        *bounds, status.alias("status"),
        F.when(status == "different", differs).otherwise(nothing).alias("differs"))


def repaired(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """The stored log without repeated rows, and with a right newest revision of every expected window.

    Windows that ``reconcile`` finds missing or different, or whose newest
    revisions contradict each other, get a row of ``expected`` under the next
    batch id.  Rows without a batch id come from another tool and stay as they
    are, as do windows that are only stored: their raw records may have
    expired.  Repairing again changes nothing.  Both tables are read more than
    once, so pass stored ones.
    """
    columns, bounds = schemas.AGGREGATE.fieldNames(), ["window_start", "window_end"]
    stored = stored.select(*columns)
    log = stored.filter(F.col("batch_id").isNotNull()).dropDuplicates()
    versions = log.groupBy(*bounds, "batch_id").agg(F.count(F.lit(1)).alias("_n"))
    torn = versions.groupBy(*bounds).agg(F.max_by("_n", "batch_id").alias("_n")).filter("_n > 1").select(*bounds)
    faulty = reconcile(expected, S.current_windows(stored)).filter(F.col("status").isin("missing", "different"))
    after = log.agg((F.coalesce(F.max("batch_id"), F.lit(-1)) + 1).alias("batch_id")).first()[0]
    mended = expected.join(faulty.select(*bounds).union(torn), bounds, "leftsemi").withColumn("batch_id", F.lit(after))
    return log.unionByName(stored.filter(F.col("batch_id").isNull())).unionByName(mended.select(*columns))


# Reference SQL (DuckDB dialect) over the stored table ``stream_aggregates``.
_DISTINCT_ROWS_SQL = """
SELECT window_start, window_end, avg_temperature, avg_windspeed, max_temperature, max_windspeed,
       wind_level, day_night, weather_category, batch_id, count(*) AS n
FROM stream_aggregates {where}
GROUP BY ALL
"""

WINDOW_REVISION_COUNTS_SQL = f"""
SELECT window_start, window_end, CAST(sum(n) AS BIGINT) AS rows,
       count(DISTINCT batch_id) AS batches, min(batch_id) AS first_batch, max(batch_id) AS last_batch,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows
FROM ({_DISTINCT_ROWS_SQL.format(where="WHERE window_start IS NOT NULL AND window_end IS NOT NULL")})
GROUP BY window_start, window_end
"""

REPLAYED_BATCHES_SQL = f"""
SELECT batch_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM ({_DISTINCT_ROWS_SQL.format(where="WHERE batch_id IS NOT NULL")})
GROUP BY batch_id
HAVING sum(n) > count(*)
"""
