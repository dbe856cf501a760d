"""Tumbling event-time window summaries.

One row per non-empty window (and optional grouping keys): mean and maximum
temperature and wind speed over its readings, and the labels of the reading
that arrived first, by (timestamp, partition, offset).  The same aggregate is
used by batch queries and by the stateful streaming job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow import schemas
from obsflow.functions import labels
from obsflow.operators.readings import arrival_key

SUMMARY_COLUMNS = schemas.AGGREGATE_COLUMNS


def window_aggregates() -> list:
    """Aggregate expressions of a window summary.

    The first reading's raw fields are kept with ``min_by`` over the arrival
    key; labels are computed from them after aggregation, once per window
    rather than once per reading.
    """
    first = F.struct("windspeed", "is_day", "weathercode")
    return [
        F.avg("temperature").alias("avg_temperature"),
        F.avg("windspeed").alias("avg_windspeed"),
        F.max("temperature").alias("max_temperature"),
        F.max("windspeed").alias("max_windspeed"),
        F.min_by(first, arrival_key()).alias("_first"),
    ]


def finish_summary(agg: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Flatten the window struct and label the first reading."""
    first = F.col("_first")
    return agg.select(
        *keys,
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "avg_temperature",
        "avg_windspeed",
        "max_temperature",
        "max_windspeed",
        labels.wind_level(first.getField("windspeed")).alias("wind_level"),
        labels.day_night(first.getField("is_day")).alias("day_night"),
        labels.weather_category(first.getField("weathercode")).alias("weather_category"),
    )


def window_summary(
    readings: DataFrame,
    minutes: int = schemas.WINDOW_MINUTES,
    keys: Sequence[str] = (),
    time_col: str = "event_time",
) -> DataFrame:
    """Summarise accepted readings in ``minutes``-wide tumbling windows.

    Partial aggregation runs before the shuffle, so a hot location or window
    is combined map-side and only one buffer per group and task is shuffled.
    """
    grouped = readings.groupBy(F.window(time_col, f"{minutes} minutes").alias("window"), *keys)
    return finish_summary(grouped.agg(*window_aggregates()), keys)
