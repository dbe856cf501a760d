"""Schemas and fixed vocabularies of the observation data model."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw topic record as a Kafka source presents it.
RAW_ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The seven reading fields of a message, in message order.
READING_FIELDS = (
    "time",
    "interval",
    "temperature",
    "windspeed",
    "winddirection",
    "is_day",
    "weathercode",
)
INT_FIELDS = ("interval", "is_day", "weathercode")
DOUBLE_FIELDS = ("temperature", "windspeed", "winddirection")

# Stored window summary (the aggregate table), with the writing micro-batch.
AGGREGATE_COLUMNS = (
    "window_start",
    "window_end",
    "avg_temperature",
    "avg_windspeed",
    "max_temperature",
    "max_windspeed",
    "wind_level",
    "day_night",
    "weather_category",
)
AGGREGATE = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("window_end", T.TimestampNTZType()),
        T.StructField("avg_temperature", T.DoubleType()),
        T.StructField("avg_windspeed", T.DoubleType()),
        T.StructField("max_temperature", T.DoubleType()),
        T.StructField("max_windspeed", T.DoubleType()),
        T.StructField("wind_level", T.StringType()),
        T.StructField("day_night", T.StringType()),
        T.StructField("weather_category", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

SERVING_COLUMNS = ("window_start", "window_end", "avg_temperature", "avg_windspeed")

# Event-time zone of the summaries: local wall clock of the project's site.
DEFAULT_ZONE = "Asia/Ho_Chi_Minh"
# That zone's fixed UTC offset in hours; it has no daylight-saving time.
DEFAULT_OFFSET_HOURS = 7
# Observation time format on the wire: yyyy-MM-ddTHH:mm, UTC, zero-padded.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}\z"

WINDOW_MINUTES = 5

# Wind bands: below 5 is low, below 15 is medium, anything else high.
WIND_EDGES = (5.0, 15.0)
WIND_LABELS = ("low", "medium", "high")

# Day flag: 1 is day, anything else (NULL included) is night.
DAY_LABEL, NIGHT_LABEL = "day", "night"

# WMO weather codes to categories; any other code or NULL is "unknown".
WEATHER_CATEGORIES = {
    0: "clear",
    1: "cloudy",
    2: "cloudy",
    3: "cloudy",
    45: "fog",
    48: "fog",
    51: "drizzle",
    53: "drizzle",
    55: "drizzle",
    61: "rain",
    63: "rain",
    65: "rain",
}
UNKNOWN_CATEGORY = "unknown"

# Physical range rules, in reporting order: (name, column, low, high), inclusive.
RANGE_RULES = (
    ("temperature", "temperature", -80.0, 60.0),
    ("windspeed", "windspeed", 0.0, 200.0),
    ("winddirection", "winddirection", 0.0, 360.0),
)

# Reject reasons, in the order they are tested.
REJECT_REASONS = ("malformed", "missing_field", "bad_time", "out_of_range")
