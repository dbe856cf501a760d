"""From raw topic records to accepted, timed and labelled readings.

Stages, each a DataFrame -> DataFrame function over the raw envelope
(``key, value, topic, partition, offset, timestamp, timestampType``):

1. ``decode_messages``: one row per record with the seven typed reading
   fields, the stamped coordinate and a ``malformed`` flag.
2. ``with_reject_reason``: the first rule a record fails, if any.
3. ``accepted_readings``: records that pass, with ``event_time``.
4. ``label_readings``: wind band, day or night and weather category.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow import schemas
from obsflow.functions import labels, messages, quality, timefmt

ENVELOPE = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")
# Arrival order of records: the first reading of a group is the smallest.
ARRIVAL_ORDER = ("timestamp", "partition", "offset")


def arrival_key() -> Column:
    return F.struct(*[F.col(c) for c in ARRIVAL_ORDER])


def barrier(df: DataFrame, name: str, value) -> DataFrame:
    """Add ``value`` as column ``name`` behind a generator.

    Filters above a generator cannot be pushed below it, so expressions
    computed here are evaluated once per row instead of being copied into
    every pushed-down predicate.
    """
    return df.select("*", F.inline(F.array(F.struct(value.alias(name)))))


def parse_messages(raw: DataFrame) -> DataFrame:
    """Add the parsed payload, NULL when it is not one JSON object."""
    raw.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = messages.payload_text(F.col("value"))
    elements = F.when(~messages.is_unreadable(F.col("value"), text), messages.parse_elements(text))
    parsed = barrier(raw, "_elements", elements)
    return barrier(parsed, messages.PARSED, messages.only_object(F.col("_elements"))).drop("_elements")


def decode_messages(raw: DataFrame) -> DataFrame:
    """Decode every record, one row out per row in.

    Adds the seven reading fields, ``lat``/``lon`` from the location stamp,
    ``malformed`` (payload NULL, empty, invalid UTF-8 or not one JSON object;
    all fields are NULL then) and ``observed_at``, the observation time read
    as UTC (NULL when the time is not exact).  The payload is parsed exactly
    once and the decoded fields are computed once per record.
    """
    parsed = parse_messages(raw)
    parsed = barrier(parsed, "_values", messages.reading_values(F.col(messages.PARSED)))
    values = F.col("_values")
    fields = [messages.json_field(values.getField(name), name).alias(name) for name in schemas.READING_FIELDS]
    fields += [messages.json_double(values.getField("location").getField(axis)).alias(axis) for axis in ("lat", "lon")]
    fields.append(F.col(messages.PARSED).isNull().alias("malformed"))
    decoded = barrier(parsed, "_fields", F.struct(*fields)).select("*", "_fields.*").drop(
        messages.PARSED, "_values", "_fields"
    )
    return barrier(decoded, "observed_at", timefmt.parse_utc_minute(F.col("time")))


def has_required_fields() -> Column:
    """Time, temperature and wind speed present (NaN is a value, not NULL)."""
    return F.col("time").isNotNull() & F.col("temperature").isNotNull() & F.col("windspeed").isNotNull()


def with_event_time(decoded: DataFrame, offset_hours: int = schemas.DEFAULT_OFFSET_HOURS) -> DataFrame:
    """Add ``event_time``: the observation time shifted to the local wall clock."""
    return decoded.withColumn("event_time", timefmt.shift_hours(F.col("observed_at"), offset_hours))


def with_reject_reason(decoded: DataFrame, check_ranges: bool = False) -> DataFrame:
    """Add ``event_time`` and ``reason``, the first failed rule or NULL.

    Reasons in order: ``malformed``, ``missing_field``, ``bad_time`` and, when
    ``check_ranges`` is set, ``out_of_range``.
    """
    timed = with_event_time(decoded)
    reason = (
        F.when(F.col("malformed"), F.lit("malformed"))
        .when(~has_required_fields(), F.lit("missing_field"))
        .when(F.col("event_time").isNull(), F.lit("bad_time"))
    )
    if check_ranges:
        reason = reason.when(F.size(violations()) > 0, F.lit("out_of_range"))
    return timed.withColumn("reason", reason)


def accepted_readings(decoded: DataFrame, offset_hours: int = schemas.DEFAULT_OFFSET_HOURS) -> DataFrame:
    """Readings with the required fields and a valid time, plus ``event_time``."""
    kept = decoded.filter(~F.col("malformed") & has_required_fields())
    return with_event_time(kept, offset_hours).filter(F.col("event_time").isNotNull())


def label_readings(readings: DataFrame) -> DataFrame:
    return readings.withColumns(
        labels.label_columns(F.col("windspeed"), F.col("is_day"), F.col("weathercode"))
    )


def violations() -> Column:
    return quality.range_violations(
        F.col("temperature"),
        F.col("windspeed"),
        F.col("winddirection"),
        F.col("is_day"),
        F.col("weathercode"),
    )


def readings_from_raw(raw: DataFrame) -> DataFrame:
    """Shortcut: decode and keep accepted readings."""
    return accepted_readings(decode_messages(raw))
