"""Observation time parsing and local event time.

Times on the wire are ``yyyy-MM-ddTHH:mm`` in UTC: four-digit year, zero-padded
fields, nothing before or after, and a real calendar date.  Parsing is done
with ``try_make_timestamp_ntz`` on the validated digits, so the session time
zone never shifts a value and a bad time gives NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from obsflow import schemas


def parse_utc_minute(time: Column) -> Column:
    """Zone-less UTC timestamp of a wire time, or NULL when it is not exact."""
    ok = F.coalesce(time.rlike(schemas.TIME_PATTERN), F.lit(False))

    def part(pos: int, n: int) -> Column:
        return F.substring(time, pos, n).cast("int")

    return F.when(
        ok,
        F.try_make_timestamp_ntz(
            part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), F.lit(0)
        ),
    )


def shift_hours(ts: Column, hours: int) -> Column:
    """Add a fixed offset in hours to a zone-less timestamp."""
    return ts + F.make_dt_interval(F.lit(0), F.lit(hours))


def local_event_time(time: Column, offset_hours: int = schemas.DEFAULT_OFFSET_HOURS) -> Column:
    """Wire time read as UTC and shifted by the project's fixed zone offset."""
    return shift_hours(parse_utc_minute(time), offset_hours)


def zone_wall_clock(utc_ts: Column, zone: Column) -> Column:
    """Wall clock of ``zone`` for a zone-less UTC timestamp, by the zone's rules."""
    return F.convert_timezone(F.lit("UTC"), zone, utc_ts)


def epoch_micros_utc(ntz: Column) -> Column:
    """Microseconds since the epoch of a zone-less value read as UTC; no
    session time zone is involved."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, ntz)


def instant_micros(ts: Column) -> Column:
    """Microseconds since the epoch of an instant (TIMESTAMP)."""
    return F.unix_micros(ts)
