"""Per-location views of accepted readings.

A location is the exact (lat, lon) stamped on the message; rows without a
coordinate group together under NULL.  Every operator here aggregates with
partial (map-side) combining first, so a location that sends a large share of
all messages is reduced inside each task before anything is shuffled.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsflow import schemas
from obsflow.functions import labels, timefmt
from obsflow.operators import readings as R
from obsflow.operators import windows as W

LOCATION = ("lat", "lon")
#: Mean radius of the earth.
EARTH_KM = 6371.0
#: Coordinates of a location on the unit sphere.
AXES = ("x", "y", "z")
_KEPT = ("event_time", *schemas.READING_FIELDS[1:], *R.ARRIVAL_ORDER)


def station_window_summary(readings: DataFrame, minutes: int = schemas.WINDOW_MINUTES) -> DataFrame:
    """Window summary kept apart per location."""
    return W.window_summary(readings, minutes, keys=LOCATION)


def distinct_readings(readings: DataFrame) -> DataFrame:
    """One reading per (lat, lon, time): the first to arrive.

    A repeated poll of the same observation differs only in its poll stamp;
    the group keeps the reading with the smallest (timestamp, partition,
    offset).  Groups are small (at most one per poll), so this is a plain
    partial aggregate rather than a window over whole locations.
    """
    first = F.min_by(F.struct(*_KEPT), R.arrival_key()).alias("_r")
    picked = readings.groupBy(*LOCATION, "time").agg(first)
    return picked.select(*LOCATION, "time", *[F.col("_r").getField(c).alias(c) for c in _KEPT])


def distinct_station_window_summary(readings: DataFrame, minutes: int = schemas.WINDOW_MINUTES) -> DataFrame:
    """Per-location window summary over distinct observations."""
    return W.window_summary(distinct_readings(readings), minutes, keys=LOCATION)


def latest_windows_per_station(summary: DataFrame, n: int = 10) -> DataFrame:
    """Each location's ``n`` newest windows, rank 1 the newest.

    The rank filter lets Spark insert a per-task group limit before the
    shuffle, so only ``n`` rows per location and task are exchanged.
    """
    w = Window.partitionBy(*LOCATION).orderBy(F.col("window_start").desc())
    ranked = summary.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return ranked.select(
        *LOCATION,
        F.col("rank").cast("int").alias("rank"),
        "window_start",
        "window_end",
        "avg_temperature",
        "avg_windspeed",
    )


def latest_reading_per_station(readings: DataFrame) -> DataFrame:
    """Newest accepted reading of every location, with its labels."""
    order = F.struct("event_time", *R.ARRIVAL_ORDER)
    row = F.struct("time", "event_time", "temperature", "windspeed", "is_day", "weathercode", "partition", "offset")
    newest = readings.groupBy(*LOCATION).agg(F.max_by(row, order).alias("_r"))
    r = F.col("_r")
    return newest.select(
        *LOCATION,
        r.getField("time").alias("time"),
        r.getField("event_time").alias("event_time"),
        r.getField("temperature").alias("temperature"),
        r.getField("windspeed").alias("windspeed"),
        labels.wind_level(r.getField("windspeed")).alias("wind_level"),
        labels.day_night(r.getField("is_day")).alias("day_night"),
        labels.weather_category(r.getField("weathercode")).alias("weather_category"),
        r.getField("partition").alias("partition"),
        r.getField("offset").alias("offset"),
    )


def station_daily_summary(readings: DataFrame) -> DataFrame:
    """Readings and temperature/wind statistics per location and local day."""
    return readings.groupBy(*LOCATION, F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("temperature").alias("min_temperature"),
        F.avg("temperature").alias("avg_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("windspeed").alias("avg_windspeed"),
        F.max("windspeed").alias("max_windspeed"),
    )


def station_reporting_sessions(distinct: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """Unbroken reporting periods per location, split where observations stop
    for over ``gap_minutes``.

    Works on the distinct observation times of each location, whose number is
    bounded by the time span and resolution (not by the message volume), so
    ordering them per location stays small even for the busiest station.
    """
    times = distinct.select(*LOCATION, "event_time").distinct()
    w = Window.partitionBy(*LOCATION).orderBy("event_time")
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes))
    prev = F.lag("event_time").over(w)
    starts = times.withColumn("_new", F.when(prev.isNull() | (F.col("event_time") > prev + gap), 1).otherwise(0))
    sessions = starts.withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return sessions.groupBy(*LOCATION, "_sid").agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("observations"),
    ).drop("_sid")


def observation_jumps(distinct: DataFrame, temperature: float = 10.0, windspeed: float = 30.0) -> DataFrame:
    """Observations that differ from their location's one before by more than a bound.

    ``jumps`` names the measures that did.  A difference that is NaN is no
    jump.  Readings without a coordinate are left out, since they may come
    from several stations.  A location holds one row per observation time, so
    ordering it stays small however often it is polled.
    """
    bounds = {"temperature": temperature, "windspeed": windspeed}
    before = Window.partitionBy(*LOCATION).orderBy("event_time")
    columns = ("time", *bounds)
    located = distinct.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        *LOCATION, "event_time", *columns)
    compared = located.withColumns({f"previous_{c}": F.lag(c).over(before) for c in columns})

    def jump(measure: str):
        apart = F.abs(F.col(measure) - F.col(f"previous_{measure}"))
        return F.when(~F.isnan(apart) & (apart > bounds[measure]), F.lit(measure))

    return (
        compared.withColumn("jumps", F.array_compact(F.array(*map(jump, bounds))))
        .filter(F.size("jumps") > 0)
        .select(*LOCATION, *[c for name in columns for c in (name, f"previous_{name}")], "jumps")
    )


def hourly_temperatures(distinct: DataFrame) -> DataFrame:
    """Mean temperature per location and hour, over finite values at valid coordinates."""
    finite = ~F.isnan("temperature") & (F.abs("temperature") < float("inf"))
    placed = distinct.filter(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180) & finite)
    hourly = placed.groupBy(*LOCATION, F.window("event_time", "1 hour").alias("_w")).agg(
        F.avg("temperature").alias("temperature"))
    return hourly.select(*LOCATION, F.col("_w.start").alias("hour"), "temperature")


def nearby_locations(locations: DataFrame, km: float = 100.0) -> DataFrame:
    """Pairs (lat, lon, near_lat, near_lon) of distinct locations at most ``km`` apart.

    Points on the sphere fall into cubes as wide as the distance, so a
    neighbour lies in the same cube or one of the 26 around it, also across
    the date line and the poles.  Only locations that share a cube are compared.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    cubes = locations.select(*LOCATION, *[
        F.floor(axis * (EARTH_KM / (km * 1.001))).alias(f"_{i}") for i, axis in enumerate(axes)])
    around = cubes
    for i in range(3):
        around = around.withColumn(f"_{i}", F.explode(F.sequence(F.col(f"_{i}") - 1, F.col(f"_{i}") + 1)))
    near = cubes.withColumnsRenamed({"lat": "near_lat", "lon": "near_lon"})
    half = [F.sin((F.radians(f"near_{c}") - F.radians(c)) / 2) for c in LOCATION]
    share = half[0] * half[0] + half[1] * half[1] * (F.cos(F.radians("lat")) * F.cos(F.radians("near_lat")))
    distance = 2 * EARTH_KM * F.asin(F.sqrt(F.least(share, F.lit(1.0))))
    other = (F.col("lat") != F.col("near_lat")) | (F.col("lon") != F.col("near_lon"))
    return around.join(near, ["_0", "_1", "_2"]).filter(other & (distance <= km)).select(
        *LOCATION, "near_lat", "near_lon")


def _median_nearby(block: pd.DataFrame, chord: float) -> pd.DataFrame:
    """Count and median of the temperatures within ``chord`` of each row that is at home in a block.

    Rows are in order of temperature, so the middle neighbours of a row are
    its median.  A few rows at a time are compared with all.
    """
    block = block.sort_values("temperature", ignore_index=True)
    temperature, axes = block["temperature"].to_numpy(), [block[a].to_numpy() for a in AXES]
    home = np.flatnonzero(block["home"].to_numpy())
    counts, medians = np.zeros(len(home), "int64"), np.full(len(home), np.nan)
    step = max(1, 1_000_000 // len(block))
    for start in range(0, len(home), step):
        rows = home[start:start + step]
        near = sum((axis[rows, None] - axis) ** 2 for axis in axes) <= chord * chord
        near[np.arange(len(rows)), rows] = False
        found = temperature[np.nonzero(near)[1]]
        n = near.sum(axis=1)
        first, some = np.cumsum(n) - n, n > 0
        counts[start:start + step] = n
        low, high = (first + (n - 1) // 2)[some], (first + n // 2)[some]
        medians[start:start + step][some] = found[low] / 2 + found[high] / 2
    out = block.loc[home, [*LOCATION, "hour", "temperature"]]
    return out.assign(neighbours=counts, neighbour_temperature=medians)


def neighbour_temperatures(hourly: DataFrame, km: float = 100.0) -> DataFrame:
    """Each hourly temperature beside the median of those measured nearby in that hour.

    ``hourly`` has one row per location and hour, at valid coordinates.  The
    sphere is cut into cubes eight times as wide as the distance.  A row goes
    to its own cube and to those that its surroundings reach into, so what is
    shuffled grows with the rows and not with the pairs of neighbours, which
    are only compared inside a cube and hour.
    """
    chord = 2 * math.sin(min(km / EARTH_KM, math.pi) / 2)
    reach, width = chord * 1.001, chord * 8
    lat, lon = F.radians("lat"), F.radians("lon")
    placed = hourly.withColumns(dict(zip(AXES, (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)))))
    cubes = placed.withColumn("home", F.lit(True))
    for axis in AXES:
        low, high = (F.floor((F.col(axis) + side) / width) for side in (-reach, reach))
        cubes = cubes.withColumn(f"_{axis}", F.explode(F.sequence(low, high)))
        cubes = cubes.withColumn("home", F.col("home") & (F.col(f"_{axis}") == F.floor(F.col(axis) / width)))
    compared = cubes.groupBy("hour", *(f"_{axis}" for axis in AXES)).applyInPandas(
        lambda block: _median_nearby(block, chord),
        "lat double, lon double, hour timestamp_ntz, temperature double, neighbours bigint, neighbour_temperature double")
    return compared.withColumn("neighbour_temperature", F.when(F.col("neighbours") > 0, F.col("neighbour_temperature")))


def arrival_lag_seconds():
    """Record creation time minus observation time (read as UTC), in seconds."""
    obs = timefmt.epoch_micros_utc(timefmt.parse_utc_minute(F.col("time")))
    return (timefmt.instant_micros(F.col("timestamp")) - obs) / F.lit(1e6)


def arrival_lag_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of delivery lag per location.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across tasks, so a hot location never gathers its lags in one place.
    """
    lag = arrival_lag_seconds()
    agg = readings.groupBy(*LOCATION).agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx(lag, [0.5, 0.95], accuracy).alias("_q"),
        F.max(lag).alias("max_lag_s"),
    )
    return agg.select(
        *LOCATION, "readings", F.col("_q")[0].alias("p50_lag_s"), F.col("_q")[1].alias("p95_lag_s"), "max_lag_s"
    )


def late_arrival_share(readings: DataFrame, close_minutes: int = 10,
                       minutes: int = schemas.WINDOW_MINUTES,
                       offset_hours: int = schemas.DEFAULT_OFFSET_HOURS) -> DataFrame:
    """Readings per location and local day, and how many arrived more than
    ``close_minutes`` after their window had ended."""
    end_local = F.window("event_time", f"{minutes} minutes").end
    end_utc = timefmt.epoch_micros_utc(end_local) - F.lit(offset_hours * 3600 * 1_000_000)
    late = timefmt.instant_micros(F.col("timestamp")) > end_utc + F.lit(close_minutes * 60 * 1_000_000)
    return readings.groupBy(*LOCATION, F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(late).alias("late_readings")
    )


def repeat_poll_profile(readings: DataFrame) -> DataFrame:
    """How often each observation was received and how many value versions it had."""
    values = F.struct("temperature", "windspeed", "winddirection", "is_day", "weathercode")
    return readings.groupBy(*LOCATION, "time").agg(
        F.count(F.lit(1)).alias("polls"),
        F.count_distinct(values).alias("versions"),
        F.min("timestamp").alias("first_arrival"),
        F.max("timestamp").alias("last_arrival"),
    )


def approx_active_locations(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct located stations per UTC day of record creation.

    HyperLogLog++ sketches are merged across tasks; memory per day is fixed
    by ``rsd`` whatever the number of locations.
    """
    located = readings.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    day = F.date_from_unix_date(F.floor(timefmt.instant_micros(F.col("timestamp")) / F.lit(86_400_000_000)).cast("int"))
    return located.groupBy(day.alias("day")).agg(
        F.approx_count_distinct(F.struct("lat", "lon"), rsd).alias("locations")
    )
