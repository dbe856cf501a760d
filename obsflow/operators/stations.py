"""Station registry operators: validation, coordinate resolution, local zones.

Messages carry the polled coordinate, not a station id; ``resolve_station``
maps a coordinate to its registration.  The lookup side is one row per
distinct coordinate, so the join is planned by Spark's size statistics: a
broadcast hash join while the registry is small, a shuffled join beyond the
broadcast threshold (with adaptive skew splitting for hot coordinates).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow import schemas
from obsflow.functions import timefmt
from obsflow.operators import graph
from obsflow.operators import locations as L
from obsflow.operators import readings as R
from obsflow.session import stored


def has_coordinate():
    """True where both parts of a coordinate are numbers; NaN equals no coordinate."""
    return F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~F.isnan("lat") & ~F.isnan("lon")


def validation_reason():
    lat, lon = F.col("lat"), F.col("lon")
    missing = lat.isNull() | lon.isNull() | F.isnan(lat) | F.isnan(lon)
    outside = ~lat.between(-90.0, 90.0) | ~lon.between(-180.0, 180.0)
    return F.when(missing, F.lit("no_coordinate")).when(outside, F.lit("out_of_range"))


def validate_stations(stations: DataFrame) -> DataFrame:
    """Every station with ``reason``: no_coordinate, out_of_range or NULL."""
    return stations.select("station_id", "code", "lat", "lon", validation_reason().alias("reason"))


def pollable(stations: DataFrame) -> DataFrame:
    """Stations that can be requested: valid coordinates and active."""
    return stations.filter(validation_reason().isNull() & F.col("active"))


def quarantined(stations: DataFrame) -> DataFrame:
    return validate_stations(stations).filter(F.col("reason").isNotNull())


def coordinate_index(stations: DataFrame, with_zone: bool = False) -> DataFrame:
    """One row per registered coordinate with its smallest station id (and,
    with ``with_zone``, that station's canonical zone).

    NaN never equals a coordinate, so such rows are left out.  The index is a
    single aggregate of the registry, small enough for Spark to broadcast it
    by its measured size.
    """
    aggs = [F.min("station_id").alias("station_id")]
    if with_zone:
        aggs.append(F.min_by(zone_column(stations.sparkSession), F.col("station_id")).alias("zone"))
    return (
        stations.filter(has_coordinate())
        .groupBy("lat", "lon")
        .agg(*aggs)
    )


def attach_station(located: DataFrame, stations: DataFrame) -> DataFrame:
    """Left-join the smallest station id registered at each row's lat/lon."""
    idx = coordinate_index(stations).withColumnsRenamed({"lat": "_slat", "lon": "_slon"})
    cond = (F.col("lat") == F.col("_slat")) & (F.col("lon") == F.col("_slon"))
    return located.join(idx, cond, "left").drop("_slat", "_slon")


def resolve_station(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Every raw record with its stamped coordinate and resolved station id."""
    decoded = R.decode_messages(raw).select("partition", "offset", "lat", "lon")
    return attach_station(decoded, stations).select("partition", "offset", "lat", "lon", "station_id")


def zone_lookup(spark: SparkSession):
    """Literal map from lower-case IANA zone name to its canonical spelling.

    About 600 entries generated from the JVM's time-zone database, the same
    database ``convert_timezone`` uses, so every name it yields converts.
    """
    jvm = spark.sparkContext._jvm
    names = sorted(str(z) for z in jvm.java.time.ZoneId.getAvailableZoneIds())
    return F.create_map(*[F.lit(x) for n in names for x in (n.lower(), n)])


def known_zone(spark: SparkSession):
    """A station's zone: trimmed, matched ignoring case, canonical spelling;
    NULL when missing or unknown."""
    key = F.lower(F.trim(F.col("timezone"), F.lit(" \t\n\r\f\v")))
    return F.try_element_at(zone_lookup(spark), key)


def zone_column(spark: SparkSession, default_zone: str = schemas.DEFAULT_ZONE):
    """A station's zone, or the default zone when missing or unknown."""
    return F.coalesce(known_zone(spark), F.lit(default_zone))


def station_local_time(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Accepted readings with the wall-clock time of their own station's zone.

    The registry is reduced to one row per coordinate with its station and
    zone, so the readings take part in a single join (broadcast while that
    index is small) and are never shuffled by station.
    """
    acc = R.readings_from_raw(raw).select("partition", "offset", "lat", "lon", "time")
    located = coordinate_index(stations, with_zone=True).withColumnsRenamed({"lat": "_slat", "lon": "_slon"})
    cond = (F.col("lat") == F.col("_slat")) & (F.col("lon") == F.col("_slon"))
    zoned = acc.join(located, cond, "left")
    zone = F.coalesce(F.col("zone"), F.lit(schemas.DEFAULT_ZONE))
    return zoned.select(
        "partition",
        "offset",
        "station_id",
        zone.alias("zone"),
        timefmt.zone_wall_clock(timefmt.parse_utc_minute(F.col("time")), zone).alias("local_time"),
    )


def with_station_names(summary: DataFrame, stations: DataFrame) -> DataFrame:
    """Add id, code, name and zone of the station registered at each row's coordinate.

    Where several are, the smallest id counts.  Rows without a station keep
    NULLs.  The join comes after the summary, so it sees windows, not readings.
    """
    details = ("code", "name", "timezone")
    index = (
        stations.filter(has_coordinate())
        .groupBy("lat", "lon")
        .agg(F.min("station_id").alias("station_id"), F.min_by(F.struct(*details), "station_id").alias("_s"))
    )
    rest = [c for c in summary.columns if c not in ("lat", "lon")]
    return summary.join(index, ["lat", "lon"], "left").select(
        "lat", "lon", "station_id", *[F.col("_s")[c].alias(c) for c in details], *rest)


def tidy_names(names: pd.Series) -> pd.Series:
    """Names in Unicode form NFC with single spaces; Spark has no function for that form."""
    return names.str.normalize("NFC").str.split().str.join(" ")


def consolidate_stations(stations: DataFrame) -> DataFrame:
    """One entry per site from its registrations.

    Rows with equal coordinates are one site; a row that lacks one is a site
    of its own.  Each detail comes from the smallest station id that has it.
    """
    tidy = F.pandas_udf(tidy_names, "string")
    clean = stations.withColumns({
        "name": F.nullif(tidy("name"), F.lit("")), "timezone": known_zone(stations.sparkSession)})
    own = F.when(~has_coordinate(), F.col("station_id"))

    def first(c: str):
        return F.min_by(c, F.when(F.col(c).isNotNull(), F.col("station_id"))).alias(c)

    sites = clean.groupBy("lat", "lon", own.alias("_own")).agg(
        F.min("station_id").alias("station_id"), F.min_by("code", "station_id").alias("code"),
        F.array_sort(F.collect_list("station_id")).alias("merged_ids"),
        *map(first, ("name", "timezone", "elevation_m", "poll_seconds")),
        F.bool_or("active").alias("active"), F.min("created_at").alias("created_at"))
    return sites.select("station_id", "code", "merged_ids", "name", "lat", "lon", "timezone",
                        "elevation_m", "poll_seconds", "active", "created_at")


def merge_near_sites(stations: DataFrame, metres: float = 50.0) -> DataFrame:
    """The site of every registration, named by its smallest station id.

    Registrations at most ``metres`` apart are one site, and so are chains of
    them.  One without valid coordinates is a site of its own.  Only distinct
    coordinates are compared; written to four decimals, a few dozen at most lie
    within 50 metres of another, outside the polar regions.
    """
    places = stored(stations.filter(validation_reason().isNull()).groupBy("lat", "lon").agg(
        F.min("station_id").alias("node")), "places")
    near = places.withColumnsRenamed({"lat": "near_lat", "lon": "near_lon", "node": "near"})
    links = (L.nearby_locations(places, metres / 1000).join(places, ["lat", "lon"])
             .join(near, ["near_lat", "near_lon"]).select("node", "near"))
    sites = places.join(graph.components(links, "node", "near"), "node", "left").select(
        "lat", "lon", F.coalesce("component", "node").alias("site_id"))
    return stations.select("station_id", "code", "lat", "lon").join(sites, ["lat", "lon"], "left").select(
        "station_id", "code", "lat", "lon", F.coalesce("site_id", "station_id").alias("site_id"))


def stale_stations(stations: DataFrame, raw: DataFrame, max_age_hours: int = 24) -> DataFrame:
    """Active, pollable stations with their last accepted reading and a flag
    for those silent for over ``max_age_hours`` before the newest reading."""
    acc = R.readings_from_raw(raw)
    last = acc.groupBy("lat", "lon").agg(F.max("event_time").alias("last_event_time"))
    newest = last.select(F.max("last_event_time")).scalar()
    polled = stations.filter(F.col("active") & validation_reason().isNull()).select(
        "station_id", "code", "lat", "lon"
    )
    joined = polled.join(last, ["lat", "lon"], "left")
    limit = newest - F.make_dt_interval(F.lit(0), F.lit(max_age_hours))
    stale = F.col("last_event_time").isNull() | (F.col("last_event_time") < limit)
    return joined.select("station_id", "code", "last_event_time", F.coalesce(stale, F.lit(True)).alias("stale"))


# Reference SQL (DuckDB dialect) over the registry table ``stations``.
VALIDATE_STATIONS_SQL = """
SELECT station_id, code, lat, lon,
       CASE WHEN lat IS NULL OR lon IS NULL OR isnan(lat) OR isnan(lon) THEN 'no_coordinate'
            WHEN lat NOT BETWEEN -90 AND 90 OR lon NOT BETWEEN -180 AND 180 THEN 'out_of_range'
       END AS reason
FROM stations
"""
