"""The weather last known for a station just before each poll."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsflow.functions import timefmt
from obsflow.operators import fetches as FX
from obsflow.operators import stations as ST
from obsflow.operators.locations import LOCATION
from obsflow.operators.readings import ARRIVAL_ORDER

#: Newest observation first, then the last to arrive.
_ORDER = ("event_time", *ARRIVAL_ORDER)
_VALUES = ("time", "temperature", "windspeed")


def last_known_at_poll(fetches: DataFrame, readings: DataFrame, stations: DataFrame, minutes: int = 60) -> DataFrame:
    """Every fetch with the newest reading of its station that had arrived before it.

    Arrival times are cut into slots of ``minutes``.  A poll looks back within
    its own slot, and takes the best of all earlier slots from a summary of one
    row per slot, so no task sorts all the readings of a busy station.
    """
    places = stations.filter(ST.has_coordinate()).groupBy("station_id").agg(F.first(F.struct(*LOCATION)).alias("_p"))
    polls = (FX.with_success(fetches).join(places, "station_id", "left")
             .select("fetch_id", "station_id", "requested_at", (~F.col("succeeded")).alias("failed"), "_p.*"))

    def slot(at: str):
        return F.floor(timefmt.instant_micros(F.col(at)) / (minutes * 60_000_000)).alias("_slot")

    known = F.struct(*_ORDER, *_VALUES)
    arrived = readings.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        *LOCATION, slot("timestamp"), F.col("timestamp").alias("_at"), known.alias("_r"))
    key = [*LOCATION, "_slot"]
    asked = polls.filter(F.col("lat").isNotNull()).select(
        *LOCATION, slot("requested_at"), F.col("requested_at").alias("_at"),
        F.struct("fetch_id", "station_id", "requested_at", "failed").alias("_q"))
    events = arrived.unionByName(asked, allowMissingColumns=True)
    # At the same instant a poll comes first: it knows only what came before.
    earlier = Window.partitionBy(*key).orderBy("_at", F.col("_q").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    here = events.withColumn("_here", F.max("_r").over(earlier)).filter(F.col("_q").isNotNull())
    slots = events.groupBy(*key).agg(F.max("_r").alias("_r"))
    before = Window.partitionBy(*LOCATION).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = slots.select(*key, F.max("_r").over(before).alias("_before"))
    found = here.join(carried, key).select("_q.*", F.greatest("_here", "_before").alias("_k"))
    unplaced = polls.filter(F.col("lat").isNull()).select(
        "fetch_id", "station_id", "requested_at", "failed", F.lit(None).cast(found.schema["_k"].dataType).alias("_k"))
    observed = timefmt.epoch_micros_utc(timefmt.parse_utc_minute(F.col("_k.time")))
    return found.union(unplaced).select(
        "fetch_id", "station_id", "requested_at", "failed", *[F.col(f"_k.{c}").alias(c) for c in _VALUES],
        ((timefmt.instant_micros(F.col("requested_at")) - observed) / 1e6).alias("age_s"))
