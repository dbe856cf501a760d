"""Climate views over many readings: totals at every level, stored daily summaries, gap-free series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsflow import schemas
from obsflow.operators import readings as R
from obsflow.operators import stations as ST
from obsflow.operators.locations import LOCATION

#: Accuracy of stored sketches: about 0.8% for counts, 0.4% of the ranks for quantiles.
COUNT_BITS, RANK_SIZE = 14, 800


def _located() -> Column:
    return F.col("lat").isNotNull() & F.col("lon").isNotNull()


def _finite(name: str) -> Column:
    return F.col(name).isNotNull() & ~F.isnan(name) & (F.abs(name) < float("inf"))


def climate_report(distinct: DataFrame, stations: DataFrame) -> DataFrame:
    """Temperature and wind per station, zone and the whole network, by day and by month.

    Readings outside the physical ranges or without a coordinate are left out.
    Readings are reduced to one row per location and day first, so the
    registry joins and all six levels are made from those.
    """
    clean = distinct.filter(_located() & (F.size(R.violations()) == 0))
    daily = clean.groupBy(*LOCATION, F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.min("temperature").alias("low"), F.sum("temperature").alias("total"),
        F.max("temperature").alias("high"), F.max("windspeed").alias("wind"))
    index = ST.coordinate_index(stations, with_zone=True)
    placed = daily.join(index, list(LOCATION), "left").select(
        "station_id", F.coalesce("zone", F.lit(schemas.DEFAULT_ZONE)).alias("zone"), "day",
        F.trunc("day", "month").alias("month"), "n", "low", "total", "high", "wind")
    levels = [[*place, period] for place in (("station_id", "zone"), ("zone",), ()) for period in ("day", "month")]
    place = (F.when(F.grouping("zone") == 1, "network").when(F.grouping("station_id") == 1, "zone")
             .otherwise("station"))
    month = F.grouping("day") == 1
    return placed.groupingSets(levels, "station_id", "zone", "day", "month").agg(
        place.alias("place"), F.when(month, "month").otherwise("day").alias("period"),
        F.sum("n").alias("readings"), F.min("low").alias("min_temperature"),
        (F.sum("total") / F.sum("n")).alias("avg_temperature"), F.max("high").alias("max_temperature"),
        F.max("wind").alias("max_windspeed"),
    ).select("place", "period", "station_id", "zone", F.coalesce("day", "month").alias("period_start"), "readings",
             "min_temperature", "avg_temperature", "max_temperature", "max_windspeed")


def daily_sketches(readings: DataFrame) -> DataFrame:
    """One row of bounded size per day: readings, and sketches of locations and temperatures.

    Rows of any days merge into the statistics of that span.
    """
    return readings.filter(_located() & _finite("temperature")).groupBy(F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.hll_sketch_agg(F.xxhash64(*LOCATION), F.lit(COUNT_BITS)).alias("locations"),
        F.kll_sketch_agg_double("temperature", F.lit(RANK_SIZE)).alias("temperatures"))


def span_statistics(daily: DataFrame, *span: Column | str) -> DataFrame:
    """Readings, locations and temperature quantiles per ``span`` of days, from stored ``daily_sketches``."""
    merged = daily.groupBy(*span).agg(
        F.sum("readings").alias("readings"), F.hll_union_agg("locations").alias("_l"),
        F.kll_merge_agg_double("temperatures").alias("_t"))
    spans = [c for c in merged.columns if c not in ("readings", "_l", "_t")]
    return merged.select(*spans, "readings", F.hll_sketch_estimate("_l").alias("locations"), *[
        F.kll_sketch_get_quantile_double("_t", F.lit(q)).alias(name)
        for name, q in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95))])


def period_statistics(daily: DataFrame) -> DataFrame:
    """``span_statistics`` of every calendar week (from Monday) and month."""
    periods = F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("start_day"))
                        for p in ("week", "month")])
    return span_statistics(daily.select("*", F.inline(periods)), "period", "start_day")


def fill_hourly_gaps(distinct: DataFrame, max_hours: int = 6) -> DataFrame:
    """Hourly mean temperature per location; hours missing between two at most ``max_hours`` apart are filled in.

    Filled values lie on the line between both neighbours.  Longer outages stay
    open.  A location holds one row per hour here, however often it is polled.
    """
    hourly = (distinct.filter(_located() & _finite("temperature"))
              .groupBy(*LOCATION, F.window("event_time", "1 hour").alias("_w"))
              .agg(F.avg("temperature").alias("temperature"))
              .select(*LOCATION, F.col("_w.start").alias("hour"), "temperature"))
    before = Window.partitionBy(*LOCATION).orderBy("hour")
    apart = F.timestamp_diff("HOUR", F.lag("hour").over(before), F.col("hour"))
    known = hourly.withColumns({"_apart": apart, "_before": F.lag("temperature").over(before)})
    bridged = F.when(F.col("_apart").between(2, max_hours), F.col("_apart")).otherwise(1)
    steps = known.withColumn("_back", F.explode(F.sequence(F.lit(0), (bridged - 1).cast("int"))))
    share = F.col("_back") / F.col("_apart")
    line = F.col("temperature") + (F.col("_before") - F.col("temperature")) * share
    between = F.greatest(F.least("temperature", "_before"), F.least(F.greatest("temperature", "_before"), line))
    filled = F.col("_back") > 0
    return steps.select(
        *LOCATION, (F.col("hour") - F.make_dt_interval(hours=F.col("_back"))).alias("hour"),
        F.when(filled, between).otherwise(F.col("temperature")).alias("temperature"), filled.alias("filled"))
