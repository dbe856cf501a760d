"""Alerts for stations that stop reporting.

Each watched station keeps its unbroken reporting periods as state, and a timer
that fires when the newest reading of any station is over a day later than the
station's own last one.  So the alert comes while the station is silent.  The
job writes a log of changes: a late reading may shift an outage, split it or
prove that there was none.  ``current_alerts`` gives the state of the log.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from obsflow.functions import timefmt
from obsflow.operators import readings as R
from obsflow.operators import stations as ST
from obsflow.streaming import LIVE_TRIGGER

SILENT_HOURS = 24
MINUTE_MS = 60_000

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"

#: Times are minutes since 1970 on the event clock.
CHANGES = "station_id long, silent_since long, resumed_at long, withdrawn boolean, version long"

Period = tuple[int, int]


def merged(periods: list[Period], times: list[int], limit: int) -> list[Period]:
    """Reporting periods after more readings; those at most ``limit`` apart become one."""
    out: list[Period] = []
    for first, last in sorted([*periods, *((t, t) for t in times)]):
        if out and first - out[-1][1] <= limit:
            out[-1] = (out[-1][0], max(out[-1][1], last))
        else:
            out.append((first, last))
    return out


def outages(periods: list[Period], silent: bool) -> dict[int, int | None]:
    """When each outage began and ended; ``silent`` tells that the last one still lasts."""
    found: dict[int, int | None] = {last: first for (_, last), (first, _) in zip(periods, periods[1:])}
    if silent and periods:
        found[periods[-1][1]] = None
    return found


class SilenceWatch(StatefulProcessor):
    """Raises, corrects and closes the alerts of one station."""

    def __init__(self, limit_minutes: int) -> None:
        self.limit = limit_minutes

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState(
            "periods", "first array<bigint>, last array<bigint>, silent boolean, version bigint")

    def _move(self, station: int, periods: list[Period], silent: bool) -> Iterator[Row]:
        """Store the new state and report how the outages differ from the old one's."""
        stored = self.state.get()
        first, last, was_silent, version = stored if stored else ([], [], False, 0)
        before, now = outages(list(zip(first, last)), was_silent), outages(periods, silent)
        self.state.update(([p[0] for p in periods], [p[1] for p in periods], silent, version + 1))
        if not stored:  # tells a station that reported from one that never did
            yield Row(station_id=station, silent_since=None, resumed_at=None, withdrawn=True, version=0)
        for since in before.keys() - now.keys():
            yield Row(station_id=station, silent_since=since, resumed_at=None, withdrawn=True, version=version + 1)
        for since, resumed in now.items():
            if since not in before or before[since] != resumed:
                yield Row(station_id=station, silent_since=since, resumed_at=resumed, withdrawn=False,
                          version=version + 1)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        stored = self.state.get()
        periods = merged(list(zip(stored[0], stored[1])) if stored else [], list({r.at for r in rows}), self.limit)
        due = (periods[-1][1] + self.limit) * MINUTE_MS + 1
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        silent = timerValues.getCurrentWatermarkInMs() >= due
        if not silent:
            self.handle.registerTimer(due)
        return self._move(key[0], periods, silent)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        stored = self.state.get()
        return self._move(key[0], list(zip(stored[0], stored[1])), True)

    def close(self) -> None:
        """State and timers live in the query's checkpoint."""


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leave out repeated polls before the shuffle, so that a busy station sends few rows."""
    for batch in batches:
        yield from pa.Table.from_batches([batch]).group_by(batch.schema.names).aggregate([]).to_batches()


def silence_changes(raw_stream: DataFrame, stations: DataFrame, hours: int = SILENT_HOURS) -> DataFrame:
    """The change log as a stream: one row per alert raised, corrected, closed or withdrawn."""
    at = F.floor(timefmt.epoch_micros_utc(F.col("event_time")) / 60_000_000)
    clock = R.readings_from_raw(raw_stream).select(
        "lat", "lon", at.alias("at"), F.col("event_time").cast("timestamp").alias("clock")).withWatermark("clock", "0 seconds")
    # All readings drive the clock, also those of no station; the generator keeps
    # filters above it.  Without the clock's column no reading is too late.
    readings = clock.select(F.inline(F.array(F.struct("lat", "lon", "at"))))
    watched = ST.pollable(stations).select("station_id", "lat", "lon")
    seen = (readings.join(watched, ["lat", "lon"]).select("station_id", "at")
            .mapInArrow(_distinct, "station_id long, at long"))
    return seen.groupBy("station_id").transformWithState(
        SilenceWatch(hours * 60), CHANGES, outputMode="Append", timeMode="EventTime")


def start_silence_alerts(raw_stream: DataFrame, stations: DataFrame, path: str, checkpoint: str,
                         trigger: dict = LIVE_TRIGGER, hours: int = SILENT_HOURS) -> StreamingQuery:
    """Append the alert log of the active stations with valid coordinates to ``path``."""
    spark = raw_stream.sparkSession
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)  # timers need it; the query keeps the setting it starts with
    try:
        return (silence_changes(raw_stream, stations, hours).writeStream.format("parquet").option("path", path)
                .option("checkpointLocation", checkpoint).trigger(**trigger).start())
    finally:
        spark.conf.set(PROVIDER, before)


def current_alerts(changes: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per watched station and outage: ``station_id, code, silent_since, resumed_at``.

    ``resumed_at`` is NULL while the station is silent.  A station that never
    reported has one row with both times NULL.
    """
    newest = changes.groupBy("station_id", "silent_since").agg(
        F.max_by(F.struct("resumed_at", "withdrawn"), "version").alias("r"))
    told = newest.select("station_id", "silent_since", "r.*", F.lit(True).alias("reported"))

    def clock(minutes: str):
        since = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        return (since + F.make_dt_interval(mins=F.col(minutes).cast("int"))).alias(minutes)

    return (ST.pollable(stations).join(told, "station_id", "left")
            .filter(F.col("reported").isNull() | ~F.col("withdrawn"))
            .select("station_id", "code", clock("silent_since"), clock("resumed_at")))
