"""Batch jobs over the telemetry tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow import schemas, session
from obsflow.operators import climate as C
from obsflow.operators import fetches as FX
from obsflow.operators import last_known as K
from obsflow.operators import locations as L
from obsflow.operators import mending
from obsflow.operators import models as M
from obsflow.operators import quality as Q
from obsflow.operators import readings as R
from obsflow.operators import revisions as V
from obsflow.operators import serving as S
from obsflow.operators import stations as ST
from obsflow.operators import topic as TP
from obsflow.operators import windows as W
from obsflow.sinks import aggregate_table, topic_folder
from obsflow.sources import tables


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    return tables.raw_messages(spark, folder)


def _accepted(spark: SparkSession, folder: str) -> DataFrame:
    return R.readings_from_raw(_raw(spark, folder))


def _aggs(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    return tables.stream_aggregates(spark, folder)


# --- the main summary --------------------------------------------------------

def summarise_raw_messages(spark: SparkSession, folder: str) -> DataFrame:
    """5-minute weather summary of every raw message (the main job, batch form)."""
    return W.window_summary(_accepted(spark, folder))


def hourly_window_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The main summary with hour-wide windows."""
    return W.window_summary(_accepted(spark, folder), minutes=60)


# --- decoding stages ---------------------------------------------------------

def decode_readings(spark: SparkSession, folder: str) -> DataFrame:
    return Q.decoded_readings(_raw(spark, folder))


def drop_malformed(spark: SparkSession, folder: str) -> DataFrame:
    return Q.well_formed(_raw(spark, folder))


def required_fields(spark: SparkSession, folder: str) -> DataFrame:
    return Q.with_required(_raw(spark, folder))


def local_event_time(spark: SparkSession, folder: str) -> DataFrame:
    return Q.timed(_raw(spark, folder))


# --- quality -----------------------------------------------------------------

def dead_letter_messages(spark: SparkSession, folder: str) -> DataFrame:
    return Q.dead_letters(_raw(spark, folder))


def reject_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    return Q.reject_reason_counts(_raw(spark, folder))


def range_violations(spark: SparkSession, folder: str) -> DataFrame:
    return Q.range_violations(_raw(spark, folder))


# --- serving -----------------------------------------------------------------

def serve_latest(spark: SparkSession, folder: str) -> DataFrame:
    return S.latest(_aggs(spark, folder))


def serve_history(spark: SparkSession, folder: str) -> DataFrame:
    return S.history(_aggs(spark, folder))


def current_windows(spark: SparkSession, folder: str) -> DataFrame:
    return S.current_windows(_aggs(spark, folder))


def current_history(spark: SparkSession, folder: str) -> DataFrame:
    return S.current_history(_aggs(spark, folder))


def window_revision_counts(spark: SparkSession, folder: str) -> DataFrame:
    return V.window_revision_counts(_aggs(spark, folder))


def replayed_batches(spark: SparkSession, folder: str) -> DataFrame:
    return V.replayed_batches(_aggs(spark, folder))


def reconcile_stored_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Stored windows checked against the summary of the raw topic."""
    return V.reconcile(summarise_raw_messages(spark, folder), current_windows(spark, folder))


def repair_aggregate_table(spark: SparkSession, folder: str) -> DataFrame:
    """The aggregate table brought back in line with the raw topic, as its
    readers see it once the repaired version is complete."""
    expected = session.stored(summarise_raw_messages(spark, folder), "windows")
    root = f"{session.work_dir(spark, 'repair')}/stream_aggregates"
    aggregate_table.write_version(tables.stream_aggregates(spark, folder), root)
    aggregate_table.write_version(V.repaired(aggregate_table.current_version(spark, root), expected), root)
    return aggregate_table.current_version(spark, root)


# --- locations ---------------------------------------------------------------

def station_window_summary(spark: SparkSession, folder: str) -> DataFrame:
    return L.station_window_summary(_accepted(spark, folder))


def distinct_readings(spark: SparkSession, folder: str) -> DataFrame:
    d = L.distinct_readings(_accepted(spark, folder))
    return d.select(
        "lat", "lon", "time", "event_time", *schemas.READING_FIELDS[1:], "partition", "offset"
    )


def distinct_station_window_summary(spark: SparkSession, folder: str) -> DataFrame:
    return L.distinct_station_window_summary(_accepted(spark, folder))


def latest_windows_per_station(spark: SparkSession, folder: str) -> DataFrame:
    return L.latest_windows_per_station(L.station_window_summary(_accepted(spark, folder)))


def latest_reading_per_station(spark: SparkSession, folder: str) -> DataFrame:
    return L.latest_reading_per_station(_accepted(spark, folder))


def station_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    return L.station_daily_summary(_accepted(spark, folder))


def station_reporting_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return L.station_reporting_sessions(L.distinct_readings(_accepted(spark, folder)))


def named_station_window_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The per-location summary with the station's code, name and zone."""
    return ST.with_station_names(station_window_summary(spark, folder), tables.stations(spark, folder))


def observation_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Observations that jumped from the one before, to find sensor faults."""
    return L.observation_jumps(L.distinct_readings(_accepted(spark, folder)))


def neighbour_temperature_check(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly temperatures beside those measured within 100 km, to expose faulty sensors."""
    hourly = L.hourly_temperatures(L.distinct_readings(_accepted(spark, folder)))
    return L.neighbour_temperatures(session.stored(hourly, "hourly"))


def arrival_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return L.arrival_lag_quantiles(_accepted(spark, folder))


def late_arrival_share(spark: SparkSession, folder: str) -> DataFrame:
    return L.late_arrival_share(_accepted(spark, folder))


def repeat_poll_profile(spark: SparkSession, folder: str) -> DataFrame:
    return L.repeat_poll_profile(_accepted(spark, folder))


def approx_active_stations(spark: SparkSession, folder: str) -> DataFrame:
    return L.approx_active_locations(_accepted(spark, folder))


# --- topic audits ------------------------------------------------------------

def offset_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    return TP.offset_gap_report(_raw(spark, folder))


def duplicate_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    return TP.duplicate_delivery_report(_raw(spark, folder))


def payload_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    return TP.payload_key_profile(_raw(spark, folder))


# --- stations and fetches ----------------------------------------------------

def validate_stations(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    return ST.validate_stations(tables.stations(spark, folder))


def resolve_station(spark: SparkSession, folder: str) -> DataFrame:
    return ST.resolve_station(_raw(spark, folder), tables.stations(spark, folder))


def station_local_time(spark: SparkSession, folder: str) -> DataFrame:
    return ST.station_local_time(_raw(spark, folder), tables.stations(spark, folder))


def stale_stations(spark: SparkSession, folder: str) -> DataFrame:
    return ST.stale_stations(tables.stations(spark, folder), _raw(spark, folder))


def fetch_failure_rates(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    return FX.fetch_failure_rates(tables.fetch_responses(spark, folder))


def station_poll_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Polls made against polls expected, per station and day."""
    session.prepare(spark)
    return FX.station_poll_coverage(tables.fetch_responses(spark, folder), tables.stations(spark, folder))


def consolidate_stations(spark: SparkSession, folder: str) -> DataFrame:
    """A clean registry with one entry per site."""
    session.prepare(spark)
    return ST.consolidate_stations(tables.stations(spark, folder))


def merge_near_sites(spark: SparkSession, folder: str) -> DataFrame:
    """The site of every registration; registrations within 50 m of each other, also in chains, are one."""
    session.prepare(spark)
    return ST.merge_near_sites(tables.stations(spark, folder))


def fetch_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    return FX.fetch_latency_quantiles(tables.fetch_responses(spark, folder))


def ingest_observations(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    return FX.ingest_observations(tables.fetch_responses(spark, folder), tables.stations(spark, folder))


def last_known_at_poll(spark: SparkSession, folder: str) -> DataFrame:
    """Each poll with the newest weather known for its station just before it."""
    return K.last_known_at_poll(tables.fetch_responses(spark, folder), _accepted(spark, folder),
                                tables.stations(spark, folder))


def climate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Temperature and wind from a station's day up to the network's month."""
    return C.climate_report(L.distinct_readings(_accepted(spark, folder)), tables.stations(spark, folder))


def period_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Weeks and months answered from stored daily summaries alone."""
    return C.period_statistics(session.stored(C.daily_sketches(_accepted(spark, folder)), "daily-sketches"))


def fill_hourly_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly temperatures per location with short gaps bridged."""
    return C.fill_hourly_gaps(L.distinct_readings(_accepted(spark, folder)))


# --- publishing steps ---------------------------------------------------------

def _published(spark: SparkSession, name: str, records: DataFrame) -> DataFrame:
    """Write records to a fresh topic-shaped folder and read them back."""
    path = f"{session.work_dir(spark, name)}/topic"
    topic_folder.write_folder(records, path)
    return spark.read.parquet(path)


_DEAD_LETTER_DDL = "topic STRING, `partition` INT, `offset` BIGINT, payload STRING, reason STRING"


def dead_letter_messages_published(spark: SparkSession, folder: str) -> DataFrame:
    """Dead letters published as UTF-8 JSON records, read back and decoded."""
    letters = Q.dead_letters(_raw(spark, folder))
    back = _published(spark, "dead-letters", topic_folder.as_records(letters))
    return back.select(F.from_json(F.col("value").cast("string"), _DEAD_LETTER_DDL).alias("r")).select("r.*")


def recover_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected messages that could be mended, sent back to the raw topic.

    The others are written as dead letters.
    """
    judged = session.stored(mending.mend_rejected(_raw(spark, folder)), "mended")
    mended = F.col("mended").isNotNull()
    _published(spark, "returned", judged.filter(mended).select("key", F.col("mended").alias("value")))
    _published(spark, "dead-letters", topic_folder.as_records(
        judged.filter(~mended).select("topic", "partition", "offset", "payload", "reason")))
    return judged.filter(mended).select("topic", "partition", "offset", *mending.MENDED)


def validate_stations_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Validation of every station; stations with a reason are also written to
    a quarantine table."""
    session.prepare(spark)
    checked = ST.validate_stations(tables.stations(spark, folder))
    path = f"{session.work_dir(spark, 'quarantine')}/stations"
    ST.quarantined(tables.stations(spark, folder)).write.mode("append").parquet(path)
    return checked


def ingest_observations_published(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of successful fetches published unkeyed to a topic folder, then
    read back and decoded; each row carries its fetch and station id."""
    session.prepare(spark)
    msgs = FX.build_messages(tables.fetch_responses(spark, folder), tables.stations(spark, folder))
    return FX.read_observations(_published(spark, "ingest", FX.as_topic(msgs)))


def aggregate_table_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Create the aggregate table if absent, append the stored summary rows,
    read the table back."""
    session.prepare(spark)
    path = f"{session.work_dir(spark, 'aggregate-table')}/stream_aggregates"
    aggregate_table.create_if_absent(spark, path)
    aggregate_table.append_rows(tables.stream_aggregates(spark, folder), path)
    return aggregate_table.read(spark, path)


# --- models -------------------------------------------------------------------

def reading_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted readings scored against each location's hour-of-day profile,
    fitted on distinct observations so repeated polls do not weigh more."""
    acc = session.stored(_accepted(spark, folder).drop("key", "value"), "readings")
    profile = M.hourly_profile(L.distinct_readings(acc))
    return M.anomaly_scores(acc, profile)


def temperature_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next hour of 5-minute mean temperatures per location, from its
    per-location window summaries."""
    return M.temperature_forecast(L.distinct_station_window_summary(_accepted(spark, folder)))


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """How well the last week's temperatures could have been forecast, per location."""
    summary = L.distinct_station_window_summary(_accepted(spark, folder))
    return M.forecast_backtest(session.stored(summary, "windows"))
