"""Streaming jobs over the raw_messages table, run to completion.

Each function reads ``raw_messages`` of a folder of tables as a stream, runs
its streaming job with an ``availableNow`` trigger (the live jobs use a
20-second processing-time trigger instead), and returns what the job stored,
read back.  Outputs and checkpoints go to a fresh folder under the session's
checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow import schemas, session
from obsflow.operators import serving as S
from obsflow.sinks import aggregate_table
from obsflow.sources import raw_stream, tables
from obsflow.streaming import CATCH_UP
from obsflow.streaming import alerts, control, delivery, delivery_audit, recovery, summary, topic_jobs

# Most records in one backfill micro-batch.  Files are capped at a twelfth of it
# and replayed twelve per trigger, as each file is decoded by one task.
BACKFILL_RECORDS_PER_BATCH = 1_000_000
FILES_PER_TRIGGER = 12


def _topic(spark: SparkSession, folder: str) -> DataFrame:
    """The raw topic table as a stream."""
    return raw_stream.table_stream(spark, folder)


def _without_batch(df: DataFrame) -> DataFrame:
    return df.select(*schemas.AGGREGATE_COLUMNS)


def current_by_key(table: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Newest revision per (keys, window_start) of a keyed revision log."""
    cols = [c for c in table.columns if c not in (*keys, "window_start")]
    newest = table.filter(F.col("batch_id").isNotNull()).groupBy(*keys, "window_start").agg(
        F.max_by(F.struct(*cols), F.col("batch_id")).alias("_r")
    )
    return newest.select(*keys, "window_start", *[F.col("_r").getField(c).alias(c) for c in cols])


def run_summary_to_table(spark: SparkSession, raw: DataFrame, work: str, replace: bool = False) -> str:
    """Run the table sink of the summary to completion; return the table path."""
    table = f"{work}/stream_aggregates"
    q = summary.start_table_sink(
        summary.summary_stream(raw), table, f"{work}/checkpoint-table", CATCH_UP, replace=replace
    )
    control.run_all_to_completion([q])
    return table


def summarise_stream_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """The live job (table sink plus console snapshot), caught up on the topic;
    returns the newest stored revision of every window."""
    session.prepare(spark)
    work = session.work_dir(spark, "summary-job")
    table = f"{work}/stream_aggregates"
    queries = summary.start_summary_job(
        _topic(spark, folder), table, f"{work}/checkpoint-table",
        f"{work}/checkpoint-console", CATCH_UP,
    )
    control.run_all_to_completion(queries)
    return _without_batch(S.current_windows(aggregate_table.read(spark, table)))


def stream_revision_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every window revision the update-mode table sink stored, with batch ids."""
    session.prepare(spark)
    work = session.work_dir(spark, "revision-log")
    table = run_summary_to_table(spark, _topic(spark, folder), work)
    return aggregate_table.read(spark, table)


def restore_windows_from_checkpoint(spark: SparkSession, folder: str) -> DataFrame:
    """The aggregate table rebuilt from the live job's checkpoint alone, as
    after the loss of the job's own table."""
    session.prepare(spark)
    work = session.work_dir(spark, "restore")
    run_summary_to_table(spark, _topic(spark, folder), work)
    restored = f"{work}/restored_aggregates"
    recovery.restore_table(spark, f"{work}/checkpoint-table", restored)
    return _without_batch(aggregate_table.read(spark, restored))


def stream_console_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The complete-mode snapshot after the last micro-batch."""
    session.prepare(spark)
    work = session.work_dir(spark, "snapshot")
    snap = f"{work}/snapshot"
    q = summary.start_snapshot_sink(
        summary.summary_stream(_topic(spark, folder)), f"{work}/checkpoint", CATCH_UP,
        snapshot_path=snap,
    )
    control.run_all_to_completion([q])
    return spark.read.parquet(snap).select(*schemas.AGGREGATE_COLUMNS)


def stream_station_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The per-location live summary; newest stored revision per location and window."""
    session.prepare(spark)
    work = session.work_dir(spark, "station-summary")
    table = f"{work}/station_aggregates"
    keys = ("lat", "lon")
    q = summary.start_table_sink(
        summary.summary_stream(_topic(spark, folder), keys=keys),
        table, f"{work}/checkpoint", CATCH_UP, extra_columns=keys,
    )
    control.run_all_to_completion([q])
    return current_by_key(spark.read.parquet(table), keys).select(
        *keys, *schemas.AGGREGATE_COLUMNS
    )


def raw_stream_tap(spark: SparkSession, folder: str) -> DataFrame:
    """Payload text, partition and offset of every record, via a streaming tap."""
    session.prepare(spark)
    work = session.work_dir(spark, "tap")
    q = topic_jobs.start_raw_tap(_topic(spark, folder), f"{work}/out", f"{work}/checkpoint", CATCH_UP)
    control.run_all_to_completion([q])
    return spark.read.parquet(f"{work}/out").select("payload", "partition", "offset")


_PROCESSED_DDL = (
    "topic STRING, `partition` INT, `offset` BIGINT, time STRING, `interval` INT, temperature DOUBLE, "
    "windspeed DOUBLE, winddirection DOUBLE, is_day INT, weathercode INT, event_time TIMESTAMP_NTZ, "
    "wind_level STRING, day_night STRING, weather_category STRING"
)


def publish_processed_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Processed readings published as JSON records, read back and decoded."""
    session.prepare(spark)
    work = session.work_dir(spark, "processed")
    q = topic_jobs.start_processed_publisher(
        _topic(spark, folder), f"{work}/topic", f"{work}/checkpoint", CATCH_UP
    )
    control.run_all_to_completion([q])
    records = spark.read.parquet(f"{work}/topic")
    parsed = records.select(F.from_json(F.col("value").cast("string"), _PROCESSED_DDL).alias("r"))
    return parsed.select("r.*")


def deliver_live_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The live job with every output, caught up on the topic; returns where
    each raw record was published and why it was rejected, if it was."""
    session.prepare(spark)
    work = session.work_dir(spark, "delivery")
    control.run_all_to_completion(delivery.start_delivery_job(_topic(spark, folder), work, CATCH_UP))

    def published(name: str) -> DataFrame:
        record = F.from_json(F.col("value").cast("string"), "topic STRING, `partition` INT, `offset` BIGINT, reason STRING")
        records = spark.read.schema("key BINARY, value BINARY").parquet(f"{work}/{name}")
        return records.select(record.alias("r")).select(
            "r.topic", "r.partition", "r.offset", F.lit(name).alias("destination"), "r.reason")

    return published("processed").union(published("dead_letter"))


def alert_silent_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Outages of over a day of every active station, as the alert job reports them."""
    session.prepare(spark)
    work = session.work_dir(spark, "silence")
    stations = tables.stations(spark, folder)
    q = alerts.start_silence_alerts(_topic(spark, folder), stations, f"{work}/alerts", f"{work}/checkpoint", CATCH_UP)
    control.run_all_to_completion([q])
    return alerts.current_alerts(spark.read.parquet(f"{work}/alerts"), stations)


def audit_poll_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the observation of each successful poll reached the raw topic."""
    session.prepare(spark)
    work = session.work_dir(spark, "delivery-audit")
    stations, fetches = tables.stations(spark, folder), tables.fetch_responses(spark, folder)
    fetch_stream = raw_stream.table_stream(spark, folder, name="fetch_responses", schema=fetches.schema)
    q = delivery_audit.start_delivery_audit(fetch_stream, _topic(spark, folder), stations, f"{work}/deliveries",
                                            f"{work}/checkpoint", CATCH_UP)
    control.run_all_to_completion([q])
    delivered = spark.read.schema("fetch_id BIGINT, delivered_at TIMESTAMP").parquet(f"{work}/deliveries")
    return delivery_audit.delivery_report(delivery_audit.expected_messages(fetches, stations), delivered)


def archive_raw_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The raw topic landed in day partitions, read back."""
    session.prepare(spark)
    work = session.work_dir(spark, "archive")
    q = topic_jobs.start_archive(_topic(spark, folder), f"{work}/raw", f"{work}/checkpoint", CATCH_UP)
    control.run_all_to_completion([q])
    return spark.read.parquet(f"{work}/raw").select(*raw_stream.ENVELOPE_COLUMNS, "day")


def _archive(spark: SparkSession, folder: str, work: str, records_per_file: int) -> str:
    """The topic archived in files of at most ``records_per_file`` records.

    Spans of time are only about even, so they aim at four fifths of a file:
    a span just above the cap would leave a second, nearly empty one.
    """
    path = f"{work}/raw"
    pieces = -(-tables.raw_messages(spark, folder).count() * 5 // (records_per_file * 4))
    q = topic_jobs.start_archive(
        _topic(spark, folder), path, f"{work}/checkpoint-archive", CATCH_UP,
        max_records_per_file=records_per_file, pieces=pieces,
    )
    control.run_all_to_completion([q])
    return path


def backfill_available_now(spark: SparkSession, folder: str,
                           records_per_batch: int = BACKFILL_RECORDS_PER_BATCH) -> DataFrame:
    """Catch up on the archived backlog in bounded micro-batches, then stop.

    The topic is archived in files of at most a twelfth of
    ``records_per_batch`` records and replayed twelve files per trigger, so no
    micro-batch exceeds that bound.
    """
    session.prepare(spark)
    work = session.work_dir(spark, "backfill")
    per_trigger = min(FILES_PER_TRIGGER, records_per_batch)
    archive = _archive(spark, folder, work, records_per_batch // per_trigger)
    replay = raw_stream.file_stream(spark, archive, max_files_per_trigger=per_trigger)
    table = run_summary_to_table(spark, replay, work)
    return _without_batch(S.current_windows(aggregate_table.read(spark, table)))


def watermarked_window_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Append-mode summary with a 10-minute watermark over the topic in
    arrival order: each window is emitted once, after it closes.

    Watermarks follow arrival order, so the topic is read as it was appended
    rather than replayed from the day-partitioned archive, whose files carry
    no arrival order across days.
    """
    session.prepare(spark)
    work = session.work_dir(spark, "watermarked")
    q = (
        summary.watermarked_summary(_topic(spark, folder))
        .writeStream.format("parquet").outputMode("append")
        .option("path", f"{work}/out").option("checkpointLocation", f"{work}/checkpoint")
        .trigger(**CATCH_UP).start()
    )
    control.run_all_to_completion([q])
    return spark.read.parquet(f"{work}/out").select(*schemas.AGGREGATE_COLUMNS)


def stream_dedupe_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted readings of the topic, in arrival order, without repeated polls."""
    session.prepare(spark)
    work = session.work_dir(spark, "dedupe")
    cols = ("lat", "lon", "time", "event_time", *schemas.READING_FIELDS[1:], "partition", "offset")
    q = (
        summary.deduplicated_readings(_topic(spark, folder)).select(*cols)
        .writeStream.format("parquet").outputMode("append")
        .option("path", f"{work}/out").option("checkpointLocation", f"{work}/checkpoint")
        .trigger(**CATCH_UP).start()
    )
    control.run_all_to_completion([q])
    return spark.read.parquet(f"{work}/out")
