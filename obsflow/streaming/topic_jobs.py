"""Streaming jobs that copy or transform the raw topic record by record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from obsflow import schemas
from obsflow.operators import quality as Q
from obsflow.operators import readings as R
from obsflow.operators import topic as TP
from obsflow.sinks import topic_folder
from obsflow.streaming import LIVE_TRIGGER

PROCESSED_COLUMNS = (
    "topic", "partition", "offset", *schemas.READING_FIELDS, "event_time",
    "wind_level", "day_night", "weather_category",
)


def _to_folder(df: DataFrame, path: str, checkpoint: str, trigger: dict, partition_by=None,
               max_records_per_file: int | None = None) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    return writer.start()


def utc_day(ts_col: str = "timestamp"):
    """UTC calendar date of an instant, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts_col)) / F.lit(86_400_000_000)).cast("int"))


def start_archive(raw_stream: DataFrame, path: str, checkpoint: str, trigger: dict = LIVE_TRIGGER,
                  max_records_per_file: int | None = None, pieces: int | None = None) -> StreamingQuery:
    """Land the raw topic unchanged in Parquet partitioned by UTC day.

    The file sink commits each batch's files in its metadata log, so a restart
    from the checkpoint neither loses nor repeats rows for readers of the
    folder.  ``max_records_per_file`` bounds file sizes, which also bounds
    replay batches read back with ``maxFilesPerTrigger``.  With ``pieces``,
    each micro-batch is first dealt into so many even spans of time, since a
    task that holds records of every day writes a small file for each.
    """
    if pieces:
        raw_stream = raw_stream.repartitionByRange(pieces, *R.ARRIVAL_ORDER)
    return _to_folder(raw_stream.withColumn("day", utc_day()), path, checkpoint, trigger,
                      partition_by=["day"], max_records_per_file=max_records_per_file)


def start_raw_tap(raw_stream: DataFrame, path: str, checkpoint: str, trigger: dict = LIVE_TRIGGER) -> StreamingQuery:
    """Payload text, partition and offset of every record; nothing is parsed."""
    return _to_folder(TP.raw_tap(raw_stream), path, checkpoint, trigger)


def processed_readings(raw_stream: DataFrame) -> DataFrame:
    """Accepted, timed and labelled readings, one per accepted record."""
    return R.label_readings(R.readings_from_raw(raw_stream)).select(*PROCESSED_COLUMNS)


def start_processed_publisher(raw_stream: DataFrame, path: str, checkpoint: str,
                              trigger: dict = LIVE_TRIGGER) -> StreamingQuery:
    """Publish processed readings as JSON records (NULLs written out)."""
    return _to_folder(topic_folder.as_records(processed_readings(raw_stream)), path, checkpoint, trigger)


def start_dead_letter_publisher(raw_stream: DataFrame, path: str, checkpoint: str,
                                trigger: dict = LIVE_TRIGGER) -> StreamingQuery:
    """Publish rejected records as JSON records with their payload and reason."""
    return _to_folder(topic_folder.as_records(Q.dead_letters(raw_stream)), path, checkpoint, trigger)


def start_kafka_publisher(records: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str,
                          trigger: dict = LIVE_TRIGGER) -> StreamingQuery:
    """Publish a stream of ``key, value`` records to a Kafka topic (needs the connector)."""
    return (
        records.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
