"""The live summary job: raw topic to window revisions in the aggregate table.

* ``summary_stream``: the stateful window aggregate over a raw stream.  No
  watermark by default: a reading of any age revises its window and state is
  kept for every window (``watermarked_summary`` bounds it).
* ``start_table_sink``: update mode; each micro-batch writes one row per
  window it touched, with the window's totals so far and the batch id.
* ``start_snapshot_sink``: complete mode; after each micro-batch the whole
  summary so far is printed (and optionally stored).
* ``start_summary_job``: both sinks from one definition, each with its own
  checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from obsflow import schemas
from obsflow.operators import readings as R
from obsflow.operators import windows as W
from obsflow.sinks import aggregate_table
from obsflow.streaming import LIVE_TRIGGER

#: Most state partitions of a summary without keys.  Its state is one small row
#: per window, about 100,000 a year, but each partition costs a task and a new
#: state file in every micro-batch, however few windows that touches.
STATE_PARTITIONS = 12


def summary_stream(
    raw_stream: DataFrame, minutes: int = schemas.WINDOW_MINUTES, keys: Sequence[str] = ()
) -> DataFrame:
    """Stateful window summary of a raw stream (optionally per key)."""
    return W.window_summary(R.readings_from_raw(raw_stream), minutes, keys)


def start_summary(summary: DataFrame, writer: DataStreamWriter) -> StreamingQuery:
    """Start a sink of the summary, with few state partitions if it has no keys.

    Spark takes their number from the session's shuffle partitions when a query
    first starts and keeps it in the checkpoint; the session's setting stays.
    """
    if tuple(summary.columns) != schemas.AGGREGATE_COLUMNS:
        return writer.start()
    conf, setting = summary.sparkSession.conf, "spark.sql.shuffle.partitions"
    before = conf.get(setting)
    conf.set(setting, str(min(int(before), STATE_PARTITIONS)))
    try:
        return writer.start()
    finally:
        conf.set(setting, before)


def start_table_sink(
    summary: DataFrame,
    table_path: str,
    checkpoint: str,
    trigger: dict = LIVE_TRIGGER,
    replace: bool = False,
    preview_rows: int | None = None,
    name: str | None = None,
    extra_columns: Sequence[str] = (),
    database: Callable[[DataFrame], None] | None = None,
) -> StreamingQuery:
    """Write each micro-batch's revised windows to the aggregate table.

    ``replace`` stores each batch under its id, replacing an earlier write of
    the same id (safe re-runs); otherwise batches are appended.  With
    ``preview_rows`` the batch id and its first rows are printed untruncated.
    ``extra_columns`` keeps grouping keys (such as lat and lon) in front.
    ``database`` is called with the same windows, without batch id.
    """
    spark = summary.sparkSession
    if not extra_columns:
        aggregate_table.create_if_absent(spark, table_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        if preview_rows or database:
            batch.persist()
        if preview_rows:
            print(f"micro-batch {batch_id}")
            batch.show(preview_rows, truncate=False)
        if extra_columns:
            out = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            writer = out.write.mode("overwrite" if replace else "append")
            if replace:
                writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
            writer.parquet(table_path)
        elif replace:
            aggregate_table.replace_batch(batch, table_path, batch_id)
        else:
            aggregate_table.append_batch(batch, table_path, batch_id)
        if database:
            database(batch)
        if preview_rows or database:
            batch.unpersist()

    writer = (
        summary.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    if name:
        writer = writer.queryName(name)
    return start_summary(summary, writer)


def start_snapshot_sink(
    summary: DataFrame,
    checkpoint: str,
    trigger: dict = LIVE_TRIGGER,
    show_rows: int = 20,
    snapshot_path: str | None = None,
) -> StreamingQuery:
    """Complete mode: print the newest ``show_rows`` windows after each micro-batch.

    With ``snapshot_path`` the latest snapshot is also stored there,
    overwriting the previous one.
    """

    def show(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        print(f"summary after micro-batch {batch_id}")
        batch.orderBy(F.desc("window_start")).show(show_rows, truncate=False)
        if snapshot_path:
            batch.write.mode("overwrite").parquet(snapshot_path)
        batch.unpersist()

    writer = (
        summary.writeStream.outputMode("complete")
        .foreachBatch(show)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    return start_summary(summary, writer)


def start_summary_job(
    raw_stream: DataFrame,
    table_path: str,
    table_checkpoint: str,
    console_checkpoint: str,
    trigger: dict = LIVE_TRIGGER,
    preview_rows: int | None = 20,
    snapshot_path: str | None = None,
) -> list[StreamingQuery]:
    """The live job: table sink and console snapshot from one definition."""
    summary = summary_stream(raw_stream)
    table = start_table_sink(summary, table_path, table_checkpoint, trigger, preview_rows=preview_rows)
    console = start_snapshot_sink(summary, console_checkpoint, trigger, snapshot_path=snapshot_path)
    return [table, console]


def watermarked_summary(
    raw_stream: DataFrame,
    delay: str = "10 minutes",
    minutes: int = schemas.WINDOW_MINUTES,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Window summary with bounded lateness, for append mode.

    Watermarks need an instant column, so event time is read as a UTC instant
    (the session is pinned to UTC) and window bounds are turned back into
    zone-less values.  A window is emitted once, after the watermark passes
    its end, and its state is dropped; readings later than that are ignored.
    """
    readings = R.readings_from_raw(raw_stream).withColumn("event_ts", F.col("event_time").cast("timestamp"))
    grouped = readings.withWatermark("event_ts", delay).groupBy(
        F.window("event_ts", f"{minutes} minutes").alias("window"), *keys
    )
    out = W.finish_summary(grouped.agg(*W.window_aggregates()), keys)
    return out.withColumns(
        {
            "window_start": F.col("window_start").cast("timestamp_ntz"),
            "window_end": F.col("window_end").cast("timestamp_ntz"),
        }
    )


def deduplicated_readings(raw_stream: DataFrame, delay: str = "2 hours") -> DataFrame:
    """Accepted readings without repeated polls, with bounded state.

    A repeated poll has the same location and observation time; one of those
    in the first micro-batch that has any is kept, and state for an observation is dropped once the
    watermark on event time passes it by ``delay``.
    """
    readings = R.readings_from_raw(raw_stream).withColumn("event_ts", F.col("event_time").cast("timestamp"))
    return readings.withWatermark("event_ts", delay).dropDuplicatesWithinWatermark(["lat", "lon", "time"])
