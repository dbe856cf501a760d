"""Streaming jobs: stream equals batch, revisions, late data, restarts."""

import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from obsflow import schemas
from obsflow.operators import serving as S
from obsflow.operators import windows as W
from obsflow.operators import readings as R
from obsflow.plans import streams
from obsflow.sinks import aggregate_table
from obsflow.sources import raw_stream, tables
from obsflow.streaming import CATCH_UP, control, summary, topic_jobs
from tests.helpers import assert_same_rows

ARROW_ENVELOPE = pa.schema([
    ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
    ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32()),
])


def _write_batches(folder, batches):
    """One Parquet file per intended micro-batch, with increasing file times."""
    os.makedirs(folder, exist_ok=True)
    offset = 0
    base = time.time() - 1000
    for i, payloads in enumerate(batches):
        rows = []
        for p in payloads:
            rows.append({"key": None, "value": p.encode(), "topic": "t", "partition": 0, "offset": offset,
                         "timestamp": offset * 1_000_000, "timestampType": 0})
            offset += 1
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, ARROW_ENVELOPE), path)
        os.utime(path, (base + i * 10, base + i * 10))


def _msg(hhmm_utc, value):
    return f'{{"time": "2026-02-01T{hhmm_utc}", "temperature": {value}, "windspeed": 1}}'


SCENARIO = [[_msg("01:01", 1)], [_msg("01:02", 3)], [_msg("05:00", 5)], [_msg("05:01", 5)], [_msg("01:00", 8)]]


def test_update_mode_revisions_and_late_data(spark):
    work = tempfile.mkdtemp(prefix="run-")
    _write_batches(f"{work}/in", SCENARIO)
    stream = raw_stream.file_stream(spark, f"{work}/in", max_files_per_trigger=1)
    q = summary.start_table_sink(summary.summary_stream(stream), f"{work}/table", f"{work}/ck", CATCH_UP)
    control.run_all_to_completion([q])
    log = aggregate_table.read(spark, f"{work}/table").orderBy("batch_id").collect()
    got = [(r.batch_id, r.window_start.strftime("%H:%M"), r.avg_temperature) for r in log]
    assert got == [(0, "08:00", 1.0), (1, "08:00", 2.0), (2, "12:00", 5.0), (3, "12:00", 5.0), (4, "08:00", 4.0)]


def test_watermark_closes_windows_and_drops_late_rows(spark):
    work = tempfile.mkdtemp(prefix="run-")
    _write_batches(f"{work}/in", SCENARIO)
    stream = raw_stream.file_stream(spark, f"{work}/in", max_files_per_trigger=1)
    q = (summary.watermarked_summary(stream).writeStream.format("memory").queryName("wm_out")
         .outputMode("append").option("checkpointLocation", f"{work}/ck").trigger(**CATCH_UP).start())
    control.run_all_to_completion([q])
    rows = spark.table("wm_out").collect()
    assert [(r.window_start.strftime("%H:%M"), r.avg_temperature) for r in rows] == [("08:00", 2.0)]


def test_stream_equals_batch(spark, odd):
    work = tempfile.mkdtemp(prefix="run-")
    table = f"{work}/table"
    q = summary.start_table_sink(summary.summary_stream(raw_stream.table_stream(spark, odd)), table, f"{work}/ck", CATCH_UP)
    control.run_all_to_completion([q])
    current = S.current_windows(aggregate_table.read(spark, table)).select(*schemas.AGGREGATE_COLUMNS)
    batch = W.window_summary(R.readings_from_raw(tables.raw_messages(spark, odd)))
    assert_same_rows(current.collect(), batch.collect())


def test_bounded_batches_and_restart(spark, sf0001):
    work = tempfile.mkdtemp(prefix="run-")
    archive = f"{work}/raw"
    q = topic_jobs.start_archive(raw_stream.table_stream(spark, sf0001), archive, f"{work}/ck-a", CATCH_UP,
                                 max_records_per_file=100)
    control.run_all_to_completion([q])
    landed = spark.read.parquet(archive)
    src = tables.raw_messages(spark, sf0001)
    assert landed.drop("day").exceptAll(src).count() == 0 and src.exceptAll(landed.drop("day")).count() == 0
    # a second run from the same checkpoint adds nothing
    q = topic_jobs.start_archive(raw_stream.table_stream(spark, sf0001), archive, f"{work}/ck-a", CATCH_UP)
    control.run_all_to_completion([q])
    assert spark.read.parquet(archive).count() == src.count()

    replay = raw_stream.file_stream(spark, archive, max_files_per_trigger=1)
    q = summary.start_table_sink(summary.summary_stream(replay), f"{work}/table", f"{work}/ck-s", CATCH_UP,
                                 replace=True)
    control.run_all_to_completion([q])
    sizes = [p["numInputRows"] for p in q.recentProgress]
    assert len(sizes) > 1 and max(sizes) <= 100
    stored = aggregate_table.read(spark, f"{work}/table")
    assert stored.groupBy("window_start", "batch_id").count().filter("count > 1").count() == 0
    current = S.current_windows(stored).select(*schemas.AGGREGATE_COLUMNS)
    assert_same_rows(current.collect(), W.window_summary(R.readings_from_raw(src)).collect())


def test_backfill_of_a_scattered_topic_takes_few_batches(spark, sf0001):
    work = tempfile.mkdtemp(prefix="run-")
    src = tables.raw_messages(spark, sf0001)
    src.repartition(8).write.parquet(f"{work}/raw_messages.parquet")
    records, days = src.count(), src.select(topic_jobs.utc_day()).distinct().count()
    archive = spark.read.parquet(streams._archive(spark, work, work, 100))
    files = [r["count"] for r in archive.groupBy(F.input_file_name()).count().collect()]
    assert sum(files) == records and max(files) <= 100
    assert len(files) <= days + 2 * records / 100
    stored = streams.backfill_available_now(spark, work, records_per_batch=1200)
    assert_same_rows(stored.collect(), W.window_summary(R.readings_from_raw(src)).collect())


def test_summary_keeps_few_state_partitions(spark, sf0001):
    work = tempfile.mkdtemp(prefix="run-")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        windows = summary.summary_stream(raw_stream.table_stream(spark, sf0001))
        summary.start_table_sink(windows, f"{work}/table", f"{work}/ck", CATCH_UP).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    partitions = [name for name in os.listdir(f"{work}/ck/state/0") if name.isdigit()]
    assert len(partitions) == summary.STATE_PARTITIONS


def test_replace_batch_overwrites_its_own_rows(spark):
    work = tempfile.mkdtemp(prefix="run-")
    path = f"{work}/t"
    rows = spark.createDataFrame(
        [("2026-02-01 08:00:00", "2026-02-01 08:05:00", 1.0, 1.0, 1.0, 1.0, "low", "day", "clear")],
        "ws string, we string, a double, b double, c double, d double, e string, f string, g string",
    ).select(F.col("ws").cast("timestamp_ntz").alias("window_start"), F.col("we").cast("timestamp_ntz").alias("window_end"),
             F.col("a").alias("avg_temperature"), F.col("b").alias("avg_windspeed"), F.col("c").alias("max_temperature"),
             F.col("d").alias("max_windspeed"), F.col("e").alias("wind_level"), F.col("f").alias("day_night"),
             F.col("g").alias("weather_category"))
    aggregate_table.replace_batch(rows, path, 3)
    aggregate_table.replace_batch(rows, path, 3)
    aggregate_table.replace_batch(rows, path, 4)
    assert sorted(r.batch_id for r in aggregate_table.read(spark, path).collect()) == [3, 4]
    aggregate_table.create_if_absent(spark, path)
    assert aggregate_table.read(spark, path).count() == 2


def test_processed_publisher_round_trip(spark, sf0001):
    work = tempfile.mkdtemp(prefix="run-")
    q = topic_jobs.start_processed_publisher(raw_stream.table_stream(spark, sf0001), f"{work}/out", f"{work}/ck", CATCH_UP)
    control.run_all_to_completion([q])
    published = spark.read.parquet(f"{work}/out")
    expected = topic_jobs.processed_readings(tables.raw_messages(spark, sf0001))
    assert published.count() == expected.count()
    text = published.select(F.col("value").cast("string")).first()[0]
    assert '"winddirection":' in text and '"event_time":' in text
