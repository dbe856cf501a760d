"""Jobs that run against the live topic: polling, alerts, delivery audit, recovery, publishing.

All rows that are not read from tables are made up for these tests.
"""

import datetime as dt
import inspect
import json
import os
from collections import defaultdict
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from obsflow import schemas
from obsflow.operators import readings as R
from obsflow.operators import serving as S
from obsflow.operators import topic, windows
from obsflow.plans import batch, streams
from obsflow.sinks import aggregate_table, topic_folder
from obsflow.sources import raw_stream, tables
from obsflow.sources.poll_schedule import PollSchedule
from obsflow.streaming import CATCH_UP, alerts, control, polling, recovery, summary, topic_jobs
from tests import brute_force
from tests.helpers import assert_same_rows, read_rows
from tests.test_streaming import _msg, _write_batches

UTC = dt.timezone.utc


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Small inputs need few partitions of state, and each costs start-up time."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


SCALES = pytest.mark.parametrize("scale", ["sf0001", "odd"])


# --- published numbers ---------------------------------------------------------

def test_numbers_are_written_as_numbers_and_text_as_text(spark):
    rows = [(float("nan"), "NaN", -float("inf"), None, 1, '"a":"NaN"'), (1.5, None, float("inf"), 2.5, None, "é")]
    df = spark.createDataFrame(rows, "a double, b string, c double, d float, e int, `f g` string")
    found = [json.loads(bytes(r.value)) for r in topic_folder.as_records(df).collect()]
    assert [repr(tuple(r.values())) for r in found] == [repr(r) for r in rows]
    assert list(found[0]) == df.columns


@SCALES
def test_published_readings_equal_the_batch(spark, request, scale):
    folder = request.getfixturevalue(scale)
    expected = topic_jobs.processed_readings(tables.raw_messages(spark, folder)).collect()
    assert any(r.temperature != r.temperature or r.windspeed != r.windspeed for r in expected) or scale != "odd"
    assert_same_rows(streams.publish_processed_readings(spark, folder).collect(), expected)


def test_kafka_publishers_name_server_topic_and_checkpoint():
    records = MagicMock()
    topic_folder.write_kafka(records, "broker:9092", "obs.processed")
    calls = str(records.mock_calls)
    assert "format('kafka')" in calls and "'broker:9092'" in calls and "'topic', 'obs.processed'" in calls
    assert calls.endswith(".save()]")
    stream = MagicMock()
    topic_jobs.start_kafka_publisher(stream, "broker:9092", "obs.processed", "/checkpoint")
    calls = str(stream.mock_calls)
    assert "'checkpointLocation', '/checkpoint'" in calls and "processingTime='20 seconds'" in calls


# --- polling -------------------------------------------------------------------

def test_schedule_resumes_where_it_stopped(spark, tmp_path):
    registry = spark.createDataFrame(
        [(1, 10.0, 100.0, True, 60), (2, 11.0, 100.0, True, 300), (3, 12.0, 100.0, True, None), (4, 13.0, 100.0, True, 0),
         (5, None, 100.0, True, 60), (6, 15.0, 100.0, False, 60), (7, 16.0, 100.0, True, 420)],
        "station_id long, lat double, lon double, active boolean, poll_seconds int")

    def answer(requests):
        down = F.col("station_id") == 2
        return requests.drop("url").withColumns({
            "requested_at": F.current_timestamp(), "http_status": F.when(down, 503).otherwise(200),
            "error": F.when(F.col("station_id") == 3, "timed out"), "elapsed_ms": F.lit(5), "body": F.lit("{}")})

    start = 1_772_323_200
    for end in (start + 601, start + 601, start + 1800):  # the second run finds nothing due
        polling.start_scheduled_polls(registry, answer, f"{tmp_path}/polls", f"{tmp_path}/checkpoint", start, end,
                                      CATCH_UP).awaitTermination()
    polls = spark.read.parquet(f"{tmp_path}/polls").collect()
    due = sorted((r.station_id, int(r.due_at.timestamp())) for r in polls)
    periods = {1: 60, 2: 300, 3: 60, 4: 60, 7: 420}
    assert due == sorted((s, t) for s, p in periods.items() for t in range(start, start + 1800, p))
    for r in polls:
        error = {2: "HTTP status 503", 3: "timed out"}.get(r.station_id)
        assert (r.lat, r.error, r.body) == (9.0 + r.station_id, error, None if error else "{}")

    spark.dataSource.register(PollSchedule)
    options = polling.schedule_options(registry, start, start + 1800)
    slots = spark.read.format("poll_schedule").options(**options).load()
    in_one_go = polling.P.scheduled_polls(slots, registry, answer).select("station_id", "due_at").collect()
    assert sorted((r.station_id, int(r.due_at.timestamp())) for r in in_one_go) == due


# --- silent stations -----------------------------------------------------------

def expected_alerts(folder):
    seen, newest = defaultdict(set), dt.datetime.min
    for r in brute_force.accepted(read_rows(folder, "raw_messages")):
        newest = max(newest, r["event_time"])
        seen[r["lat"], r["lon"]].add(r["event_time"])
    day = dt.timedelta(days=1)
    for s in read_rows(folder, "stations"):
        lat, lon = s["lat"], s["lon"]
        if not s["active"] or lat is None or lon is None or not (-90 <= lat <= 90 and -180 <= lon <= 180):
            continue
        times = sorted(seen.get((lat, lon), ()))
        if not times:
            yield s["station_id"], s["code"], None, None
        yield from ((s["station_id"], s["code"], a, b) for a, b in zip(times, times[1:]) if b - a > day)
        if times and newest - times[-1] > day:
            yield s["station_id"], s["code"], times[-1], None


@SCALES
def test_alerts_of_tables(spark, request, scale):
    folder = request.getfixturevalue(scale)
    expected = list(expected_alerts(folder))
    assert any(row[3] is None and row[2] for row in expected)
    assert_same_rows(streams.alert_silent_stations(spark, folder).collect(), expected)


def test_alerts_come_in_time_and_late_readings_correct_them(spark, tmp_path):
    registry = spark.createDataFrame([(1, "WXA", 1.0, 1.0, True), (2, "WXB", 2.0, 2.0, True)],
                                     "station_id long, code string, lat double, lon double, active boolean")

    def message(day, hour, place):
        return json.dumps({"time": f"2026-02-{day:02}T{hour:02}:00", "temperature": 1, "windspeed": 1,
                           "location": {"lat": place, "lon": place}})

    def run(*batches):
        _write_batches(f"{tmp_path}/in{run.turn}", batches)
        for i, name in enumerate(sorted(os.listdir(f"{tmp_path}/in{run.turn}"))):
            os.link(f"{tmp_path}/in{run.turn}/{name}", f"{tmp_path}/in/{run.turn}-{i}.parquet")
        run.turn += 1
        stream = raw_stream.file_stream(spark, f"{tmp_path}/in", max_files_per_trigger=1)
        alerts.start_silence_alerts(stream, registry, f"{tmp_path}/log", f"{tmp_path}/ck", CATCH_UP).awaitTermination()
        log = spark.read.parquet(f"{tmp_path}/log")
        current = alerts.current_alerts(log, registry).orderBy("station_id", "silent_since").collect()
        return log.filter("silent_since is not null and not withdrawn").count(), [
            (r.code, *(t and (t.day, t.hour) for t in (r.silent_since, r.resumed_at))) for r in current]

    run.turn = 0
    os.mkdir(f"{tmp_path}/in")
    # Local time is seven hours later.  The other station's readings move the clock.
    assert run([message(1, 0, 1.0)]) == (0, [("WXB", None, None)])
    assert run([message(2, 0, 2.0)], [message(2, 1, 9.0)]) == (1, [("WXA", (1, 7), None)])
    assert run([message(2, 2, 2.0)]) == (1, [("WXA", (1, 7), None)])  # no second alert after a restart
    assert run([message(4, 0, 1.0)]) == (3, [("WXA", (1, 7), (4, 7)), ("WXB", (2, 9), None)])
    # Late readings split the first outage, then disprove a part of it.
    assert run([message(2, 12, 1.0)])[1] == [("WXA", (1, 7), (2, 19)), ("WXA", (2, 19), (4, 7)), ("WXB", (2, 9), None)]
    assert run([message(1, 12, 1.0)])[1] == [("WXA", (2, 19), (4, 7)), ("WXB", (2, 9), None)]


# --- delivery of polls ---------------------------------------------------------

@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_delivery_audit(spark, request, scale):
    folder = request.getfixturevalue(scale)
    sent = defaultdict(list)
    for row in read_rows(folder, "raw_messages"):
        r = brute_force.decode(row["value"])
        sent[r["time"], r["lat"], r["lon"]].append(row["timestamp"])
    asked = {f["fetch_id"]: f["requested_at"] for f in read_rows(folder, "fetch_responses")}
    expected = []
    for r in batch.ingest_observations(spark, folder).collect():
        at, key = asked[r.fetch_id], (r.time, r.lat, r.lon)
        whole = None not in key and key == key
        found = [t for t in sent.get(key, ()) if whole and dt.timedelta(0) <= t - at <= dt.timedelta(seconds=60)]
        status = "delivered" if found else "lost" if whole else "untraceable"
        expected.append((r.fetch_id, r.station_id, at, status, min(found, default=None)))
    assert {row[3] for row in expected} >= {"delivered", "lost"}
    rows = streams.audit_poll_delivery(spark, folder).collect()
    assert_same_rows([(*r[:2], r[2].astimezone(UTC), r[3], r[4] and r[4].astimezone(UTC)) for r in rows], expected)


# --- recovery and fan-out ------------------------------------------------------

def files_below(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(folder) for f in fs}


def test_table_restored_from_checkpoint_and_continued(spark, sf0001, tmp_path):
    raw = tables.raw_messages(spark, sf0001)
    inbox, checkpoint, table = (f"{tmp_path}/{name}" for name in ("inbox", "checkpoint", "restored"))

    def run(part, path):
        raw.filter(F.col("offset") % 3 == part).write.mode("append").parquet(inbox)
        summary.start_table_sink(summary.summary_stream(raw_stream.file_stream(spark, inbox)), path, checkpoint,
                                 CATCH_UP).awaitTermination()

    run(0, f"{tmp_path}/lost")
    run(1, f"{tmp_path}/lost")
    before = files_below(checkpoint)
    for _ in range(2):  # doing it again changes nothing
        recovery.restore_table(spark, checkpoint, table)
        stored = aggregate_table.read(spark, table)
        assert {r.batch_id for r in stored.select("batch_id").collect()} == {1}
        assert_same_rows(stored.drop("batch_id").collect(),
                         windows.window_summary(R.readings_from_raw(raw.filter("offset % 3 < 2"))).collect())
    assert files_below(checkpoint) == before
    run(2, table)
    current = S.current_windows(aggregate_table.read(spark, table)).select(*schemas.AGGREGATE_COLUMNS)
    assert_same_rows(current.collect(), batch.summarise_raw_messages(spark, sf0001).collect())


def test_job_ends_when_one_query_ends(spark, tmp_path):
    ticks = spark.readStream.format("rate").load()

    def start(name, fail):
        def write(_, batch_id):
            if fail and batch_id > 0:
                raise RuntimeError("sink is gone")

        return (ticks.writeStream.foreachBatch(write).option("checkpointLocation", f"{tmp_path}/{name}")
                .trigger(processingTime="200 milliseconds").start())

    queries = [start("steady", False), start("failing", True)]
    with pytest.raises(Exception, match="sink is gone"):
        control.run_until_any_ends(queries)
    assert not any(q.isActive for q in queries)


def test_console_snapshot_equals_the_batch_and_is_printed(spark, sf0001, capfd):
    expected = batch.summarise_raw_messages(spark, sf0001).collect()
    assert_same_rows(streams.stream_console_snapshot(spark, sf0001).collect(), expected)
    printed = capfd.readouterr().out
    newest = max(r.window_start for r in expected)
    assert "summary after micro-batch 0" in printed and str(newest) in printed


def test_preview_prints_each_batch_untruncated(spark, tmp_path, capfd):
    _write_batches(f"{tmp_path}/in", [[_msg("01:01", 1)], [_msg("01:02", 3)]])
    stream = raw_stream.file_stream(spark, f"{tmp_path}/in", max_files_per_trigger=1)
    summary.start_table_sink(summary.summary_stream(stream), f"{tmp_path}/table", f"{tmp_path}/ck", CATCH_UP,
                             preview_rows=20).awaitTermination()
    printed = capfd.readouterr().out
    assert printed.index("micro-batch 0") < printed.index("micro-batch 1")
    assert printed.count("2026-02-01 08:00:00|2026-02-01 08:05:00") == 2


def test_live_jobs_start_a_batch_every_20_seconds():
    for start in (summary.start_table_sink, summary.start_snapshot_sink, summary.start_summary_job,
                  topic_jobs.start_raw_tap, topic_jobs.start_processed_publisher):
        assert inspect.signature(start).parameters["trigger"].default == {"processingTime": "20 seconds"}


def test_tap_passes_every_payload_on(spark, odd):
    expected = [(r["value"] and r["value"].decode(errors="replace"), r["partition"], r["offset"])
                for r in read_rows(odd, "raw_messages")]
    found = streams.raw_stream_tap(spark, odd).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    assert topic.raw_tap(tables.raw_messages(spark, odd)).count() == len(expected)
