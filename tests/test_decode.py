"""Decoding raw messages: unit cases and a row-by-row model comparison."""

import math

import pytest
from pyspark.sql import functions as F

from obsflow import schemas
from obsflow.functions import timefmt
from obsflow.operators import quality as Q
from obsflow.operators import readings as R
from obsflow.sources import tables
from tests import brute_force as bf
from tests.helpers import read_rows

COMPLETE = (
    '{"time": "2026-02-11T03:25", "interval": 3600, "temperature": 24.5, "windspeed": 17.5, '
    '"winddirection": 310, "is_day": 0, "weathercode": 61}'
)


def envelope(spark, payloads):
    rows = [
        (None, None if p is None else (p if isinstance(p, bytes) else p.encode("utf-8")), "t", 0, i, None, 0)
        for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, schemas.RAW_ENVELOPE).withColumn(
        "timestamp", F.timestamp_micros(F.col("offset"))
    )


def decode(spark, payloads):
    return R.decode_messages(envelope(spark, payloads)).orderBy("offset").collect()


def test_complete_reading(spark):
    (row,) = decode(spark, [COMPLETE])
    assert not row.malformed
    assert (row.time, row.interval, row.temperature, row.windspeed) == ("2026-02-11T03:25", 3600, 24.5, 17.5)
    assert (row.winddirection, row.is_day, row.weathercode) == (310.0, 0, 61)
    out = Q.decoded_readings(envelope(spark, [COMPLETE]))
    assert out.columns[3:10] == list(schemas.READING_FIELDS)


def test_complete_reading_summary(spark):
    from obsflow.operators import windows as W

    (row,) = W.window_summary(R.readings_from_raw(envelope(spark, [COMPLETE]))).collect()
    assert str(row.window_start) == "2026-02-11 10:25:00"
    assert str(row.window_end) == "2026-02-11 10:30:00"
    assert (row.avg_temperature, row.max_windspeed) == (24.5, 17.5)
    assert (row.wind_level, row.day_night, row.weather_category) == ("high", "night", "rain")


def test_not_json_is_malformed_and_dropped(spark):
    (row,) = decode(spark, ["gale warning"])
    assert row.malformed and row.time is None and row.temperature is None
    assert Q.well_formed(envelope(spark, ["gale warning"])).count() == 0


def test_partial_reading(spark):
    (row,) = decode(spark, ['{"winddirection": 275, "station": "pier"}'])
    assert not row.malformed and row.winddirection == 275.0
    assert all(getattr(row, f) is None for f in schemas.READING_FIELDS if f != "winddirection")


@pytest.mark.parametrize(
    "payload, malformed",
    [
        (None, True), ("", True), ("   ", True), ("null", True), ("[1, 2]", True), ("42", True),
        ('{"time": "x"', True), ("﻿{}", True), ('{"a": 1} x', True), ("{'time': 'x'}", True),
        (b"\xff\xfe{}", True), ("<html><body>502</body></html>", True),
        ("{}", False), (' \n{"x": 1}\t ', False), ('{"Temperature": 3}', False),
    ],
)
def test_malformed_flag(spark, payload, malformed):
    (row,) = decode(spark, [payload])
    assert row.malformed is malformed
    if malformed:
        assert all(getattr(row, f) is None for f in schemas.READING_FIELDS)


def test_type_rules(spark):
    rows = decode(spark, [
        '{"is_day": 1.0, "interval": "900", "weathercode": true, "temperature": "2.5", "windspeed": true}',
        '{"temperature": NaN, "windspeed": Infinity, "winddirection": -Infinity}',
        '{"temperature": "NaN", "time": 1200, "is_day": 1, "interval": 30000000000}',
        '{"temperature": 1, "temperature": 2, "windspeed": 1e2, "weathercode": -3}',
        '{"time": "2026-01-01T00:00", "location": {"lat": 10, "lon": "106"}}',
    ])
    r0, r1, r2, r3, r4 = rows
    assert not r0.malformed
    assert (r0.is_day, r0.interval, r0.weathercode, r0.temperature, r0.windspeed) == (None,) * 5
    assert math.isnan(r1.temperature) and r1.windspeed == math.inf and r1.winddirection == -math.inf
    assert (r2.temperature, r2.time, r2.is_day, r2.interval) == (None, None, 1, None)
    assert (r3.temperature, r3.windspeed, r3.weathercode) == (2.0, 100.0, -3)
    assert (r4.lat, r4.lon) == (10.0, None)


@pytest.mark.parametrize(
    "time, expected",
    [
        ("2024-03-01T20:07", "2024-03-02 03:07:00"),
        ("2026-02-28T23:59", "2026-03-01 06:59:00"),
        ("2024-03-01T20:07:00", None), ("2024-03-01T20:07Z", None), ("2024-03-01 20:07", None),
        ("2024-3-1T20:07", None), ("2026-02-30T10:00", None), ("2026-02-03T24:00", None),
        ("2026-02-03T10:60", None), ("n/a", None), ("", None), ("2026-02-01T10:00\n", None),
    ],
)
def test_event_time(spark, time, expected):
    df = spark.createDataFrame([(time,)], "time string")
    (row,) = df.select(timefmt.local_event_time(F.col("time")).alias("t")).collect()
    assert (None if row.t is None else str(row.t)) == expected


def test_event_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-03-10T07:30",)], "time string")
        (row,) = df.select(timefmt.local_event_time(F.col("time")).alias("t")).collect()
        assert str(row.t) == "2024-03-10 14:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _compare_with_model(spark, folder):
    got = {}
    for r in R.decode_messages(tables.raw_messages(spark, folder)).collect():
        got.setdefault((r.partition, r.offset, r.value), r)
    mismatches = 0
    for raw in read_rows(folder, "raw_messages"):
        exp = bf.decode(raw["value"])
        row = got[(raw["partition"], raw["offset"], raw["value"])]
        for f in (*bf.FIELDS, "lat", "lon", "malformed"):
            a, b = row[f], exp[f]
            same = a == b or (isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b))
            mismatches += not same
    return mismatches


def test_decode_matches_model_sf001(spark, sf001):
    assert _compare_with_model(spark, sf001) == 0


def test_decode_matches_model_odd(spark, odd):
    assert _compare_with_model(spark, odd) == 0


def test_one_row_per_record_and_partitioning_invariance(spark, odd):
    raw = tables.raw_messages(spark, odd)
    n = raw.count()
    assert Q.decoded_readings(raw).count() == n
    a = Q.decoded_readings(raw).exceptAll(Q.decoded_readings(raw.repartition(7))).count()
    assert a == 0


def test_single_parse_in_plan(spark, sf001):
    from obsflow.operators import windows as W

    plan = W.window_summary(R.readings_from_raw(tables.raw_messages(spark, sf001)))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_stage_views_nest(spark, odd):
    raw = tables.raw_messages(spark, odd)
    flagged = Q.decoded_readings(raw)
    kept = Q.well_formed(raw)
    required = Q.with_required(raw)
    timed = Q.timed(raw)
    assert kept.count() == flagged.filter(~F.col("malformed")).count()
    assert required.count() <= kept.count() and timed.count() <= required.count()
    assert timed.count() == R.readings_from_raw(raw).count()
    assert timed.columns == ["topic", "partition", "offset", "time", "event_time"]


def test_exactly_one_object(spark):
    # Payloads made up for this test.
    reading = '{"time": "2026-02-11T03:25", "temperature": 3, "windspeed": 2, "location": {"lat": 1, "lat": 2, "lon": 5}}'
    rows = decode(spark, [reading, reading + '{"b": 2}', reading + " trailing }", reading + "}", reading + ",1", " " + reading + "\n"])
    assert [r.malformed for r in rows] == [False, True, True, True, True, False]
    assert (rows[0].lat, rows[0].lon) == (2.0, 5.0)


def test_keys_are_kept_as_written(spark):
    from obsflow.operators import topic

    # Payloads made up for this test.
    payloads = ['{"x,NaN,y": 1, "c":' + " " * 100 + 'NaN}', '{"c": +Infinity, "c": 2}', "{broken"]
    found = {r.key_name: r.messages for r in topic.payload_key_profile(envelope(spark, payloads)).collect()}
    assert found == {"x,NaN,y": 1, "c": 2}
