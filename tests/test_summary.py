"""Window summaries and per-location views against the plain-Python model."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from obsflow.functions import labels
from obsflow.operators import locations as L
from obsflow.operators import readings as R
from obsflow.operators import windows as W
from obsflow.sources import tables
from tests import brute_force as bf
from tests.helpers import assert_same_rows, read_rows


def _expected_rows(summary, keys=()):
    return [(*k[:-1], k[-1], *v) for k, v in summary.items()]


@pytest.mark.parametrize("minutes", [5, 60])
def test_window_summary_matches_model(spark, sf001, minutes):
    acc = bf.accepted(read_rows(sf001, "raw_messages"))
    got = W.window_summary(R.readings_from_raw(tables.raw_messages(spark, sf001)), minutes).collect()
    assert_same_rows(got, _expected_rows(bf.window_summary(acc, minutes)))


def test_window_summary_odd_rows(spark, odd):
    acc = bf.accepted(read_rows(odd, "raw_messages"))
    got = W.window_summary(R.readings_from_raw(tables.raw_messages(spark, odd))).collect()
    assert_same_rows(got, _expected_rows(bf.window_summary(acc)))


def test_station_window_summary_matches_model(spark, sf001):
    acc = bf.accepted(read_rows(sf001, "raw_messages"))
    got = L.station_window_summary(R.readings_from_raw(tables.raw_messages(spark, sf001))).collect()
    assert_same_rows(got, _expected_rows(bf.window_summary(acc, keys=("lat", "lon"))))


def _distinct_model(acc):
    first = {}
    for r in acc:
        k = (r["lat"], r["lon"], r["time"])
        if k not in first or (r["timestamp"], r["partition"], r["offset"]) < (
            first[k]["timestamp"], first[k]["partition"], first[k]["offset"]
        ):
            first[k] = r
    return list(first.values())


def test_distinct_readings_and_summary(spark, odd):
    acc = bf.accepted(read_rows(odd, "raw_messages"))
    dist = _distinct_model(acc)
    readings = R.readings_from_raw(tables.raw_messages(spark, odd))
    got = L.distinct_readings(readings).select("lat", "lon", "time", "partition", "offset").collect()
    assert_same_rows(got, [(r["lat"], r["lon"], r["time"], r["partition"], r["offset"]) for r in dist])
    got = L.distinct_station_window_summary(readings).collect()
    assert_same_rows(got, _expected_rows(bf.window_summary(dist, keys=("lat", "lon"))))


def test_result_ignores_partitioning(spark, odd):
    raw = tables.raw_messages(spark, odd)
    a = W.window_summary(R.readings_from_raw(raw))
    b = W.window_summary(R.readings_from_raw(raw.repartition(13, "offset").sortWithinPartitions(F.desc("offset"))))
    assert_same_rows(a.collect(), b.collect())


@pytest.mark.parametrize(
    "ws, level", [(-1.0, "low"), (4.99, "low"), (5.0, "medium"), (14.99, "medium"), (15.0, "high"), (float("nan"), "high")]
)
def test_wind_level(spark, ws, level):
    (row,) = spark.createDataFrame([(ws,)], "w double").select(labels.wind_level(F.col("w")).alias("l")).collect()
    assert row.l == level


def test_day_night_and_category(spark):
    df = spark.createDataFrame([(1, 0), (0, 3), (2, 48), (None, 55), (1, 65), (0, 4), (0, 71), (0, None)], "d int, c int")
    got = df.select(labels.day_night(F.col("d")).alias("d"), labels.weather_category(F.col("c")).alias("c")).collect()
    assert [r.d for r in got] == ["day", "night", "night", "night", "day", "night", "night", "night"]
    assert [r.c for r in got] == ["clear", "cloudy", "fog", "drizzle", "rain", "unknown", "unknown", "unknown"]


def test_windows_are_half_open(spark):
    from tests.test_decode import envelope

    msgs = [
        '{"time": "2026-02-01T10:00", "temperature": 1, "windspeed": 1}',
        '{"time": "2026-02-01T10:04", "temperature": 3, "windspeed": 1}',
        '{"time": "2026-02-01T10:05", "temperature": 5, "windspeed": 1}',
    ]
    got = W.window_summary(R.readings_from_raw(envelope(spark, msgs))).orderBy("window_start").collect()
    assert [(str(r.window_start), r.avg_temperature) for r in got] == [
        ("2026-02-01 17:00:00", 2.0), ("2026-02-01 17:05:00", 5.0)
    ]


def test_daily_summary_nan_rules(spark, odd):
    acc = bf.accepted(read_rows(odd, "raw_messages"))
    groups = {}
    for r in acc:
        groups.setdefault((r["lat"], r["lon"], r["event_time"].date()), []).append(r)

    def nanmin(xs):
        finite = [x for x in xs if not math.isnan(x)]
        return min(finite) if finite else math.nan

    exp = []
    for (lat, lon, day), rs in groups.items():
        t = [r["temperature"] for r in rs]
        w = [r["windspeed"] for r in rs]
        exp.append((lat, lon, day, len(rs), nanmin(t), sum(t) / len(t), bf._nanmax(t), sum(w) / len(w), bf._nanmax(w)))
    got = L.station_daily_summary(R.readings_from_raw(tables.raw_messages(spark, odd))).collect()
    assert_same_rows(got, exp)


def test_reporting_sessions(spark, odd):
    dist = _distinct_model(bf.accepted(read_rows(odd, "raw_messages")))
    per = {}
    for r in dist:
        per.setdefault((r["lat"], r["lon"]), set()).add(r["event_time"])
    exp = []
    for (lat, lon), times in per.items():
        ts = sorted(times)
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if t - prev > dt.timedelta(minutes=60):
                exp.append((lat, lon, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        exp.append((lat, lon, start, prev, n))
    readings = R.readings_from_raw(tables.raw_messages(spark, odd))
    got = L.station_reporting_sessions(L.distinct_readings(readings)).collect()
    assert_same_rows(got, exp)


def test_latest_reading_and_windows_per_station(spark, odd):
    acc = bf.accepted(read_rows(odd, "raw_messages"))
    newest = {}
    for r in acc:
        k = (r["lat"], r["lon"])
        key = (r["event_time"], r["timestamp"], r["partition"], r["offset"])
        if k not in newest or key > newest[k][0]:
            newest[k] = (key, r)
    exp = [(k[0], k[1], r["time"], r["partition"], r["offset"], *bf.labels(r)) for k, (_, r) in newest.items()]
    readings = R.readings_from_raw(tables.raw_messages(spark, odd))
    got = L.latest_reading_per_station(readings).select(
        "lat", "lon", "time", "partition", "offset", "wind_level", "day_night", "weather_category"
    ).collect()
    assert_same_rows(got, exp)
    ranked = L.latest_windows_per_station(L.station_window_summary(readings)).collect()
    per = {}
    for r in ranked:
        per.setdefault((r.lat, r.lon), []).append((r.rank, r.window_start))
    model = bf.window_summary(acc, keys=("lat", "lon"))
    starts = {}
    for k in model:
        starts.setdefault(k[:2], []).append(k[2])
    for loc, items in per.items():
        expected = sorted(starts[loc], reverse=True)[:10]
        assert [w for _, w in sorted(items)] == expected
