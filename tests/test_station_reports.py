"""Reports on stations and stored windows, and the live job with every output.

All rows that are not read from tables are made up for these tests.
"""

import datetime as dt
import math
import random
import statistics
import unicodedata

from pyspark.sql import functions as F

from obsflow import schemas
from obsflow.operators import fetches, locations, models, readings, revisions, serving, stations, windows
from obsflow.sinks import aggregate_table
from obsflow.sources import raw_stream, tables
from obsflow.streaming import CATCH_UP, control, delivery
from tests.helpers import assert_same_rows
from tests.test_oracles import duck

START = dt.datetime(2026, 2, 1)
NAN = float("nan")


def test_observation_jumps(spark):
    temperatures, winds = [10.0, 20.0, 31.0, NAN, 50.0, 50.0], [0.0, 31.0, 31.0, 31.0, 31.0, 0.5]
    rows = [(lat, 1.0, f"t{i}", START + dt.timedelta(hours=i), t, w)
            for lat in (1.0, None) for i, (t, w) in enumerate(zip(temperatures, winds))]
    df = spark.createDataFrame(
        rows, "lat double, lon double, time string, event_time timestamp_ntz, temperature double, windspeed double")
    found = [(r.time, r.previous_time, r.jumps) for r in locations.observation_jumps(df).orderBy("time").collect()]
    assert found == [("t1", "t0", ["windspeed"]), ("t2", "t1", ["temperature"]), ("t5", "t4", ["windspeed"])]


def _km(a, b):
    (p, l), (q, m) = [tuple(map(math.radians, x)) for x in (a, b)]
    share = math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((l - m) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1.0, share)))


def test_neighbours_across_date_line_and_pole(spark):
    rng = random.Random(4)
    places = [(89.8, 10.0), (89.9, -170.0), (0.0, 179.9), (0.2, -179.9), (50.0, 5.0)]
    places += [(round(20 + 3 * rng.random(), 3), round(100 + 3 * rng.random(), 3)) for _ in range(60)]
    rows = {(p, h): rng.random() * 30 for p in places for h in range(3) if rng.random() < 0.8}
    df = spark.createDataFrame([(*p, START + dt.timedelta(hours=h), t) for (p, h), t in rows.items()],
                               "lat double, lon double, hour timestamp_ntz, temperature double")
    expected = []
    for (p, h), t in rows.items():
        near = [u for (q, g), u in rows.items() if g == h and q != p and _km(p, q) <= 100]
        expected.append((*p, START + dt.timedelta(hours=h), t, len(near), statistics.median(near) if near else None))
    assert any(r[0] > 80 and r[4] for r in expected) and any(r[1] > 179 and r[4] for r in expected)
    assert_same_rows(locations.neighbour_temperatures(df).collect(), expected)


def test_neighbours_are_not_shuffled_in_pairs(spark):
    crowd = spark.range(2000).selectExpr("20 + id / 1e5 AS lat", "100D AS lon", "timestamp_ntz'2026-02-01' AS hour",
                                         "CAST(id AS DOUBLE) AS temperature")
    checked = locations.neighbour_temperatures(crowd)
    assert "Join" not in checked._jdf.queryExecution().optimizedPlan().toString()
    first, last = checked.orderBy("lat").collect()[::1999]
    assert (first.neighbours, first.neighbour_temperature) == (1999, 1000.0)
    assert (last.neighbours, last.neighbour_temperature) == (1999, 999.0)


def test_reconcile(spark):
    schema = "i int, " + ", ".join(f"{c} double" for c in schemas.AGGREGATE_COLUMNS[2:6])

    def table(rows):
        start = F.lit(START).cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("i"))
        return spark.createDataFrame(rows, schema).withColumns(
            {"window_start": start, "window_end": start + F.make_dt_interval(mins=F.lit(5))})

    expected = table([(0, 1.0, 2.0, 3.0, NAN), (1, 1.0, None, 3.0, 4.0), (2, 1.0, 2.0, 3.0, 4.0)])
    stored = table([(0, 1.0 + 1e-8, 2.0, 3.0, NAN), (1, 1.1, 2.0, 3.0, NAN), (3, 1.0, 2.0, 3.0, 4.0)])
    found = [(r.status, r.differs) for r in revisions.reconcile(expected, stored).orderBy("window_start").collect()]
    assert found == [("equal", []), ("different", ["avg_temperature", "avg_windspeed", "max_windspeed"]),
                     ("missing", []), ("unexpected", [])]


def test_poll_coverage_matches_sql(spark, sf001):
    polls = tables.fetch_responses(spark, sf001)
    found = fetches.station_poll_coverage(polls, tables.stations(spark, sf001)).collect()
    assert_same_rows(found, duck(sf001, fetches.STATION_POLL_COVERAGE_SQL))
    assert sum(r.polls for r in found) == polls.count()


def _registry(spark):
    name = "Trạm Gió"
    rows = [
        (3, "C", "  " + unicodedata.normalize("NFD", name) + "  Hai ", 1.0, 2.0, " asia/BANGKOK ", 5.0, None, False),
        (2, "B", " ", 1.0, 2.0, "Nowhere/At_all", None, 60, True),
        (4, "D", None, None, 2.0, None, None, None, False),
        (5, "E", None, None, 2.0, None, None, None, False),
    ]
    return spark.createDataFrame(
        [(*r, START + dt.timedelta(days=r[0])) for r in rows],
        "station_id long, code string, name string, lat double, lon double, timezone string, "
        "elevation_m double, poll_seconds int, active boolean, created_at timestamp")


def test_one_entry_per_site(spark):
    found = stations.consolidate_stations(_registry(spark)).orderBy("station_id").collect()
    assert [r.merged_ids for r in found] == [[2, 3], [4], [5]]
    site = found[0]
    assert (site.code, site.name, site.timezone) == ("B", "Trạm Gió Hai", "Asia/Bangkok")
    assert (site.elevation_m, site.poll_seconds, site.active, site.created_at.day) == (5.0, 60, True, 3)


def test_station_names_keep_every_window_once(spark):
    summary = spark.createDataFrame([(1.0, 2.0, 7), (None, 2.0, 8), (9.0, 9.0, 9)], "lat double, lon double, x int")
    found = stations.with_station_names(summary, _registry(spark)).orderBy("x").collect()
    assert [(r.x, r.station_id, r.code, r.name) for r in found] == [(7, 2, "B", " "), (8, None, None, None), (9, None, None, None)]


def test_backtest_learns_from_earlier_windows_only(spark):
    rows = [(1.0, 1.0, START + dt.timedelta(hours=h), 20 + 5 * math.sin(h * math.pi / 12)) for h in range(24 * 20)]
    rows.append((2.0, 2.0, START + dt.timedelta(days=19), 21.0))
    df = spark.createDataFrame(rows, "lat double, lon double, window_start timestamp_ntz, avg_temperature double")
    one, new = models.forecast_backtest(df).orderBy("lat").collect()
    assert one.windows == 7 * 24 and one.model_error < 0.5 < one.naive_error
    assert new.naive_error is None and new.model_error < 6
    late = F.col("window_start") >= F.lit(START + dt.timedelta(days=13)).cast("timestamp_ntz")
    warmer = df.withColumn("avg_temperature", F.col("avg_temperature") + F.when(late, 100).otherwise(0))
    assert abs(models.forecast_backtest(warmer).orderBy("lat").first().model_error - 100) < 0.5
    assert models.forecast_backtest(df.filter(late)).filter("isnan(model_error) or model_error is null").isEmpty()


def test_delivery_publishes_every_record_once(spark, odd, tmp_path):
    raw = tables.raw_messages(spark, odd)
    database = f"{tmp_path}/database"
    queries = delivery.start_delivery_job(
        raw_stream.table_stream(spark, odd), str(tmp_path), CATCH_UP,
        database=lambda batch: batch.write.mode("append").parquet(database))
    control.run_all_to_completion(queries)
    place = F.from_json(F.col("value").cast("string"), "`partition` INT, `offset` BIGINT").alias("r")
    published = [spark.read.parquet(f"{tmp_path}/{name}").select(place).select("r.*") for name in ("processed", "dead_letter")]
    assert all(not p.isEmpty() for p in published)
    assert_same_rows(published[0].union(published[1]).collect(), raw.select("partition", "offset").collect())
    expected = windows.window_summary(readings.readings_from_raw(raw)).select(*schemas.AGGREGATE_COLUMNS).collect()
    stored = serving.current_windows(aggregate_table.read(spark, f"{tmp_path}/stream_aggregates"))
    assert_same_rows(stored.select(*schemas.AGGREGATE_COLUMNS).collect(), expected)
    assert_same_rows(spark.read.parquet(database).select(*schemas.AGGREGATE_COLUMNS).collect(), expected)
