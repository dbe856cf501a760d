"""Polling with a replaceable transport, and messages built from responses."""

import json

from pyspark.sql import functions as F

from obsflow.operators import fetches as FX
from obsflow.operators import polling as P
from obsflow.operators import readings as R


def _stations(spark):
    # made-up registry: one good station, one without a coordinate, one inactive
    return spark.createDataFrame(
        [(1, "WXA", 10.5, 106.25, True), (2, "WXB", None, None, True), (3, "WXC", 11.0, 107.0, False)],
        "station_id long, code string, lat double, lon double, active boolean",
    )


def _canned(requests):
    # made-up answer of the weather service for every request
    body = json.dumps({"latitude": 10.5, "current_weather": {
        "time": "2026-02-01T10:00", "interval": 900, "temperature": 30.5, "windspeed": 4.0,
        "winddirection": 90, "is_day": 1, "weathercode": 2}})
    return requests.select(
        "station_id", F.current_timestamp().alias("requested_at"), F.lit(200).alias("http_status"),
        F.lit(None).cast("string").alias("error"), F.lit(120).alias("elapsed_ms"), F.lit(body).alias("body"),
    )


def test_poll_requests_only_pollable_stations(spark):
    reqs = P.poll_requests(_stations(spark)).collect()
    assert [r.station_id for r in reqs] == [1]
    assert "latitude=10.5" in reqs[0].url and "current_weather=true" in reqs[0].url


def test_fetch_with_transport_then_messages_decode(spark):
    stations = _stations(spark)
    responses = P.with_fetch_ids(P.fetch_observations(stations, _canned))
    msgs = FX.build_messages(responses, stations)
    (row,) = R.decode_messages(msgs.withColumnsRenamed({"lat": "_lat", "lon": "_lon"})).collect()
    assert (row.time, row.temperature, row.is_day, row.lat, row.lon) == ("2026-02-01T10:00", 30.5, 1, 10.5, 106.25)
    assert not row.malformed


def test_http_transport_reports_errors_without_raising(spark):
    # an address that cannot answer; the transport must turn the failure into a row
    reqs = spark.createDataFrame([(1, 0.0, 0.0, "http://127.0.0.1:9/none")], "station_id long, lat double, lon double, url string")
    (row,) = P.http_transport(timeout=2)(reqs).collect()
    assert row.error is not None and row.http_status is None and row.body is None


def test_http_transport_spreads_requests_of_a_single_task(spark):
    # made-up requests, never sent
    reqs = spark.range(20).selectExpr("id AS station_id", "'http://127.0.0.1:9/none' AS url").coalesce(1)
    assert P.http_transport()(reqs).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert P.http_transport(concurrency=3)(reqs).rdd.getNumPartitions() == 3
