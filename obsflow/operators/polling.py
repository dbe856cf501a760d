"""Polling the weather service for every station.

A poll is a Spark job: the station table is turned into one request per
pollable station and a *transport* answers the requests.  A transport is a
function ``requests -> responses`` on DataFrames, so the network client runs
inside tasks (the partition count caps concurrent requests) and can be
replaced, for example by recorded answers.

Requests: ``station_id, lat, lon, url``.  Responses: the request's columns but
for ``url``, then ``requested_at, http_status, error, elapsed_ms, body``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsflow.operators import stations as ST

# Current-weather endpoint of the public weather service, by coordinate.
FORECAST_URL = "https://api.open-meteo.com/v1/forecast?latitude=%s&longitude=%s&current_weather=true"
TIMEOUT_SECONDS = 10

#: What a transport adds to a request.
ANSWER = (T.StructType().add("requested_at", "timestamp").add("http_status", "integer").add("error", "string")
          .add("elapsed_ms", "integer").add("body", "string"))
#: The shape of the stored fetch log.
RESPONSE_COLUMNS = ("station_id", *ANSWER.fieldNames())

#: Poll period of stations that state none.
DEFAULT_SECONDS = 60
#: Parts into which the stations of a poll period are dealt.
SHARDS = 64

Transport = Callable[[DataFrame], DataFrame]


def poll_requests(stations: DataFrame, url_template: str = FORECAST_URL) -> DataFrame:
    """One request per active station with a valid coordinate."""
    return ST.pollable(stations).select(
        "station_id", "lat", "lon",
        F.format_string(url_template, F.col("lat"), F.col("lon")).alias("url"),
    )


def http_transport(timeout: float = TIMEOUT_SECONDS, concurrency: int | None = None) -> Transport:
    """Answer requests with HTTP GETs made inside the tasks.

    Errors never raise: a transport failure gives ``error`` and no status, an
    HTTP error gives its status and body.  ``concurrency`` caps simultaneous
    connections; by default there are as many as the session runs tasks.
    """

    def fetch(batches: Iterator) -> Iterator:
        import time
        import urllib.error
        import urllib.request

        import pandas as pd

        for pdf in batches:
            rows = []
            for url in pdf["url"]:
                start = time.time()
                requested = pd.Timestamp.now(tz="UTC")
                status, error, body = None, None, None
                try:
                    with urllib.request.urlopen(url, timeout=timeout) as resp:
                        status = resp.status
                        body = resp.read().decode("utf-8", errors="replace")
                except urllib.error.HTTPError as e:
                    status = e.code
                    body = e.read().decode("utf-8", errors="replace")
                except Exception as e:
                    error = f"{type(e).__name__}: {e}"
                elapsed = int((time.time() - start) * 1000)
                rows.append((requested, status, error, elapsed, body))
            answers = pd.DataFrame(rows, columns=ANSWER.fieldNames(), index=pdf.index)
            yield pdf.drop(columns="url").join(answers.astype({"http_status": "Int32", "elapsed_ms": "int32"}))

    def transport(requests: DataFrame) -> DataFrame:
        tasks = concurrency or requests.sparkSession.sparkContext.defaultParallelism
        kept = [field for field in requests.schema if field.name != "url"]
        return requests.repartition(tasks).mapInPandas(fetch, T.StructType([*kept, *ANSWER]))

    return transport


def fetch_observations(stations: DataFrame, transport: Transport | None = None,
                       url_template: str = FORECAST_URL) -> DataFrame:
    """Poll every pollable station once; keep each raw answer with its time and error."""
    transport = transport or http_transport()
    return transport(poll_requests(stations, url_template)).select(*RESPONSE_COLUMNS)


def poll_period():
    """A station's own poll period in seconds, or the default where it is missing or below 1."""
    return F.when(F.col("poll_seconds") >= 1, F.col("poll_seconds")).otherwise(DEFAULT_SECONDS)


def scheduled_polls(due: DataFrame, stations: DataFrame, transport: Transport | None = None,
                    url_template: str = FORECAST_URL) -> DataFrame:
    """Poll the stations that are due: ``station_id, due_at, lat, lon, body, error``.

    ``due`` holds rows of ``sources.poll_schedule``, as a batch or a stream,
    with ``SHARDS`` shards.  A poll has the answer's body as received, or an
    error if none came or its status was not a success.
    """
    transport = transport or http_transport()
    polled = ST.pollable(stations).select(
        "station_id", "lat", "lon", poll_period().alias("period"),
        F.pmod(F.xxhash64("station_id"), F.lit(SHARDS)).cast("int").alias("shard"))
    requests = due.join(polled, ["period", "shard"]).select(
        "station_id", "due_at", "lat", "lon", F.format_string(url_template, "lat", "lon").alias("url"))
    failed = (F.when(F.col("error").isNotNull(), F.col("error"))
              .when(~F.coalesce(F.col("http_status").between(200, 399), F.lit(False)),
                    F.concat(F.lit("HTTP status "), F.coalesce(F.col("http_status").cast("string"), F.lit("missing"))))
              .when(F.col("body").isNull(), F.lit("no body")))
    return transport(requests).select(
        "station_id", "due_at", "lat", "lon", F.when(failed.isNull(), F.col("body")).alias("body"), failed.alias("error"))


def with_fetch_ids(responses: DataFrame, cycle: int = 0) -> DataFrame:
    """Give each response a ``fetch_id``: a hash of the station, the request time and the cycle."""
    return responses.withColumn("fetch_id", F.xxhash64("station_id", "requested_at", F.lit(cycle)))
