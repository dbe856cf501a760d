"""Weather-service responses: poll health, latency, and message building.

``fetch_responses`` holds one row per HTTP request: ``fetch_id, station_id,
requested_at, http_status, error, elapsed_ms, body``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow import schemas
from obsflow.functions import messages
from obsflow.operators import readings as R

_BODY_DDL = "`current_weather` STRING, `_corrupt_record` STRING"
_BODY_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record",
                 "allowSingleQuotes": "false"}
_CW_TYPE_DDL = "`current_weather` VARIANT, `_corrupt_record` STRING"


def _body_is_object(body: Column) -> Column:
    return messages.parse_object(body).isNotNull()


def _utc_day(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def classify_fetches(fetches: DataFrame) -> DataFrame:
    """Add ``outcome``: transport_errors, http_errors, bad_bodies, no_current or ok."""
    parsed = F.from_json(F.col("body"), _CW_TYPE_DDL, _BODY_OPTIONS)
    with_parse = fetches.select(
        "*", F.inline(F.array(F.struct(parsed.alias("_b"))))
    )
    b = F.col("_b")
    cw_object = F.coalesce(F.schema_of_variant(b.getField("current_weather")).startswith("OBJECT"), F.lit(False))
    status = F.col("http_status")
    outcome = (
        F.when(F.col("error").isNotNull() | status.isNull(), F.lit("transport_errors"))
        .when(~status.between(200, 399), F.lit("http_errors"))
        .when(~_body_is_object(F.col("body")), F.lit("bad_bodies"))
        .when(~cw_object, F.lit("no_current"))
        .otherwise(F.lit("ok"))
    )
    return with_parse.withColumn("outcome", outcome).drop("_b")


FETCH_OUTCOMES = ("ok", "transport_errors", "http_errors", "bad_bodies", "no_current")


def fetch_failure_rates(fetches: DataFrame) -> DataFrame:
    """Requests per station and UTC day, split by first failing outcome."""
    c = classify_fetches(fetches)
    return c.groupBy("station_id", _utc_day(F.col("requested_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        *[F.count_if(F.col("outcome") == F.lit(o)).alias(o) for o in FETCH_OUTCOMES],
    )


def fetch_latency_quantiles(fetches: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p95/p99 and exact maximum request duration per station."""
    agg = fetches.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.percentile_approx("elapsed_ms", [0.5, 0.95, 0.99], accuracy).alias("_q"),
        F.max("elapsed_ms").alias("max_ms"),
    )
    q = F.col("_q")
    return agg.select(
        "station_id", "requests",
        q[0].cast("int").alias("p50_ms"), q[1].cast("int").alias("p95_ms"), q[2].cast("int").alias("p99_ms"),
        F.col("max_ms").cast("int").alias("max_ms"),
    )


def station_poll_coverage(fetches: DataFrame, stations: DataFrame, default_seconds: int = 60) -> DataFrame:
    """Polls made and polls expected, per station and UTC day of the fetch log's span.

    Days without polls are included.  A station's ``poll_seconds`` sets what is
    expected, from the day of its registration on; ``default_seconds`` stands
    in where it is missing or below 1.  An unregistered station expects NULL.
    """
    polls = fetches.groupBy("station_id", _utc_day(F.col("requested_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("polls"))
    span = polls.select(F.struct(F.min("day").alias("first"), F.max("day").alias("last"))).scalar()
    seconds = F.when(F.col("poll_seconds") >= 1, F.col("poll_seconds")).otherwise(default_seconds)
    registered = stations.select("station_id", (86_400 / seconds).alias("_rate"),
                                 _utc_day(F.col("created_at")).alias("_since"))
    known = polls.select("station_id").distinct().join(registered, "station_id", "full")
    calendar = known.withColumn("day", F.explode(F.sequence(span["first"], span["last"])))
    expected = F.when(F.col("day") < F.col("_since"), F.lit(0.0)).otherwise(F.col("_rate"))
    made = F.coalesce("polls", F.lit(0))
    return calendar.join(polls, ["station_id", "day"], "left").select(
        "station_id", "day", made.alias("polls"), expected.alias("expected_polls"),
        F.when(expected > 0, made / expected).alias("coverage"))


def with_success(fetches: DataFrame) -> DataFrame:
    """Add ``succeeded``: no transport error, an HTTP status from 200 to 399 and a body that is one JSON object."""
    ok = F.col("error").isNull() & F.col("http_status").between(200, 399) & _body_is_object(F.col("body"))
    return fetches.withColumn("succeeded", F.coalesce(ok, F.lit(False)))


def build_messages(fetches: DataFrame, stations: DataFrame) -> DataFrame:
    """Raw messages the poller publishes for successful fetches.

    The message is the body's
    ``current_weather`` object as received (an empty object when absent or not
    an object) plus ``timestamp`` (request time, epoch seconds with fraction)
    and ``location`` (the station's coordinate, NULL when unregistered), as
    UTF-8 JSON bytes with NULLs written out.
    """
    parsed = F.from_json(F.col("body"), _BODY_DDL, _BODY_OPTIONS)
    with_parse = fetches.select("*", F.inline(F.array(F.struct(parsed.alias("_b")))))
    b = F.col("_b")
    good = with_success(with_parse).filter("succeeded")
    coords = (
        stations.select("station_id", "lat", "lon")
        .dropDuplicates(["station_id"])
        .withColumn("_registered", F.lit(True))
    )
    located = good.join(coords, "station_id", "left")

    # current_weather comes back as the object's JSON text; its members are
    # spliced in front of the two stamps, so keys and values stay as received.
    cw = F.trim(b.getField("current_weather"))
    members = F.trim(F.substring(cw, F.lit(2), F.length(cw) - F.lit(2)))
    whole = messages.field(messages.parse_object(F.col("body")), "current_weather")
    is_object = messages.parse_object(cw).isNotNull() & (F.schema_of_variant(whole) != "STRING")
    members = F.when(is_object, members).otherwise(F.lit(""))
    ts = F.unix_micros(F.col("requested_at")) / F.lit(1e6)
    location = F.when(F.col("_registered"), F.struct(F.col("lat").alias("lat"), F.col("lon").alias("lon")))
    stamps = F.to_json(
        F.struct(ts.alias("timestamp"), location.alias("location")), {"ignoreNullFields": "false"}
    )
    stamps = F.regexp_replace(stamps, '"(NaN|-?Infinity)"', "$1")  # numbers, not text
    stamp_members = F.substring(stamps, F.lit(2), F.length(stamps) - F.lit(2))
    head = F.when(members == F.lit(""), F.lit("")).otherwise(F.concat(members, F.lit(",")))
    text = F.concat(F.lit("{"), head, stamp_members, F.lit("}"))
    return located.select(
        "fetch_id",
        "station_id",
        "requested_at",
        F.lit(None).cast("binary").alias("key"),
        text.cast("binary").alias("value"),
        ts.alias("timestamp"),
        "lat",
        "lon",
    )


def as_topic(msgs: DataFrame, topic: str = "obs.raw", cycle: int = 0) -> DataFrame:
    """Messages in the shape of the raw topic, followed by their fetch and station id.

    Each task's messages form one partition.  Offsets count from 0 there, and
    from a later start in each later cycle.
    """
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    return msgs.select(
        "key", "value", F.lit(topic).alias("topic"), F.spark_partition_id().alias("partition"),
        (F.lit(cycle).cast("long") * F.lit(1 << 33) + place).alias("offset"),
        F.timestamp_micros((F.col("timestamp") * F.lit(1e6)).cast("long")).alias("timestamp"),
        F.lit(0).alias("timestampType"), "fetch_id", "station_id",
    )


def read_observations(records: DataFrame) -> DataFrame:
    """What a reader decodes from published messages, with their fetch and station id."""
    stamp = messages.json_double(messages.field(
        messages.parse_object(messages.payload_text(F.col("value"))), "timestamp"))
    return R.decode_messages(records).select(
        "fetch_id", "station_id", *schemas.READING_FIELDS, stamp.alias("timestamp"), "lat", "lon")


def ingest_observations(fetches: DataFrame, stations: DataFrame) -> DataFrame:
    """Messages for successful fetches with the fields a reader decodes from them."""
    return read_observations(as_topic(build_messages(fetches, stations)))


# Reference SQL (DuckDB dialect) over the fetch log ``fetch_responses``.
FETCH_FAILURE_RATES_SQL = """
WITH c AS (
  SELECT station_id, CAST(timezone('UTC', requested_at) AS DATE) AS day,
         CASE WHEN error IS NOT NULL OR http_status IS NULL THEN 'transport_errors'
              WHEN http_status NOT BETWEEN 200 AND 399 THEN 'http_errors'
              WHEN body IS NULL OR NOT coalesce(json_valid(body), false)
                   OR json_type(body) <> 'OBJECT' THEN 'bad_bodies'
              WHEN coalesce(json_type(body, '$.current_weather'), '') <> 'OBJECT' THEN 'no_current'
              ELSE 'ok' END AS outcome
  FROM fetch_responses
)
SELECT station_id, day, count(*) AS requests,
       count_if(outcome = 'ok') AS ok,
       count_if(outcome = 'transport_errors') AS transport_errors,
       count_if(outcome = 'http_errors') AS http_errors,
       count_if(outcome = 'bad_bodies') AS bad_bodies,
       count_if(outcome = 'no_current') AS no_current
FROM c GROUP BY station_id, day
"""

STATION_POLL_COVERAGE_SQL = """
WITH polls AS (
  SELECT station_id, CAST(timezone('UTC', requested_at) AS DATE) AS day, count(*) AS polls
  FROM fetch_responses GROUP BY ALL
), days AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM polls
), ids AS (
  SELECT station_id FROM stations UNION SELECT station_id FROM polls
), expected AS (
  SELECT i.station_id, d.day,
         CASE WHEN s.station_id IS NULL THEN NULL
              WHEN d.day < CAST(timezone('UTC', s.created_at) AS DATE) THEN 0.0::DOUBLE
              ELSE 86400::DOUBLE / CASE WHEN s.poll_seconds >= 1 THEN s.poll_seconds ELSE 60 END
         END AS expected_polls
  FROM ids i CROSS JOIN days d LEFT JOIN stations s USING (station_id)
)
SELECT station_id, day, coalesce(polls, 0) AS polls, expected_polls,
       coalesce(polls, 0) / nullif(expected_polls, 0) AS coverage
FROM expected LEFT JOIN polls USING (station_id, day)
"""
