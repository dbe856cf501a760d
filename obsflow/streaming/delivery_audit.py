"""Check that every successful poll reached the raw topic.

The poller sends without waiting for a receipt, so a lost message leaves no
trace in the topic.  The stream of fetches is joined with the stream of raw
messages within the poll period; a report then names the fetches without a
match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from obsflow.operators import fetches as FX
from obsflow.operators import readings as R
from obsflow.streaming import LIVE_TRIGGER

#: A message is sent within this many seconds after its poll.
SECONDS = 60
#: How late fetches and messages may arrive.
DELAY = "3 days"

_OBSERVATION = ("time", "lat", "lon")


def expected_messages(fetches: DataFrame, stations: DataFrame) -> DataFrame:
    """What each successful fetch should have published: ``fetch_id, station_id, requested_at, time, lat, lon``."""
    sent = FX.build_messages(fetches, stations).select("fetch_id", "station_id", "requested_at", "value")
    return R.decode_messages(sent).select("fetch_id", "station_id", "requested_at", *_OBSERVATION)


def traceable():
    """True where an observation can be told from others."""
    return (F.col("time").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
            & ~F.isnan("lat") & ~F.isnan("lon"))


def deliveries(expected: DataFrame, raw: DataFrame, seconds: int = SECONDS, delay: str = DELAY) -> DataFrame:
    """(fetch_id, delivered_at) for every record that delivers a fetch, as a batch or a stream.

    Both sides are kept as state only as long as a match can still arrive.
    """
    asked = expected.filter(traceable()).withWatermark("requested_at", delay)
    found = (R.decode_messages(raw).select("timestamp", *_OBSERVATION).filter(traceable())
             .withColumnsRenamed({c: f"_{c}" for c in _OBSERVATION}).withWatermark("timestamp", delay))
    same = [F.col(c) == F.col(f"_{c}") for c in _OBSERVATION]
    until = F.col("requested_at") + F.make_dt_interval(secs=F.lit(seconds))
    in_time = (F.col("timestamp") >= F.col("requested_at")) & (F.col("timestamp") <= until)
    return asked.join(found, [*same, in_time]).select("fetch_id", F.col("timestamp").alias("delivered_at"))


def start_delivery_audit(fetch_stream: DataFrame, raw_stream: DataFrame, stations: DataFrame, path: str,
                         checkpoint: str, trigger: dict = LIVE_TRIGGER) -> StreamingQuery:
    """Append every delivery to ``path`` as soon as both its fetch and its record were read."""
    found = deliveries(expected_messages(fetch_stream, stations), raw_stream)
    return (found.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())


def delivery_report(expected: DataFrame, delivered: DataFrame) -> DataFrame:
    """Every successful fetch with its first delivery: delivered, lost, or untraceable without a full observation."""
    first = delivered.groupBy("fetch_id").agg(F.min("delivered_at").alias("delivered_at"))
    status = (F.when(~traceable(), F.lit("untraceable")).when(F.col("delivered_at").isNull(), F.lit("lost"))
              .otherwise(F.lit("delivered")))
    return expected.join(first, "fetch_id", "left").select(
        "fetch_id", "station_id", "requested_at", status.alias("status"), "delivered_at")
