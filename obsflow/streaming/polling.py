"""Polling as a long-running stream: all stations together, or each at its own period.

``start_scheduled_polls`` reads the schedule source, which keeps the time it
has reached in the checkpoint.  ``start_poll_loop`` also publishes: a ``rate-micro-batch`` source emits one tick per trigger; each micro-batch
polls every pollable station through the transport, builds the raw messages
and publishes them.  The trigger interval is the poll period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from obsflow.operators import fetches as FX
from obsflow.operators import polling as P
from obsflow.sinks import topic_folder
from obsflow.sources.poll_schedule import PollSchedule

POLL_PERIOD = {"processingTime": "60 seconds"}


def publish_cycle(stations: DataFrame, transport: P.Transport, topic_path: str, cycle: int,
                  topic: str = "obs.raw") -> None:
    """Poll once and append the cycle's messages to the topic folder."""
    responses = P.with_fetch_ids(P.fetch_observations(stations, transport), cycle).persist()
    try:
        msgs = FX.build_messages(responses, stations)
        records = FX.as_topic(msgs, topic, cycle)
        topic_folder.write_folder(records, topic_path)
    finally:
        responses.unpersist()


def start_poll_loop(spark: SparkSession, stations: DataFrame, transport: P.Transport, topic_path: str,
                    checkpoint: str, trigger: dict = POLL_PERIOD) -> StreamingQuery:
    """Run the poll-and-publish cycle once per trigger until stopped."""
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()

    def cycle(_: DataFrame, batch_id: int) -> None:
        publish_cycle(stations, transport, topic_path, batch_id)

    return ticks.writeStream.foreachBatch(cycle).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def schedule_options(stations: DataFrame, start: int, end: int | None = None) -> dict[str, str]:
    """Options of the schedule source for the poll periods that stations have now."""
    periods = [str(row[0]) for row in stations.select(P.poll_period()).distinct().collect()]
    options = {"start": str(start), "periods": ",".join(periods) or str(P.DEFAULT_SECONDS), "shards": str(P.SHARDS)}
    return options if end is None else {**options, "end": str(end)}


def start_scheduled_polls(stations: DataFrame, transport: P.Transport, path: str, checkpoint: str, start: int,
                          end: int | None = None, trigger: dict = POLL_PERIOD) -> StreamingQuery:
    """Poll each station at its own period from ``start`` (epoch seconds) on, storing the answers at ``path``.

    After a stop, the same checkpoint makes up for the polls that were due
    since, each once.  A failed poll is stored with its error and not retried.
    """
    spark = stations.sparkSession
    spark.dataSource.register(PollSchedule)
    due = spark.readStream.format("poll_schedule").options(**schedule_options(stations, start, end)).load()
    return (P.scheduled_polls(due, stations, transport).writeStream.format("parquet").option("path", path)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())
