"""The live job with every output: stored windows, processed readings and dead letters.

Each raw record reaches exactly one of the two topics, so nothing that was read
vanishes.  The three queries have checkpoints of their own and resume from them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from obsflow.streaming import LIVE_TRIGGER, summary, topic_jobs


def start_delivery_job(raw_stream: DataFrame, folder: str, trigger: dict = LIVE_TRIGGER,
                       database: Callable[[DataFrame], None] | None = None) -> list[StreamingQuery]:
    """Start all outputs below ``folder``: stream_aggregates, processed and dead_letter.

    ``database`` also receives each micro-batch's windows, without batch id;
    for a JDBC table pass a function that calls ``aggregate_table.append_jdbc``.
    End the job with ``control.run_until_any_ends``.
    """
    checkpoint = f"{folder}/checkpoints"
    return [
        summary.start_table_sink(summary.summary_stream(raw_stream), f"{folder}/stream_aggregates",
                                 f"{checkpoint}/table", trigger, database=database),
        topic_jobs.start_processed_publisher(raw_stream, f"{folder}/processed", f"{checkpoint}/processed", trigger),
        topic_jobs.start_dead_letter_publisher(raw_stream, f"{folder}/dead_letter", f"{checkpoint}/dead_letter", trigger),
    ]
