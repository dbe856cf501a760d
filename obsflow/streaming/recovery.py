"""Rebuild the aggregate table from the summary job's checkpoint.

The checkpoint holds the totals of every window, so a lost table can be
restored without the raw topic, whose old records may have expired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.operators import windows as W
from obsflow.sinks import aggregate_table

#: The buffers of ``windows.window_aggregates`` in their order; the state names several of them alike.
BUFFERS = ("struct<sum_temperature:double, count_temperature:bigint, sum_windspeed:double, count_windspeed:bigint, "
           "max_temperature:double, max_windspeed:double, "
           "first:struct<windspeed:double, is_day:int, weathercode:int>, "
           "arrival:struct<timestamp:timestamp, partition:int, offset:bigint>>")


def checkpointed_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The summary as of the last committed micro-batch, one row per window.

    Only reads the checkpoint, so the job can go on from it.
    """
    state = spark.read.format("statestore").load(checkpoint)
    totals = state.select("key.window", F.col("value").cast(BUFFERS).alias("v"))
    means = [(F.col(f"v.sum_{c}") / F.col(f"v.count_{c}")).alias(f"avg_{c}") for c in ("temperature", "windspeed")]
    return W.finish_summary(totals.select("window", *means, "v.max_temperature", "v.max_windspeed",
                                          F.col("v.first").alias("_first")))


def last_batch(spark: SparkSession, checkpoint: str) -> int:
    """Id of the last micro-batch that the checkpoint holds as done."""
    return spark.read.format("state-metadata").load(checkpoint).agg(F.max("maxBatchId")).first()[0]


def restore_table(spark: SparkSession, checkpoint: str, table_path: str) -> None:
    """Write every window of the checkpoint to the aggregate table at ``table_path``.

    Rows get the id of the last finished micro-batch, which later revisions
    exceed.  Doing it again replaces them.
    """
    aggregate_table.create_if_absent(spark, table_path)
    aggregate_table.replace_batch(checkpointed_windows(spark, checkpoint), table_path, last_batch(spark, checkpoint))
