"""Batch readers for the telemetry tables stored as Parquet.

Every reader takes the folder that holds the tables; a table ``name`` lives at
``<folder>/<name>.parquet``.  Readers select only what the callers project, so
column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def raw_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The raw topic as a Kafka source presents it: key, value, topic,
    partition, offset, timestamp, timestampType."""
    return read_table(spark, folder, "raw_messages")


def stations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stations")


def fetch_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fetch_responses")


def stream_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stream_aggregates")
