"""Streaming readers that yield the raw topic envelope.

Every source returns the same columns as Spark's Kafka source (``key, value,
topic, partition, offset, timestamp, timestampType``), so the pipeline does
not care whether it reads a broker or a landed folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from obsflow import schemas
from obsflow.sources.tables import table_path

ENVELOPE_COLUMNS = tuple(schemas.RAW_ENVELOPE.fieldNames())


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    extra_options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to a topic from the earliest offset, tolerating lost offsets.

    ``max_offsets_per_trigger`` bounds the records of each micro-batch, so a
    backlog is worked off in steady batches instead of one huge first batch.
    Needs the Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "false")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (extra_options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*ENVELOPE_COLUMNS)


def file_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    schema: StructType = schemas.RAW_ENVELOPE,
) -> DataFrame:
    """Stream Parquet files, by default of the envelope shape, from ``folder``.

    ``file_glob`` restricts the files (for example one table's file in a
    folder of tables); ``max_files_per_trigger`` bounds each micro-batch.
    Files are taken oldest first, so each file is one unit of replay.  A file
    that is gone by the time it is read is skipped.
    """
    reader = spark.readStream.schema(schema).option("ignoreMissingFiles", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder).select(*schema.fieldNames())


def table_stream(spark: SparkSession, tables_folder: str, max_files_per_trigger: int | None = None,
                 name: str = "raw_messages", schema: StructType = schemas.RAW_ENVELOPE) -> DataFrame:
    """A table of a folder of tables, by default the raw topic, read as a stream.

    The table may be one Parquet file or a folder of many.
    """
    path = table_path(tables_folder, name)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(place):
        raise FileNotFoundError(path)
    if files.getFileStatus(place).isDirectory():
        return file_stream(spark, path, None, max_files_per_trigger, schema)
    return file_stream(spark, tables_folder, f"{name}.parquet", max_files_per_trigger, schema)
