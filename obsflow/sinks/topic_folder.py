"""Topic-shaped outputs: JSON messages as Parquet envelopes or Kafka records."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _is_number(field: T.StructField) -> bool:
    return isinstance(field.dataType, T.FractionalType)


def json_value(df: DataFrame) -> Column:
    """All columns of ``df`` as a UTF-8 JSON object with NULL fields written out.

    NaN and infinite numbers are written bare, as the reader of messages
    expects them; Spark would write them as text.
    """
    members = []
    for numbers, fields in groupby(df.schema, _is_number):
        part = F.to_json(F.struct(*(F.col(f"`{f.name}`") for f in fields)), {"ignoreNullFields": "false"})
        if numbers:
            part = F.regexp_replace(part, ':"(NaN|-?Infinity)"', ":$1")
        members.append(F.substring(part, F.lit(2), F.length(part) - 2))
    return F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}")).cast("binary")


def as_records(df: DataFrame, key: Column | None = None) -> DataFrame:
    """Rows as unkeyed (or keyed) JSON records: ``key, value``."""
    k = key if key is not None else F.lit(None).cast("binary")
    return df.select(k.alias("key"), json_value(df).alias("value"))


def write_folder(records: DataFrame, path: str, mode: str = "append") -> None:
    """Write ``key, value`` records to a Parquet folder of topic shape."""
    records.write.mode(mode).parquet(path)


def write_kafka(records: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish ``key, value`` records to a Kafka topic (needs the connector)."""
    (
        records.write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
