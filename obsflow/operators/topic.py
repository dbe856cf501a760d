"""Audits of the raw topic: offsets, redelivery, payload keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.functions import messages
from obsflow.operators import readings as R

PARTITION = ("topic", "partition")


def offset_gap_report(raw: DataFrame) -> DataFrame:
    """Offset range, distinct records and missing offsets per topic partition.

    Copies at one offset are first collapsed by a partial aggregate on
    (topic, partition, offset), then counted per partition.
    """
    offsets = raw.select(*PARTITION, "offset").distinct()
    agg = offsets.groupBy(*PARTITION).agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("records"),
    )
    missing = F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")
    return agg.withColumn("missing", missing)


def _digest(c):
    # SHA-256 plus length identifies a payload; NULL stays NULL so that NULL
    # keys group together and NULL values can be told apart.
    return F.when(c.isNotNull(), F.struct(F.length(c).alias("n"), F.sha2(c, 256).alias("h")))


def duplicate_delivery_report(raw: DataFrame) -> DataFrame:
    """Rows, distinct offsets, same-offset copies and producer resends per
    topic partition.

    A resend is an offset whose (key, value) bytes equal those at a smaller
    offset of the same partition.  Payloads are compared by digest, so the
    shuffle carries 40 bytes per record instead of the message.
    """
    per_offset = raw.groupBy(*PARTITION, "offset").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.first(_digest(F.col("key"))).alias("_k"),
        F.first(_digest(F.col("value"))).alias("_v"),
    )
    per_payload = per_offset.groupBy(*PARTITION, "_k", "_v").agg(
        F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_offsets")
    )
    resent = F.when(F.col("_v").isNotNull(), F.col("_offsets") - 1).otherwise(0)
    out = per_payload.groupBy(*PARTITION).agg(
        F.sum("_rows").alias("rows"), F.sum("_offsets").alias("records"), F.sum(resent).alias("resent")
    )
    return out.select(*PARTITION, "rows", "records", (F.col("rows") - F.col("records")).alias("copies"), "resent")


def payload_key_profile(raw: DataFrame) -> DataFrame:
    """Top-level keys of well-formed payloads and how many messages hold each."""
    keys = R.parse_messages(raw).select(F.explode(messages.object_keys(F.col(messages.PARSED))).alias("key_name"))
    return keys.groupBy("key_name").agg(F.count(F.lit(1)).alias("messages"))


def raw_tap(raw: DataFrame) -> DataFrame:
    """Payload as text with partition and offset; nothing is parsed."""
    return raw.select(messages.readable_payload(F.col("value")).alias("payload"), "partition", "offset")


# Reference SQL (DuckDB dialect) over the raw topic table ``raw_messages``.
OFFSET_GAP_SQL = """
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "offset") AS records,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing
FROM raw_messages
GROUP BY topic, "partition"
"""

DUPLICATE_DELIVERY_SQL = """
WITH o AS (
  SELECT topic, "partition", "offset", any_value(key) AS key, any_value(value) AS value, count(*) AS n
  FROM raw_messages GROUP BY topic, "partition", "offset"
), r AS (
  SELECT o.*, o.value IS NOT NULL AND EXISTS (
    SELECT 1 FROM o AS p
    WHERE p.topic = o.topic AND p."partition" = o."partition" AND p."offset" < o."offset"
      AND p.value = o.value AND p.key IS NOT DISTINCT FROM o.key) AS resent
  FROM o
)
SELECT topic, "partition", CAST(sum(n) AS BIGINT) AS rows, count(*) AS records,
       CAST(sum(n) - count(*) AS BIGINT) AS copies, count_if(resent) AS resent
FROM r GROUP BY topic, "partition"
"""
