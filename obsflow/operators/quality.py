"""Quality views of the raw topic: rejects, dead letters, range checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow import schemas
from obsflow.functions import messages
from obsflow.operators import readings as R

OUTCOMES = (*schemas.REJECT_REASONS, "accepted")


def decoded_readings(raw: DataFrame) -> DataFrame:
    """Every record decoded, with the flag (one row out per row in)."""
    return R.decode_messages(raw).select(
        "topic", "partition", "offset", *schemas.READING_FIELDS, "malformed"
    )


def well_formed(raw: DataFrame) -> DataFrame:
    """Records whose payload is one JSON object, without the flag."""
    return (
        R.decode_messages(raw)
        .filter(~F.col("malformed"))
        .select("topic", "partition", "offset", *schemas.READING_FIELDS)
    )


def with_required(raw: DataFrame) -> DataFrame:
    """Well-formed records carrying time, temperature and wind speed."""
    return well_formed(raw).filter(R.has_required_fields())


def timed(raw: DataFrame) -> DataFrame:
    """Records with the required fields and a valid time, with event time."""
    kept = R.decode_messages(raw).filter(~F.col("malformed") & R.has_required_fields())
    return R.with_event_time(kept).filter(F.col("event_time").isNotNull()).select(
        "topic", "partition", "offset", "time", "event_time"
    )


def dead_letters(raw: DataFrame, check_ranges: bool = False) -> DataFrame:
    """Rejected records with their payload text and first failed rule."""
    return (
        R.with_reject_reason(R.decode_messages(raw), check_ranges)
        .filter(F.col("reason").isNotNull())
        .select(
            "topic",
            "partition",
            "offset",
            messages.readable_payload(F.col("value")).alias("payload"),
            "reason",
        )
    )


def reject_reason_counts(raw: DataFrame) -> DataFrame:
    """Records per outcome, all five outcomes present, summing to the input.

    One pass of conditional counts, then a five-row unpivot: no join and no
    shuffle beyond the single global aggregate.
    """
    outcome = F.coalesce(F.col("reason"), F.lit("accepted"))
    counts = R.with_reject_reason(R.decode_messages(raw), check_ranges=True).agg(
        *[F.count_if(outcome == F.lit(o)).alias(o) for o in OUTCOMES]
    )
    return counts.unpivot([], list(OUTCOMES), "reason", "messages")


def range_violations(raw: DataFrame) -> DataFrame:
    """Broken range rules of every accepted reading (an empty list when clean)."""
    return R.readings_from_raw(raw).select(
        "topic", "partition", "offset", R.violations().alias("violations")
    )
