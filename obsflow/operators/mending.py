"""Rejected messages that are wrong only in how a value is written.

Older producers quote numbers or write times with seconds and zones.  Such a
message is rewritten and decoded once more; if it then is an accepted reading,
it can go back to the raw topic.  All else stays a dead letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.functions import messages
from obsflow.operators import readings as R

#: One JSON number, with white space around it.
NUMBER = r"^\s*(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*\z"
#: Year, month, day, hour, minute, seconds and zone of a time.
TIME = (r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?"
        r"(Z|[+-](?:0[0-9]|1[0-3]):[0-5][0-9]|[+-]14:00)?\z")

#: Fields that can be mended.
MENDED = ("time", "temperature", "windspeed")


def plain_number(text: Column) -> Column:
    """The number that a text holds, as written; NULL when it holds anything else."""
    return F.when(text.rlike(NUMBER), F.regexp_extract(text, NUMBER, 1))


def utc_minute(text: Column) -> Column:
    """A time as ``yyyy-MM-ddTHH:mm`` in UTC, without its seconds; NULL when it is no real date and time.

    A time without a zone is in UTC.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(text, TIME, i)

    seconds = F.coalesce(part(6).try_cast("int"), F.lit(0))
    local = F.try_make_timestamp_ntz(*(part(i).try_cast("int") for i in range(1, 6)),
                                     F.when(seconds < 60, F.lit(0)))
    zone = part(7)
    minutes = F.coalesce(F.substring(zone, 2, 2).try_cast("int") * 60 + F.substring(zone, 5, 2).try_cast("int"), F.lit(0))
    ahead = F.when(zone.startswith("-"), -minutes).otherwise(minutes)
    utc = local - F.make_dt_interval(F.lit(0), F.lit(0), ahead)
    return F.when(text.rlike(TIME), F.translate(F.substring(utc.cast("string"), 1, 16), " ", "T"))


def _with_member(text: Column, name: str, value: Column) -> Column:
    """The text of a JSON object in which a member that holds a string holds ``value`` instead.

    The member is rewritten where it stands, and all else is kept as written.
    If its key stands in the text more than once, or may be written with
    escapes, the member is added at the end: of repeated keys, the last counts.
    """
    member = rf'("{name}"\s*:\s*)"[^"]*"'
    once = (F.regexp_count(text, F.lit(f'"{name}"')) == 1) & ~text.contains("\\u")
    inside = F.regexp_replace(text, F.lit(member), F.concat(F.lit("$1"), value))
    body = F.regexp_replace(text, r"\}\s*\z", "")
    added = F.concat(body, F.lit(f',"{name}":'), value, F.lit("}"))
    return F.when(value.isNull(), text).when(once, inside).otherwise(added)


def mend_rejected(raw: DataFrame) -> DataFrame:
    """Every rejected message, with its mended form where there is one.

    Adds to the record ``payload``, its text, and ``reason``, why it was
    rejected; ``mended``, the message to send back, NULL when it would be
    rejected again; and ``time``, ``temperature`` and ``windspeed`` as decoded
    from the mended message.  A required field that is missing, null or
    boolean is not made up.  Repeated records are mended one by one.
    """
    rejected = R.with_reject_reason(R.decode_messages(raw)).filter(F.col("reason").isNotNull())
    parsed = R.parse_messages(rejected.select(*R.ENVELOPE, F.col("reason").alias("_reason")))
    held = {name: messages.json_string(messages.field(F.col(messages.PARSED), name)) for name in MENDED}
    minute = utc_minute(held["time"])
    right = {"time": F.when(minute != held["time"], F.concat(F.lit('"'), minute, F.lit('"')))}
    right |= {name: plain_number(held[name]) for name in MENDED[1:]}
    step = R.barrier(parsed, "_right", F.struct(*(value.alias(name) for name, value in right.items())))
    step = step.withColumnRenamed("value", "_received").withColumn("_text", messages.payload_text(F.col("_received")))
    for name in MENDED:
        after = _with_member(F.col("_text"), name, F.col(f"_right.{name}"))
        step = R.barrier(step, "_after", after).drop("_text").withColumnRenamed("_after", "_text")
    changed = F.coalesce(*(F.col(f"_right.{name}") for name in MENDED)).isNotNull()
    again = step.withColumn("value", F.when(changed, F.col("_text").cast("binary"))).drop(messages.PARSED, "_right", "_text")
    accepted = F.col("reason").isNull()
    return R.with_reject_reason(R.decode_messages(again)).select(
        "key", "topic", "partition", "offset", messages.readable_payload(F.col("_received")).alias("payload"),
        F.col("_reason").alias("reason"), F.when(accepted, F.col("value")).alias("mended"),
        *(F.when(accepted, F.col(name)).alias(name) for name in MENDED))
