"""Mended messages against a plain model, and the laws that they keep."""

import datetime as dt
import json
import re

import pytest

from obsflow.operators import mending, readings
from obsflow.plans import batch
from tests.helpers import assert_same_rows, read_rows

NUMBER = re.compile(r"\s*(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)\s*", re.ASCII)
TIME = re.compile(r"(\d{4})-(\d\d?)-(\d\d?)[T ](\d\d?):(\d\d)(?::(\d\d))?(Z|[+-]\d\d:\d\d)?", re.ASCII)


def number(value):
    match = NUMBER.fullmatch(value) if isinstance(value, str) else None
    return float(match[1]) if match else value


def minute(text):
    match = TIME.fullmatch(text)
    if not match:
        return None
    zone = match[7] or "Z"
    ahead = 0 if zone == "Z" else (int(zone[1:3]) * 60 + int(zone[4:])) * (-1 if zone[0] == "-" else 1)
    if abs(ahead) > 840 or int(zone[4:] or 0) > 59:
        return None
    try:
        local = dt.datetime(*(int(x or 0) for x in match.groups()[:6]))
    except ValueError:
        return None
    return (local - dt.timedelta(minutes=ahead)).strftime("%Y-%m-%dT%H:%M")


def model(letter):
    message = json.loads(letter["payload"])
    values = [number(message.get(name)) for name in mending.MENDED[1:]]
    if not isinstance(message.get("time"), str) or any(isinstance(v, bool) or not isinstance(v, (int, float)) for v in values):
        return None
    time = minute(message["time"])
    return time and (letter["topic"], letter["partition"], letter["offset"], time, *map(float, values))


@pytest.mark.parametrize("scale", ["sf0001", "sf001", "odd"])
def test_same_as_model(spark, request, scale):
    folder = request.getfixturevalue(scale)
    letters = [r.asDict() for r in batch.dead_letter_messages(spark, folder).collect()]
    expected = [row for x in letters if x["reason"] != "malformed" and (row := model(x))]
    assert expected
    assert_same_rows(batch.recover_dead_letters(spark, folder).collect(), expected)


def judged(spark, payloads):
    rows = [(None, p.encode(), "obs.raw", 0, i, dt.datetime(2026, 2, 1), 0) for i, p in enumerate(payloads)]
    raw = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, "
                                      "timestamp timestamp, timestampType int")
    return mending.mend_rejected(raw)


def test_only_the_wrong_value_changes(spark):
    # Messages made up for this test.
    cases = {
        '{"time":"2026-2-3 4:05:59+07:00", "temperature" : " 21.50\\t","windspeed":3,"winddirection":NaN,"n":1.10}':
            '{"time":"2026-02-02T21:05", "temperature" : 21.50,"windspeed":3,"winddirection":NaN,"n":1.10}',
        '{"time":"2026-02-03T04:05","temperature":1,"windspeed":"-2e1","location":{"lat":1.0,"lon":2.0}}':
            '{"time":"2026-02-03T04:05","temperature":1,"windspeed":-2e1,"location":{"lat":1.0,"lon":2.0}}',
        '{"debug":{"windspeed":"7"},"time":"2026-02-03T04:05","temperature":1,"windspeed":"8"} ':
            '{"debug":{"windspeed":"7"},"time":"2026-02-03T04:05","temperature":1,"windspeed":"8","windspeed":8}',
        '{"time":"2026-02-03T04:05Z","t\\u0065mperature":"5","windspeed":8}':
            '{"time":"2026-02-03T04:05Z","t\\u0065mperature":"5","windspeed":8,"time":"2026-02-03T04:05","temperature":5}',
    }
    found = {r.payload: r for r in judged(spark, cases).collect()}
    assert {payload: bytes(r.mended).decode() for payload, r in found.items()} == cases


def test_what_stays_a_fault(spark):
    good = {"time": "2026-02-03T04:05Z", "temperature": "1", "windspeed": "2"}
    wrong = [("time", x) for x in ("2026-02-30T04:05", "2026-02-03T24:00", "2026-02-03t04:05", "2026-02-03T04:05z",
                                   "2026-02-03  04:05", "2026-02-03T04:05:60", "2026-02-03T04:05+14:01", " 2026-02-03T04:05",
                                   "2026-02-03T04:05\n", "2026-02-03T04:05+0700", "n/a", "", None, 5)]
    wrong += [("temperature", x) for x in ("NaN", "1,5", "01", "+1", ".5", "1.", "0x1", "", "1 2", "1" * 5000 + "x", None, True)]
    payloads = [json.dumps(good | {name: value}) for name, value in wrong] + ["[]", "", '{"time":"2026-02-03T04:05Z"}']
    rows = judged(spark, payloads).collect()
    assert len(rows) == len(payloads)
    assert [r.payload for r in rows if r.mended is not None] == []


def test_returned_messages_decode_to_their_rows(spark, sf0001):
    rows = mending.mend_rejected(batch.tables.raw_messages(spark, sf0001)).filter("mended is not null").cache()
    raw = rows.selectExpr("key", "mended as value", "topic", "partition", "offset", "timestamp_seconds(0) as timestamp",
                          "0 as timestampType")
    back = readings.readings_from_raw(raw).select("topic", "partition", "offset", *mending.MENDED)
    assert_same_rows(back.collect(), rows.select(back.columns).collect())
    source = {(r["partition"], r["offset"]): r["value"] for r in read_rows(sf0001, "raw_messages")}
    for row in rows.collect():
        kept = json.loads(source[row.partition, row.offset])
        sent = json.loads(bytes(row.mended))
        assert repr({**sent, **{k: None for k in mending.MENDED}}) == repr({**kept, **{k: None for k in mending.MENDED}})
