"""Plain-Python model of message decoding and window summaries.

Used by the tests as an independent statement of the rules, computed row by
row with the standard ``json`` module over small tables.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

FIELDS = ("time", "interval", "temperature", "windspeed", "winddirection", "is_day", "weathercode")
INTS = ("interval", "is_day", "weathercode")
DOUBLES = ("temperature", "windspeed", "winddirection")
TIME_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}")
CATEGORIES = {0: "clear", 1: "cloudy", 2: "cloudy", 3: "cloudy", 45: "fog", 48: "fog",
              51: "drizzle", 53: "drizzle", 55: "drizzle", 61: "rain", 63: "rain", 65: "rain"}


def _number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def decode(value: bytes | None) -> dict:
    out = {f: None for f in FIELDS}
    out.update(lat=None, lon=None, malformed=True)
    if value is None:
        return out
    try:
        obj = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return out
    if not isinstance(obj, dict):
        return out
    out["malformed"] = False
    for f in FIELDS:
        v = obj.get(f)
        if f == "time":
            out[f] = v if isinstance(v, str) else None
        elif f in INTS:
            out[f] = v if (type(v) is int and -2**31 <= v < 2**31) else None
        else:
            out[f] = float(v) if _number(v) else None
    loc = obj.get("location")
    if isinstance(loc, dict):
        for axis in ("lat", "lon"):
            v = loc.get(axis)
            out[axis] = float(v) if _number(v) else None
    return out


def event_time(time: str | None):
    if time is None or not TIME_RE.fullmatch(time):
        return None
    try:
        t = dt.datetime.strptime(time, "%Y-%m-%dT%H:%M")
    except ValueError:
        return None
    return t + dt.timedelta(hours=7)


def wind_level(ws):
    if ws < 5:
        return "low"
    if ws < 15:
        return "medium"
    return "high"


def labels(r):
    return (wind_level(r["windspeed"]), "day" if r["is_day"] == 1 else "night",
            CATEGORIES.get(r["weathercode"], "unknown"))


def accepted(rows: list[dict]) -> list[dict]:
    """rows: dicts with the envelope columns; returns decoded accepted readings."""
    out = []
    for r in rows:
        d = decode(r["value"])
        if d["malformed"] or d["time"] is None or d["temperature"] is None or d["windspeed"] is None:
            continue
        et = event_time(d["time"])
        if et is None:
            continue
        d.update(event_time=et, timestamp=r["timestamp"], partition=r["partition"],
                 offset=r["offset"], topic=r["topic"])
        out.append(d)
    return out


def _nanmax(xs):
    return math.nan if any(math.isnan(x) for x in xs) else max(xs)


def window_summary(readings: list[dict], minutes: int = 5, keys=()) -> dict:
    groups: dict = {}
    for r in readings:
        et = r["event_time"]
        start = et - dt.timedelta(minutes=et.minute % minutes, seconds=et.second,
                                  microseconds=et.microsecond)
        if minutes == 60:
            start = et.replace(minute=0, second=0, microsecond=0)
        k = tuple(r[c] for c in keys) + (start,)
        groups.setdefault(k, []).append(r)
    result = {}
    for k, rs in groups.items():
        temps = [r["temperature"] for r in rs]
        winds = [r["windspeed"] for r in rs]
        first = min(rs, key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
        result[k] = (k[-1] + dt.timedelta(minutes=minutes), sum(temps) / len(temps),
                     sum(winds) / len(winds), _nanmax(temps), _nanmax(winds), *labels(first))
    return result
