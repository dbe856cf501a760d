"""Climate views, gap filling, sketches and last-known weather against plain Python."""

import datetime as dt
import math
from collections import defaultdict

import pytest

from obsflow.operators import climate, last_known
from obsflow.operators import readings as R
from obsflow.plans import batch
from obsflow.sources import tables
from tests import brute_force
from tests.helpers import assert_same_rows, read_rows

SCALES = pytest.mark.parametrize("scale", ["sf001", "odd"])


def placed_readings(folder):
    rows = brute_force.accepted(read_rows(folder, "raw_messages"))
    return [r for r in rows if r["lat"] is not None and r["lon"] is not None]


def distinct(readings):
    """The first reading to arrive of each observation."""
    first = {}
    for r in sorted(readings, key=lambda r: (r["timestamp"], r["partition"], r["offset"]), reverse=True):
        first[r["lat"], r["lon"], r["time"]] = r
    return list(first.values())


def in_range(r):
    return (-80 <= r["temperature"] <= 60 and 0 <= r["windspeed"] <= 200
            and (r["winddirection"] is None or 0 <= r["winddirection"] <= 360)
            and r["is_day"] in (None, 0, 1) and (r["weathercode"] is None or r["weathercode"] >= 0))


@SCALES
def test_climate_report(spark, request, scale):
    folder = request.getfixturevalue(scale)
    index = {(r.lat, r.lon): (r.station_id, r.zone) for r in batch.ST.coordinate_index(
        tables.stations(spark, folder), with_zone=True).collect()}
    groups = defaultdict(list)
    for r in filter(in_range, distinct(placed_readings(folder))):
        station, zone = index.get((r["lat"], r["lon"]), (None, "Asia/Ho_Chi_Minh"))
        day = r["event_time"].date()
        for period, start in (("day", day), ("month", day.replace(day=1))):
            for place, key in (("station", (station, zone)), ("zone", (None, zone)), ("network", (None, None))):
                groups[(place, period, *key, start)].append(r)
    expected = [(*key, len(rs), min(r["temperature"] for r in rs), sum(r["temperature"] for r in rs) / len(rs),
                 max(r["temperature"] for r in rs), max(r["windspeed"] for r in rs)) for key, rs in groups.items()]
    assert_same_rows(batch.climate_report(spark, folder).collect(), expected)


@SCALES
def test_fill_hourly_gaps(spark, request, scale):
    folder = request.getfixturevalue(scale)
    hours = defaultdict(lambda: defaultdict(list))
    for r in distinct(placed_readings(folder)):
        if math.isfinite(r["temperature"]):
            hours[r["lat"], r["lon"]][r["event_time"].replace(minute=0)].append(r["temperature"])
    expected = []
    for place, by_hour in hours.items():
        means = sorted((h, sum(t) / len(t)) for h, t in by_hour.items())
        expected += [(*place, h, t, False) for h, t in means]
        for (h0, t0), (h1, t1) in zip(means, means[1:]):
            apart = round((h1 - h0).total_seconds() / 3600)
            if 1 < apart <= 6:
                expected += [(*place, h0 + dt.timedelta(hours=i), t0 + (t1 - t0) * i / apart, True)
                             for i in range(1, apart)]
    assert any(row[-1] for row in expected)
    assert_same_rows(batch.fill_hourly_gaps(spark, folder).collect(), expected)


@SCALES
def test_period_statistics_within_their_error(spark, request, scale):
    folder = request.getfixturevalue(scale)
    groups = defaultdict(list)
    for r in placed_readings(folder):
        if math.isfinite(r["temperature"]):
            day = r["event_time"].date()
            groups["week", day - dt.timedelta(days=day.weekday())].append(r)
            groups["month", day.replace(day=1)].append(r)
    found = batch.period_statistics(spark, folder).collect()
    assert {(r.period, r.start_day) for r in found} == groups.keys() and len(found) == len(groups)
    for r in found:
        rows = groups[r.period, r.start_day]
        exact = len({(x["lat"], x["lon"]) for x in rows})
        assert r.readings == len(rows) and abs(r.locations - exact) <= max(1, 0.05 * exact)
        ordered = sorted(x["temperature"] for x in rows)
        for q, value in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            low = 1 + sum(t < value for t in ordered)
            high = sum(t <= value for t in ordered)
            wanted, slack = math.ceil(q * len(ordered)), max(1, 0.02 * len(ordered))
            assert value in ordered and low - slack <= wanted <= high + slack


def test_stored_days_merge_to_any_span(spark, sf001):
    readings = R.readings_from_raw(tables.raw_messages(spark, sf001))
    daily = climate.daily_sketches(readings)
    (whole,) = climate.span_statistics(daily).collect()
    assert whole.readings == sum(r.readings for r in daily.select("readings").collect())
    size = "octet_length(temperatures) + octet_length(locations)"
    assert daily.selectExpr(f"max({size})").first()[0] < 40_000  # however many readings a day has


@SCALES
@pytest.mark.parametrize("minutes", [60, 7 * 24 * 60])
def test_last_known_at_poll(spark, request, scale, minutes):
    folder = request.getfixturevalue(scale)
    places = {s["station_id"]: (s["lat"], s["lon"]) for s in read_rows(folder, "stations")}
    known = defaultdict(list)
    for r in placed_readings(folder):
        known[r["lat"], r["lon"]].append(r)
    ok = {r.fetch_id for r in batch.FX.build_messages(
        tables.fetch_responses(spark, folder), tables.stations(spark, folder)).select("fetch_id").collect()}
    expected = []
    for f in read_rows(folder, "fetch_responses"):
        before = [r for r in known.get(places.get(f["station_id"]), ()) if r["timestamp"] < f["requested_at"]]
        best = max(before, key=lambda r: (r["event_time"], r["timestamp"], r["partition"], r["offset"]), default=None)
        values = (None,) * 4
        if best:
            observed = dt.datetime.fromisoformat(best["time"]).replace(tzinfo=dt.timezone.utc)
            age = (f["requested_at"] - observed).total_seconds()
            values = (best["time"], best["temperature"], best["windspeed"], age)
        expected.append((f["fetch_id"], f["station_id"], f["requested_at"], f["fetch_id"] not in ok, *values))
    assert any(row[4] for row in expected)
    found = last_known.last_known_at_poll(
        tables.fetch_responses(spark, folder), R.readings_from_raw(tables.raw_messages(spark, folder)),
        tables.stations(spark, folder), minutes)
    rows = [(*r[:2], r.requested_at.astimezone(dt.timezone.utc), *r[3:]) for r in found.collect()]
    assert_same_rows(rows, expected)
