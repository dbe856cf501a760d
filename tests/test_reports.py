"""Quality reports, topic audits, station lookups and approximate statistics."""

import collections
import datetime as dt
import json
import math
import zoneinfo

from pyspark.sql import functions as F

from obsflow.operators import fetches as FX
from obsflow.operators import locations as L
from obsflow.operators import quality as Q
from obsflow.operators import readings as R
from obsflow.operators import stations as ST
from obsflow.operators import topic as TP
from obsflow.sources import tables
from tests import brute_force as bf
from tests.helpers import assert_same_rows, read_rows


def _reason(raw):
    d = bf.decode(raw["value"])
    if d["malformed"]:
        return "malformed", d
    if d["time"] is None or d["temperature"] is None or d["windspeed"] is None:
        return "missing_field", d
    if bf.event_time(d["time"]) is None:
        return "bad_time", d
    return None, d


def _violations(d):
    out = []
    for name, lo, hi in (("temperature", -80, 60), ("windspeed", 0, 200), ("winddirection", 0, 360)):
        v = d[name]
        if v is not None and (math.isnan(v) or not lo <= v <= hi):
            out.append(name)
    if d["is_day"] is not None and d["is_day"] not in (0, 1):
        out.append("is_day")
    if d["weathercode"] is not None and d["weathercode"] < 0:
        out.append("weathercode")
    return out


def test_dead_letters_and_reason_counts(spark, odd):
    rows = read_rows(odd, "raw_messages")
    raw = tables.raw_messages(spark, odd)
    exp_dead, counts = [], collections.Counter()
    for r in rows:
        reason, d = _reason(r)
        if reason:
            payload = None if r["value"] is None else r["value"].decode("utf-8", errors="replace")
            exp_dead.append((r["topic"], r["partition"], r["offset"], payload, reason))
            counts[reason] += 1
        else:
            counts["out_of_range" if _violations(d) else "accepted"] += 1
    assert_same_rows(Q.dead_letters(raw).collect(), exp_dead)
    got = {r.reason: r.messages for r in Q.reject_reason_counts(raw).collect()}
    assert got == {k: counts.get(k, 0) for k in Q.OUTCOMES}
    assert sum(got.values()) == len(rows)
    accepted = R.readings_from_raw(raw).count()
    assert accepted + Q.dead_letters(raw).count() == len(rows)


def test_range_violations(spark, odd):
    exp = []
    for r in read_rows(odd, "raw_messages"):
        reason, d = _reason(r)
        if reason is None:
            exp.append((r["topic"], r["partition"], r["offset"], _violations(d)))
    got = Q.range_violations(tables.raw_messages(spark, odd)).collect()
    assert_same_rows(got, exp)


def test_payload_key_profile(spark, odd):
    counts = collections.Counter()
    for r in read_rows(odd, "raw_messages"):
        if bf.decode(r["value"])["malformed"]:
            continue
        pairs = json.loads(r["value"].decode("utf-8"), object_pairs_hook=lambda p: p)
        counts.update({k for k, _ in pairs})
    got = TP.payload_key_profile(tables.raw_messages(spark, odd)).collect()
    assert_same_rows(got, list(counts.items()))


def test_raw_tap_passes_everything(spark, odd):
    raw = tables.raw_messages(spark, odd)
    assert TP.raw_tap(raw).count() == raw.count()


def _rank_ok(values, q, got, tol=0.01):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= max(tol * n, 1) for r in ranks)


def test_fetch_latency_quantiles(spark, odd):
    per = collections.defaultdict(list)
    for r in read_rows(odd, "fetch_responses"):
        if r["elapsed_ms"] is not None:
            per[r["station_id"]].append(r["elapsed_ms"])
    for row in FX.fetch_latency_quantiles(tables.fetch_responses(spark, odd)).collect():
        vals = per[row.station_id]
        assert row.max_ms == max(vals)
        for q, v in ((0.5, row.p50_ms), (0.95, row.p95_ms), (0.99, row.p99_ms)):
            assert _rank_ok(vals, q, v)


def test_arrival_lag_quantiles(spark, odd):
    per = collections.defaultdict(list)
    for r in bf.accepted(read_rows(odd, "raw_messages")):
        obs = dt.datetime.strptime(r["time"], "%Y-%m-%dT%H:%M").replace(tzinfo=dt.timezone.utc)
        per[(r["lat"], r["lon"])].append((r["timestamp"] - obs).total_seconds())
    got = L.arrival_lag_quantiles(R.readings_from_raw(tables.raw_messages(spark, odd))).collect()
    assert len(got) == len(per)
    for row in got:
        vals = per[(row.lat, row.lon)]
        assert row.readings == len(vals)
        assert math.isclose(row.max_lag_s, max(vals), abs_tol=1e-6)
        assert _rank_ok([round(v, 6) for v in vals], 0.5, round(row.p50_lag_s, 6))
        assert _rank_ok([round(v, 6) for v in vals], 0.95, round(row.p95_lag_s, 6))


def test_approx_active_locations(spark, odd):
    per = collections.defaultdict(set)
    for r in bf.accepted(read_rows(odd, "raw_messages")):
        if r["lat"] is not None and r["lon"] is not None:
            per[r["timestamp"].astimezone(dt.timezone.utc).date()].add((r["lat"], r["lon"]))
    got = L.approx_active_locations(R.readings_from_raw(tables.raw_messages(spark, odd))).collect()
    assert {r.day for r in got} == set(per)
    for r in got:
        exact = len(per[r.day])
        assert abs(r.locations - exact) <= max(1, 0.05 * exact)


def test_late_arrival_share(spark, odd):
    per = collections.Counter()
    late = collections.Counter()
    for r in bf.accepted(read_rows(odd, "raw_messages")):
        et = r["event_time"]
        start = et - dt.timedelta(minutes=et.minute % 5)
        end_utc = (start + dt.timedelta(minutes=5) - dt.timedelta(hours=7)).replace(tzinfo=dt.timezone.utc)
        k = (r["lat"], r["lon"], et.date())
        per[k] += 1
        late[k] += r["timestamp"] > end_utc + dt.timedelta(minutes=10)
    got = L.late_arrival_share(R.readings_from_raw(tables.raw_messages(spark, odd))).collect()
    assert_same_rows(got, [(*k, n, late[k]) for k, n in per.items()])


def test_repeat_poll_profile(spark, odd):
    groups = collections.defaultdict(list)
    for r in bf.accepted(read_rows(odd, "raw_messages")):
        groups[(r["lat"], r["lon"], r["time"])].append(r)

    def key(v):
        return ("nan",) if isinstance(v, float) and math.isnan(v) else v

    exp = []
    for k, rs in groups.items():
        versions = {tuple(key(r[f]) for f in ("temperature", "windspeed", "winddirection", "is_day", "weathercode")) for r in rs}
        ts = [r["timestamp"] for r in rs]
        exp.append((*k, len(rs), len(versions), min(ts), max(ts)))
    got = L.repeat_poll_profile(R.readings_from_raw(tables.raw_messages(spark, odd))).collect()
    assert_same_rows(got, exp)


def test_resolve_station_and_local_time(spark, odd):
    st = read_rows(odd, "stations")
    index = {}
    for s in st:
        if s["lat"] is None or s["lon"] is None or math.isnan(s["lat"]) or math.isnan(s["lon"]):
            continue
        k = (s["lat"], s["lon"])
        index[k] = min(index.get(k, s["station_id"]), s["station_id"])
    rows = read_rows(odd, "raw_messages")
    exp = []
    for r in rows:
        d = bf.decode(r["value"])
        sid = index.get((d["lat"], d["lon"])) if d["lat"] is not None and d["lon"] is not None else None
        exp.append((r["partition"], r["offset"], d["lat"], d["lon"], sid))
    got = ST.resolve_station(tables.raw_messages(spark, odd), tables.stations(spark, odd)).collect()
    assert_same_rows(got, exp)

    names = {z.lower(): z for z in zoneinfo.available_timezones()}
    zone_of = {}
    for s in st:
        tz = (s["timezone"] or "").strip().lower()
        zone_of[s["station_id"]] = names.get(tz, "Asia/Ho_Chi_Minh") if tz else "Asia/Ho_Chi_Minh"
    got = ST.station_local_time(tables.raw_messages(spark, odd), tables.stations(spark, odd)).collect()
    acc = {(r["partition"], r["offset"]): r for r in bf.accepted(rows)}
    assert len(got) == len(bf.accepted(rows))
    for g in got[:3000]:
        r = acc[(g.partition, g.offset)]
        zone = zone_of.get(g.station_id, "Asia/Ho_Chi_Minh") if g.station_id is not None else "Asia/Ho_Chi_Minh"
        assert g.zone == zone
        utc = dt.datetime.strptime(r["time"], "%Y-%m-%dT%H:%M").replace(tzinfo=dt.timezone.utc)
        assert g.local_time == utc.astimezone(zoneinfo.ZoneInfo(zone)).replace(tzinfo=None)


def test_validate_and_stale_stations(spark, odd):
    st = tables.stations(spark, odd)
    checked = {r.station_id: r.reason for r in ST.validate_stations(st).collect()}
    assert len(checked) == st.count()
    raw = tables.raw_messages(spark, odd)
    stale = ST.stale_stations(st, raw).collect()
    active_ok = [s for s in read_rows(odd, "stations") if s["active"] and checked[s["station_id"]] is None]
    assert sorted(r.station_id for r in stale) == sorted(s["station_id"] for s in active_ok)
    acc = bf.accepted(read_rows(odd, "raw_messages"))
    newest = max(r["event_time"] for r in acc)
    last = {}
    for r in acc:
        k = (r["lat"], r["lon"])
        last[k] = max(last.get(k, r["event_time"]), r["event_time"])
    by_id = {s["station_id"]: s for s in active_ok}
    for r in stale:
        s = by_id[r.station_id]
        exp_last = last.get((s["lat"], s["lon"]))
        assert r.last_event_time == exp_last
        assert r.stale == (exp_last is None or exp_last < newest - dt.timedelta(hours=24))


def test_ingest_messages_round_trip(spark, odd):
    fetches = tables.fetch_responses(spark, odd)
    st = tables.stations(spark, odd)
    msgs = FX.build_messages(fetches, st)
    out = FX.ingest_observations(fetches, st)
    assert out.count() == msgs.count()
    ok = [r for r in read_rows(odd, "fetch_responses")
          if r["error"] is None and r["http_status"] is not None and 200 <= r["http_status"] <= 399
          and r["body"] is not None and not bf.decode(r["body"].encode("utf-8"))["malformed"]]
    assert out.count() == len(ok)
    by_id = {r.fetch_id: r for r in out.collect()}
    coords = {}
    for s in read_rows(odd, "stations"):
        coords.setdefault(s["station_id"], (s["lat"], s["lon"]))
    for r in ok[:2000]:
        body = json.loads(r["body"])
        cw = body.get("current_weather")
        cw = cw if isinstance(cw, dict) else {}
        exp = bf.decode(json.dumps(cw).encode("utf-8"))
        got = by_id[r["fetch_id"]]
        for f in bf.FIELDS:
            a, b = got[f], exp[f]
            assert a == b or (isinstance(a, float) and math.isnan(a) and math.isnan(b)), (f, a, b)
        expected_ts = r["requested_at"].timestamp()
        assert math.isclose(got.timestamp, expected_ts, abs_tol=1e-6)
        assert (got.lat, got.lon) == coords.get(r["station_id"], (None, None))
    text = msgs.filter(F.col("station_id").isNotNull()).select(F.col("value").cast("string")).first()[0]
    assert "location" in json.loads(text) and "timestamp" in json.loads(text)
