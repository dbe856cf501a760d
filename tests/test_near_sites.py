"""Sites of near registrations, against comparing all pairs."""

import math
import random

from obsflow.operators import stations
from obsflow.plans import batch
from tests.helpers import assert_same_rows, read_rows


def metres(a, b):
    (lat, lon), (near_lat, near_lon) = ([math.radians(x) for x in p] for p in (a, b))
    half = math.sin((lat - near_lat) / 2) ** 2 + math.cos(lat) * math.cos(near_lat) * math.sin((lon - near_lon) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(half))


def model(rows):
    """(station_id, site_id), by following links until nothing changes."""
    def placed(r):
        return None not in r[1:] and abs(r[1]) <= 90 and abs(r[2]) <= 180  # NaN fails both

    site = {r[0]: r[0] for r in rows}
    near = [(a[0], b[0]) for a in rows for b in rows
            if a[0] < b[0] and placed(a) and placed(b) and metres(a[1:], b[1:]) <= 50]
    while any(site[a] != site[b] for a, b in near):
        for a, b in near:
            site[a] = site[b] = min(site[a], site[b])
    return list(site.items())


def test_chains_date_line_and_missing_coordinates(spark):
    rng = random.Random(5)
    rows = [(500 - i, 10 + i * 0.0004, 106.0) for i in range(40)]  # a chain with steps of 44 m
    rows += [(600, 0.0, 180.0), (601, 0.0, -179.9998), (602, None, 1.0), (603, None, 1.0), (604, float("nan"), 1.0),
             (605, 106.0, 10.0), (606, 106.0, 10.0), (607, 10.0, 106.0)]
    rows += [(i, round(20 + rng.random() / 100, 4), round(50 + rng.random() / 100, 4)) for i in range(1, 300)]
    table = spark.createDataFrame(rows, "station_id long, lat double, lon double").selectExpr("*", "'x' as code")
    found = stations.merge_near_sites(table).select("station_id", "site_id").cache()
    assert_same_rows(found.collect(), model(rows))
    assert found.filter("site_id = 461").count() == 41
    assert stations.merge_near_sites(table.limit(0)).isEmpty()


def test_registry(spark, sf001):
    rows = [(r["station_id"], r["lat"], r["lon"]) for r in read_rows(sf001, "stations")]
    assert_same_rows(batch.merge_near_sites(spark, sf001).select("station_id", "site_id").collect(), model(rows))
