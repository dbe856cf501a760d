"""Queries with reference SQL, compared with DuckDB over the same tables."""

import duckdb
import pytest

from obsflow.operators import fetches, revisions, serving, stations, topic
from obsflow.sources import tables
from tests.helpers import assert_same_rows

TABLES = ("raw_messages", "stations", "fetch_responses", "stream_aggregates")

CASES = [
    ("stream_aggregates", serving.latest, serving.LATEST_SQL),
    ("stream_aggregates", serving.history, serving.HISTORY_SQL),
    ("stream_aggregates", serving.current_windows, serving.CURRENT_WINDOWS_SQL),
    ("stream_aggregates", serving.current_history, serving.CURRENT_HISTORY_SQL),
    ("stream_aggregates", revisions.window_revision_counts, revisions.WINDOW_REVISION_COUNTS_SQL),
    ("stream_aggregates", revisions.replayed_batches, revisions.REPLAYED_BATCHES_SQL),
    ("raw_messages", topic.offset_gap_report, topic.OFFSET_GAP_SQL),
    ("raw_messages", topic.duplicate_delivery_report, topic.DUPLICATE_DELIVERY_SQL),
    ("stations", stations.validate_stations, stations.VALIDATE_STATIONS_SQL),
    ("fetch_responses", fetches.fetch_failure_rates, fetches.FETCH_FAILURE_RATES_SQL),
]


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("table, op, sql", CASES, ids=[c[1].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_query_matches_sql(spark, request, scale, table, op, sql):
    folder = request.getfixturevalue(scale)
    got = op(tables.read_table(spark, folder, table)).collect()
    assert_same_rows(got, duck(folder, sql))
