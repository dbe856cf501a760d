"""Jobs read tables stored as one file or as many, and publish what they can read back."""

import pytest
from pyspark.sql import functions as F

from obsflow import schemas
from obsflow.operators import fetches as FX
from obsflow.plans import batch, streams
from obsflow.sources import raw_stream, tables


@pytest.fixture(scope="module")
def many_files(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    tables.raw_messages(spark, sf0001).repartition(4).write.parquet(f"{folder}/raw_messages.parquet")
    return folder


def _rounded(df):
    """Means may differ in the last digit with the order of addition."""
    return df.select(*(F.round(c, 9).alias(c) if kind == "double" else c for c, kind in df.dtypes))


@pytest.mark.parametrize("job", [streams.summarise_stream_to_table, streams.raw_stream_tap, streams.archive_raw_messages])
def test_stream_reads_all_files(spark, sf0001, many_files, job):
    one, many = (_rounded(job(spark, folder)) for folder in (sf0001, many_files))
    assert one.count() > 0
    assert one.exceptAll(many).isEmpty() and many.exceptAll(one).isEmpty()


def test_missing_table_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        raw_stream.table_stream(spark, str(tmp_path))


def test_no_reshuffle_before_decoding(spark, sf0001):
    plan = batch.decode_readings(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_published_observations_read_back_as_the_topic(spark, sf0001, tmp_path):
    msgs = FX.build_messages(tables.fetch_responses(spark, sf0001), tables.stations(spark, sf0001))
    path = str(tmp_path / "topic")
    FX.as_topic(msgs).write.parquet(path)
    back = spark.read.schema(schemas.RAW_ENVELOPE).parquet(path)
    assert back.count() == msgs.count() > 0
    assert back.select("partition", "offset").distinct().count() == back.count()
    assert back.filter("timestamp is null or offset is null").isEmpty()


def test_current_weather_must_be_an_object(spark):
    # Responses made up for this test.
    bodies = ['{"current_weather": "{oops}"}', '{"current_weather": {"temperature": 4}}', "{}"]
    rows = [(i, 1, None, 200, 5, b) for i, b in enumerate(bodies)]
    fetches = spark.createDataFrame(
        rows, "fetch_id long, station_id long, error string, http_status int, elapsed_ms int, body string"
    ).selectExpr("*", "timestamp'2026-02-01 00:00:00' as requested_at")
    stations = spark.createDataFrame([(1, float("nan"), 2.0)], "station_id long, lat double, lon double")
    found = {r.fetch_id: r for r in FX.ingest_observations(fetches, stations).collect()}
    assert [found[i].temperature for i in range(3)] == [None, 4.0, None]
    assert all(r.lat != r.lat and r.lon == 2.0 and r.timestamp > 0 for r in found.values())
