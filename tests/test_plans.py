"""Physical plan properties the jobs rely on at scale."""

from obsflow.operators import locations as L
from obsflow.operators import readings as R
from obsflow.operators import serving as S
from obsflow.operators import topic as TP
from obsflow.sources import tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_serving_is_top_k(spark, sf001):
    plan = _plan(S.latest(tables.stream_aggregates(spark, sf001)))
    assert "TakeOrderedAndProject" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(TP.offset_gap_report(tables.raw_messages(spark, sf001)))
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint>" in plan.replace("\n", " ") or \
        "struct<topic:string,partition:int,offset:bigint>" in plan


def test_summary_has_partial_aggregation(spark, sf001):
    plan = _plan(L.station_window_summary(R.readings_from_raw(tables.raw_messages(spark, sf001))))
    assert "partial_avg" in plan and "partial_min_by" in plan


def test_no_python_in_reading_path(spark, sf001):
    plan = _plan(L.distinct_station_window_summary(R.readings_from_raw(tables.raw_messages(spark, sf001))))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_top_k_per_location_limits_before_shuffle(spark, sf001):
    summary = L.station_window_summary(R.readings_from_raw(tables.raw_messages(spark, sf001)))
    df = L.latest_windows_per_station(summary)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
