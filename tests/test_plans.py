"""Physical plans: built-in operators only, partial aggregation, bounded top-K, no pair explosion."""

from __future__ import annotations

from linework.plans import trips, videos


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_a_bounded_take(spark, small):
    df = videos.top_k_by_mean(spark, small)
    df.collect()
    assert "TakeOrderedAndProject" in _plan(df)


def test_scans_read_only_needed_columns(spark, small):
    plan = _plan(videos.top_k_by_mean(spark, small))
    assert "ReadSchema: struct<category:string,rate:double>" in plan
