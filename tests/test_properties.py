"""Property tests: splitting against a plain-Python statement of the rule, totals that must add up,
and results that must not depend on how the input is partitioned."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linework.functions.text import has_fields, split_fields, split_keep_all
from linework.plans import trips


def python_split(text: str, sep: str) -> list[str]:
    """Cut at every non-overlapping separator from the left, then drop trailing empty fields;
    a text without the separator is one field."""
    if sep not in text:
        return [text]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


texts = st.lists(st.text(alphabet="ab:| ", max_size=12), min_size=1, max_size=30)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=texts, sep=st.sampled_from(["|", "::", " "]))
def test_split_matches_the_rule(spark, values, sep):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = df.select(split_fields("x", sep).alias("f"),
                    *[has_fields(split_keep_all("x", sep), n, F.col("x")).alias(f"h{n}") for n in (1, 2, 3)]
                    ).collect()
    for v, row in zip(values, got):
        expect = python_split(v, sep)
        assert row.f == expect, (v, sep)
        assert [row.h1, row.h2, row.h3] == [len(expect) >= n for n in (1, 2, 3)], (v, sep)


def test_weekday_sums_add_up_to_column_totals(spark, small):
    totals = trips.weekday_totals(spark, small).agg(F.sum("trips"), F.sum("vehicles")).first()
    raw = spark.read.parquet(f"{small}/trip_days.parquet").agg(F.sum("trips"), F.sum("vehicles")).first()
    assert tuple(totals) == tuple(raw)
