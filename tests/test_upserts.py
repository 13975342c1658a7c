"""Versioned tables: idempotent merges, upserts that keep the latest row, and ignored partial commits."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from linework.operators.upserts import PartedTable, VersionedTable, merge_sums, upsert_latest


def test_merge_counts_a_batch_once_and_ignores_a_partial_commit(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="vt-"), "totals")
    table = VersionedTable(spark, root)
    schema = "base string, day_label string, trips bigint, vehicles bigint"
    b1 = spark.createDataFrame([("Q0", "MON", 5, 1), ("Q1", "TUE", None, 2)], schema)
    b2 = spark.createDataFrame([("Q0", "MON", 7, None), ("Q2", "SUN", 1, 1)], schema)
    merge_sums(table, b1, ["base", "day_label"], ["trips", "vehicles"], "b1")
    # An attempt that died after writing its data but before its marker must be invisible.
    b2.write.parquet(os.path.join(root, "v00002", "data"))
    assert table.version() == 1
    merge_sums(table, b2, ["base", "day_label"], ["trips", "vehicles"], "b2")
    merge_sums(table, b2, ["base", "day_label"], ["trips", "vehicles"], "b2")
    got = {(r.base, r.day_label): (r.trips, r.vehicles) for r in table.read().collect()}
    assert got == {("Q0", "MON"): (12, 1), ("Q1", "TUE"): (None, 2), ("Q2", "SUN"): (1, 1)}
    assert table.version() == 3 and table.applied() == {"b1", "b2"}


def test_upsert_keeps_the_latest_crawl(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="vt-"), "state")
    table = VersionedTable(spark, root)
    schema = "video_id string, views bigint, crawled_at timestamp_ntz"
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 6, 1)
    later = spark.createDataFrame([("v1", 50, t2), ("v2", 5, t1)], schema)
    older = spark.createDataFrame([("v1", 10, t1), ("v3", 1, t1)], schema)
    upsert_latest(table, later, "video_id", "crawled_at", "later")
    upsert_latest(table, older, "video_id", "crawled_at", "older")
    first = sorted(tuple(r) for r in table.read().collect())
    upsert_latest(table, older, "video_id", "crawled_at", "older-again")
    again = sorted(tuple(r) for r in table.read().collect())
    assert first == again == [("v1", 50, t2), ("v2", 5, t1), ("v3", 1, t1)]


def test_a_delivery_rewrites_only_its_parts(spark):
    table = PartedTable(spark, os.path.join(tempfile.mkdtemp(prefix="vt-"), "archive"), "month")
    rows = lambda *given: spark.createDataFrame(given, "month string, trips long")
    stored = lambda: sorted((r.month, r.trips or 0) for r in table.read().collect())
    assert table.read() is None
    table.add(rows(), "nothing")
    assert stored() == []
    table.add(rows(("2026-05", 1), ("2026-05", 1), ("0", None)), "a")
    first = table.parts()
    table.add(rows(("2026-05", 4), ("2026-06", 5)), "b")
    table.add(rows(("2026-05", 4), ("2026-06", 5)), "b")
    expect = [("0", 0), ("2026-05", 1), ("2026-05", 1), ("2026-05", 4), ("2026-06", 5)]
    assert stored() == expect
    assert table.parts()["0"] == first["0"] and table.parts()["2026-05"] > first["2026-05"]
    broken = rows(("2026-06", 7), ("0", 8)).withColumn("trips", F.when(F.col("trips") == 8, F.raise_error(F.lit("lost")).cast("long")).otherwise(F.col("trips")))
    with pytest.raises(PySparkException):
        table.add(broken, "c")
    with pytest.raises(ValueError):
        table.add(rows(("../x", 1)), "d")
    assert stored() == expect and table.applied() == {"nothing", "a", "b"}
    table.add(rows(("2026-06", 7)), "c")
    assert stored() == sorted([*expect, ("2026-06", 7)])
