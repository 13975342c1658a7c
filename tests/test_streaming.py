"""Stream jobs on small invented arrivals: restarts and replays change nothing, results equal batch."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from linework.operators.upserts import VersionedTable
from linework.streaming import jobs

SCHEMA = "base string, day string, vehicles bigint, trips bigint, received_at timestamp_ntz"


def _rows(start_day, n):
    # Made-up trip reports, one per base and day, landing the next morning.
    out = []
    for k in range(n):
        d = dt.date(2025, 1, 1) + dt.timedelta(days=start_day + k)
        for base in ("Q0", "Q1"):
            out.append((base, f"{d.month}/{d.day}/{d.year}", 2, 10 + k,
                        dt.datetime.combine(d + dt.timedelta(days=1), dt.time(6))))
    return out


def test_weekday_totals_survive_restarts(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    src, ckpt, table = (os.path.join(root, x) for x in ("src", "ckpt", "table"))
    batches = [_rows(0, 5), _rows(5, 5) + [("Q0", "junk", None, 7, dt.datetime(2025, 1, 20))], _rows(10, 4)]
    for rows in batches:
        spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(src)
        jobs.run_weekday_totals(spark, src, spark.createDataFrame([], SCHEMA).schema, ckpt, table)
    jobs.run_weekday_totals(spark, src, spark.createDataFrame([], SCHEMA).schema, ckpt, table)
    got = {(r.base, r.day_label): (r.trips, r.vehicles) for r in VersionedTable(spark, table).read().collect()}
    from linework.operators.aggregates import weekday_totals
    every = spark.createDataFrame([r for b in batches for r in b], SCHEMA)
    expect = {(r.base, r.day_label): (r.trips, r.vehicles) for r in weekday_totals(every).collect()}
    assert got == expect


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_on_time_totals_set_late_rows_aside(spark, zone, request):
    request.addfinalizer(lambda: spark.conf.set("spark.sql.session.timeZone", "UTC"))
    spark.conf.set("spark.sql.session.timeZone", zone)
    root = tempfile.mkdtemp(prefix="ontime-")
    src, ckpt, table, late = (os.path.join(root, x) for x in ("src", "ckpt", "table", "late"))
    first = _rows(0, 3)
    late_row = ("Q0", "1/1/2025", 1, 100, dt.datetime(2025, 1, 9, 0, 0))  # at the allowance: late
    edge_row = ("Q1", "1/1/2025", 1, 50, dt.datetime(2025, 1, 8, 23, 59))  # just inside
    second = _rows(20, 3) + [edge_row, late_row]
    schema = spark.createDataFrame([], SCHEMA).schema
    for rows in (first, sorted(second, key=lambda r: r[4])):
        spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(src)
        jobs.run_daily_totals_on_time(spark, src, schema, ckpt, table, late)
    got = {(r.base, r.service_date): (r.trips, r.n_reports) for r in VersionedTable(spark, table).read().collect()}
    assert got[("Q1", dt.date(2025, 1, 1))] == (60, 2)
    assert got[("Q0", dt.date(2025, 1, 1))] == (10, 1)
    assert [r.trips for r in spark.read.parquet(late).collect()] == [100]


def test_on_time_totals_keep_no_state_between_batches(spark):
    root = tempfile.mkdtemp(prefix="ontime-")
    src, ckpt, table, late = (os.path.join(root, x) for x in ("src", "ckpt", "table", "late"))
    schema = spark.createDataFrame([], SCHEMA).schema
    again = ("Q0", "1/2/2025", None, 5, dt.datetime(2025, 1, 9, 12))
    for rows in (_rows(0, 3), [again] + _rows(8, 1), []):
        spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(src)
        jobs.run_daily_totals_on_time(spark, src, schema, ckpt, table, late)
    got = {(r.base, r.service_date.day): (r.trips, r.vehicles, r.n_reports, r.final) for r in VersionedTable(spark, table).read().collect()}
    assert got[("Q0", 1)] == (10, 2, 1, True) and got[("Q0", 2)] == (16, 2, 2, True)
    assert got[("Q0", 3)] == (12, 2, 1, False) and got[("Q0", 9)] == (10, 2, 1, False)
    assert not os.path.exists(os.path.join(ckpt, "daily", "state"))
