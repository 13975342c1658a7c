"""Queries over daily trip reports ``trip_days(base, day, vehicles, trips, received_at)``.

``day`` is raw month/day/year text, read leniently (see :mod:`linework.functions.dates`).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import iso_weekday, lenient_date, weekday_label
from ..operators import aggregates, gaps, ranking
from ..operators.forecast import weekly_forecast
from ..operators.upserts import PartedTable, VersionedTable, merge_sums
from ..session import scratch_path, settled
from .tables import load

# The lenient reading in DuckDB: regex groups, then date arithmetic from January 1.
LENIENT_DATE_SQL = r"""
CASE WHEN regexp_matches(day, '^ *[0-9]+/[0-9]+/[0-9]{4}([^0-9]|$)') THEN
  CAST(make_date(CAST(regexp_extract(day, '^ *[0-9]+/[0-9]+/([0-9]{4})', 1) AS INTEGER), 1, 1)
       + to_months(CAST(regexp_extract(day, '^ *([0-9]+)/', 1) AS INTEGER) - 1)
       + to_days(CAST(regexp_extract(day, '^ *[0-9]+/([0-9]+)/', 1) AS INTEGER) - 1) AS DATE)
END
"""

LABEL_SQL = "(['MON','TUE','WED','THR','FRI','SAT','SUN'])[isodow(d)]"

WEEKDAY_TOTALS_SQL = f"""
SELECT base, coalesce({LABEL_SQL}, '0') AS day_label,
       sum(trips)::BIGINT AS trips, sum(vehicles)::BIGINT AS vehicles
FROM (SELECT *, {LENIENT_DATE_SQL} AS d FROM trip_days) GROUP BY 1, 2
"""


def weekday_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and vehicles per base and weekday label; unreadable days under '0'."""
    return aggregates.weekday_totals(load(spark, folder, "trip_days")).select(
        "base", "day_label", "trips", "vehicles")


WEEKDAY_TOTALS_RAW_LABEL_SQL = f"""
SELECT base, CASE WHEN d IS NULL THEN day ELSE {LABEL_SQL} END AS day_label,
       sum(trips)::BIGINT AS trips, sum(vehicles)::BIGINT AS vehicles
FROM (SELECT *, {LENIENT_DATE_SQL} AS d FROM trip_days) GROUP BY 1, 2
"""


def weekday_totals_raw_label(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday totals; an unreadable day is grouped under its raw text."""
    return aggregates.weekday_totals(load(spark, folder, "trip_days"), raw_fallback=True).select(
        "base", "day_label", "trips", "vehicles")


NORMALIZE_TRIP_DATES_SQL = f"""
SELECT base, day, received_at, d AS service_date, isodow(d)::INTEGER AS iso_weekday,
       {LABEL_SQL} AS day_label
FROM (SELECT *, {LENIENT_DATE_SQL} AS d FROM trip_days)
"""


def normalize_trip_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every report row with its service date, ISO weekday number and weekday label."""
    df = load(spark, folder, "trip_days")
    d = lenient_date("day")
    return df.select("base", "day", "received_at", d.alias("service_date"),
                     iso_weekday(d).alias("iso_weekday"), weekday_label(d).alias("day_label"))


BUSIEST_WEEKDAY_PER_BASE_SQL = f"""
WITH t AS (
  SELECT base, {LABEL_SQL} AS day_label, isodow(d) AS dow, sum(trips)::BIGINT AS trips
  FROM (SELECT *, {LENIENT_DATE_SQL} AS d FROM trip_days) WHERE d IS NOT NULL GROUP BY 1, 2, 3
)
SELECT base, day_label, trips FROM (
  SELECT *, row_number() OVER (PARTITION BY base ORDER BY trips DESC, dow) AS rn FROM t
  WHERE trips IS NOT NULL) WHERE rn = 1
"""


def busiest_weekday_per_base(spark: SparkSession, folder: str) -> DataFrame:
    """Per base, the weekday with the most trips (ties to the earlier weekday)."""
    totals = aggregates.weekday_totals(load(spark, folder, "trip_days"), measures=("trips",))
    return aggregates.argmax_weekday(totals, "base", "trips")


TOP_K_BASES_BY_MEAN_TRIPS_SQL = """
SELECT (row_number() OVER (ORDER BY mean_trips DESC, base))::INTEGER AS rank, base, mean_trips
FROM (SELECT base, avg(trips) AS mean_trips FROM trip_days WHERE trips IS NOT NULL GROUP BY base)
ORDER BY mean_trips DESC, base LIMIT 10
"""


def top_k_bases_by_mean_trips(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The K bases with the highest mean trips per report row."""
    means = aggregates.mean_by(load(spark, folder, "trip_days"), "base", "trips", "mean_trips")
    return ranking.top_k_by_value(means, "base", "mean_trips", k)


TRIP_ROWS_REJECTED_SQL = f"""
SELECT base, day, vehicles, trips, received_at,
       CASE WHEN d IS NULL THEN 'bad_day' ELSE 'null_measure' END AS reason
FROM (SELECT *, {LENIENT_DATE_SQL} AS d FROM trip_days)
WHERE d IS NULL OR vehicles IS NULL OR trips IS NULL
"""


def trip_rows_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with an unreadable day ('bad_day') or a missing measure ('null_measure')."""
    df = load(spark, folder, "trip_days")
    bad_day = lenient_date("day").isNull()
    return (df.where(bad_day | F.col("vehicles").isNull() | F.col("trips").isNull())
            .select("base", "day", "vehicles", "trips", "received_at",
                    F.when(bad_day, F.lit("bad_day")).otherwise(F.lit("null_measure")).alias("reason")))


DISTINCT_TRIP_ROWS_SQL = "SELECT DISTINCT base, day, vehicles, trips, received_at FROM trip_days"


def distinct_trip_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct report row once (nulls equal to nulls)."""
    return load(spark, folder, "trip_days").select("base", "day", "vehicles", "trips", "received_at").distinct()


TRIP_ARRIVAL_LAG_SQL = f"""
SELECT (CAST(received_at AS DATE) - d)::INTEGER AS lag_days, count(*)::BIGINT AS n
FROM (SELECT *, {LENIENT_DATE_SQL} AS d FROM trip_days) WHERE d IS NOT NULL GROUP BY 1
"""


def trip_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Count of reports per whole-day lag between service day and arrival."""
    df = load(spark, folder, "trip_days")
    d = lenient_date("day")
    lag = F.datediff(F.to_date("received_at"), d).cast("int")
    return (df.select(lag.alias("lag_days")).where(F.col("lag_days").isNotNull())
            .groupBy("lag_days").agg(F.count(F.lit(1)).alias("n")))


TRIPS_PER_VEHICLE_FIT_SQL = """
SELECT base, count(*)::BIGINT AS n,
       CASE WHEN min(vehicles) <> max(vehicles) THEN regr_slope(trips, vehicles) END AS slope,
       CASE WHEN min(vehicles) <> max(vehicles) THEN regr_intercept(trips, vehicles) END AS intercept
FROM trip_days WHERE vehicles IS NOT NULL AND trips IS NOT NULL GROUP BY base
"""


def trips_per_vehicle_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Per base, the least-squares line of trips against vehicles."""
    return aggregates.least_squares_by(load(spark, folder, "trip_days"), "base", "vehicles", "trips")


WEEKDAY_TOTALS_MERGE_SQL = WEEKDAY_TOTALS_SQL

#: Batches of the incremental totals: reports that arrived before this instant, then the rest.
MERGE_CUTOFF = "2026-01-01 00:00:00"


def weekday_totals_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday totals kept as a stored table: batch 1 written, batch 2 merged in (idempotently)."""
    df = load(spark, folder, "trip_days")
    cutoff = F.lit(MERGE_CUTOFF).cast("timestamp_ntz")
    table = VersionedTable(spark, scratch_path(spark, "weekday-totals"))
    keys, measures = ["base", "day_label"], ["trips", "vehicles"]
    for batch_id, rows in (("before-cutoff", df.where(F.col("received_at") < cutoff)),
                           ("after-cutoff", df.where(F.col("received_at") >= cutoff))):
        merge_sums(table, aggregates.weekday_totals(rows), keys, measures, batch_id)
    return table.read().select("base", "day_label", "trips", "vehicles")


MONTHLY_TRIP_TOTALS_SQL = f"""
SELECT base, CAST(date_trunc('month', d) AS DATE) AS month, sum(trips)::BIGINT AS trips,
       sum(vehicles)::BIGINT AS vehicles, count(*)::BIGINT AS n_reports
FROM (SELECT *, {LENIENT_DATE_SQL} AS d FROM trip_days) WHERE d IS NOT NULL GROUP BY 1, 2
"""


def monthly_trip_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, vehicles and report rows per base and calendar month of the service day.

    The rollup that follows the weekday totals: days are read leniently and unreadable days are
    left out; sums ignore nulls (null when all are null); repeated rows count each time.
    """
    df = load(spark, folder, "trip_days")
    month = F.trunc(lenient_date("day"), "month")
    rows = df.select("base", month.alias("month"), "trips", "vehicles").where(F.col("month").isNotNull())
    return rows.groupBy("base", "month").agg(F.sum("trips").alias("trips"), F.sum("vehicles").alias("vehicles"),
                                             F.count(F.lit(1)).alias("n_reports"))


WEEKDAY_SHARE_PER_BASE_SQL = f"""
WITH t AS (
  SELECT base, {LABEL_SQL} AS day_label, sum(trips)::BIGINT AS trips
  FROM (SELECT *, {LENIENT_DATE_SQL} AS d FROM trip_days) WHERE d IS NOT NULL AND trips IS NOT NULL
  GROUP BY 1, 2
)
SELECT base, day_label, trips, trips / sum(trips) OVER (PARTITION BY base) AS share FROM t
"""


def weekday_share_per_base(spark: SparkSession, folder: str) -> DataFrame:
    """Per base and weekday: trips on readable days and their share of the base's trips.

    Weekday sums are aggregated first; the per-base total is then a window over at most seven
    rows per base, never over raw report rows.
    """
    df = load(spark, folder, "trip_days").where(F.col("trips").isNotNull())
    labelled = df.select("base", weekday_label(lenient_date("day")).alias("day_label"), "trips")
    sums = (labelled.where(F.col("day_label").isNotNull())
            .groupBy("base", "day_label").agg(F.sum("trips").alias("trips")))
    total = F.sum("trips").over(Window.partitionBy("base"))
    return sums.withColumn("share", F.col("trips") / total)


TRIP_TOTALS_BY_LEVEL_SQL = f"""
SELECT base, month, sum(trips)::BIGINT AS trips, sum(vehicles)::BIGINT AS vehicles, count(*)::BIGINT AS n_reports
FROM (SELECT *, coalesce(strftime(d, '%Y-%m'), '0') AS month FROM (SELECT *, {LENIENT_DATE_SQL} AS d FROM trip_days))
GROUP BY ROLLUP (base, month)
"""


def trip_totals_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, vehicles and report rows per base and month, per base, and over all; unreadable days are month '0'.

    Rows are added up per base and month first, so only those few rows are copied for the upper levels.
    """
    rows = load(spark, folder, "trip_days").withColumn("month", F.coalesce(F.date_format(lenient_date("day"), "yyyy-MM"), F.lit("0")))
    monthly = rows.groupBy("base", "month").agg(F.sum("trips").alias("trips"), F.sum("vehicles").alias("vehicles"), F.count(F.lit(1)).alias("n_reports"))
    return monthly.rollup("base", "month").agg(*[F.sum(c).alias(c) for c in ("trips", "vehicles", "n_reports")])


MISSING_TRIP_REPORTS_SQL = f"""
SELECT base, (d + 1)::DATE AS first_missing, (n - 1)::DATE AS last_missing, (n - d - 1)::INTEGER AS n_days
FROM (SELECT base, d, lead(d) OVER (PARTITION BY base ORDER BY d) AS n
      FROM (SELECT DISTINCT base, {LENIENT_DATE_SQL} AS d FROM trip_days) WHERE d IS NOT NULL) WHERE n - d > 1
"""


def _report_days(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "trip_days").select("base", lenient_date("day").alias("service_date"))


def missing_trip_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The stretches of days between two reports of a base for which it filed none."""
    return gaps.missing_runs(_report_days(spark, folder), "base", "service_date")


SHARED_REPORT_GAPS_SQL = f"""
WITH g AS ({MISSING_TRIP_REPORTS_SQL})
SELECT a.base, a.first_missing, a.last_missing, count(DISTINCT b.base)::BIGINT AS n_overlapping,
       count(DISTINCT b.base) FILTER (WHERE b.first_missing <= a.first_missing AND b.last_missing >= a.last_missing)::BIGINT AS n_throughout
FROM g a LEFT JOIN g b ON a.base <> b.base AND b.first_missing <= a.last_missing AND b.last_missing >= a.first_missing GROUP BY 1, 2, 3
"""


def shared_report_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """For each stretch without reports, how many other bases were silent in it, and throughout it."""
    return gaps.shared_runs(settled(missing_trip_reports(spark, folder), "report-gaps"), "base")


def daily_trips_forecast(spark: SparkSession, folder: str, first: date = date(2026, 7, 1), last: date = date(2026, 12, 31)) -> DataFrame:
    """Forecast trips of each base and day from ``first`` to ``last``, learnt from the service days before."""
    known = load(spark, folder, "trip_days").select("base", lenient_date("day").alias("service_date"), "trips") \
        .where((F.col("service_date") < F.lit(first)) & F.col("trips").isNotNull())
    daily = settled(known.groupBy("base", "service_date").agg(F.sum("trips").alias("trips")), "daily-trips")
    return weekly_forecast(daily, "base", "service_date", "trips", first, last).withColumnRenamed("predicted", "predicted_trips")


UNUSUAL_TRIP_DAYS_SQL = f"""
SELECT base, d, trips::BIGINT, usual FROM (
  SELECT *, median(trips) OVER (PARTITION BY base, isodow(d)) AS usual FROM (
    SELECT base, d, sum(trips) AS trips FROM (SELECT *, {LENIENT_DATE_SQL} AS d FROM trip_days)
    WHERE d IS NOT NULL AND trips IS NOT NULL GROUP BY 1, 2))
WHERE trips > 5 * usual OR 5 * trips < usual
"""


def unusual_trip_days(spark: SparkSession, folder: str, times: int = 5) -> DataFrame:
    """Days whose trips are over ``times`` the base's median for that weekday, or under that part of it.

    Medians are taken over daily totals, so a window holds one row a week, however many reports came in.
    """
    rows = load(spark, folder, "trip_days").select("base", lenient_date("day").alias("service_date"), "trips")
    daily = rows.where("service_date is not null and trips is not null").groupBy("base", "service_date").agg(F.sum("trips").alias("trips"))
    same_weekday = Window.partitionBy("base", iso_weekday(F.col("service_date")))
    return daily.withColumn("usual_trips", F.median("trips").over(same_weekday)) \
        .where((F.col("trips") > times * F.col("usual_trips")) | (times * F.col("trips") < F.col("usual_trips")))


#: Reports that arrived before this instant form the first delivery to the archive, the rest the second.
BACKFILL_CUTOFF = "2026-07-01 00:00:00"

TRIP_MONTH_BACKFILL_JOB_SQL = f"""
SELECT month, bool_or(later), count(*) FILTER (NOT later)::BIGINT, (sum(trips) FILTER (NOT later))::BIGINT, count(*)::BIGINT, sum(trips)::BIGINT
FROM (SELECT *, received_at >= '{BACKFILL_CUTOFF}' AS later, coalesce(strftime(d, '%Y-%m'), '0') AS month
      FROM (SELECT *, {LENIENT_DATE_SQL} AS d FROM trip_days)) GROUP BY month
"""


def trip_month_backfill_job(spark: SparkSession, folder: str) -> DataFrame:
    """Reports and trips per service month of an archive, before and after a later delivery to it.

    The later delivery rewrites only the months it has reports for; unreadable days are month '0'.
    """
    month = F.coalesce(F.date_format(lenient_date("day"), "yyyy-MM"), F.lit("0"))
    reports = load(spark, folder, "trip_days").withColumn("month", month)
    later = F.col("received_at") >= F.lit(BACKFILL_CUTOFF).cast("timestamp_ntz")
    archive = PartedTable(spark, scratch_path(spark, "trip-archive"), "month")
    totals = lambda rows, trips: archive.read().groupBy("month").agg(F.count(F.lit(1)).alias(rows), F.sum("trips").alias(trips))
    archive.add(reports.where(~later), "first")
    before = totals("n_before", "trips_before")
    archive.add(reports.where(later), "second")
    return totals("n_reports", "trips").join(before, "month", "left").fillna(0, ["n_before"]).select(
        "month", (F.col("n_reports") > F.col("n_before")).alias("touched"), "n_before", "trips_before", "n_reports", "trips")
