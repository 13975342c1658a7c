"""Queries over landed text files, given as the lines table ``landing_lines``.

The ``*_job`` queries restore the landed files as real text files in a fresh folder under the
session's checkpoint folder and run the file-to-file jobs of :mod:`linework.plans.jobs` on them;
the ``parse_*`` queries read the lines table directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import aggregates, windows
from ..sources import landing
from ..sources.loads import LandingStore
from ..sources.text import BadRecords, file_stats, read_by_filename, read_lines
from ..session import scratch_path
from . import jobs
from .trips import LABEL_SQL, LENIENT_DATE_SQL
from .tables import load

#: Where each kind of landed file lives (a path fragment).
CATALOG, TRIPS, VIDEOS, JOIN = "/catalog/", "/trips/", "/videos/", "/join/"
LEFT_MATRIX, RIGHT_MATRIX = "/matrix/left/", "/matrix/right/"


def _lines(spark: SparkSession, folder: str, fragment: str | None = None) -> DataFrame:
    lines = load(spark, folder, "landing_lines")
    return lines if fragment is None else landing.lines_under(lines, fragment)


def stage_files(spark: SparkSession, folder: str, fragment: str | None = None) -> str:
    """Write the landed files (those under ``fragment``) to a new folder; returns its path."""
    root = scratch_path(spark, "landed")
    landing.restore_files(spark, _lines(spark, folder, fragment), root)
    return root


# DuckDB: the cleaned line (leading byte-order mark and trailing carriage return removed) and its fields.
_CLEAN_SQL = r"""
SELECT file_path, line_no, line, regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '') AS clean
FROM landing_lines WHERE contains(file_path, '{fragment}')
"""

# Number of fields once trailing empty ones are dropped (a line without separator is one field).
_FIELD_COUNT_SQL = """CASE WHEN NOT contains(clean, '{sep}') THEN 1 ELSE coalesce(list_max(list_transform(
    generate_series(1, len(f)), lambda k: CASE WHEN f[k] <> '' THEN k END)), 0) END"""

PARSE_MOVIE_LINES_SQL = f"""
WITH c AS (SELECT *, string_split(clean, '::') AS f FROM ({_CLEAN_SQL.format(fragment='/catalog/')}))
SELECT file_path, line_no, TRY_CAST(f[1] AS BIGINT) AS item_id, f[2] AS title, f[3] AS genres FROM c
WHERE {_FIELD_COUNT_SQL.format(sep='::')} >= 3 AND regexp_matches(f[1], '^[+-]?[0-9]+$')
  AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
"""

MOVIE_LINE_REJECTS_SQL = f"""
WITH c AS (SELECT *, string_split(clean, '::') AS f FROM ({_CLEAN_SQL.format(fragment='/catalog/')}))
SELECT file_path, line_no, line,
       CASE WHEN {_FIELD_COUNT_SQL.format(sep='::')} < 3 THEN 'short' ELSE 'bad_id' END AS reason FROM c
WHERE {_FIELD_COUNT_SQL.format(sep='::')} < 3 OR NOT regexp_matches(f[1], '^[+-]?[0-9]+$')
   OR TRY_CAST(f[1] AS BIGINT) IS NULL
"""


def parse_movie_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed catalog lines as ``(file_path, line_no, item_id, title, genres)``."""
    return landing.parse_movie_lines(_lines(spark, folder, CATALOG))


def movie_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog lines the parser rejects, with reason 'short' or 'bad_id'."""
    return landing.parse_movie_lines(_lines(spark, folder, CATALOG), keep_rejects=True)


PARSE_TRIP_LINES_SQL = f"""
WITH c AS (SELECT *, string_split(clean, ',') AS f FROM ({_CLEAN_SQL.format(fragment='/trips/')})),
h AS (SELECT file_path, clean AS header FROM c WHERE line_no = 1)
SELECT file_path, line_no, f[1] AS base, f[2] AS day, TRY_CAST(f[3] AS BIGINT) AS vehicles,
       TRY_CAST(f[4] AS BIGINT) AS trips
FROM c LEFT JOIN h USING (file_path)
WHERE (header IS NULL OR clean <> header) AND len(f) >= 4
  AND regexp_matches(f[3], '^[+-]?[0-9]+$') AND regexp_matches(f[4], '^[+-]?[0-9]+$')
  AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
"""


def parse_trip_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Trip report lines as typed rows, headers and malformed records dropped."""
    return landing.parse_trip_lines(_lines(spark, folder, TRIPS))


PARSE_RATING_LINES_SQL = f"""
WITH c AS (SELECT *, string_split(clean, '|') AS f FROM ({_CLEAN_SQL.format(fragment='/videos/')}))
SELECT file_path, line_no, f[1] AS video_id, f[4] AS category, TRY_CAST(f[7] AS DOUBLE) AS rating FROM c
WHERE len(f) >= 7 AND regexp_matches(f[7], '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$|^[+-]?NaN$')
"""


WEEKDAY_TOTALS_ALL_SOURCES_SQL = f"""
WITH rows AS (
  SELECT base, day, vehicles, trips FROM trip_days
  UNION ALL SELECT base, day, vehicles, trips FROM ({PARSE_TRIP_LINES_SQL})
)
SELECT base, coalesce({LABEL_SQL}, '0') AS day_label, sum(trips)::BIGINT AS trips,
       sum(vehicles)::BIGINT AS vehicles
FROM (SELECT *, {LENIENT_DATE_SQL} AS d FROM rows) GROUP BY 1, 2
"""


def weekday_totals_all_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday totals over the report table and the landed report files, stacked with repeats."""
    table = load(spark, folder, "trip_days").select("base", "day", "vehicles", "trips")
    files = landing.parse_trip_lines(_lines(spark, folder, TRIPS)).select("base", "day", "vehicles", "trips")
    return aggregates.weekday_totals(table.unionByName(files)).select("base", "day_label", "trips", "vehicles")


def parse_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Crawl lines as ``(video_id, category, rating)`` by position."""
    return landing.parse_rating_lines(_lines(spark, folder, VIDEOS))


PARSE_MATRIX_LINES_SQL = f"""
WITH c AS (SELECT *, string_split(clean, ' ') AS f FROM ({_CLEAN_SQL.format(fragment='/matrix/')}))
SELECT file_path, line_no, CASE WHEN contains(file_path, '/matrix/left/') THEN 'left' ELSE 'right' END AS matrix,
       TRY_CAST(f[1] AS BIGINT) AS i, TRY_CAST(f[2] AS BIGINT) AS j, TRY_CAST(f[3] AS BIGINT) AS v FROM c
WHERE (contains(file_path, '/matrix/left/') OR contains(file_path, '/matrix/right/')) AND len(f) >= 3
  AND regexp_matches(f[1], '^[+-]?[0-9]+$') AND regexp_matches(f[2], '^[+-]?[0-9]+$')
  AND regexp_matches(f[3], '^[+-]?[0-9]+$') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
  AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
"""


def parse_matrix_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinate triples of the left and right matrix files."""
    lines = _lines(spark, folder).where(F.col("file_path").contains(LEFT_MATRIX)
                                        | F.col("file_path").contains(RIGHT_MATRIX))
    return landing.parse_matrix_lines(lines)


LANDING_FILE_STATS_SQL = r"""
SELECT file_path, count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE regexp_replace(line, '\r$', '') = '')::BIGINT AS n_empty,
       bool_or(line_no = 1 AND starts_with(line, chr(65279))) AS has_bom
FROM landing_lines GROUP BY file_path
"""


def landing_file_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file, once written and read back: lines, empty lines and a byte-order mark."""
    return file_stats(read_lines(spark, stage_files(spark, folder)))


SPLIT_RELATIONS_BY_FILENAME_SQL = """
SELECT file_path, CASE WHEN contains(regexp_extract(file_path, '[^/]*$'), 'relation_a') THEN 'A' ELSE 'B' END AS side,
       count(*)::BIGINT AS n_lines
FROM landing_lines WHERE contains(file_path, '/join/') GROUP BY file_path
"""


def split_relations_by_filename(spark: SparkSession, folder: str) -> DataFrame:
    """Each join-directory file labelled A or B by its base name, with its line count."""
    a, b = read_by_filename(spark, stage_files(spark, folder, JOIN), "relation_a")
    lines = a.withColumn("side", F.lit("A")).unionByName(b.withColumn("side", F.lit("B")))
    return lines.groupBy("file_path", "side").agg(F.count(F.lit(1)).alias("n_lines"))


GENRE_COUNT_JOB_SQL = f"""
WITH c AS (SELECT *, string_split(clean, '::') AS f FROM ({_CLEAN_SQL.format(fragment='/catalog/')})),
t AS (SELECT unnest(string_split(f[3], '|')) AS tag FROM c WHERE {_FIELD_COUNT_SQL.format(sep='::')} >= 3)
SELECT tag, count(*)::BIGINT AS n FROM t WHERE tag <> '' GROUP BY tag
"""


def genre_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """The genre count job over the landed catalog files."""
    root = stage_files(spark, folder, CATALOG)
    return jobs.genre_count_job(spark, root, scratch_path(spark, "genre-counts"))


def genre_count_keep_empty_job(spark: SparkSession, folder: str) -> DataFrame:
    """The keep-empty genre count job; on input with a short record it fails and writes nothing,
    which this query reports as no rows."""
    root = stage_files(spark, folder, CATALOG)
    try:
        return jobs.genre_count_keep_empty_job(spark, root, scratch_path(spark, "genre-counts-all"))
    except ValueError:
        return spark.createDataFrame([], "tag string, n bigint")


WEEKDAY_TOTALS_JOB_SQL = f"""
SELECT base, coalesce({LABEL_SQL}, '0') AS day_label, sum(trips)::BIGINT AS trips,
       sum(vehicles)::BIGINT AS vehicles
FROM (SELECT *, {LENIENT_DATE_SQL} AS d FROM ({PARSE_TRIP_LINES_SQL})) GROUP BY 1, 2
"""


def weekday_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    """The weekday totals job over the landed trip report files."""
    root = stage_files(spark, folder, TRIPS)
    return jobs.weekday_totals_job(spark, root, scratch_path(spark, "weekday-totals"))


WEEKDAY_REPORT_JOB_SQL = f"""
SELECT row_number() OVER (ORDER BY base, day_no) AS line_no,
       base || ',' || day_label || chr(9) || coalesce(trips::VARCHAR, '') || ',' || coalesce(vehicles::VARCHAR, '') AS line
FROM (SELECT *, coalesce(list_position(['MON','TUE','WED','THR','FRI','SAT','SUN'], day_label), 0) AS day_no
      FROM ({WEEKDAY_TOTALS_JOB_SQL}))
"""


def weekday_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The lines that the weekday totals job writes, numbered in the order of the report."""
    totals = weekday_totals_job(spark, folder)
    report = totals.select(F.lit(0).alias("report"), "base", jobs.day_number("day_label").alias("day_no"),
                           jobs.weekday_line().alias("line"))
    return windows.number_within_key(report, "report", [F.col("base"), F.col("day_no")], "line_no") \
        .select("line_no", "line")


WEEKDAY_TOTALS_RAW_LABEL_JOB_SQL = f"""
SELECT base, coalesce({LABEL_SQL}, day) AS day_label, sum(trips)::BIGINT AS trips, sum(vehicles)::BIGINT AS vehicles
FROM (SELECT *, {LENIENT_DATE_SQL} AS d FROM ({PARSE_TRIP_LINES_SQL})) GROUP BY 1, 2
"""


def weekday_totals_raw_label_job(spark: SparkSession, folder: str) -> DataFrame:
    """The second weekday totals job, which keeps unreadable days under their own text."""
    root = stage_files(spark, folder, TRIPS)
    return jobs.weekday_totals_raw_label_job(spark, root, scratch_path(spark, "weekday-totals-raw"))


TOP_CATEGORIES_JOB_SQL = f"""
WITH r AS ({PARSE_RATING_LINES_SQL}),
m AS (SELECT DISTINCT regexp_replace(category, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS category, mean_rating
      FROM (SELECT category, avg(rating) AS mean_rating FROM r WHERE NOT isnan(rating) GROUP BY category))
SELECT (row_number() OVER (ORDER BY mean_rating DESC, category))::INTEGER AS rank, category, mean_rating
FROM m ORDER BY mean_rating DESC, category LIMIT 10
"""


def top_categories_job(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The top categories job over the landed crawl files."""
    root = stage_files(spark, folder, VIDEOS)
    return jobs.top_categories_job(spark, root, scratch_path(spark, "top-categories"), k)


RELATION_JOIN_JOB_SQL = f"""
WITH c AS (SELECT *, string_split(clean, '|') AS f,
                  contains(regexp_extract(file_path, '[^/]*$'), 'relation_a') AS is_a
           FROM ({_CLEAN_SQL.format(fragment='/join/')})),
a AS (SELECT f[1] AS id, f[2] AS value, f[3] AS join_key FROM c
      WHERE is_a AND {_FIELD_COUNT_SQL.format(sep='|')} >= 3),
b AS (SELECT f[1] AS join_key, f[2] AS description FROM c
      WHERE NOT is_a AND {_FIELD_COUNT_SQL.format(sep='|')} >= 2)
SELECT a.id, a.value, b.description FROM a JOIN b ON a.join_key = b.join_key
"""


def relation_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """The relation join job over the landed join directories."""
    root = stage_files(spark, folder, JOIN)
    return jobs.relation_join_job(spark, root, scratch_path(spark, "relation-join"))


MATRIX_PRODUCT_JOB_SQL = f"""
WITH p AS ({PARSE_MATRIX_LINES_SQL})
SELECT a.i, b.j, sum(a.v::HUGEINT * b.v)::BIGINT AS v
FROM (SELECT * FROM p WHERE matrix = 'left') a JOIN (SELECT * FROM p WHERE matrix = 'right') b ON a.j = b.i
GROUP BY a.i, b.j
"""


def matrix_product_job(spark: SparkSession, folder: str) -> DataFrame:
    """The matrix product job over the landed left and right matrix files."""
    left, right = (stage_files(spark, folder, side) for side in (LEFT_MATRIX, RIGHT_MATRIX))
    return jobs.matrix_product_job(spark, left, right, scratch_path(spark, "matrix-product"))


_BAD_LINES_SQL = f"""
SELECT '{{job}}' AS job, file_path, line_no FROM (SELECT *, string_split(clean, '{{sep}}') AS f
FROM ({_CLEAN_SQL.format(fragment='{fragment}')})) WHERE {{bad}}
"""
_NOT_INTEGER = "(coalesce(NOT regexp_matches(f[{0}], '^[+-]?[0-9]+$') OR TRY_CAST(f[{0}] AS BIGINT) IS NULL, true))"

STRICT_JOBS_OUTCOME_SQL = f"""
WITH bad AS (
  {_BAD_LINES_SQL.format(job='ratings', sep='|', fragment='/videos/', bad="""coalesce(NOT regexp_matches(f[7],
      '^[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN)$'), true)""")}
  UNION ALL {_BAD_LINES_SQL.format(job='join', sep='|', fragment='/join/', bad=_FIELD_COUNT_SQL.format(sep='|')
      + " < CASE WHEN contains(regexp_extract(file_path, '[^/]*$'), 'relation_a') THEN 3 ELSE 2 END")}
  UNION ALL {_BAD_LINES_SQL.format(job='matrix', sep=' ', fragment='/matrix/', bad='('
      + ' OR '.join(_NOT_INTEGER.format(n) for n in (1, 2, 3)) + ") AND regexp_matches(file_path, '/matrix/(left|right)/')")}
)
SELECT job, count(file_path) > 0 AS failed, count(file_path)::BIGINT AS n_bad, min(file_path) AS first_path,
       min(line_no) FILTER (WHERE file_path = first) AS first_line_no
FROM (SELECT unnest(['ratings', 'join', 'matrix']) AS job)
LEFT JOIN (SELECT *, min(file_path) OVER (PARTITION BY job) AS first FROM bad) USING (job) GROUP BY job
"""


def strict_jobs_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """How the ratings, join and matrix jobs end when they take no bad record: whether each failed, and why."""
    out = scratch_path(spark, "strict-jobs")
    strict = {
        "ratings": lambda: jobs.top_categories_job(spark, stage_files(spark, folder, VIDEOS), f"{out}/ratings", 10, on_bad="error"),
        "join": lambda: jobs.relation_join_job(spark, stage_files(spark, folder, JOIN), f"{out}/join", on_bad="error"),
        "matrix": lambda: jobs.matrix_product_job(spark, *(stage_files(spark, folder, side) for side in (LEFT_MATRIX, RIGHT_MATRIX)),
                                                  f"{out}/matrix", on_bad="error"),
    }
    rows = []
    for name, job in strict.items():
        try:
            job()
            rows.append((name, False, 0, None, None))
        except BadRecords as bad:
            rows.append((name, True, bad.n_bad, bad.first_path, bad.first_line_no))
    return spark.createDataFrame(rows, "job string, failed boolean, n_bad long, first_path string, first_line_no long")


_KIND_SQL = """CASE WHEN contains(file_path, '/catalog/') THEN 'catalog' WHEN contains(file_path, '/trips/') THEN 'trips'
  WHEN contains(file_path, '/videos/') THEN 'videos' WHEN contains(file_path, '/matrix/') THEN 'matrix' WHEN contains(file_path, '/join/') THEN
  CASE WHEN contains(regexp_extract(file_path, '[^/]*$'), 'relation_a') THEN 'relation_a' ELSE 'relation_b' END ELSE 'other' END"""

LANDING_LOAD_JOB_SQL = f"""
WITH good AS (
  SELECT file_path, line_no FROM ({PARSE_MOVIE_LINES_SQL}) UNION ALL SELECT file_path, line_no FROM ({PARSE_TRIP_LINES_SQL})
  UNION ALL SELECT file_path, line_no FROM ({PARSE_RATING_LINES_SQL}) UNION ALL SELECT file_path, line_no FROM ({PARSE_MATRIX_LINES_SQL})
  UNION ALL SELECT file_path, line_no FROM ({_CLEAN_SQL.format(fragment='/join/')}) t, LATERAL (SELECT string_split(clean, '|') AS f)
  WHERE {_FIELD_COUNT_SQL.format(sep='|')} >= CASE WHEN contains(regexp_extract(file_path, '[^/]*$'), 'relation_a') THEN 3 ELSE 2 END),
headers AS (SELECT c.file_path, c.line_no FROM ({_CLEAN_SQL.format(fragment='/trips/')}) c
            JOIN ({_CLEAN_SQL.format(fragment='/trips/')}) h ON h.line_no = 1 AND h.file_path = c.file_path AND h.clean = c.clean)
SELECT file_path, {_KIND_SQL} AS kind, count(*)::BIGINT AS n_lines, count(h.line_no)::BIGINT AS n_header, count(g.line_no)::BIGINT AS n_good,
       (count(*) - count(h.line_no) - count(g.line_no))::BIGINT AS n_rejected
FROM landing_lines LEFT JOIN good g USING (file_path, line_no) LEFT JOIN headers h USING (file_path, line_no) GROUP BY ALL
"""


def landing_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """All landed files loaded into typed tables, with rejected lines set aside: the account of every file."""
    store = LandingStore(spark, scratch_path(spark, "landing-store"))
    store.load(_lines(spark, folder))
    return store.files().select("file_path", "kind", "n_lines", "n_header", "n_good", "n_rejected")
