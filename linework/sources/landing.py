"""Landed text files: a table of lines ``(file_path, line_no, line)`` and the files it stands for.

:func:`restore_files` writes such a table back out as real text files (each line ended by a newline,
lines in ``line_no`` order), so the file-to-file jobs can run on them.  The ``parse_*`` functions read
the same lines directly as typed records, by position, keeping ``file_path`` and ``line_no`` so that
every good record and every reject can be traced to its line.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import clean_line, has_fields, parse_decimal, parse_long, split_keep_all
from .text import _hadoop_path


def lines_under(lines: DataFrame, fragment: str) -> DataFrame:
    """Lines of the files whose path contains ``fragment`` (such as ``/trips/``)."""
    return lines.where(F.col("file_path").contains(fragment))


def with_clean_line(lines: DataFrame) -> DataFrame:
    """Add ``clean``: the line without a trailing carriage return or a leading byte-order mark."""
    return lines.withColumn("clean", clean_line("line"))


def restore_files(spark: SparkSession, lines: DataFrame, root: str) -> str:
    """Write every file of a lines table under ``root``, at its relative ``file_path``.

    Each file's lines go to one writer task (a file has one writer), sorted by ``line_no``.  The
    part files Spark writes per ``file_path`` are then moved into place with file system renames,
    which touch only metadata.  Returns ``root``.
    """
    staging = root.rstrip("/") + "/_staging-" + uuid.uuid4().hex[:8]
    (lines.select("file_path", "line_no", "line")
     .repartition("file_path").sortWithinPartitions("file_path", "line_no")
     .select("file_path", "line")
     .write.partitionBy("file_path").option("lineSep", "\n").text(staging))
    jvm, fs, staging_path = _hadoop_path(spark, staging)
    unescape = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName
    for status in fs.listStatus(staging_path):
        name = status.getPath().getName()
        if not status.isDirectory() or not name.startswith("file_path="):
            continue
        rel = unescape(name[len("file_path="):])
        parts = [p for p in fs.listStatus(status.getPath()) if p.getPath().getName().startswith("part-")]
        target = jvm.org.apache.hadoop.fs.Path(root.rstrip("/") + "/" + rel)
        fs.mkdirs(target.getParent())
        if len(parts) != 1:
            raise RuntimeError(f"expected one part file for {rel}, found {len(parts)}")
        fs.rename(parts[0].getPath(), target)
    fs.delete(staging_path, True)
    return root


def parse_movie_lines(lines: DataFrame, keep_rejects: bool = False) -> DataFrame:
    """Catalog lines ``id::title::genres`` as typed rows.

    Good lines have at least three fields and a 64-bit integer id; extra fields are ignored.
    With ``keep_rejects`` the bad lines are returned instead, with ``reason`` 'short' or 'bad_id'.
    """
    df = with_clean_line(lines).withColumn("fields", split_keep_all("clean", "::"))
    df = df.withColumn("item_id", parse_long(F.get("fields", 0)))
    short = ~has_fields("fields", 3)
    if keep_rejects:
        return (df.where(short | F.col("item_id").isNull())
                .select("file_path", "line_no", "line",
                        F.when(short, F.lit("short")).otherwise(F.lit("bad_id")).alias("reason")))
    return df.where(~short & F.col("item_id").isNotNull()).select(
        "file_path", "line_no", "item_id",
        F.get("fields", 1).alias("title"), F.get("fields", 2).alias("genres"))


def drop_file_headers(df: DataFrame, line_col: str = "clean") -> DataFrame:
    """Drop every line equal to its file's first line; a header is never trusted for names."""
    headers = df.where(F.col("line_no") == 1).select("file_path", line_col)
    return df.join(headers, ["file_path", line_col], "left_anti").select(*df.columns)


def parse_trip_lines(lines: DataFrame) -> DataFrame:
    """Trip report lines ``base,day,vehicles,trips`` as typed rows; headers and bad records dropped."""
    df = drop_file_headers(with_clean_line(lines))
    # Integer fields 2 and 3 are non-empty, so they alone prove the line has four fields.
    df = df.withColumn("fields", split_keep_all("clean", ","))
    df = df.select("file_path", "line_no",
                   F.get("fields", 0).alias("base"), F.get("fields", 1).alias("day"),
                   parse_long(F.get("fields", 2)).alias("vehicles"),
                   parse_long(F.get("fields", 3)).alias("trips"))
    return df.where(F.col("vehicles").isNotNull() & F.col("trips").isNotNull())


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Crawl lines split at '|': video id (field 0), category (3) and rating (6, a number or NaN)."""
    # A numeric field 6 is non-empty, so it alone proves the line has seven fields.
    df = with_clean_line(lines).withColumn("fields", split_keep_all("clean", "|"))
    df = df.select("file_path", "line_no",
                   F.get("fields", 0).alias("video_id"), F.get("fields", 3).alias("category"),
                   parse_decimal(F.get("fields", 6)).alias("rating"))
    return df.where(F.col("rating").isNotNull())


def parse_matrix_lines(lines: DataFrame) -> DataFrame:
    """Coordinate triples ``i j v`` split at single spaces; lines without three integers dropped."""
    df = with_clean_line(lines).withColumn("fields", split_keep_all("clean", " "))
    df = df.select("file_path", "line_no",
                   F.when(F.col("file_path").contains("/matrix/left/"), F.lit("left"))
                   .otherwise(F.lit("right")).alias("matrix"),
                   parse_long(F.get("fields", 0)).alias("i"),
                   parse_long(F.get("fields", 1)).alias("j"),
                   parse_long(F.get("fields", 2)).alias("v"))
    return df.where(F.col("i").isNotNull() & F.col("j").isNotNull() & F.col("v").isNotNull())
