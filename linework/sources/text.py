"""Readers and writers for line-oriented text files.

Lines are read with ``\\n`` as the only line separator, so a carriage return before the newline stays
in the line (the parsers strip it) and a stray carriage return inside a line never splits it.  Spark's
reader itself removes a UTF-8 byte-order mark at the start of a file.
Writers replace earlier output (``overwrite``) or refuse to touch it (``errorifexists``), per job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import base_name, clean_line, concat_fields, has_fields, parse_decimal, parse_long, split_keep_all
from ..session import settled


class BadRecords(ValueError):
    """A job that takes no bad record found some: how many, and where the first one stands."""

    def __init__(self, n_bad: int, first_path: str, first_line_no: int):
        super().__init__(f"{n_bad} bad records, the first at {first_path}:{first_line_no} (bad record)")
        self.n_bad, self.first_path, self.first_line_no = n_bad, first_path, first_line_no


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, p


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified, percent-encoded URI of a path, as ``_metadata.file_path`` spells it."""
    jvm, fs, p = _hadoop_path(spark, path)
    # Re-parsed from its string form, the way listed files are, so the spelling matches.
    return jvm.org.apache.hadoop.fs.Path(fs.makeQualified(p).toString()).toUri().toString()


def decode_path(c) -> Column:
    """Undo the percent-encoding of a file URI (a literal ``+`` stays a ``+``)."""
    return F.url_decode(F.regexp_replace(c, r"\+", "%2B"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every file under ``path`` (recursively), in one scan.

    Columns: ``file_path`` (relative to ``path``), ``line``, ``line_order`` (increasing within a file, in
    line order; not contiguous) and ``file_size`` in bytes.
    """
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    root = qualify(spark, path).rstrip("/") + "/"
    full = F.col("_metadata.file_path")
    rel = F.when(full.startswith(root), F.substring(full, len(root) + 1, 1 << 30)).otherwise(full)
    # Block offset first, then the row's place in its split.
    order = F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id().alias("place"))
    return raw.select(decode_path(rel).alias("file_path"), F.col("value").alias("line"), order.alias("line_order"),
                      F.col("_metadata.file_size").alias("file_size"))


def first_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """``(file_path, line)``: the first line of each file, found by a partial aggregate."""
    return lines.groupBy("file_path").agg(F.min_by(line, "line_order").alias(line))


def file_stats(lines: DataFrame) -> DataFrame:
    """Per file of :func:`read_lines`: ``n_lines``, ``n_empty`` (a carriage return aside) and ``has_bom``.

    The reader drops a byte-order mark, so a file that starts with one is longer than its lines and
    their newlines by the mark's three bytes (two if the last line has no newline).
    """
    body = clean_line("line", F.lit(False))
    stats = lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count(F.when(F.length(body) == 0, 1)).alias("_empty"),
        (F.max("file_size") - F.sum(F.octet_length("line") + 1) >= 2).alias("has_bom"),
        F.min_by(body, "line_order").alias("_first"))
    mark_alone = (F.col("has_bom") & (F.col("_first") == "")).cast("long")  # such a line is not empty
    return stats.select("file_path", "n_lines", (F.col("_empty") - mark_alone).alias("n_empty"), "has_bom")


def read_records(spark: SparkSession, path: str, sep: str, drop_header: bool = False) -> DataFrame:
    """Read delimited text as ``(file_path, line, line_order, is_header, fields)`` without quoting or escaping.

    ``fields`` holds every piece of the split; test record length with
    :func:`linework.functions.text.has_fields`, which applies the trailing-empty-field rule.

    A byte-order mark at a file's start and a trailing carriage return are removed.
    With ``drop_header`` every line equal to its file's first line is dropped (a header repeated
    inside the file goes too); header names are never used, fields bind by position.
    """
    df = _records(spark, path, sep, drop_header)
    return df.where("not is_header") if drop_header else df


def _records(spark: SparkSession, path: str, sep: str, header: bool) -> DataFrame:
    df = read_lines(spark, path).withColumn("line", clean_line("line", F.lit(False)))
    if header:
        # Joined on the line as well, so a large file is no hot key.
        df = df.join(first_lines(df).withColumn("found", F.lit(True)), ["file_path", "line"], "left")
    return df.select("file_path", "line", "line_order", (F.col("found").isNotNull() if header else F.lit(False)).alias("is_header"),
                     split_keep_all("line", sep).alias("fields"))


def typed_records(recs: DataFrame, fields: dict) -> DataFrame:
    """Records with their ``fields`` (see :func:`read_delimited`) as columns, and ``ok``: whether all are there
    and every number is one."""
    cols, ok = [], has_fields("fields", max(fields) + 1, F.col("line"))
    for pos, (name, dtype) in sorted(fields.items()):
        raw = F.get(F.col("fields"), pos)
        if dtype != "string":
            raw = parse_long(raw) if dtype == "bigint" else parse_decimal(raw)
            ok = ok & raw.isNotNull()
        cols.append(raw.alias(name))
    return recs.select("file_path", "line_order", *cols, (F.col("is_header") | ok).alias("ok"), "is_header")


def refuse_bad(*tables: DataFrame) -> None:
    """Raise :class:`BadRecords` if any of the :func:`typed_records` is not ``ok``.

    All lines are read once and counted per block of a file.  The first bad line is the one that comes first by
    path, then by its place; its number follows from the lines of the blocks before it.
    """
    start, place = F.col("line_order.file_block_start"), F.col("line_order.place")
    lines = [t.select("file_path", F.lit(at).alias("table"), start.alias("start"), place.alias("place"), "ok") for at, t in enumerate(tables)]
    union = lines[0]
    for other in lines[1:]:
        union = union.unionByName(other)
    blocks = settled(union.groupBy("file_path", "table", "start").agg(
        F.count(F.lit(1)).alias("n"), F.min("place").alias("first"), F.count(F.when(~F.col("ok"), 1)).alias("n_bad"),
        F.min(F.when(~F.col("ok"), F.col("place"))).alias("first_bad")), "checked-records")
    bad = blocks.where("n_bad > 0")
    n_bad, at = bad.agg(F.sum("n_bad"), F.min(F.struct("file_path", "table", "start", F.col("first_bad") - F.col("first") + 1))).first()
    if n_bad:
        path, table, start, place = at
        before = blocks.where((F.col("file_path") == path) & (F.col("table") == table) & (F.col("start") < start)).agg(F.sum("n")).first()[0]
        raise BadRecords(n_bad, path, (before or 0) + place)


def good_records(*tables: DataFrame, on_bad: str = "skip") -> list[DataFrame]:
    """The :func:`typed_records` without headers and bad records; with ``on_bad='error'`` one bad record in any
    table raises :class:`BadRecords` instead."""
    if on_bad not in ("skip", "error"):
        raise ValueError(f"on_bad is 'skip' or 'error', not {on_bad!r}")
    if on_bad == "error":
        refuse_bad(*tables)
    return [t.where("ok and not is_header").drop("file_path", "line_order", "ok", "is_header") for t in tables]


def read_delimited(spark: SparkSession, path: str, sep: str, fields: dict, header: bool = False,
                   on_bad: str = "skip") -> DataFrame:
    """Delimited text as a typed table, fields bound by position (no quoting or escaping).

    ``fields`` maps 0-based positions to ``(name, type)``, type ``string``, ``bigint`` or ``double``.
    Records with too few fields, or numbers that do not parse, are skipped (``on_bad='skip'``) or
    refused before anything is returned (``on_bad='error'``, :class:`BadRecords`).  ``header`` drops lines
    equal to their file's first line.
    """
    return good_records(typed_records(_records(spark, path, sep, header), fields), on_bad=on_bad)[0]


def read_by_filename(spark: SparkSession, path: str, marker: str) -> tuple[DataFrame, DataFrame]:
    """Split the files under ``path`` into two line tables by base name.

    Files whose base name contains ``marker`` form the first table, every other file the second;
    directory names never decide.
    """
    lines = read_lines(spark, path)
    hit = base_name("file_path").contains(marker)
    return lines.where(hit), lines.where(~hit)


def field(i: int, name: str | None = None) -> Column:
    """Field ``i`` (0-based) of ``fields``; null when the record is shorter."""
    c = F.get(F.col("fields"), i)
    return c.alias(name) if name else c


def write_lines(df: DataFrame, path: str, line: Column, mode: str = "overwrite",
                single_file: bool = False) -> None:
    """Write one text line per row.  ``mode`` is ``overwrite`` or ``errorifexists``."""
    out = df.select(line.alias("value"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode(mode).option("lineSep", "\n").text(path)


def write_key_value(df: DataFrame, path: str, key, value, key_sep: str = ",", value_sep: str = ",",
                    order_by=None, mode: str = "overwrite", single_file: bool = False) -> None:
    """Write ``key TAB value`` lines; several key or value columns are joined by the given separators.

    With ``order_by`` the output is globally sorted (range partitioned), so part files
    concatenated in name order give sorted lines.  ``single_file`` is for small, bounded results
    (a top-K): it writes them through one task.
    """
    keys = key if isinstance(key, (list, tuple)) else [key]
    values = value if isinstance(value, (list, tuple)) else [value]
    if order_by is not None:
        df = df.orderBy(*order_by)
    line = F.concat(concat_fields(keys, key_sep), F.lit("\t"), concat_fields(values, value_sep))
    write_lines(df, path, line, mode=mode, single_file=single_file)


def write_tuples(df: DataFrame, path: str, key, value, key_sep: str = " ",
                 mode: str = "errorifexists") -> None:
    """Write ``(key,value)`` lines, the layout of a saved pair dataset; fails if output exists."""
    keys = key if isinstance(key, (list, tuple)) else [key]
    values = value if isinstance(value, (list, tuple)) else [value]
    line = F.concat(F.lit("("), concat_fields(keys, key_sep), F.lit(","),
                    concat_fields(values, " "), F.lit(")"))
    write_lines(df, path, line, mode=mode)
