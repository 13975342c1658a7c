"""Text readers and writers: exact output lines, first-line detection and file round trips."""

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql import functions as F

from linework.sources.landing import restore_files
from linework.sources.text import (file_stats, first_lines, read_by_filename, read_delimited, read_lines, read_records,
                                   write_key_value, write_tuples)


def _lines_of(path):
    out = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8", newline="") as fh:
            out.extend(fh.read().split("\n")[:-1])
    return out


def test_key_value_and_tuple_layouts(spark):
    df = spark.createDataFrame([("Q1", "MON", 5, None), ("Q0", "THR", 7, 2)], "b string, d string, t long, v long")
    out = tempfile.mkdtemp(prefix="kv-")
    write_key_value(df, out + "/kv", ["b", "d"], ["t", "v"], order_by=[F.col("b")])
    assert _lines_of(out + "/kv") == ["Q0,THR\t7,2", "Q1,MON\t5,"]
    write_tuples(df.where("b = 'Q0'"), out + "/tuples", ["b", "d"], "t")
    assert _lines_of(out + "/tuples") == ["(Q0 THR,7)"]


def test_restore_and_read_back_lines(spark):
    # Made-up landed lines: a byte-order mark, a carriage return and a blank line.
    rows = [("d/x/relation_a-1.txt", 1, "﻿a1|10|K1\r"), ("d/x/relation_a-1.txt", 2, ""),
            ("d/x/relation_a-1.txt", 3, "a2|7|K1"), ("d/relation_a/other.txt", 1, "K1|desc")]
    lines = spark.createDataFrame(rows, "file_path string, line_no long, line string")
    root = tempfile.mkdtemp(prefix="landed-") + "/files"
    restore_files(spark, lines, root)
    with open(os.path.join(root, "d/x/relation_a-1.txt"), encoding="utf-8", newline="") as fh:
        assert fh.read() == "﻿a1|10|K1\r\n\na2|7|K1\n"
    lines = read_lines(spark, root)
    assert dict(first_lines(lines).collect()) == {"d/x/relation_a-1.txt": "a1|10|K1\r", "d/relation_a/other.txt": "K1|desc"}
    assert {tuple(r) for r in file_stats(lines).collect()} == {("d/x/relation_a-1.txt", 3, 1, True),
                                                               ("d/relation_a/other.txt", 1, 0, False)}
    recs = read_records(spark, root, "|").where(F.col("file_path").endswith("relation_a-1.txt")).collect()
    assert sorted(r.fields for r in recs) == [[""], ["a1", "10", "K1"], ["a2", "7", "K1"]]


def test_first_line_found_when_a_file_is_split(spark):
    root = tempfile.mkdtemp(prefix="split-")
    body = "HEADER\n" + "".join(f"row{i:06d},x,1,2\n" for i in range(20000))
    with open(os.path.join(root, "big.csv"), "w") as fh:
        fh.write(body)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        lines = read_lines(spark, root)
        assert lines.rdd.getNumPartitions() > 1
        firsts = first_lines(lines).collect()
        kept = read_records(spark, root, ",", drop_header=True).count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert [r.line for r in firsts] == ["HEADER"]
    assert kept == 20000


def test_read_delimited_and_by_filename(spark):
    import pytest
    root = tempfile.mkdtemp(prefix="delim-")
    os.makedirs(os.path.join(root, "relation_a_dir"))
    # Made-up records: a header, a short line, a non-numeric count and a trailing separator.
    with open(os.path.join(root, "relation_a_dir", "trips.csv"), "w") as fh:
        fh.write("base,day,vehicles,trips\nQ1,1/1/2025,3,9\nQ2,1/2/2025\nQ3,1/3/2025,x,1\nQ4,1/4/2025,2,5,\n")
    with open(os.path.join(root, "relation_a-1.txt"), "w") as fh:
        fh.write("a|1|K\n")
    fields = {0: ("base", "string"), 2: ("vehicles", "bigint"), 3: ("trips", "bigint")}
    got = read_delimited(spark, root + "/relation_a_dir", ",", fields, header=True).collect()
    assert sorted(tuple(r) for r in got) == [("Q1", 3, 9), ("Q4", 2, 5)]
    with pytest.raises(Exception, match="bad record"):
        read_delimited(spark, root + "/relation_a_dir", ",", fields, header=True, on_bad="error").collect()
    a, b = read_by_filename(spark, root, "relation_a")
    assert {r.file_path for r in a.collect()} == {"relation_a-1.txt"}
    assert {r.file_path for r in b.collect()} == {"relation_a_dir/trips.csv"}


def test_file_paths_with_spaces_plus_and_percent(spark):
    root = tempfile.mkdtemp(prefix="names-")
    os.makedirs(os.path.join(root, "a b+c"))
    with open(os.path.join(root, "a b+c", "x y+z%.txt"), "w") as fh:
        fh.write("line\n")
    assert [r.file_path for r in read_lines(spark, root).collect()] == ["a b+c/x y+z%.txt"]


def test_marks_are_told_from_file_sizes(spark):
    root = tempfile.mkdtemp(prefix="marks-")
    # Made-up files: with and without a byte-order mark and a last newline; a first line of the mark alone.
    made = {"a": b"\xef\xbb\xbfx\n", "b": b"\xef\xbb\xbfx", "c": b"x", "d": b"\xc3\xa9\r\n\r\n", "e": b"\xef\xbb\xbf\n\n"}
    for name, data in made.items():
        with open(os.path.join(root, name), "wb") as fh:
            fh.write(data)
    got = {r.file_path: (r.n_lines, r.n_empty, r.has_bom) for r in file_stats(read_lines(spark, root)).collect()}
    assert got == {"a": (1, 0, True), "b": (1, 0, True), "c": (1, 0, False), "d": (2, 1, False), "e": (2, 1, True)}


def test_text_is_scanned_once_without_a_header(spark):
    root = tempfile.mkdtemp(prefix="once-")
    with open(os.path.join(root, "t.txt"), "w") as fh:
        fh.write("a|b\n")
    plan = read_records(spark, root, "|")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan text") == 1 and "Join" not in plan
