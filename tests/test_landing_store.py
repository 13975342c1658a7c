"""Loading landed files once each, also after a load that failed on its way."""

from __future__ import annotations

import tempfile

import pytest

from linework.sources import loads
from linework.sources.loads import LandingStore

# Made-up landed lines: headers, a byte-order mark, short lines, words for numbers and a file of no known kind.
LINES = {
    "x/catalog/a.dat": ["﻿1::One (2001)::Drama\r", "two::Two::Drama", "3::Three", "+4::Four::::extra"],
    "x/trips/b.csv": ["base,day,trips,vehicles", "Q1,1/1/2025,3,9", "base,day,trips,vehicles\r", "Q1,1/2/2025,3", "Q1,,3,x"],
    "x/videos/c.txt": ["v1|u|1|Music|9|100|4.5|1", "v2|u|?|Music||many|NaN", "v3|u|1|Music|9|100|", ""],
    "x/join/relation_a-1.txt": ["a1|10|K1", "a2||"],
    "x/join/notes.txt": ["K1|text", "K2|"],
    "x/matrix/left/d.txt": ["0 1 2", "0 1 9223372036854775808", "0  2"],
    "x/readme.txt": ["hello"],
}
ACCOUNT = {("x/catalog/a.dat", "catalog", 4, 0, 1 + 1, 2), ("x/trips/b.csv", "trips", 5, 2, 1, 2), ("x/videos/c.txt", "videos", 4, 0, 2, 2),
           ("x/join/relation_a-1.txt", "relation_a", 2, 0, 1, 1), ("x/join/notes.txt", "relation_b", 2, 0, 1, 1),
           ("x/matrix/left/d.txt", "matrix", 3, 0, 1, 2), ("x/readme.txt", "other", 1, 0, 0, 1)}


def _lines(spark, paths):
    rows = [(path, at, line) for path in paths for at, line in enumerate(LINES[path], 1)]
    return spark.createDataFrame(rows, "file_path string, line_no long, line string")


def _account(store):
    return {tuple(r) for r in store.files().select("file_path", "kind", "n_lines", "n_header", "n_good", "n_rejected").collect()}


def test_files_are_loaded_once_and_typed(spark):
    store = LandingStore(spark, tempfile.mkdtemp(prefix="store-") + "/new")
    assert store.files() is None
    early = [p for p in LINES if "catalog" in p or "trips" in p]
    store.load(_lines(spark, early))
    store.load(_lines(spark, LINES))  # the two files come again, with all others
    store.load(_lines(spark, LINES))
    assert _account(store) == ACCOUNT and store.files().count() == len(LINES)
    assert {tuple(r)[2:] for r in store.table("catalog").collect()} == {(1, "One (2001)", "Drama"), (4, "Four", "")}
    assert [tuple(r) for r in store.table("trips").collect()] == [("x/trips/b.csv", 2, "Q1", "1/1/2025", 3, 9)]
    videos = sorted(store.table("videos").drop("rate", "file_path").collect())
    assert [tuple(r) for r in videos] == [(1, "v1", "u", 1, "Music", 9, 100), (2, "v2", "u", None, "Music", None, None)]
    rejected = {(r.file_path, r.line_no, r.line) for r in store.rejected().collect()}
    assert len(rejected) == 11 and ("x/join/relation_a-1.txt", 2, "a2||") in rejected


def test_a_failed_load_leaves_nothing_and_is_made_up_for(spark, monkeypatch):
    store = LandingStore(spark, tempfile.mkdtemp(prefix="store-") + "/new")
    first = next(iter(LINES))
    store.load(_lines(spark, [first]))
    def break_off(spark, path):  # the tables are written, their marker is not
        if path.endswith("_complete"):
            raise OSError("storage is gone")
        return find(spark, path)
    find = loads._hadoop_path
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(loads, "_hadoop_path", break_off)
        store.load(_lines(spark, LINES))
    assert store.files().count() == 1 and store.table("catalog").count() == 2
    store.load(_lines(spark, LINES))
    assert _account(store) == ACCOUNT and store.table("catalog").count() == 2


def test_no_lines_give_empty_tables(spark):
    store = LandingStore(spark, tempfile.mkdtemp(prefix="store-") + "/new")
    store.load(_lines(spark, []))
    assert store.files().count() == 0 and store.table("matrix").columns == ["file_path", "line_no", "i", "j", "v"]
