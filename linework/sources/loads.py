"""Loading landed files into typed tables, each file once.

A store is a folder of numbered loads.  Each load holds one table of good lines per kind of file, the rejected
lines as they came, and an account of its files; a marker written last makes it count.  A load that fails
leaves no marker: its rows are never read, and the next run loads its files again.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import base_name, clean_line, has_fields, parse_decimal, parse_long, split_keep_all
from ..session import settled
from .text import _hadoop_path


class FileKind(NamedTuple):
    """Files of one layout: their separator, and each field's place, name and type.

    A good line has the last required field and numbers where the type is ``bigint`` or ``double``; a type that
    ends in ``?`` is null where it can't be read.
    """

    separator: str
    required: int
    fields: dict[int, tuple[str, str]]


KINDS = {
    "catalog": FileKind("::", 3, {0: ("item_id", "bigint"), 1: ("title", "string"), 2: ("genres", "string")}),
    "trips": FileKind(",", 4, {0: ("base", "string"), 1: ("day", "string"), 2: ("vehicles", "bigint"), 3: ("trips", "bigint")}),
    "videos": FileKind("|", 7, {0: ("video_id", "string"), 1: ("uploader", "string"), 2: ("age_days", "bigint?"), 3: ("category", "string"),
                                4: ("length_sec", "bigint?"), 5: ("views", "bigint?"), 6: ("rate", "double")}),
    "relation_a": FileKind("|", 3, {0: ("id", "string"), 1: ("value", "string"), 2: ("join_key", "string")}),
    "relation_b": FileKind("|", 2, {0: ("join_key", "string"), 1: ("description", "string")}),
    "matrix": FileKind(" ", 3, {0: ("i", "bigint"), 1: ("j", "bigint"), 2: ("v", "bigint")}),
}
WITH_HEADER = ["trips"]


def kind_of(path: str) -> Column:
    """The kind of a file by its folder, and in ``/join/`` by its own name; ``other`` if it is none of them."""
    found = lambda name: F.col(path).contains(f"/{name}/")
    return (F.when(found("catalog"), "catalog").when(found("trips"), "trips").when(found("videos"), "videos")
            .when(found("join"), F.when(base_name(path).contains("relation_a"), "relation_a").otherwise("relation_b"))
            .when(found("matrix"), "matrix").otherwise("other"))


def _typed(kind: FileKind) -> list[Column]:
    read = {"string": lambda c: c, "bigint": parse_long, "double": parse_decimal}
    return [read[dtype.rstrip("?")](F.get("fields", at)).alias(name) for at, (name, dtype) in kind.fields.items()]


def _sorted_out(lines: DataFrame) -> DataFrame:
    """``lines`` with their ``kind``, ``fields`` and ``state``: good, header or rejected."""
    df = lines.select("file_path", "line_no", "line", clean_line("line").alias("clean"), kind_of("file_path").alias("kind"))
    headers = df.where(F.col("kind").isin(WITH_HEADER)).groupBy("file_path") \
        .agg(F.min_by("clean", "line_no").alias("clean")).withColumn("header", F.lit(True))
    # Met on the line as well, so a large file is no hot key.
    df = df.join(headers, ["file_path", "clean"], "left")
    fields, good = F.lit(None), F.lit(False)
    for name, kind in KINDS.items():
        here = F.col("kind") == name
        fields = F.when(here, split_keep_all("clean", kind.separator)).otherwise(fields)
        numbers = [c.isNotNull() for c, (_, dtype) in zip(_typed(kind), kind.fields.values()) if dtype in ("bigint", "double")]
        good = F.when(here, reduce(Column.__and__, numbers, has_fields("fields", kind.required))).otherwise(good)
    df = df.withColumn("fields", fields)
    return df.withColumn("state", F.when(F.col("header"), "header").when(good, "good").otherwise("rejected")).drop("header", "clean")


class LandingStore:
    """The loads under ``root``; see the module notes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _loads(self, complete: bool = True) -> list[str]:
        jvm, fs, root = _hadoop_path(self.spark, self.root)
        found = [s.getPath() for s in fs.listStatus(root)] if fs.exists(root) else []
        return sorted(p.getName() for p in found if not complete or fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_complete")))

    def _read(self, part: str) -> DataFrame | None:
        loads = self._loads()
        return self.spark.read.parquet(*[f"{self.root}/{load}/{part}" for load in loads]) if loads else None

    def files(self) -> DataFrame | None:
        """One row per loaded file: its kind, and its lines by what became of them."""
        return self._read("files")

    def table(self, kind: str) -> DataFrame | None:
        """The good lines of all files of a kind, typed, with their file and line number."""
        return self._read(kind)

    def rejected(self) -> DataFrame | None:
        """The rejected lines, unchanged, with their file and line number."""
        return self._read("rejected")

    def load(self, lines: DataFrame) -> None:
        """Load the files of ``lines`` (file_path, line_no, line) that no complete load holds.

        The lines are read and sorted out once.  Without new files nothing is written.
        """
        known = self.files()
        new = lines if known is None else lines.join(known.select("file_path"), "file_path", "left_anti")
        new = settled(_sorted_out(new), "sorted-lines")
        if known is not None and new.isEmpty():
            return
        target = f"{self.root}/{1 + max((int(n) for n in self._loads(complete=False)), default=0):06d}"
        for name, kind in KINDS.items():
            good = new.where((F.col("kind") == name) & (F.col("state") == "good"))
            good.select("file_path", "line_no", *_typed(kind)).write.parquet(f"{target}/{name}")
        new.where("state = 'rejected'").select("file_path", "line_no", "line").write.parquet(f"{target}/rejected")
        count = lambda state: F.count(F.when(F.col("state") == state, 1))
        new.groupBy("file_path", "kind").agg(F.count(F.lit(1)).alias("n_lines"), count("header").alias("n_header"), count("good").alias("n_good"),
                                             count("rejected").alias("n_rejected")).write.parquet(f"{target}/files")
        _, fs, marker = _hadoop_path(self.spark, f"{target}/_complete")
        fs.create(marker, False).close()
