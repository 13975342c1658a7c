"""Versioned Parquet tables with atomic commits, for merges and upserts.

Each commit writes a complete new version folder (``v00001``, ``v00002``, ...) holding ``data/`` and
``applied/`` (the batch ids merged so far), and only then creates a ``_committed`` marker.  Readers
take the highest committed version, so a merge that dies half-way leaves no partial totals: its
folder has no marker and is ignored; the next attempt takes the next number.  Recording batch ids makes
re-applying a batch a no-op.  Writes are copy-on-write: a :class:`VersionedTable` is rewritten per version, a
:class:`PartedTable` only in the parts that changed.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.text import _hadoop_path


class VersionedTable:
    """A table kept as numbered, fully written version folders under ``root``; see the module notes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self, committed: bool = True) -> list[int]:
        jvm, fs, root = _hadoop_path(self.spark, self.root)
        if not fs.exists(root):
            return []
        out = []
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith("v") and name[1:].isdigit():
                if not committed or fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_committed")):
                    out.append(int(name[1:]))
        return sorted(out)

    def version(self) -> int:
        v = self._versions()
        return v[-1] if v else 0

    def _dir(self, version: int) -> str:
        return f"{self.root}/v{version:05d}"

    def read(self) -> DataFrame | None:
        v = self.version()
        return self.spark.read.parquet(self._dir(v) + "/data") if v else None

    def applied(self) -> set[str]:
        """Batch ids merged so far (a small list: one id per merge)."""
        v = self.version()
        if not v:
            return set()
        return {r[0] for r in self.spark.read.parquet(self._dir(v) + "/applied").collect()}

    def commit(self, df: DataFrame, applied: set[str]) -> int:
        # A fresh number past every folder, committed or not: a failed attempt is left as it is.
        v = max(self._versions(committed=False), default=0) + 1
        target = self._dir(v)
        df.write.mode("errorifexists").parquet(target + "/data")
        return self._publish(v, applied)

    def _publish(self, v: int, applied: set[str]) -> int:
        target = self._dir(v)
        ids = self.spark.createDataFrame([(b,) for b in sorted(applied)],
                                         T.StructType([T.StructField("batch_id", T.StringType())]))
        ids.coalesce(1).write.mode("errorifexists").parquet(target + "/applied")
        jvm, fs, p = _hadoop_path(self.spark, target + "/_committed")
        fs.create(p, True).close()
        return v


class PartedTable(VersionedTable):
    """A versioned table kept in parts by the text column ``part``; a delivery rewrites only the parts it touches.

    Each version lists, for every part, the version folder that holds its rows.  Values of ``part`` name
    folders, so they are limited to letters, digits, ``-`` and ``_``; there are few enough of them to list.
    """

    def __init__(self, spark: SparkSession, root: str, part: str):
        super().__init__(spark, root)
        self.part = part

    def parts(self) -> dict[str, int]:
        """Each part and the version that wrote it."""
        v = self.version()
        return dict(map(tuple, self.spark.read.parquet(self._dir(v) + "/parts").collect())) if v else {}

    def read(self, only: set[str] | None = None) -> DataFrame | None:
        """All rows, or those of the parts in ``only``; None before the first delivery."""
        v = self.version()
        if not v:
            return None
        held = [f"{self._dir(written)}/data/_part={part}" for part, written in sorted(self.parts().items())
                if only is None or part in only]
        return self.spark.read.parquet(self._dir(v) + "/columns", *held)

    def add(self, rows: DataFrame, batch_id: str) -> None:
        """Take in a delivery: its rows join those of their parts.  One that was taken in before changes nothing."""
        applied = self.applied()
        if batch_id in applied:
            return
        touched = {r[0] for r in rows.select(self.part).distinct().collect()}
        bad = [part for part in touched if part is None or not re.fullmatch(r"[A-Za-z0-9_-]+", part)]
        if bad:
            raise ValueError(f"{self.part} cannot name a part: {bad[0]!r}")
        held, parts = self.read(touched), self.parts()
        together = rows if held is None else held.unionByName(rows)
        v = max(self._versions(committed=False), default=0) + 1
        target = self._dir(v)
        # Rebalancing gives a small part one file and splits a large one over several tasks.
        together.withColumn("_part", F.col(self.part)).hint("rebalance", "_part") \
            .write.partitionBy("_part").parquet(target + "/data")
        self.spark.createDataFrame([], together.schema).write.parquet(target + "/columns")
        self.spark.createDataFrame(sorted((parts | dict.fromkeys(touched, v)).items()), "part string, version int") \
            .coalesce(1).write.parquet(target + "/parts")
        self._publish(v, applied | {batch_id})


def merge_sums(table: VersionedTable, batch: DataFrame, keys, measures, batch_id: str) -> DataFrame:
    """Add a batch of per-key sums into the stored sums; new keys are inserted.

    A null sum adds nothing.  A batch id already applied leaves the table as it is.
    """
    if batch_id in table.applied():
        return table.read()
    current = table.read()
    if current is None:
        merged = batch.select(*keys, *measures)
    else:
        cur = current.select(*keys, *[F.col(m).alias(f"_c_{m}") for m in measures])
        new = batch.select(*keys, *[F.col(m).alias(f"_n_{m}") for m in measures])
        joined = cur.join(new, list(keys), "full_outer")

        def add(m):
            a, b = F.col(f"_c_{m}"), F.col(f"_n_{m}")
            return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b).alias(m)
        merged = joined.select(*keys, *[add(m) for m in measures])
    table.commit(merged, table.applied() | {batch_id})
    return table.read()


def upsert_latest(table: VersionedTable, updates: DataFrame, key: str, ts: str, batch_id: str) -> DataFrame:
    """Keep one row per key: the one with the greatest ``ts`` among stored and new rows.

    An update older than or as old as the stored row leaves it (rows equal in key and ``ts`` are
    copies).  ``max_by`` is a partial aggregate, so a key's rows are never gathered in one task.
    """
    if batch_id in table.applied():
        return table.read()
    current = table.read()
    cols = updates.columns
    rows = updates if current is None else current.select(*cols).unionByName(updates)
    latest = (rows.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(ts)).alias("_r"))
              .select("_r.*"))
    table.commit(latest, table.applied() | {batch_id})
    return table.read()
