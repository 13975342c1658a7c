"""Ordering within a key: secondary sort, numbering and carrying a group's first row.

A window partitioned by the key would put each key in one task, and one join key holds a tenth of
the fact rows.  :func:`number_within_key` instead range-partitions on the full sort order (so a hot
key's rows spread over many tasks), numbers rows inside each task, and adds per-task offsets taken
from a small table of counts per (task, key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import settled
from .joins import heavy_key_values, salted_join

_LOCAL_BITS = 33  # monotonically_increasing_id = task index << 33 | row index within the task


def tagged_union(tables: dict) -> DataFrame:
    """Stack differently shaped tables as rows tagged with ``source``; missing columns are null."""
    out = None
    for tag, df in tables.items():
        t = df.withColumn("source", F.lit(tag))
        out = t if out is None else out.unionByName(t, allowMissingColumns=True)
    return out


def secondary_sort(df: DataFrame, key: str, order, num_partitions: int | None = None) -> DataFrame:
    """Bring each key's rows together in order: range partitioning on ``(key, *order)``, then a
    sort inside each partition.  Rows of one key may span neighbouring partitions."""
    cols = [F.col(key).asc_nulls_first()] + list(order)
    n = num_partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return df.repartitionByRange(int(n), *cols).sortWithinPartitions(*cols)


def number_within_key(df: DataFrame, key: str, order, name: str = "seq") -> DataFrame:
    """Add ``name``: the 1-based position of each row within its key, in ``order``.

    Equal rows take their numbers in an arbitrary order among themselves.
    """
    # Every plain column is appended as a last tiebreak, so rows left in an arbitrary order among
    # themselves are identical and a recomputed numbering is the same numbering.
    plain = [F.col(f.name).asc_nulls_first() for f in df.schema.fields
             if not isinstance(f.dataType, (T.MapType, T.StructType, T.ArrayType))]
    sorted_df = secondary_sort(df, key, list(order) + plain)
    ids = sorted_df.withColumn("_id", F.monotonically_increasing_id())
    ids = ids.withColumn("_task", F.shiftright("_id", _LOCAL_BITS)) \
             .withColumn("_local", F.col("_id").bitwiseAND((1 << _LOCAL_BITS) - 1))
    ids = settled(ids, "numbered")  # both branches below read the same numbers
    # Per (task, key): how many rows and where the key starts in the task.  At most
    # (keys + tasks) rows, so the per-key running sum below never sees a large group.
    spans = ids.groupBy("_task", key).agg(F.count(F.lit(1)).alias("_cnt"),
                                           F.min("_local").alias("_start"))
    before = F.sum("_cnt").over(Window.partitionBy(key).orderBy("_task")
                                .rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("_offset", F.coalesce(before, F.lit(0)))
    # Null-safe on the key, so rows with a null key are numbered as one group too.
    spans = spans.select(F.col("_task").alias("_s_task"), F.col(key).alias("_s_key"), "_start", "_offset")
    out = ids.join(spans, (F.col("_task") == F.col("_s_task")) & F.col(key).eqNullSafe(F.col("_s_key")), "inner")
    seq = F.col("_offset") + (F.col("_local") - F.col("_start")) + 1
    return out.withColumn(name, seq.cast("bigint")).drop("_id", "_task", "_local", "_start", "_offset",
                                                         "_s_task", "_s_key")


def carry_first(df: DataFrame, key: str, order_struct, payload: str, carried: str = "carried") -> DataFrame:
    """Every row but each key's first (in ``order_struct`` order), with the first row's payload.

    The first row is found with ``min_by`` (a partial aggregate) and heavy keys are salted in the join
    back, so no key is gathered into one task.  Only rows equal to their key's first are counted.
    Exactly one copy of the first row is left out; keys with a single row give nothing.
    Rows with a null key are left out.
    """
    cols, rows = df.columns, df.where(F.col(key).isNotNull())
    firsts = rows.groupBy(key).agg(F.min_by(F.struct(*cols), order_struct).alias("_first"))
    # A key holding a large share of the rows is salted so its rows meet their first row in
    # several tasks (the first row is copied once per salt).
    joined = salted_join(rows, firsts, key, heavy_key_values(rows, key, 0.01))
    is_first = F.lit(True)
    for c in cols:
        is_first = is_first & F.col(c).eqNullSafe(F.col(f"_first.{c}"))
    out = joined.select(*cols, F.col(f"_first.{payload}").alias(carried), is_first.alias("_is_first"))
    copies = out.where("_is_first").groupBy(*cols, carried).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    copies = copies.withColumn("_n", F.explode(F.sequence(F.lit(2), F.col("_n"))))
    return out.where("not _is_first").drop("_is_first").unionByName(copies.drop("_n"))


def running_totals(df: DataFrame, order, value: str) -> DataFrame:
    """Every row's ``position`` (from 1) in ``order`` over the whole table, and ``running``, the sum of ``value`` up to it.

    ``order`` must be total.  Rows are range-partitioned and added up inside each part; a part's start comes
    from a table with one row a part, so no task sees all rows.  A null ``value`` adds nothing.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_part", F.spark_partition_id())
    rows = settled(ranged, "ranged")  # the parts' totals and their rows must come from the same ranges
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.coalesce(F.sum(value), F.lit(0)).alias("_sum"))
    starts = starts.select("_part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("_rows", "_sum")])
    inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("_nth", F.count(F.lit(1)).over(inside)) \
        .withColumn("_sum_here", F.coalesce(F.sum(value).over(inside), F.lit(0))).join(starts, "_part") \
        .select(*df.columns, (F.col("_rows_before") + F.col("_nth")).alias("position"),
                (F.col("_sum_before") + F.col("_sum_here")).alias("running"))
