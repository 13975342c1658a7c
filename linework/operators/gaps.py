"""Stretches of days without a row, per key, and how they coincide between keys."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def missing_runs(days: DataFrame, key: str, day: str) -> DataFrame:
    """``(key, first_missing, last_missing, n_days)``: unbroken runs of days between two rows of a key.

    Repeated days are dropped before the shuffle, so a key has at most one row a calendar day there.
    """
    following = F.lead(day).over(Window.partitionBy(key).orderBy(day))
    found = days.where(F.col(day).isNotNull()).select(key, day).distinct().withColumn("next", following)
    return found.where(F.datediff("next", day) > 1).select(
        key, F.date_add(day, 1).alias("first_missing"), F.date_sub("next", 1).alias("last_missing"),
        (F.datediff("next", day) - 1).cast("int").alias("n_days"))


def _count_spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each run (kind 0) how many runs cover it, and how many keys have a missing day in it."""
    rows = pd.concat([pd.DataFrame({"kind": [], "a": [], "b": [], "n": []}, dtype=np.int64), *batches]).astype(np.int64)
    days = np.unique(rows[["a", "b"]].to_numpy())
    grid = np.zeros((2, len(days) + 1, len(days) + 1), np.int64)
    np.add.at(grid, (rows["kind"], np.searchsorted(days, rows["a"]), np.searchsorted(days, rows["b"])), rows["n"])
    runs = rows[rows["kind"] == 0]
    a, b = np.searchsorted(days, runs["a"]), np.searchsorted(days, runs["b"])
    covering = grid[0].cumsum(axis=0)[:, ::-1].cumsum(axis=1)[:, ::-1]  # start no later, end no earlier
    begun, ended = grid[0].sum(axis=1).cumsum(), np.r_[0, grid[0].sum(axis=0).cumsum()]
    # A key with several runs in the span counts once: less one for each two neighbours that both reach it.
    neighbours = grid[1][::-1].cumsum(axis=0)[::-1].cumsum(axis=1)  # end no earlier than a, go on no later than b
    yield pd.DataFrame({"a": runs["a"], "b": runs["b"], "n_overlapping": begun[b] - ended[a] - neighbours[a, b] - 1,
                        "n_throughout": covering[a, b] - 1})


def shared_runs(runs: DataFrame, key: str) -> DataFrame:
    """The :func:`missing_runs` with ``n_overlapping``, other keys with a missing day in the run, and
    ``n_throughout``, other keys for which all its days are missing.

    Runs are never paired.  They are counted by first and last day, and these counts, at most one for every
    two days of the calendar, are added up in one small task.
    """
    number = lambda c: F.unix_date(c).cast("long")
    spans = runs.groupBy(number(F.col("first_missing")).alias("a"), number(F.col("last_missing")).alias("b")).agg(F.count(F.lit(1)).alias("n"))
    following = F.lead("first_missing").over(Window.partitionBy(key).orderBy("first_missing"))
    between = runs.select(number(F.col("last_missing")).alias("a"), number(following).alias("b")).where("b is not null") \
        .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    counted = spans.withColumn("kind", F.lit(0)).unionByName(between.withColumn("kind", F.lit(1))).coalesce(1) \
        .select("kind", "a", "b", "n").mapInPandas(_count_spans, "a long, b long, n_overlapping long, n_throughout long")
    from_number = lambda c: F.date_from_unix_date(F.col(c).cast("int"))
    counted = counted.select(from_number("a").alias("first_missing"), from_number("b").alias("last_missing"), "n_overlapping", "n_throughout")
    return runs.join(counted, ["first_missing", "last_missing"]).select(key, "first_missing", "last_missing", "n_overlapping", "n_throughout")
