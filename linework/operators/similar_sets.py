"""Members that tend to stand in the same sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import settled
from .joins import heavy_key_values, salted_join

#: Pairs of members that one task counts, so that they fit in its memory.
PAIRS_PER_TASK = 1_000_000


def often_together(members: DataFrame, set_col: str, member: str, k: int) -> DataFrame:
    """``(member, rank, other, n_together, score)``: for each member the ``k`` others most typical of its sets.

    ``members`` holds one row for each set and member.  ``score`` divides the sets that hold both by those that
    hold either; ties go to the smaller other.

    Members get numbers, the rarest first.  Every set travels as one list of numbers to each of its members and
    only there becomes pairs, which are counted in place.  Among others that share equally many sets with a member
    the rarer score higher, so their numbers alone tell which ``k`` of them can be among its best; only these are
    looked up for their ids and how many sets they are in.  Members of a large share of all sets are counted in
    many tasks first.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    rows = settled(members.select(F.col(set_col).alias("set"), F.col(member).alias("id")).distinct(), "set-members")
    hubs = heavy_key_values(rows, "id")
    names = settled(rows.groupBy("id").agg(F.count(F.lit(1)).alias("n")).sort("n", "id")
                    .withColumn("m", F.monotonically_increasing_id()), "members")
    held = settled(salted_join(rows, names.select("id", "m"), "id", hubs).groupBy("set")
                   .agg(F.collect_list("m").alias("ms")).select("ms"), "sets")
    n_pairs = held.agg(F.sum(F.size("ms").cast("long") * F.size("ms"))).first()[0] or 0
    # Counted, because Spark would size the tasks by the lists, which are small beside their pairs.
    tasks = max(members.sparkSession.sparkContext.defaultParallelism, n_pairs // PAIRS_PER_TASK)
    numbers = [r.m for r in names.where(F.col("id").isin(hubs)).select("m").collect()]
    lists = held.select(F.explode("ms").alias("m"), "ms")
    is_hub = F.col("m").isin(numbers)

    def likely(sent: DataFrame) -> DataFrame:
        pairs = sent.select("m", F.explode("ms").alias("other")).where("m <> other")
        counts = pairs.groupBy("m", "other").agg(F.count(F.lit(1)).alias("n_together"))
        place = F.row_number().over(Window.partitionBy("m", "n_together").orderBy("other"))
        return counts.withColumn("place", place).where(F.col("place") <= k).drop("place")

    found = likely(lists.where(~is_hub).repartition(tasks, "m"))
    if numbers:
        found = found.unionByName(likely(lists.where(is_hub)))
    either = F.col("n") + F.col("n_other") - F.col("n_together")
    scored = (found.join(names.toDF("other_id", "n_other", "other"), "other").join(names, "m")
              .select("m", "id", "other_id", "n_together", (F.col("n_together") / either).alias("score")))
    rank = F.row_number().over(Window.partitionBy("m").orderBy(F.desc("score"), "other_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select(
        F.col("id").alias(member), "rank", F.col("other_id").alias("other"), "n_together", "score")
