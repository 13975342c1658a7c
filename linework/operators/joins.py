"""Equi-joins of a fact relation to a lookup relation, and the checks around them.

Join strategy is left to Spark: with adaptive execution on, a lookup side whose measured size is
under ``spark.sql.adaptive.autoBroadcastJoinThreshold`` is broadcast (a checked size, taken at run
time); otherwise both sides are shuffled on the key and sort-merge joined, and a key holding a large
share of the fact rows is split across tasks by the skew-join rule.  Nothing here forces a broadcast.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(fact: DataFrame, dim: DataFrame, on: str = "join_key",
                fact_cols=("id", "value"), dim_cols=("description",)) -> DataFrame:
    """Inner equi-join on exact key text; one row per matching pair, the key not output.

    Null keys never match (SQL equality).  A key on two lookup rows gives two rows per fact row.
    """
    f = fact.select(on, *fact_cols).where(F.col(on).isNotNull())
    d = dim.select(on, *dim_cols).where(F.col(on).isNotNull())
    return f.join(d, on, "inner").select(*fact_cols, *dim_cols)


def salted(big: DataFrame, on: str, heavy: list, buckets: int = 16) -> DataFrame:
    """``big`` with a ``_salt``, below ``buckets`` for the keys in ``heavy`` and 0 for all others.

    The salt is a hash of the whole row: equal rows get equal salts, so a recomputed task salts the same way.
    """
    if not heavy:
        return big.withColumn("_salt", F.lit(0))
    salt = F.when(F.col(on).isin(list(heavy)), F.pmod(F.xxhash64(*big.columns), F.lit(buckets))).otherwise(F.lit(0))
    return big.withColumn("_salt", salt.cast("int"))


def copied_to_salts(small: DataFrame, on: str, heavy: list, buckets: int = 16) -> DataFrame:
    """``small`` with the rows of the keys in ``heavy`` copied to every ``_salt`` of :func:`salted`."""
    if not heavy:
        return small.withColumn("_salt", F.lit(0))
    salts = F.when(F.col(on).isin(list(heavy)), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    return small.withColumn("_salt", F.explode(salts))


def salted_join(big: DataFrame, small: DataFrame, on: str, heavy: list, buckets: int = 16) -> DataFrame:
    """Inner equi-join on ``on`` with the keys in ``heavy`` split over ``buckets`` tasks.

    Rows of ``big`` with a heavy key are salted; rows of ``small`` with a heavy key are copied once per salt.
    Every row of ``big`` still meets every matching row of ``small`` exactly once,
    so the result is the plain join's.  ``heavy`` is a short list (see :func:`heavy_key_values`);
    only the ``small`` rows of those keys are copied.
    """
    if not heavy:
        return big.join(small, on, "inner")
    return salted(big, on, heavy, buckets).join(copied_to_salts(small, on, heavy, buckets), [on, "_salt"], "inner").drop("_salt")


def salted_lookup_join(fact: DataFrame, dim: DataFrame, heavy: list, on: str = "join_key",
                       fact_cols=("id", "value"), dim_cols=("description",), buckets: int = 16) -> DataFrame:
    """:func:`lookup_join` with the hot keys split over ``buckets`` tasks (:func:`salted_join`)."""
    f = fact.select(on, *fact_cols).where(F.col(on).isNotNull())
    d = dim.select(on, *dim_cols).where(F.col(on).isNotNull())
    return salted_join(f, d, on, heavy, buckets).select(*fact_cols, *dim_cols)


#: Bits that mark keys, 4 MB in all.
MARKS = 1 << 25


def marked(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """``df`` with a boolean ``_marked``: true for every row whose ``on`` is among ``keys``, and for few others.

    For wide rows of which a join with ``keys`` needs only some: those not marked need not be shuffled.  Each
    key sets one of :data:`MARKS` bits, so what every task receives does not grow with the keys.
    """
    place = F.pmod(F.xxhash64(on), F.lit(MARKS))
    part, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    keys = keys.select(F.col(on).cast(df.schema[on].dataType).alias(on))  # equal numbers of two types have two hashes
    marks = keys.select(part.alias("_part"), bit.alias("_bit")).groupBy("_part").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    return df.withColumn("_part", part).join(F.broadcast(marks), "_part", "left").select(*df.columns, found.alias("_marked"))


def semi_join(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """The rows of ``df`` whose ``on`` is among ``keys``; few others are shuffled (:func:`marked`)."""
    return marked(df, keys, on).where("_marked").drop("_marked").join(keys.select(on), on, "left_semi").select(*df.columns)


def anti_join(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """The rows of ``df`` whose ``on`` is null or not among ``keys``; few of them are shuffled (:func:`marked`)."""
    rows = marked(df, keys, on)
    unclear = rows.where("_marked").drop("_marked").join(keys.select(on), on, "left_anti").select(*df.columns)
    return rows.where("not _marked").drop("_marked").unionByName(unclear)


def totals_by_description(fact: DataFrame, dim: DataFrame, on: str = "join_key", value: str = "value",
                          description: str = "description") -> DataFrame:
    """``(description, n_pairs, n_numbers, total)`` over the pairs of :func:`lookup_join`, null values left out of
    the total.

    Facts are added up per key before the join, which then sees one row a key, so a hot key costs no more
    than any other.
    """
    per_key = fact.where(F.col(on).isNotNull()).groupBy(on).agg(
        F.count(F.lit(1)).alias("n_pairs"), F.count(value).alias("n_numbers"), F.sum(value).alias("total"))
    return dim.select(on, description).join(per_key, on).groupBy(description).agg(
        *[F.sum(c).alias(c) for c in ("n_pairs", "n_numbers", "total")])


def orphans(fact: DataFrame, dim: DataFrame, on: str = "join_key") -> DataFrame:
    """Fact rows whose key is null or matches no lookup row (anti join), repeats kept."""
    keys = dim.select(on).where(F.col(on).isNotNull())
    return fact.join(keys, on, "left_anti").select(*fact.columns)


def key_fanout(fact: DataFrame, dim: DataFrame, on: str = "join_key") -> DataFrame:
    """Per key present on both sides: ``a_rows``, ``b_rows`` and ``pairs`` (their product).

    Both sides are counted per key before the join, so the join sees one row per key and side.
    """
    a = fact.where(F.col(on).isNotNull()).groupBy(on).agg(F.count(F.lit(1)).alias("a_rows"))
    b = dim.where(F.col(on).isNotNull()).groupBy(on).agg(F.count(F.lit(1)).alias("b_rows"))
    return a.join(b, on, "inner").select(on, "a_rows", "b_rows",
                                          (F.col("a_rows") * F.col("b_rows")).alias("pairs"))


def duplicate_keys(dim: DataFrame, on: str = "join_key", payload: str = "description") -> DataFrame:
    """Lookup keys on two or more rows, with ``n_rows`` and ``n_descriptions`` (distinct, non-null)."""
    return (dim.groupBy(on).agg(F.count(F.lit(1)).alias("n_rows"),
                                F.countDistinct(payload).alias("n_descriptions"))
            .where(F.col("n_rows") >= 2))


def heavy_keys(df: DataFrame, on: str = "join_key", share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of the non-null keyed rows, with their row counts.

    Counts are exact: a partial aggregate per key (no key reaches a reducer as more than one row per
    task), and the total is a one-number aggregate.  The result lists at most ``1/share`` keys, so
    it is small enough to plan salting or a broadcast of those keys' lookup rows.
    """
    keyed = df.where(F.col(on).isNotNull())
    counts = keyed.groupBy(on).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    threshold = math.ceil(share * total - 1e-9)
    return (counts.where(F.col("_n") >= F.lit(threshold))
            .select(on, F.col("_n").cast("double").alias("approx_rows")))


def heavy_key_values(df: DataFrame, on: str = "join_key", share: float = 0.01) -> list:
    """Keys holding at least ``share`` of the keyed rows, as a list of at most ``1/share`` keys.

    Counted over all rows, by a partial aggregate over the key column alone.
    """
    keyed = df.select(on).where(F.col(on).isNotNull())
    threshold = max(1, math.ceil(share * keyed.count() - 1e-9))
    counts = keyed.groupBy(on).agg(F.count(F.lit(1)).alias("_n"))
    return [r[0] for r in counts.where(F.col("_n") >= threshold).select(on).collect()]


def key_repairs(fact: DataFrame, dim: DataFrame, plain, on: str = "join_key") -> DataFrame:
    """For each non-null fact key without a lookup row: its rows, the lookup keys like it, and the only such key.

    Two keys are alike if ``plain`` (a function of a column) makes them equal.  Fact keys are counted first, so
    a frequent misspelling is one row in the joins.
    """
    known = dim.select(on).where(F.col(on).isNotNull()).distinct()
    lost = fact.where(F.col(on).isNotNull()).groupBy(on).agg(F.count(F.lit(1)).alias("n_rows")).join(known, on, "left_anti")
    meant = known.groupBy(plain(F.col(on)).alias("_plain")).agg(F.count(F.lit(1)).alias("_n"), F.min(on).alias("_key"))
    return lost.withColumn("_plain", plain(F.col(on))).join(meant, "_plain", "left").select(
        on, "n_rows", F.coalesce("_n", F.lit(0)).alias("n_candidates"), F.when(F.col("_n") == 1, F.col("_key")).alias("suggested_key"))
