"""Exact top-k search over binary codes by incremental multi-index hashing."""

from __future__ import annotations

from functools import reduce
from math import log2
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import settled


def sign_codes(vectors: DataFrame, bits: int) -> tuple[DataFrame, int]:
    """``vectors`` (id, vector) as (id, w0, w1, ...), and the bits in each of these words.

    Bit ``n`` of the code is set where element ``n`` is above 0; missing, null and NaN elements are not.
    """
    words = -(-bits // 64)
    size = -(-bits // words)
    word = ("aggregate(transform(slice(vector, {first}, {size}), (x, i) -> "
            "if(x > 0 and not isnan(x), shiftleft(1L, i), 0L)), 0L, (a, b) -> a | b) as w{n}")
    return vectors.selectExpr("id", *[word.format(first=n * size + 1, size=size, n=n) for n in range(words)]), size


def _segments(words: list[str], size: int, rows: int) -> list[tuple[str, int, int]]:
    """Word, lowest bit and width of each segment.

    Segments are about as wide as the logarithm of the number of codes, so that a segment value is shared
    by few codes at any table size.
    """
    parts = -(-size // min(24, max(8, int(log2(max(rows, 2))))))
    cuts = [size * n // parts for n in range(parts + 1)]
    return [(word, low, high - low) for word in words for low, high in zip(cuts, cuts[1:])]


def _part(word: Column, low: int, width: int) -> Column:
    return F.shiftrightunsigned(word, low).bitwiseAND(F.lit((1 << width) - 1))


def nearest_codes(base: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
                  vector_col: str = "embedding") -> DataFrame:
    """For each row of ``queries`` its ``k`` nearest rows of ``base`` by the Hamming distance of sign codes.

    Codes are cut into segments and joined on them.  Round ``r`` looks for codes with a segment exactly ``r``
    bits from the query's; whatever is still unseen then differs by more than ``r`` bits in every segment.  A
    query leaves the search once its k-th distance is below that bound.  Equal codes are one entry with their
    ``k`` smallest ids, and equal queries are searched for once, so copies of a vector add no work.

    Returns ``query_id``, ``rank`` (from 1), ``neighbor_id`` and ``distance``; ties go to the smaller id, and a
    query in ``base`` finds itself.  Rows without id or vector are neither found nor searched for; a repeated
    row is found once for each repeat, and a repeated query is answered once; ids are whole numbers; other
    columns are ignored; an empty table on either side gives no rows.
    """
    spark = base.sparkSession
    slim = lambda df: df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")) \
        .where("id is not null and vector is not null")
    bits = max(slim(df).agg(F.max(F.size("vector"))).first()[0] or 1 for df in (base, queries))
    coded, size = sign_codes(slim(base), bits)
    words = coded.columns[1:]
    smallest = Window.partitionBy(*words).orderBy("id")
    codes = settled(coded.withColumn("nth", F.row_number().over(smallest)).where(F.col("nth") <= k)
                    .groupBy(*words).agg(F.collect_list("id").alias("ids")), "codes")
    n_codes, n_ids = codes.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("ids")), F.lit(0))).first()
    asked = settled(sign_codes(slim(queries).dropDuplicates(["id"]), bits)[0], "queries")
    searches = settled(asked.groupBy(*words).agg(F.min("id").alias("search"))
                       .select("search", *[F.col(w).alias(f"q{w}") for w in words]), "searches")

    segments = _segments(words, size, n_codes)
    by_segment = lambda df, prefix: df.withColumn("at", F.explode(F.array(*[
        F.struct(F.lit(n).alias("segment"), F.lit(width).alias("width"), _part(F.col(prefix + word), low, width).alias("value"))
        for n, (word, low, width) in enumerate(segments)]))).select("*", "at.*").drop("at")
    index = by_segment(codes, "").drop("width")
    differ = {word: F.col(word).bitwiseXOR(F.col(f"q{word}")) for word in words}
    apart = [F.bit_count(_part(differ[word], low, width)) for word, low, width in segments]
    nearest = Window.partitionBy("search").orderBy("distance", "neighbor_id")

    distance = reduce(add, [F.bit_count(differ[word]) for word in words])

    best = spark.createDataFrame([], "search long, neighbor_id long, distance int, rank int")
    waiting, radius = searches.withColumn("farthest", F.lit(bits)), 0
    while n_codes and radius <= max(width for *_, width in segments) and not waiting.isEmpty():
        flips = reduce(DataFrame.unionByName, [
            spark.range(1 << width).where(F.bit_count("id") == radius).select(F.lit(width).alias("width"), F.col("id").alias("flip"))
            for width in {width for *_, width in segments}])
        probes = by_segment(waiting, "q").join(flips, "width") \
            .withColumn("value", F.col("value").bitwiseXOR(F.col("flip"))).drop("width", "flip")
        # A pair meets in every segment this far apart; it counts in the first, and if no earlier round had it.
        first = F.coalesce(*[F.when(bits_apart == radius, n) for n, bits_apart in enumerate(apart)])
        # Codes farther than the k-th known so far can't be among the k nearest, so they never leave the join.
        met = probes.join(index, ["segment", "value"]).where(
            (distance <= F.col("farthest")) & (first == F.col("segment"))
            & ~reduce(or_, [bits_apart < radius for bits_apart in apart]))
        found = met.select("search", F.explode("ids").alias("neighbor_id"), distance.alias("distance"))
        best = settled(best.drop("rank").unionByName(found).withColumn("rank", F.row_number().over(nearest))
                       .where(F.col("rank") <= k), "nearest")
        radius += 1
        known = best.groupBy("search").agg(F.count(F.lit(1)).alias("many"), F.max("distance").alias("farthest")) \
            .where(F.col("many") >= min(k, n_ids)).drop("many")
        waiting = searches.join(known, "search", "left").fillna(bits, ["farthest"]) \
            .where(F.col("farthest") >= len(segments) * radius)
    same_code = [F.col(word) == F.col(f"q{word}") for word in words]
    return asked.join(searches, same_code).join(best, "search") \
        .select(F.col("id").alias("query_id"), "rank", "neighbor_id", "distance")
