"""Near-duplicate documents by one-permutation MinHash, checked on their full shingle sets."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..operators.joins import anti_join, marked, semi_join
from ..session import scratch_path, settled

BANDS, ROWS = 32, 4
BINS = BANDS * ROWS  # a power of two
MAP = 1024  # bits of a set's bitmap
_MIX = [np.uint64(c) for c in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9)]
_EDGES = np.arange(BINS, dtype=np.uint64) << np.uint64(64 - BINS.bit_length() + 1)
#: For each bin the bins that it looks into, in order, until one is filled; its own comes first.
_LOOKS = np.random.default_rng(1).integers(0, BINS, (BINS, 64 * BINS))
_LOOKS[:, 0] = np.arange(BINS)


def shingle_set(text: str, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``size`` words, or of all words if there are fewer.

    Words are what ASCII white space separates, with A-Z in lower case.
    """
    words = text.encode("utf-8", "replace").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    runs = min(size, len(words))
    out = np.zeros(len(words) - runs + 1 if runs else 0, np.uint64)
    for n in range(runs):
        out = (out + hashes[n:n + len(out)]) * _MIX[0]
    out ^= out >> np.uint64(29)
    out *= _MIX[1]
    return np.unique(out ^ out >> np.uint64(32))


def band_keys(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One bucket key per band of the set's one-permutation sketch; and four bits of each bin, followed by a
    bitmap of all the set's hashes.

    The range of hashes is cut into bins and each keeps its smallest one.  An empty bin copies that of
    the first filled bin in its own random order (optimal densification), so that bins of equal sets
    agree and any bin of two sets agrees with the probability of their similarity.
    """
    first = np.searchsorted(shingles, _EDGES)
    filled = np.append(first[1:], len(shingles)) > first
    source = _LOOKS[np.arange(BINS), filled[_LOOKS[:, :64]].argmax(axis=1)]
    late = ~filled[source]
    if late.any():
        source[late] = _LOOKS[late, filled[_LOOKS[late]].argmax(axis=1)]
    values = shingles[first[source]]
    few = (values & np.uint64(15)).reshape(-1, 16) << np.arange(0, 64, 4, dtype=np.uint64)
    values = values.reshape(BANDS, ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in range(ROWS):
        keys = (keys ^ values[:, row]) * _MIX[0]
        keys ^= keys >> np.uint64(31)
    present = np.zeros(MAP, bool)
    present[(shingles >> np.uint64(8) & np.uint64(MAP - 1)).astype(np.int64)] = True
    return keys.view(np.int64), np.r_[np.bitwise_or.reduce(few, axis=1).view(np.int64), np.packbits(present).view(np.int64)]


def may_be_similar(a: Column, n_a: Column, b: Column, n_b: Column, percent: int) -> Column:
    """Whether two sets can share ``percent`` of their union, by their sizes, bitmaps and the bins' four bits.

    Each bit in which the bitmaps differ stands for at least one shingle that only one of the sets has, so
    too many of them rule a pair out for certain; this decides on all but long texts, whose bitmaps are
    full.  For those the bins tell more: bins of sets that similar agree at least that often; the bound is
    5.5 standard deviations below, for the number of bins that the smaller set fills, so it turns away one
    right pair in ten million.
    """
    # Loops over the words: written out word by word, the test is too long for the JVM to compile.
    def total(of: Callable[[Column, Column], Column], first: int, words: int) -> Column:
        return F.aggregate(F.zip_with(F.slice(a, first, words), F.slice(b, first, words), of), F.lit(0), lambda n, more: n + more)

    def unlike_bins(x: Column, y: Column) -> Column:
        x = x.bitwiseXOR(y)
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        return F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 2)).bitwiseAND(F.lit(0x1111111111111111)))

    share = percent / 100 + (1 - percent / 100) / 16
    filled = BINS * (1 - F.exp(-F.least(n_a, n_b) / BINS))
    bound = BINS * (share - 5.5 * (share * (1 - share)) ** 0.5 / F.sqrt(filled))
    apart = total(lambda x, y: F.bit_count(x.bitwiseXOR(y)), BINS // 16 + 1, MAP // 64)
    return ((100 * F.least(n_a, n_b) >= percent * F.greatest(n_a, n_b))
            & ((100 + percent) * apart <= (100 - percent) * (n_a + n_b))
            & (BINS - total(unlike_bins, 1, BINS // 16) >= bound))


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    """``id``, ``n_shingles``, ``print`` (a hash of the set), ``bands`` and ``bits`` (see :func:`band_keys`)."""

    @F.pandas_udf("n_shingles long, print binary, bands array<long>, bits array<long>")
    def sketch(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for text in batch:
                found = shingle_set(text, size)
                rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes()),
                             *(band_keys(found) if len(found) else ([], []))))
            yield pd.DataFrame(rows, columns=["n_shingles", "print", "bands", "bits"])

    return docs.select("id", sketch("text").alias("s")).select("id", "s.*")


def _sets(texts: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """``(print, hashes)``: the full sets of the texts with a ``wanted`` id and print, as five bytes a shingle."""

    @F.pandas_udf("print binary, hashes binary")
    def full_set(batch: pd.Series) -> pd.DataFrame:
        sets = [shingle_set(text, size) for text in batch]
        return pd.DataFrame({"print": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                             "hashes": [s.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes() for s in sets]})

    found = semi_join(texts, wanted, "id").select(full_set("text").alias("s")).select("s.*")
    return found.groupBy("print").agg(F.first("hashes").alias("hashes"))


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b, ...) whose full sets share at least ``percent`` of their union."""

    @F.pandas_udf("boolean")
    def linked(left: pd.Series, right: pd.Series) -> pd.Series:
        def whole(data: bytes) -> np.ndarray:
            out = np.zeros((len(data) // 5, 8), np.uint8)
            out[:, 3:] = np.frombuffer(data, np.uint8).reshape(-1, 5)
            return out.view(">u8").ravel().astype(np.uint64)

        def test(x: np.ndarray, y: np.ndarray) -> bool:
            both = len(np.intersect1d(x, y, assume_unique=True))
            return 100 * both >= percent * (len(x) + len(y) - both)
        return pd.Series([test(whole(a), whole(b)) for a, b in zip(left, right)], dtype=bool)

    def side(name: str) -> DataFrame:
        return _needed(sets.select(F.col("print").alias(name), F.col("hashes").alias(f"of_{name}")), pairs, name)

    return pairs.join(side("b"), "b").join(side("a"), "a").where(linked("of_a", "of_b")).select(pairs.columns)


def _needed(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """The rows of ``df`` that an inner join with ``keys`` may need, and few others; nothing is shuffled for it."""
    return marked(df, keys, on).where("_marked").drop("_marked")


def _merged_groups(edges: DataFrame) -> DataFrame:
    """``(component, to)``: for each group on an edge, the smallest that edges lead to.

    Each group first joins its smallest neighbour, and edges are kept between the groups joined: a star's
    thousands of edges shrink to a few before components are searched for.
    """
    both = edges.union(edges.select("dst", "src"))
    joined = both.groupBy("src").agg(F.min(F.least("src", "dst")).alias("by"))
    shorter = (edges.join(joined, "src").select("dst", F.col("by").alias("low")).join(joined.toDF("dst", "high"), "dst")
               .where("low != high").select(F.col("low").alias("src"), F.col("high").alias("dst")).distinct())
    found = connected_components(joined.select(F.col("by").alias("id")).distinct(), shorter).toDF("by", "to")
    return joined.join(found, "by").select(F.col("src").alias("component"), "to")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id, kept)``: groups of documents linked by similar shingle sets.

    Two documents are linked if their sets share at least ``percent`` of their union; ``component_id`` is
    the smallest id that links lead to, and the document of that id is the one ``kept``.

    Equal sets are one node from the start, named by the print of the set.  In each bucket of a band, a star
    of comparisons leads from one node to those of other groups; then, while a bucket still spans several
    groups, from ever more of its nodes, until none is left.  The star's centre is the node that comes first in
    all its buckets, so alike nodes meet once and not in every band.  Only pairs whose sketches allow it are
    compared in full (:func:`may_be_similar`).  A pair exactly at 80 % shares no bucket once in ten million.

    Null, empty and blank texts have no shingles and are linked with nothing.  Repeated rows are returned
    each; rows that share an id but not their text are grouped each by its own text.  Null ids are never
    linked.  Other columns are ignored.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "near-duplicates")

    def kept(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    sketches = kept("sketches", _sketches(texts, size))
    usable = sketches.where("n_shingles > 0 and id is not null")
    copies = kept("copies", usable.groupBy("print").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("many")).where("many > 1"))
    # One row for each set, with its smallest id.
    firsts = anti_join(usable, copies, "print").unionByName(
        semi_join(usable, copies, "id").join(copies.drop("many"), ["print", "id"]).dropDuplicates(["print"]))

    # Buckets of two or more sets.  Near copies meet in many of them; of buckets with the same members one is enough.
    banded = firsts.select("print", F.xxhash64("print").alias("chance"), F.explode("bands").alias("band"))
    shared = kept("shared", banded.groupBy("band").agg(F.count(F.lit(1)).alias("many")).where("many > 1").select("band"))
    members = kept("members", semi_join(banded, shared, "band"))
    unlike = (members.groupBy("band").agg(F.count(F.lit(1)).alias("many"), F.min("chance").alias("least"), F.bit_xor("chance").alias("all"))
              .groupBy("many", "least", "all").agg(F.min("band").alias("band")))
    # "turn" orders a bucket's members, from 0, about one a unit.
    turns = members.join(unlike, "band").select(
        "band", "print", "many", F.when(F.col("chance") == F.col("least"), 0.0)
        .otherwise(F.greatest((F.col("chance") / 2.0 ** 64 + 0.5) * F.col("many"), F.lit(1e-9))).alias("turn"))
    nodes = _needed(firsts.select("id", "print", "n_shingles", "bits"), members, "print")
    buckets = kept("buckets", turns.join(nodes, "print").withColumn("component", F.col("print")))
    groups = kept("groups", buckets.select("print", "id", "component").distinct())
    start, end, turn = 0.0, 1e-9, 0
    while not buckets.isEmpty():
        turn += 1
        star = buckets.where((F.col("turn") >= start) & (F.col("turn") < end)).select(
            F.col("band").alias("in"), F.col("print").alias("a"), F.col("id").alias("id_a"), F.col("n_shingles").alias("n_a"),
            F.col("turn").alias("turn_a"), F.col("component").alias("src"), F.col("bits").alias("bits_a"))
        alike = may_be_similar(F.col("bits_a"), F.col("n_a"), F.col("bits"), F.col("n_shingles"), percent)
        pairs = kept(f"pairs-{turn}", star.join(buckets, (F.col("in") == F.col("band")) & (F.col("turn_a") < F.col("turn"))
                                                & (F.col("src") != F.col("component")) & alike)
                     .select("a", F.col("print").alias("b"), "src", F.col("component").alias("dst"), "id_a", "id").distinct())
        sets = kept(f"sets-{turn}", _sets(texts, pairs.select("id").union(pairs.select("id_a")), size))
        edges = kept(f"edges-{turn}", _similar(pairs.select("a", "b", "src", "dst"), sets, percent).select("src", "dst").distinct())
        start, end = end, max(16.0, 16 * end)
        buckets = buckets.where(F.col("many") > start)
        if not edges.isEmpty():
            merged = kept(f"merged-{turn}", _merged_groups(edges))
            joined = lambda df: df.join(merged, "component", "left").withColumn("component", F.coalesce("to", "component")).drop("to")
            groups, buckets = kept(f"groups-{turn}", joined(groups)), joined(buckets)
            several = kept(f"several-{turn}", buckets.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                           .where("low != high").select("band"))
            buckets = kept(f"buckets-{turn}", semi_join(buckets, several, "band"))

    # Rows of a set that stands alone keep their own id; all others take the smallest id of their group.
    lowest = groups.groupBy("component").agg(F.min("id").alias("component_id"), F.count(F.lit(1)).alias("sets")).where("sets > 1")
    named = kept("named", groups.join(lowest, "component").select("print", "component_id")
                 .unionByName(copies.select("print", F.col("id").alias("component_id")))
                 .groupBy("print").agg(F.min("component_id").alias("component_id")))
    rows = sketches.select("id", "n_shingles", F.when(F.col("id").isNotNull(), F.col("print")).alias("print"))
    return rows.join(named, "print", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "id") == F.col("id"), F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that :func:`near_duplicates` does not keep."""
    found = near_duplicates(docs, size, percent, id_col, text_col).groupBy(id_col).agg(F.max("kept").alias("kept"))
    gone = settled(found.where("not kept").select(id_col), "near-duplicates-gone")
    return anti_join(docs, gone, id_col)
