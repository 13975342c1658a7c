"""Packing documents into fixed-length training sequences by bulk-synchronous best fit.

Sequences start as gaps of full size.  Each sweep sorts waiting pieces and gaps together by size and gives
every piece, longest first, the smallest gap that holds it and that no longer piece took; then the gaps
shrink, and the next sweep follows.  Pieces and gaps stay in Spark tables.  The driver sees only how many
there are of each size, at most ``capacity`` numbers each.

A sweep matches like brackets.  Read from the largest size down, a gap opens a bracket and a piece closes
one, and a piece belongs to the last gap that is still open.  Both then have the same depth, and depths follow
from the counts by size and a row's rank within its size.  So rows meet by a shuffle on their depth, where
each size occurs at most once as a gap and once as a piece: no depth can be hot.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import settled
from .tokens import PreTokenTable, read_vocabulary

NUMBERING_PARTS = 256  # gaps of one size are numbered in this many parts


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ids, ended by ``end_id``, as pieces of at most ``capacity``.

    Only longer documents are cut; the first piece takes the remainder, so that all others are full.
    Returns the id, ``piece``, ``start``, ``length`` and ``ids_crc32`` (of the ids as little-endian
    unsigned 32-bit numbers), and for numbering pieces ``task`` and ``nth`` (from 0, of its length in
    its task).
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer))
    text = docs.select(F.col(id_col).alias(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = PreTokenTable(shared.value, lambda ids: np.array(ids, "<u4").tobytes())
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc, given in zip(batch[id_col], batch["text"]):
                ids = b"".join([*table.values(given), end])
                size = len(ids) // 4
                cuts = [0, *range(size % capacity or capacity, size + 1, capacity)]
                for piece, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                    rows.append((doc, piece, a, b - a, zlib.crc32(ids[4 * a:4 * b]), task, seen[b - a]))
                    seen[b - a] += 1
            out = pd.DataFrame(rows, columns=[id_col, "piece", "start", "length", "ids_crc32", "task", "nth"])
            out[id_col] = out[id_col].astype(batch[id_col].dtype) if len(out) else batch[id_col]
            yield out

    kind = text.schema[id_col].dataType.simpleString()
    return text.mapInPandas(cut, f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long, "
                                 "task int, nth long")


def _ranked(rows: DataFrame) -> DataFrame:
    """``rows`` with ``rank``, from 0 within their length, given each one's place ``nth`` in its ``task``."""
    before = F.sum("many").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    offsets = (rows.groupBy("task", "length").agg(F.count(F.lit(1)).alias("many"))
               .select("task", "length", F.coalesce(before, F.lit(0)).alias("before")))
    return rows.join(offsets, ["task", "length"]).withColumn("rank", F.col("before") + F.col("nth")) \
        .drop("task", "nth", "before")


def _numbered(gaps: DataFrame) -> DataFrame:
    """``gaps`` (sequence, length) written with their ``task`` and ``nth`` for :func:`_ranked`."""
    inside = Window.partitionBy("length", "task").orderBy("sequence")
    return settled(gaps.withColumn("task", F.col("sequence") % NUMBERING_PARTS)
                   .withColumn("nth", F.row_number().over(inside) - 1), "gaps")


def _counts(rows: DataFrame) -> dict[int, int]:
    return {r.length: r["count"] for r in rows.groupBy("length").count().collect()}


def _line_up(gaps: dict[int, int], waiting: dict[int, int], longest: int) -> list[tuple[bool, int, int, int, int]]:
    """Sizes in the order of a sweep: ``(is_gap, length, place, depth, slots)``, with the depth before the first row.

    A gap that holds several of the longest pieces offers as many equal slots, so that short pieces need
    few sweeps.
    """
    sizes = [(size // slots, True, size, many * slots, slots) for size, many in gaps.items()
             for slots in [max(1, size // longest)]]
    sizes += [(length, False, length, many, 1) for length, many in waiting.items()]
    line, depth = [], 0
    for place, (_, is_gap, length, many, slots) in enumerate(sorted(sizes, key=lambda s: (-s[0], not s[1], s[2]))):
        line.append((is_gap, length, place, depth, slots))
        depth += many if is_gap else -many
    return line


def _sweep(pieces: DataFrame, gaps: DataFrame, line: list[tuple], taken: dict[int, int]) -> DataFrame:
    """The pieces (length, rank) that find a gap, with its ``sequence``; of one length, the lowest ranks do."""
    spark = pieces.sparkSession
    order = spark.createDataFrame([(*row, 0 if row[0] else taken.get(row[1], 0)) for row in line],
                                  "is_gap boolean, length long, place int, depth long, slots int, taken long")
    slot = F.explode(F.sequence(F.lit(0), F.col("slots") - 1))
    opened = (_ranked(gaps).join(F.broadcast(order.where("is_gap")), "length").withColumn("slot", slot)
              .selectExpr("depth + rank * slots + slot + 1 as depth", "place", "sequence", "length", "rank"))
    closed = (pieces.select("length", "rank").join(F.broadcast(order.where("not is_gap")), "length")
              .where("rank >= taken")
              .selectExpr("depth - (rank - taken) as depth", "place", "cast(null as long) as sequence", "length", "rank"))
    previous = F.lag("sequence").over(Window.partitionBy("depth").orderBy("place"))
    return (opened.unionByName(closed).withColumn("found", previous)
            .where("sequence is null and found is not null").select("length", "rank", F.col("found").alias("sequence")))


def best_fit(pieces: DataFrame, capacity: int, narrowest: float = 0.25) -> DataFrame:
    """A ``sequence`` for each of ``pieces`` (``length``, and ``rank`` from 0 within it), as (length, rank, sequence).

    A sweep takes the waiting pieces of at least ``narrowest`` times the longest one's length; shorter ones
    wait, to fill what is left.  When none of these fits any gap, as many sequences are opened as their tokens
    would fill.
    """
    spark = pieces.sparkSession
    waiting, taken, opened = _counts(pieces), {}, 0
    gaps = spark.createDataFrame([], "sequence long, length long, task long, nth int")
    sizes: dict[int, int] = {}
    placed = [spark.createDataFrame([], "length long, rank long, sequence long")]
    while waiting:
        longest = max(waiting)
        now = {length: many for length, many in waiting.items() if length >= narrowest * longest}
        if max(sizes, default=0) < min(now):
            new = -(-sum(length * many for length, many in now.items()) // capacity)
            fresh = spark.range(opened, opened + new).selectExpr("id as sequence", f"{capacity}L as length")
            gaps = _numbered(gaps.select("sequence", "length").unionByName(fresh))
            sizes[capacity], opened = new, opened + new
        fitting = {size: many for size, many in sizes.items() if size >= min(now)}
        line = _line_up(fitting, now, longest)
        candidates = pieces.where(F.col("length").between(min(now), longest))
        placed.append(settled(_sweep(candidates, gaps, line, taken), "placed"))
        for length, many in _counts(placed[-1]).items():
            taken[length] = taken.get(length, 0) + many
            waiting[length] -= many
        waiting = {length: many for length, many in waiting.items() if many}
        filled = placed[-1].select("sequence", (-F.col("length")).alias("length"))
        left = (gaps.select("sequence", "length").unionByName(filled)
                .groupBy("sequence").agg(F.sum("length").alias("length")))
        gaps = _numbered(left.where(F.col("length") >= min(waiting, default=capacity + 1)))
        sizes = _counts(gaps)
    return reduce(DataFrame.unionByName, placed)


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """Documents packed into few sequences of ``capacity`` tokens by :func:`best_fit`.

    Returns one row per piece (:func:`token_pieces`): the id, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``.  Sequences are filled from 0 without gaps.

    Null and empty texts are packed as their end token alone; repeated rows are packed each; an empty
    table gives no rows; other columns are ignored.
    """
    cut = settled(token_pieces(docs, tokenizer, capacity, end_id, id_col, text_col), "pieces")
    pieces = settled(_ranked(cut), "ranked")
    inside = Window.partitionBy("sequence").orderBy("length", "rank")
    places = best_fit(pieces, capacity).withColumn("offset", F.sum("length").over(inside) - F.col("length"))
    return pieces.join(places, ["length", "rank"]).select(
        id_col, "piece", "start", "length", "ids_crc32", F.col("sequence").alias("sequence_id"), "offset")
