"""Removing text that already stands in an earlier document, exactly and byte by byte.

Every window of ``length`` bytes is assigned to an anchor: the smallest hash among the short strings in
it.  Equal windows have equal anchors, so documents meet only where their anchors do, and neighbouring
windows mostly share one anchor, so a stretch of them is compared as a whole.  Only where two stretches
of one anchor differ are their windows sorted by hashed prefix and compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path

ANCHOR = 16  # bytes of an anchor string
CHUNK = 1 << 20  # window starts handled at a time; below 2 ** 24
_BASE = 0x5851F42D4C957F2D | 1
_ODD = np.uint64(0xBF58476D1CE4E5B9)


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(n, base, np.uint64)], dtype=np.uint64)


class PrefixHashes:
    """Polynomial hashes of all prefixes of ``data``, from which any substring's follows at once."""

    up = down = np.zeros(0, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(self.up) <= len(data):  # shared by all texts of a worker
            type(self).up = _powers(_BASE, 2 * len(data))
            type(self).down = _powers(pow(_BASE, -1, 1 << 64), 2 * len(data))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.up[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        out = (self.sums[end] - self.sums[start]) * self.down[:len(self.sums)][start]
        out = (out ^ out >> np.uint64(29)) * _ODD
        return out ^ out >> np.uint64(32)


def stretches(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: first start, number of windows, hash of the anchor and of the run's text."""
    hashes, n = PrefixHashes(data), len(data)
    marks = hashes.of(slice(0, n - ANCHOR + 1), slice(ANCHOR, n + 1))
    least = marks >> np.uint64(24) << np.uint64(24) | np.arange(len(marks), dtype=np.uint64)
    width, size = length - ANCHOR + 1, 1
    while 2 * size <= width:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    if width > size:
        least = np.minimum(least[:size - width], least[width - size:])
    starts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    ends = np.r_[starts[1:], len(least)]
    anchor = (least[starts] & np.uint64((1 << 24) - 1)).astype(np.int64)
    return starts, ends - starts, marks[anchor], hashes.of(starts, ends + length - 1)


def _first_in_run(*columns: np.ndarray) -> np.ndarray:
    """Where sorted columns begin a new combination."""
    return np.r_[True, np.logical_or.reduce([c[1:] != c[:-1] for c in columns])] if len(columns[0]) else np.zeros(0, bool)


FIELDS = {"anchor": "<u8", "content": "<u8", "doc": "<i8", "uid": "<i4", "start": "<u4", "windows": "<u1"}
SPANS = "uid int, doc long, start long, end long, anchor long"
BATCH = 1 << 20  # bytes of pieces compared at a time; an anchor with more of them is spread over tasks


def _resolve(f: dict[str, np.ndarray], length: int) -> tuple[dict, np.ndarray, np.ndarray]:
    """``f`` sorted by anchor, content and document; which rows an earlier document repeats in full; and
    which have to be compared window by window."""
    order = np.lexsort((f["doc"], f["content"], f["anchor"]))
    f = {k: v[order] for k, v in f.items()}
    new = _first_in_run(f["anchor"], f["content"])
    first = f["doc"][new][np.cumsum(new) - 1]
    repeated = f["doc"] > first
    new_anchor = np.flatnonzero(_first_in_run(f["anchor"]))
    group = np.cumsum(_first_in_run(f["anchor"])) - 1
    several = np.add.reduceat(new.astype(np.int64), new_anchor) > 1
    mixed = np.minimum.reduceat(first, new_anchor) < np.maximum.reduceat(first, new_anchor)
    return f, repeated, ~repeated & (several & mixed)[group]


def _anchor_blocks(texts: DataFrame, length: int, parts: int, block: int = 4 << 20) -> DataFrame:
    """The stretches of all texts, packed by anchor into ``parts``; rows that an earlier document of the
    same block repeats are settled there, so copies do not pile up in a part."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, list[np.ndarray]] = {k: [] for k in FIELDS}
        size = 0
        for batch in batches:
            for doc, uid, text in batch[["doc", "uid", "text"]].itertuples(index=False, name=None):
                data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
                for at in range(0, max(len(data) - length + 1, 0), CHUNK):
                    starts, windows, anchor, content = stretches(data[at:at + CHUNK + length - 1], length)
                    found = anchor, content, np.full(len(starts), doc), np.full(len(starts), uid), starts + at, windows
                    for (k, t), values in zip(FIELDS.items(), found):
                        held[k].append(values.astype(t))
                size += len(data)
                if size >= block:
                    yield packed(held)
                    size = 0
        if held["doc"]:
            yield packed(held)

    def packed(held: dict[str, list[np.ndarray]]) -> pd.DataFrame:
        """What is ``held``, which is emptied."""
        f = {k: np.concatenate(v) for k, v in held.items()}
        for v in held.values():
            v.clear()
        f, repeated, _ = _resolve(f, length)
        # Settled rows need not meet; dealt by document, those of a frequent passage do not fill one part.
        part = np.where(repeated, (f["doc"] ^ f["uid"]) % parts, (f["anchor"] % np.uint64(parts)).astype(np.int64))
        order = np.lexsort((f["start"], f["uid"], repeated, part))
        part, settled, f = part[order], repeated[order], {k: v[order] for k, v in f.items()}
        cuts = np.r_[np.flatnonzero(_first_in_run(part, settled)), len(part)]
        rows = [(int(part[a]), bool(settled[a]), *(f[k][a:b].tobytes() for k in FIELDS))
                for a, b in zip(cuts[:-1], cuts[1:])]
        return pd.DataFrame(rows, columns=["part", "settled", *FIELDS])

    return texts.mapInPandas(pack, "part int, settled boolean, " + ", ".join(f"{k} binary" for k in FIELDS))


def _as_spans(f: dict, which: np.ndarray, length: int, with_anchor: bool) -> pd.DataFrame:
    out = pd.DataFrame({"uid": f["uid"][which], "doc": f["doc"][which], "start": f["start"][which],
                        "end": f["start"][which].astype(np.int64) + f["windows"][which] + length - 1})
    out["anchor"] = pd.array(f["anchor"][which].view(np.int64), "Int64") if with_anchor else pd.array([None] * len(out), "Int64")
    return out


def repeated_windows(pieces: pd.DataFrame, length: int) -> pd.DataFrame:
    """The spans of ``pieces`` (uid, doc, start, piece) whose windows also stand in an earlier document's piece.

    All window starts are sorted by the hash of their ``length`` bytes, taken from prefix hashes; bytes
    are compared before a hash is believed.
    """
    sizes = pieces["piece"].map(len).to_numpy()
    data = np.frombuffer(b"".join(pieces["piece"]) + bytes(8), np.uint8)
    begins, counts = np.cumsum(sizes) - sizes, sizes - length + 1
    row = np.repeat(np.arange(len(pieces)), counts)
    at = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + begins[row]
    key, doc = PrefixHashes(data).of(at, at + length), pieces["doc"].to_numpy()[row]
    order = np.lexsort((doc, key))
    new = _first_in_run(key[order])
    leader = order[new][np.cumsum(new) - 1]
    words = np.ndarray((len(data) - 7,), "<u8", data.tobytes(), strides=(1,))
    for step in (*range(0, length - 8, 8), length - 8):
        if (words[at[order] + step] != words[at[leader] + step]).any():
            raise ArithmeticError("two strings with one hash; run again with another _BASE")
    found = np.zeros(len(row), bool)
    found[order] = doc[order] > doc[leader]
    hit = np.flatnonzero(found)
    cut = np.r_[True, (np.diff(hit) > 1) | (np.diff(row[hit]) > 0)] if len(hit) else np.zeros(0, bool)
    first, last = hit[cut], hit[np.r_[cut[1:], True]] if len(hit) else hit
    start = pieces["start"].to_numpy()[row[first]] + at[first] - begins[row[first]]
    return pd.DataFrame({"uid": pieces["uid"].to_numpy()[row[first]], "doc": pieces["doc"].to_numpy()[row[first]],
                         "start": start, "end": start + last - first + length})


def _by_anchor(pieces: pd.DataFrame, length: int) -> pd.DataFrame:
    """:func:`repeated_windows` over the pieces of a few anchors at a time, so that memory does not grow with them.

    A row without a piece is a window found repeated before.
    """
    done = pieces["piece"].isna()
    known = pieces.loc[done, ["uid", "doc", "start"]].assign(end=pieces.loc[done, "start"] + length)
    pieces = pieces[~done].sort_values("anchor", kind="stable")
    ends = pieces["piece"].map(len).to_numpy(np.int64).cumsum()
    last = np.flatnonzero(np.r_[pieces["anchor"].to_numpy()[1:] != pieces["anchor"].to_numpy()[:-1], True][:len(pieces)])
    out, at = [known], 0
    for batch in np.split(last, np.flatnonzero(np.diff(ends[last] // BATCH)) + 1) if len(last) else ():
        out.append(repeated_windows(pieces.iloc[at:batch[-1] + 1], length))
        at = batch[-1] + 1
    return pd.concat(out)


def _single_windows(pieces: list[tuple], length: int) -> list[tuple]:
    """Every window of ``pieces`` (uid, doc, start, bytes) as a piece of its own, under its own hash as anchor.

    Of equal windows only those of the smallest document keep their bytes; the others are repeated for certain.
    """
    least: dict[bytes, int] = {}
    windows = [(uid, doc, start + at, data[at:at + length]) for uid, doc, start, data in pieces for at in range(len(data) - length + 1)]
    for _, doc, _, window in windows:
        least[window] = min(doc, least.get(window, doc))
    return [(uid, doc, start, xxhash.xxh3_64_intdigest(window) - (1 << 63) if doc == least[window] else uid ^ doc,
             window if doc == least[window] else None) for uid, doc, start, window in windows]


def remove_repeated_text(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document without the bytes covered by ``length``-byte strings that also start in a document of
    smaller id.

    Strings are judged on the given texts (UTF-8), never across documents.  Returns the id, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept`` (the remaining bytes, joined; removal may
    cut inside a character).

    Null and empty texts and texts under ``length`` bytes stay as they are.  Rows that share an id do not
    count as earlier than each other; rows without an id come after all others.  Ids are whole numbers;
    other columns are ignored.
    """
    if length < ANCHOR + 8:
        raise ValueError(f"length must be at least {ANCHOR + 8}")
    spark = docs.sparkSession
    path = scratch_path(spark, "repeated-text")
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(id_col).cast("long"), F.lit(2 ** 63 - 1)).alias("doc"),
                        text.alias("text"))
    texts = texts.withColumn("uid", F.hash("text"))  # tells apart texts that share an id
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    parts = 1 + total // (8 << 20)

    def meet(blocks: pd.DataFrame) -> pd.DataFrame:
        out = []
        for settled, rows in blocks.groupby("settled"):
            f = {k: np.frombuffer(b"".join(rows[k]), t) for k, t in FIELDS.items()}
            if settled:
                out.append(_as_spans(f, np.ones(len(f["doc"]), bool), length, False))
            else:
                f, repeated, unclear = _resolve(f, length)
                out += [_as_spans(f, repeated, length, False), _as_spans(f, unclear, length, True)]
        return pd.concat(out)

    _anchor_blocks(texts, length, parts).groupBy("part").applyInPandas(meet, SPANS).write.parquet(path)
    spans = spark.read.parquet(path)

    # Anchors of many unclear bytes, such as a header that much text follows, are compared window by window.
    unclear = spans.where("anchor is not null")
    sizes = unclear.groupBy("anchor").agg(F.sum(F.col("end") - F.col("start")).alias("size")).where(F.col("size") > BATCH)
    sizes.write.parquet(f"{path}-common")
    common = spark.read.parquet(f"{path}-common")
    parts += (common.agg(F.sum("size")).first()[0] or 0) * length // (8 << 20)

    # Both joins below read the texts in the same partitioning, so Spark shuffles them once.
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, shared, size = [], [], 0
            for _, doc, uid, given, *asked in batch.itertuples(index=False, name=None):
                if asked[0] is None:
                    continue
                data = given.encode("utf-8", "replace")
                for start, end, anchor, is_common in zip(*(column.tolist() for column in asked)):
                    piece = data[start:end]
                    if not is_common:
                        rows.append((uid, doc, start, anchor, piece))
                        continue
                    shared.append((uid, doc, start, piece))
                    size += len(piece)
                    if size > BATCH // 4:
                        yield pd.DataFrame(_single_windows(shared, length), columns=columns)
                        shared, size = [], 0
            yield pd.DataFrame(rows + _single_windows(shared, length), columns=columns)

    columns = ["uid", "doc", "start", "anchor", "piece"]
    listed = lambda df, *names: df.groupBy("doc", "uid").agg(F.collect_list(F.struct(*names)).alias("asked"))
    # Tasks take a text's spans as arrays of numbers; as a list of structs each span would be a Python object.
    unclear = unclear.join(common, "anchor", "left").withColumn("is_common", F.col("size").isNotNull())
    pieces = texts.join(listed(unclear, "start", "end", "anchor", "is_common"), ["doc", "uid"], "left") \
        .select("id", "doc", "uid", "text", "asked.start", "asked.end", "asked.anchor", "asked.is_common") \
        .mapInPandas(cut, "uid int, doc long, start long, anchor long, piece binary")
    fine = pieces.groupBy(F.pmod("anchor", F.lit(parts)).alias("part")) \
        .applyInPandas(lambda p: _by_anchor(p, length), "uid int, doc long, start long, end long")
    removed = listed(spans.where("anchor is null").select("uid", "doc", "start", "end").unionByName(fine), "start", "end")

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def strip(batch: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = []
        for given, first, last in zip(batch, starts, ends):
            data, parts_kept, at, gone, runs = given.encode("utf-8", "replace"), [], 0, 0, 0
            for start, end in sorted(zip(first.tolist(), last.tolist())) if first is not None else ():
                if start > at or not runs:
                    parts_kept.append(data[at:start])
                    runs, at = runs + 1, start
                if end > at:
                    gone, at = gone + end - at, end
            rows.append((len(data), gone, runs, b"".join([*parts_kept, data[at:]])))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    done = texts.join(removed, ["doc", "uid"], "left").select("id", "doc", "uid", "text", "asked")
    return done.select(F.col("id").alias(id_col), strip("text", "asked.start", "asked.end").alias("s")).select(id_col, "s.*")
