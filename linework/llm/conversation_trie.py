"""The trie of shared conversation beginnings: what a cache of common prefixes would save.

Conversations are sorted by their turns, so those that share a beginning are neighbours.  Each task joins
its neighbours in descending order of the turns that they have in common: every join makes, or extends, a
branching node.  What hangs on the first and the last conversation of a task may go on in the next one;
these nodes alone are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import settled

KEY = 16  # bytes that stand for a turn
CHUNK = 500  # ids hashed at a time
COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODE = "conv_id long, depth long, parent_conv_id long, " + ", ".join(f"{c} long" for c in COUNTS)


def turn_sequences(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """``(conv_id, keys, chars)``: a digest of each turn, joined in order, and the code points of its text.

    Turns are ordered by ``turn``, null first, then by ``role``; repeated rows are turns of their own.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    key = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text)))
    turn = F.struct(F.col("turn"), role.alias("role"), key.alias("key"), F.length(text).alias("chars"))
    listed = turns.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).cast("long").alias("conv_id")) \
        .agg(F.sort_array(F.collect_list(turn)).alias("t"))
    return listed.select("conv_id", F.unhex(F.array_join(F.transform("t", lambda t: F.hex(t["key"])), "")).alias("keys"),
                         F.col("t.chars").alias("chars"))


def _common(a: bytes, b: bytes) -> int:
    """How many turns two sequences have in common from the start."""
    most = min(len(a), len(b))
    if a[:most] == b[:most]:
        return most // KEY
    at = 0
    while a[at:at + KEY] == b[at:at + KEY]:
        at += KEY
    return at // KEY


class Forest:
    """The trie of sorted sequences, as components of neighbours joined in descending depth.

    A component is a run of neighbours, ``left`` to ``right``, that share ``depth`` turns and no more; it stands
    for all nodes from below its parent's depth to its own.  Components at either end of the run are open:
    what they hold is not passed to their parents, as neighbours beyond may belong to them.
    """

    def __init__(self, ids: np.ndarray, keys: list[bytes], chars: list[np.ndarray]):
        n = len(ids)
        sizes = np.array([len(k) // KEY for k in keys], np.int64)
        self.offset = np.cumsum(sizes) - sizes
        self.total = np.r_[0, np.cumsum(np.concatenate([*chars, np.zeros(0, np.int64)]), dtype=np.int64)]
        self.last = n - 1
        self.depth, self.left, self.right = sizes.tolist(), list(range(n)), list(range(n))
        self.low, self.ends, self.parent = ids.tolist(), [1] * n, [-1] * n
        self.kids, self.leaves, self.saved = [0] * n, [0] * n, [0] * n
        starting, ending = list(range(n)), list(range(n))  # the component that begins or ends at a place
        common = np.array([_common(a, b) for a, b in zip(keys, keys[1:])], np.int64)
        for edge in np.argsort(-common, kind="stable").tolist():
            depth, a, b = int(common[edge]), ending[edge], starting[edge + 1]
            if self.depth[a] == depth:
                into = a
            else:
                into = self._branch(depth, a)
            if self.depth[b] == depth:  # the same sequence once more
                self.ends[into] += 1
                self.parent[b] = -2
            else:
                self._hang(b, into)
            self.low[into] = min(self.low[into], self.low[b])
            self.right[into] = self.right[b]
            starting[self.left[into]] = ending[self.right[into]] = into

    def _branch(self, depth: int, a: int) -> int:
        for name, value in (("depth", depth), ("left", self.left[a]), ("right", self.right[a]), ("low", self.low[a]),
                            ("ends", 0), ("parent", -1), ("kids", 0), ("leaves", 0), ("saved", 0)):
            getattr(self, name).append(value)
        self._hang(a, len(self.depth) - 1)
        return len(self.depth) - 1

    def _hang(self, child: int, parent: int) -> None:
        self.parent[child] = parent
        left, right = self.left[child], self.right[child]
        if left > 0 and right < self.last:
            at = self.offset[left]
            chars = int(self.total[at + self.depth[child]] - self.total[at + self.depth[parent]])
            self.kids[parent] += 1
            self.leaves[parent] += self.leaves[child] or 1
            self.saved[parent] += self.saved[child] + (right - left) * chars

    def nodes(self) -> dict[str, np.ndarray]:
        """All nodes, one row a depth.  Of open ones the counts cover closed children alone."""
        f = {k: np.array(getattr(self, k), np.int64) for k in
             ("depth", "left", "right", "low", "ends", "parent", "kids", "leaves", "saved")}
        live = np.flatnonzero(f["parent"] != -2)
        above = np.where(f["parent"] < 0, -1, f["depth"][f["parent"]])
        steps = (f["depth"] - above)[live]
        of = np.repeat(live, steps)
        depth = np.arange(len(of)) - np.repeat(np.cumsum(steps) - steps, steps) + above[of] + 1
        bottom, top = depth == f["depth"][of], depth == above[of] + 1
        left, right, at = f["left"][of], f["right"][of], self.offset[f["left"][of]]
        is_open = (left == 0) | (right == self.last)
        chars = self.total[at + f["depth"][of]] - self.total[at + np.maximum(depth - 1, 0)]
        closed = lambda inner, whole: np.where(is_open, np.where(bottom, inner, 0), whole)
        return {"left": left, "right": right, "open": is_open, "depth": depth, "conv_id": f["low"][of],
                "n_convs": right - left + 1, "ends": np.where(bottom, f["ends"][of], 0),
                "n_children": closed(f["kids"][of], np.where(bottom, f["kids"][of], 1)),
                "n_leaves": closed(f["leaves"][of], np.maximum(f["leaves"][of], 1)),
                "saved_tokens": closed(f["saved"][of], f["saved"][of] + (right - left) * chars),
                "chars": np.where(depth > 0, self.total[at + depth] - self.total[at + np.maximum(depth - 1, 0)], 0),
                "parent_conv_id": np.where(top, f["low"][f["parent"][of]], f["low"][of]),
                "parent_left": np.where(top, f["left"][f["parent"][of]], left),
                "parent_right": np.where(top, f["right"][f["parent"][of]], right)}


def _names(sequence: bytes) -> list[bytes]:
    """One name for each beginning of a sequence, the empty one first; equal beginnings have equal names."""
    running, names = hashlib.md5(), [hashlib.md5().digest()]
    for at in range(0, len(sequence), KEY):
        running.update(sequence[at:at + KEY])
        names.append(running.copy().digest())
    return names


def _grow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The nodes of one task's sorted conversations: closed ones in full, open ones by name, and the ids of
    conversations that end in open ones, in chunks."""
    rows = pd.concat([pd.DataFrame({"conv_id": [], "keys": [], "chars": []}), *batches])
    if not len(rows):
        return
    ids, keys = rows["conv_id"].to_numpy(np.int64), [bytes(k) for k in rows["keys"]]
    f = Forest(ids, keys, [np.asarray(c, np.int64) for c in rows["chars"]]).nodes()
    first, last, end = _names(keys[0]), _names(keys[-1]), len(ids) - 1
    name = lambda left, right, depth: first[depth] if left == 0 else last[depth] if right == end else None
    joined = lambda a, b: ",".join(map(str, ids[a:b].tolist()))
    out = pd.DataFrame({k: f[k] for k in ("conv_id", "depth", "parent_conv_id", *COUNTS, "chars")})
    out["name"] = [name(*r) for r in zip(f["left"].tolist(), f["right"].tolist(), f["depth"].tolist())]
    out["above"] = [name(a, b, d - 1) if d else None
                    for a, b, d in zip(f["parent_left"].tolist(), f["parent_right"].tolist(), f["depth"].tolist())]
    closing = np.flatnonzero((f["ends"] > 0) & ~f["open"])
    digests = np.full(len(out), None, object)
    for row, left, ends in zip(closing, f["left"][closing].tolist(), f["ends"][closing].tolist()):
        digests[row] = hashlib.sha256(joined(left, left + ends).encode()).hexdigest()
    out["ends_sha256"] = digests
    out["chunk"], out["ids"] = -1, None
    yield out
    for row in np.flatnonzero((f["ends"] > 0) & f["open"]):
        left, ends = int(f["left"][row]), int(f["ends"][row])
        starts = range(left, left + ends, CHUNK)
        listed = out.iloc[[row] * len(starts)].copy()
        listed["chunk"] = range(len(starts))
        listed["ids"] = [joined(a, min(a + CHUNK, left + ends)) for a in starts]
        yield listed


def _merge_open(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Open nodes, deepest first, with what they and all nodes below them count."""
    below: dict[bytes, list[int]] = {}
    low, done = {}, []
    for batch in batches:
        for name, above, conv, depth, chars, n, kids, leaves, saved in batch[
                ["name", "above", "conv_id", "depth", "chars", *COUNTS]].itertuples(index=False, name=None):
            more = below.pop(name, (0, 0, 0))
            kids, leaves, saved = kids + more[0], leaves + more[1], saved + more[2] + (n - 1) * chars
            leaves, low[name] = leaves if kids else 1, conv
            if above is not None:
                up = below.setdefault(above, [0, 0, 0])
                up[:] = up[0] + 1, up[1] + leaves, up[2] + saved
            done.append((name, above, conv, depth, n, kids, leaves, saved))
    out = pd.DataFrame(done, columns=["name", "above", "conv_id", "depth", *COUNTS])
    out["parent_conv_id"] = pd.array([low.get(a) for a in out.pop("above")], "Int64")
    yield out


def _digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One SHA-256 for each name over its ids, which come in order."""
    current, running = None, None
    for batch in batches:
        for name, ids in zip(batch["name"], batch["ids"]):
            if name == current:
                running.update(b"," + ids.encode())
                continue
            if running is not None:
                yield pd.DataFrame({"name": [current], "ends_sha256": [running.hexdigest()]})
            current, running = name, hashlib.sha256(ids.encode())
    if running is not None:
        yield pd.DataFrame({"name": [current], "ends_sha256": [running.hexdigest()]})


def prefix_trie(sequences: DataFrame) -> DataFrame:
    """The nodes of the trie over ``sequences`` (see :func:`turn_sequences`), one row for each distinct beginning.

    ``conv_id`` is the smallest conversation that begins so, ``depth`` the beginning's turns (0: the root),
    ``parent_conv_id`` the parent's ``conv_id``.  ``n_convs`` conversations begin so; ``n_children`` nodes follow;
    ``n_leaves`` nodes without children and ``saved_tokens``, the code points that need not be read again where
    a beginning is shared, cover the node and all below it.  ``ends_sha256`` digests the ids of conversations
    that end there, ascending.

    A conversation without turns belongs to the root alone.  No conversations give no nodes.  A task holds its
    conversations as about 20 bytes a turn; nodes are merged for two conversations of each task.
    """
    forest = sequences.select("conv_id", "keys", "chars").repartitionByRange("keys", "conv_id") \
        .sortWithinPartitions("keys", "conv_id") \
        .mapInPandas(_grow, f"{_NODE}, chars long, name binary, above binary, ends_sha256 string, chunk long, ids string")
    forest = settled(forest.withColumn("part", F.spark_partition_id()), "trie-forest")
    shared = forest.where("name is not null and ids is null")
    merged = shared.groupBy("name").agg(F.min("conv_id").alias("conv_id"), *[F.max(c).alias(c) for c in ("above", "depth", "chars")],
                                        *[F.sum(c).alias(c) for c in COUNTS])
    merged = settled(merged.repartition(1).sortWithinPartitions(F.desc("depth"))
                     .mapInPandas(_merge_open, f"{_NODE}, name binary"), "trie-merged")
    digests = forest.where("ids is not null").select("name", "part", "chunk", "ids").repartition("name") \
        .sortWithinPartitions("name", "part", "chunk").mapInPandas(_digest, "name binary, ends_sha256 string")
    # Parents are looked up by task and name: the root, parent of many, is met once in each task.
    places = shared.select("part", "name").join(merged.select("name", F.col("conv_id").alias("low")), "name") \
        .withColumnRenamed("name", "above")
    closed = forest.where("name is null").join(places, ["part", "above"], "left") \
        .withColumn("parent_conv_id", F.coalesce("low", "parent_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", *COUNTS,
               F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")]
    return closed.select(columns).unionByName(merged.join(digests, "name", "left").select(columns))


def conversation_trie(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """:func:`prefix_trie` of a table of turns (id, turn, role, text).

    A null role or text is empty.  Rows without an id belong to no conversation.  Other columns are ignored.
    """
    return prefix_trie(turn_sequences(turns, id_col))
