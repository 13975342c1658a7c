"""The trie of conversation beginnings against one that is built beginning by beginning."""

from __future__ import annotations

import random
from hashlib import sha256

from linework.llm.conversation_trie import conversation_trie, prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def by_each_beginning(conversations: dict[int, list[tuple]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for i, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(i)
    out = []
    for node, ids in members.items():
        under = [n for n in members if n[:len(node)] == node]
        children = {n for n in under if len(n) == len(node) + 1}
        leaves = sum(not any(m != n and m[:len(n)] == n for m in under) for n in under)
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in under if n)
        ends = ",".join(map(str, sorted(i for i in ids if len(conversations[i]) == len(node))))
        out.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children), leaves, saved,
                    sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def made_up_conversations(seed: int) -> dict[int, list[tuple]]:
    rng = random.Random(seed)
    out = {}
    for i in rng.sample(range(5000), 160):
        turns = [(rng.choice(("user", "")), rng.choice(("a", "bé", "", "long text"))) for _ in range(rng.choice((1, 2, 5, 9)))]
        if out and rng.random() < 0.5:
            shared = rng.choice(list(out.values()))
            turns = shared[:rng.randint(0, len(shared))] + rng.choice((turns, []))
        out[i] = turns or [("user", "a")]
    common = [("user", "Hello"), ("assistant", "Hello!")]
    return out | {i: common for i in range(6000, 6700)}  # one conversation held by many


def rows(conversations: dict[int, list[tuple]]) -> list[tuple]:
    out = [(i, at, *turn, 1) for i, turns in conversations.items() for at, turn in enumerate(turns)]
    random.Random(0).shuffle(out)
    return out


def test_nodes_equal_those_of_each_beginning(spark):
    for seed in (1, 2):
        made_up = made_up_conversations(seed)
        turns = spark.createDataFrame(rows(made_up), "conv_id int, turn int, role string, text string, depth int")
        expected = by_each_beginning(made_up)
        found = sorted((tuple(r) for r in conversation_trie(turns).select(COLUMNS).collect()), key=repr)
        assert found == expected


def test_conversations_spread_over_many_tasks(spark):
    """Every task holds a few conversations, so most nodes are merged across tasks."""
    made_up = made_up_conversations(3)
    turns = spark.createDataFrame(rows(made_up), "conv_id long, turn int, role string, text string, depth int")
    kept = spark.conf.get("spark.sql.adaptive.enabled"), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        found = sorted((tuple(r) for r in conversation_trie(turns).select(COLUMNS).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", kept[0])
        spark.conf.set("spark.sql.shuffle.partitions", kept[1])
    assert found == by_each_beginning(made_up)


def test_missing_values_repeated_rows_and_no_rows(spark):
    turns = spark.createDataFrame([(1, 2, "user", "b"), (1, None, None, "a"), (1, 2, "user", "b"), (None, 1, "user", "a"),
                                   (2, 0, "", "a"), (2, 1, "user", None)], "conv_id long, turn int, role string, text string")
    found = sorted((tuple(r) for r in conversation_trie(turns).select(COLUMNS).collect()), key=repr)
    assert found == by_each_beginning({1: [("", "a"), ("user", "b"), ("user", "b")], 2: [("", "a"), ("user", "")]})
    assert conversation_trie(turns.limit(0)).count() == 0
    none = spark.createDataFrame([(4, b"", [])], "conv_id long, keys binary, chars array<int>")
    assert [tuple(r) for r in prefix_trie(none).select(COLUMNS).collect()] == by_each_beginning({4: []})
