"""Operators on small invented inputs, checked against brute force in plain Python / NumPy."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from linework.operators import aggregates, joins, windows


def test_exact_products(spark):
    rows = [(0, 0, 3), (0, 0, -4), (0, 1, 7), (1, 1, 0), (1, 1, 10**6), (2, 2, None), (3, 3, -1), (3, 3, -1),
            (4, 4, 2**31), (4, 4, 2**31 - 1)]
    df = spark.createDataFrame(rows, "i long, j long, v long")
    got = {(r.i, r.j): (r.n_values, r.product) for r in aggregates.exact_products(df, ["i", "j"]).collect()}
    assert got == {(0, 0): (2, -12), (0, 1): (1, 7), (1, 1): (2, 0), (3, 3): (2, 1),
                   (4, 4): (2, 2**31 * (2**31 - 1))}


def test_exact_products_up_to_38_digits(spark):
    rows = [(0, 0, 10**6)] * 4 + [(1, 0, 10**12)] * 4 + [(2, 0, -2**63), (3, 0, -2**63), (3, 0, 1), (4, 0, 0)] + \
        [(4, 0, 10**18)] * 5 + [(5, 0, -2**63)] * 2 + [(6, 0, 10**18), (6, 0, 10**18), (6, 0, 99), (7, 0, 10**18), (7, 0, 10**18), (7, 0, 100)]
    df = spark.createDataFrame(rows, "i long, j long, v long")
    got = {r.i: r.product for r in aggregates.exact_products(df, ["i", "j"]).collect()}
    assert got == {0: 10**24, 1: None, 2: -2**63, 3: -2**63, 4: 0, 5: 2**126, 6: 99 * 10**36, 7: None}


def test_number_within_key_spreads_a_hot_key(spark):
    rnd = random.Random(5)
    rows = [("hot", "A", f"p{rnd.randrange(50):02d}", None) for _ in range(3000)]
    rows += [(f"k{rnd.randrange(40)}", rnd.choice("AB"), f"p{rnd.randrange(9)}", rnd.choice([None, "v"]))
             for _ in range(2000)]
    rows += [(None, "A", "p1", None), (None, "B", "p0", "v")]
    df = spark.createDataFrame(rows, "join_key string, source string, payload string, value string")
    order = [F.col("source").desc(), F.col("payload").asc_nulls_first(), F.col("value").asc_nulls_first()]
    out = windows.number_within_key(df, "join_key", order).collect()
    assert len(out) == len(rows)
    by_key = {}
    for r in out:
        by_key.setdefault(r.join_key, []).append(r)
    for key, group in by_key.items():
        seqs = sorted(r.seq for r in group)
        assert seqs == list(range(1, len(group) + 1)), key
        ordered = sorted(group, key=lambda r: r.seq)
        keys = [(r.source != "B", r.payload, r.value or "") for r in ordered]
        assert keys == sorted(keys)
    # The hot key must have been spread over more than one task.
    spread = (windows.secondary_sort(df, "join_key", order).where(F.col("join_key") == "hot")
              .select(F.spark_partition_id()).distinct().count())
    assert spread > 1


def test_carry_first_keeps_all_but_one_copy_of_the_first_row(spark):
    rows = [("k", "B", "desc", None), ("k", "A", "a1", "1"), ("k", "A", "a1", "1"),
            ("j", "A", "a2", "x"), ("j", "A", "a1", "y"), ("j", "A", "a1", "y"), ("s", "A", "a9", None)]
    df = spark.createDataFrame(rows, "join_key string, source string, payload string, value string")
    order = F.struct((F.col("source") == "A").alias("_a"), "payload", "value")
    got = Counter(tuple(r) for r in windows.carry_first(df, "join_key", order, "payload").collect())
    assert got == Counter({("k", "A", "a1", "1", "desc"): 2, ("j", "A", "a2", "x", "a1"): 1,
                           ("j", "A", "a1", "y", "a1"): 1})


def _dense(cells, shape):
    m = np.zeros(shape, dtype=np.int64)
    for i, j, v in cells:
        if v is not None:
            m[i, j] += v
    return m


def test_salted_lookup_join_equals_the_plain_join(spark):
    from linework.operators import joins
    rnd = random.Random(9)
    fact = [(f"a{k}", str(rnd.randrange(5)), "hot" if k % 3 else f"k{rnd.randrange(6)}") for k in range(900)]
    fact += [("dup", "1", "hot")] * 3 + [("n", "1", None)]
    dim = [("hot", "d1"), ("hot", "d2"), ("k1", "x"), ("k2", None), (None, "z")]
    f = spark.createDataFrame(fact, "id string, value string, join_key string")
    d = spark.createDataFrame(dim, "join_key string, description string")
    plain = Counter(tuple(r) for r in joins.lookup_join(f, d).collect())
    heavy = joins.heavy_key_values(f, "join_key", 0.1)
    assert heavy == ["hot"]
    salted = Counter(tuple(r) for r in joins.salted_lookup_join(f, d, heavy, buckets=7).collect())
    assert salted == plain
    assert sum(plain.values()) == 2 * 603 + sum(1 for r in fact if r[2] in ("k1", "k2"))


def test_semi_and_anti_joins_shuffle_few_other_rows(spark):
    rows = spark.range(20000).select(F.when(F.col("id") % 100 > 0, F.col("id")).alias("k"), F.col("id").alias("x"))
    keys = spark.range(0, 20000, 7).select(F.col("id").cast("int").alias("k"), "id")
    plain = {how: rows.join(keys, "k", how).select("k", "x") for how in ("left_semi", "left_anti")}
    for how, found in (("left_semi", joins.semi_join(rows, keys, "k")), ("left_anti", joins.anti_join(rows, keys, "k"))):
        assert sorted(found.collect(), key=lambda r: r.x) == sorted(plain[how].collect(), key=lambda r: r.x)
    assert 2829 <= joins.marked(rows, keys, "k").where("_marked").count() < 3100
    assert joins.anti_join(rows, keys.limit(0), "k").count() == 20000
