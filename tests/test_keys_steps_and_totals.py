"""Key repairs, links in two steps and running totals against plain Python over small rows."""

from __future__ import annotations

from collections import Counter
from random import Random

from pyspark.sql import functions as F

from linework.functions.text import plain_key
from linework.operators import graph
from linework.operators.graph import link_edges, two_step_links
from linework.operators.joins import key_repairs
from linework.operators.windows import running_totals


def test_lost_keys_get_the_only_key_like_them(spark):
    lookup = ["K012", "K7", "k7 ", "A000", None, "B1", "B1"]
    lost = {" k12\t": (1, "K012"), "K07": (2, None), "a0": (1, "A000"), "K102": (0, None), "": (0, None), "b01": (1, "B1"), "É1": (0, None)}
    fact = spark.createDataFrame([(k,) for k in [*lost, "a0", "K7", None]], "join_key string")
    found = key_repairs(fact, spark.createDataFrame([(k,) for k in lookup], "join_key string"), plain_key).collect()
    assert {r.join_key: (r.n_candidates, r.suggested_key) for r in found} == lost and len(found) == len(lost)
    assert {r.join_key: r.n_rows for r in found} == {k: 1 + (k == "a0") for k in lost}


def test_two_steps_over_a_hub(spark):
    rng = Random(4)
    lists = {f"v{n}": ["v0", *(f"v{rng.randrange(45)}" for _ in range(3)), None] for n in range(40)} | {"w": None, "x": []}
    df = spark.createDataFrame(list(lists.items()), "id string, related array<string>")
    links = {(a, b) for a, given in lists.items() for b in given or [] if b in lists and a != b}
    ways = Counter((a, c) for a, b in links for x, c in links if x == b and c != a and (a, c) not in links)
    found = two_step_links(link_edges(df, "id", "related")[1]).collect()
    assert {(r.src, r.dst): r.n_ways for r in found} == ways and len(found) == len(ways)


def test_running_totals_over_several_ranges(spark):
    rng = Random(6)
    given = [(n, rng.choice([None, 0, 3, 3, 8])) for n in range(500)]
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    found = {r.id: (r.position, r.running) for r in running_totals(spark.createDataFrame(given, "id long, v long").repartition(6), order, "v").collect()}
    total, expect = 0, {}
    for position, (n, v) in enumerate(sorted(given, key=lambda r: (r[1] is None, -(r[1] or 0), r[0])), 1):
        total += v or 0
        expect[n] = (position, total)
    assert found == expect
    assert running_totals(spark.createDataFrame([], "id long, v long"), order, "v").count() == 0


def test_tasks_of_two_steps_grow_with_their_pairs(spark, monkeypatch):
    """Twenty nodes that all link to each other make 20 * 19 * 19 pairs."""
    monkeypatch.setattr(graph, "PAIRS_PER_TASK", 100)
    ids = spark.range(20)
    edges = ids.toDF("src").crossJoin(ids.toDF("dst")).where("src <> dst")
    found = two_step_links(edges)
    assert found.rdd.getNumPartitions() == 20 * 19 * 19 // 100
    assert found.isEmpty()
