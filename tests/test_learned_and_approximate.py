"""Iterative, learned and approximate queries, checked against exact brute-force answers."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import numpy as np

from linework.operators import graph, spectral
from linework.plans import  relations, videos


def _rows(folder, sql):
    return duckdb.connect().execute(sql.format(f=folder)).fetchall()


def test_pagerank_and_components_on_a_small_graph(spark):
    # Made-up link lists: a chain, a cycle, a dangling node, a self-link and an unknown target.
    data = [("a", ["b"]), ("b", ["c", "c"]), ("c", ["a"]), ("d", ["e", "d", "zz"]), ("e", []), ("f", None)]
    df = spark.createDataFrame(data, "video_id string, related array<string>")
    nodes, edges = graph.link_edges(df, "video_id", "related")
    ranks = dict(graph.pagerank(nodes, edges).collect())
    names = sorted(ranks)
    idx = {n: i for i, n in enumerate(names)}
    e = {(u, v) for u, rel in data for v in (rel or []) if v != u and v in idx}
    out = Counter(u for u, _ in e)
    r = np.full(len(names), 1 / len(names))
    for _ in range(500):
        nr = np.full(len(names), 0.15 / len(names)) + 0.85 * sum(r[idx[n]] for n in names if out[n] == 0) / len(names)
        for u, v in e:
            nr[idx[v]] += 0.85 * r[idx[u]] / out[u]
        r = nr
    assert all(abs(ranks[n] - r[idx[n]]) / r[idx[n]] < 1e-4 for n in names)
    assert abs(sum(ranks.values()) - 1) < 1e-9
    comps = dict(graph.connected_components(nodes, edges).collect())
    assert comps == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "d", "f": "f"}


def test_approximate_median_rank_error(spark, small):
    got = {r.category: (r.n_rated, r.median_rate) for r in videos.approx_median_rate_by_category(spark, small).collect()}
    rates = {}
    for cat, rate in _rows(small, "select category, rate from '{f}/videos.parquet' where category is not null "
                                  "and rate is not null and not isnan(rate)"):
        rates.setdefault(cat, []).append(rate)
    assert set(got) == set(rates)
    for cat, vals in rates.items():
        vals.sort()
        n, med = got[cat]
        assert n == len(vals) and med in vals
        positions = [k + 1 for k, v in enumerate(vals) if v == med]
        target = math.ceil(n / 2)
        assert min(abs(p - target) for p in positions) <= 0.01 * n + 1


def test_heavy_keys_are_exact(spark, small):
    got = dict(relations.heavy_join_keys(spark, small).collect())
    counts = dict(_rows(small, "select join_key, count(*) from '{f}/relation_a.parquet' "
                               "where join_key is not null group by 1"))
    total = sum(counts.values())
    assert set(got) == {k for k, c in counts.items() if c * 100 >= total}
    assert all(got[k] == counts[k] for k in got)


def test_rate_model_beats_the_mean(spark, small):
    pred = videos.video_rate_model(spark, small).toPandas()
    v = duckdb.connect().execute(f"select video_id, crawled_at, rate from '{small}/videos.parquet'").df()
    train = v[(v.crawled_at < "2026-07-01") & v.rate.notna()]
    test = v[v.crawled_at >= "2026-07-01"]
    assert len(pred) == len(test)
    joined = test.merge(pred.drop_duplicates(["video_id", "crawled_at"]), on=["video_id", "crawled_at"])
    joined = joined[joined.rate.notna()]
    rmse = np.sqrt(((joined.predicted_rate - joined.rate) ** 2).mean())
    base = np.sqrt(((train.rate.mean() - joined.rate) ** 2).mean())
    assert rmse <= 0.85 * base


def test_a_long_chain_is_one_component(spark):
    order = np.random.default_rng(2).permutation(1200).tolist()
    edges = spark.createDataFrame(list(zip(order[:-1], order[1:])), "src long, dst long")
    found = graph.connected_components(spark.range(1201), edges).collect()
    assert {(r.id, r.component) for r in found} == {(i, 0) for i in range(1200)} | {(1200, 1200)}


def _text_columns_of_rounds(monkeypatch, rounds, nodes, edges):
    """The text columns of each table that ``rounds`` writes after naming the nodes."""
    written, settled = [], graph.settled
    monkeypatch.setattr(graph, "settled", lambda df, name: written.append((name, [c for c, t in df.dtypes if t == "string"])) or settled(df, name))
    rounds(nodes, edges).collect()
    assert len(written) > 2
    return [columns for name, columns in written if name != "nodes" and columns]


def test_rounds_of_ranks_hold_no_text(spark, monkeypatch):
    nodes = spark.createDataFrame([("a",), ("b",), ("c",)], "id string")
    edges = spark.createDataFrame([("a", "b"), ("c", "a")], "src string, dst string")
    assert _text_columns_of_rounds(monkeypatch, graph.pagerank, nodes, edges) == []


def test_rounds_of_components_hold_no_text(spark, monkeypatch):
    nodes = spark.createDataFrame([("a",), ("b",), ("c",)], "id string")
    edges = spark.createDataFrame([("b", "c")], "src string, dst string")
    assert _text_columns_of_rounds(monkeypatch, graph.connected_components, nodes, edges) == []


def test_gram_product_gives_one_row_a_column(spark):
    a, w = np.array([[1.0, 2.0], [0.0, 3.0]]), np.array([[1.0, 0.5], [2.0, -1.0]])
    cells = spark.createDataFrame([(0, 0, 1.0), (0, 1, 2.0), (1, 1, 3.0)], "i long, j long, v double")
    block = spark.createDataFrame([(x, *map(float, w[x])) for x in range(2)], "x long, w0 double, w1 double")
    found = spectral._gram_times(cells, block).orderBy("x").collect()
    assert np.allclose([r[1:] for r in found], a.T @ a @ w)
