"""Link graphs from list columns: in-links, PageRank and connected components.

Iterative algorithms run as a loop of DataFrame joins and aggregates.  Each round's result is
written under the session's checkpoint folder, which cuts the lineage (plans stay small, so planning
time does not grow with the round number) and lets a lost executor recompute from the last round
instead of from the start.
Only scalars (a convergence measure, the sum of what links carry) ever come back to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import settled
from .joins import copied_to_salts, heavy_key_values, salted, salted_join


def link_edges(df: DataFrame, node: str, targets: str) -> tuple[DataFrame, DataFrame]:
    """``(nodes, edges)`` from a node column and a list column of linked ids.

    Nodes are the distinct node values.  Edges ``(src, dst)`` are distinct, exclude self-links and
    null elements, and keep only targets that are nodes.
    """
    nodes = df.select(F.col(node).alias("id")).where(F.col("id").isNotNull()).distinct()
    edges = distinct_links(df, node, targets).join(nodes.withColumnRenamed("id", "dst"), "dst", "left_semi")
    return nodes, edges.select("src", "dst")


def distinct_links(df: DataFrame, node: str, targets: str) -> DataFrame:
    """Distinct ``(src, dst)`` pairs from a list column, without self-links or null elements.

    Targets are not checked against the nodes here; counting per target first and filtering after
    means a popular target reaches the filter as one row, not one row per linking video.
    """
    return (df.select(F.col(node).alias("src"), F.explode(targets).alias("dst"))
            .where(F.col("dst").isNotNull() & F.col("src").isNotNull() & (F.col("src") != F.col("dst")))
            .distinct())


def in_link_counts(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``(id, in_links)``: distinct sources per node; nodes without links get 0."""
    counts = links.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_links"))
    return nodes.join(counts, "id", "left").select("id", F.coalesce("in_links", F.lit(0)).alias("in_links"))


def numbered(nodes: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(names, links)``: every node's ``id`` with a number ``n``, and the edges between these numbers.

    Numbers rise with the ids.  They take much less room than text ids in rounds that shuffle them.
    """
    names = settled(nodes.select("id").sort("id").withColumn("n", F.monotonically_increasing_id()), "nodes")
    links = edges.join(names.toDF("dst", "_to"), "dst").join(names.toDF("src", "_from"), "src")
    return names, settled(links.select(F.col("_from").alias("src"), F.col("_to").alias("dst")), "links")


def _tasks(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-6,
             max_iter: int = 300) -> DataFrame:
    """``(id, rank)`` solving rank = (1-d)/N + d·(Σ rank(u)/out(u) over in-edges + dangling/N).

    Ranks sum to 1.  Iterates until no rank changes by more than ``tol`` relative; the remaining
    error shrinks by a factor ``d`` per round, so it is then within about ``tol·d/(1-d)``.

    All nodes get the same ``base``: what is left of 1 after all that comes in over links.  A node that no link
    leads to has no more than that, so what such nodes pass on is added up once, as a multiple of ``base``.
    The links of the others stay partitioned by their source: a round shuffles ranks, not links.
    """
    names, links = numbered(nodes, edges)
    n = names.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(0.0))
    reached = links.select(F.col("dst").alias("src")).distinct()
    share = links.groupBy("src").agg((F.lit(damping) / F.count(F.lit(1))).alias("share"))
    moving = links.repartition(_tasks(links), "src").join(share.join(reached, "src", "left_semi"), "src").persist()
    fixed = links.join(share.join(reached, "src", "left_anti"), "src").groupBy(F.col("dst").alias("src")).agg(F.sum("share").alias("bases"))
    base = 1.0 / n
    ranks = settled(reached.join(fixed, "src", "left").select(
        F.col("src").alias("id"), F.coalesce("bases", F.lit(0.0)).alias("bases"), F.lit(0.0).alias("inflow")), "ranks")
    for _ in range(max_iter):
        now = ranks.select("id", "bases", (F.col("inflow") + base).alias("old"))
        along = moving.join(now.select(F.col("id").alias("src"), "old"), "src").select(
            F.col("dst").alias("id"), (F.col("old") * F.col("share")).alias("inflow"),
            F.lit(None).cast("double").alias("bases"), F.lit(None).cast("double").alias("old"))
        own = now.select("id", (F.col("bases") * base).alias("inflow"), "bases", "old")
        ranks = settled(along.unionByName(own).groupBy("id").agg(*[f(c).alias(c) for f, c in (
            (F.sum, "inflow"), (F.max, "bases"), (F.max, "old"))]), "ranks")
        before, base = base, (1.0 - (ranks.agg(F.sum("inflow")).first()[0] or 0.0)) / n
        rank = F.col("inflow") + base
        delta = ranks.agg(F.max(F.abs(rank - F.col("old")) / rank)).first()[0] or 0.0
        if max(delta, abs(base - before) / base) < tol:
            break
    else:
        raise ArithmeticError(f"no convergence within {max_iter} rounds")
    moving.unpersist()
    return names.join(ranks.select(F.col("id").alias("n"), "inflow"), "n", "left") \
        .select("id", (F.coalesce("inflow", F.lit(0.0)) + base).alias("rank"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, component)``: the smallest id reachable through undirected edges.

    Each round a node, and the node that its label names, take the smallest label around the node; then
    every node takes its label's label.  Trees of labels merge and flatten together, so the rounds grow
    with the logarithm of a component's length.  The loop ends only when no label changes.

    Labels are numbers that rise with the ids.  The links are partitioned once, before the rounds, and those
    of nodes on a large share of all links are spread over several tasks.
    """
    names, links = numbered(nodes, edges)
    both = links.union(links.select("dst", "src"))
    hubs = heavy_key_values(both, "src", 0.01)
    around_node = salted(both, "src", hubs).repartition(_tasks(both), "src", "_salt").persist()
    labels = names.select(F.col("n").alias("id"), F.col("n").alias("label"))
    while True:
        near = copied_to_salts(labels.select(F.col("id").alias("src"), "label"), "src", hubs)
        around = around_node.join(near, ["src", "_salt"]).select(F.col("dst").alias("id"), "label", F.lit(None).cast("long").alias("old"))
        step = (around.unionByName(labels.withColumn("old", F.col("label"))).groupBy("id")
                .agg(F.min("label").alias("label"), F.max("old").alias("old")))
        step = settled(step, "near-labels")
        # A component's lowered label also reaches the node it was named after.
        hooked = (step.unionByName(step.select(F.col("old").alias("id"), "label", F.lit(None).cast("long").alias("old")))
                  .groupBy("id").agg(F.min("label").alias("label"), F.max("old").alias("old")))
        hooked = settled(hooked, "hooked-labels")
        jump = hooked.select(F.col("id").alias("label"), F.col("label").alias("next"))
        labels = settled(hooked.join(jump, "label").select("id", F.col("next").alias("label"), "old"), "labels")
        if labels.where(F.col("label") != F.col("old")).isEmpty():
            break
        labels = labels.drop("old")
    around_node.unpersist()
    named = labels.select(F.col("id").alias("n"), "label").join(names, "n").select("id", "label")
    return named.join(names.toDF("component", "label"), "label").select("id", "component")


def triangles(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, n_links, triangles)`` over undirected links between ``nodes``.

    Every link leads from the node with fewer links to the one with more.  A node then has at most about
    ``sqrt(2 * links)`` links that lead away, a hub few or none, so pairing them stays small where pairing all
    links of a hub would square them.  A pair is a triangle if its far ends are linked.
    """
    links = edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).where("a <> b").distinct()
    links = settled(links, "links")
    degree = settled(links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("n")), "degrees")
    hubs = heavy_key_values(links, "b", 0.01)
    one = salted_join(links, degree.toDF("b", "n_b"), "b", hubs)
    both = salted_join(one, degree.toDF("a", "n_a"), "a", heavy_key_values(links, "a", 0.01))
    a_first = F.struct("n_a", "a") < F.struct("n_b", "b")
    away = settled(both.select(F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("low"),
                               F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("high")), "directed-links")
    wedges = away.join(away.withColumnRenamed("high", "other"), "low").where("high < other")
    closed = wedges.join(links.toDF("high", "other"), ["high", "other"])
    counts = closed.select(F.explode(F.array("low", "high", "other")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("triangles"))
    return nodes.join(degree, "id", "left").join(counts, "id", "left").select(
        "id", F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("triangles", F.lit(0)).alias("triangles"))


#: Pairs of nodes that one task counts, so that they fit in its memory.
PAIRS_PER_TASK = 1_000_000


def two_step_links(edges: DataFrame) -> DataFrame:
    """``(src, dst, n_ways)``: nodes exactly two links away from ``src``, and over how many nodes between.

    ``edges`` are the distinct links of :func:`link_edges`.  Pairs that are linked directly are left out.  Each
    node's own links travel as one list, and links into popular nodes are spread over several tasks.  The
    lists then meet by ``src``, in as many tasks as their pairs ask for, and only there become pairs.
    """
    onward = edges.groupBy(F.col("src").alias("dst")).agg(F.collect_list("dst").alias("onward"))
    steps = salted_join(edges, onward, "dst", heavy_key_values(edges, "dst", 0.01))
    into = edges.groupBy("dst").agg(F.count(F.lit(1)).alias("n_in"))
    out = edges.groupBy(F.col("src").alias("dst")).agg(F.count(F.lit(1)).alias("n_out"))
    n_pairs = into.join(out, "dst").agg(F.sum(F.col("n_in") * F.col("n_out"))).first()[0] or 0
    # Counted, because Spark would size the tasks by the lists, which are small beside their pairs.
    tasks = max(edges.sparkSession.sparkContext.defaultParallelism, n_pairs // PAIRS_PER_TASK)
    lists = steps.select("src", "onward", F.lit(1).alias("way")).union(onward.select("dst", "onward", F.lit(None).cast("int")))
    pairs = lists.repartition(tasks, "src").select("src", F.explode("onward").alias("dst"), "way").where(F.col("src") != F.col("dst"))
    # A direct link is a row without a way.
    return pairs.groupBy("src", "dst").agg(F.count("way").alias("n_ways"), F.count(F.lit(1)).alias("_rows")) \
        .where(F.col("n_ways") == F.col("_rows")).drop("_rows")
