"""Iterative graph jobs over the follow graph, as joins and aggregates per round.

Round results are checkpointed to the shared checkpoint folder, so lineage
(and the logical plan) stays short and a lost executor costs at most the
rounds since the last checkpoint.  The only values brought to the driver are one or two
numbers per round (changed labels, dangling mass, largest change).
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from encore.session import checkpoint_root

# Nodes that a task connects in memory before it passes them on.
FOREST_NODES = 500_000


def _nodes(follows: DataFrame) -> DataFrame:
    return (follows.select(F.col("user_id").alias("node"))
            .unionByName(follows.select(F.col("follows_id").alias("node"))).distinct())


def _forest(edges: DataFrame) -> DataFrame:
    """Each task's edges as stars around the smallest node of what they connect.

    Has the same components with at most one edge per node and task.
    """
    kind = edges.schema["u"].dataType

    def run(batches):
        root: dict = {}

        def find(x):
            top = x
            while root.setdefault(top, top) != top:
                top = root[top]
            while root[x] != top:
                root[x], x = top, root[x]
            return top

        def stars():
            pairs = [(x, find(x)) for x in list(root)]
            pairs = [(x, top) for x, top in pairs if x != top]
            root.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array([x for x, _ in pairs], arrow), pa.array([t for _, t in pairs], arrow)],
                names=["u", "v"])

        for batch in batches:
            for x, y in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                x, y = find(x), find(y)
                if x != y:
                    root[max(x, y)] = min(x, y)
            if len(root) > FOREST_NODES:
                yield stars()
        yield stars()

    arrow = to_arrow_type(kind)
    return edges.select("u", "v").mapInArrow(run, edges.select("u", "v").schema)


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them and the node itself.

    ``edges`` are ``(u, v)`` with ``u > v``.  The large step sees all
    neighbours and moves the larger ones; the small step sees and moves the
    smaller ones.
    """
    if large:
        edges = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    # The minima are stored, so that both sides of the join are shuffled from
    # storage and a node with very many neighbours can be split.
    least = (edges.groupBy("u").agg(F.min("v").alias("m"))
             .select(F.col("u").alias("_u"), F.least("u", "m").alias("m")).checkpoint())
    joined = edges.join(least, F.col("u") == F.col("_u"))
    if large:
        moved = joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            least.select(F.col("_u").alias("u"), F.col("m").alias("v")))
    return moved.where("u != v").distinct()


def component_labels(edges: DataFrame) -> DataFrame:
    """``(node, component)`` of every node of the edges ``(u, v)``: the smallest node reachable.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until
    every edge leads to its component's smallest node, which takes a number
    of rounds logarithmic in the size of the largest component.  There is no
    limit on rounds.  Edges with a null end and self-loops link nothing.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select("u", "v").where("u != v")
    edges = _forest(edges).distinct().checkpoint()
    while True:
        large = _star(edges, large=True).checkpoint()
        small = _star(large, large=False).checkpoint()
        # Done when no node is both an end and a centre and each has one centre.
        centres = small.select(F.col("v").alias("u")).distinct()
        chained = small.join(centres, "u", "left_semi").limit(1).count()
        if not chained and small.groupBy("u").count().where("count > 1").limit(1).count() == 0:
            break
        edges = small
    return (small.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(small.select(F.col("v").alias("node"), F.col("v").alias("component"))
                         .distinct()))


def connected_components(follows: DataFrame) -> DataFrame:
    """``(user_id, component_id)``: the smallest id reachable ignoring direction."""
    labels = component_labels(follows.select(F.col("user_id").alias("u"), F.col("follows_id").alias("v")))
    return (_nodes(follows).join(labels, "node", "left")
            .select(F.col("node").alias("user_id"), F.coalesce("component", "node").alias("component_id")))


def pagerank(follows: DataFrame, damping: float = 0.85, tol: float = 1e-5,
             max_rounds: int = 300, check_every: int = 8) -> DataFrame:
    """``(user_id, rank)``: PageRank over distinct follow edges (follower -> followed).

    Nodes are all ids in either column; the rank of nodes without out-edges
    is spread evenly over all nodes, and ranks sum to 1.  With a uniform
    teleport vector that PageRank vector is the normalized solution of the
    linear system ``x = (1 - d) / N + d * P'^T x`` where ``P'`` simply has no
    rows for dangling nodes (Langville and Meyer, 2006), so rounds need no
    global sum of dangling rank: each round is one join and one aggregate,
    and only every ``check_every`` rounds one number (the largest relative
    change) reaches the driver.  Stops below ``tol``; raises when ``max_rounds`` don't get there.
    """
    checkpoint_root(follows.sparkSession)
    edges = (follows.select(F.col("user_id").alias("src"), F.col("follows_id").alias("dst"))
             .where(F.col("src") != F.col("dst")).distinct())
    out_degree = edges.groupBy("src").agg(F.count("*").alias("_deg"))
    weighted = (edges.join(out_degree, "src")
                .select("src", "dst", (F.lit(1.0) / F.col("_deg")).alias("_w"))).persist()
    nodes = _nodes(follows).persist()
    n = nodes.count()
    base = (1.0 - damping) / n
    x = nodes.select("node", F.lit(1.0 / n).alias("x"))
    rounds: list[DataFrame] = []
    for round_no in range(1, max_rounds + 1):
        inflow = (weighted.join(x.withColumnRenamed("node", "src"), "src")
                  .groupBy(F.col("dst").alias("node"))
                  .agg(F.sum(F.col("x") * F.col("_w")).alias("_in")))
        nxt = (nodes.join(inflow, "node", "left")
               .select("node", (F.lit(base) + damping * F.coalesce("_in", F.lit(0.0))).alias("x")))
        if round_no % check_every:
            x = nxt.persist()
            rounds.append(x)
            continue
        nxt = nxt.checkpoint(eager=True)
        delta = (nxt.join(x.withColumnRenamed("x", "_prev"), "node")
                 .agg(F.max(F.abs(F.col("x") - F.col("_prev")) / F.col("x"))).first()[0])
        x = nxt
        while rounds:
            rounds.pop().unpersist()
        if delta is None or delta < tol:
            break
    else:
        raise RuntimeError(f"ranks still change after {max_rounds} rounds")
    # The ranks are in the checkpoint now.
    weighted.unpersist()
    nodes.unpersist()
    total = x.agg(F.sum("x")).first()[0]
    return x.select(F.col("node").alias("user_id"), (F.col("x") / F.lit(total)).alias("rank"))
