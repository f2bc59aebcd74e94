"""Near-duplicate vectors by small-world graphs, one per shard.

Equal vectors are one node with a count.  Each label's nodes are dealt to
shards of bounded size; every shard gets a graph and every node queries every
shard of its label.  Beams widen until an audit against full comparison
passes.  Pairs found are verified in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.batches import tidy
from encore.llm import exchange as ex
from encore.llm.hnsw import BATCH, SmallWorld, audited_beam
from encore.operators.graph import component_labels

SHARD_ROWS = 20_000
# Single precision may be off by this much before a pair is verified.
_SLACK = 1e-5

INDEX = "nodes binary, counts binary, vectors binary, graph array<binary>, entry long"


def _index(table: pa.Table) -> pa.Table:
    """One row with the shard's vectors and their graph."""
    values = np.stack([np.asarray(v.as_py(), np.float64) for v in table["vector"]])
    values /= np.abs(values).max(1, keepdims=True)
    values /= np.sqrt((values * values).sum(1, keepdims=True))
    graph = SmallWorld(values)
    return pa.table({
        "label": table["label"][:1], "dim": table["dim"][:1], "shard": table["shard"][:1],
        "nodes": [table["node"].to_numpy().tobytes()], "counts": [table["copies"].to_numpy().tobytes()],
        "vectors": [values.tobytes()], "graph": [[layer.tobytes() for layer in graph.layers]],
        "entry": [int(graph.entry[0])]})


def _forest(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Pairs that suffice to connect what all pairs connect."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while root.setdefault(x, x) != x:
            root[x] = x = root[root[x]]
        return x

    kept = []
    for x, y in zip(a.tolist(), b.tolist()):
        u, v = find(x), find(y)
        if u != v:
            root[u] = v
            kept.append((x, y))
    return kept


def similar_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
                    label: str = "label", least: float = 0.98, recall: float = 0.99) -> DataFrame:
    """``(key, n_links long, component_id, kept boolean)``, a row per vector.

    Vectors of the same label link when their cosine is at least ``least``.
    ``n_links`` counts the others found, equal vectors included;
    ``component_id`` is the smallest key that links lead to.  Vectors that are
    null, empty, zero or hold a null or non-finite component, vectors without
    a label and vectors of different lengths link with nothing.
    """
    value = F.col(vector)
    usable = (F.col(label).isNotNull() & F.coalesce(F.size(value) > 0, F.lit(False))
              & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(value, lambda x: x != 0))
    rows = vectors.select(
        F.col(key).alias("key"), F.col(label).alias("label"), value.alias("vector"),
        F.when(usable, F.xxhash64(F.col(label).cast("string"), value)).alias("node"))
    nodes = (rows.where("node is not null").groupBy("node")
             .agg(F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector"))
             .withColumn("dim", F.size("vector")))
    sizes = nodes.groupBy("label", "dim").agg(F.ceil(F.count("*") / SHARD_ROWS).alias("_shards"))
    dealt = (nodes.join(ex.stored(sizes, "vector-shards"), ["label", "dim"])
             .withColumn("shard", F.pmod(F.xxhash64("node"), F.col("_shards"))))
    shape = dealt.select("label", "dim", "shard")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in shape.schema)
    index = ex.stored(dealt.groupBy("label", "dim", "shard").applyInArrow(_index, f"{schema}, {INDEX}"),
                      "vector-index")

    def query(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                base = np.frombuffer(row["vectors"]).reshape(-1, row["dim"])
                asked = np.frombuffer(row["asked"]).reshape(-1, row["dim"])
                graph = SmallWorld(base, layers=[np.frombuffer(x, np.int32).reshape(len(base), -1)
                                                 for x in row["graph"]])
                graph.entry = np.array([row["entry"]])
                own, other = np.frombuffer(row["asked_nodes"], np.int64), np.frombuffer(row["nodes"], np.int64)
                single, copies = asked.astype(np.float32), np.frombuffer(row["counts"], np.int64)
                beam = audited_beam(graph, single, least - _SLACK, recall)
                links, tree = np.zeros(len(own), np.int64), []
                for start in range(0, len(own), BATCH):
                    q, k = graph.within(single[start:start + BATCH], least - _SLACK, beam)
                    q += start
                    sure = (np.einsum("nd,nd->n", asked[q], base[k]) >= least) & (own[q] != other[k])
                    np.add.at(links, q[sure], copies[k[sure]])
                    tree += _forest(own[q[sure]], other[k[sure]])
                tree = _forest(*np.array(tree, np.int64).reshape(-1, 2).T)
                yield pa.RecordBatch.from_pydict({
                    "u": pa.array([*own.tolist(), *[u for u, _ in tree]], pa.int64()),
                    "v": pa.array([None] * len(own) + [v for _, v in tree], pa.int64()),
                    "links": pa.array([*links.tolist(), *[0] * len(tree)], pa.int64())})

    asking = index.select("label", "dim", F.col("nodes").alias("asked_nodes"), F.col("vectors").alias("asked"))
    found = ex.stored(index.join(asking, ["label", "dim"])
                      .select("dim", "nodes", "counts", "vectors", "graph", "entry", "asked_nodes", "asked")
                      .mapInArrow(tidy(query), "u long, v long, links long"), "vector-links")
    labels = component_labels(found.where("v is not null").select("u", "v"))
    linked = (found.where("v is null").groupBy(F.col("u").alias("node")).agg(F.sum("links").alias("links"))
              .join(nodes.select("node", "copies"), "node").join(labels, "node", "left")
              .select("node", F.coalesce("component", "node").alias("component"),
                      (F.col("links") + F.col("copies") - 1).alias("n_links")))
    named = ex.stored(rows.select("key", "node").join(ex.stored(linked, "vector-nodes"), "node", "left"),
                      "vector-labels")
    first = ex.stored(named.where("component is not null").groupBy("component")
                      .agg(F.min("key").alias("_least")), "vector-components")
    component = F.coalesce("_least", "key")
    return (named.join(first, "component", "left")
            .select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    component.alias("component_id"), F.coalesce(component == F.col("key"), F.lit(True)).alias("kept")))
