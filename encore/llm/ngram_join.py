"""Connect documents whose sets of word n-grams are similar.

All n-grams get one global order, rare ones first, from their counts over the
whole corpus.  Two sets of sufficient Jaccard similarity share one of their
first n-grams in that order (a fifth of a set, for 0.8), so documents whose
first n-grams occur nowhere else leave at once.  First n-grams in common tie
the others into clusters.  Within a cluster a prefix tree joins the whole sets
exactly.  Large clusters are cut into parts, and every pair of parts is joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from encore.llm.batches import tidy
from encore.llm import exchange as ex
from encore.llm.shingle_trie import SetTrie, linked
from encore.operators.graph import component_labels

# Documents of a cluster that are joined with as many others at a time.
PART = 128

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_RNG = np.random.default_rng(11)
_LETTERS = np.where(_SPACE, 0, _RNG.integers(1, 1 << 63, 256, np.uint64))[_LOWER]
_PLACES = _RNG.integers(1, 1 << 63, 4096, np.uint64) | np.uint64(1)
_COUNT_BITS = np.uint64(56)
# Words that are hashed at a time.
_WORDS = 1 << 16


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_sets(body: bytes, sizes: list[int], words: int) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct runs of ``words`` words.

    A text with fewer words, but not none, has all of them as its only run.
    """
    stops = np.cumsum(sizes)
    texts = np.frombuffer(b" ".join(body[b - n:b] for b, n in zip(stops.tolist(), sizes)) + b" ", np.uint8)
    firsts = stops - sizes + np.arange(len(sizes))
    space = _SPACE[texts]
    starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    if not len(starts):
        return [np.zeros(0, np.uint64)] * len(sizes)
    word = np.empty(len(starts), np.uint64)
    # Some words at a time, as a number for each letter takes much more room than the text.
    for a in range(0, len(starts), _WORDS):
        own = starts[a:a + _WORDS]
        stop = int(starts[a + _WORDS]) if a + _WORDS < len(starts) else len(texts)
        within = np.arange(own[0], stop) - np.repeat(own, np.diff(np.append(own, stop)))
        places = _PLACES[within & 4095]
        if (further := within >> 12).any():  # so that no place in a very long word counts like another
            places ^= _mixed(further.astype(np.uint64)) << np.uint64(1)
        letters = _LETTERS[texts[own[0]:stop]] * places
        word[a:a + _WORDS] = np.add.reduceat(letters, own - own[0])
    word = _mixed(word)
    run = np.zeros(max(0, len(word) - words + 1), np.uint64)
    for k in range(words):
        run += word[k:k + len(run)] * _PLACES[k]
    run = _mixed(run)
    edges = np.append(np.searchsorted(starts, firsts), len(word)).tolist()
    sets = []
    for a, b in zip(edges, edges[1:]):
        if b - a >= words:
            sets.append(np.unique(run[a:b - words + 1]))
        else:
            own = word[a:b] * _PLACES[:b - a]
            sets.append(_mixed(own.sum(keepdims=True, dtype=np.uint64) + np.uint64(b - a)) if b > a else own)
    return sets


def _least(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.minimum.reduceat(values, starts)


def _total(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.minimum(np.add.reduceat(values.astype(np.int64), starts), 255)


SETS = ("block long, counts array<long>, prints array<long>, tokens array<binary>, firsts array<long>")


def _ordered_sets(blocks: DataFrame, key: str, words: int, percent: int) -> DataFrame:
    """Per block: the documents' set sizes and, of those that may have a partner, the set.

    ``tokens`` are the n-grams that occur in several documents, each as one
    number that sorts by count and then hash; the first ``firsts`` of them
    must contain one that a partner has.
    """
    size = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    bits = ex.bucket_bits(size // 6)

    def sets_of(row: dict) -> tuple[list[np.ndarray], ex.Items]:
        sets = shingle_sets(ex.unpack(row["body"]), row["sizes"], words)
        return sets, ex.Items(np.concatenate(sets), bits, exact=False)

    def ask(row: dict) -> list[dict]:
        items = sets_of(row)[1]
        return items.rows(row["block"], np.minimum(items.counts, 255).astype(np.uint8))

    counts = ex.exchange(blocks, ask, _total, False, "u1", "u1", "ngram-counts")
    schema = T.StructType([blocks.schema["keys"], *T.StructType.fromDDL(SETS)])
    arrow = to_arrow_schema(schema)

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                sets, items = sets_of(row)
                known = ex.read_answers(row["seen"], "u1")
                out = {"block": row["block"], "keys": row["keys"], "counts": [len(s) for s in sets],
                       "prints": [xxhash.xxh3_64_intdigest(s) >> 1 for s in sets], "tokens": [], "firsts": []}
                for own in sets:
                    n = len(own)
                    seen = known[items.find(own)].astype(np.uint64) if n else own
                    shared = seen > 1
                    firsts = n - -(-percent * n // 100) + 1 - (n - int(shared.sum()))
                    if not n or firsts <= 0:
                        out["tokens"].append(None)
                        out["firsts"].append(0)
                        continue
                    tokens = np.sort((seen[shared] << _COUNT_BITS) | (own[shared] >> np.uint64(8)))
                    out["tokens"].append(tokens.tobytes())
                    out["firsts"].append(firsts)
                yield pa.RecordBatch.from_pylist([out], schema=arrow)

    sets = ex.stored(ex.with_answers(blocks, seen=counts).mapInArrow(tidy(order), schema), "ngram-sets")
    ex.discard(counts)
    return sets


def _ties(sets: DataFrame) -> DataFrame:
    """Edges ``(u, v, equal)`` between equal sets, and between different ones with a first n-gram in common.

    A document's node is its block's number and its place in the block.
    """
    documents = sets.agg(F.sum(F.size("keys"))).first()[0] or 0
    print_bits, token_bits = ex.bucket_bits(documents), ex.bucket_bits(documents * 16)

    def prints(row: dict) -> tuple[np.ndarray, np.ndarray, ex.Items]:
        chosen = np.array([i for i, t in enumerate(row["tokens"]) if t is not None], np.int64)
        # The high bits must be spread evenly over the buckets.
        own = _mixed(np.array(row["prints"], np.uint64)[chosen])
        return chosen, own, ex.Items(own, print_bits, exact=True)

    def least_nodes(items: ex.Items, at: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        least = np.full(len(items.hashes), np.iinfo(np.int64).max)
        np.minimum.at(least, at, nodes)
        return least

    def ask_prints(row: dict) -> list[dict]:
        chosen, own, items = prints(row)
        return items.rows(row["block"], least_nodes(items, items.find(own), (row["block"] << 16) + chosen))

    def tokens(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, ex.Items]:
        chosen, own, items = prints(row)
        nodes = (row["block"] << 16) + chosen
        same = ex.read_answers(row["same"], "<i8")[items.find(own)] if len(own) else nodes
        parts = [np.frombuffer(row["tokens"][i], np.uint64)[:row["firsts"][i]] for i in chosen[same == nodes]]
        firsts = _mixed(np.concatenate([np.zeros(0, np.uint64), *parts]))
        owners = np.repeat(nodes[same == nodes], [len(p) for p in parts])
        return nodes, same, firsts, owners, ex.Items(firsts, token_bits, exact=True)

    def ask_tokens(row: dict) -> list[dict]:
        _, _, firsts, owners, items = tokens(row)
        return items.rows(row["block"], least_nodes(items, items.find(firsts), owners))

    same = ex.exchange(sets, ask_prints, _least, True, "<i8", "<i8", "equal-sets")
    known = ex.with_answers(sets, same=same)
    tied = ex.exchange(known, ask_tokens, _least, True, "<i8", "<i8", "first-ngrams")

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                nodes, same, firsts, owners, items = tokens(row)
                least = ex.read_answers(row["tied"], "<i8")[items.find(firsts)] if len(firsts) else owners
                ties = np.unique(np.stack([owners, least], 1)[owners != least], axis=0)
                copies = np.stack([nodes, same], 1)[nodes != same]
                both = np.concatenate([ties, copies])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(both[:, 0]), pa.array(both[:, 1]), pa.array(np.arange(len(both)) >= len(ties))],
                    names=["u", "v", "equal"])

    found = ex.stored(ex.with_answers(sets, same=same, tied=tied)
                      .mapInArrow(tidy(edges), "u long, v long, equal boolean"), "ngram-ties")
    ex.discard(same, tied)
    return found


def _links(documents: DataFrame, ties: DataFrame, percent: int) -> DataFrame:
    """``(u, v)``: links within clusters, enough to connect what similar pairs connect."""
    member = component_labels(ties).withColumnRenamed("component", "cluster")
    sizes = ex.stored(member.groupBy("cluster").agg(F.count("*").alias("n")), "cluster-sizes")
    parts = F.ceil(F.col("n") / PART).cast("int")
    own = F.pmod(F.xxhash64("node"), parts).cast("int")
    cells = (member.join(sizes, "cluster").select("node", "cluster", parts.alias("_parts"), own.alias("part"))
             .join(documents.select("node", "count", "tokens"), "node")
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
             .select("cluster", F.least("part", "_other").alias("i"), F.greatest("part", "_other").alias("j"),
                     "part", "node", "count", "tokens"))

    def join(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy()
        pairs = []
        if len(nodes) > 1:
            sets = [np.frombuffer(t.as_py(), np.uint64) for t in table["tokens"]]
            across = table["i"][0].as_py() != table["j"][0].as_py()
            pairs = linked(SetTrie(sets, table["count"].to_numpy()), percent,
                           table["part"].to_numpy() if across else None)
        return pa.table({"u": pa.array([nodes[a] for a, _ in pairs], pa.int64()),
                         "v": pa.array([nodes[b] for _, b in pairs], pa.int64())})

    return cells.groupBy("cluster", "i", "j").applyInArrow(join, "u long, v long")


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5,
                      percent: int = 80) -> DataFrame:
    """``(key, n_shingles long, component_id)``, a row per document.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A document's set holds its distinct runs of ``words`` words; one with
    fewer words has all of them as its only run, and one without words has an
    empty set and links with nothing.  Documents link when the Jaccard
    similarity of their sets is at least ``percent`` / 100; ``component_id``
    is the smallest key that links lead to.  Rows with equal keys stay rows of
    their own; a row with a null key connects others and gets their smallest.
    """
    blocks = ex.text_blocks(docs, key, text)
    sets = _ordered_sets(blocks, key, words, percent)
    ex.discard(blocks)
    tied = _ties(sets)
    documents = (sets.select("block", F.posexplode(F.arrays_zip("keys", "counts", "tokens")).alias("_i", "d"))
                 .select((F.shiftleft("block", 16) + F.col("_i")).alias("node"), F.col("d.keys").alias("key"),
                         F.col("d.counts").alias("count"), F.col("d.tokens").alias("tokens")))
    links = _links(documents.where("tokens is not null"), tied.where("not equal").select("u", "v"), percent)
    labels = component_labels(links.unionByName(tied.where("equal").select("u", "v")))
    named = ex.stored(documents.select("node", "key", "count").join(labels, "node", "left"), "ngram-labels")
    ex.discard(sets, tied)
    least = (named.where("component is not null").groupBy("component")
             .agg(F.min("key").alias("_least")))
    return (named.join(ex.stored(least, "ngram-components"), "component", "left")
            .select(F.col("key").alias(key), F.col("count").alias("n_shingles"),
                    F.coalesce("_least", "key").alias("component_id")))
