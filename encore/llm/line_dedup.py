"""Drop lines that other documents hold too, and take it back when those documents go.

An index keeps, for every block of texts, how many of its documents hold each
line and which has the smallest id.  These exact counts are dealt to shards by
the line's hash.  A shard's cuckoo filter knows all of its lines at two bytes
each, so lines that come for the first time, which most do, never have to be
counted: only those that the filter has seen before are looked up.

Adding documents and removing them changes the counts of their own blocks and
the filters, nothing else.  What ``cleaned`` returns always follows from the
documents that are left, as if the others had never been there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from encore.llm import exchange as ex
from encore.llm.batches import tidy
from encore.llm.cuckoo import CuckooFilter

REFERENCES = "shard long, block long, lines binary, counts binary, owners binary"
FILTERS = "shard long, tables array<binary>, repeated binary"
OWNERS = "block long, lines binary, owners binary"

_BLANKS = b" \t\n\x0b\x0c\r"
# Lines that a filter takes in at a time.
_CHUNK = 1 << 16
# Documents without an id own a line only if no other has it.
_NO_ID = np.iinfo(np.int64).max


def line_key(line: bytes, min_chars: int) -> int | None:
    """A 64-bit hash of a line without blanks at its ends and with A-Z in lower case; none if short."""
    key = line.strip(_BLANKS).lower()
    if len(key) < min_chars or not key.isascii() and len(key.decode()) < min_chars:
        return None
    return xxhash.xxh3_64_intdigest(key)


def _texts(row: dict) -> Iterator[tuple[int, bytes]]:
    body, at = ex.unpack(row["body"]), 0
    for key, size in zip(row["keys"], row["sizes"]):
        yield _NO_ID if key is None else key, body[at:at + size]
        at += size


def _longs(cells: pa.ChunkedArray | list, kind: str = "<u8") -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *[np.frombuffer(c.as_py(), kind) for c in cells]])


def _references(blocks: DataFrame, bits: int, min_chars: int) -> DataFrame:
    """Per block and shard: its lines, in how many of its documents each is, and the smallest id."""
    arrow = to_arrow_schema(T.StructType.fromDDL(REFERENCES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                keys, ids = [], []
                for doc, text in _texts(row):
                    own = {line_key(line, min_chars) for line in text.split(b"\n")} - {None}
                    keys += own
                    ids += [doc] * len(own)
                lines, at, counts = np.unique(np.array(keys, np.uint64), return_inverse=True, return_counts=True)
                owners = np.full(len(lines), _NO_ID)
                np.minimum.at(owners, at, np.array(ids, np.int64))
                shard = (lines >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(lines), np.int64)
                edges = np.flatnonzero(np.diff(shard, prepend=-1, append=-1))
                yield pa.RecordBatch.from_pylist(
                    [{"shard": int(shard[a]), "block": row["block"], "lines": lines[a:b].tobytes(),
                      "counts": counts[a:b].tobytes(), "owners": owners[a:b].tobytes()}
                     for a, b in zip(edges, edges[1:])], schema=arrow)

    return ex.stored(blocks.mapInArrow(tidy(run), REFERENCES), "line-references")


def _table(rows: list[dict], **columns: pa.DataType) -> pa.Table:
    return pa.Table.from_pylist(rows, schema=pa.schema(list(columns.items())))


def _filter_row(shard: int, known: CuckooFilter, repeated: np.ndarray) -> pa.Table:
    return _table([{"shard": shard, "tables": known.to_bytes(), "repeated": repeated.tobytes()}],
                  shard=pa.int64(), tables=pa.list_(pa.binary()), repeated=pa.binary())


def _shard_state(*sides: pa.Table) -> tuple[int, CuckooFilter, np.ndarray]:
    shard = next(s["shard"][0].as_py() for s in sides if len(s))
    if not len(sides[-1]):
        return shard, CuckooFilter(), np.zeros(0, np.uint64)
    return shard, CuckooFilter(sides[-1]["tables"][0].as_py()), _longs(sides[-1]["repeated"])


def _learn(added: pa.Table, state: pa.Table) -> pa.Table:
    """The shard's filter with the added lines, and the lines that it has met before."""
    shard, known, repeated = _shard_state(added, state)
    lines, met = _longs(added["lines"]) if len(added) else np.zeros(0, np.uint64), [repeated]
    for at in range(0, len(lines), _CHUNK):
        own, counts = np.unique(lines[at:at + _CHUNK], return_counts=True)
        before = known.contains(own)
        known.add(own[~before])
        met.append(own[before | (counts > 1)])
    return _filter_row(shard, known, np.unique(np.concatenate(met)))


def _forget(before: pa.Table, after: pa.Table, state: pa.Table) -> pa.Table:
    """The shard's filter without lines whose only block no longer has them."""
    shard, known, repeated = _shard_state(before, state)
    gone = np.setdiff1d(_longs(before["lines"]), _longs(after["lines"]))
    known.remove(np.setdiff1d(gone, repeated, assume_unique=True))
    return _filter_row(shard, known, repeated)


def _owners(references: pa.Table, state: pa.Table, min_documents: int) -> pa.Table:
    """For each block: its lines that enough documents hold, with the smallest id among all of them."""
    repeated = _shard_state(references, state)[2]
    inside, documents, first = [], np.zeros(len(repeated), np.int64), np.full(len(repeated), _NO_ID)
    for lines, counts, owners in zip(references["lines"], references["counts"], references["owners"]):
        lines, counts, owners = _longs([lines]), _longs([counts], "<i8"), _longs([owners], "<i8")
        # A line that stands in one block only may still be in several of its documents.
        at = np.minimum(np.searchsorted(repeated, lines), max(0, len(repeated) - 1))
        shared = repeated[at] == lines if len(repeated) else np.zeros(len(lines), bool)
        np.add.at(documents, at[shared], counts[shared])
        np.minimum.at(first, at[shared], owners[shared])
        alone = ~shared & (counts >= min_documents)
        inside.append((lines, at, shared, alone, owners))
    rows = []
    for block, (lines, at, shared, alone, owners) in zip(references["block"], inside):
        if len(repeated):
            shared = shared & (documents[at] >= min_documents)
            owners = np.where(shared, first[at], owners)
        chosen = shared | alone
        if chosen.any():
            rows.append({"block": block.as_py(), "lines": zstandard.compress(lines[chosen].tobytes(), 1),
                         "owners": zstandard.compress(owners[chosen].tobytes(), 1)})
    return _table(rows, block=pa.int64(), lines=pa.binary(), owners=pa.binary())


@dataclass(frozen=True)
class LineIndex:
    """Documents and the lines they hold.  ``add`` and ``remove`` return a new index."""

    blocks: DataFrame
    references: DataFrame
    filters: DataFrame
    key: str
    bits: int
    min_chars: int
    additions: int

    def add(self, docs: DataFrame, text: str = "text") -> LineIndex:
        """The index with further documents."""
        new = ex.text_blocks(docs, self.key, text).withColumn(
            "block", F.col("block") + F.lit(self.additions << 44))
        references = _references(new, self.bits, self.min_chars)
        filters = (references.select("shard", "lines").groupBy("shard").cogroup(self.filters.groupBy("shard"))
                   .applyInArrow(_learn, FILTERS))
        return LineIndex(self.blocks.unionByName(new), self.references.unionByName(references),
                         ex.stored(filters, "line-filters"), self.key, self.bits, self.min_chars,
                         self.additions + 1)

    def remove(self, ids: DataFrame) -> LineIndex:
        """The index without the documents whose ids the first column of ``ids`` names."""
        gone = ids.select(F.col(ids.columns[0]).alias("_key")).distinct()
        held = self.blocks.select("block", F.explode("keys").alias("_key")).join(gone, "_key")
        touched = ex.stored(held.groupBy("block").agg(F.collect_set("_key").alias("gone")), "line-removals")
        schema = self.blocks.schema
        arrow = to_arrow_schema(schema)

        def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    row = batch.slice(i, 1).to_pylist()[0]
                    left = [(k, t) for k, (_, t) in zip(row["keys"], _texts(row)) if k not in set(row["gone"])]
                    yield pa.RecordBatch.from_pylist([{
                        "block": row["block"], "keys": [k for k, _ in left], "sizes": [len(t) for _, t in left],
                        "body": zstandard.compress(b"".join(t for _, t in left))}], schema=arrow)

        blocks = ex.stored(self.blocks.join(touched, "block").mapInArrow(tidy(rewrite), schema), "text-blocks")
        after = _references(blocks, self.bits, self.min_chars)
        before = self.references.join(touched, "block", "left_semi")
        # One side for both: what the touched blocks held, and what they hold now.
        changed = before.withColumn("now", F.lit(False)).unionByName(after.withColumn("now", F.lit(True)))

        def forget(change: pa.Table, state: pa.Table) -> pa.Table:
            now = pa.compute.field("now")
            return _forget(change.filter(~now), change.filter(now), state) if len(change) else state

        filters = (changed.select("shard", "lines", "now").groupBy("shard")
                   .cogroup(self.filters.groupBy("shard")).applyInArrow(forget, FILTERS))
        return LineIndex(self.blocks.join(touched, "block", "left_anti").unionByName(blocks),
                         self.references.join(touched, "block", "left_anti").unionByName(after),
                         ex.stored(filters, "line-filters"), self.key, self.bits, self.min_chars, self.additions)

    def cleaned(self, min_documents: int = 2) -> DataFrame:
        """``(key, n_lines long, n_dropped long, kept string)``, a row per document.

        Lines that at least ``min_documents`` documents hold stay only in the
        one with the smallest id, there as often as they stand.
        """
        def answer(references: pa.Table, state: pa.Table) -> pa.Table:
            return _owners(references, state, min_documents)

        answers = (self.references.groupBy("shard").cogroup(self.filters.groupBy("shard"))
                   .applyInArrow(answer, OWNERS))
        grouped = ex.stored(answers, "line-owners").groupBy("block").agg(
            F.collect_list(F.struct("lines", "owners")).alias("shared"))
        schema = T.StructType([T.StructField(self.key, self.blocks.schema["keys"].dataType.elementType),
                               *T.StructType.fromDDL("n_lines long, n_dropped long, kept string")])
        arrow, min_chars = to_arrow_schema(schema), self.min_chars

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    row = batch.slice(i, 1).to_pylist()[0]
                    owner = {}
                    for part in row["shared"] or ():
                        owner.update(zip(*[np.frombuffer(ex.unpack(part[c]), kind).tolist()
                                           for c, kind in (("lines", "<u8"), ("owners", "<i8"))]))
                    out = []
                    for key, (doc, text) in zip(row["keys"], _texts(row)):
                        lines = text.split(b"\n")
                        left = [x for x in lines if owner.get(line_key(x, min_chars), doc) >= doc]
                        out.append((key, len(lines), len(lines) - len(left), b"\n".join(left).decode()))
                    if out:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, f.type) for c, f in zip(zip(*out), arrow)], schema=arrow)

        return self.blocks.join(grouped, "block", "left").mapInArrow(tidy(cut), schema)


def index_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = 10,
                shard_bits: int | None = None) -> LineIndex:
    """An index of the documents' lines; only lines of at least ``min_chars`` code points count.

    Lines are compared without blanks at their ends and with A-Z in lower
    case.  ``key`` must hold integers.  A null or empty text is one empty
    line.  Rows with equal ids count one by one but never take lines from each
    other; rows without an id lose lines to any row with one.

    There are ``2 ** shard_bits`` shards, by default enough for this corpus;
    set more for one that is to grow much.
    """
    if shard_bits is None:
        lines = docs.select(F.sum(F.char_length(text) - F.char_length(F.replace(text, F.lit("\n"))) + 1)).first()[0]
        shard_bits = ex.bucket_bits(lines or 0)
    spark = docs.sparkSession
    blocks = spark.createDataFrame([], T.StructType([
        T.StructField("block", T.LongType()), T.StructField("keys", T.ArrayType(docs.schema[key].dataType)),
        *T.StructType.fromDDL("sizes array<long>, body binary")]))
    empty = LineIndex(blocks, spark.createDataFrame([], REFERENCES), spark.createDataFrame([], FILTERS), key,
                      shard_bits, min_chars, 0)
    return empty.add(docs, text)
