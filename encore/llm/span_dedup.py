"""Remove long byte strings that occur more than once in a corpus.

All strings of ``length`` bytes of all texts would be compared, one from each
position.  Comparing them at once needs many times the corpus, so a difference
cover picks those that can matter: a small set of residues such that any two
positions have a common distance, below the period, to positions of the set.

1. Shorter strings at the cover's positions are counted first.  Two equal
   strings of ``length`` bytes contain equal cover strings, so a position only
   matters when a cover string that starts within a period after it repeats.
2. The strings at the remaining positions are dealt to buckets by their hashes
   and counted, one bucket at a time.

Strings are compared by 64-bit hashes of their bytes; no suffix is sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from encore.llm.batches import tidy
from encore.llm import exchange as ex

# Every distance modulo 133 is a difference of two of these residues.
PERIOD = 133
COVER = (1, 10, 11, 13, 27, 31, 68, 75, 83, 110, 115, 121)

_PIECE = 1 << 18
_STEP = 0x9E3779B97F4A7C15


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and of its inverse."""
    def rising(x: int) -> np.ndarray:
        out = np.full(n, x, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)
    return rising(_STEP), rising(pow(_STEP, -1, 1 << 64))


@cache
def _letters() -> np.ndarray:
    return np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def string_keys(body: np.ndarray, length: int, starts: np.ndarray) -> np.ndarray:
    """64-bit keys of the ``length`` bytes from each of the sorted ``starts``."""
    keys = np.empty(len(starts), np.uint64)
    up, down = _powers(_PIECE + (1 << 12)) if length < 1 << 12 else _powers(_PIECE + length)
    cuts = np.searchsorted(starts, np.arange(0, len(body) + _PIECE, _PIECE))
    for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if a == b:
            continue
        at = starts[a:b] - piece * _PIECE
        part = body[piece * _PIECE:(piece + 1) * _PIECE + length]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_letters()[part] * up[:len(part)], out=sums[1:])
        keys[a:b] = _mixed((sums[at + length] - sums[at]) * down[at])
    return keys


class Block:
    """The texts of one row of ``text_blocks``, end to end."""

    def __init__(self, row: dict, length: int):
        self.length, self.sizes = length, np.array(row["sizes"], np.int64)
        self.body = np.frombuffer(ex.unpack(row["body"]), np.uint8)
        self.stops = np.cumsum(self.sizes)
        self.starts = self.stops - self.sizes

    def text_keys(self) -> np.ndarray:
        """A 64-bit key of each whole text."""
        return np.array([xxhash.xxh3_64_intdigest(self.body[a:b])
                         for a, b in zip(self.starts, self.stops)], np.uint64)

    def positions(self, chosen: np.ndarray, size: int, within: np.ndarray | None = None) -> np.ndarray:
        """Positions in the chosen texts from which ``size`` bytes remain, of ``within`` or all."""
        room = np.zeros(len(self.body) + 1, np.int8)
        fits = chosen & (self.sizes >= size)
        np.add.at(room, self.starts[fits], 1)
        np.add.at(room, self.stops[fits] - size + 1, -1)
        free = np.cumsum(room[:-1], dtype=np.int8).view(bool)
        return np.flatnonzero(free if within is None else free & within)

    def cover(self, chosen: np.ndarray) -> np.ndarray:
        residues = np.zeros(PERIOD, bool)
        residues[list(COVER)] = True
        pattern = np.resize(residues, len(self.body))
        return self.positions(chosen, self.length - PERIOD + 1, pattern)

    def near(self, cover: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        """Positions at most a period before one of the given cover positions."""
        marks = np.zeros(len(self.body) + 1, np.int32)
        np.add.at(marks, np.maximum(cover - PERIOD + 1, 0), 1)
        np.add.at(marks, cover + 1, -1)
        near = np.cumsum(marks, dtype=np.int32)[:-1] > 0
        del marks
        # A block is far below 4 GB, so half the width will do.
        return self.positions(chosen, self.length, near).astype(np.uint32)


def _first_and_more(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Of texts' numbers (times two, plus one if repeated in the block): the first, and if repeated."""
    ends = np.append(starts[1:], len(values))
    first = np.minimum.reduceat(values >> 1, starts)
    more = np.maximum.reduceat(values & 1, starts) | (ends - starts > 1)
    return first * 2 + more


def _count(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.minimum(np.add.reduceat(values.astype(np.int64), starts), 2)


def repeated_bytes(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   length: int = 400) -> DataFrame:
    """``(key, n_bytes long, removed array<struct<start,stop>>, kept binary)``, a row per document.

    Texts are UTF-8 bytes.  A byte goes when a string of ``length`` bytes
    that covers it also starts anywhere else in any text, its own included;
    matches never cross texts.  ``removed`` are the maximal runs, ``kept`` the
    other bytes.  Null and short texts lose nothing; of exact copies of at
    least ``length`` bytes nothing is kept.  Rows with equal or null keys stay
    rows of their own.
    """
    if length < 2 * PERIOD:
        raise ValueError(f"length must be at least {2 * PERIOD}")
    blocks = ex.text_blocks(docs, key, text)
    size = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    text_bits = ex.bucket_bits(blocks.agg(F.sum(F.size("keys"))).first()[0] or 0)
    cover_bits = ex.bucket_bits(size * len(COVER) // PERIOD)
    bits = ex.bucket_bits(size // 4)

    def texts(block: Block) -> ex.Items:
        return ex.Items(block.text_keys(), text_bits, exact=True)

    def ask_texts(row: dict) -> list[dict]:
        block = Block(row, length)
        items = texts(block)
        at = items.find(block.text_keys())
        first = np.full(len(items.hashes), len(at), np.int64)
        np.minimum.at(first, at, np.arange(len(at)))
        return items.rows(row["block"], ((row["block"] << 16) + first) * 2 + (items.counts > 1))

    def copies(row: dict, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Which texts are the first of their kind, and which have copies."""
        items = texts(block)
        found = ex.read_answers(row["copies"], "<i8")[items.find(block.text_keys())]
        own = (row["block"] << 16) + np.arange(len(found))
        return found >> 1 == own, (found & 1).astype(bool)

    def covers(block: Block) -> tuple[np.ndarray, np.ndarray, ex.Items]:
        at = block.cover(np.ones(len(block.sizes), bool))
        keys = string_keys(block.body, length - PERIOD + 1, at)
        return at, keys, ex.Items(keys, cover_bits, exact=False)

    def ask_covers(row: dict) -> list[dict]:
        items = covers(Block(row, length))[2]
        return items.rows(row["block"], np.minimum(items.counts, 2).astype(np.uint8))

    def suffixes(row: dict, block: Block, first: np.ndarray) -> np.ndarray:
        """Where strings start that may be repeated."""
        at, keys, items = covers(block)
        return block.near(at[items.answers(keys, ex.read_answers(row["covers"], "u1")) > 1], first)

    def ask_suffixes(row: dict) -> list[dict]:
        block = Block(row, length)
        keys = string_keys(block.body, length, suffixes(row, block, copies(row, block)[0]))
        items = ex.Items(keys, bits, exact=True, reuse=True)
        return items.rows(row["block"], np.minimum(items.counts, 2).astype(np.uint8))

    copied = ex.exchange(blocks, ask_texts, _first_and_more, True, "<i8", "<i8", "copies")
    ranked = ex.exchange(blocks, ask_covers, _count, False, "u1", "u1", "covers")
    known = ex.with_answers(blocks, copies=copied, covers=ranked)
    repeats = ex.exchange(known, ask_suffixes, _count, True, "u1", "u1", "suffixes")

    schema = T.StructType([
        T.StructField(key, docs.schema[key].dataType),
        *T.StructType.fromDDL("n_bytes long, removed array<struct<start:long,stop:long>>, kept binary")])
    arrow = to_arrow_schema(schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                block = Block(row, length)
                first, more = copies(row, block)
                at = suffixes(row, block, first)
                keys = string_keys(block.body, length, at)
                items = ex.Items(keys, bits, exact=True)
                at = at[items.answers(keys, ex.read_answers(row["suffixes"], "u1")) > 1]
                del keys, items
                marks = np.zeros(len(block.body) + 1, np.int32)
                np.add.at(marks, at, 1)
                np.add.at(marks, at + length, -1)
                whole = more & (block.sizes >= length)
                np.add.at(marks, block.starts[whole], 1)
                np.add.at(marks, block.stops[whole], -1)
                gone = np.cumsum(marks[:-1], dtype=np.int32) > 0
                rows = []
                for k, a, b in zip(row["keys"], block.starts, block.stops):
                    part = gone[a:b]
                    edges = np.flatnonzero(np.diff(part, prepend=False, append=False)).tolist()
                    rows.append({key: k, "n_bytes": int(b - a), "kept": block.body[a:b][~part].tobytes(),
                                 "removed": [{"start": s, "stop": e} for s, e in zip(edges[::2], edges[1::2])]})
                yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    return ex.with_answers(blocks, copies=copied, covers=ranked, suffixes=repeats).mapInArrow(tidy(cut), schema)
