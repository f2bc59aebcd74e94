"""Pack documents into fixed-length training sequences by harmonic classes.

Class ``k`` holds pieces of at most ``capacity // k`` tokens, and exactly
``k`` of them fill a sequence, so a piece's sequence is known from a counter
alone.  A document longer than its class allows for with little waste is cut
at the class's full length, and the rest is classed again.  Every worker
fills its own sequences; nothing is shuffled and no worker waits for another.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from encore.llm.batches import tidy
from encore.llm.word_tokens import ID_BYTES, WordEncoder

PIECE = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def cut_lengths(n: int, capacity: int, waste: float) -> Iterator[tuple[int, int]]:
    """``(class, length)`` of the pieces that ``n`` tokens are cut into, in order.

    >>> list(cut_lengths(5000, 2048, 0.04))
    [(1, 2048), (1, 2048), (3, 682), (9, 222)]
    """
    while n > 0:
        k = max(1, capacity // n)
        room = capacity // k
        if n > room or room - n <= waste * room:
            length = min(n, room)
        else:
            k += 1
            length = capacity // k
        yield k, length
        n -= length


class SequenceFiller:
    """Gives every piece its sequence and offset; ``take`` and ``rest`` return placed pieces.

    Holds at most one open sequence per class.
    """

    def __init__(self, first_id: int, capacity: int):
        self._next, self._capacity = first_id, capacity
        self._open: dict[int, list[tuple]] = {}

    def _place(self, pieces: list[tuple]) -> list[tuple]:
        placed, offset = [], 0
        for piece in pieces:
            placed.append((*piece, self._next, offset))
            offset += len(piece[3]) // ID_BYTES
        self._next += 1
        return placed

    def take(self, k: int, piece: tuple) -> list[tuple]:
        waiting = self._open.setdefault(k, [])
        waiting.append(piece)
        return self._place(self._open.pop(k)) if len(waiting) == k else []

    def rest(self) -> list[tuple]:
        """The pieces of unfilled sequences, laid end to end and cut anew.

        The last stretch is cut into powers of two, which need no padding.
        """
        left = [p for k in sorted(self._open) for p in self._open[k]]
        total = sum(len(p[3]) for p in left) // ID_BYTES
        sizes = [self._capacity] * (total // self._capacity)
        sizes += [1 << b for b in reversed(range((total % self._capacity).bit_length()))
                  if (total % self._capacity) >> b & 1]
        placed, left = [], left[::-1]
        for size in sizes:
            chosen = []
            while size:
                row, start, doc_tokens, ids = left.pop()
                n = min(size, len(ids) // ID_BYTES)
                chosen.append((row, start, doc_tokens, ids[:n * ID_BYTES]))
                if n * ID_BYTES < len(ids):
                    left.append((row, start + n, doc_tokens, ids[n * ID_BYTES:]))
                size -= n
            placed += self._place(chosen)
        self._open = {}
        return placed


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, key: str = "doc_id",
                   text: str = "text", capacity: int = 2048, waste: float = 0.04) -> DataFrame:
    """Pieces of all documents with their places: ``key`` and the columns of ``PIECE``.

    A document is its text's ids and then ``end_id``; a null or empty text is
    ``end_id`` alone, so every row yields at least one piece, repeated rows
    and null keys included.  ``start`` and ``length`` are the piece's place in
    its document, ``ids`` its tokens (little-endian unsigned 32-bit).
    Sequences hold at most ``capacity`` tokens; a class leaves at most
    ``waste`` of a sequence empty.  An empty table gives no rows.
    """
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType),
                           *T.StructType.fromDDL(PIECE)])
    arrow, end = to_arrow_schema(schema), end_id.to_bytes(ID_BYTES, "little")

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [dict(zip(arrow.names, (row, start, len(ids) // ID_BYTES, ids, n, seq, offset)))
             for row, start, n, ids, seq, offset in rows], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_json)
        filler = SequenceFiller(TaskContext.get().partitionId() << 36, capacity)
        ready: list[tuple] = []
        for batch in batches:
            for row, words in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(words.as_py()) + end
                n = len(ids) // ID_BYTES
                at = 0
                for k, length in cut_lengths(n, capacity, waste):
                    part = ids[at * ID_BYTES:(at + length) * ID_BYTES]
                    ready += filler.take(k, (row, at, n, part))
                    at += length
                if len(ready) >= 4096:
                    yield table(ready)
                    ready = []
        ready += filler.rest()
        if ready:
            yield table(ready)

    return docs.select(key, text).mapInArrow(tidy(run), schema)
