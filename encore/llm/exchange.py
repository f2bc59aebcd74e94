"""Questions about a whole corpus, asked by blocks of text and answered in buckets.

Some text jobs must know, for very many small items (windows, n-grams), how
often each occurs anywhere.  One row per item would cost far more than the
items themselves.  Here a block of documents sorts its items, keeps each once
and sends them as a few packed arrays, one per bucket.  A bucket adds up what
all blocks sent and returns one packed array to each block, in the order in
which the items came.  So an item that a third of the corpus contains reaches
its bucket once per block, and memory is bounded by a block and a bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from encore.llm.batches import tidy
from encore.session import fresh_dir

BLOCK_BYTES = 4 << 20
# Items that a bucket gets on average.
BUCKET_ITEMS = 1 << 20
_LOOKED_UP = 1 << 18

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffles_removed(spark: SparkSession):
    """Shuffle files go as soon as the write that needed them is done."""
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(_CLEANUP) if before is None else spark.conf.set(_CLEANUP, before)


# The folders that ``stored`` made for tables still in use.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, purpose: str, compression: str | None = None) -> DataFrame:
    """``df`` written to the shared folder and read again; a lost executor loses nothing of it."""
    path = fresh_dir(df.sparkSession, purpose)
    with _shuffles_removed(df.sparkSession):
        df.write.parquet(path, compression=compression)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove what ``stored`` wrote for these tables, once every result that reads them is stored too.

    Other tables are left alone.
    """
    for table in tables:
        if path := _folders.pop(table, None):
            session = table.sparkSession
            folder = session._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(session._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


def text_blocks(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``(block, keys, sizes, body)``: about 4 MB of whole texts per row, compressed.

    ``sizes`` are the texts' lengths in bytes; null texts are empty.
    """
    schema = T.StructType([
        T.StructField("block", T.LongType()), T.StructField("keys", T.ArrayType(docs.schema[key].dataType)),
        T.StructField("sizes", T.ArrayType(T.LongType())), T.StructField("body", T.BinaryType())])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, keys, texts, size = TaskContext.get().partitionId() << 24, [], [], 0

        def row() -> pa.RecordBatch:
            body = zstandard.ZstdCompressor(3).compress(b"".join(texts))
            return pa.RecordBatch.from_pylist(
                [{"block": number, "keys": keys, "sizes": [len(t) for t in texts], "body": body}], schema=arrow)

        for batch in batches:
            for k, t in zip(batch.column(0), batch.column(1)):
                keys.append(k.as_py())
                texts.append((t.as_py() or "").encode())
                size += len(texts[-1])
                if size >= BLOCK_BYTES or len(keys) >= 1 << 16:
                    yield row()
                    number, keys, texts, size = number + 1, [], [], 0
        if keys:
            yield row()

    return stored(docs.select(key, text).mapInArrow(tidy(run), schema), "text-blocks")


def unpack(body: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(body)


class Items:
    """A block's items: sorted distinct hashes, shared between 2**bits buckets.

    With ``exact`` an item is told apart by all 64 bits of its hash; without,
    by 32 bits within its bucket, which suffices where a rare false match
    only costs some work.
    """

    def __init__(self, hashes: np.ndarray, bits: int, exact: bool, reuse: bool = False):
        """With ``reuse`` the given array is sorted in place, which saves a copy."""
        if not exact:
            hashes, reuse = hashes >> np.uint64(32 - bits), True
        hashes = hashes if reuse else hashes.copy()
        hashes.sort()
        # As numpy.unique, in about half the memory.
        first = np.ones(len(hashes), bool)
        np.not_equal(hashes[1:], hashes[:-1], out=first[1:])
        self._starts = np.append(np.flatnonzero(first).astype(np.uint32), np.uint32(len(hashes)))
        self.hashes = hashes[first]
        self.bits, self.exact = bits, exact

    def rows(self, block: int, values: np.ndarray) -> list[dict]:
        """What is sent: the items and one value for each, by bucket."""
        names = self.hashes if self.exact else self.hashes.astype(np.uint32)
        # A bucket's items stand together, as the highest bits name the bucket.
        width = 64 - self.bits if self.exact else 32
        firsts = np.arange(1, 1 << self.bits, dtype=np.uint64) << np.uint64(width) if self.bits else []
        edges = [0, *np.searchsorted(self.hashes, firsts).tolist(), len(self.hashes)]
        return [{"bucket": bucket, "block": block, "items": names[a:b].tobytes(),
                 "sent": zstandard.compress(values[a:b].tobytes(), 1)}
                for bucket, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self._starts)

    def answers(self, hashes: np.ndarray, answers: np.ndarray) -> np.ndarray:
        """The answer for each of the given hashes, looked up a part at a time."""
        out = np.empty(len(hashes), answers.dtype)
        for at in range(0, len(hashes), _LOOKED_UP):
            out[at:at + _LOOKED_UP] = answers[self.find(hashes[at:at + _LOOKED_UP])]
        return out

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Where the given hashes of this block stand among its items."""
        return np.searchsorted(self.hashes, hashes if self.exact else hashes >> np.uint64(32 - self.bits))


ASKED = "bucket long, block long, items binary, sent binary"


def bucket_bits(items: int) -> int:
    return max(0, (items // BUCKET_ITEMS)).bit_length()


def exchange(blocks: DataFrame, ask: Callable[[dict], list[dict]], combine: Callable,
             exact: bool, sent: str, reply: str, purpose: str) -> DataFrame:
    """``(block, reply)``: for each block, the answers to what ``ask`` sends, in item order.

    ``combine(values, starts)`` reduces the values of equal items, which
    stand together from each of ``starts``.  ``sent`` and ``reply`` are the
    values' numpy types.
    """
    asked_schema = to_arrow_schema(T.StructType.fromDDL(ASKED))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                rows = ask(batch.slice(i, 1).to_pylist()[0])
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=asked_schema)

    def answer(table: pa.Table) -> pa.Table:
        names = [np.frombuffer(x.as_py(), "<u8" if exact else "<u4") for x in table["items"]]
        values = np.concatenate([np.frombuffer(unpack(x.as_py()), sent) for x in table["sent"]])
        joined = np.concatenate(names)
        order = np.argsort(joined, kind="stable")
        joined = joined[order]
        starts = np.flatnonzero(np.concatenate([[True], joined[1:] != joined[:-1]]))
        totals = combine(values[order], starts).astype(reply)
        back = np.empty(len(order), reply)
        back[order] = np.repeat(totals, np.diff(np.append(starts, len(order))))
        parts = np.split(back, np.cumsum([len(n) for n in names])[:-1])
        return pa.table({"block": table["block"], "bucket": table["bucket"],
                         "answer": pa.array([zstandard.compress(p.tobytes(), 1) for p in parts], pa.binary())})

    answers = (blocks.mapInArrow(tidy(send), ASKED).groupBy("bucket")
               .applyInArrow(answer, "block long, bucket long, answer binary"))
    return stored(answers, purpose)


def with_answers(blocks: DataFrame, **answers: DataFrame) -> DataFrame:
    """``blocks`` plus, for each exchange, its answers as an array in bucket order."""
    for name, rows in answers.items():
        grouped = rows.groupBy("block").agg(
            F.sort_array(F.collect_list(F.struct("bucket", "answer"))).alias(name))
        blocks = blocks.join(grouped, "block", "left")
    return blocks


def read_answers(parts: list[dict] | None, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(unpack(p["answer"]) for p in parts or ()), dtype)
