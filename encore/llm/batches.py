"""Arrow-batched column computation that keeps a table's other columns."""

from __future__ import annotations

import ctypes
import ctypes.util
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def give_back_memory() -> None:
    """Return freed memory to the system.

    Python workers live on between tasks, and what an earlier task freed
    would otherwise count against the executor while later tasks run.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(ctypes.util.find_library("c")), "malloc_trim", None)
    if trim is not None:
        trim(0)


def tidy(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``run`` for ``mapInArrow``, giving memory back when a task ends."""
    @wraps(run)
    def wrapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from run(batches)
        finally:
            give_back_memory()
    return wrapped


def append_columns(df: DataFrame, reads: list[str], schema: str,
                   start: Callable[[], Callable[..., list]]) -> DataFrame:
    """``df`` plus the columns named in ``schema``, computed per Arrow batch.

    ``start()`` runs once per task and returns the function that gets the
    ``reads`` columns as Arrow arrays and returns one list (or array) per new
    column.  An input column whose name equals a new column's (in any case)
    is replaced by it.
    """
    added = T.StructType.fromDDL(schema)
    taken = {f.name.lower() for f in added}
    kept = [f for f in df.schema if f.name.lower() not in taken]
    arrow = to_arrow_schema(added)
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            if batch.num_rows == 0:
                continue
            made = compute(*[batch.column(f"_in{i}") for i in range(len(reads))])
            columns = [x if isinstance(x, pa.Array) else pa.array(x, type=f.type)
                       for x, f in zip(made, arrow)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in range(len(names))] + columns,
                names=names + [f.name for f in arrow])

    source = df.select(*[df[f"`{n}`"] for n in names],
                       *[df[f"`{c}`"].alias(f"_in{i}") for i, c in enumerate(reads)])
    return source.mapInArrow(tidy(run), T.StructType([*kept, *added]))
