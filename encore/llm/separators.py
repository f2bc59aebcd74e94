"""Document lengths of flat token files that have no index.

A flat file is a run of token ids in which an end-of-document id follows
every document.  Files are read as fixed-size blocks; each block is searched
on its own, and a prefix scan over the blocks' summaries carries document
numbers and half-read documents across block boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Blocks per group of the two-level scan: no task orders more summaries than this.
GROUP = 4096


def _search(end_id: int, dtype: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, block, ids in zip(*[c.to_pylist() for c in batch.columns]):
                tokens = np.frombuffer(ids or b"", dtype)
                ends = np.flatnonzero(tokens == end_id)
                yield pa.RecordBatch.from_pydict({
                    "file": pa.array([file], pa.string()),
                    "block": pa.array([block], pa.int64()),
                    "tokens": pa.array([len(tokens)], pa.int64()),
                    "ends": pa.array([ends], pa.list_(pa.int64()))})
    return run


def separator_scan(blocks: DataFrame, end_id: int, dtype: str = "<u2", file: str = "file",
                   block: str = "block", ids: str = "ids") -> DataFrame:
    """``(file, doc_no, start, n_tokens)``: every document of every file.

    ``blocks`` has a file's name, the block's number in it and the block's
    bytes.  ``doc_no`` counts a file's documents from 0 in file order,
    ``start`` is the position of its first token, and ``n_tokens`` includes
    the end id.  Tokens after a file's last end id are a document without an
    end and are reported as one.  Null or empty blocks hold no tokens; blocks
    without a file name belong to one file of their own (null).  A block
    number must not repeat within a file.
    """
    found = (blocks.select(F.col(file).cast("string").alias("file"),
                           F.col(block).cast("long").alias("block"), F.col(ids).alias("ids"))
             .mapInArrow(_search(end_id, dtype),
                         "file string, block long, tokens long, ends array<long>"))
    summary = found.select(
        "file", "block", "tokens", "ends", F.size("ends").cast("long").alias("_n"),
        F.floor(F.col("block") / GROUP).alias("_group"))
    # Up to and without a row: tokens, documents, and where the last end before it lies.
    inner = Window.partitionBy("file", "_group").orderBy("block")
    before = inner.rowsBetween(Window.unboundedPreceding, -1)
    local = (summary
             .withColumn("_at", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
             .withColumn("_docs", F.coalesce(F.sum("_n").over(before), F.lit(0)))
             .withColumn("_last", F.when(F.col("_n") > 0, F.col("_at") + F.try_element_at("ends", F.lit(-1))))
             .withColumn("_open", F.max("_last").over(before)))
    groups = (local.groupBy("file", "_group")
              .agg(F.sum("tokens").alias("_tokens"), F.sum("_n").alias("_sum"),
                   F.max("_last").alias("_end"), F.max("block").alias("_top")))
    earlier = (Window.partitionBy("file").orderBy("_group")
               .rowsBetween(Window.unboundedPreceding, -1))
    groups = (groups
              .withColumn("_at0", F.coalesce(F.sum("_tokens").over(earlier), F.lit(0)))
              .withColumn("_docs0", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))
              .withColumn("_open0", F.max(F.col("_at0") + F.col("_end")).over(earlier))
              .withColumn("_final", F.row_number().over(
                  Window.partitionBy("file").orderBy(F.desc("_group"))) == 1)
              .select(F.col("file").alias("_f"), F.col("_group").alias("_g"),
                      "_at0", "_docs0", "_open0", "_top", "_final"))
    placed = local.join(groups, F.col("file").eqNullSafe(F.col("_f"))
                        & F.col("_group").eqNullSafe(F.col("_g")))
    at = F.col("_at0") + F.col("_at")
    is_last = F.col("_final") & (F.col("block") == F.col("_top"))
    stops = F.transform("ends", lambda e: e + at + 1)
    total = at + F.col("tokens")
    first = F.coalesce(F.col("_at0") + F.col("_open"), F.col("_open0"), F.lit(-1)) + 1
    stops = F.when(is_last & (F.coalesce(F.try_element_at(stops, F.lit(-1)), first) < total),
                   F.concat(stops, F.array(total))).otherwise(stops)
    return (placed.select("file", (F.col("_docs0") + F.col("_docs")).alias("_doc0"),
                          first.alias("_first"), stops.alias("_stops"))
            .select("file", "_doc0", "_first", "_stops", F.posexplode("_stops").alias("_i", "_stop"))
            .withColumn("start", F.when(F.col("_i") == 0, F.col("_first"))
                        .otherwise(F.expr("_stops[_i - 1]")))
            .select("file", (F.col("_doc0") + F.col("_i")).alias("doc_no"), "start",
                    (F.col("_stop") - F.col("start")).alias("n_tokens")))
