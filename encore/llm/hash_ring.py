"""Shards from a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many arcs of the ring and has room for its exact share of
the rows.  Rows are taken in ring order; one whose shard is full goes on
clockwise to the next shard with room.  The ring is divided into a fixed
number of cells.  Counts per cell suffice to know where each cell's rows go,
so the walk around the ring runs over a table of fixed size, whatever the
number of rows.
"""

from __future__ import annotations

from bisect import bisect_left
from hashlib import blake2b

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELLS = 1 << 16


def cell_owners(shards: int, virtual_nodes: int) -> list[int]:
    """The shard that owns each cell: that of the next virtual node clockwise."""
    nodes = sorted(
        (int.from_bytes(blake2b(f"{s}/{v}".encode(), digest_size=8).digest()) % CELLS, s)
        for s in range(shards) for v in range(virtual_nodes))
    spots = [spot for spot, _ in nodes]
    return [nodes[bisect_left(spots, cell) % len(nodes)][1] for cell in range(CELLS)]


def place_cells(counts: dict[int, int], owners: list[int],
                shards: int) -> list[tuple[int, int, int, int, int]]:
    """``(cell, after, upto, shard, slot)``: where the cell's rows ``after + 1 .. upto`` go.

    ``slot`` is the first of them in the shard.  The shards' rooms add up to
    the number of rows and differ by at most one, so every row finds one.
    """
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used, parts = [0] * shards, []
    for cell in sorted(counts):
        done, at = 0, cell
        while done < counts[cell]:
            shard = owners[at % CELLS]
            taken = min(counts[cell] - done, room[shard] - used[shard])
            if taken:
                parts.append((cell, done, done + taken, shard, used[shard]))
                used[shard] += taken
                done += taken
            at += 1
    return parts


def assign_shards(df: DataFrame, keys: list[str], shards: int = 16,
                  virtual_nodes: int = 128) -> DataFrame:
    """``df`` plus ``shard`` (0 to ``shards - 1``) and ``slot`` (0, 1, ... in the shard).

    Shards' row counts differ by at most one.  A row's place on the ring
    depends on its ``keys`` alone, so when rows or shards are added most rows
    stay where they were.  Null keys count as a value; name enough columns
    that no value of them is shared by many rows.  Columns named ``shard`` or
    ``slot`` are replaced.  An empty table stays empty.
    """
    place = F.xxhash64(*[F.col(f"`{k}`") for k in keys])
    placed = (df.drop("shard", "slot").withColumn("_place", place)
              .withColumn("_cell", F.pmod("_place", F.lit(CELLS)).cast("int")))
    # At most one row per cell reaches the driver, and at most two per cell go back.
    counts = {r["_cell"]: r["count"] for r in placed.groupBy("_cell").count().collect()}
    parts = df.sparkSession.createDataFrame(
        place_cells(counts, cell_owners(shards, virtual_nodes), shards),
        "_c int, _after long, _upto long, shard int, _slot long")
    nth = F.row_number().over(Window.partitionBy("_cell").orderBy("_place", *keys))
    ranked = placed.withColumn("_nth", nth)
    return (ranked.join(F.broadcast(parts), (F.col("_cell") == F.col("_c"))
                        & (F.col("_nth") > F.col("_after")) & (F.col("_nth") <= F.col("_upto")))
            .withColumn("slot", F.col("_slot") + F.col("_nth") - F.col("_after") - 1)
            .drop("_place", "_cell", "_nth", "_c", "_after", "_upto", "_slot"))
