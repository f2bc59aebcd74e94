"""Listeners of songs over any period of days, from one small stored summary per day and song."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2**14 registers: a standard error of 0.8 %, so that 5 % is six times as much.
LOG_REGISTERS = 14


def daily_listener_sketches(plays: DataFrame) -> DataFrame:
    """``(log_date, song_id, listeners binary)``: a sketch of each song's users of each day.

    The sketch depends only on the set of users, so repeated rows and storing
    a day again change nothing.
    """
    return plays.groupBy("log_date", "song_id").agg(
        F.hll_sketch_agg("user_id", F.lit(LOG_REGISTERS)).alias("listeners"))


def song_listeners_by_period(sketches: DataFrame, periods: Sequence[tuple[str, str]]) -> DataFrame:
    """Estimated distinct listeners per period ``(first date, last date)`` and song; periods may overlap."""
    day = F.col("log_date")
    spans = F.array(*[F.when(day.between(F.lit(a).cast("date"), F.lit(b).cast("date")),
                             F.struct(F.lit(a).cast("date").alias("first_date"),
                                      F.lit(b).cast("date").alias("last_date"))) for a, b in periods])
    return (sketches.withColumn("_p", F.explode(F.array_compact(spans)))
            .groupBy("_p.first_date", "_p.last_date", "song_id")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("listeners")).alias("est_listeners")))
