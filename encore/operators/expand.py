"""Expansion of play counts into single timed play events."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The event-time range of expanded plays: [2015-01-01 00:01, 2016-01-30 23:59) UTC.
EXPAND_START = int(datetime(2015, 1, 1, 0, 1, tzinfo=timezone.utc).timestamp())
EXPAND_END = int(datetime(2016, 1, 30, 23, 59, tzinfo=timezone.utc).timestamp())


def seeded_uniform(seed: int, lo: int, hi: int, *parts: str):
    """A reproducible integer in ``[lo, hi)`` from an MD5 of the seed and key columns.

    The first 12 hex digits (48 bits) of the digest are reduced modulo the
    range; the result depends only on the values, not on partitioning.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[F.col(p).cast("string") for p in parts])
    h = F.conv(F.substring(F.md5(text), 1, 12), 16, 10).cast("bigint")
    return (F.lit(lo) + F.pmod(h, F.lit(hi - lo))).cast("bigint")


def expand_play_counts(counts: DataFrame, start: int = EXPAND_START, end: int = EXPAND_END,
                       seed: int = 0, line_col: str | None = None) -> DataFrame:
    """``(user_id, song_id, play_count)`` -> one ``(user_id, song_id, req_time)`` per play.

    Counts of 0 or NULL give nothing.  A line's plays are told apart by their
    ordinal (and by ``line_col`` when given), so each gets its own time.
    """
    if end <= start:
        raise ValueError("end must be after start")
    keys = [line_col] if line_col else []
    rows = (counts.where(F.col("play_count") > 0)
            .select(*keys, "user_id", "song_id",
                    F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("play_count")))
                    .alias("_i")))
    return rows.select("user_id", "song_id",
                       seeded_uniform(seed, start, end, *keys, "user_id", "song_id", "_i")
                       .alias("req_time"))
