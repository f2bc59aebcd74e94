"""Trailing time windows over plays and the filters built on them.

Batch jobs include both ends of a window; serving queries exclude both.  The
bounds are literals, so the range predicate reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Five weeks in seconds: the trailing window of the batch and serving jobs.
FIVE_WEEKS = 3_024_000
ONE_HOUR = 3_600
ONE_DAY = 86_400


def filter_time_window(df: DataFrame, as_of: int, lookback: int = FIVE_WEEKS,
                       closed: bool = True, col: str = "req_time") -> DataFrame:
    """Rows with ``as_of - lookback <= col <= as_of`` (closed) or strict bounds (open)."""
    lo, hi = as_of - lookback, as_of
    c = F.col(col)
    cond = c.between(lo, hi) if closed else (c > lo) & (c < hi)
    return df.where(cond)


def window_plays(play_log: DataFrame, as_of: int, lookback: int = FIVE_WEEKS,
                 closed: bool = True) -> DataFrame:
    """Plays (rows with a song) of a trailing window, kept whole with repeats."""
    return filter_time_window(play_log.where(F.col("song_id").isNotNull()),
                              as_of, lookback, closed)


def plays_by_user(plays: DataFrame, users: DataFrame) -> DataFrame:
    """The plays of the given users; a semi-join keeps each play once."""
    return plays.join(users.select("user_id"), "user_id", "left_semi")


def plays_by_song(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """The plays of the given songs; a semi-join keeps each play once."""
    return plays.join(songs.select("song_id"), "song_id", "left_semi")


def active_users(plays: DataFrame) -> DataFrame:
    """Users with a play, with their latest play time (partial aggregation per task)."""
    return plays.groupBy("user_id").agg(F.max("req_time").alias("last_req_time"))
