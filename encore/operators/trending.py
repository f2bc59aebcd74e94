"""Most played songs: all time, per day, and each user's latest plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.days import utc_day_of_seconds

from encore.functions.ranking import top_k_per_group
from encore.operators.parts import in_parts

TOP_K = 10


def song_play_counts(plays: DataFrame) -> DataFrame:
    """Rows per song, repeats counted (partial counts per task before the shuffle)."""
    return plays.groupBy("song_id").agg(F.count("*").alias("play_count"))


def top_songs(song_counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k songs with most plays, ties to the lower id, ranked 1..k.

    ``orderBy().limit()`` is a ``TakeOrderedAndProject``: each task keeps its
    own k best and only those reach the final merge.  Ranks are numbered on
    the k survivors.
    """
    best = song_counts.orderBy(F.desc("play_count"), F.asc("song_id")).limit(k)
    return best.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("play_count"), F.asc("song_id"))))


def trending_songs(song_counts: DataFrame, songs: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k most played songs with details (details joined to the k rows only)."""
    return (top_songs(song_counts, k)
            .join(songs.select("song_id", "title", "artist_name", "year"), "song_id", "left")
            .select("rank", "song_id", "play_count", "title", "artist_name", "year"))


def daily_trending(plays: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per UTC day of play time, the k most played songs."""
    day = utc_day_of_seconds(F.col("req_time")).alias("day")
    counts = plays.groupBy(day, "song_id").agg(F.count("*").alias("play_count"))
    return (top_k_per_group(counts, ["day"], [F.desc("play_count"), F.asc("song_id")], k)
            .select("day", "rank", "song_id", "play_count"))


def recent_songs(plays: DataFrame, as_of: int, k: int = TOP_K) -> DataFrame:
    """Each user's k latest plays strictly before ``as_of`` (no lower bound)."""
    before = plays.where(F.col("req_time") < as_of)
    return (top_k_per_group(before, ["user_id"], [F.desc("req_time"), F.asc("song_id")], k)
            .select("user_id", "rank", "req_time", "song_id"))


def song_discovery_daily(plays: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per UTC day, the k songs that gained the most first-time listeners.

    A user discovers a song on the day of their first play of it.  Plays are
    dealt by both, so neither a hot song nor a busy user falls to one task.
    """
    plays = in_parts(plays.select("user_id", "song_id", "req_time"), "user_id", "song_id")
    firsts = plays.groupBy("user_id", "song_id").agg(F.min("req_time").alias("_first"))
    per_day = (firsts.groupBy(utc_day_of_seconds(F.col("_first")).alias("day"), "song_id")
               .agg(F.count("*").alias("new_listeners")))
    return (top_k_per_group(per_day, ["day"], [F.desc("new_listeners"), F.asc("song_id")], k)
            .select("day", "rank", "song_id", "new_listeners"))
