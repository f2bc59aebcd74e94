"""Exact per-day, per-song, per-user and per-artist statistics of the play log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.days import utc_midnight_seconds
from encore.operators.parts import number_of_parts
from encore.operators.skew import salted_join


def daily_listening_summary(play_log: DataFrame) -> DataFrame:
    """Per log day: plays, listeners, songs, late rows, songless rows and repeated rows.

    Rows are dealt by day and user, collapsed to distinct rows with their copy
    count, and summed up per user; the day figures are then sums over users.
    Songs are counted apart, dealt by day and song.
    """
    parts = number_of_parts(play_log)
    rows = (play_log.repartition(parts, "log_date", "user_id")
            .groupBy("log_date", "req_time", "user_id", "song_id").agg(F.count("*").alias("_copies")))
    day_start = utc_midnight_seconds(F.col("log_date"))
    users = rows.groupBy("log_date", "user_id").agg(
        F.sum("_copies").alias("_plays"), F.count("*").alias("_rows"),
        F.sum(F.when(F.col("req_time") < day_start, F.col("_copies")).otherwise(0)).alias("_late"),
        F.sum(F.when(F.col("song_id").isNull(), F.col("_copies")).otherwise(0)).alias("_songless"))
    songs = (play_log.select(F.col("log_date").alias("_day"), "song_id").repartition(parts, "_day", "song_id")
             .distinct().groupBy("_day").agg(F.count("song_id").alias("songs")))
    days = users.groupBy("log_date").agg(
        F.sum("_plays").alias("plays"), F.count("user_id").alias("listeners"), F.sum("_late").alias("late_plays"),
        F.sum("_songless").alias("null_songs"), (F.sum("_plays") - F.sum("_rows")).alias("repeated_rows"))
    return (days.join(songs, F.col("log_date").eqNullSafe(F.col("_day")))
            .select("log_date", "plays", "listeners", "songs", "late_plays", "null_songs", "repeated_rows"))


def user_song_counts(plays: DataFrame) -> DataFrame:
    """Per (user, song): play count and first and last play time."""
    return plays.groupBy("user_id", "song_id").agg(
        F.count("*").alias("play_count"), F.min("req_time").alias("first_play"),
        F.max("req_time").alias("last_play"))


def song_listener_reach(plays: DataFrame) -> DataFrame:
    """Per song: distinct listeners and plays.

    Pre-aggregated per (song, user) first, so a hot song reaches the final
    per-song step as one row per listener, combined map-side again.
    """
    per_listener = plays.groupBy("song_id", "user_id").agg(F.count("*").alias("_plays"))
    return per_listener.groupBy("song_id").agg(
        F.count("*").alias("listeners"), F.sum("_plays").alias("plays"))


def artist_play_counts(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Per artist: plays, distinct listeners, distinct played songs and a display name.

    Plays and songs are summed up from one row per song.  Only the listeners
    need every play with its artist; they are dealt by artist and user.
    """
    parts = number_of_parts(plays)
    known = songs.where(F.col("artist_id").isNotNull()).select("song_id", "artist_id", "artist_name")
    totals = (plays.groupBy("song_id").agg(F.count("*").alias("_plays")).join(known, "song_id")
              .groupBy("artist_id").agg(F.min("artist_name").alias("artist_name"), F.sum("_plays").alias("plays"),
                                        F.count_distinct("song_id").alias("songs")))
    heard = salted_join(plays.select("song_id", "user_id"), known.select("song_id", "artist_id"), ["song_id"],
                        spread_by="user_id", parts=parts)
    listeners = (heard.select("artist_id", "user_id").repartition(parts, "artist_id", "user_id").distinct()
                 .groupBy("artist_id").agg(F.count("user_id").alias("listeners")))
    return totals.join(listeners, "artist_id").select("artist_id", "artist_name", "plays", "listeners", "songs")


def lapsed_listeners(plays: DataFrame, as_of: int, lookback: int, quiet: int) -> DataFrame:
    """Users with plays in ``[as_of - lookback, as_of]`` but none in its last ``quiet`` seconds.

    One aggregate per user over the window: the latest play decides the
    lapse, so no anti-join is needed.
    """
    window = plays.where(F.col("req_time").between(as_of - lookback, as_of))
    per_user = window.groupBy("user_id").agg(
        F.max("req_time").alias("last_req_time"), F.count("*").alias("plays"),
        F.count_distinct("song_id").alias("songs"))
    return per_user.where(F.col("last_req_time") < as_of - quiet)
