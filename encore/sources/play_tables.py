"""The keyed play tables: by time, by user and by song.

Each table is stored partitioned by its source (a log day, or a stream batch)
so that a rerun rewrites exactly that partition; readers resolve each key
across partitions with an order-independent rule.

* by time, key ``(req_time, user_id)``: one song per user and second;
* by user, key ``(user_id, req_time)``: the same rows, laid out by user;
* by song, key ``(song_id, req_time, user_id)``: every distinct play.

A daily log holds no arrival order within a second, so the batch rule keeps
the highest song id of a key.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.sources.sinks import replace_days


def backfill_tables(play_log: DataFrame, path: str, days: Iterable[str] | None = None) -> str:
    """Write the chosen log days into the three tables under ``path``.

    Loading a day again replaces that day's partitions; other days stay.
    Within a day each table is sorted by its key.
    """
    if days is None:
        loaded = {r[0] for r in play_log.select("log_date").distinct().collect()}
    else:
        loaded = {date.fromisoformat(str(d)) for d in days}
    rows = play_log.where(F.col("song_id").isNotNull())
    if days is not None:
        rows = rows.where(F.col("log_date").isin(sorted(loaded)))
    by_time = rows.groupBy("log_date", "req_time", "user_id").agg(
        F.max("song_id").alias("song_id"))
    replace_days(by_time, f"{path}/by_time", loaded, sort=["req_time", "user_id"])
    replace_days(by_time.select("log_date", "user_id", "req_time", "song_id"),
                 f"{path}/by_user", loaded, sort=["user_id", "req_time"])
    by_song = rows.select("log_date", "song_id", "req_time", "user_id").distinct()
    replace_days(by_song, f"{path}/by_song", loaded, sort=["song_id", "req_time", "user_id"])
    return path


def read_play_tables(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The three tables with each key resolved across day partitions."""
    by_time = (spark.read.parquet(f"{path}/by_time")
               .groupBy("req_time", "user_id").agg(F.max("song_id").alias("song_id")))
    by_user = (spark.read.parquet(f"{path}/by_user")
               .groupBy("user_id", "req_time").agg(F.max("song_id").alias("song_id")))
    by_song = (spark.read.parquet(f"{path}/by_song")
               .select("song_id", "req_time", "user_id").distinct())
    return {"by_time": by_time.select("req_time", "user_id", "song_id"),
            "by_user": by_user, "by_song": by_song}
