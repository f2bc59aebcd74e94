"""Typed dimension tables from the key-to-JSON stores.

Documents are parsed in a step of their own, once per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.json_fields import profile_fields, song_detail_object, year_from_text


def load_user_profiles(user_profiles: DataFrame) -> DataFrame:
    """``(user_id, name, location, user_key)``, one row per profile row."""
    parsed = user_profiles.select("user_id", profile_fields("profile").alias("_p"))
    return parsed.select("user_id", "_p.name", "_p.location", F.col("_p.key").alias("user_key"))


def load_song_details(song_details: DataFrame) -> DataFrame:
    """``(song_id, title, artist_id, artist_name, year, duration)``; year 0 is NULL."""
    parsed = song_details.select("song_id", song_detail_object("details").alias("_d"))
    return parsed.select("song_id", "_d.title", "_d.artist_id", "_d.artist_name",
                         year_from_text(F.col("_d.year")).alias("year"), "_d.duration")
