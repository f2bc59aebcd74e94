"""Access to the stored tables of a dataset folder (one Parquet file per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "play_log", "play_messages", "follows", "relevance_runs", "user_profiles",
    "user_key_ids", "song_key_ids", "song_details", "taste_triplets",
    "track_records", "artist_places", "location_updates",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table; Catalyst prunes columns and pushes filters to the scan."""
    return spark.read.parquet(table_path(root, name))
