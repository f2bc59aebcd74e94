"""Data preparation jobs: id maps, encoded counts, the song catalog and expanded plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import expand, ids, tracks
from encore.schemas import CATALOG_COLUMNS
from encore.session import fresh_dir
from encore.sources.sinks import write_delimited
from encore.tables import read_table


def _maps(spark: SparkSession, root: str):
    user_map = read_table(spark, root, "user_key_ids").select("user_key", "user_id")
    song_map = read_table(spark, root, "song_key_ids").select("song_key", "song_id")
    return user_map, song_map


def assign_dense_ids(spark: SparkSession, root: str) -> DataFrame:
    """Song keys of the taste triplets numbered 1..n in order of first appearance."""
    triplets = read_table(spark, root, "taste_triplets")
    return ids.assign_dense_ids(triplets, "song_key", "line_no", "song_id")


ASSIGN_DENSE_IDS_SQL = """
SELECT song_key, row_number() OVER (ORDER BY min(line_no)) AS song_id
FROM taste_triplets GROUP BY song_key"""


def encode_taste_triplets(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Build user and song id maps by first appearance and encode every triplet line.

    Writes the user map and the song map as headerless ``id,key`` text and the
    encoded counts as ``user,song,count`` text in line order.
    """
    triplets = read_table(spark, root, "taste_triplets")
    users = ids.assign_dense_ids(triplets, "user_key", "line_no", "user_id")
    songs = ids.assign_dense_ids(triplets, "song_key", "line_no", "song_id")
    encoded = ids.encode_triplets(triplets, users, songs).select(
        "line_no", "user_id", "song_id", "play_count")
    out = output or fresh_dir(spark, "encoded_triplets")
    write_delimited(users, f"{out}/user_ids", ["user_id", "user_key"])
    write_delimited(songs, f"{out}/song_ids", ["song_id", "song_key"])
    write_delimited(encoded.orderBy("line_no"), f"{out}/counts",
                    ["user_id", "song_id", "play_count"])
    return encoded


ENCODE_TASTE_TRIPLETS_SQL = """
WITH u AS (SELECT user_key, row_number() OVER (ORDER BY min(line_no)) AS user_id
           FROM taste_triplets GROUP BY user_key),
     s AS (SELECT song_key, row_number() OVER (ORDER BY min(line_no)) AS song_id
           FROM taste_triplets GROUP BY song_key)
SELECT t.line_no, u.user_id, s.song_id, t.play_count
FROM taste_triplets t JOIN u USING (user_key) JOIN s USING (song_key)"""


def encode_triplets(spark: SparkSession, root: str) -> DataFrame:
    """Taste triplets with keys replaced by the ids of the existing maps (exact match)."""
    user_map, song_map = _maps(spark, root)
    return ids.encode_triplets(read_table(spark, root, "taste_triplets"), user_map,
                               song_map).select("line_no", "user_id", "song_id", "play_count")


ENCODE_TRIPLETS_SQL = """
SELECT t.line_no, u.user_id, s.song_id, t.play_count
FROM taste_triplets t JOIN user_key_ids u USING (user_key) JOIN song_key_ids s USING (song_key)"""


def _extended_song_map(spark: SparkSession, root: str) -> DataFrame:
    song_map = read_table(spark, root, "song_key_ids").select("song_key", "song_id")
    track_keys = read_table(spark, root, "track_records").select("song_key")
    return ids.extend_id_map(song_map, track_keys, "song_key", "song_id")


def extend_id_map(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The song id map extended by the keys of new track records; written as ``id,key``."""
    extended = _extended_song_map(spark, root).checkpoint()
    write_delimited(extended, output or fresh_dir(spark, "song_ids"), ["song_id", "song_key"])
    return extended


_EXTENDED_MAP_SQL = """ext AS (
  SELECT song_key, song_id FROM song_key_ids
  UNION ALL
  SELECT song_key, (SELECT max(song_id) FROM song_key_ids)
                   + row_number() OVER (ORDER BY song_key) AS song_id
  FROM (SELECT DISTINCT song_key FROM track_records
        WHERE song_key NOT IN (SELECT song_key FROM song_key_ids))
)"""

EXTEND_ID_MAP_SQL = "WITH " + _EXTENDED_MAP_SQL + "\nSELECT song_key, song_id FROM ext"


def extract_song_catalog(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The song catalog from wide track records, with numeric ids, exported pipe-separated.

    Writes the extended song id map (``id,key``) and the catalog (``|``-separated,
    fields holding ``|`` quoted) under the output folder.
    """
    out = output or fresh_dir(spark, "catalog")
    extended = _extended_song_map(spark, root).checkpoint()
    catalog = tracks.extract_song_catalog(read_table(spark, root, "track_records"), extended)
    write_delimited(extended, f"{out}/song_ids", ["song_id", "song_key"])
    write_delimited(catalog, f"{out}/catalog", list(CATALOG_COLUMNS), sep="|")
    return catalog


EXTRACT_SONG_CATALOG_SQL = "WITH " + _EXTENDED_MAP_SQL + """
SELECT e.song_id, t.song_key, t.title, t.track_id, t.artist_id, t.artist_name,
       CASE WHEN lower(CAST(t.duration AS VARCHAR)) LIKE '%nan' THEN NULL ELSE t.duration END AS duration,
       t.year, t.artist_location,
       CASE WHEN lower(CAST(t.artist_familiarity AS VARCHAR)) LIKE '%nan' THEN NULL ELSE t.artist_familiarity END
         AS artist_familiarity,
       CASE WHEN lower(CAST(t.artist_hotttnesss AS VARCHAR)) LIKE '%nan' THEN NULL ELSE t.artist_hotttnesss END
         AS artist_hotttnesss,
       CASE WHEN lower(CAST(t.loudness AS VARCHAR)) LIKE '%nan' THEN NULL ELSE t.loudness END AS loudness
FROM track_records t LEFT JOIN ext e USING (song_key)"""


def expand_play_counts(spark: SparkSession, root: str, seed: int = 0,
                       output: str | None = None) -> DataFrame:
    """Encoded play counts expanded into single plays with reproducible times.

    Writes plays-by-user (``user_id,req_time,song_id``) and plays-by-song
    (``song_id,req_time,user_id``) text under the output folder.
    """
    user_map, song_map = _maps(spark, root)
    counts = ids.encode_triplets(read_table(spark, root, "taste_triplets"), user_map, song_map)
    plays = expand.expand_play_counts(counts, seed=seed, line_col="line_no")
    out = output or fresh_dir(spark, "expanded_plays")
    write_delimited(plays, f"{out}/plays_by_user", ["user_id", "req_time", "song_id"])
    write_delimited(plays, f"{out}/plays_by_song", ["song_id", "req_time", "user_id"])
    return spark.read.text(f"{out}/plays_by_user").select(
        F.split("value", ",")[0].cast("bigint").alias("user_id"),
        F.split("value", ",")[2].cast("bigint").alias("song_id"),
        F.split("value", ",")[1].cast("bigint").alias("req_time"))
