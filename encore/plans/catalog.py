"""Jobs over the dimension stores, artist places and per-song / per-day statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import catalog, stats, trending
from encore.plans.common import PARAMS_SQL, dataset_as_of
from encore.plans.listening import _SONGS_SQL
from encore.plans.social import _USERS_SQL
from encore.sources.dimensions import load_song_details as song_dims
from encore.sources.dimensions import load_user_profiles as user_dims
from encore.tables import read_table


def _plays(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "play_log").where(F.col("song_id").isNotNull())


def _songs(spark: SparkSession, root: str) -> DataFrame:
    return song_dims(read_table(spark, root, "song_details"))


def _users(spark: SparkSession, root: str) -> DataFrame:
    return user_dims(read_table(spark, root, "user_profiles"))


def load_user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """The typed users table from the key-to-JSON profile store."""
    return _users(spark, root)


LOAD_USER_PROFILES_SQL = "WITH " + _USERS_SQL + """
SELECT user_id, name, location, user_key FROM users"""


def load_song_details(spark: SparkSession, root: str) -> DataFrame:
    """The typed songs table from the key-to-JSON detail store."""
    return _songs(spark, root)


LOAD_SONG_DETAILS_SQL = "WITH " + _SONGS_SQL + """,
dur AS (
  SELECT song_id,
         CASE WHEN json_valid(details)
              THEN TRY_CAST(json_extract(details, '$.duration') AS DOUBLE) END AS duration
  FROM song_details
)
SELECT s.song_id, s.title, s.artist_id, s.artist_name, s.year, d.duration
FROM songs s JOIN dur d USING (song_id)"""


def enrich_songs(spark: SparkSession, root: str) -> DataFrame:
    """Every played song with its details; unknown songs keep NULL details."""
    played = _plays(spark, root).select("song_id").distinct()
    return catalog.enrich_songs(played, _songs(spark, root)).select(
        "song_id", "title", "artist_name", "year")


ENRICH_SONGS_SQL = "WITH " + _SONGS_SQL + """
SELECT p.song_id, s.title, s.artist_name, s.year
FROM (SELECT DISTINCT song_id FROM play_log WHERE song_id IS NOT NULL) p
LEFT JOIN songs s USING (song_id)"""


def enrich_users(spark: SparkSession, root: str) -> DataFrame:
    """Every user of the play log with name and location; users without a profile keep NULLs."""
    seen = read_table(spark, root, "play_log").select("user_id").distinct()
    return catalog.enrich_users(seen, _users(spark, root)).select("user_id", "name", "location")


ENRICH_USERS_SQL = "WITH " + _USERS_SQL + """
SELECT p.user_id, u.name, u.location
FROM (SELECT DISTINCT user_id FROM play_log) p LEFT JOIN users u USING (user_id)"""


def resolve_user_names(spark: SparkSession, root: str) -> DataFrame:
    """Each exact user name resolved to its lowest user id, with how many users share it."""
    return catalog.resolve_user_names(_users(spark, root))


RESOLVE_USER_NAMES_SQL = "WITH " + _USERS_SQL + """
SELECT name, min(user_id) AS user_id, count(*) AS users_with_name
FROM users WHERE name IS NOT NULL GROUP BY name"""


def build_location_index(spark: SparkSession, root: str) -> DataFrame:
    """Each exact place string with its artists' ids, ascending."""
    return catalog.build_location_index(read_table(spark, root, "artist_places"))


_INDEX_SQL = """idx AS (
  SELECT DISTINCT location, artist_id FROM artist_places
  WHERE location IS NOT NULL AND trim(location) <> ''
)"""

BUILD_LOCATION_INDEX_SQL = "WITH " + _INDEX_SQL + """
SELECT location, list(artist_id ORDER BY artist_id) AS artist_ids FROM idx GROUP BY location"""


def local_artists(spark: SparkSession, root: str) -> DataFrame:
    """For each user, the first ten artists listed for the user's own place."""
    return catalog.local_artists(_users(spark, root), read_table(spark, root, "artist_places"))


_LOCAL_TAIL_SQL = """,
first10 AS (
  SELECT * FROM (
    SELECT location, artist_id,
           row_number() OVER (PARTITION BY location ORDER BY artist_id) AS rank FROM idx)
  WHERE rank <= 10
),
names AS (SELECT artist_id, min(artist_name) AS artist_name FROM artist_places GROUP BY 1)
SELECT u.user_id, f.rank, f.artist_id, n.artist_name
FROM cur_loc u JOIN first10 f ON f.location = u.location
LEFT JOIN names n ON n.artist_id = f.artist_id"""

LOCAL_ARTISTS_SQL = ("WITH " + _USERS_SQL + ",\n" + _INDEX_SQL
                     + ",\ncur_loc AS (SELECT user_id, location FROM users)" + _LOCAL_TAIL_SQL)


def local_artist_songs(spark: SparkSession, root: str) -> DataFrame:
    """Per place, the ten most played songs by artists from there."""
    counts = trending.song_play_counts(_plays(spark, root))
    return catalog.local_artist_songs(read_table(spark, root, "artist_places"),
                                      _songs(spark, root), counts)


LOCAL_ARTIST_SONGS_SQL = "WITH " + _SONGS_SQL + ",\n" + _INDEX_SQL + """,
pc AS (SELECT song_id, count(*) AS play_count FROM play_log
       WHERE song_id IS NOT NULL GROUP BY 1),
ls AS (
  SELECT idx.location, s.song_id, pc.play_count, s.title
  FROM idx JOIN songs s ON s.artist_id = idx.artist_id JOIN pc ON pc.song_id = s.song_id
),
r AS (SELECT *, row_number() OVER (PARTITION BY location
                                   ORDER BY play_count DESC, song_id) AS rank FROM ls)
SELECT location, rank, song_id, play_count, title FROM r WHERE rank <= 10"""


def trending_songs(spark: SparkSession, root: str) -> DataFrame:
    """The ten most played songs of all time, with details."""
    return trending.trending_songs(trending.song_play_counts(_plays(spark, root)),
                                   _songs(spark, root))


TRENDING_SONGS_SQL = "WITH " + _SONGS_SQL + """,
pc AS (SELECT song_id, count(*) AS play_count FROM play_log
       WHERE song_id IS NOT NULL GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY play_count DESC, song_id) AS rank FROM pc)
SELECT r.rank, r.song_id, r.play_count, s.title, s.artist_name, s.year
FROM r LEFT JOIN songs s USING (song_id) WHERE r.rank <= 10"""


def daily_trending_batch(spark: SparkSession, root: str) -> DataFrame:
    """The ten most played songs of each UTC day of play, over the whole log."""
    return trending.daily_trending(_plays(spark, root))


DAILY_TRENDING_BATCH_SQL = """
WITH c AS (
  SELECT CAST(make_timestamp(req_time * 1000000) AS DATE) AS day, song_id, count(*) AS play_count
  FROM play_log WHERE song_id IS NOT NULL GROUP BY 1, 2
),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY play_count DESC, song_id) AS rank
      FROM c)
SELECT day, rank, song_id, play_count FROM r WHERE rank <= 10"""


def recent_songs(spark: SparkSession, root: str, as_of: int | None = None) -> DataFrame:
    """Each user's ten latest plays before ``as_of``, with song details."""
    as_of = dataset_as_of(spark, root) if as_of is None else as_of
    latest = trending.recent_songs(_plays(spark, root), as_of)
    return (catalog.enrich_songs(latest, _songs(spark, root))
            .select("user_id", "rank", "req_time", "song_id", "title", "artist_name", "year"))


RECENT_SONGS_SQL = "WITH " + PARAMS_SQL + ",\n" + _SONGS_SQL + """,
r AS (
  SELECT p.user_id, p.req_time, p.song_id,
         row_number() OVER (PARTITION BY p.user_id ORDER BY p.req_time DESC, p.song_id) AS rank
  FROM play_log p, params WHERE p.song_id IS NOT NULL AND p.req_time < params.as_of
)
SELECT r.user_id, r.rank, r.req_time, r.song_id, s.title, s.artist_name, s.year
FROM r LEFT JOIN songs s USING (song_id) WHERE r.rank <= 10"""


def daily_listening_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per log day: plays, listeners, songs and counts of late, songless and repeated rows."""
    return stats.daily_listening_summary(read_table(spark, root, "play_log"))


DAILY_LISTENING_SUMMARY_SQL = """
WITH d AS (
  SELECT log_date, count(*) AS plays, count(DISTINCT user_id) AS listeners,
         count(DISTINCT song_id) AS songs,
         count(*) FILTER (WHERE req_time < epoch(CAST(log_date AS TIMESTAMP))) AS late_plays,
         count(*) FILTER (WHERE song_id IS NULL) AS null_songs
  FROM play_log GROUP BY log_date
),
u AS (SELECT log_date, count(*) AS distinct_rows FROM
        (SELECT DISTINCT log_date, req_time, user_id, song_id FROM play_log) GROUP BY 1)
SELECT d.log_date, d.plays, d.listeners, d.songs, d.late_plays, d.null_songs,
       d.plays - u.distinct_rows AS repeated_rows
FROM d JOIN u USING (log_date)"""


def artist_play_counts(spark: SparkSession, root: str) -> DataFrame:
    """Plays, distinct listeners and distinct songs per artist over the whole log."""
    return stats.artist_play_counts(_plays(spark, root), _songs(spark, root))


ARTIST_PLAY_COUNTS_SQL = "WITH " + _SONGS_SQL + """
SELECT s.artist_id, min(s.artist_name) AS artist_name, count(*) AS plays,
       count(DISTINCT p.user_id) AS listeners, count(DISTINCT p.song_id) AS songs
FROM play_log p JOIN songs s ON s.song_id = p.song_id
WHERE p.song_id IS NOT NULL AND s.artist_id IS NOT NULL
GROUP BY s.artist_id"""


def user_song_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per user and song: play count, first and last play time."""
    return stats.user_song_counts(_plays(spark, root))


USER_SONG_COUNTS_SQL = """
SELECT user_id, song_id, count(*) AS play_count, min(req_time) AS first_play,
       max(req_time) AS last_play
FROM play_log WHERE song_id IS NOT NULL GROUP BY 1, 2"""


def song_listener_reach(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct listeners and plays per song."""
    return stats.song_listener_reach(_plays(spark, root))


SONG_LISTENER_REACH_SQL = """
SELECT song_id, count(DISTINCT user_id) AS listeners, count(*) AS plays
FROM play_log WHERE song_id IS NOT NULL GROUP BY 1"""


def song_discovery_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day, the ten songs with the most first-time listeners over the whole log."""
    return trending.song_discovery_daily(_plays(spark, root))


SONG_DISCOVERY_DAILY_SQL = """
WITH f AS (SELECT user_id, song_id, min(req_time) AS t FROM play_log
           WHERE song_id IS NOT NULL GROUP BY 1, 2),
d AS (SELECT CAST(make_timestamp(t * 1000000) AS DATE) AS day, song_id,
             count(*) AS new_listeners FROM f GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY new_listeners DESC, song_id)
        AS rank FROM d)
SELECT day, rank, song_id, new_listeners FROM r WHERE rank <= 10"""


def lapsed_listeners(spark: SparkSession, root: str, as_of: int | None = None,
                     lookback: int = 3_024_000, quiet: int = 604_800) -> DataFrame:
    """Users who played in the five-week window but not in its last week, for re-engagement."""
    as_of = dataset_as_of(spark, root) if as_of is None else as_of
    return stats.lapsed_listeners(_plays(spark, root), as_of, lookback, quiet)


LAPSED_LISTENERS_SQL = "WITH " + PARAMS_SQL + """
SELECT p.user_id, max(p.req_time) AS last_req_time, count(*) AS plays,
       count(DISTINCT p.song_id) AS songs
FROM play_log p, params
WHERE p.song_id IS NOT NULL AND p.req_time BETWEEN params.as_of - 3024000 AND params.as_of
GROUP BY p.user_id
HAVING max(p.req_time) < max(params.as_of) - 604800"""
