"""Jobs over the follow graph, relevance history and user similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import recommend, similarity
from encore.operators.windows import FIVE_WEEKS, window_plays
from encore.plans.common import DAY, PARAMS_SQL, WINDOW_SQL, dataset_as_of
from encore.plans.listening import _SONGS_SQL
from encore.session import fresh_dir
from encore.sources.dimensions import load_song_details, load_user_profiles
from encore.sources.sinks import replace_partitions, replace_rows, upsert_table as upsert_rows
from encore.sources.sinks import write_new_version
from encore.tables import read_table


def _as_of(spark: SparkSession, root: str, as_of: int | None) -> int:
    return dataset_as_of(spark, root) if as_of is None else as_of


def _plays(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "play_log").where(F.col("song_id").isNotNull())


# ---------------------------------------------------------------- follow edges

def upsert_table(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Apply the follow edge history as upserts and write the edge table anew."""
    follows = read_table(spark, root, "follows").select(
        "user_id", "follows_id", "relevance_score", "updated_at")
    merged = upsert_rows(None, follows, ["user_id", "follows_id"],
                         ["updated_at", "relevance_score"])
    path = write_new_version(merged, output or fresh_dir(spark, "connections"))
    return spark.read.parquet(path)


_CURRENT_EDGES_SQL = """cur AS (
  SELECT user_id, follows_id, relevance_score, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, follows_id
                                 ORDER BY updated_at DESC, relevance_score DESC NULLS LAST) AS rn
    FROM follows) WHERE rn = 1
)"""

UPSERT_TABLE_SQL = "WITH " + _CURRENT_EDGES_SQL + """
SELECT user_id, follows_id, relevance_score, updated_at FROM cur"""


def top_connections(spark: SparkSession, root: str) -> DataFrame:
    """Each user's five most relevant followed users."""
    return recommend.top_connections(recommend.current_edges(read_table(spark, root, "follows")))


_TOP_CONNECTIONS_SQL = _CURRENT_EDGES_SQL + """,
tc AS (
  SELECT user_id, follows_id, relevance_score,
         row_number() OVER (PARTITION BY user_id
                            ORDER BY relevance_score DESC NULLS LAST, follows_id) AS rank
  FROM cur WHERE user_id <> follows_id
)"""

TOP_CONNECTIONS_SQL = "WITH " + _TOP_CONNECTIONS_SQL + """
SELECT user_id, rank, follows_id, relevance_score FROM tc WHERE rank <= 5"""


def _friend_candidates(spark: SparkSession, root: str, as_of: int | None):
    as_of = _as_of(spark, root, as_of)
    closest = recommend.top_connections(
        recommend.current_edges(read_table(spark, root, "follows")))
    plays = _plays(spark, root)
    return as_of, plays, recommend.friend_recent_songs(closest, plays, as_of)


def friend_recent_songs(spark: SparkSession, root: str, as_of: int | None = None) -> DataFrame:
    """Songs a user's five closest friends played in the last hour, with how often."""
    return _friend_candidates(spark, root, as_of)[2]


_FRIEND_SONGS_SQL = PARAMS_SQL + ",\n" + _TOP_CONNECTIONS_SQL + """,
rp AS (
  SELECT p.user_id, p.song_id FROM play_log p, params
  WHERE p.song_id IS NOT NULL AND p.req_time > as_of - 3600 AND p.req_time < as_of
),
fr AS (
  SELECT tc.user_id, rp.song_id, count(*) AS friend_plays
  FROM tc JOIN rp ON rp.user_id = tc.follows_id
  WHERE tc.rank <= 5 GROUP BY 1, 2
),
heard AS (
  SELECT DISTINCT p.user_id, p.song_id FROM play_log p, params
  WHERE p.song_id IS NOT NULL AND p.req_time > as_of - 3024000 AND p.req_time < as_of
),
cand AS (
  SELECT * FROM fr WHERE NOT EXISTS
    (SELECT 1 FROM heard h WHERE h.user_id = fr.user_id AND h.song_id = fr.song_id)
)"""

FRIEND_RECENT_SONGS_SQL = "WITH " + _FRIEND_SONGS_SQL + """
SELECT user_id, song_id, friend_plays FROM fr"""


def exclude_heard(spark: SparkSession, root: str, as_of: int | None = None) -> DataFrame:
    """Friend candidate songs minus those the user played in the last five weeks."""
    as_of, plays, candidates = _friend_candidates(spark, root, as_of)
    return recommend.exclude_heard(candidates, plays, as_of)


EXCLUDE_HEARD_SQL = "WITH " + _FRIEND_SONGS_SQL + """
SELECT user_id, song_id, friend_plays FROM cand"""


def recommend_songs(spark: SparkSession, root: str, as_of: int | None = None) -> DataFrame:
    """Up to ten unheard songs per user that the closest friends played in the last hour."""
    as_of = _as_of(spark, root, as_of)
    return recommend.recommend_songs(
        recommend.current_edges(read_table(spark, root, "follows")), _plays(spark, root),
        load_song_details(read_table(spark, root, "song_details")),
        load_user_profiles(read_table(spark, root, "user_profiles")), as_of)


_USERS_SQL = """users AS (
  SELECT user_id,
         CASE WHEN json_valid(profile) THEN json_extract_string(profile, '$.name') END AS name,
         CASE WHEN json_valid(profile) THEN json_extract_string(profile, '$.location') END
           AS location,
         CASE WHEN json_valid(profile) THEN json_extract_string(profile, '$.key') END AS user_key
  FROM user_profiles
)"""

RECOMMEND_SONGS_SQL = "WITH " + _FRIEND_SONGS_SQL + ",\n" + _SONGS_SQL + ",\n" + _USERS_SQL + """,
best AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY friend_plays DESC, song_id) AS rank
  FROM cand
)
SELECT b.user_id, b.rank, b.song_id, b.friend_plays, s.title, s.artist_name, s.year,
       u.name AS top_friend_name
FROM best b
LEFT JOIN songs s ON s.song_id = b.song_id
LEFT JOIN tc ON tc.user_id = b.user_id AND tc.rank = 1
LEFT JOIN users u ON u.user_id = tc.follows_id
WHERE b.rank <= 10"""


# ------------------------------------------------------------ relevance history

def _latest(spark: SparkSession, root: str, as_of: int | None) -> DataFrame:
    return recommend.latest_relevance(read_table(spark, root, "relevance_runs"),
                                      _as_of(spark, root, as_of))


def latest_relevance(spark: SparkSession, root: str, as_of: int | None = None) -> DataFrame:
    """The newest relevance score per user and candidate in the open five-week window."""
    return _latest(spark, root, as_of)


_LATEST_SQL = PARAMS_SQL + """,
lr AS (
  SELECT user_id, suggested_user_id, computed_at, relevance_score FROM (
    SELECT r.*, row_number() OVER (PARTITION BY user_id, suggested_user_id
                                   ORDER BY computed_at DESC, relevance_score DESC) AS rn
    FROM relevance_runs r, params
    WHERE r.computed_at > as_of - 3024000 AND r.computed_at < as_of) WHERE rn = 1
),
rf AS (
  SELECT *, row_number() OVER (PARTITION BY user_id
                               ORDER BY relevance_score DESC, suggested_user_id) AS rank
  FROM lr WHERE user_id <> suggested_user_id
)"""

LATEST_RELEVANCE_SQL = "WITH " + _LATEST_SQL + """
SELECT user_id, suggested_user_id, computed_at, relevance_score FROM lr"""


def recommend_friends(spark: SparkSession, root: str, as_of: int | None = None) -> DataFrame:
    """Each user's ten best friend suggestions, with the suggested users' names and places."""
    users = load_user_profiles(read_table(spark, root, "user_profiles"))
    return recommend.recommend_friends(_latest(spark, root, as_of), users)


RECOMMEND_FRIENDS_SQL = "WITH " + _LATEST_SQL + ",\n" + _USERS_SQL + """
SELECT rf.user_id, rf.rank, rf.suggested_user_id, rf.relevance_score, u.name, u.location
FROM rf LEFT JOIN users u ON u.user_id = rf.suggested_user_id
WHERE rf.rank <= 10"""


def friend_suggestion_lists(spark: SparkSession, root: str, as_of: int | None = None,
                            existing: DataFrame | None = None,
                            output: str | None = None) -> DataFrame:
    """Each user's ranked friend suggestions as one list, written as a lookup table."""
    users = load_user_profiles(read_table(spark, root, "user_profiles"))
    recs = recommend.recommend_friends(_latest(spark, root, as_of), users)
    lists = recommend.friend_suggestion_lists(recs, existing)
    path = write_new_version(lists, output or fresh_dir(spark, "friend_lists"))
    return spark.read.parquet(path)


FRIEND_SUGGESTION_LISTS_SQL = "WITH " + _LATEST_SQL + """
SELECT user_id, list(suggested_user_id ORDER BY rank) AS suggested_user_ids
FROM rf WHERE rank <= 10 GROUP BY user_id"""


def exclude_followed(spark: SparkSession, root: str) -> DataFrame:
    """Relevance history rows whose candidate the user does not already follow."""
    return recommend.exclude_followed(read_table(spark, root, "relevance_runs"),
                                      read_table(spark, root, "follows"))


EXCLUDE_FOLLOWED_SQL = """
SELECT r.user_id, r.computed_at, r.suggested_user_id, r.relevance_score
FROM relevance_runs r
WHERE NOT EXISTS (SELECT 1 FROM follows f
                  WHERE f.user_id = r.user_id AND f.follows_id = r.suggested_user_id)"""


# ------------------------------------------------------------- user similarity

def listener_overlap(spark: SparkSession, root: str, as_of: int | None = None) -> DataFrame:
    """For users A != B: how many of A's songs have B among their top listeners."""
    as_of = _as_of(spark, root, as_of)
    return similarity.listener_overlap(window_plays(read_table(spark, root, "play_log"), as_of))


_OVERLAP_SQL = WINDOW_SQL + """,
b AS (SELECT DISTINCT user_id, song_id FROM w),
n AS (SELECT user_id, count(*) AS n_songs FROM b GROUP BY user_id),
c AS (SELECT song_id, user_id, count(DISTINCT req_time) AS pc FROM w GROUP BY 1, 2),
l AS (
  SELECT song_id, user_id AS suggested_user_id FROM (
    SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY pc DESC, user_id) AS r FROM c)
  WHERE r <= 11
),
ov AS (
  SELECT b.user_id, l.suggested_user_id, count(*) AS shared
  FROM b JOIN l ON l.song_id = b.song_id
  WHERE b.user_id <> l.suggested_user_id GROUP BY 1, 2
)"""

LISTENER_OVERLAP_SQL = "WITH " + _OVERLAP_SQL + """
SELECT user_id, suggested_user_id, shared FROM ov"""


def user_relevance(spark: SparkSession, root: str, as_of: int | None = None,
                   output: str | None = None, users: DataFrame | None = None) -> DataFrame:
    """Friend candidates scored by shared top-listened songs; 25 best per active user.

    The run is appended to a relevance history partitioned by ``computed_at``,
    and only this run's rows are returned.  ``users`` (``user_id``) limits the
    run to users to score anew; the other users' scores of that time stay.
    """
    as_of = _as_of(spark, root, as_of)
    scores = similarity.user_relevance(
        window_plays(read_table(spark, root, "play_log"), as_of), as_of, users)
    path = output or fresh_dir(spark, "relevance")
    run = spark.read.schema(scores.schema)
    if users is None:
        run = run.parquet(replace_partitions(scores, path, ["computed_at"]))
    else:
        users = users.select("user_id").distinct()
        run = run.parquet(replace_rows(scores, path, "computed_at", as_of, users)).join(users, "user_id", "left_semi")
    return (run.where(F.col("computed_at") == as_of)
            .select("user_id", "computed_at", "suggested_user_id", "relevance_score"))


_RELEVANCE_TAIL_SQL = """,
best AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY shared DESC, suggested_user_id) AS r
  FROM ov
)
SELECT best.user_id, params.as_of AS computed_at, best.suggested_user_id,
       ((2000 * best.shared + n.n_songs) // (2 * n.n_songs)) / 1000 AS relevance_score
FROM best JOIN n ON n.user_id = best.user_id, params
WHERE best.r <= 25"""

USER_RELEVANCE_SQL = "WITH " + _OVERLAP_SQL + _RELEVANCE_TAIL_SQL


def user_relevance_unfollowed(spark: SparkSession, root: str,
                              as_of: int | None = None) -> DataFrame:
    """Friend candidates by shared top-listened songs, leaving out followed users first."""
    as_of = _as_of(spark, root, as_of)
    return similarity.user_relevance(
        window_plays(read_table(spark, root, "play_log"), as_of), as_of,
        exclude_edges=read_table(spark, root, "follows"))


USER_RELEVANCE_UNFOLLOWED_SQL = "WITH " + _OVERLAP_SQL.replace(
    "WHERE b.user_id <> l.suggested_user_id GROUP BY 1, 2",
    """WHERE b.user_id <> l.suggested_user_id
    AND NOT EXISTS (SELECT 1 FROM follows f
                    WHERE f.user_id = b.user_id AND f.follows_id = l.suggested_user_id)
  GROUP BY 1, 2""") + _RELEVANCE_TAIL_SQL


def _similarity(spark: SparkSession, root: str, as_of: int | None, metric: str) -> DataFrame:
    as_of = _as_of(spark, root, as_of)
    return similarity.exact_user_similarity(
        window_plays(read_table(spark, root, "play_log"), as_of), metric)


def user_similarity_containment(spark: SparkSession, root: str,
                                as_of: int | None = None) -> DataFrame:
    """Share of a user's songs that another user also played (whole song sets)."""
    return _similarity(spark, root, as_of, "containment")


def user_similarity_symmetric(spark: SparkSession, root: str,
                              as_of: int | None = None) -> DataFrame:
    """Shared songs over both users' song counts together (at most one half)."""
    return _similarity(spark, root, as_of, "symmetric")


_COMMON_SQL = WINDOW_SQL + """,
b AS (SELECT DISTINCT user_id, song_id FROM w),
n AS (SELECT user_id, count(*) AS n_songs FROM b GROUP BY user_id),
cm AS (
  SELECT x.user_id, y.user_id AS suggested_user_id, count(*) AS common
  FROM b x JOIN b y ON x.song_id = y.song_id AND x.user_id <> y.user_id
  GROUP BY 1, 2
)"""


def _similarity_sql(den: str) -> str:
    return "WITH " + _COMMON_SQL + f""",
sc AS (
  SELECT cm.user_id, cm.suggested_user_id, cm.common,
         ((2000 * cm.common + ({den})) // (2 * ({den}))) / 1000 AS score
  FROM cm JOIN n na ON na.user_id = cm.user_id JOIN n nb ON nb.user_id = cm.suggested_user_id
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, suggested_user_id) AS k
  FROM sc
)
SELECT user_id, suggested_user_id, common, score FROM r WHERE k <= 25"""


USER_SIMILARITY_CONTAINMENT_SQL = _similarity_sql("na.n_songs")
USER_SIMILARITY_SYMMETRIC_SQL = _similarity_sql("na.n_songs + nb.n_songs")


def refresh_connection_scores(spark: SparkSession, root: str, as_of: int | None = None,
                              output: str | None = None) -> DataFrame:
    """Rescore follow edges whose ends played in the last day; keep the others.

    The refreshed connections table is written to a new location.
    """
    as_of = _as_of(spark, root, as_of)
    edges = recommend.current_edges(read_table(spark, root, "follows"))
    plays = window_plays(read_table(spark, root, "play_log"), as_of)
    refreshed = similarity.refresh_connection_scores(edges, plays, as_of)
    path = write_new_version(refreshed, output or fresh_dir(spark, "connections"))
    return spark.read.parquet(path)


REFRESH_CONNECTION_SCORES_SQL = "WITH " + WINDOW_SQL + ",\n" + _CURRENT_EDGES_SQL + """,
b AS (SELECT DISTINCT user_id, song_id FROM w),
n AS (SELECT user_id, count(*) AS n_songs FROM b GROUP BY user_id),
act AS (SELECT DISTINCT user_id FROM w, params WHERE w.req_time >= params.as_of - 86400),
cmn AS (
  SELECT e.user_id, e.follows_id, count(*) AS c
  FROM cur e JOIN b x ON x.user_id = e.user_id
             JOIN b y ON y.user_id = e.follows_id AND y.song_id = x.song_id
  GROUP BY 1, 2
),
flag AS (
  SELECT e.*, (e.user_id IN (SELECT user_id FROM act)
               OR e.follows_id IN (SELECT user_id FROM act)) AS re,
         coalesce(cmn.c, 0) AS c,
         coalesce(na.n_songs, 0) + coalesce(nb.n_songs, 0) AS den
  FROM cur e
  LEFT JOIN cmn ON cmn.user_id = e.user_id AND cmn.follows_id = e.follows_id
  LEFT JOIN n na ON na.user_id = e.user_id
  LEFT JOIN n nb ON nb.user_id = e.follows_id
)
SELECT user_id, follows_id,
       CASE WHEN re THEN CASE WHEN den > 0 THEN ((2000 * c + den) // (2 * den)) / 1000 ELSE 0.0 END
            ELSE relevance_score END AS relevance_score,
       CASE WHEN re THEN params.as_of ELSE updated_at END AS updated_at
FROM flag, params"""


def user_relevance_daily_runs(spark: SparkSession, root: str, as_of: int | None = None,
                              nights: int = 7, output: str | None = None) -> DataFrame:
    """Nightly relevance runs over the last ``nights`` midnights, in one plan.

    Runs are written as partitions of the relevance history; a rerun of a
    night replaces only that night's partition.
    """
    as_of = _as_of(spark, root, as_of)
    runs = [as_of - DAY * i for i in range(nights - 1, -1, -1)]
    plays = read_table(spark, root, "play_log").where(
        F.col("song_id").isNotNull()
        & F.col("req_time").between(runs[0] - FIVE_WEEKS, runs[-1]))
    scores = similarity.user_relevance_runs(plays, runs)
    path = replace_partitions(scores, output or fresh_dir(spark, "relevance"), ["computed_at"])
    return (spark.read.schema(scores.schema).parquet(path).where(F.col("computed_at").isin(runs))
            .select("user_id", "computed_at", "suggested_user_id", "relevance_score"))


USER_RELEVANCE_DAILY_RUNS_SQL = "WITH " + PARAMS_SQL + """,
runs AS (SELECT unnest(generate_series(as_of - 518400, as_of, 86400)) AS r FROM params),
w AS (
  SELECT runs.r, p.user_id, p.song_id, p.req_time
  FROM play_log p JOIN runs ON p.req_time BETWEEN runs.r - 3024000 AND runs.r
  WHERE p.song_id IS NOT NULL
),
b AS (SELECT DISTINCT r, user_id, song_id FROM w),
n AS (SELECT r, user_id, count(*) AS n_songs FROM b GROUP BY 1, 2),
c AS (SELECT r, song_id, user_id, count(DISTINCT req_time) AS pc FROM w GROUP BY 1, 2, 3),
l AS (
  SELECT r, song_id, user_id AS suggested_user_id FROM (
    SELECT *, row_number() OVER (PARTITION BY r, song_id ORDER BY pc DESC, user_id) AS k FROM c)
  WHERE k <= 11
),
ov AS (
  SELECT b.r, b.user_id, l.suggested_user_id, count(*) AS shared
  FROM b JOIN l ON l.r = b.r AND l.song_id = b.song_id
  WHERE b.user_id <> l.suggested_user_id GROUP BY 1, 2, 3
),
best AS (
  SELECT *, row_number() OVER (PARTITION BY r, user_id
                               ORDER BY shared DESC, suggested_user_id) AS k
  FROM ov
)
SELECT best.user_id, best.r AS computed_at, best.suggested_user_id,
       ((2000 * best.shared + n.n_songs) // (2 * n.n_songs)) / 1000 AS relevance_score
FROM best JOIN n ON n.r = best.r AND n.user_id = best.user_id
WHERE best.k <= 25"""
