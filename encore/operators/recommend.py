"""Friend and song suggestions over the follow graph and the relevance history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.ranking import top_k_per_group
from encore.operators.windows import FIVE_WEEKS, ONE_HOUR, filter_time_window

FRIENDS_CONSULTED = 5
LIST_LENGTH = 10


def latest_versions(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Per key, the row that is greatest in ``order`` (NULL lowest).

    ``max(struct(order..., rest...))`` is an ordinary aggregate with a partial
    step per task, so a key with many versions never gathers in one place,
    and the result does not depend on the order or split of the input.
    """
    rest = [c for c in rows.columns if c not in keys and c not in order]
    packed = F.max(F.struct(*order, *rest)).alias("_v")
    return rows.groupBy(*keys).agg(packed).select(*keys, *[f"_v.{c}" for c in order + rest])


def current_edges(follows: DataFrame) -> DataFrame:
    """Latest version of each follow edge: greatest updated_at, then greatest score."""
    return latest_versions(follows.select("user_id", "follows_id", "relevance_score",
                                          "updated_at"),
                           ["user_id", "follows_id"], ["updated_at", "relevance_score"]
                           ).select("user_id", "follows_id", "relevance_score", "updated_at")


def top_connections(edges: DataFrame, k: int = FRIENDS_CONSULTED) -> DataFrame:
    """Each user's k most relevant followed users (NULL scores last, ties to lower id)."""
    return (top_k_per_group(edges.where(F.col("user_id") != F.col("follows_id")), ["user_id"],
                            [F.desc_nulls_last("relevance_score"), F.asc("follows_id")], k)
            .select("user_id", "rank", "follows_id", "relevance_score"))


def friend_recent_songs(friends: DataFrame, plays: DataFrame, as_of: int,
                        recent: int = ONE_HOUR) -> DataFrame:
    """Songs the chosen friends played in ``(as_of - recent, as_of)``, with play counts.

    Each friend's recent plays are counted per song before the join, so a
    popular friend contributes one row per song, not one per play.
    """
    per_friend = (filter_time_window(plays, as_of, recent, closed=False)
                  .groupBy(F.col("user_id").alias("follows_id"), "song_id")
                  .agg(F.count("*").alias("_plays")))
    return (friends.select("user_id", "follows_id").join(per_friend, "follows_id")
            .groupBy("user_id", "song_id").agg(F.sum("_plays").alias("friend_plays")))


def exclude_heard(candidates: DataFrame, plays: DataFrame, as_of: int,
                  lookback: int = FIVE_WEEKS) -> DataFrame:
    """Remove candidate songs the user played in the open window."""
    heard = (filter_time_window(plays, as_of, lookback, closed=False)
             .select("user_id", "song_id").distinct())
    return candidates.join(heard, ["user_id", "song_id"], "left_anti")


def recommend_songs(edges: DataFrame, plays: DataFrame, songs: DataFrame, users: DataFrame,
                    as_of: int, lookback: int = FIVE_WEEKS, recent: int = ONE_HOUR,
                    friends: int = FRIENDS_CONSULTED, k: int = LIST_LENGTH) -> DataFrame:
    """Unheard songs that a user's closest friends just played, best k per user."""
    closest = top_connections(edges, friends)
    candidates = exclude_heard(friend_recent_songs(closest, plays, as_of, recent),
                               plays, as_of, lookback)
    best = top_k_per_group(candidates, ["user_id"],
                           [F.desc("friend_plays"), F.asc("song_id")], k)
    top_friend = (closest.where(F.col("rank") == 1)
                  .join(users.select(F.col("user_id").alias("follows_id"),
                                     F.col("name").alias("top_friend_name")),
                        "follows_id", "left")
                  .select("user_id", "top_friend_name"))
    details = songs.select("song_id", "title", "artist_name", "year")
    return (best.join(details, "song_id", "left").join(top_friend, "user_id", "left")
            .select("user_id", "rank", "song_id", "friend_plays", "title", "artist_name",
                    "year", "top_friend_name"))


def latest_relevance(runs: DataFrame, as_of: int, lookback: int = FIVE_WEEKS) -> DataFrame:
    """Newest score per (user, candidate) with ``as_of - lookback < computed_at < as_of``."""
    window = filter_time_window(runs, as_of, lookback, closed=False, col="computed_at")
    return latest_versions(window.select("user_id", "suggested_user_id", "computed_at",
                                         "relevance_score"),
                           ["user_id", "suggested_user_id"], ["computed_at", "relevance_score"])


def best_candidates(latest: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Each user's k best candidates by latest score, ties to the lower id; never the user."""
    return top_k_per_group(latest.where(F.col("user_id") != F.col("suggested_user_id")),
                           ["user_id"],
                           [F.desc("relevance_score"), F.asc("suggested_user_id")], k)


def recommend_friends(latest: DataFrame, users: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Each user's k best candidates by latest score, with their names and places."""
    best = best_candidates(latest, k)
    names = users.select(F.col("user_id").alias("suggested_user_id"), "name", "location")
    return (best.join(names, "suggested_user_id", "left")
            .select("user_id", "rank", "suggested_user_id", "relevance_score", "name",
                    "location"))


def friend_suggestion_lists(recommendations: DataFrame,
                            existing: DataFrame | None = None) -> DataFrame:
    """One ordered id list per user; non-empty ``existing`` lists are kept.

    Lists hold at most the k ranked rows of a user, so collecting them is bounded.
    """
    lists = (recommendations.groupBy("user_id")
             .agg(F.array_sort(F.collect_list(F.struct("rank", "suggested_user_id")))
                  .alias("_ranked"))
             .select("user_id", F.col("_ranked.suggested_user_id").alias("suggested_user_ids")))
    if existing is None:
        return lists
    kept = existing.where(F.size("suggested_user_ids") > 0).select("user_id",
                                                                   "suggested_user_ids")
    return kept.unionByName(lists.join(kept.select("user_id"), "user_id", "left_anti"))


def exclude_followed(candidates: DataFrame, follows: DataFrame) -> DataFrame:
    """Drop candidates the user follows in any version of the edge."""
    followed = follows.select("user_id", F.col("follows_id").alias("suggested_user_id"))
    return (candidates.join(followed.distinct(), ["user_id", "suggested_user_id"], "left_anti")
            .select(*candidates.columns))
