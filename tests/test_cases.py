"""Hand-sized cases with known answers: window bounds, thresholds, ties, self-removal."""

import pytest
from encore.operators import  recommend, trending
from encore.operators.expand import expand_play_counts
from encore.operators.windows import filter_time_window
from encore.sources.dimensions import load_song_details
from encore.sources.sinks import upsert_table

AS_OF = 10_000_000

# (req_time, user_id, song_id)
HAND_PLAYS = [
    (6976000, 1, 10), (9000000, 1, 20), (9000001, 1, 20), (9000002, 1, 30),
    (9000000, 2, 10), (9000001, 2, 20), (9999000, 2, 30),
    (9000000, 3, 10), (9000001, 3, 20), (9000002, 3, 30),
    (9000000, 4, 10), (10000000, 4, 20),
    (9999500, 5, 40), (6975999, 5, 10), (10000001, 5, 20),
]
CONNECTIONS = [(4, 2, 0.9, 1), (4, 5, 0.5, 1), (1, 2, 0.8, 1)]


@pytest.fixture(scope="module")
def plays(spark):
    return spark.createDataFrame(HAND_PLAYS, "req_time long, user_id long, song_id long")


@pytest.fixture(scope="module")
def edges(spark):
    return spark.createDataFrame(
        CONNECTIONS, "user_id long, follows_id long, relevance_score double, updated_at long")


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_window_bounds(plays):
    assert filter_time_window(plays, AS_OF).count() == 13
    assert filter_time_window(plays, AS_OF, closed=False).count() == 11


def test_recommend_songs(spark, plays, edges):
    songs = spark.createDataFrame([(30, "Thirty", "A", 1999)],
                                  "song_id long, title string, artist_name string, year int")
    users = spark.createDataFrame([(2, "Bea"), (5, "Eli")], "user_id long, name string")
    got = recommend.recommend_songs(edges, plays, songs, users, AS_OF)
    assert rows(got, "user_id", "rank", "song_id", "friend_plays", "title", "top_friend_name") == [
        (4, 1, 30, 1, "Thirty", "Bea"), (4, 2, 40, 1, None, "Bea")]


def test_counts_and_trending(spark, plays):
    counts = trending.song_play_counts(plays)
    assert rows(counts, "song_id", "play_count") == [(10, 5), (20, 6), (30, 3), (40, 1)]
    songs = spark.createDataFrame([], "song_id long, title string, artist_name string, year int")
    top = trending.trending_songs(counts, songs, k=2)
    assert rows(top, "rank", "song_id", "play_count") == [(1, 20, 6), (2, 10, 5)]


def test_recent_songs(plays):
    got = trending.recent_songs(plays.where("user_id = 1"), AS_OF, k=3)
    assert [r["song_id"] for r in got.orderBy("rank").collect()] == [30, 20, 20]


def test_upsert_keeps_latest_and_is_idempotent(spark):
    rows_in = [(1, 2, 0.1, 10), (1, 2, 0.7, 30), (1, 2, None, 30), (1, 3, 0.5, 5), (1, 2, 0.2, 20)]
    df = spark.createDataFrame(rows_in, "user_id long, follows_id long, relevance_score double, "
                                        "updated_at long")
    keys, order = ["user_id", "follows_id"], ["updated_at", "relevance_score"]
    once = upsert_table(None, df, keys, order)
    twice = upsert_table(once, df, keys, order)
    expected = [(1, 2, 0.7, 30), (1, 3, 0.5, 5)]
    assert rows(once, "user_id", "follows_id", "relevance_score", "updated_at") == expected
    assert rows(twice, "user_id", "follows_id", "relevance_score", "updated_at") == expected


def test_expand_counts(spark):
    counts = spark.createDataFrame([(1, 1, 10, 0), (2, 1, 11, 1), (3, 2, 12, 3), (4, 2, 13, None)],
                                   "line_no long, user_id long, song_id long, play_count long")
    a = expand_play_counts(counts, seed=5, line_col="line_no")
    b = expand_play_counts(counts.repartition(3), seed=5, line_col="line_no")
    assert rows(a, "user_id", "song_id", "req_time") == rows(b, "user_id", "song_id", "req_time")
    got = a.groupBy("song_id").count().collect()
    assert sorted((r["song_id"], r["count"]) for r in got) == [(11, 1), (12, 3)]
    times = [r["req_time"] for r in a.collect()]
    assert len(set(times)) > 1


def test_latest_relevance_prefers_newest(spark):
    runs = spark.createDataFrame([(1, 100, 2, 0.9), (1, 200, 2, 0.2), (1, 300, 2, 0.7)],
                                 "user_id long, computed_at long, suggested_user_id long, "
                                 "relevance_score double")
    got = recommend.latest_relevance(runs, as_of=300)
    assert rows(got, "relevance_score") == [(0.2,)]


def test_track_files_default_and_pluggable_decoder(spark, scratch):
    import json
    import os

    from encore.sources.files import json_track_decoder, read_track_files
    # Made-up track records, one per file, in nested folders, plus a file that is not a track.
    base = {"title": "T", "artist_id": "AR1", "artist_mbid": "", "artist_name": "N",
            "artist_location": "", "artist_latitude": float("nan"), "artist_longitude": 1.5,
            "duration": 200.0, "year": 0, "loudness": -5.0, "tempo": 120.0,
            "artist_familiarity": 0.5, "artist_hotttnesss": 0.4, "song_hotttnesss": None,
            "artist_terms": ["rock", "pop"], "segments_pitches": [[0.1, 0.2], [0.3, 0.4]]}
    for i, folder in enumerate(["a/b", "a/c"]):
        os.makedirs(os.path.join(scratch, folder))
        with open(os.path.join(scratch, folder, f"TR{i}.json"), "w") as f:
            json.dump({**base, "track_id": f"TR{i}", "song_key": f"SO{i}"}, f)
    with open(os.path.join(scratch, "a", "notes.json"), "w") as f:
        f.write('{"listing": true}')
    cols = ["track_id", "song_key", "artist_mbid", "artist_longitude", "year", "song_hotttnesss",
            "artist_terms", "segments_pitches"]
    plain = read_track_files(spark, scratch).select(*cols).orderBy("track_id").collect()
    decoded = read_track_files(spark, scratch, decode=json_track_decoder()).select(*cols) \
        .orderBy("track_id").collect()
    assert [tuple(r) for r in plain] == [tuple(r) for r in decoded]
    assert [r["track_id"] for r in plain] == ["TR0", "TR1"]
    assert plain[0]["artist_terms"] == ["rock", "pop"] and plain[0]["artist_mbid"] == ""
    nan = read_track_files(spark, scratch).select("artist_latitude").first()[0]
    assert nan != nan
