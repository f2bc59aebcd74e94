"""Discovery jobs beyond their SQL: estimates, stored histories, far places and long groups."""

import math
import os

import pytest
from encore.operators.places import nearest_artists, place_at_play


def test_nearest_artists_around_the_globe(spark):
    spots = {"a": (89.9, 10.0), "b": (89.9, -170.0), "c": (0.0, 179.99), "d": (0.0, -179.99), "e": (-45.0, 0.0),
             "f": (0.0, 0.0), "g": (-90.0, 0.0), "h": (0.01, 0.01)}
    artists = spark.createDataFrame([(a, *p) for a, p in spots.items()] + [("b", 0.0, 0.0), ("z", math.nan, 0.0)],
                                    "artist_id string, latitude double, longitude double")
    places = artists.where("artist_id < 'i'").dropDuplicates(["artist_id"]).withColumnRenamed("artist_id", "location")
    got = {}
    for r in nearest_artists(places, artists, k=3).orderBy("rank").collect():
        got.setdefault(r["location"], []).append((r["artist_id"], r["distance_km"]))
    every = [(r[0], (r[1], r[2])) for r in artists.where("artist_id != 'z'").collect()]

    def km(p, q):
        v = [(math.cos(math.radians(a)) * math.cos(math.radians(o)), math.cos(math.radians(a)) * math.sin(
            math.radians(o)), math.sin(math.radians(a))) for a, o in (p, q)]
        return 6371 * 2 * math.asin(min(1.0, math.dist(*v) / 2))

    for r in places.collect():
        nearest = {}
        for artist, position in every:
            nearest[artist] = min(nearest.get(artist, math.inf), km((r["latitude"], r["longitude"]), position))
        expected = sorted((round(d, 4), a) for a, d in nearest.items())[:3]
        assert [(round(d, 4), a) for a, d in got[r["location"]]] == expected


@pytest.mark.parametrize("slice_seconds", [10, 1000])
def test_place_at_play_across_slices(spark, slice_seconds):
    updates = spark.createDataFrame(
        [(1, 100, "A", 1), (1, 100, "B", 2), (1, 500, " ", 3), (1, 900, "C", 4), (2, 5, None, 5)],
        "user_id long, updated_at long, location string, received_at int")
    times = [(1, 99), (1, 100), (1, 100), (1, 899), (1, 900), (1, 5000), (2, 7), (3, 7)]
    plays = spark.createDataFrame([(u, t, 7) for u, t in times], "user_id long, req_time long, song_id long")
    got = sorted((tuple(r) for r in place_at_play(plays, updates, slice_seconds).collect()), key=repr)
    places = [None, "B", "B", "B", "C", "C", None, None]
    assert got == sorted(((u, t, 7, p) for (u, t), p in zip(times, places)), key=repr)
