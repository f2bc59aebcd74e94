"""Where listeners are: their place at the time of each play, and the artists nearest to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions.ranking import top_k_per_group
from encore.operators.catalog import artist_names
from encore.operators.skew import salted_join
from encore.session import checkpoint_root

EARTH_RADIUS_KM = 6_371.0
# Plays of one user that are put in order together, in seconds.
SLICE = 3_600


def known_places(updates: DataFrame) -> DataFrame:
    """``(user_id, updated_at, location)``: one place per user and time.

    Of several the latest received counts, then the greatest; updates without
    text are left out.
    """
    usable = updates.where(F.trim("location") != "")
    return (usable.groupBy("user_id", "updated_at")
            .agg(F.max(F.struct("received_at", "location")).alias("_v"))
            .select("user_id", "updated_at", F.col("_v.location").alias("location")))


def place_at_play(plays: DataFrame, updates: DataFrame, slice_seconds: int = SLICE) -> DataFrame:
    """``plays`` plus ``location``: the user's last known place up to the time of the play, or null.

    Plays and updates are ordered within slices of time; each slice starts
    from the last place of the slices before it.  A user with very many plays
    is so spread over many tasks.
    """
    columns = plays.columns
    moves = known_places(updates).select(
        "user_id", F.col("updated_at").alias("_time"), F.lit(0).alias("_kind"), F.col("location").alias("_place"))
    rows = plays.withColumns({"_time": F.col("req_time"), "_kind": F.lit(1), "_place": F.lit(None).cast("string")})
    rows = (rows.unionByName(moves, allowMissingColumns=True)
            .withColumn("_slice", F.floor(F.col("_time") / slice_seconds)))
    so_far = Window.partitionBy("user_id", "_slice").orderBy("_time", "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    latest = F.max(F.when(F.col("_place").isNotNull(), F.struct("_time", "_place")))
    earlier = Window.partitionBy("user_id").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("user_id", "_slice").agg(latest.alias("_v"))
              .select("user_id", "_slice", F.last("_v._place", True).over(earlier).alias("_start")))
    return (rows.withColumn("_here", F.last("_place", True).over(so_far))
            .where(F.col("_kind") == 1).join(starts, ["user_id", "_slice"])
            .select(*columns, F.coalesce("_here", "_start").alias("location")))


def song_plays_by_place(placed: DataFrame) -> DataFrame:
    """Plays and listeners of each song per place; plays without a place count under null."""
    return (placed.groupBy("location", "song_id", "user_id").agg(F.count("*").alias("_plays"))
            .groupBy("location", "song_id")
            .agg(F.sum("_plays").alias("plays"), F.count("*").alias("listeners")))


def _positions(artist_places: DataFrame) -> DataFrame:
    """Rows with a valid position; comparisons with NaN place it above every number."""
    return artist_places.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))


def _km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Great-circle distance by the haversine formula, which is exact for equal positions."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    half = lambda x: F.pow(F.sin(x / 2), F.lit(2))
    h = half(b - a) + F.cos(a) * F.cos(b) * half(F.radians(lon_b) - F.radians(lon_a))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _on_sphere(df: DataFrame, side: float) -> DataFrame:
    """Adds the cell of each position in a grid of cubes around a globe of radius 1."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return df.withColumns({a: F.floor(v / side).cast("int") for a, v in axes.items()})


def nearest_artists(places: DataFrame, artist_places: DataFrame, k: int = 10,
                    first_side: float = 1 / 256) -> DataFrame:
    """For each ``(location, latitude, longitude)`` the k nearest artists: ``(location, rank, artist_id, distance_km)``.

    A place looks for artists in its cell of a grid and the cells around it.
    If these hold k artists nearer than a cell's side, no other can be among
    the nearest.  Places with fewer look again in a grid four times as coarse;
    the last one has all artists next to each other.  Equally near artists are
    ranked by id.
    """
    checkpoint_root(places.sparkSession)
    # Of the artists at one position only the k lowest ids can be among the nearest.
    artists = top_k_per_group(
        _positions(artist_places).select("artist_id", "latitude", "longitude").distinct(),
        ["latitude", "longitude"], [F.asc("artist_id")], k, "_r").drop("_r").checkpoint()
    around = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    left, found, side = places.select("location", "latitude", "longitude").checkpoint(), None, first_side
    while True:
        whole = side > 2
        asked = _on_sphere(left, side)
        for axis in "xyz":
            asked = asked.withColumn("_d", F.explode(around)).withColumn(axis, F.col(axis) + F.col("_d"))
        cells = _on_sphere(artists, side).withColumnsRenamed({"latitude": "_lat", "longitude": "_lon"})
        # The longest way over the surface whose straight line is no longer than the side.
        reach = EARTH_RADIUS_KM * side * (1 - 1e-9)
        near = (asked.join(cells, ["x", "y", "z"])
                .withColumn("distance_km", _km("latitude", "longitude", "_lat", "_lon"))
                .where(F.lit(whole) | (F.col("distance_km") <= reach))
                .groupBy("location", "artist_id").agg(F.min("distance_km").alias("distance_km")))
        best = top_k_per_group(near, ["location"], [F.asc("distance_km"), F.asc("artist_id")], k)
        if not whole:
            full = best.where(F.col("rank") == k).select("location")
            best = best.join(full, "location", "left_semi")
        best = best.select("location", "rank", "artist_id", "distance_km").checkpoint()
        found = best if found is None else found.unionByName(best)
        left = left.join(best.select("location").distinct(), "location", "left_anti").checkpoint()
        if whole or left.isEmpty():
            return found
        side *= 4


def nearest_local_artists(updates: DataFrame, artist_places: DataFrame, k: int = 10) -> DataFrame:
    """Each user's k nearest artists, by the user's latest place, if its position is known."""
    latest = (known_places(updates).groupBy("user_id")
              .agg(F.max_by("location", "updated_at").alias("location")))
    first = F.min(F.struct("artist_id", "latitude", "longitude")).alias("_v")
    places = (_positions(artist_places).where(F.trim("location") != "").groupBy("location").agg(first)
              .select("location", "_v.latitude", "_v.longitude")
              .join(latest.select("location").distinct(), "location", "left_semi"))
    near = nearest_artists(places, artist_places, k).join(artist_names(artist_places), "artist_id", "left")
    return (salted_join(latest, near, ["location"], spread_by="user_id")
            .select("user_id", "rank", "artist_id", "artist_name", "distance_km"))
