"""Declared schemas; nothing is inferred from the data."""

from pyspark.sql import types as T

PLAY_COLUMNS = ("req_time", "user_id", "song_id")

PLAYS = T.StructType([
    T.StructField("req_time", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("song_id", T.LongType()),
])

PLAY_LOG = T.StructType([
    T.StructField("log_date", T.DateType()),
    T.StructField("req_time", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("song_id", T.LongType()),
])

PLAY_MESSAGES = T.StructType([
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("broker_time", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
])

# Records of several topics, as recorded from a broker.
TOPIC_RECORDS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("msg_partition", T.LongType()),
    *PLAY_MESSAGES.fields[1:],
])

LOCATION_UPDATES = T.StructType([
    T.StructField("updated_at", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("location", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

# JSON value of the user profile store: user id -> profile.
PROFILE_JSON = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("key", T.StringType()),
])

# JSON value of the song detail store: song id -> details.
SONG_DETAILS_JSON = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("year", T.StringType()),
    T.StructField("duration", T.DoubleType()),
])

TRACK_RECORD = T.StructType([
    T.StructField("track_id", T.StringType()),
    T.StructField("song_key", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist_mbid", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("artist_location", T.StringType()),
    T.StructField("artist_latitude", T.DoubleType()),
    T.StructField("artist_longitude", T.DoubleType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("loudness", T.DoubleType()),
    T.StructField("tempo", T.DoubleType()),
    T.StructField("artist_familiarity", T.DoubleType()),
    T.StructField("artist_hotttnesss", T.DoubleType()),
    T.StructField("song_hotttnesss", T.DoubleType()),
    T.StructField("artist_terms", T.ArrayType(T.StringType())),
    T.StructField("segments_pitches", T.ArrayType(T.ArrayType(T.DoubleType()))),
])

# Scalar attributes of the exported song catalog, in export order.
CATALOG_COLUMNS = (
    "song_id", "song_key", "title", "track_id", "artist_id", "artist_name",
    "duration", "year", "artist_location", "artist_familiarity",
    "artist_hotttnesss", "loudness",
)

ARTIST_PLACES = T.StructType([
    T.StructField("artist_id", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("location", T.StringType()),
])

ID_MAP = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("key", T.StringType()),
])

ENCODED_COUNTS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("song_id", T.LongType()),
    T.StructField("play_count", T.LongType()),
])
