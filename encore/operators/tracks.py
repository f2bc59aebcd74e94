"""Song catalog extraction from wide track records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.schemas import CATALOG_COLUMNS


def extract_song_catalog(tracks: DataFrame, song_map: DataFrame) -> DataFrame:
    """The catalog's scalar attributes, numeric song id first; NaN becomes NULL.

    ``song_map`` is ``(song_key, song_id)`` covering the tracks' keys.  Array
    attributes are not selected, so the scan never reads them.
    """
    cols = []
    for name in CATALOG_COLUMNS:
        if name == "song_id":
            continue
        c = F.col(name)
        if isinstance(tracks.schema[name].dataType, T.DoubleType):
            c = F.nanvl(c, F.lit(None).cast("double"))
        cols.append(c.alias(name))
    return (tracks.join(song_map.select("song_key", "song_id"), "song_key", "left")
            .select("song_id", *cols))
