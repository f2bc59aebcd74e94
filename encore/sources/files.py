"""Readers of the raw text and record files that feed the preparation jobs."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.schemas import ARTIST_PLACES, TRACK_RECORD

SEP = "<SEP>"


def read_taste_triplets(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated ``user_key, song_key, play_count`` lines, with a line-order ``pos``.

    Keys are kept exactly (blanks and case); an empty count is NULL.  ``pos``
    orders lines across files: file path, then the byte offset of the split,
    then the row's place in the split (``monotonically_increasing_id``, which
    increases within a split), packed into one BIGINT by ranking the few
    distinct (file, split) starts.
    """
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"))
    fields = F.split("value", "\t", -1)
    count = F.get(fields, 2)
    return lines.select(
        F.struct("_file", "_block", "_row").alias("_pos"),
        F.get(fields, 0).alias("user_key"), F.get(fields, 1).alias("song_key"),
        F.when(count != "", count.try_cast("bigint")).alias("play_count"),
    ).transform(_pack_position)


def _pack_position(df: DataFrame) -> DataFrame:
    """Replace the struct ``_pos`` by a BIGINT with the same order.

    ``monotonically_increasing_id`` puts the split index in the upper bits
    and the row number in the lower 33 bits; the split starts are ranked in
    (file, offset) order over the small table of distinct starts, and the
    rank replaces the split index.
    """
    starts = df.select("_pos._file", "_pos._block").distinct()
    from pyspark.sql import Window
    ranked = starts.withColumn("_split", F.row_number().over(
        Window.orderBy("_file", "_block")).cast("bigint"))
    low = F.col("_pos._row").bitwiseAND(F.lit((1 << 33) - 1))
    return (df.join(ranked, [df["_pos._file"] == ranked["_file"],
                             df["_pos._block"] == ranked["_block"]])
            .select((F.shiftleft(F.col("_split"), 33) + low).alias("pos"),
                    "user_key", "song_key", "play_count"))


def read_encoded_csv(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """Headerless comma-separated files with a declared schema (no inference).

    A field that does not fit its type (say a non-integer id) becomes NULL
    instead of failing the job.  A quote inside a quoted field is doubled.
    """
    return (spark.read.schema(schema).option("header", "false").option("mode", "PERMISSIVE")
            .option("escape", '"')
            .csv(path))


def read_sep_catalog(spark: SparkSession, path: str, schema: T.StructType = ARTIST_PLACES,
                     sep: str = SEP) -> DataFrame:
    """Lines of fields joined by a multi-character separator such as ``<SEP>``.

    Fields are split literally (no quoting: commas and quotes are plain
    text), empty strings stay empty, and a ``nan`` number is NULL.
    """
    fields = F.split("value", _quote(sep), -1)
    cols = []
    for i, field in enumerate(schema.fields):
        raw = F.get(fields, i)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            value = F.when(F.lower(raw) != "nan", raw.try_cast(field.dataType))
        elif isinstance(field.dataType, T.StringType):
            value = raw
        else:
            value = raw.try_cast(field.dataType)
        cols.append(value.alias(field.name))
    return spark.read.text(path).select(*cols)


def _quote(sep: str) -> str:
    """A regular expression matching ``sep`` literally."""
    return "\\Q" + sep + "\\E"


def json_track_decoder() -> Callable[[pd.Series], pd.DataFrame]:
    """A decoder of one JSON record per file, for ``read_track_files(decode=...)``.

    The returned function is self-contained (it imports what it needs), so
    executors can run it without importing this package.
    """
    def decode(content: pd.Series) -> pd.DataFrame:
        import json

        import pandas
        rows = []
        for blob in content:
            try:
                record = json.loads(blob.decode("utf-8"))
            except (ValueError, UnicodeDecodeError):
                record = None
            rows.append(record if isinstance(record, dict) else {})
        keys = sorted(set().union(*rows)) if rows else []
        # Object columns keep JSON null (None) apart from NaN.
        return pandas.DataFrame({k: pandas.Series([r.get(k) for r in rows], dtype=object)
                                 for k in keys}, index=range(len(rows)))
    return decode


def read_track_files(spark: SparkSession, root: str, file_glob: str = "*.json",
                     decode: Callable[[pd.Series], pd.DataFrame] | None = None,
                     schema: T.StructType = TRACK_RECORD) -> DataFrame:
    """One row per record file found recursively under ``root``.

    JSON records (the default) are read by Spark's JSON reader in multi-line
    mode, each file one record, with NaN accepted; files that do not match
    ``file_glob`` or hold no ``track_id`` are skipped.  For other formats
    pass ``decode``: a function from a Series of file contents to a pandas
    frame with the schema's columns, run per Arrow batch over the binary
    file source (``mapInPandas``).
    """
    if decode is None:
        records = (spark.read.schema(schema).option("multiLine", "true")
                   .option("recursiveFileLookup", "true").option("pathGlobFilter", file_glob)
                   .option("allowNonNumericNumbers", "true").option("mode", "PERMISSIVE")
                   .json(root))
        return records.where(F.col("track_id").isNotNull())

    names = schema.fieldNames()

    def run(batches):
        for pdf in batches:
            out = decode(pdf["content"])
            for name in names:
                if name not in out.columns:
                    out[name] = None
            if "track_id" in names:
                out = out[out["track_id"].notna()]
            yield out[names]

    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", file_glob).load(root).select("content"))
    return files.mapInPandas(run, schema).where(F.col("track_id").isNotNull())

