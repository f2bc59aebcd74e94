"""Play log inputs: daily text files, raw message values and their parsing."""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.parse import bad_play_reason, parse_play_value

# Daily log files are named YYYY-MM-DD-usersonglog.txt.
LOG_FILE_SUFFIX = "-usersonglog.txt"
_LOG_FILE_NAME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})-usersonglog\.txt$"


def log_file_days(lines: DataFrame) -> set[date]:
    """The days whose log files ``lines`` reads, also those of empty files."""
    names = (re.match(_LOG_FILE_NAME, path.rpartition("/")[2]) for path in lines.inputFiles())
    return {date.fromisoformat(name[1]) for name in names if name}


def read_play_log(spark: SparkSession, root: str, days: Iterable[str] | None = None) -> DataFrame:
    """Lines of the daily log files under ``root``: ``(log_date, value)``.

    The date comes from the file name.  With ``days`` (``YYYY-MM-DD`` strings)
    only those files are listed and read, through a file-name glob filter.
    """
    return read_log_lines(spark, root, days).select("log_date", "value")


def read_log_lines(spark: SparkSession, root: str, days: Iterable[str] | None = None) -> DataFrame:
    """Daily log lines with ``log_date``, ``file_name`` and ``value``."""
    if days is None:
        glob = "*" + LOG_FILE_SUFFIX
    else:
        days = sorted(set(days))
        if not days:
            raise ValueError("days is empty")
        glob = "{" + ",".join(days) + "}" + LOG_FILE_SUFFIX
    lines = spark.read.option("pathGlobFilter", glob).text(root)
    name = F.col("_metadata.file_name")
    return (lines.where(name.rlike(_LOG_FILE_NAME))
            .select(F.to_date(F.regexp_extract(name, _LOG_FILE_NAME, 1)).alias("log_date"),
                    name.alias("file_name"), "value"))


def parse_play_lines(lines: DataFrame, value: str = "value",
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid lines as typed plays ``(*keep, req_time, user_id, song_id)``; others dropped."""
    parsed = lines.select(*keep, parse_play_value(value).alias("_p"))
    return parsed.where(F.col("_p").isNotNull()).select(
        *keep, "_p.req_time", "_p.user_id", "_p.song_id")


def parse_with_drop_count(lines: DataFrame, name: str = "play_lines",
                          value: str = "value", keep: tuple[str, ...] = ()):
    """Parse lines and report read / dropped counts through ``DataFrame.observe``.

    Returns ``(plays, observation)``; ``observation.get`` holds ``{"lines",
    "dropped"}`` once an action on ``plays`` has run.  The counts are
    collected as accumulators alongside the job, with no extra pass.
    """
    from pyspark.sql import Observation
    obs = Observation(name)
    tagged = lines.select(*keep, parse_play_value(value).alias("_p")).observe(
        obs, F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(F.col("_p").isNull(), 1).otherwise(0)).alias("dropped"))
    plays = tagged.where(F.col("_p").isNotNull()).select(
        *keep, "_p.req_time", "_p.user_id", "_p.song_id")
    return plays, obs


def quarantine_lines(lines: DataFrame, value: str = "value",
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines that cannot be parsed, unchanged, with the reason."""
    return (lines.select(*keep, F.col(value).alias("value"),
                         bad_play_reason(value).alias("reason"))
            .where(F.col("reason").isNotNull()))
