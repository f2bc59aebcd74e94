"""Shared defaults of the jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from encore.functions.days import utc_midnight_seconds

from encore.tables import read_table

DAY = 86_400


def dataset_as_of(spark: SparkSession, root: str) -> int:
    """The run time of the nightly jobs: midnight UTC after the latest logged day.

    One aggregate over the ``log_date`` column; the result is a single number.
    """
    row = (read_table(spark, root, "play_log")
           .agg(utc_midnight_seconds(F.max("log_date")).alias("t"))
           .first())
    if row is None or row["t"] is None:
        raise ValueError("play_log is empty; pass as_of explicitly")
    return int(row["t"]) + DAY


def log_day_range(spark: SparkSession, root: str) -> tuple[int, int]:
    """Midnights (UTC, epoch seconds) of the first and latest logged days."""
    row = (read_table(spark, root, "play_log")
           .agg(utc_midnight_seconds(F.min("log_date")).alias("lo"),
                utc_midnight_seconds(F.max("log_date")).alias("hi"))
           .first())
    return int(row["lo"]), int(row["hi"])


# The same clock in SQL: a one-row relation ``params(as_of)``.
PARAMS_SQL = """params AS (
  SELECT CAST(epoch(CAST(max(log_date) AS TIMESTAMP)) AS BIGINT) + 86400 AS as_of
  FROM play_log
)"""

# Plays of the closed five-week window, as a SQL relation ``w``.
WINDOW_SQL = PARAMS_SQL + """,
w AS (
  SELECT p.* FROM play_log p, params
  WHERE p.song_id IS NOT NULL
    AND p.req_time BETWEEN params.as_of - 3024000 AND params.as_of
)"""
