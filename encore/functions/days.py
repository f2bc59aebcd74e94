"""UTC calendar days, computed from epoch arithmetic.

Casting between dates and timestamps follows the session time zone; these
helpers do not, so a job gives the same days in any session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 86_400


def utc_day_of_seconds(seconds: Column) -> Column:
    """The UTC date of an epoch-seconds value."""
    return F.date_from_unix_date(F.floor(seconds / DAY_SECONDS).cast("int"))


def utc_day_of_timestamp(ts: Column) -> Column:
    """The UTC date of a timestamp (an instant)."""
    return utc_day_of_seconds(F.unix_seconds(ts))


def utc_midnight_seconds(day: Column) -> Column:
    """Epoch seconds of 00:00 UTC of a date."""
    return F.unix_date(day).cast("bigint") * DAY_SECONDS
