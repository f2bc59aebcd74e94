"""Typed fields of the JSON dimension stores (user profiles, song details).

A NULL, invalid or non-object document, or a missing or null field, gives a
NULL field.  Strings are decoded (escapes resolved) and otherwise unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.schemas import PROFILE_JSON, SONG_DETAILS_JSON

# Optional blanks, optional sign and digits; group 1 is the number.
_INTEGER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"


def _as_col(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _only_object(document: Column, schema: T.DataType | str) -> Column:
    """The document's object; NULL unless the text is exactly one valid JSON object.

    Read as the only item of a list, so that text after the object is an error.
    """
    kind = schema if isinstance(schema, T.DataType) else T.DataType.fromDDL(schema)
    items = F.from_json(F.concat(F.lit("["), document, F.lit("]")), T.ArrayType(kind),
                        {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    return F.when(F.size(items) == 1, F.get(items, F.lit(0)))


def profile_fields(profile: Column | str) -> Column:
    """Struct ``(name, location, key)`` of a user profile document."""
    return _only_object(_as_col(profile), PROFILE_JSON)


def year_from_text(year: Column | str) -> Column:
    """The integer in a year string; NULL when missing, empty, not an integer or 0."""
    y = _as_col(year)
    n = F.when(y.rlike(_INTEGER_TEXT), F.regexp_extract(y, _INTEGER_TEXT, 1).try_cast("int"))
    return F.when(n != 0, n)


def song_detail_object(details: Column | str) -> Column:
    """Struct ``(title, artist_id, artist_name, year, duration)`` of a detail document; ``year`` is text.

    Select it under a name first and take its fields in a further step: a
    field taken straight from this expression parses the document once more.
    """
    return _only_object(_as_col(details), SONG_DETAILS_JSON)
