"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = (
    "play_log", "play_messages", "follows", "relevance_runs", "user_profiles",
    "user_key_ids", "song_key_ids", "song_details", "taste_triplets",
    "track_records", "topic_records", "artist_places", "location_updates",
)


def data_dir(scale: str) -> str:
    """The folder of one scale under TEST_DATA_DIR (no default)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if type(v).__name__ == "Decimal":
        return round(float(v), 9)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, root: str, sql: str, show: int = 5) -> int:
    """Assert the Spark DataFrame and the SQL return the same multiset of rows."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(root, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    a, b = normalize(s_rows), normalize(d_rows)
    if a != b:
        only_s = list((a - b).elements())[:show]
        only_d = list((b - a).elements())[:show]
        raise AssertionError(
            f"{len(s_rows)} spark rows vs {len(d_rows)} sql rows; "
            f"only in spark: {only_s}; only in sql: {only_d}")
    return len(s_rows)
