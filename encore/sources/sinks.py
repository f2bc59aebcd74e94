"""Writers: keyed upserts, partitioned tables and headerless text exports.

Parquet has no MERGE, and a job must never overwrite a path it is reading.
Keyed tables are therefore either rewritten to a *new* location
(``upsert_table`` returns the merged DataFrame; ``write_new_version`` refuses a
path the plan reads) or kept as partitions that a rerun replaces whole
(dynamic partition overwrite), so a rerun of one day or run is idempotent.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.recommend import latest_versions
from encore.session import fresh_dir


def upsert_table(current: DataFrame | None, updates: DataFrame, keys: Sequence[str],
                 order: Sequence[str]) -> DataFrame:
    """Apply ``updates`` to ``current``: per key the row greatest in ``order`` wins.

    Keys absent from ``updates`` survive.  Because the winner is chosen by
    ``order`` and not by arrival, applying rows in any split or order, or
    twice, gives the same table.
    """
    rows = updates if current is None else current.unionByName(updates)
    return latest_versions(rows, list(keys), list(order)).select(*rows.columns)


def _reads_path(df: DataFrame, path: str) -> bool:
    target = path.rstrip("/").replace("file:", "")
    for f in df.inputFiles():
        if f.replace("file:", "").startswith(target + "/") or f.replace("file:", "") == target:
            return True
    return False


def write_new_version(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` to ``path`` as Parquet, refusing a path that ``df`` reads from."""
    if _reads_path(df, path):
        raise ValueError(f"refusing to overwrite {path}: the plan reads from it")
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str],
                       sort: Sequence[str] = ()) -> str:
    """Write ``df`` replacing only the partitions it holds (dynamic overwrite).

    Rerunning a day or a run rewrites exactly that partition; other
    partitions of the table stay as they are.  With ``sort``, every partition
    is split into ranges of these columns and its files are sorted by them,
    so that readers can skip files and row groups by their key ranges.
    """
    if sort:
        layout = [*partition_by, *sort]
        df = df.repartitionByRange(*layout).sortWithinPartitions(*layout)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
    return path


def replace_rows(df: DataFrame, path: str, partition: str, value: int, keys: DataFrame) -> str:
    """Replace one partition's rows of the given ``keys`` with those in ``df``; its other rows stay.

    Keys that have no new rows lose their old ones.  The partition is put
    together in a new folder first, as it can't be written while it is read.
    """
    spark = df.sparkSession
    try:
        stored = spark.read.schema(df.schema).parquet(path).where(F.col(partition) == value)
        df = stored.join(keys.distinct(), keys.columns, "left_anti").select(*df.columns).unionByName(df)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
    whole = write_new_version(df.drop(partition), fresh_dir(spark, "replaced_rows"))
    spark.read.schema(df.drop(partition).schema).parquet(whole).write.mode("overwrite").parquet(
        f"{path}/{partition}={value}")
    return path


def _stored_days(df: DataFrame, path: str) -> set[date]:
    """The ``log_date`` values with rows in the table at ``path``; none if there is no table."""
    try:
        stored = df.sparkSession.read.schema(df.schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()
    return {r[0] for r in stored.select("log_date").distinct().collect()}


def replace_days(df: DataFrame, path: str, days: Collection[date], sort: Sequence[str] = ()) -> str:
    """Replace the given ``days`` of a table partitioned by ``log_date`` with those in ``df``.

    A dynamic overwrite leaves a partition alone when the new rows hold none
    of it.  Days that had rows and now have none are therefore overwritten
    with an empty partition.
    """
    filled = {r[0] for r in df.select("log_date").distinct().collect()}
    emptied = sorted((_stored_days(df, path) & set(days)) - filled)
    replace_partitions(df, path, ["log_date"], sort)
    for day in emptied:
        df.drop("log_date").limit(0).write.mode("overwrite").parquet(f"{path}/log_date={day}")
    return path


def delimited_lines(df: DataFrame, columns: Sequence[str], sep: str = ",") -> DataFrame:
    """One text line per row: the columns in decimal/plain text joined by ``sep``.

    A field holding the separator or a quote is quoted CSV-style, quotes doubled.
    NULL becomes an empty field.
    """
    def field(c: str):
        text = F.coalesce(F.col(c).cast("string"), F.lit(""))
        needs_quote = text.contains(sep) | text.contains('"') | text.contains("\n")
        quoted = F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))
        return F.when(needs_quote, quoted).otherwise(text)
    return df.select(F.concat_ws(sep, *[field(c) for c in columns]).alias("line"))


def write_delimited(df: DataFrame, path: str, columns: Sequence[str], sep: str = ",") -> str:
    """Export headerless delimited text under a new folder (never over the input)."""
    if _reads_path(df, path):
        raise ValueError(f"refusing to overwrite {path}: the plan reads from it")
    delimited_lines(df, columns, sep).write.mode("errorifexists").text(path)
    return path
