"""End-to-end jobs over a dataset folder (one Parquet file per table).

Each job takes ``(spark, root)`` and returns the result DataFrame with the
defaults of the nightly run.  Where a job's result can be stated in SQL, the
module keeps that SQL beside the job, for DuckDB over the same tables.
"""
