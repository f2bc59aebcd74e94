"""encore: a Spark-native listening analytics and recommendation engine.

From logs or streams of ``(time, user, song)`` play events it computes songs
that share listeners, user-to-user relevance, friend and song suggestions,
trending songs, local artists and recent history, plus the jobs that prepare
such data: id encoding, catalog extraction and log ingestion.

Every operator is a function from DataFrames to a DataFrame that answers for
all users or songs at once; one user's answer is a filter on the result.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
