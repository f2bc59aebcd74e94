"""Live consumer: Kafka topics -> play archive, play tables, counts and users' current places.

Usage::

    python -m encore.streaming.consumer --brokers HOST:PORT[,HOST:PORT] \\
        --topic plays --output /shared/plays --checkpoint /shared/checkpoints/plays

Starts four queries over one subscription, each with its own checkpoint and
a one-second trigger: the day-partitioned history read by the batch jobs,
the keyed by-time / by-user / by-song tables, the running song counts and
the live top ten.  Messages that cannot be parsed are dropped and counted;
the per-batch counts appear in each query's progress as observed metrics
(``play_parse``: ``messages``, ``dropped``).  With ``--location-topic`` two
more queries keep a history of users' places and each user's current one.
"""

from __future__ import annotations

import argparse

from encore.session import build_session
from encore.streaming import jobs
from encore.streaming.source import kafka_messages, stream_locations, stream_plays


def start(messages, output: str, checkpoint: str, songs=None, trigger: dict | None = None):
    """Start the play queries over a stream of messages, live or replayed, and return them."""
    with_arrival = stream_plays(messages, keep=("msg_partition", "msg_offset", "broker_time"))
    queries = [
        jobs.archive_plays(stream_plays(messages, keep=("broker_time",)), f"{output}/history",
                           f"{checkpoint}/history", trigger),
        *jobs.play_tables(with_arrival, f"{output}/tables", f"{checkpoint}/tables", trigger),
        jobs.song_counts(stream_plays(messages), f"{output}/song_counts",
                         f"{checkpoint}/song_counts", trigger),
    ]
    if songs is not None:
        queries.append(jobs.trending_top(stream_plays(messages), songs, f"{output}/trending",
                                         f"{checkpoint}/trending", trigger=trigger))
    return queries


def start_locations(messages, output: str, checkpoint: str, trigger: dict | None = None):
    """Start the location queries: all valid updates, and each user's current place."""
    updates = stream_locations(messages)
    return [jobs.append_rows(updates, f"{output}/location_history", f"{checkpoint}/location_history", trigger),
            jobs.current_locations(updates, f"{output}/locations", f"{checkpoint}/locations", trigger)]


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--brokers", required=True, help="Kafka bootstrap servers")
    parser.add_argument("--topic", required=True)
    parser.add_argument("--location-topic", help="topic of users' locations")
    parser.add_argument("--output", required=True, help="shared folder for the tables")
    parser.add_argument("--checkpoint", required=True, help="shared folder for checkpoints")
    parser.add_argument("--song-details", help="Parquet song_details table for the live top ten")
    args = parser.parse_args(argv)
    spark = build_session(app_name="encore-consumer")
    songs = None
    if args.song_details:
        from encore.sources.dimensions import load_song_details
        songs = load_song_details(spark.read.parquet(args.song_details))
    start(kafka_messages(spark, args.brokers, args.topic), args.output, args.checkpoint, songs)
    if args.location_topic:
        start_locations(kafka_messages(spark, args.brokers, args.location_topic), args.output, args.checkpoint)
    spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
