"""Streaming app jobs: publish reviews, keep running sentiment per app,
consume the sentiment updates.

Each function starts one streaming query and returns it; callers decide the
trigger (bounded ``availableNow`` by default, or a processing-time interval
for a live service) and own the checkpoint folder, one per query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeshore.functions import decode_json, encode_json
from lakeshore.operators import latest_per_key
from lakeshore.plans.apps.transforms import (
    HOURLY_SENTIMENT_SCHEMA,
    REVIEW_MESSAGE_SCHEMA,
    REVIEW_SCHEMA,
    REVIEW_STATS_CONSUMER_SCHEMA,
    REVIEW_STATS_SCHEMA,
    sentiment_per_app,
    sentiment_per_hour,
    with_listings,
)
from lakeshore.sources import Topic, stream_parquet, stream_to_console, stream_to_parquet
from lakeshore.streaming import start_stateful


def publish_review_files(
    spark: SparkSession,
    reviews_path: str,
    topic: Topic,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Stream the cleaned review table's files to ``topic``, one JSON message
    per review; NULL columns are left out of the message."""
    reviews = stream_parquet(spark, reviews_path, REVIEW_SCHEMA, max_files_per_trigger)
    return topic.publish_stream(encode_json(reviews), checkpoint, "append", processing_time=processing_time)


def decode_reviews(messages: DataFrame) -> DataFrame:
    """Review messages -> typed rows (rank read as int)."""
    return messages.select(decode_json("value", REVIEW_MESSAGE_SCHEMA).alias("r")).select("r.*")


def running_sentiment(
    spark: SparkSession,
    reviews_topic: Topic,
    listings: DataFrame,
    stats_topic: Topic,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Per-app sentiment over every review message so far, joined to the
    listings and published as updates (only the apps each batch touched).

    State is keyed by app name and lives in the checkpoint; it grows with the
    number of apps, not with the number of reviews.  Reviews are partially
    aggregated before the shuffle, so an app with a large share of the reviews
    does not overload one task.
    """
    reviews = decode_reviews(reviews_topic.read_stream(spark, max_files_per_trigger=max_files_per_trigger))
    updates = encode_json(with_listings(sentiment_per_app(reviews), listings), key="application_name")
    return start_stateful(
        spark,
        lambda: stats_topic.publish_stream(updates, checkpoint, "update", processing_time=processing_time),
        state_partitions,
    )


def latest_review_stats(spark: SparkSession, stats_topic: Topic) -> DataFrame:
    """Each app's latest update on the stats topic: the stream's current state.

    Updates are keyed by app, so one app's updates sit in one partition in
    publication order."""
    position = stats_topic.position
    messages = stats_topic.read(spark).select(
        F.col(position).alias("_position"), decode_json("value", REVIEW_STATS_SCHEMA).alias("s")
    )
    latest = latest_per_key(messages.select("_position", "s.*"), ["application_name"], "_position")
    return latest.select(*REVIEW_STATS_SCHEMA.fieldNames())


def hourly_sentiment(
    spark: SparkSession,
    reviews_topic: Topic,
    sentiment_topic: Topic,
    checkpoint: str,
    allowed_delay: str = "1 hour",
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Sentiment per app and hour of arrival, published as updates.

    The topic carries each message's arrival time as ``timestamp``.  State is kept for
    recent hours only: once arrival times pass an hour's end by ``allowed_delay``, its
    last update stands and its state is dropped.
    """
    messages = reviews_topic.read_stream(spark, max_files_per_trigger=max_files_per_trigger)
    reviews = messages.select("timestamp", decode_json("value", REVIEW_MESSAGE_SCHEMA).alias("r")).select("timestamp", "r.*")
    updates = encode_json(sentiment_per_hour(reviews, allowed_delay), key="application_name")
    return start_stateful(
        spark,
        lambda: sentiment_topic.publish_stream(updates, checkpoint, "update", processing_time=processing_time),
        state_partitions,
    )


def latest_hourly_sentiment(spark: SparkSession, sentiment_topic: Topic) -> DataFrame:
    """The last update of each app and hour."""
    position = sentiment_topic.position
    messages = sentiment_topic.read(spark).select(
        F.col(position).alias("_position"), decode_json("value", HOURLY_SENTIMENT_SCHEMA).alias("s")
    )
    latest = latest_per_key(messages.select("_position", "s.*"), ["application_name", "hour_start"], "_position")
    return latest.select(*HOURLY_SENTIMENT_SCHEMA.fieldNames())


def consume_review_stats(
    spark: SparkSession,
    stats_topic: Topic,
    sink_path: str,
    checkpoint: str,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Decode every sentiment update and append it to a Parquet sink.

    ``processing_time="1 minute"`` gives a once-a-minute sink; by default the
    query drains what is available and stops.
    """
    updates = stats_topic.read_stream(spark).select(decode_json("value", REVIEW_STATS_CONSUMER_SCHEMA, any_as_text=True).alias("s"))
    return stream_to_parquet(updates.select("s.*"), sink_path, checkpoint, processing_time=processing_time)


def watch_review_stats(
    spark: SparkSession, stats_topic: Topic, processing_time: str | None = None
) -> StreamingQuery:
    """Print every sentiment update to the console, or go on doing so at an interval."""
    updates = stats_topic.read_stream(spark).select(decode_json("value", REVIEW_STATS_CONSUMER_SCHEMA, any_as_text=True).alias("s"))
    return stream_to_console(updates.select("s.*"), "append", processing_time=processing_time)


__all__ = [
    "consume_review_stats",
    "decode_reviews",
    "hourly_sentiment",
    "latest_hourly_sentiment",
    "latest_review_stats",
    "publish_review_files",
    "running_sentiment",
    "watch_review_stats",
]
