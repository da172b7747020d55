"""App store jobs over a folder of input tables.

Inputs are ``app_catalog`` and ``app_reviews`` (text columns as a header CSV
read gives them).  Cleaned tables go to the dataset's lake (``source/apps``,
``source/apps_typed``, ``source/reviews``); streaming jobs keep their topics,
sinks and checkpoints in a fresh run folder in the shared folder.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from lakeshore.plans.apps import streams
from lakeshore.plans.apps import transforms as t
from lakeshore.session import new_run_dir
from lakeshore.sources import Lake, Topic, read_table
from lakeshore.streaming import drain


def _listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return t.clean_listings(read_table(spark, tables_dir, "app_catalog"))


def _reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return t.clean_review_rows(read_table(spark, tables_dir, "app_reviews"))


def clean_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw listings and overwrite the apps table."""
    return Lake.for_dataset(spark, tables_dir).write(_listings(spark, tables_dir), "source", "apps")


def clean_apps_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw listings with a numeric rating and price; overwrite the
    typed apps table."""
    typed = t.clean_listings_typed(read_table(spark, tables_dir, "app_catalog"))
    return Lake.for_dataset(spark, tables_dir).write(typed, "source", "apps_typed")


def clean_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw reviews and overwrite the reviews table."""
    return Lake.for_dataset(spark, tables_dir).write(_reviews(spark, tables_dir), "source", "reviews")


def top_installed_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten cleaned listings with the most installs."""
    return t.rank_installed(_listings(spark, tables_dir))


def review_sentiment_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-app sentiment over all cleaned reviews, joined to the listings."""
    return t.with_listings(t.sentiment_per_app(_reviews(spark, tables_dir)), _listings(spark, tables_dir))


def most_positive_apps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten (app, listing) rows with the most positive reviews."""
    return t.rank_most_positive(review_sentiment_batch(spark, tables_dir))


def store_category_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per store category: apps, installs, mean rating and review sentiment."""
    return t.report_per_category(_listings(spark, tables_dir), _reviews(spark, tables_dir))


def review_words_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that set complaints apart from other reviews in each store category."""
    return t.words_per_category(_listings(spark, tables_dir), _reviews(spark, tables_dir))


# ---- streams ----------------------------------------------------------------


def _publish_reviews(spark: SparkSession, tables_dir: str, run: str) -> Topic:
    lake = Lake.for_dataset(spark, tables_dir)
    lake.write(_reviews(spark, tables_dir), "source", "reviews")
    reviews = lake.location(spark, "source", "reviews")
    topic = Topic.folder(f"{run}/topics/reviews")
    drain(streams.publish_review_files(spark, reviews, topic, f"{run}/checkpoints/publish_reviews"))
    return topic


def _sentiment_topic(spark: SparkSession, tables_dir: str, run: str) -> Topic:
    # Publishing the reviews and cleaning the listings are independent; run
    # them together so their jobs overlap.
    with ThreadPoolExecutor(max_workers=2) as pool:
        published = pool.submit(_publish_reviews, spark, tables_dir, run)
        cleaned = pool.submit(clean_apps, spark, tables_dir)
        reviews_topic, listings = published.result(), cleaned.result()
    stats_topic = Topic.folder(f"{run}/topics/review_stats")
    drain(streams.running_sentiment(spark, reviews_topic, listings, stats_topic, f"{run}/checkpoints/sentiment"))
    return stats_topic


def publish_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the cleaned review table to the reviews topic; return its messages."""
    run = new_run_dir(spark, "publish_reviews")
    return _publish_reviews(spark, tables_dir, run).read_values(spark)


def review_sentiment_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the running-sentiment stream over all review messages; return the
    latest update per app, which is the stream's final state."""
    run = new_run_dir(spark, "review_sentiment_stream")
    return streams.latest_review_stats(spark, _sentiment_topic(spark, tables_dir, run))


def store_review_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every sentiment update from the stats topic to a Parquet sink;
    return the sink."""
    run = new_run_dir(spark, "store_review_stats")
    stats_topic = _sentiment_topic(spark, tables_dir, run)
    sink = f"{run}/sinks/review_stats"
    drain(streams.consume_review_stats(spark, stats_topic, sink, f"{run}/checkpoints/store_review_stats"))
    return spark.read.parquet(sink)
