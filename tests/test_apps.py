"""App store jobs: plain SQL, edge cases, stream equals batch."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeshore.plans import apps
from lakeshore.plans.apps import transforms as t

PKG = "lakeshore.plans.apps"

CASES = [
    (apps.clean_apps, "cleaned_listings"),
    (apps.clean_apps_typed, "cleaned_listings_typed"),
    (apps.clean_reviews, "cleaned_reviews"),
    (apps.top_installed_apps, "top_installed_listings"),
    (apps.review_sentiment_batch, "sentiment_per_listing"),
    (apps.most_positive_apps, "most_positive_listings"),
    (apps.store_category_report, "category_report"),
]


def _raw_listing(spark, rows):
    cols = ["App", "Category", "Rating", "Reviews", "Size", "Installs", "Type", "Price",
            "Content_Rating", "Genres", "Last_Updated", "Current_Ver", "Android_Ver"]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))


def test_listing_edge_cases(spark):
    # Made-up store listings covering the dirty spellings of the raw catalog.
    rows = [
        ("a", "X", None, "10", "1M", "10,000+", "Free", "$4.99", "Teen", "g", "d", "1.0", "4"),
        ("b", "X", "NaN", "3.0M", "1M", "Free", "Free", "0", "Everyone", "g", "d", "1.0", "4"),
        ("c", "X", "4.1", "1", "1M", "5+", "Free", "0", "Unrated", "g", "d", "1.0", "4"),
        ("d", "X", "4.1", "1", "1M", "5+", "Free", "0", "teen", "g", "d", "1.0", "4"),
        ("e", "X", "4.1", "1", "1M", "5+", "Free", "0", None, "g", "d", "1.0", "4"),
    ]
    raw = _raw_listing(spark, rows)
    got = {r.application_name: r for r in t.clean_listings(raw).collect()}
    assert set(got) == {"a", "b"}
    assert (got["a"].num_of_installs, got["a"].price, got["a"].rating, got["a"].age_limit) == (10000.0, None, None, 12)
    assert (got["b"].num_of_installs, got["b"].reviews, got["b"].price) == (None, None, 0.0)
    typed = {r.application_name: r for r in t.clean_listings_typed(raw).collect()}
    assert (typed["a"].rating, typed["a"].price) == (-1.0, 4.99)
    assert typed["b"].rating == -1.0


def test_review_labels_exact(spark):
    # Made-up reviews with the label spellings the exact lookup must drop.
    rows = [("a", "ok", "Positive", "0.5", "n/a"), ("a", "x", "nan", "0", "0"),
            ("a", "y", None, "0", "0"), ("a", "z", "positive", "0", "0"), ("a", "w", " Positive", "", "1")]
    raw = spark.createDataFrame(rows, "App string, Translated_Review string, Sentiment string, "
                                "Sentiment_Polarity string, Sentiment_Subjectivity string")
    out = t.clean_review_rows(raw).collect()
    assert [(r.sentiment_rank, r.sentiment_polarity, r.sentiment_subjectivity) for r in out] == [(1, 0.5, None)]


def test_stream_final_state_equals_batch(spark, sf001):
    batch = apps.review_sentiment_batch(spark, sf001)
    stream = apps.review_sentiment_stream(spark, sf001)
    assert batch.count() == stream.count()
    assert batch.exceptAll(stream).count() == 0 and stream.exceptAll(batch).count() == 0


def test_published_reviews_round_trip(spark, sf001):
    messages = apps.publish_reviews(spark, sf001)
    decoded = messages.select(F.from_json("value", t.REVIEW_SCHEMA).alias("r")).select("r.*")
    cleaned = apps.clean_reviews(spark, sf001)
    assert decoded.exceptAll(cleaned).count() == 0 and cleaned.exceptAll(decoded).count() == 0


def test_running_counts_emit_touched_keys(spark, tmp_path):
    from lakeshore.sources import Topic
    from lakeshore.functions import encode_json
    from lakeshore.plans.apps import streams
    from lakeshore.streaming import drain

    # Two portions of made-up review messages: keys a, b, then a again.
    topic = Topic.folder(str(tmp_path / "reviews"))
    schema = "application_name string, sentiment_rank int"
    topic.publish(encode_json(spark.createDataFrame([("a", 1), ("b", 1)], schema)))
    listings = spark.createDataFrame([("a", "cat"), ("b", "cat")], "application_name string, category string")
    stats = Topic.folder(str(tmp_path / "stats"))
    ck = str(tmp_path / "ck")
    drain(streams.running_sentiment(spark, topic, listings, stats, ck))
    topic.publish(encode_json(spark.createDataFrame([("a", 1)], schema)))
    drain(streams.running_sentiment(spark, topic, listings, stats, ck))
    rows = stats.read(spark).select("part", F.get_json_object(F.col("value").cast("string"), "$.application_name").alias("app"),
                                    F.get_json_object(F.col("value").cast("string"), "$.num_of_positive_sentiments").alias("n"))
    got = sorted((r.part, r.app, r.n) for r in rows.collect())
    assert [(app, n) for _, app, n in got] == [("a", "1"), ("b", "1"), ("a", "2")]
