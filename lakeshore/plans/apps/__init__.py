"""App store: clean listings and reviews, per-app sentiment in batch and as
a running stream, rankings."""

from lakeshore.plans.apps.jobs import (
    clean_apps,
    clean_apps_typed,
    clean_reviews,
    most_positive_apps,
    publish_reviews,
    review_sentiment_batch,
    review_sentiment_stream,
    review_words_by_category,
    store_category_report,
    store_review_stats,
    top_installed_apps,
)

__all__ = [
    "clean_apps",
    "clean_apps_typed",
    "clean_reviews",
    "most_positive_apps",
    "publish_reviews",
    "review_sentiment_batch",
    "review_sentiment_stream",
    "review_words_by_category",
    "store_category_report",
    "store_review_stats",
    "top_installed_apps",
]
