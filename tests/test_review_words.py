"""Words of complaints per store category."""

from __future__ import annotations

import pytest

from lakeshore.plans import apps
from lakeshore.plans.apps import transforms as t
from lakeshore.plans.sql import plain_sql
from tests.conftest import data_dir
from tests.sql_check import assert_same_rows


def test_words_of_made_up_reviews(spark):
    listings = spark.createDataFrame(
        [("a", "GAME", "Everyone", "5"), ("a", "OLD", "Everyone", "3"), ("b", None, "Teen", "1")],
        "App string, Category string, Content_Rating string, Reviews string",
    )
    for missing in ("Rating", "Size", "Installs", "Price", "Genres", "Current_Ver"):
        listings = listings.selectExpr("*", f"cast(null as string) as {missing}")
    reviews = spark.createDataFrame(
        [
            ("a", "Don't CRASH2 crash", "Negative"),
            ("a", "Don't CRASH2 crash", "Negative"),
            ("a", "", "Negative"),
            ("a", "Café crash", "Positive"),
            ("b", "bad", "Negative"),
            ("c", "unlisted", "Negative"),
        ],
        "App string, Translated_Review string, Sentiment string",
    ).selectExpr("*", "'0' as Sentiment_Polarity", "'0' as Sentiment_Subjectivity")
    found = t.words_per_category(t.clean_listings(listings), t.clean_review_rows(reviews)).collect()
    assert sorted((tuple(r) for r in found), key=str) == [
        ("GAME", "café", 0, 1, -1.0),
        ("GAME", "crash", 1, 1, -0.5),
        ("GAME", "don", 1, 0, 0.5),
        ("GAME", "t", 1, 0, 0.5),
        (None, "bad", 1, 0, None),
    ]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_against_plain_sql(spark, scale):
    tables = data_dir(scale)
    assert_same_rows(apps.review_words_by_category(spark, tables), plain_sql("lakeshore.plans.apps", "review_words"), tables)
