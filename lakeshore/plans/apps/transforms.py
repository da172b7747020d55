"""App listing and review transforms: DataFrame in, DataFrame out, no I/O."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from lakeshore.functions import digits_to_number, strip_leading, to_double, to_float
from lakeshore.operators import conditional_counts, fill_missing, lookup_exact, top_k

# Content rating label -> minimum age, matched exactly.
AGE_LIMITS = {"Adults only 18+": 18, "Mature 17+": 17, "Teen": 12, "Everyone 10+": 10, "Everyone": 0}

# Review sentiment label -> rank, matched exactly.
SENTIMENT_RANKS = {"Positive": 1, "Neutral": 0, "Negative": -1}

#: Cleaned listing columns, in order.
APP_COLUMNS = [
    "application_name",
    "category",
    "rating",
    "reviews",
    "size",
    "num_of_installs",
    "price",
    "age_limit",
    "genres",
    "version",
]

#: Cleaned review table as stored (rank as bigint).
REVIEW_SCHEMA = StructType(
    [
        StructField("application_name", StringType()),
        StructField("translated_review", StringType()),
        StructField("sentiment_rank", LongType()),
        StructField("sentiment_polarity", FloatType()),
        StructField("sentiment_subjectivity", FloatType()),
    ]
)

#: Review messages as the sentiment stream decodes them (rank as int).
REVIEW_MESSAGE_SCHEMA = StructType(
    [
        StructField("application_name", StringType()),
        StructField("translated_review", StringType()),
        StructField("sentiment_rank", IntegerType()),
        StructField("sentiment_polarity", FloatType()),
        StructField("sentiment_subjectivity", FloatType()),
    ]
)

SENTIMENT_COUNTS = {
    "num_of_positive_sentiments": 1,
    "num_of_neutral_sentiments": 0,
    "num_of_negative_sentiments": -1,
}


#: Sentiment per app and hour of arrival, as published on its topic.
HOURLY_SENTIMENT_SCHEMA = StructType(
    [
        StructField("application_name", StringType()),
        StructField("hour_start", TimestampType()),
        *(StructField(name, LongType()) for name in SENTIMENT_COUNTS),
        StructField("avg_sentiment_polarity", DoubleType()),
        StructField("avg_sentiment_subjectivity", DoubleType()),
    ]
)


def _stats_schema(reviews_type) -> StructType:
    return StructType(
        [
            StructField("application_name", StringType()),
            StructField("num_of_positive_sentiments", LongType()),
            StructField("num_of_neutral_sentiments", LongType()),
            StructField("num_of_negative_sentiments", LongType()),
            StructField("avg_sentiment_polarity", DoubleType()),
            StructField("avg_sentiment_subjectivity", DoubleType()),
            StructField("category", StringType()),
            StructField("rating", StringType()),
            StructField("reviews", reviews_type),
            StructField("size", StringType()),
            StructField("num_of_installs", DoubleType()),
            StructField("price", DoubleType()),
            StructField("age_limit", LongType()),
            StructField("genres", StringType()),
            StructField("version", StringType()),
        ]
    )


#: Per-app sentiment joined to its listing, as published on the stats topic.
REVIEW_STATS_SCHEMA = _stats_schema(FloatType())

#: The stats consumer's declared schema, which reads ``reviews`` as text.
REVIEW_STATS_CONSUMER_SCHEMA = _stats_schema(StringType())


def clean_listings(raw: DataFrame, age_limits: Mapping[str, int] = AGE_LIMITS) -> DataFrame:
    """Raw store listings -> the ten cleaned columns.

    Content ratings map to a minimum age (unlisted labels drop the row);
    reviews read as a float, installs keep only their digits, price reads
    directly (``'$4.99'`` gives NULL); other columns are copied unchanged.
    """
    rated = lookup_exact(raw, "Content_Rating", age_limits, "age_limit", "bigint")
    return rated.select(
        F.col("App").alias("application_name"),
        F.col("Category").alias("category"),
        F.col("Rating").alias("rating"),
        to_float("Reviews").alias("reviews"),
        F.col("Size").alias("size"),
        digits_to_number("Installs").alias("num_of_installs"),
        to_double("Price").alias("price"),
        "age_limit",
        F.col("Genres").alias("genres"),
        F.col("Current_Ver").alias("version"),
    )


def clean_listings_typed(raw: DataFrame, age_limits: Mapping[str, int] = AGE_LIMITS) -> DataFrame:
    """As :func:`clean_listings`, with a numeric rating (NULL, NaN and text
    default to -1) and the price read after removing one leading ``$``."""
    cleaned = clean_listings(raw.withColumn("Price", strip_leading("Price", "$")), age_limits)
    return fill_missing(cleaned.withColumn("rating", to_double("rating")), -1.0, ["rating"])


def clean_review_rows(raw: DataFrame, ranks: Mapping[str, int] = SENTIMENT_RANKS) -> DataFrame:
    """Raw reviews -> five columns; sentiment labels map to a rank and any
    other label drops the row; scores read as floats.  No text is analysed."""
    ranked = lookup_exact(raw, "Sentiment", ranks, "sentiment_rank", "bigint")
    return ranked.select(
        F.col("App").alias("application_name"),
        F.col("Translated_Review").alias("translated_review"),
        "sentiment_rank",
        to_float("Sentiment_Polarity").alias("sentiment_polarity"),
        to_float("Sentiment_Subjectivity").alias("sentiment_subjectivity"),
    )


def _sentiment_figures() -> list[Column]:
    return [
        *conditional_counts("sentiment_rank", SENTIMENT_COUNTS),
        F.avg("sentiment_polarity").alias("avg_sentiment_polarity"),
        F.avg("sentiment_subjectivity").alias("avg_sentiment_subjectivity"),
    ]


def sentiment_per_app(reviews: DataFrame) -> DataFrame:
    """Per app: counts of each rank and mean non-NULL scores.

    Works on a batch or a stream; on a stream in update mode it keeps
    all-time state per app and emits the apps each micro-batch touched.
    """
    return reviews.groupBy("application_name").agg(*_sentiment_figures())


def sentiment_per_hour(reviews: DataFrame, allowed_delay: str = "1 hour") -> DataFrame:
    """Per app and hour of arrival: counts of each rank and mean non-NULL scores.

    ``reviews`` also has ``timestamp``, the arrival time.  On a stream, an hour's state
    is dropped once arrival times pass its end by ``allowed_delay``; what arrives later
    for it is ignored.  Rows without an app are left out.
    """
    timely = reviews.where("application_name is not null").withWatermark("timestamp", allowed_delay)
    figures = timely.groupBy("application_name", F.window("timestamp", "1 hour").alias("hour")).agg(*_sentiment_figures())
    return figures.withColumn("hour_start", F.col("hour.start")).select(*HOURLY_SENTIMENT_SCHEMA.fieldNames())


def chosen_listings(listings: DataFrame) -> DataFrame:
    """One listing per app: the one with the most reviews (NULL and NaN last), ties going
    to the first by its other columns."""
    most = F.when(~F.isnan("reviews"), F.col("reviews"))
    others = [c for c in APP_COLUMNS if c not in ("application_name", "reviews")]
    # The least of these structs: NULL sorts first, as it should among the other columns.
    rank = F.struct(most.isNull().alias("none"), (-most).alias("fewer"), *others)
    return listings.groupBy("application_name").agg(F.min(rank).alias("listing")).select("application_name", "listing.*")


def report_per_category(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per category: apps, installs, mean rating and reviews of each sentiment.

    An app counts by one listing (:func:`chosen_listings`).  Reviews are counted per app
    before they meet the listings.  Reviews of unlisted apps are left out; apps without a
    name have none.
    """
    apps = chosen_listings(listings)
    counts = reviews.groupBy("application_name").agg(*conditional_counts("sentiment_rank", {"positive": 1, "neutral": 0, "negative": -1}))
    rating = to_double("rating")
    return (
        apps.join(counts, "application_name", "left")
        .groupBy("category")
        .agg(
            F.count("*").alias("apps"),
            F.sum("num_of_installs").alias("installs"),
            F.avg(F.when(~F.isnan(rating), rating)).alias("avg_rating"),
            *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("positive", "neutral", "negative")),
        )
    )


def words_per_category(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """How much more often complaints hold a word than other reviews, per category.

    A word is a run of letters and combining marks in lower case and counts once a
    review; a review that repeats unchanged counts once.  ``excess`` is the word's share
    of the category's negative reviews minus its share of the others, NULL if the
    category lacks either kind.  An app's category is that of its chosen listing.
    """
    categories = chosen_listings(listings).select("application_name", "category")
    told = reviews.distinct().join(categories, "application_name")
    negative = F.col("sentiment_rank") == -1
    totals = told.groupBy(F.col("category").alias("_category")).agg(F.count_if(negative).alias("_negative"), F.count_if(~negative).alias("_other"))
    runs = F.regexp_extract_all("translated_review", F.lit(r"[\p{L}\p{M}]+"), F.lit(0))
    words = told.select("category", "sentiment_rank", F.explode(F.array_distinct(F.transform(runs, F.lower))).alias("word"))
    counts = words.groupBy("category", "word").agg(F.count_if(negative).alias("negative_reviews"), F.count_if(~negative).alias("other_reviews"))
    excess = F.try_divide("negative_reviews", "_negative") - F.try_divide("other_reviews", "_other")
    return counts.join(totals, F.col("category").eqNullSafe(F.col("_category"))).select(
        "category", "word", "negative_reviews", "other_reviews", excess.alias("excess")
    )


def with_listings(stats: DataFrame, listings: DataFrame) -> DataFrame:
    """Inner-join per-app figures to the cleaned listings on the app name;
    an app with k listings gives k rows."""
    return stats.join(listings, "application_name", "inner")


def rank_installed(listings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` listings with the most installs (NULL installs left out)."""
    order = [F.desc("num_of_installs"), F.asc("application_name")]
    order += [F.asc_nulls_first(c) for c in APP_COLUMNS if c not in ("num_of_installs", "application_name")]
    return top_k(listings.where(F.col("num_of_installs").isNotNull()), order, k)


def rank_most_positive(stats: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (app, listing) rows with the most positive reviews."""
    order = [F.desc("num_of_positive_sentiments"), F.asc("application_name")]
    order += [
        F.asc_nulls_first(c)
        for c in stats.columns
        if c not in ("num_of_positive_sentiments", "application_name")
    ]
    return top_k(stats, order, k)
