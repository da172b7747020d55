"""Quality reports over a folder of input tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.plans.apps import transforms as apps
from lakeshore.plans.flights import transforms as flights
from lakeshore.sources import read_table


def rejected_labels(df: DataFrame, column: str, kept: Iterable[str], source: str) -> DataFrame:
    """``(source, label, dropped)`` for every value of ``column`` outside
    ``kept`` (exact match; NULL is a label of its own)."""
    kept = list(kept)
    label = F.col(column)
    return (
        df.where(label.isNull() | ~label.isin(kept))
        .groupBy(label.alias("label"))
        .agg(F.count(F.lit(1)).alias("dropped"))
        .select(F.lit(source).alias("source"), "label", "dropped")
    )


def repeated_keys(df: DataFrame, key: str, dimension: str) -> DataFrame:
    """``(dimension, key_value, listings, distinct_listings)`` for each non-NULL
    key found on more than one row.

    Rows are first collapsed to distinct rows with their multiplicity (NULL
    equal to NULL), which pre-aggregates before the shuffle and spreads a hot
    key over many tasks; the second grouping then sees one row per distinct
    listing.
    """
    distinct_rows = df.where(F.col(key).isNotNull()).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = distinct_rows.groupBy(key).agg(
        F.sum("_n").alias("listings"), F.count(F.lit(1)).alias("distinct_listings")
    )
    return per_key.where(F.col("listings") > 1).select(
        F.lit(dimension).alias("dimension"),
        F.col(key).cast("string").alias("key_value"),
        "listings",
        "distinct_listings",
    )


def lookup_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw listings and reviews that the exact label lookups drop, per label."""
    listings = read_table(spark, tables_dir, "app_catalog")
    reviews = read_table(spark, tables_dir, "app_reviews")
    return rejected_labels(listings, "Content_Rating", apps.AGE_LIMITS, "apps").unionByName(
        rejected_labels(reviews, "Sentiment", apps.SENTIMENT_RANKS, "reviews")
    )


def join_key_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys listed more than once among airports, cleaned listings and cars."""
    airports = flights.type_airports(read_table(spark, tables_dir, "airport_list"))
    listings = apps.clean_listings(read_table(spark, tables_dir, "app_catalog"))
    cars = read_table(spark, tables_dir, "car_fleet")
    return (
        repeated_keys(airports, "airport_id", "airports")
        .unionByName(repeated_keys(listings, "application_name", "apps"))
        .unionByName(repeated_keys(cars, "car_id", "cars"))
    )
