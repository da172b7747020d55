"""Load header CSV exports into typed lake tables and profile them.

A folder of exports holds one folder of CSV files for each raw table.  The same
rules type them as the jobs that start from stored tables, so both routes give
the same lake.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.plans.apps.transforms import clean_listings, clean_review_rows
from lakeshore.plans.flights.transforms import type_airports, type_flights
from lakeshore.sources import Lake, scan_csv

#: Exports whose texts can hold line breaks.  Their files are read whole, the others in parts.
WITH_LINE_BREAKS = frozenset(["app_catalog", "app_reviews"])

#: For each lake table, the exported table it comes from and how it is typed.
EXPORTS = {
    "airports": ("airport_list", type_airports),
    "flights": ("flight_feed", type_flights),
    "flights_raw": ("flight_feed_raw", type_flights),
    "apps": ("app_catalog", clean_listings),
    "reviews": ("app_reviews", clean_review_rows),
}


def read_export(spark: SparkSession, folder: str, null_text: str = "", multi_line: bool = True) -> DataFrame:
    """A folder of header CSV files as text columns; spaces in headers become underscores."""
    rows = scan_csv(spark, folder, multi_line=multi_line, null_text=null_text)
    return rows.toDF(*(c.replace(" ", "_") for c in rows.columns))


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column: rows, filled cells and distinct values.

    Repeated rows count; empty text and NaN are filled; NULL is no value.
    """
    profiles = []
    for name, table in tables.items():
        counts = [F.count("*").alias("rows")]
        for i, column in enumerate(table.columns):
            counts += [F.count(f"`{column}`").alias(f"filled{i}"), F.count_distinct(f"`{column}`").alias(f"distinct{i}")]
        columns = F.array(
            *(
                F.struct(
                    F.lit(name).alias("table_name"),
                    F.lit(column).alias("column_name"),
                    F.col("rows").alias("row_count"),
                    F.col(f"filled{i}").alias("filled"),
                    F.col(f"distinct{i}").alias("distinct_values"),
                )
                for i, column in enumerate(table.columns)
            )
        )
        profiles.append(table.agg(*counts).select(F.inline(columns)))
    return reduce(DataFrame.unionByName, profiles)


def load_exports(spark: SparkSession, folder: str, lake: Lake, null_text: str = "") -> DataFrame:
    """Replace the five source tables of ``lake`` from the exports; return their profile.

    Cells that equal ``null_text`` are NULL.
    """
    tables = {
        name: lake.write(typed(read_export(spark, f"{folder}/{export}", null_text, export in WITH_LINE_BREAKS)), "source", name)
        for name, (export, typed) in EXPORTS.items()
    }
    return column_profile(tables)
