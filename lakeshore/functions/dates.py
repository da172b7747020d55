"""Calendar helpers: date spines and weekday / day-of-month parts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def date_spine(spark: SparkSession, start: dt.date | str, end: dt.date | str, name: str = "flight_date") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    start_c = F.lit(str(start)).cast("date")
    end_c = F.lit(str(end)).cast("date")
    return spark.range(1).select(F.explode(F.sequence(start_c, end_c)).alias(name))


def date_parts(date_col: Column | str) -> tuple[Column, Column]:
    """Day of week (Sunday = 1 ... Saturday = 7) and day of month of a date."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.dayofweek(c), F.dayofmonth(c)


def latest_date_per_day_pair(
    spark: SparkSession,
    start: dt.date | str,
    end: dt.date | str,
    date_name: str = "flight_date",
) -> DataFrame:
    """``(day_of_week, day_of_month, <date_name>)`` with the latest date per pair.

    Whatever the range, there are at most 7 x 31 = 217 pairs, so the result is
    bounded and safe to broadcast.
    """
    spine = date_spine(spark, start, end, date_name)
    dow, dom = date_parts(date_name)
    return (
        spine.select(dow.alias("day_of_week"), dom.alias("day_of_month"), F.col(date_name))
        .groupBy("day_of_week", "day_of_month")
        .agg(F.max(date_name).alias(date_name))
    )
