"""Flight transforms: DataFrame in, DataFrame out, no I/O."""

from __future__ import annotations

import datetime as dt

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions import abs_ratio, latest_date_per_day_pair, lenient_int
from lakeshore.operators import (
    feed_presence,
    filter_threshold,
    only_in,
    present_in_both,
    running_mean,
    top_k,
    whole_group_mean,
)

#: Raw feed column -> typed column.
FEED_COLUMNS = {
    "DayofMonth": "day_of_month",
    "DayOfWeek": "day_of_week",
    "Carrier": "carrier",
    "OriginAirportID": "origin_airport_id",
    "DestAirportID": "dest_airport_id",
    "DepDelay": "dep_delay",
    "ArrDelay": "arr_delay",
}

#: The seven typed columns that identify a flight row.
FLIGHT_COLUMNS = [
    "day_of_month",
    "day_of_week",
    "carrier",
    "origin_airport_id",
    "dest_airport_id",
    "dep_delay",
    "arr_delay",
]

#: The numeric raw columns and their typed names; the carrier is text.
NUMERIC_FEED_COLUMNS = {raw: typed for raw, typed in FEED_COLUMNS.items() if typed != "carrier"}

FEED_LABELS = ("flights", "flights_raw")

CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2020, 12, 31)

#: Size of a delay summary: the error of its places falls with it, to about 0.1 % here.
SUMMARY_SIZE = 4096


def type_airports(raw: DataFrame) -> DataFrame:
    """Raw airport list -> ``airport_id int, city, state, name``; every row kept."""
    return raw.select(lenient_int("airport_id").alias("airport_id"), "city", "state", "name")


def type_flights(raw: DataFrame) -> DataFrame:
    """Raw flight feed -> the seven typed columns; every row kept.

    Numbers follow the lenient integer rule; the carrier is copied as is.
    """
    cols = []
    for raw_name, typed in FEED_COLUMNS.items():
        cols.append((lenient_int(raw_name) if raw_name in NUMERIC_FEED_COLUMNS else F.col(raw_name)).alias(typed))
    return raw.select(*cols)


def reconcile(flights: DataFrame, flights_raw: DataFrame) -> DataFrame:
    """Distinct flight rows of both typed feeds with their presence mask."""
    return feed_presence(flights, flights_raw, FLIGHT_COLUMNS)


def matched(presence: DataFrame) -> DataFrame:
    """Distinct rows present in both feeds."""
    return present_in_both(presence)


def unmatched(presence: DataFrame) -> DataFrame:
    """Distinct rows present in one feed only, tagged ``source_of_data``."""
    return only_in(presence, *FEED_LABELS)


#: ``source_of_data`` of rows found in both feeds in the reconciled table.
IN_BOTH = "both"


def outcomes(presence: DataFrame) -> DataFrame:
    """Every distinct row tagged with where it was found: ``both``, or the one
    feed holding it.  Stored partitioned by that tag, matched and unmatched
    rows are two sets of partitions of one table."""
    tag = (
        F.when(F.col("presence") == 3, F.lit(IN_BOTH))
        .when(F.col("presence") == 1, F.lit(FEED_LABELS[0]))
        .otherwise(F.lit(FEED_LABELS[1]))
    )
    return presence.withColumn("source_of_data", tag).drop("presence")


def calendar(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Latest date in the range for each (day_of_week, day_of_month) pair."""
    return latest_date_per_day_pair(spark, start, end, "flight_date")


def date_flights(flights: DataFrame, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Give each flight the latest date in the range with its weekday
    (Sunday = 1) and day of month; drop flights without such a date.

    The calendar holds at most 217 rows whatever the range, so it is
    broadcast and the flights are never shuffled for this join.
    """
    days = F.broadcast(calendar(flights.sparkSession, start, end))
    return flights.join(days, ["day_of_week", "day_of_month"], "inner")


def departures_per_airport(dated: DataFrame) -> DataFrame:
    """``(airport_id, number_of_departures)`` per origin airport."""
    return dated.groupBy(F.col("origin_airport_id").alias("airport_id")).agg(
        F.count(F.lit(1)).alias("number_of_departures")
    )


def rank_departure_airports(dated: DataFrame, airports: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` airports with the most departures, with their names.

    Counts are aggregated before the join, so only one row per origin meets
    the airport list; unlisted origins drop out before ranking, and an id
    listed several times gives several rows.
    """
    names = airports.select("airport_id", F.col("name").alias("airport_name"))
    ranked = departures_per_airport(dated).join(names, "airport_id", "inner")
    order = [F.desc("number_of_departures"), F.asc("airport_id"), F.asc_nulls_first("airport_name")]
    return top_k(ranked, order, k).select("airport_id", "number_of_departures", "airport_name")


def running_delay_anomalies(dated: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Flights whose arrival delay exceeds ``threshold`` times the carrier's
    running average delay up to and including the flight's date."""
    with_avg = running_mean(dated, ["carrier"], "flight_date", "arr_delay", "avg_till_now")
    scored = with_avg.withColumn("avg_diff_percent", abs_ratio("arr_delay", "avg_till_now"))
    return filter_threshold(scored, "avg_diff_percent", threshold)


def all_time_delay_anomalies(dated: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Flights whose arrival delay exceeds ``threshold`` times the carrier's
    average delay over all its dated flights."""
    with_avg = whole_group_mean(dated, ["carrier"], "arr_delay", "avg_all_time")
    scored = with_avg.withColumn("avg_diff_percent", abs_ratio("arr_delay", "avg_all_time"))
    return filter_threshold(scored, "avg_diff_percent", threshold)


def carrier_averages(dated: DataFrame) -> DataFrame:
    """Per carrier: dated flights and average departure and arrival delays."""
    return dated.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("dep_delay").alias("avg_dep_delay"),
        F.avg("arr_delay").alias("avg_arr_delay"),
    )


def rank_routes(dated: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (origin, destination) pairs with the most dated flights."""
    routes = dated.groupBy("origin_airport_id", "dest_airport_id").agg(F.count(F.lit(1)).alias("flights"))
    order = [F.desc("flights"), F.asc_nulls_first("origin_airport_id"), F.asc_nulls_first("dest_airport_id")]
    return top_k(routes, order, k)


def unmatched_per_source(unmatched_rows: DataFrame) -> DataFrame:
    """``(source_of_data, count)`` of unmatched distinct rows."""
    return unmatched_rows.groupBy("source_of_data").agg(F.count(F.lit(1)).alias("count"))


def unmatched_per_carrier(unmatched_rows: DataFrame) -> DataFrame:
    """``(source_of_data, carrier, flights)`` of unmatched distinct rows."""
    return unmatched_rows.groupBy("source_of_data", "carrier").agg(F.count(F.lit(1)).alias("flights"))


def explain_unmatched(unmatched_rows: DataFrame) -> DataFrame:
    """Unmatched flights, as revisions of one flight or as missing from one feed.

    Two rows, one from each feed, that differ in exactly one of the delays are one
    flight with a revised delay (``revised``); NULL equals NULL.  A flight in no such
    pair keeps its feed's name (``only_flights``, ``only_flights_raw``).  Unmatched rows
    are distinct and never equal across feeds, so rows that share one delay differ in
    the other, and a group holds at most one row per feed and delay.  All groups of
    a flight follow from one shuffle on its day, carrier and airports.
    """
    same = ["day_of_month", "day_of_week", "carrier", "origin_airport_id", "dest_airport_id"]
    first, second = FEED_LABELS
    delays = F.struct("dep_delay", "arr_delay")

    def others(feed: str, delay: str) -> Column:
        """The feed's rows that agree with a row in this delay."""
        return F.collect_list(F.when(F.col("source_of_data") == feed, delays)).over(Window.partitionBy(*same, delay))

    def partners(feed: str) -> Column:
        return F.concat(others(feed, "dep_delay"), others(feed, "arr_delay"))

    is_first = F.col("source_of_data") == first
    met = unmatched_rows.repartition(*same).select(
        *same, "dep_delay", "arr_delay", is_first.alias("is_first"), partners(first).alias("in_first"), partners(second).alias("in_second")
    )
    pairs = met.where("is_first and size(in_second) > 0").select(
        *same, F.lit("revised").alias("finding"), "dep_delay", "arr_delay", F.explode("in_second").alias("raw")
    )
    pairs = pairs.select(*same, "finding", "dep_delay", "arr_delay", F.col("raw.dep_delay").alias("raw_dep_delay"), F.col("raw.arr_delay").alias("raw_arr_delay"))
    alone = met.where(F.when(F.col("is_first"), F.size("in_second")).otherwise(F.size("in_first")) == 0)
    return pairs.unionByName(
        alone.select(
            *same,
            F.when(F.col("is_first"), f"only_{first}").otherwise(f"only_{second}").alias("finding"),
            *(F.when(F.col("is_first"), F.col(c)).alias(c) for c in ("dep_delay", "arr_delay")),
            *(F.when(~F.col("is_first"), F.col(c)).alias(f"raw_{c}") for c in ("dep_delay", "arr_delay")),
        )
    )


def cast_failures(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed and numeric raw column: non-NULL raw cells and how many of
    them the lenient integer typing could not read.

    Each feed is scanned once and aggregated without a key, so an empty feed
    has its rows too.
    """
    aggs = []
    for raw_name in NUMERIC_FEED_COLUMNS:
        aggs.append(F.count(raw_name).alias(f"raw__{raw_name}"))
        aggs.append(F.count_if(F.col(raw_name).isNotNull() & lenient_int(raw_name).isNull()).alias(f"bad__{raw_name}"))
    rows = F.array(
        *[
            F.struct(
                F.lit(raw_name).alias("column_name"),
                F.col(f"raw__{raw_name}").alias("raw_values"),
                F.col(f"bad__{raw_name}").alias("failed"),
            )
            for raw_name in NUMERIC_FEED_COLUMNS
        ]
    )
    counted = [raw.agg(*aggs).select(F.lit(label).alias("feed"), F.inline(rows)) for label, raw in feeds.items()]
    return reduce(DataFrame.unionByName, counted)


def delay_summaries(dated: DataFrame, accuracy: int = SUMMARY_SIZE) -> DataFrame:
    """Per carrier and flight date: flights with an arrival delay, and a mergeable
    summary (KLL sketch) of their delays."""
    delays = dated.where("arr_delay is not null")
    return delays.groupBy("carrier", "flight_date").agg(
        F.count("*").alias("flights"), F.kll_sketch_agg_bigint(F.col("arr_delay").cast("long"), F.lit(accuracy)).alias("delays")
    )


def delay_percentiles(summaries: DataFrame, accuracy: int = SUMMARY_SIZE) -> DataFrame:
    """Median and 99th percentile of arrival delay per carrier, for each month and year,
    from daily summaries alone.  Each value is a delay that occurred, less than 0.5 % of
    the group's flights away from the exact place."""
    periods = F.explode(F.array(F.date_format("flight_date", "yyyy"), F.date_format("flight_date", "yyyy-MM")))
    merged = (
        summaries.select("carrier", "flights", "delays", periods.alias("period"))
        .groupBy("carrier", "period")
        .agg(F.sum("flights").alias("flights"), F.kll_merge_agg_bigint("delays", F.lit(accuracy)).alias("delays"))
    )
    return merged.select(
        "carrier",
        "period",
        "flights",
        *(
            F.kll_sketch_get_quantile_bigint("delays", F.lit(share)).cast("int").alias(name)
            for name, share in (("median_delay", 0.5), ("p99_delay", 0.99))
        ),
    )
