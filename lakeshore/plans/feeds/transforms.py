"""Saved API responses split into records: DataFrame in, DataFrame out.

Bodies are parsed by Spark's JSON reader inside the scan's tasks, so a page
of any size is split where it is read; no page passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from lakeshore.functions import decode_json, json_array_elements, json_object_unreadable, string_field

#: The six trip fields landed from each trip message, all kept as text.
TRIP_FIELDS = [
    "vendorid",
    "lpep_pickup_datetime",
    "lpep_dropoff_datetime",
    "store_and_fwd_flag",
    "ratecodeid",
    "pickup_longitude",
]
TRIP_SCHEMA = StructType([StructField(f, StringType()) for f in TRIP_FIELDS])

#: A local time without a zone, as trips carry it; the fraction is optional.
LOCAL_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"

#: Daily bar fields: ticker, volume, volume-weighted price, open, close, high,
#: low, epoch milliseconds and trade count.  ``T`` and ``t`` differ only in case.
BAR_FIELDS = ["T", "v", "vw", "o", "c", "h", "l", "t", "n"]
#: The same fields under names that differ by more than case.
DISTINCT_BAR_FIELDS = ["ticker", "v", "vw", "o", "c", "h", "l", "bar_time", "n"]
#: Bars as published one by one and landed by request date.
BAR_TABLE = StructType(
    [StructField("ticker", StringType())]
    + [StructField(f, DoubleType()) for f in ["volume", "vwap", "open", "close", "high", "low"]]
    + [StructField("bar_time", LongType()), StructField("trades", LongType()), StructField("request_date", DateType())]
)
BAR_SCHEMA = StructType(
    [StructField("T", StringType())]
    + [StructField(f, DoubleType()) for f in ["v", "vw", "o", "c", "h", "l"]]
    + [StructField("t", LongType()), StructField("n", LongType())]
)


def split_pages(pages: DataFrame) -> DataFrame:
    """One ``value`` per element of each body that is a JSON array.

    Elements keep their JSON text (keys, nulls and numbers as written); a body
    that is not an array yields nothing.
    """
    return pages.select(F.explode(json_array_elements("body")).alias("value"))


def decode_trips(messages: DataFrame, any_as_text: bool = True) -> DataFrame:
    """Trip messages -> the six text fields; numbers keep their JSON text, or are NULL
    without ``any_as_text``."""
    return messages.select(decode_json("value", TRIP_SCHEMA, any_as_text).alias("trip")).select(
        *[F.col("trip").getField(f).alias(f) for f in TRIP_FIELDS]
    )


def split_envelopes(envelopes: DataFrame) -> DataFrame:
    """One ``value`` per element of ``results`` in each body that is a JSON
    object; bodies without results (errors) or that do not parse yield none."""
    return envelopes.select(F.explode(json_array_elements("body", "results")).alias("value"))


def decode_bars(messages: DataFrame) -> DataFrame:
    """Bar messages as typed columns, named :data:`DISTINCT_BAR_FIELDS`, beside the other columns.

    The parsed struct has fields ``T`` and ``t``, which Spark's case-insensitive
    resolution cannot tell apart by name, so it is expanded with ``inline`` and the
    columns are named by position.
    """
    others = [c for c in messages.columns if c != "value"]
    parsed = messages.select("*", decode_json("value", BAR_SCHEMA, any_as_text=True).alias("bar"))
    named = parsed.select(*others, "value", F.inline(F.array("bar"))).toDF(*others, "value", *DISTINCT_BAR_FIELDS)
    return named.withColumn("ticker", string_field("value", "T", F.col("ticker"))).drop("value")


def typed_bars(envelopes: DataFrame) -> DataFrame:
    """Every bar of every envelope as a typed row."""
    return decode_bars(split_envelopes(envelopes)).toDF(*BAR_FIELDS)


def distinct_pages(pages: DataFrame) -> DataFrame:
    """Saved pages with refetches removed: one row per (page offset, body).

    A page fetched twice has the same offset and body; grouping on them keeps
    one copy.  Bodies are grouped by a hash and compared in full, so a page of
    any size is compared exactly.
    """
    return pages.dropDuplicates(["page_offset", "body"])


def latest_bars(envelopes: DataFrame) -> DataFrame:
    """One bar per (ticker ``T``, bar time ``t``): the one from the most
    recently fetched envelope (then the highest ``fetch_id``).

    ``T`` and ``t`` differ only by case, so the columns are named ``ticker`` and
    ``bar_time``.  ``max_by`` per key combines partially before the shuffle, so
    a ticker present in every envelope does not gather in one task.  Bars
    without a ticker or a time have no key; of those, exact repeats count once.
    """
    fetch = F.struct("fetched_at", "fetch_id").alias("fetch")
    keyed = decode_bars(envelopes.select(fetch, F.explode(json_array_elements("body", "results")).alias("value")))
    has_key = F.col("ticker").isNotNull() & F.col("bar_time").isNotNull()
    unkeyed = keyed.where(~has_key).select(*DISTINCT_BAR_FIELDS).distinct()
    keyed = keyed.where(has_key)
    values = ["v", "vw", "o", "c", "h", "l", "n"]
    latest = keyed.groupBy("ticker", "bar_time").agg(F.max_by(F.struct(*values), "fetch").alias("bar"))
    return latest.select("ticker", "bar_time", "bar.*").select(*DISTINCT_BAR_FIELDS).unionByName(unkeyed)


def dated_bars(envelopes: DataFrame) -> DataFrame:
    """Every bar under plain names, with the request date of its envelope."""
    bars = decode_bars(envelopes.select("request_date", F.explode(json_array_elements("body", "results")).alias("value")))
    return bars.toDF("request_date", *BAR_TABLE.fieldNames()[:-1]).select(*BAR_TABLE.fieldNames())


def price_trends(envelopes: DataFrame, days: int = 20) -> DataFrame:
    """Each ticker's closes in order, with the return since the bar before and the
    mean close of the last ``days`` bars.

    Bars without ticker, time or close are left out.  Of several bars of a ticker for
    one time, the one fetched last counts (then the highest ``fetch_id``, then the last
    in its list), so fetching an envelope again changes nothing.  They are reduced to
    one before the windows, which see a row for each trading day of a ticker.
    """
    listed = envelopes.select("fetched_at", "fetch_id", F.posexplode(json_array_elements("body", "results")).alias("place", "value"))
    bars = decode_bars(listed).where("ticker is not null and bar_time is not null and c is not null")
    closes = bars.groupBy("ticker", "bar_time").agg(F.max_by("c", F.struct("fetched_at", "fetch_id", "place")).alias("close"))
    in_order = Window.partitionBy("ticker").orderBy("bar_time")
    before = F.lag("close").over(in_order)
    return closes.select(
        "ticker",
        "bar_time",
        "close",
        before.alias("previous_close"),
        (F.try_divide("close", before) - 1).alias("daily_return"),
        F.avg("close").over(in_order.rowsBetween(1 - days, Window.currentRow)).alias("moving_avg"),
    )


def demand_by_hour(pages: DataFrame) -> DataFrame:
    """Trips by date and hour of their pickup as written, and their mean minutes.

    Pages fetched again count once.  Times are local and without a zone; trips whose
    pickup is not such a time are left out, and those whose drop-off is not one count
    without a duration.
    """
    trips = decode_trips(split_pages(distinct_pages(pages)), any_as_text=False)

    def instant(field: str) -> Column:
        written = F.when(F.col(field).rlike(LOCAL_TIME), F.col(field))
        return written.try_cast("timestamp_ntz")

    times = trips.select(instant("lpep_pickup_datetime").alias("start"), instant("lpep_dropoff_datetime").alias("end"))
    minutes = F.timestamp_diff("MICROSECOND", F.col("start"), F.col("end")) / 60e6
    return (
        times.where("start is not null")
        .groupBy(F.to_date("start").alias("pickup_date"), F.hour("start").alias("pickup_hour"))
        .agg(F.count("*").alias("trips"), F.avg(minutes).alias("avg_minutes"))
    )


def page_failures(taxi_pages: DataFrame, stock_envelopes: DataFrame) -> DataFrame:
    """Responses whose body does not parse as the JSON it should be: an array
    for trip pages, an object for stock envelopes."""
    def listed(df: DataFrame, source: str, unreadable) -> DataFrame:
        return df.where(unreadable).select(
            F.lit(source).alias("source"),
            "fetch_id",
            "fetched_at",
            F.length("body").alias("body_chars"),
        )

    return listed(taxi_pages, "taxi", json_array_elements("body").isNull()).unionByName(
        listed(stock_envelopes, "stock", json_object_unreadable("body"))
    )
