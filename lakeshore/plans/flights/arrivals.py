"""Reconcile two flight feeds that arrive in deliveries.

For every flight the table keeps the delivery in which each feed first held it.  Its
status at any time follows from these two numbers, and so does every change of status.
Taking the smaller number is the same however often it is done, so a delivery that is
processed again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from lakeshore.plans.flights.transforms import FEED_LABELS, FLIGHT_COLUMNS
from lakeshore.sources import VersionedTable

#: The delivery that first held a flight, for each feed.
SINCE = ["flights_since", "flights_raw_since"]
#: Flights of one weekday and day of month share a bucket, so a delivery of a few days
#: rewrites few of them.
BUCKETS = 256


def arrivals_table(root: str, flight_schema: StructType) -> VersionedTable:
    """The table of arrivals under ``root``."""
    numbers = [StructField(name, IntegerType()) for name in (*SINCE, "bucket")]
    return VersionedTable(root, StructType([*flight_schema, *numbers]), "bucket")


def _earliest(rows: DataFrame) -> DataFrame:
    first = rows.groupBy(*FLIGHT_COLUMNS).agg(*(F.min(name).alias(name) for name in SINCE))
    return first.withColumn("bucket", F.pmod(F.hash("day_of_week", "day_of_month"), F.lit(BUCKETS)))


def add_delivery(table: VersionedTable, flights: DataFrame, flights_raw: DataFrame, delivery: int) -> None:
    """Take up the typed rows of both feeds that arrived with ``delivery``.

    Deliveries are numbered in the order of their first processing.  Earlier ones are not
    read again, only the table's buckets that this one touches.
    """
    number, none = F.lit(delivery), F.lit(None).cast("int")
    arrived = flights.select(*FLIGHT_COLUMNS, number.alias(SINCE[0]), none.alias(SINCE[1])).unionByName(
        flights_raw.select(*FLIGHT_COLUMNS, none.alias(SINCE[0]), number.alias(SINCE[1]))
    )
    new = _earliest(arrived)
    old = table.read(flights.sparkSession, delivery, table.folders_of(new))
    table.write(_earliest(old.unionByName(new)), delivery, whole=True)


def status_changes(spark: SparkSession, table: VersionedTable) -> DataFrame:
    """A row for each flight and delivery that changed its status, the first arrival
    included: ``matched``, or the only feed that has held the flight so far."""
    first, raw = (F.col(name) for name in SINCE)
    matched = F.struct(F.greatest(first, raw).alias("delivery"), F.lit("matched").alias("status"))
    alone = F.struct(
        F.least(first, raw).alias("delivery"),
        F.when(F.coalesce(first < raw, raw.isNull()), F.lit(FEED_LABELS[0])).otherwise(F.lit(FEED_LABELS[1])).alias("status"),
    )
    # greatest() and least() pass over NULL, so a flight of one feed has one number.
    changes = F.when(first == raw, F.array(matched)).when(first.isNull() | raw.isNull(), F.array(alone)).otherwise(F.array(alone, matched))
    return table.read(spark).select(*FLIGHT_COLUMNS, F.inline(changes))
