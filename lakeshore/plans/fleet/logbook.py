"""Each car's logbook: its trips with start, end, top speed and distance.

A busy car's readings do not meet in one task: trips are found within stretches of time
first, and only the first and last piece of a stretch can go on beyond it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.operators import spread_for_windows

#: A longer pause ends a trip.
MAX_GAP_MINUTES = 30
_HOUR = 3_600_000_000


def _distance(speed: Column, next_speed: Column, micros: Column) -> Column:
    """Twice the distance between two moments at the mean of their speeds, in km/h times
    microseconds.  Whole numbers add up to the same sum in any order."""
    return ((speed.cast("long") + next_speed) * micros.cast("decimal(20,0)")).cast("decimal(38,0)")


def trips(readings: DataFrame, max_gap_minutes: float = MAX_GAP_MINUTES, stretch: str = "hour") -> DataFrame:
    """One row for each longest run of a car's moments with no longer pause than ``max_gap_minutes``.

    Readings of a car at the same instant are one moment at their highest speed, so
    redelivered messages change nothing; readings without car, time or speed are left
    out.  Speeds are in km/h.  ``stretch`` is a unit of ``date_trunc``: a car's moments in
    one such unit meet in one task.
    """
    gap = round(max_gap_minutes * 60_000_000)
    known = readings.where("car_id is not null and `current_time` is not null and speed is not null")
    moments = known.groupBy("car_id", F.col("`current_time`").alias("at")).agg(F.max("speed").alias("speed"))
    moments = moments.withColumn("micros", F.unix_micros("at")).withColumn("_stretch", F.date_trunc(stretch, "at"))

    within = Window.partitionBy("car_id", "_stretch")
    in_time = within.orderBy("at")
    pause = F.col("micros") - F.lag("micros").over(in_time)
    numbered = (
        spread_for_windows(moments, "car_id", "_stretch")
        .withColumn("_pause", pause)
        .withColumn("_driven", F.when(F.col("_pause") <= gap, _distance(F.lag("speed").over(in_time), F.col("speed"), F.col("_pause"))))
        .withColumn("_piece", F.count_if(F.col("_pause") > gap).over(in_time))
        .withColumn("_last", F.max("_piece").over(within))
    )
    pieces = numbered.groupBy("car_id", "_stretch", "_piece", "_last").agg(
        F.min("at").alias("started_at"),
        F.max("at").alias("ended_at"),
        F.count("*").alias("moments"),
        F.max("speed").alias("top_speed"),
        F.coalesce(F.sum("_driven"), F.lit(0)).alias("_driven"),
        F.min_by("speed", "at").alias("_first_speed"),
        F.max_by("speed", "at").alias("_last_speed"),
    )
    kilometres = (F.col("_driven").cast("double") / (2 * _HOUR)).alias("distance_km")
    columns = ["car_id", "started_at", "ended_at", "moments", "top_speed", kilometres]
    at_border = (F.col("_piece") == 0) | (F.col("_piece") == F.col("_last"))

    # What stands before a border piece of this list may be pieces away, but then the pause is long too.
    in_order = Window.partitionBy("car_id").orderBy("started_at")
    pause = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(in_order))
    joined = (
        spread_for_windows(pieces.where(at_border), "car_id")
        .withColumn("_pause", pause)
        .withColumn("_goes_on", F.coalesce(F.col("_pause") <= gap, F.lit(False)))
        .withColumn("_between", _distance(F.lag("_last_speed").over(in_order), F.col("_first_speed"), F.col("_pause")))
        .withColumn("_trip", F.count_if(~F.col("_goes_on")).over(in_order))
        .groupBy("car_id", "_trip")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("moments").alias("moments"),
            F.max("top_speed").alias("top_speed"),
            F.sum(F.col("_driven") + F.when(F.col("_goes_on"), F.col("_between")).otherwise(0)).alias("_driven"),
        )
    )
    return pieces.where(~at_border).select(*columns).unionByName(joined.select(*columns))
