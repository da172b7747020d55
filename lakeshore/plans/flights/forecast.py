"""Predict how late a flight arrives from what is known at its departure.

Most of an arrival delay is the departure delay.  What flights lose or make up on the way
is learned as a median per carrier and route.  A route with few flights leans on its
carrier, and a carrier with few flights on all flights.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A group's median weighs as much as its parent's once it has this many flights.
EVEN_WEIGHT = 50
SPLIT_DATE = dt.date(2020, 11, 1)


def _median(column: Column | str) -> Column:
    return F.percentile_approx(column, 0.5, 10_000)


def _leaning(parent: Column) -> Column:
    """A group's median, drawn towards its parent's the fewer flights it has."""
    return (F.col("n") * F.col("middle") + EVEN_WEIGHT * parent) / (F.col("n") + EVEN_WEIGHT)


def _look_up(flights: DataFrame, learned: DataFrame, keys: list[str]) -> DataFrame:
    """Add what was learned for the keys; NULL is a key like any other."""
    named = learned.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return flights.join(named, same, "left").drop(*(f"_{k}" for k in keys))


def predict_arrivals(dated: DataFrame, split_date: dt.date = SPLIT_DATE) -> DataFrame:
    """The flights from ``split_date`` on, with ``predicted_delay`` learned from earlier ones.

    Flights without a departure delay get the median arrival delay, and so do all
    flights if that was the better guess for the known ones.  Without any known
    flight the prediction is 0.
    """
    known = dated.where((F.col("flight_date") < F.lit(split_date)) & F.col("arr_delay").isNotNull())
    known = known.withColumn("lost", F.col("arr_delay").cast("long") - F.col("dep_delay"))
    usual, usual_lost = known.agg(_median("arr_delay"), _median("lost")).first()
    later = dated.where(F.col("flight_date") >= F.lit(split_date))
    if usual_lost is None:
        return later.withColumn("predicted_delay", F.lit(float(usual or 0)))

    route = ["carrier", "origin_airport_id", "dest_airport_id"]
    figures = F.count("lost").alias("n"), _median("lost").alias("middle")
    left = known.where("lost is not null")
    carriers = left.groupBy("carrier").agg(*figures).select("carrier", _leaning(F.lit(usual_lost)).alias("carrier_lost"))
    routes = _look_up(left.groupBy(*route).agg(*figures), carriers, ["carrier"])
    routes = routes.select(*route, _leaning(F.col("carrier_lost")).alias("route_lost"))

    def expected(flights: DataFrame) -> DataFrame:
        found = _look_up(_look_up(flights, carriers, ["carrier"]), routes, route)
        on_the_way = F.coalesce("route_lost", "carrier_lost", F.lit(float(usual_lost)))
        return found.withColumn("expected", F.col("dep_delay") + on_the_way).drop("route_lost", "carrier_lost")

    def error(guess: Column) -> Column:
        return F.avg(F.abs(F.col("arr_delay") - guess))

    by_departure, by_median = expected(left).agg(error(F.col("expected")), error(F.lit(usual))).first()
    if by_median < by_departure:
        return later.withColumn("predicted_delay", F.lit(float(usual)))
    return expected(later).withColumn("predicted_delay", F.coalesce("expected", F.lit(float(usual)))).drop("expected")
