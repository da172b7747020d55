"""Predicted arrival delays: accuracy on later flights, and laws on made-up ones."""

from __future__ import annotations

import datetime as dt
from statistics import median

import pytest
from pyspark.sql import functions as F

from lakeshore.plans import flights
from lakeshore.plans.flights.forecast import SPLIT_DATE, predict_arrivals
from tests.conftest import data_dir

SCHEMA = "carrier string, origin_airport_id int, dest_airport_id int, dep_delay int, arr_delay int, flight_date date"
BEFORE, AFTER = SPLIT_DATE - dt.timedelta(days=1), SPLIT_DATE


def _predicted(spark, rows):
    return [r.predicted_delay for r in predict_arrivals(spark.createDataFrame(rows, SCHEMA).coalesce(1)).orderBy("dest_airport_id").collect()]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_later_flights_are_predicted_at_least_as_well_as_by_plain_guesses(spark, scale):
    tables = data_dir(scale)
    dated = flights.flights_dated(spark, tables)
    known = [r for r in dated.where(F.col("flight_date") < SPLIT_DATE).collect() if r.arr_delay is not None]
    found = flights.predict_arrival_delay(spark, tables).collect()
    assert len(found) == dated.where(F.col("flight_date") >= SPLIT_DATE).count()
    assert all(r.predicted_delay is not None and r.predicted_delay == r.predicted_delay for r in found)
    usual, lost = median(r.arr_delay for r in known), {}
    for r in known:
        if r.dep_delay is not None:
            lost.setdefault(r.carrier, []).append(r.arr_delay - r.dep_delay)
    lost = {carrier: median(values) for carrier, values in lost.items()}

    def by_carrier(r):
        return usual if r.dep_delay is None or r.carrier not in lost else r.dep_delay + lost[r.carrier]

    landed = [r for r in found if r.arr_delay is not None]
    errors = [sum(abs(r.arr_delay - guess(r)) for r in landed) / len(landed) for guess in (lambda r: r.predicted_delay, lambda r: usual, by_carrier)]
    print(scale, errors)
    assert errors[0] <= 1.02 * min(errors[1:])


def test_unseen_and_missing_values_get_a_prediction(spark):
    # Made-up flights: carrier A loses 5 minutes on the way, on every route.
    known = [("A", 1, 2, d, d + 5, BEFORE) for d in range(200)]
    asked = [("A", 1, 2, 30, None, AFTER), ("B", 1, 3, 30, 500, AFTER), (None, None, 4, 30, None, AFTER), ("A", 1, 5, None, None, AFTER)]
    assert _predicted(spark, known + asked) == pytest.approx([35, 35, 35, 104], abs=1)


def test_delays_that_departure_does_not_tell(spark):
    known = [("A", 1, 2, d, 10, BEFORE) for d in range(0, 300, 3)]
    assert _predicted(spark, [*known, ("A", 1, 2, 200, None, AFTER)]) == [10]


def test_little_or_nothing_known(spark):
    asked = [("A", 1, 2, 30, 40, AFTER)]
    assert _predicted(spark, asked) == [0]
    assert _predicted(spark, [("A", 1, 2, None, 7, BEFORE), *asked]) == [7]
    assert _predicted(spark, []) == []
