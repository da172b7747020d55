"""Trips of cars against a plain walk over each car's moments."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from lakeshore.plans import fleet
from lakeshore.plans.fleet.logbook import trips
from lakeshore.plans.sql import plain_sql
from tests.conftest import data_dir
from tests.sql_check import assert_same_rows

SCHEMA = "car_id int, `current_time` timestamp, speed int"
START = dt.datetime(2024, 5, 6, 22, 10)


def _expected(rows, gap):
    moments = {}
    for car, at, speed in rows:
        if None not in (car, at, speed):
            moments[car, at] = max(speed, moments.get((car, at), speed))
    found = []
    for (car, at), speed in sorted(moments.items()):
        last = found[-1] if found else None
        if last and last[0] == car and at - last[2] <= gap:
            km = last[5] + (last[6] + speed) / 2 * (at - last[2]).total_seconds() / 3600
            found[-1] = (car, last[1], at, last[3] + 1, max(last[4], speed), km, speed)
        else:
            found.append((car, at, at, 1, speed, 0.0, speed))
    return [row[:6] for row in found]


@pytest.mark.parametrize("stretch", ["minute", "hour", "year"])
@pytest.mark.parametrize("gap", [1, 30, 90])
def test_trips_equal_a_plain_walk(spark, stretch, gap):
    rng = random.Random(3)
    rows = [
        (rng.choice([1, 1, 1, 2, 3, None]), START + dt.timedelta(seconds=rng.randrange(0, 90_000, 30)), rng.choice([0, 50, 130, None]))
        for _ in range(1500)
    ]
    # One pause of exactly the longest length, and one a microsecond longer.
    minutes = dt.timedelta(minutes=gap)
    rows += [(4, START, 60), (4, START + minutes, 60), (4, START + 2 * minutes + dt.timedelta(microseconds=1), 60)]
    rows += rows[:100]
    found = sorted(tuple(r) for r in trips(spark.createDataFrame(rows, SCHEMA), gap, stretch).collect())
    expected = _expected(rows, minutes)
    assert [r[:5] for r in found] == [r[:5] for r in expected]
    assert [r[5] for r in found] == pytest.approx([r[5] for r in expected])


def test_no_readings(spark):
    assert trips(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_against_plain_sql(spark, scale):
    tables = data_dir(scale)
    assert_same_rows(fleet.car_logbook(spark, tables), plain_sql("lakeshore.plans.fleet", "car_trips"), tables)
