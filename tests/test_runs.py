"""Speeding episodes against a plain walk over each car's moments."""

from __future__ import annotations

import datetime as dt
import json
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from lakeshore.plans.fleet import transforms as t
from lakeshore.plans.fleet.logbook import trips

SCHEMA = "event_id string, `current_time` timestamp, car_id int, rpm int, gear int, speed int"
START = dt.datetime(2024, 5, 6, 23, 50)


def _expected(rows, limit=120):
    moments = {}
    for _, at, car, _, _, speed in rows:
        if None not in (at, car, speed):
            moments[car, at] = max(speed, moments.get((car, at), speed))
    episodes = []
    for (car, fast), run in groupby(sorted(moments.items()), lambda item: (item[0][0], item[1] > limit)):
        if fast:
            run = list(run)
            episodes.append((car, run[0][0][1], run[-1][0][1], len(run), max(speed for _, speed in run)))
    return episodes


@pytest.mark.parametrize("stretch", ["minute", "hour", "year"])
def test_episodes_equal_a_plain_walk(spark, stretch):
    """One car sends most readings; its long runs cross many stretches, some of them empty."""
    rng = random.Random(4)
    rows = []
    for i in range(3000):
        at = START + dt.timedelta(seconds=rng.randrange(0, 40_000, 20))
        # Whole quarters of an hour are fast or slow, the rest is mixed.
        base = (at.hour * 4 + at.minute // 15) % 3
        rows.append((str(i), at, rng.choice([1, 1, 1, 2, 3, None]), 1, 1, rng.choice([[121, 150], [90, 120], [119, 120, 121, None]][base])))
    rows += rng.sample(rows, 300)
    found = t.speeding_episodes(spark.createDataFrame(rows, SCHEMA), stretch=stretch)
    assert sorted(tuple(r) for r in found.collect()) == _expected(rows)


@pytest.mark.parametrize("find", [t.speeding_episodes, trips])
def test_windows_meet_few_rows_at_once(spark, find):
    """However well short rows pack, no task sorts and numbers a large share of them."""
    readings = spark.range(4000).selectExpr(
        "cast(id % 2000 as int) as car_id", "timestamp_seconds(1715000000 + id) as `current_time`", "130 as speed"
    )
    per_task = find(readings).groupBy(F.spark_partition_id().alias("task")).count()
    total, most = per_task.agg(F.sum("count"), F.max("count")).first()
    assert total >= 2000 and most < total / 20


def test_no_readings(spark):
    assert t.speeding_episodes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_order_and_redelivery_change_nothing(spark):
    # Made-up messages of one car: 130, 125, 120, 140.
    values = [
        json.dumps({"car_id": 7, "current_time": (START + dt.timedelta(minutes=i)).isoformat() + "Z", "speed": s}).encode()
        for i, s in enumerate([130, 125, 120, 140])
    ]
    for sent in (values, values[::-1] + values[:2]):
        messages = spark.createDataFrame([(v,) for v in sent], "value binary")
        found = t.speeding_episodes(t.decode_readings(messages)).collect()
        assert sorted((r.moments, r.top_speed) for r in found) == [(1, 140), (2, 130)]
