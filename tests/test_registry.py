"""Alerts and their drivers while the car registry changes."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from lakeshore.plans.fleet.registry import CarRegistry, alerts_with_drivers, read_alerts
from lakeshore.sources import Topic
from lakeshore.streaming import drain

CARS = "car_id long, driver_id long"
CHANGE = dt.datetime(2024, 5, 9, tzinfo=dt.timezone.utc)


def _arrive(spark, path, messages):
    """Append made-up messages: (offset, time, car); all of them are too fast."""
    rows = [(o, json.dumps({"event_id": f"e{o}", "current_time": at, "car_id": car, "speed": 150}).encode()) for o, at, car in messages]
    spark.createDataFrame(rows, "offset long, value binary").coalesce(1).write.mode("append").parquet(path)
    return Topic.folder(path)


def _drivers(spark, topic):
    return sorted(((r.offset, r.registry_version, r.driver_id) for r in read_alerts(spark, topic).collect()), key=str)


@pytest.mark.parametrize("broadcast_rows", [1000, 0])
def test_alerts_follow_a_registry_that_changes(spark, tmp_path, broadcast_rows):
    path, registry, alerts = f"{tmp_path}/sensors.parquet", CarRegistry(f"{tmp_path}/registry"), Topic.folder(f"{tmp_path}/alerts")

    def start(to=alerts, checkpoint="checkpoint", **options):
        return alerts_with_drivers(
            spark, Topic.folder(path), registry, to, f"{tmp_path}/{checkpoint}", broadcast_rows=broadcast_rows, **options
        )

    registry.add(spark.createDataFrame([(1, 10), (1, 10), (2, 20), (2, 21), (None, 5), (1 << 32 | 1, 99)], CARS))
    _arrive(spark, path, [(0, "2024-05-08T10:00:00Z", 1), (1, "2024-05-08T10:00:00Z", 2), (2, None, 1), (3, "2024-05-08T10:00:00Z", None)])
    stream = start(processing_time="0 seconds")
    try:
        stream.processAllAvailable()
        registry.add(spark.createDataFrame([(1, 11)], CARS), CHANGE)
        # A late reading, one at the very change, and a car that is no longer listed.
        _arrive(spark, path, [(4, "2024-05-08T23:59:59.999Z", 1), (5, "2024-05-09T00:00:00Z", 1), (6, "2024-05-10T00:00:00Z", 2)])
        stream.processAllAvailable()
    finally:
        stream.stop()
    _arrive(spark, path, [(7, "2024-05-07T00:00:00Z", 2), (8, "2024-05-11T00:00:00Z", 1)])
    drain(start())
    expected = sorted(
        [(0, 1, 10), (1, 1, 20), (1, 1, 21), (2, None, None), (3, 1, None), (4, 1, 10), (5, 2, 11), (6, 2, None), (7, 1, 20), (7, 1, 21), (8, 2, 11)],
        key=str,
    )
    assert _drivers(spark, alerts) == expected
    # Reading the whole topic again, after the change, gives the same drivers.
    again = Topic.folder(f"{tmp_path}/again")
    drain(start(again, "second"))
    assert _drivers(spark, again) == expected


def test_a_repeated_batch_uses_the_versions_it_knew(spark, tmp_path):
    path, registry, alerts = f"{tmp_path}/sensors.parquet", CarRegistry(f"{tmp_path}/registry"), Topic.folder(f"{tmp_path}/alerts")
    registry.add(spark.createDataFrame([(1, 10)], CARS))
    topic = _arrive(spark, path, [(0, "2024-05-10T00:00:00Z", 1)])
    drain(alerts_with_drivers(spark, topic, registry, alerts, f"{tmp_path}/checkpoint"))
    # As after a failure between publishing and committing: the batch has to run again.
    for commit in (tmp_path / "checkpoint" / "commits").iterdir():
        if "0" in commit.name:
            commit.unlink()
    registry.add(spark.createDataFrame([(1, 11)], CARS), CHANGE)
    drain(alerts_with_drivers(spark, topic, registry, alerts, f"{tmp_path}/checkpoint"))
    assert _drivers(spark, alerts) == [(0, 1, 10)]
    _arrive(spark, path, [(1, "2024-05-10T00:00:00Z", 1)])
    drain(alerts_with_drivers(spark, topic, registry, alerts, f"{tmp_path}/checkpoint"))
    assert _drivers(spark, alerts) == [(0, 1, 10), (1, 2, 11)]


def test_versions_are_in_order_of_time(spark, tmp_path):
    registry = CarRegistry(str(tmp_path))
    cars = spark.createDataFrame([(1, 10)], CARS)
    assert [registry.add(cars), registry.add(cars, CHANGE)] == [1, 2]
    for wrong in (None, CHANGE):
        with pytest.raises(ValueError):
            registry.add(cars, wrong)
