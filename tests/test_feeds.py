"""Feed jobs: plain SQL, round trips, the T/t case clash, partitions."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from lakeshore.plans import feeds
from lakeshore.plans.feeds import jobs
from lakeshore.plans.feeds import transforms as t
from lakeshore.sources import Topic
from lakeshore.streaming import drain

PKG = "lakeshore.plans.feeds"

CASES = [
    (feeds.land_taxi_trips, "landed_trips"),
    (feeds.taxi_pages_to_trips, "landed_trips"),
    (feeds.taxi_partitions_read_back, "trips_per_vendor"),
    (feeds.stock_bars_typed, "typed_bars"),
    (feeds.feed_page_failures, "page_failures"),
    (feeds.distinct_taxi_trips, "distinct_page_trips"),
    (feeds.distinct_stock_bars, "latest_bars"),
    (feeds.stock_price_trends, "price_trends"),
    (feeds.taxi_demand_by_hour, "demand_by_hour"),
    (feeds.publish_stock_bars_typed, "dated_bars"),
]


def _pages(spark, bodies):
    return spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "fetch_id bigint, body string")


def test_trip_messages_keep_every_field(spark):
    # Made-up trip pages: nulls, numbers, padded ids, an empty and a cut-off page.
    bodies = ['[{"vendorid":"02","x":null,"n":2.5},{"vendorid":2,"y":"z"}]', "[]", '[{"vendorid":"1"', "{}"]
    values = [json.loads(r.value) for r in t.split_pages(_pages(spark, bodies)).collect()]
    assert values == [{"vendorid": "02", "x": None, "n": 2.5}, {"vendorid": 2, "y": "z"}]
    trips = t.decode_trips(t.split_pages(_pages(spark, bodies))).collect()
    assert [r.vendorid for r in trips] == ["02", "2"]


def test_bar_keys_differ_by_case(spark):
    body = '{"results":[{"T":"AAA","t":1700000000000,"c":66}],"status":"OK"}'
    bars = t.typed_bars(spark.createDataFrame([(body,)], "body string"))
    assert bars.columns == t.BAR_FIELDS
    row = bars.first()
    assert (row[0], row[7], row[4]) == ("AAA", 1700000000000, 66.0)
    msg = json.loads(t.split_envelopes(spark.createDataFrame([(body,)], "body string")).first().value)
    assert msg == {"T": "AAA", "t": 1700000000000, "c": 66}


def test_partition_filter_prunes(spark, sf001):
    trips = feeds.land_taxi_trips(spark, sf001)
    path = trips.inputFiles()[0].split("/vendor=")[0]
    one = feeds.jobs.read_landed_trips(spark, path, "1")
    assert "PartitionFilters: [isnotnull(vendor" in one._jdf.queryExecution().executedPlan().toString()
    assert one.count() == trips.where(F.col("vendorid") == "1").count() > 0


def test_latest_bar_wins(spark):
    import datetime as dt

    # Made-up envelopes: the same bar fetched twice with a revised close.
    old = '{"results":[{"T":"AAA","t":1,"c":1.0},{"T":"BBB","t":1,"c":5.0}]}'
    new = '{"results":[{"T":"AAA","t":1,"c":2.0}]}'
    envelopes = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 2, 9), old), (2, dt.datetime(2024, 1, 2, 10), new)],
        "fetch_id bigint, fetched_at timestamp, body string",
    )
    got = sorted((r[0], r[4]) for r in t.latest_bars(envelopes).collect())
    assert got == [("AAA", 2.0), ("BBB", 5.0)]


def _envelopes(spark, fetches):
    """Made-up envelopes: (fetched_at minute, fetch_id, bars as (ticker, time, close))."""
    rows = [
        (f"2024-01-02 10:{minute:02}:00", key, json.dumps({"results": [{"T": a, "t": b, "c": c} for a, b, c in bars]}))
        for minute, key, bars in fetches
    ]
    return spark.createDataFrame(rows, "fetched_at string, fetch_id bigint, body string").withColumn("fetched_at", F.to_timestamp("fetched_at"))


def test_price_trends_follow_the_last_fetch(spark):
    first = [("A", 1, 10.0), ("A", 2, 0.0), ("A", 5, 6), ("a", 1, 1.0), (None, 1, 1.0), ("A", 7, None)]
    fetches = [(1, 9, first), (2, 3, [("A", 1, 20.0)]), (2, 4, [("A", 1, 30.0), ("A", 1, 40.0)])]
    wanted = [("A", 1, 40.0, None, None, 40.0), ("A", 2, 0.0, 40.0, -1.0, 20.0), ("A", 5, 6.0, 0.0, None, 3.0), ("a", 1, 1.0, None, None, 1.0)]
    for again in ([], [(3, 11, [("A", 1, 40.0)])], [(1, 1, first)]):
        found = t.price_trends(_envelopes(spark, fetches + again), days=2).collect()
        assert sorted(tuple(r) for r in found) == wanted


def test_hours_are_as_written(spark):
    # Made-up trips over the change to summer time, with unreadable times.
    times = [
        ("2024-03-10T02:30:00.000", "2024-03-10T03:30:00"),
        ("2024-03-10T02:59:59", "2024-03-10T02:29:59.000"),
        ("2024-03-10T02:00:00", "late"),
        ("2024-02-30T02:00:00", "2024-03-10T03:30:00"),
        (2024, None),
        ("2024-03-10 02:00:00", None),
        ("2024-03-10T05:00:00", None),
    ]
    body = json.dumps([{"lpep_pickup_datetime": a, "lpep_dropoff_datetime": b} for a, b in times])
    pages = spark.createDataFrame([(1, 0, body), (2, 0, body)], "fetch_id bigint, page_offset bigint, body string")
    found = sorted((str(r.pickup_date), r.pickup_hour, r.trips, r.avg_minutes) for r in t.demand_by_hour(pages).collect())
    assert found == [("2024-03-10", 2, 3, 15.0), ("2024-03-10", 5, 1, None)]


def test_landing_bars_resumes(spark, sf001, tmp_path):
    topic = Topic.folder(f"{tmp_path}/topic")
    for _ in range(2):
        jobs.publish_bars(spark, sf001, topic)
        drain(jobs.land_bars(spark, topic, f"{tmp_path}/bars", f"{tmp_path}/checkpoint"))
    drain(jobs.land_bars(spark, topic, f"{tmp_path}/bars", f"{tmp_path}/checkpoint"))
    assert spark.read.parquet(f"{tmp_path}/bars").count() == 2 * feeds.stock_bars_typed(spark, sf001).count()
