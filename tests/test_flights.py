"""Flights jobs: checked against plain SQL and hand-made edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeshore.plans import flights as fl
from lakeshore.plans.flights import transforms as t
from lakeshore.functions import lenient_int
from lakeshore.operators import feed_presence, only_in, present_in_both

from tests.conftest import data_dir

PKG = "lakeshore.plans.flights"

CASES = [
    (fl.ingest_airports, "typed_airports"),
    (fl.ingest_flights, "typed_flights"),
    (fl.flights_matched, "matched_flights"),
    (fl.flights_unmatched, "unmatched_flights"),
    (fl.unmatched_by_source, "unmatched_per_source"),
    (fl.unmatched_by_carrier, "unmatched_per_carrier"),
    (fl.flights_dated, "dated_flights"),
    (fl.top_departure_airports, "top_departure_airports"),
    (fl.busiest_airports_from_raw, "top_departure_airports"),
    (fl.delay_anomalies_running, "running_delay_anomalies"),
    (fl.delay_anomalies_all_time, "all_time_delay_anomalies"),
    (fl.carrier_delay_averages, "carrier_delay_averages"),
    (fl.top_routes, "top_routes"),
    (fl.flight_cast_failures, "flight_cast_failures"),
    (fl.reconcile_flight_feeds, "reconcile_row_counts"),
    (fl.flights_batch_run, "batch_row_counts"),
]


def test_lenient_int_examples(spark):
    # Made-up spellings of numbers, like those found in the raw feeds.
    cases = {
        " 7 ": 7, "12.00": 12, "-3.7": -3, ".5": 0, "7.": 7, "+5": 5, "-0.9": 0,
        "": None, "x": None, "1e2": None, "NA": None, "99999999999": None,
        ".": None, "-": None, "1 2": None, None: None, "2147483647": 2147483647,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.v for r in df.select("s", lenient_int("s").alias("v")).collect()}
    assert got == cases


def test_reconcile_nulls_equal(spark):
    schema = "a int, b int"
    first = spark.createDataFrame([(1, None), (1, None), (2, 3)], schema)
    second = spark.createDataFrame([(1, None)], schema)
    presence = feed_presence(first, second, ["a", "b"])
    assert sorted(present_in_both(presence).collect()) == [(1, None)]
    assert [tuple(r) for r in only_in(presence, "a", "b").collect()] == [(2, 3, "a")]


def test_date_examples(spark):
    rows = [(4, 1), (6, 13), (5, 31), (4, 31), (None, 1)]
    df = spark.createDataFrame(rows, "day_of_week int, day_of_month int").withColumn("carrier", F.lit("X"))
    got = {(r.day_of_week, r.day_of_month): r.flight_date for r in t.date_flights(df).collect()}
    assert got == {(4, 1): dt.date(2020, 7, 1), (6, 13): dt.date(2020, 11, 13), (5, 31): dt.date(2020, 12, 31)}


def _dated_rows(spark, rows):
    schema = "day_of_week int, day_of_month int, carrier string, origin_airport_id int, dest_airport_id int, dep_delay int, arr_delay int, flight_date date"
    base = dt.date(2020, 1, 1)
    data = [(1, d, "C", 1, 2, 0, delay, base + dt.timedelta(days=d)) for d, delay in rows]
    return spark.createDataFrame(data, schema)


def test_running_average_example(spark):
    dated = _dated_rows(spark, [(1, 0), (2, 2), (2, 4), (3, -6), (4, 100)])
    out = t.running_delay_anomalies(dated, 3.0).collect()
    assert [(r.arr_delay, r.avg_till_now, r.avg_diff_percent) for r in out] == [(100, 20.0, 5.0)]


def test_all_time_average_example(spark):
    dated = _dated_rows(spark, [(1, 0), (2, 2), (2, 4), (3, -6), (4, 100)])
    assert t.all_time_delay_anomalies(dated, 5.0).count() == 0


def test_null_carrier_is_one_group(spark):
    dated = _dated_rows(spark, [(1, 1), (2, 1), (3, 100)]).withColumn("carrier", F.lit(None).cast("string"))
    out = t.all_time_delay_anomalies(dated, 2.0).collect()
    assert [r.arr_delay for r in out] == [100]


def test_batch_run_reports_and_overwrites(spark, sf001):
    first = {r.output: r.row_count for r in fl.flights_batch_run(spark, sf001).collect()}
    second = {r.output: r.row_count for r in fl.flights_batch_run(spark, sf001).collect()}
    assert first == second
    assert first["matched"] == fl.flights_matched(spark, sf001).count()
    assert first["dated"] == fl.flights_dated(spark, sf001).count()
    assert first["top_airports"] == 10
    assert first["anomalies_running"] == fl.delay_anomalies_running(spark, sf001).count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matched_and_unmatched_partition_the_distinct_union(spark, scale):
    tables = data_dir(scale)
    from lakeshore.sources import read_table

    a = t.type_flights(read_table(spark, tables, "flight_feed"))
    b = t.type_flights(read_table(spark, tables, "flight_feed_raw"))
    distinct_union = a.unionByName(b).distinct()
    presence = t.reconcile(a, b)
    both = t.matched(presence)
    one = t.unmatched(presence).drop("source_of_data")
    assert both.count() + one.count() == distinct_union.count()
    assert both.unionByName(one).exceptAll(distinct_union).count() == 0
    assert both.join(one, t.FLIGHT_COLUMNS, "inner").count() == 0
    assert both.exceptAll(a.intersect(b)).count() == 0 and a.intersect(b).exceptAll(both).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pre_aggregated_averages_equal_window_forms(spark, scale):
    from pyspark.sql import Window

    dated = fl.flights_dated(spark, data_dir(scale))
    running = Window.partitionBy("carrier").orderBy("flight_date")
    whole = Window.partitionBy("carrier")
    want = dated.select(
        *dated.columns,
        F.avg("arr_delay").over(running).alias("avg_till_now"),
        F.avg("arr_delay").over(whole).alias("avg_all_time"),
    )
    from lakeshore.operators import running_mean, whole_group_mean

    got = whole_group_mean(running_mean(dated, ["carrier"], "flight_date", "arr_delay", "avg_till_now"),
                           ["carrier"], "arr_delay", "avg_all_time")
    rounded = lambda df: df.select(*dated.columns, F.round("avg_till_now", 9).alias("r"), F.round("avg_all_time", 9).alias("w"))
    assert got.count() == want.count()
    assert rounded(got).exceptAll(rounded(want)).count() == 0
