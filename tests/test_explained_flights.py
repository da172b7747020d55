"""Unmatched flights explained as revisions or as missing from a feed."""

from __future__ import annotations

import pytest

from lakeshore.plans import flights
from lakeshore.plans.flights import transforms as t
from lakeshore.plans.sql import plain_sql
from tests.conftest import data_dir
from tests.sql_check import assert_same_rows

SCHEMA = (
    "day_of_month int, day_of_week int, carrier string, origin_airport_id int, dest_airport_id int,"
    " dep_delay int, arr_delay int, source_of_data string"
)


def _explained(spark, first, second, carrier="AA"):
    rows = [(1, 2, carrier, 3, 4, *delays, feed) for feed, feed_rows in (("flights", first), ("flights_raw", second)) for delays in feed_rows]
    found = t.explain_unmatched(spark.createDataFrame(rows, SCHEMA)).select("finding", "dep_delay", "arr_delay", "raw_dep_delay", "raw_arr_delay")
    return sorted((tuple(r) for r in found.collect()), key=str)


def test_one_changed_delay_makes_a_pair(spark):
    assert _explained(spark, [(5, 7)], [(5, 9), (6, 9)]) == [("only_flights_raw", None, None, 6, 9), ("revised", 5, 7, 5, 9)]
    # A flight in several pairs, through either delay.
    assert _explained(spark, [(5, 7)], [(5, 9), (6, 7)], None) == [("revised", 5, 7, 5, 9), ("revised", 5, 7, 6, 7)]


def test_null_delays_equal_only_each_other(spark):
    assert _explained(spark, [(None, 7), (1, None)], [(None, 9), (0, 0)]) == [
        ("only_flights", 1, None, None, None),
        ("only_flights_raw", None, None, 0, 0),
        ("revised", None, 7, None, 9),
    ]
    assert _explained(spark, [], []) == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_against_plain_sql(spark, scale):
    tables = data_dir(scale)
    assert_same_rows(flights.explain_unmatched_flights(spark, tables), plain_sql("lakeshore.plans.flights", "explained_flights"), tables)
