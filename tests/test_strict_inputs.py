"""Inputs that look almost right are rejected, and nothing else is lost."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from lakeshore.functions import decode_json, json_array_elements, json_object_unreadable, to_double, to_float
from lakeshore.plans import exports, feeds, flights
from lakeshore.plans.apps import streams as app_streams
from lakeshore.plans.feeds import transforms as feed_t
from lakeshore.plans.fleet import transforms as fleet_t
from lakeshore.plans.flights import transforms as flight_t
from lakeshore.sources import Lake, Topic, stream_parquet
from lakeshore.streaming import drain


def _texts(spark, texts):
    return spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "i int, v string").coalesce(1)


def test_only_whole_json_objects_decode(spark):
    # Made-up messages: text after the object, two objects, and every cut-off start.
    whole = '{"a":1,"b":{"c":[2]}}'
    bad = [whole + " junk", whole + whole, f"[{whole}]", "null", "", *(whole[:i] for i in range(1, len(whole)))]
    rows = _texts(spark, [whole, whole + " \n", *bad]).select("i", decode_json("v", "a int").alias("r"), json_object_unreadable("v").alias("u"))
    got = sorted((r.i, r.r and r.r.a, r.u) for r in rows.collect())
    assert [(a, u) for _, a, u in got[:2]] == [(1, False)] * 2
    assert all((a, u) == (None, True) for _, a, u in got[2:])


def test_fields_of_another_type_are_null(spark):
    # Made-up readings; each has one value that is no JSON or of the wrong type.
    good = {"event_id": "12", "current_time": "2024-05-06T10:11:12.345Z", "car_id": 7}
    at = dt.datetime(2024, 5, 6, 10, 11, 12, 345000)
    cases = [
        (json.dumps(good), ("12", at, 7)),
        ("{'car_id':1}", (None, None, None)),
        ('{"event_id":"x","car_id":NaN}', (None, None, None)),
        *((json.dumps(good | {"event_id": x}), (None, at, 7)) for x in (12, 1.5e30, True, {"a": 1}, [1], None)),
        *((json.dumps(good | {"current_time": x}), ("12", None, 7)) for x in (1715000000, 2024, "late", {}, False)),
        *((json.dumps(good | {"car_id": x}), ("12", at, None)) for x in ("7", 1.5, 2**40)),
        *((json.dumps(good | {"event_id": x}), (x, at, 7)) for x in ("{}", "[1", "true", "-1e5", "")),
    ]
    rows = _texts(spark, [text for text, _ in cases]).select("i", fleet_t.decode_json("v", fleet_t.SENSOR_SCHEMA).alias("r"))
    got = {r.i: (r.r.event_id, r.r.current_time, r.r.car_id) if r.r else (None,) * 3 for r in rows.collect()}
    assert got == {i: wanted for i, (_, wanted) in enumerate(cases)}


def test_feed_records_are_strict_json(spark):
    pages = _texts(spark, ["[{'a':1}]", '[{"vendorid":2}]']).select(F.col("v").alias("body"))
    assert [r.vendorid for r in feed_t.decode_trips(feed_t.split_pages(pages)).collect()] == ["2"]
    body = '{"results":["x",null,{"T":"A","t":5},{"T":7,"t":6}]}'
    envelopes = _texts(spark, [body, "{'results':[{}]}", '{"results":7}']).select(F.col("v").alias("body"))
    assert [json.loads(r.value) for r in feed_t.split_envelopes(envelopes).collect()] == json.loads(body)["results"]
    assert [(r[0], r[7]) for r in feed_t.typed_bars(envelopes).collect()] == [(None, None), (None, None), ("A", 5), (None, 6)]


def test_array_elements_are_json_texts(spark):
    rows = _texts(spark, ['[{"a": 1.50}, null, "x", 2, true, [3]]', '[{"a":1}] junk', "[]", "{}"])
    got = [r.e for r in rows.orderBy("i").select(json_array_elements("v").alias("e")).collect()]
    assert [json.loads(x) for x in got[0]] == [{"a": 1.5}, None, "x", 2, True, [3]]
    assert got[1:] == [None, [], None]


def test_numbers_have_no_type_letters(spark):
    rows = _texts(spark, ["4.5", "4.5d", "3f", "1e2", "7.D"]).orderBy("i").select(to_double("v").alias("d"), to_float("v").alias("f"))
    assert [(r.d, r.f) for r in rows.collect()] == [(4.5, 4.5), (None, None), (None, None), (100.0, 100.0), (None, None)]


@pytest.mark.parametrize("field", ["event_id", "current_time", "car_id", "rpm", "gear", "speed"])
def test_message_with_one_readable_field_is_no_failure(spark, field):
    value = {"event_id": "x", "current_time": "2024-05-06T10:11:12.345Z"}.get(field, 5)
    sent = spark.createDataFrame(
        [(1, dt.datetime(2024, 5, 6), json.dumps({field: value}).encode()), (2, dt.datetime(2024, 5, 6), b"{}")],
        "offset long, timestamp timestamp, value binary",
    )
    assert [r.offset for r in fleet_t.decode_failures(sent).collect()] == [2]


def test_no_ticks_give_no_readings(spark):
    cars = spark.createDataFrame([(1,), (2,)], "car_id long")
    start = dt.datetime(2024, 5, 6, tzinfo=dt.timezone.utc)
    assert [fleet_t.generate_readings(cars, n, start, 7).count() for n in (0, 1, 3)] == [0, 2, 6]


def test_empty_feed_is_reported(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/flight_feed.parquet")
    report = flight_t.cast_failures({"flights": feed, "flights_raw": feed.limit(0)})
    rows = report.collect()
    assert len(rows) == 12 and {r.raw_values for r in rows if r.feed == "flights_raw"} == {0}


def test_bars_without_a_key_stay(spark):
    # Made-up envelopes: a bar without a ticker fetched twice, and one without a time.
    body = '{"results":[{"t":1,"c":1.0},{"T":"A","c":2.0},{"T":"A","t":1,"c":3.0}]}'
    at = dt.datetime(2024, 1, 2)
    rows = spark.createDataFrame([(1, at, body), (2, at, body)], "fetch_id bigint, fetched_at timestamp, body string")
    assert sorted(r.c for r in feed_t.latest_bars(rows).collect()) == [1.0, 2.0, 3.0]


def test_stock_results_can_be_written(spark, sf001, tmp_path):
    for job in (feeds.stock_bars_typed, feeds.distinct_stock_bars):
        result = job(spark, sf001)
        path = str(tmp_path / job.__name__)
        result.write.parquet(path)
        assert result.sparkSession.read.parquet(path).count() == result.count() > 0
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_two_publishers_keep_each_others_messages(spark, tmp_path):
    source, topic = str(tmp_path / "in"), Topic.folder(str(tmp_path / "topic"))
    spark.range(2).select(F.col("id").cast("string").alias("value")).write.parquet(source)
    for name in ("one", "two", "one"):
        drain(topic.publish_stream(stream_parquet(spark, source, "value string"), str(tmp_path / name)))
    assert sorted(r.value for r in topic.read_values(spark).collect()) == ["0", "0", "1", "1"]


def test_results_outlive_other_jobs(spark, sf001):
    matched = flights.flights_matched(spark, sf001)
    n = matched.count()
    flights.flights_unmatched(spark, sf001)
    assert matched.count() == n


def test_each_threshold_has_its_own_anomalies(spark, sf001, tmp_path):
    stages = flights.jobs.FlightStages(spark, sf001, Lake(str(tmp_path / "lake")))
    low, high = stages.anomalies_running(3.0), stages.anomalies_running(50.0)
    assert low.count() > high.count()


def test_anomalies_leave_flights_where_they_are(spark, sf001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in (flights.delay_anomalies_running, flights.delay_anomalies_all_time):
            plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
            assert "SortMergeJoin" not in plan and "flight_feed" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_updates_are_printed(spark, tmp_path):
    topic = Topic.folder(str(tmp_path / "topic"))
    topic.publish(spark.createDataFrame([('{"application_name":"x"}',)], "value string"))
    query = app_streams.watch_review_stats(spark, topic)
    query.awaitTermination()
    assert query.exception() is None and query.lastProgress["numInputRows"] == 1


def test_exports_load_with_line_breaks_and_empty_text(spark, tmp_path):
    folder = tmp_path / "apps"
    folder.mkdir()
    # Made-up export: quotes, a comma, a line break, empty text and a missing cell.
    (folder / "a.csv").write_text('App,Current Ver\n"a ""b"", c\nd",""\nx,\\N\n')
    rows = exports.read_export(spark, str(folder), r"\N").collect()
    assert [tuple(r) for r in rows] == [('a "b", c\nd', ""), ("x", None)]
    profile = exports.column_profile({"t": spark.createDataFrame([(0.0, "a"), (-0.0, None), (float("nan"), "")], "x double, y string")})
    assert sorted(tuple(r) for r in profile.collect()) == [("t", "x", 3, 3, 2), ("t", "y", 3, 2, 2)]
