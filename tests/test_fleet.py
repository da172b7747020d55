"""Fleet jobs: plain SQL, edge cases, streams equal their batch forms."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeshore.functions import round_quotient
from lakeshore.plans import fleet
from lakeshore.plans.fleet import transforms as t

from tests.conftest import data_dir

PKG = "lakeshore.plans.fleet"

CASES = [
    (fleet.decode_sensor_messages, "decoded_readings"),
    (fleet.distinct_sensor_events, "distinct_readings"),
    (fleet.car_speed_profile, "speed_profile"),
    (fleet.sensor_decode_failures, "decode_failures"),
    (fleet.enrich_sensor_events, "enriched_readings"),
    (fleet.detect_alerts, "alert_readings"),
    (fleet.fleet_alerts_from_raw, "alert_readings"),
    (fleet.alert_rule_counts, "alert_rule_counts"),
    (fleet.enrichment_gaps, "enrichment_gaps"),
    (fleet.top_alerting_drivers, "top_alerting_drivers"),
    (fleet.running_alerts_per_car, "alerts_per_car"),
    (fleet.generate_sensor_events, "generated_readings"),
]


def test_decode_edge_cases(spark):
    # Made-up sensor payloads: mistyped, oversized, malformed and non-object values.
    values = [
        '{"event_id":"a","current_time":"2024-05-06T10:11:12.345Z","car_id":1,"rpm":"3100","gear":3,"speed":88}',
        '{"event_id":"b","car_id":99999999999,"rpm":3100.5,"speed":null,"extra":1}',
        "", "null", "{}", "[1,2]", '{"event_id":"c", "car', "oops",
    ]
    msgs = spark.createDataFrame([(i, dt.datetime(2024, 5, 6), v.encode()) for i, v in enumerate(values)],
                                 "offset bigint, timestamp timestamp, value binary")
    rows = t.decode_readings(msgs).collect()
    assert rows[0].rpm is None and rows[0].speed == 88 and rows[0].current_time == dt.datetime(2024, 5, 6, 10, 11, 12, 345000)
    assert rows[1].event_id == "b" and rows[1].car_id is None and rows[1].rpm is None
    assert all(all(v is None for v in r) for r in rows[2:])
    assert sorted(r.offset for r in t.decode_failures(msgs).collect()) == [2, 3, 4, 5, 6, 7]


def test_expected_gear_and_rules(spark):
    rows = [(14,), (15,), (45,), (75,), (195,), (None,)]
    df = spark.createDataFrame(rows, "speed int").select(round_quotient("speed", 30).alias("g"))
    got = [r.g for r in df.collect()]
    assert got == [0.0, 1.0, 2.0, 3.0, 7.0, None]
    schema = "speed int, rpm int, gear int, expectedGear double"
    cases = spark.createDataFrame(
        [(120, 6000, 4, 4.0), (121, 6000, 4, 4.0), (120, 6001, 4, 4.0), (120, 6000, 3, 4.0), (None, 7000, 1, None), (None, None, None, None)],
        schema,
    )
    kept = [tuple(r) for r in t.alerts(cases).collect()]
    assert kept == [(121, 6000, 4, 4.0), (120, 6001, 4, 4.0), (120, 6000, 3, 4.0), (None, 7000, 1, None)]


def test_unknown_car_kept(spark):
    readings = spark.createDataFrame([("e", None, 5, 4, 1, 30), ("f", None, 999, 4, 1, 30)],
                                     "event_id string, current_time timestamp, car_id int, rpm int, gear int, speed int")
    cars = spark.createDataFrame([(5, 50, 1, 8), (5, 51, 2, 2)], t.CAR_SCHEMA)
    out = t.enrich_readings(readings, cars, t.model_dimension(spark), t.color_dimension(spark))
    got = sorted((r.eventId, r.driver_id, r.carModel, r.colorName) for r in out.collect())
    assert got == [("e", 50, "3", None), ("e", 51, "6", "Red"), ("f", None, None, None)]


def test_generator_is_deterministic(spark, sf001):
    cars = fleet.jobs.registered_cars(spark, sf001)
    start = dt.datetime(2024, 5, 6, tzinfo=dt.timezone.utc)
    a = t.generate_readings(cars, 5, start, 3)
    b = t.generate_readings(cars.repartition(7), 5, start, 3)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    n_cars = cars.select("car_id").distinct().count()
    assert a.count() == n_cars * 5
    assert a.select("event_id").distinct().count() == n_cars * 5
    bounds = a.agg(F.min("speed"), F.max("speed"), F.min("rpm"), F.max("rpm"), F.min("gear"), F.max("gear")).first()
    assert bounds[0] >= 0 and bounds[1] <= 199 and bounds[2] >= 0 and bounds[3] <= 7999 and bounds[4] >= 1 and bounds[5] <= 7


def test_generated_events_round_trip(spark, sf001):
    published = fleet.generate_sensor_events(spark, sf001, ticks=3)
    cars = fleet.jobs.registered_cars(spark, sf001)
    direct = t.generate_readings(cars, 3, fleet.jobs.GENERATOR_START, 7)
    assert published.exceptAll(direct).count() == 0 and direct.exceptAll(published).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_salted_enrichment_equals_broadcast(spark, scale):
    tables = data_dir(scale)
    readings = t.decode_readings(fleet.jobs.sensor_topic(tables).read(spark))
    cars = fleet.jobs.registered_cars(spark, tables)
    dims = (t.model_dimension(spark), t.color_dimension(spark))
    broadcast = t.enrich_readings(readings, cars, *dims)
    salted = t.enrich_readings(readings, cars, *dims, broadcast_rows=0)
    assert salted.count() == broadcast.count()
    assert salted.exceptAll(broadcast).count() == 0 and broadcast.exceptAll(salted).count() == 0
    gaps = t.enrichment_gaps(readings, cars, *dims, broadcast_rows=0).first()
    assert gaps == t.enrichment_gaps(readings, cars, *dims).first()


def test_salted_join_spreads_a_hot_key(spark):
    from lakeshore.operators import salted_left_join

    left = spark.range(4000).selectExpr("CAST(7 AS INT) AS car_id", "id")
    right = spark.createDataFrame([(7, "x")], "pid bigint, name string")
    out = salted_left_join(left, right, "car_id", "pid", 8, ["id"])
    assert out.count() == 4000 and out.where("name = 'x'").count() == 4000
    per_salt = left.selectExpr("pmod(xxhash64(id), 8) AS s").groupBy("s").count().collect()
    assert len(per_salt) == 8 and max(r["count"] for r in per_salt) < 1000


def test_generated_cars(spark, tmp_path):
    cars = t.generate_cars(spark, 500, seed=3)
    again = t.generate_cars(spark, 500, seed=3)
    assert cars.exceptAll(again).count() == 0
    stats = cars.agg(
        F.countDistinct("car_id"), F.min("car_id"), F.max("car_id"), F.min("driver_id"), F.max("driver_id"),
        F.min("model_id"), F.max("model_id"), F.min("color_id"), F.max("color_id"),
    ).first()
    assert stats[0] == 500 and 1_000_000 <= stats[1] and stats[2] <= 9_999_999
    assert 100_000_000 <= stats[3] and stats[4] <= 999_999_999
    assert 1 <= stats[5] and stats[6] <= 7 and 1 <= stats[7] and stats[8] <= 7
    written = fleet.jobs.write_generated_cars(spark, str(tmp_path / "lake"), n=20)
    assert written.count() == 20 and written.columns == ["car_id", "driver_id", "model_id", "color_id"]
    dims = fleet.jobs.write_fleet_dimensions(spark, str(tmp_path / "lake"))
    assert dims["car_models"].count() == 7 and dims["car_colors"].count() == 7


def test_enrichment_can_keep_event_time(spark, sf001):
    readings = t.decode_readings(fleet.jobs.sensor_topic(sf001).read(spark))
    cars = fleet.jobs.registered_cars(spark, sf001)
    out = t.enrich_readings(readings, cars, t.model_dimension(spark), t.color_dimension(spark), keep_event_time=True)
    assert out.columns[0] == "eventTime" and out.columns[1:] == t.ENRICHED_SCHEMA.fieldNames()
    base = t.enrich_readings(readings, cars, t.model_dimension(spark), t.color_dimension(spark))
    assert out.drop("eventTime").exceptAll(base).count() == 0 and out.count() == base.count()


def test_fleet_dimensions_content(spark, tmp_path):
    dims = fleet.jobs.write_fleet_dimensions(spark, str(tmp_path / "lake"))
    models = sorted(tuple(r) for r in dims["car_models"].collect())
    colors = sorted(tuple(r) for r in dims["car_colors"].collect())
    assert models == sorted(t.MODELS) and colors == sorted(t.COLORS)
    assert dims["car_models"].columns == ["modelId", "carBrand", "carModel"]
    assert dims["car_colors"].columns == ["colorId", "colorName"]


def test_a_filter_on_readings_does_not_parse_messages_again(spark):
    """Made-up messages: one too fast, one slow, two without a reading."""
    values = [b'{"speed": 150, "gear": 5}', b'{"speed": 30, "gear": 1}', b"junk", None]
    messages = spark.createDataFrame(list(enumerate(values)), "offset long, value binary")
    readings = t.decode_readings(messages, keep=["offset"])
    assert [r.speed for r in readings.orderBy("offset").collect()] == [150, 30, None, None]
    fast = readings.where("speed > 120 or rpm > 6000 or gear > 5")
    assert [r.offset for r in fast.collect()] == [0]
    filters = [line for line in fast._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in line]
    assert filters and not any("from_json" in line for line in filters)
