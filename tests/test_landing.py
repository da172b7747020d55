"""Streams that keep bounded state, and tables that are read while they change."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from lakeshore.plans.apps import streams as app_streams
from lakeshore.plans.apps import transforms as app_t
from lakeshore.plans.fleet import landing, streams
from lakeshore.plans.fleet import transforms as t
from lakeshore.sources import Topic, VersionedTable
from lakeshore.streaming import drain

START = dt.datetime(2024, 5, 6, 22, 0)
MESSAGES = "offset long, timestamp timestamp, value binary"


def _arrive(spark, path, messages):
    """Append made-up messages: (offset, minutes after the start, value)."""
    rows = [(offset, START + dt.timedelta(minutes=m), json.dumps(v).encode() if isinstance(v, dict) else v) for offset, m, v in messages]
    spark.createDataFrame(rows, MESSAGES).coalesce(1).write.mode("append").parquet(path)
    return Topic.folder(path)


def _reading(i, day=6):
    return {"event_id": f"e{i}", "current_time": f"2024-05-{day:02}T10:00:{i % 60:02}Z", "car_id": i}


def test_each_reading_lands_once_however_late_it_repeats(spark, tmp_path):
    path, root = f"{tmp_path}/messages.parquet", str(tmp_path)
    portions = [
        [(0, 0, _reading(1)), (1, 1, b"junk"), (2, 2, _reading(1)), (3, 3, {"rpm": 5})],
        [(4, 5000, _reading(1)), (5, 5001, _reading(2, 7)), (6, 5002, b"junk"), (7, 5003, {"rpm": 5})],
        [(8, 9000, _reading(3, 7)), (9, 9001, _reading(2, 7)), (10, 9002, {"rpm": 6})],
        [(11, 9100, _reading(4, 7)), (12, 9101, {**_reading(4, 7), "gear": 2})],
    ]
    table, readers = landing.readings_table(root), []
    for portion in portions:
        topic = _arrive(spark, path, portion)
        drain(landing.land_readings(spark, topic, root, f"{root}/checkpoint", most_parts=2))
        rows = table.read(spark)
        readers.append((rows, rows.count()))
    found = {r.first_offset: (r.reading_date, r.event_id) for r in table.read(spark).collect()}
    days = [dt.date(2024, 5, 6), dt.date(2024, 5, 7)]
    assert found == {0: (days[0], "e1"), 3: (None, None), 5: (days[1], "e2"), 8: (days[1], "e3"), 10: (None, None), 11: (days[1], "e4"), 12: (days[1], "e4")}
    assert sorted(r.offset for r in landing.read_quarantine(spark, root).collect()) == [1, 6]
    # One day was merged; those who read the table before still see every row once.
    assert max(len(v) for v in table.parts(spark).values()) <= 2
    assert len(table.parts(spark)["2024-05-07"]) == 1
    assert [rows.count() for rows, _ in readers] == [n for _, n in readers] == [2, 3, 5, 7]
    # Nothing new arrived: a restart changes nothing.
    drain(landing.land_readings(spark, topic, root, f"{root}/checkpoint", most_parts=2))
    assert table.read(spark).count() == 7


def test_only_possible_repeats_are_compared_whole(spark):
    """Made-up messages: reading 0 comes twice, reading 1 has landed, the others are new."""

    def readings(sent):
        rows = [(offset, START, json.dumps(_reading(i)).encode()) for offset, i in sent]
        return landing.readings_of(spark.createDataFrame(rows, MESSAGES))

    batch, landed = readings([(100 + i, i) for i in range(50)] + [(99, 0)]), readings([(1, 1), (2, 60)])
    repeats = landing.possible_repeats(batch, landed)
    assert sorted(r.event_id for r in batch.join(repeats, "fingerprint", "left_semi").collect()) == ["e0", "e0", "e1"]
    new = landing.not_landed(batch, landed, repeats).collect()
    assert sorted((r.first_offset, r.event_id) for r in new) == [(99, "e0"), *((100 + i, f"e{i}") for i in range(2, 50))]


def test_a_kept_batch_is_decoded_once(spark):
    """Made-up messages: a reading, text that is none, an empty object, no value, and one filled field."""
    values = [json.dumps(_reading(1)).encode(), b"junk", b"{}", None, b'{"rpm": 5}']
    messages = spark.createDataFrame([(i, START, v) for i, v in enumerate(values)], MESSAGES)
    decoded = t.decode_messages(messages).persist()
    readings, failures = landing.readings_of(decoded), t.decode_failures(decoded)
    assert sorted(readings.collect(), key=str) == sorted(landing.readings_of(messages).collect(), key=str)
    assert sorted((r.offset, r.value_text) for r in failures.collect()) == [(1, "junk"), (2, "{}"), (3, None)]
    assert sorted(failures.collect(), key=str) == sorted(t.decode_failures(messages).collect(), key=str)
    for kept in (readings, failures):
        plan = kept._jdf.queryExecution().optimizedPlan().toString()
        assert "InMemoryRelation" in plan and "from_json" not in plan.partition("InMemoryRelation")[0]
    # Texts of readings are not kept with them.
    assert decoded.where("value is not null").count() == 2
    decoded.unpersist()


def test_a_repeated_version_is_not_written_again(spark, tmp_path):
    rows = spark.createDataFrame([(1, 1), (2, None)], "x int, part int")
    table = VersionedTable(str(tmp_path), rows.schema, "part")
    assert table.read(spark).count() == 0
    table.write(rows, 1)
    table.write(rows.where("x = 1"), 2)
    table.write(rows, 2)
    assert sorted(r.x for r in table.read(spark).collect()) == [1, 1, 2]
    table.write(rows.where("x = 1"), 3, whole=True)
    assert sorted(r.x for r in table.read(spark).collect()) == [1, 2]
    assert table.read(spark, before=2).count() == 2 and table.read(spark, only=["1"]).count() == 1


def test_repeats_within_the_delay_are_dropped_with_bounded_state(spark, tmp_path):
    path, kept = f"{tmp_path}/messages.parquet", []
    for hour in range(0, 12, 3):
        messages = [(hour * 100 + i, hour * 60 + i, _reading(hour * 100 + i // 2)) for i in range(40)]
        topic = _arrive(spark, path, messages)
        query = streams.distinct_readings_to_files(spark, topic, f"{tmp_path}/out", f"{tmp_path}/checkpoint", state_partitions=2)
        drain(query)
        kept.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])
    landed = spark.read.parquet(f"{tmp_path}/out")
    assert sorted(map(str, landed.collect())) == sorted(map(str, t.distinct_readings(t.decode_readings(topic.read(spark))).collect()))
    assert max(kept) <= 20


def _review(app, rank, polarity=0.5):
    return {"application_name": app, "sentiment_rank": rank, "sentiment_polarity": polarity}


def test_hourly_sentiment_keeps_recent_hours_only(spark, tmp_path):
    path, kept = f"{tmp_path}/reviews.parquet", []
    sentiment = Topic.folder(f"{tmp_path}/sentiment")
    for hour in range(0, 24, 4):
        messages = [(hour * 10 + i, hour * 60 + 10 * i, _review(f"app{i % 3}", i % 2, None if i % 2 else 0.25)) for i in range(12)]
        topic = _arrive(spark, path, [*messages, (hour * 10 + 99, hour * 60 + 119, b"{}")])
        query = app_streams.hourly_sentiment(spark, topic, sentiment, f"{tmp_path}/checkpoint", state_partitions=2)
        drain(query)
        kept.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])
    rows = app_streams.latest_hourly_sentiment(spark, sentiment).collect()
    # Two hours of three apps in each portion; each row is the last of its hour.
    assert len(rows) == 36 and {r.num_of_positive_sentiments + r.num_of_neutral_sentiments for r in rows} == {2}
    assert {r.avg_sentiment_polarity for r in rows} == {0.25}
    # Six hours have six rows each; the state never holds more than two portions.
    assert max(kept) <= 12
    late = _arrive(spark, path, [(1000, 5, _review("app0", 1))])
    drain(app_streams.hourly_sentiment(spark, late, sentiment, f"{tmp_path}/checkpoint"))
    assert sorted(map(str, app_streams.latest_hourly_sentiment(spark, sentiment).collect())) == sorted(map(str, rows))


@pytest.mark.parametrize("ratings", [["4.5", "NaN", None, "x"]])
def test_an_app_counts_by_its_listing_with_most_reviews(spark, ratings):
    columns = "application_name string, category string, rating string, reviews float, size string, num_of_installs double, price double, age_limit long, genres string, version string"
    rows = [
        ("a", "X", ratings[0], 5.0, None, 10.0, 0.0, 0, "g", "1"),
        ("a", "Y", ratings[0], 4.0, None, 99.0, 0.0, 0, "g", "1"),
        ("a", "Y", ratings[0], float("nan"), None, 99.0, 0.0, 0, "g", "1"),
        ("b", "Y", ratings[1], None, None, 7.0, 0.0, 0, "g", "1"),
        ("b", "X", ratings[2], float("nan"), None, None, 0.0, 0, "g", "1"),
        ("c", None, ratings[3], 1.0, None, None, 0.0, 0, "g", "1"),
    ]
    reviews = spark.createDataFrame([("a", 1), ("a", 1), ("b", -1), ("z", 1), (None, 0)], "application_name string, sentiment_rank long")
    wanted = {("X", 2, 10.0, 4.5, 2, 0, 1), (None, 1, None, None, 0, 0, 0)}
    for listed in (rows, rows + rows[:2]):
        report = app_t.report_per_category(spark.createDataFrame(listed, columns), reviews)
        assert {tuple(r) for r in report.collect()} == wanted
