"""Streams over many micro-batches, live triggers and the topic transports."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lakeshore.functions import encode_json
from lakeshore.plans import apps
from lakeshore.plans.apps import streams
from lakeshore.plans.apps import transforms as t
from lakeshore.plans.fleet import streams as fleet_streams
from lakeshore.sources import Topic, read_table
from lakeshore.streaming import drain


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_sentiment_over_many_micro_batches_equals_batch(spark, odd, tmp_path):
    reviews = t.clean_review_rows(read_table(spark, odd, "app_reviews"))
    listings = t.clean_listings(read_table(spark, odd, "app_catalog"))
    topic = Topic.folder(str(tmp_path / "reviews"))
    for portion in reviews.randomSplit([1.0] * 4, 5):
        topic.publish(encode_json(portion.repartition(3)))
    stats = Topic.folder(str(tmp_path / "stats"))
    query = streams.running_sentiment(spark, topic, listings, stats, str(tmp_path / "ck"), max_files_per_trigger=2)
    drain(query)
    assert query.lastProgress["batchId"] >= 3
    _same(streams.latest_review_stats(spark, stats), apps.review_sentiment_batch(spark, odd))


def test_processing_time_trigger_runs_until_stopped(spark, sf001, tmp_path):
    topic = Topic.folder(str(tmp_path / "stats"))
    topic.publish(encode_json(apps.review_sentiment_batch(spark, sf001)))
    sink = str(tmp_path / "sink")
    query = streams.consume_review_stats(spark, topic, sink, str(tmp_path / "ck"), processing_time="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert spark.read.parquet(sink).count() == apps.review_sentiment_batch(spark, sf001).count()


def test_alert_counts_over_many_micro_batches(spark, sf001, tmp_path):
    from lakeshore.plans import fleet

    alerts = fleet.detect_alerts(spark, sf001)
    topic = Topic.folder(str(tmp_path / "alerts"))
    for portion in alerts.randomSplit([1.0] * 3, 9):
        topic.publish(encode_json(portion))
    counts = Topic.folder(str(tmp_path / "counts"))
    drain(fleet_streams.running_alert_counts(spark, topic, counts, str(tmp_path / "ck"), state_partitions=3))
    want = alerts.groupBy("carId").count().withColumnRenamed("count", "alerts")
    _same(fleet_streams.latest_alert_counts(spark, counts), want)


def test_kafka_topics_need_the_connector(spark):
    topic = Topic.kafka("broker:9092", "sensors")
    assert topic.is_kafka
    with pytest.raises(AnalysisException, match="(?i)kafka"):
        topic.read_stream(spark, starting_offsets="earliest", fail_on_data_loss=False)


def test_review_publishing_resumes_without_gaps_or_repeats(spark, odd, tmp_path):
    reviews = t.clean_review_rows(read_table(spark, odd, "app_reviews"))
    first, second = reviews.randomSplit([1.0, 1.0], 3)
    folder = str(tmp_path / "reviews_table")
    topic = Topic.folder(str(tmp_path / "topic"))
    ck = str(tmp_path / "ck")
    first.write.mode("append").parquet(folder)
    drain(streams.publish_review_files(spark, folder, topic, ck))
    after_first = topic.read(spark).count()
    drain(streams.publish_review_files(spark, folder, topic, ck))
    assert topic.read(spark).count() == after_first
    second.write.mode("append").parquet(folder)
    drain(streams.publish_review_files(spark, folder, topic, ck))
    decoded = topic.read_values(spark).select(F.from_json("value", t.REVIEW_SCHEMA).alias("r")).select("r.*")
    _same(decoded, reviews)


class _RecordingReader:
    """Stands in for a stream reader and records the options it is given."""

    def __init__(self):
        self.calls = {}

    def format(self, name):
        self.calls["format"] = name
        return self

    def option(self, key, value):
        self.calls[key] = value
        return self

    def load(self):
        return self.calls


class _Session:
    def __init__(self):
        self.readStream = _RecordingReader()
        self.read = _RecordingReader()

        class _Context:
            defaultParallelism = 12

        self.sparkContext = _Context()


def test_kafka_reader_options():
    session = _Session()
    topic = Topic.kafka("broker-1:9092,broker-2:9092", "sensors")
    calls = topic.read_stream(session, starting_offsets="earliest", fail_on_data_loss=False)
    assert calls == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker-1:9092,broker-2:9092",
        "subscribe": "sensors",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "minPartitions": "12",
    }
    limited = Topic.kafka("broker-1:9092", "sensors", max_offsets=500).read_stream(_Session())
    assert limited["maxOffsetsPerTrigger"] == "500"
    batch = topic.read(session)
    assert batch["startingOffsets"] == "earliest" and batch["minPartitions"] == "12"
    assert topic.position == "offset" and Topic.folder("/x/y").position == "part"


class _RecordingWriter(_RecordingReader):
    def outputMode(self, mode):
        self.calls["outputMode"] = mode
        return self

    def trigger(self, **kwargs):
        self.calls["trigger"] = kwargs
        return self

    def start(self):
        return self.calls

    def save(self):
        return self.calls


class _Frame:
    """Stands in for a DataFrame of messages."""

    columns = ["key", "value"]

    def __init__(self):
        self.writeStream = _RecordingWriter()
        self.write = _RecordingWriter()

    def select(self, *columns):
        return self


def test_kafka_writer_options(spark):
    topic = Topic.kafka("broker:9092", "review_stats")
    stream = _Frame()
    calls = topic.publish_stream(stream, "/shared/ck/stats", mode="update")
    assert calls == {
        "outputMode": "update",
        "checkpointLocation": "/shared/ck/stats",
        "trigger": {"availableNow": True},
        "format": "kafka",
        "kafka.bootstrap.servers": "broker:9092",
        "topic": "review_stats",
    }
    live = _Frame()
    assert topic.publish_stream(live, "/shared/ck/live", processing_time="1 minute")["trigger"] == {"processingTime": "1 minute"}
    batch = _Frame()
    topic.publish(batch)
    assert batch.write.calls == {"format": "kafka", "kafka.bootstrap.servers": "broker:9092", "topic": "review_stats"}


def test_live_alert_service_matches_bounded_run(spark, sf001, tmp_path):
    from lakeshore.plans import fleet
    from lakeshore.plans.fleet import jobs as fleet_jobs

    alerts = Topic.folder(str(tmp_path / "alerts"))
    query = fleet_streams.raw_to_alerts(
        spark,
        fleet_jobs.sensor_topic(sf001),
        fleet_jobs.registered_cars(spark, sf001),
        alerts,
        str(tmp_path / "ck"),
        processing_time="1 second",
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    _same(fleet_streams.decode_enriched(alerts.read(spark)), fleet.detect_alerts(spark, sf001))


def test_stats_consumer_appends_every_update_across_restarts(spark, sf001, tmp_path):
    stats = apps.review_sentiment_batch(spark, sf001)
    topic = Topic.folder(str(tmp_path / "stats"))
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    topic.publish(encode_json(stats))
    drain(streams.consume_review_stats(spark, topic, sink, ck))
    first = spark.read.parquet(sink).count()
    topic.publish(encode_json(stats))
    drain(streams.consume_review_stats(spark, topic, sink, ck))
    assert first == stats.count()
    assert spark.read.parquet(sink).count() == 2 * stats.count()
