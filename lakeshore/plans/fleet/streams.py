"""Fleet streaming queries.

Sensor messages arrive on a topic.  One query enriches every reading and
publishes it; another reads the enriched topic and publishes alerts; a third
keeps a running alert count per car.  :func:`raw_to_alerts` does decode,
enrich and alert in a single query.  Each query owns its checkpoint.
Enrichment and alerting are stateless, so any restart resumes from the
checkpointed offsets without replaying state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeshore.functions import decode_json, encode_json
from lakeshore.operators import latest_per_key
from lakeshore.plans.fleet import transforms as t
from lakeshore.sources import Topic, stream_to_parquet
from lakeshore.streaming import start_stateful


def read_readings(spark: SparkSession, sensor_topic: Topic, max_files_per_trigger: int | None = None) -> DataFrame:
    """Decoded readings streamed from the earliest offset; lost offsets are
    skipped rather than failing the query."""
    messages = sensor_topic.read_stream(
        spark, starting_offsets="earliest", fail_on_data_loss=False, max_files_per_trigger=max_files_per_trigger
    )
    return t.decode_readings(messages)


def decode_enriched(messages: DataFrame) -> DataFrame:
    return messages.select(decode_json("value", t.ENRICHED_SCHEMA).alias("e")).select("e.*")


def readings_to_files(
    spark: SparkSession,
    sensor_topic: Topic,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Land decoded readings as Parquet, exactly once."""
    readings = read_readings(spark, sensor_topic, max_files_per_trigger)
    return stream_to_parquet(readings, sink, checkpoint, processing_time=processing_time)


def distinct_readings_to_files(
    spark: SparkSession,
    sensor_topic: Topic,
    sink: str,
    checkpoint: str,
    allowed_delay: str = "1 hour",
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Land each reading once, unless it is delivered again much later.

    The topic carries each message's arrival time as ``timestamp``.  A repeat that arrives
    within ``allowed_delay`` of the first is dropped; state holds the readings of about that
    time only, so a later repeat can land again.  Use
    :func:`lakeshore.plans.fleet.landing.land_readings` where that must not happen.
    """
    messages = sensor_topic.read_stream(spark, fail_on_data_loss=False, max_files_per_trigger=max_files_per_trigger)
    readings = t.decode_readings(messages, keep=["timestamp"]).withWatermark("timestamp", allowed_delay)
    names = t.SENSOR_SCHEMA.fieldNames()
    distinct = readings.dropDuplicatesWithinWatermark(names).select(*(F.col(f"`{c}`") for c in names))
    return start_stateful(
        spark, lambda: stream_to_parquet(distinct, sink, checkpoint, processing_time=processing_time), state_partitions
    )


def enrich_to_topic(
    spark: SparkSession,
    sensor_topic: Topic,
    cars: DataFrame,
    enriched_topic: Topic,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Publish every reading enriched with its car, model and colour."""
    enriched = t.enrich_readings(
        read_readings(spark, sensor_topic, max_files_per_trigger),
        cars,
        t.model_dimension(spark),
        t.color_dimension(spark),
    )
    return enriched_topic.publish_stream(encode_json(enriched), checkpoint, "append", processing_time=processing_time)


def enriched_to_alerts(
    spark: SparkSession,
    enriched_topic: Topic,
    alerts_topic: Topic,
    checkpoint: str,
    max_speed: int = 120,
    max_rpm: int = 6000,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Publish the enriched readings that break a rule."""
    enriched = decode_enriched(enriched_topic.read_stream(spark))
    alerts = encode_json(t.alerts(enriched, max_speed, max_rpm))
    return alerts_topic.publish_stream(alerts, checkpoint, "append", processing_time=processing_time)


def raw_alerts(spark: SparkSession, sensor_topic: Topic, cars: DataFrame, max_files_per_trigger: int | None = None):
    """Decode, enrich and alert in one streaming plan."""
    readings = read_readings(spark, sensor_topic, max_files_per_trigger)
    enriched = t.enrich_readings(readings, cars, t.model_dimension(spark), t.color_dimension(spark))
    return t.alerts(enriched)


def raw_to_alerts(
    spark: SparkSession,
    sensor_topic: Topic,
    cars: DataFrame,
    alerts_topic: Topic,
    checkpoint: str,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Decode, enrich and alert in one query; publish the alerts."""
    alerts = encode_json(raw_alerts(spark, sensor_topic, cars))
    return alerts_topic.publish_stream(alerts, checkpoint, "append", processing_time=processing_time)


def raw_to_enriched_and_alerts(
    spark: SparkSession,
    sensor_topic: Topic,
    cars: DataFrame,
    enriched_topic: Topic,
    alerts_topic: Topic,
    checkpoint: str,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Decode and enrich each reading once; publish all of them, and the alerts.

    Each micro-batch is kept while both topics are written from it.
    """
    readings = read_readings(spark, sensor_topic)
    enriched = t.enrich_readings(readings, cars, t.model_dimension(spark), t.color_dimension(spark))
    publisher = enriched_topic.publisher(spark, checkpoint)

    def publish(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist()
        enriched_topic.publish_batch(encode_json(kept), publisher, batch_id)
        alerts_topic.publish_batch(encode_json(t.alerts(kept)), publisher, batch_id)
        kept.unpersist()

    writer = enriched.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return writer.trigger(**trigger).start()


def raw_to_alert_files(
    spark: SparkSession,
    sensor_topic: Topic,
    cars: DataFrame,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """As :func:`raw_to_alerts`, appending alerts to Parquet exactly once."""
    alerts = raw_alerts(spark, sensor_topic, cars, max_files_per_trigger)
    return stream_to_parquet(alerts, sink, checkpoint, processing_time=processing_time)


def running_alert_counts(
    spark: SparkSession,
    alerts_topic: Topic,
    counts_topic: Topic,
    checkpoint: str,
    state_partitions: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """All-time alert count per car, published for the cars each batch touched."""
    alert_rows = decode_enriched(alerts_topic.read_stream(spark))
    counts = encode_json(t.alerts_per_car(alert_rows), key="carId")
    return start_stateful(
        spark,
        lambda: counts_topic.publish_stream(counts, checkpoint, "update", processing_time=processing_time),
        state_partitions,
    )


def latest_alert_counts(spark: SparkSession, counts_topic: Topic) -> DataFrame:
    """Each car's latest running count: the stream's current state.

    Counts are keyed by car, so one car's updates sit in one partition in
    publication order."""
    messages = counts_topic.read(spark).select(
        F.col(counts_topic.position).alias("_position"), decode_json("value", "carId int, alerts bigint").alias("c")
    )
    return latest_per_key(messages.select("_position", "c.*"), ["carId"], "_position").select("carId", "alerts")
