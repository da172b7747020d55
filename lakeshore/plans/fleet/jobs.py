"""Fleet jobs over a folder of input tables.

Inputs are ``sensor_messages`` (a captured single-partition topic: ``offset``,
``timestamp``, ``value`` JSON bytes) and ``car_fleet`` (the car registry).
Streaming jobs read the messages as a topic and keep their topics, sinks and
checkpoints in a fresh run folder in the shared folder; report jobs decode the
captured messages as a batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lakeshore.functions import decode_json, encode_json
from lakeshore.plans.fleet import logbook, streams
from lakeshore.plans.fleet import transforms as t
from lakeshore.session import new_run_dir
from lakeshore.sources import Lake, Topic, scan_parquet_schema, spread_thin_scan
from lakeshore.streaming import drain

GENERATOR_START = dt.datetime(2024, 5, 6, tzinfo=dt.timezone.utc)


def sensor_topic(tables_dir: str) -> Topic:
    """The captured sensor topic of an input folder."""
    return Topic.folder(f"{tables_dir.rstrip('/')}/sensor_messages.parquet", "sensors")


def registered_cars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The car registry read through the declared car schema."""
    return scan_parquet_schema(spark, f"{tables_dir.rstrip('/')}/car_fleet.parquet", t.CAR_SCHEMA)


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread_thin_scan(sensor_topic(tables_dir).read(spark))


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return t.decode_readings(_messages(spark, tables_dir))


def _enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return t.enrich_readings(
        _decoded(spark, tables_dir),
        registered_cars(spark, tables_dir),
        t.model_dimension(spark),
        t.color_dimension(spark),
    )


def _enrich_stream(spark: SparkSession, tables_dir: str, run: str) -> Topic:
    enriched = Topic.folder(f"{run}/topics/enriched")
    drain(
        streams.enrich_to_topic(
            spark, sensor_topic(tables_dir), registered_cars(spark, tables_dir), enriched, f"{run}/checkpoints/enrich"
        )
    )
    return enriched


def _alert_stream(spark: SparkSession, tables_dir: str, run: str) -> Topic:
    enriched = _enrich_stream(spark, tables_dir, run)
    alerts = Topic.folder(f"{run}/topics/alerts")
    drain(streams.enriched_to_alerts(spark, enriched, alerts, f"{run}/checkpoints/alerts"))
    return alerts


# ---- streams ----------------------------------------------------------------


def decode_sensor_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the sensor topic from its earliest offset into typed readings."""
    run = new_run_dir(spark, "decode_sensor_messages")
    sink = f"{run}/sinks/readings"
    drain(streams.readings_to_files(spark, sensor_topic(tables_dir), sink, f"{run}/checkpoints/decode"))
    return spark.read.parquet(sink)


def enrich_sensor_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream every reading, enriched, to the enriched topic; return it decoded."""
    run = new_run_dir(spark, "enrich_sensor_events")
    return streams.decode_enriched(_enrich_stream(spark, tables_dir, run).read(spark))


def detect_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrich, then stream the enriched topic's rule breakers to the alerts
    topic; return the alerts decoded."""
    run = new_run_dir(spark, "detect_alerts")
    return streams.decode_enriched(_alert_stream(spark, tables_dir, run).read(spark))


def fleet_alerts_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One query over the raw topic that publishes the enriched readings and the
    alerts among them.  Returns the alerts decoded."""
    run = new_run_dir(spark, "fleet_alerts_from_raw")
    enriched = Topic.folder(f"{run}/topics/enriched")
    alerts = Topic.folder(f"{run}/topics/alerts")
    cars = registered_cars(spark, tables_dir)
    drain(
        streams.raw_to_enriched_and_alerts(
            spark, sensor_topic(tables_dir), cars, enriched, alerts, f"{run}/checkpoints/alerts"
        )
    )
    return streams.decode_enriched(alerts.read(spark))


def running_alerts_per_car(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running alert count per car over the alert stream; return each car's
    latest count."""
    run = new_run_dir(spark, "running_alerts_per_car")
    alerts = Topic.folder(f"{run}/topics/alerts")
    cars = registered_cars(spark, tables_dir)
    drain(streams.raw_to_alerts(spark, sensor_topic(tables_dir), cars, alerts, f"{run}/checkpoints/alerts"))
    counts = Topic.folder(f"{run}/topics/alert_counts")
    drain(streams.running_alert_counts(spark, alerts, counts, f"{run}/checkpoints/alert_counts"))
    return streams.latest_alert_counts(spark, counts)


def generate_sensor_events(
    spark: SparkSession,
    tables_dir: str,
    ticks: int = 10,
    start: dt.datetime = GENERATOR_START,
    seed: int = 7,
) -> DataFrame:
    """Generate seeded readings for every registered car and publish them to a
    sensor topic as JSON; return the topic decoded."""
    run = new_run_dir(spark, "generate_sensor_events")
    rows = t.generate_readings(registered_cars(spark, tables_dir), ticks, start, seed)
    topic = Topic.folder(f"{run}/topics/sensors")
    topic.publish(encode_json(rows))
    return topic.read(spark).select(decode_json("value", t.GENERATED_SENSOR_SCHEMA).alias("r")).select("r.*")


def write_fleet_dimensions(spark: SparkSession, lake_root: str) -> dict[str, DataFrame]:
    """Overwrite the model and colour dimensions under ``<lake_root>/dims``."""
    lake = Lake(lake_root)
    return {
        "car_models": lake.write(t.model_dimension(spark), "dims", "car_models"),
        "car_colors": lake.write(t.color_dimension(spark), "dims", "car_colors"),
    }


def write_generated_cars(spark: SparkSession, lake_root: str, n: int = 20, seed: int = 7) -> DataFrame:
    """Overwrite ``<lake_root>/dims/cars`` with a seeded registry of ``n`` cars."""
    return Lake(lake_root).write(t.generate_cars(spark, n, seed), "dims", "cars")


# ---- reports ----------------------------------------------------------------


def sensor_decode_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor messages that decode to no readable field."""
    return t.decode_failures(_messages(spark, tables_dir))


def distinct_sensor_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded readings with redeliveries and other repeats removed."""
    return t.distinct_readings(_decoded(spark, tables_dir))


def car_speed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per car: decoded readings, average speed and average rpm."""
    return t.speed_profile(_decoded(spark, tables_dir))


def speeding_episodes(spark: SparkSession, tables_dir: str, max_speed: int = 120) -> DataFrame:
    """Per car, every stretch of readings above the speed limit."""
    return t.speeding_episodes(_decoded(spark, tables_dir), max_speed)


def car_logbook(spark: SparkSession, tables_dir: str, max_gap_minutes: float = logbook.MAX_GAP_MINUTES) -> DataFrame:
    """Every trip of every car: start, end, top speed and distance."""
    return logbook.trips(_decoded(spark, tables_dir), max_gap_minutes)


def alert_rule_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched readings counted per alert rule, and in total."""
    return t.rule_counts(_enriched(spark, tables_dir))


def enrichment_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched rows whose car, model or colour was not found."""
    return t.enrichment_gaps(
        _decoded(spark, tables_dir),
        registered_cars(spark, tables_dir),
        t.model_dimension(spark),
        t.color_dimension(spark),
    )


def top_alerting_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten drivers with the most alerts."""
    return t.rank_alerting_drivers(t.alerts(_enriched(spark, tables_dir)))
