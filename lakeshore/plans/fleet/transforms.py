"""Fleet telemetry transforms: DataFrame in, DataFrame out, no I/O.

They work on batches and on streams alike: decoding, enrichment and alert
rules are stateless, so the same function serves both.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from lakeshore.functions import decode_json, hashed_int, round_quotient
from lakeshore.operators import filter_any_rule, fits_broadcast, runs_of_rows, salted_left_join, top_k
from lakeshore.session import cluster_parallelism

#: A sensor reading as its JSON message carries it.
SENSOR_SCHEMA = StructType(
    [
        StructField("event_id", StringType()),
        StructField("current_time", TimestampType()),
        StructField("car_id", IntegerType()),
        StructField("rpm", IntegerType()),
        StructField("gear", IntegerType()),
        StructField("speed", IntegerType()),
    ]
)

#: Generated readings carry the registry's 64-bit car ids.
GENERATED_SENSOR_SCHEMA = StructType(
    [
        StructField("event_id", StringType()),
        StructField("current_time", TimestampType()),
        StructField("car_id", LongType()),
        StructField("rpm", IntegerType()),
        StructField("gear", IntegerType()),
        StructField("speed", IntegerType()),
    ]
)

#: The car registry as jobs read it.
CAR_SCHEMA = StructType(
    [
        StructField("car_id", LongType()),
        StructField("driver_id", LongType()),
        StructField("model_id", IntegerType()),
        StructField("color_id", IntegerType()),
    ]
)

#: An enriched reading, as published on the enriched and alert topics.
ENRICHED_SCHEMA = StructType(
    [
        StructField("eventId", StringType()),
        StructField("carId", IntegerType()),
        StructField("driver_id", LongType()),
        StructField("carBrand", StringType()),
        StructField("carModel", StringType()),
        StructField("colorName", StringType()),
        StructField("speed", IntegerType()),
        StructField("rpm", IntegerType()),
        StructField("gear", IntegerType()),
        StructField("expectedGear", DoubleType()),
    ]
)

# Car model dimension: (modelId, carBrand, carModel).
MODELS = [
    (1, "Mazda", "3"),
    (2, "Mazda", "6"),
    (3, "Toyota", "Corolla"),
    (4, "Hyundai", "i20"),
    (5, "Kia", "Sportage"),
    (6, "Kia", "Rio"),
    (7, "Kia", "Picanto"),
]

# Car colour dimension: (colorId, colorName).
COLORS = [(1, "Black"), (2, "Red"), (3, "Gray"), (4, "White"), (5, "Green"), (6, "Blue"), (7, "Pink")]

MODEL_SCHEMA = "modelId int, carBrand string, carModel string"
COLOR_SCHEMA = "colorId int, colorName string"

#: Speed divided by this and rounded half up gives the expected gear.
GEAR_STEP = 30

#: Car profiles up to this many rows (about 100 bytes each, so about 50 MB)
#: are broadcast to the readings.
CAR_BROADCAST_ROWS = 500_000


def model_dimension(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(MODELS, MODEL_SCHEMA)


def color_dimension(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(COLORS, COLOR_SCHEMA)


def decode_readings(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Message ``value`` bytes -> the six reading columns, one row per message, after
    the columns to ``keep``.

    A message that is not a JSON object gives a row of NULLs.
    """
    # As rows of their own, the readings are parsed before any filter on them.  A filter on
    # fields of a column would be moved below it and parse the message again for each field.
    return messages.select(*keep, F.inline(F.array(decode_json("value", SENSOR_SCHEMA))))


def has_reading() -> Column:
    """Whether a decoded message has any reading column filled."""
    return reduce(or_, [F.col(f"`{f}`").isNotNull() for f in SENSOR_SCHEMA.fieldNames()])


def decode_messages(messages: DataFrame) -> DataFrame:
    """Messages with their six reading columns; ``value`` stays only where there is no reading.

    :func:`decode_failures` takes them as they are, so a batch that is kept in this form is
    decoded once for its readings and its failures.
    """
    decoded = decode_readings(messages, keep=["offset", "timestamp", "value"])
    return decoded.withColumn("value", F.when(~has_reading(), F.col("value")))


def decode_failures(messages: DataFrame) -> DataFrame:
    """Messages whose decoded reading has every column NULL.

    They may come from :func:`decode_messages`, or are decoded here.
    """
    decoded = messages if "event_id" in messages.columns else decode_messages(messages)
    return decoded.where(~has_reading()).select(
        "offset", "timestamp", F.col("value").cast("string").alias("value_text")
    )


def car_profiles(cars: DataFrame, models: DataFrame, colors: DataFrame) -> DataFrame:
    """Each car row with its model and colour names (left joins).

    The dimensions are the seven-row literal tables, broadcast.  Two marker
    columns record whether the model and colour were found.
    """
    m = F.broadcast(models.withColumn("_model_found", F.lit(True)))
    c = F.broadcast(colors.withColumn("_color_found", F.lit(True)))
    return (
        cars.select("car_id", "driver_id", "model_id", "color_id")
        .join(m, F.col("model_id") == F.col("modelId"), "left")
        .join(c, F.col("color_id") == F.col("colorId"), "left")
        .select(
            "car_id",
            "driver_id",
            "carBrand",
            "carModel",
            "colorName",
            F.lit(True).alias("_car_found"),
            F.coalesce("_model_found", F.lit(False)).alias("_model_found"),
            F.coalesce("_color_found", F.lit(False)).alias("_color_found"),
        )
    )


def _join_profiles(readings: DataFrame, profiles: DataFrame, broadcast_rows: int) -> DataFrame:
    """Readings left-joined to car profiles: broadcast when the registry is
    small enough, else a salted shuffle join that splits hot cars."""
    if fits_broadcast(profiles, broadcast_rows):
        joined = readings.join(F.broadcast(profiles), readings["car_id"].cast("bigint") == profiles["car_id"], "left")
        return joined.select(readings["*"], *[profiles[c] for c in profiles.columns if c != "car_id"])
    profiles = profiles.withColumnRenamed("car_id", "_profile_car_id")
    # Enough salts that even a car with most of the readings keeps the cluster busy.
    salts = cluster_parallelism(readings.sparkSession)
    return salted_left_join(readings, profiles, "car_id", "_profile_car_id", salts, readings.columns).drop("_profile_car_id")


def _enrich(readings: DataFrame, profiles: DataFrame, step: float, broadcast_rows: int) -> DataFrame:
    joined = _join_profiles(readings, profiles, broadcast_rows)
    return joined.select(
        F.col("current_time").alias("eventTime"),
        F.col("event_id").alias("eventId"),
        F.col("car_id").alias("carId"),
        "driver_id",
        "carBrand",
        "carModel",
        "colorName",
        "speed",
        "rpm",
        "gear",
        round_quotient("speed", step).alias("expectedGear"),
        F.coalesce("_car_found", F.lit(False)).alias("_car_found"),
        "_model_found",
        "_color_found",
    )


def enrich_readings(
    readings: DataFrame,
    cars: DataFrame,
    models: DataFrame,
    colors: DataFrame,
    step: float = GEAR_STEP,
    broadcast_rows: int = CAR_BROADCAST_ROWS,
    keep_event_time: bool = False,
) -> DataFrame:
    """Readings left-joined to their car, model and colour, plus the gear
    expected at their speed.  Unknown cars keep NULL attributes; a car listed
    k times gives k rows.  The reading time is dropped unless
    ``keep_event_time``, which adds it first as ``eventTime``.

    Cars are joined to the two dimensions first, so the readings meet a single
    car-profile table in one join.  The profile is broadcast when it has at
    most ``broadcast_rows`` rows, which keeps a hot car's readings spread over
    all tasks; a larger registry goes through a salted shuffle join, which
    spreads a hot car over as many tasks as the cluster runs at once.
    """
    profiles = car_profiles(cars, models, colors)
    columns = (["eventTime"] if keep_event_time else []) + ENRICHED_SCHEMA.fieldNames()
    return _enrich(readings, profiles, step, broadcast_rows).select(*columns)


def alert_rules(max_speed: int = 120, max_rpm: int = 6000) -> dict[str, Column]:
    """The three alert rules; a comparison with NULL is not true."""
    return {
        "speed_rule": F.col("speed") > F.lit(max_speed),
        "rpm_rule": F.col("rpm") > F.lit(max_rpm),
        "gear_rule": F.col("expectedGear") != F.col("gear"),
    }


def alerts(enriched: DataFrame, max_speed: int = 120, max_rpm: int = 6000) -> DataFrame:
    """Enriched readings that break at least one rule, passed on unchanged."""
    return filter_any_rule(enriched, alert_rules(max_speed, max_rpm).values())


def rule_counts(enriched: DataFrame, max_speed: int = 120, max_rpm: int = 6000) -> DataFrame:
    """One row: all readings, readings per rule, and readings with any alert."""
    rules = alert_rules(max_speed, max_rpm)
    any_rule = reduce(or_, [F.coalesce(r, F.lit(False)) for r in rules.values()])
    return enriched.agg(
        F.count(F.lit(1)).alias("readings"),
        *[F.count_if(rule).alias(name) for name, rule in rules.items()],
        F.count_if(any_rule).alias("alerts"),
    )


def enrichment_gaps(
    readings: DataFrame,
    cars: DataFrame,
    models: DataFrame,
    colors: DataFrame,
    broadcast_rows: int = CAR_BROADCAST_ROWS,
) -> DataFrame:
    """One row: enriched rows, and those whose car, model or colour was not found."""
    marked = _enrich(readings, car_profiles(cars, models, colors), GEAR_STEP, broadcast_rows)
    return marked.agg(
        F.count(F.lit(1)).alias("enriched_rows"),
        F.count_if(~F.col("_car_found")).alias("no_car"),
        F.count_if(F.col("_car_found") & ~F.col("_model_found")).alias("no_model"),
        F.count_if(F.col("_car_found") & ~F.col("_color_found")).alias("no_color"),
    )


def speed_profile(readings: DataFrame) -> DataFrame:
    """Per car: readings, average speed and average rpm (NULLs ignored)."""
    return readings.groupBy("car_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("speed").alias("avg_speed"),
        F.avg("rpm").alias("avg_rpm"),
    )


def speeding_episodes(readings: DataFrame, max_speed: int = 120, stretch: str = "hour") -> DataFrame:
    """Every longest stretch in which a car stays above ``max_speed``.

    Readings of a car at the same instant count as one moment at their highest speed,
    so redelivered messages change nothing; those without car, time or speed are left
    out.  A moment at ``max_speed`` or below ends an episode, a gap in time does not.
    """
    known = readings.where("car_id is not null and `current_time` is not null and speed is not null")
    moments = known.groupBy("car_id", F.col("`current_time`").alias("at")).agg(F.max("speed").alias("speed"))
    return runs_of_rows(moments, "car_id", "at", F.col("speed") > max_speed, {"top_speed": "speed"}, stretch)


def distinct_readings(readings: DataFrame) -> DataFrame:
    """One row per distinct reading over all six columns, NULL equal to NULL."""
    return readings.dropDuplicates()


def alerts_per_car(alert_rows: DataFrame) -> DataFrame:
    """Alert rows per ``carId`` (NULL is one group); on a stream in update
    mode, a running count emitted for the cars each batch touched."""
    return alert_rows.groupBy("carId").agg(F.count(F.lit(1)).alias("alerts"))


def rank_alerting_drivers(alert_rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` known drivers with the most alert rows."""
    per_driver = (
        alert_rows.where(F.col("driver_id").isNotNull())
        .groupBy("driver_id")
        .agg(F.count(F.lit(1)).alias("alerts"))
    )
    return top_k(per_driver, [F.desc("alerts"), F.asc("driver_id")], k)


def generate_cars(spark: SparkSession, n: int, seed: int, models: int = 7, colors: int = 7) -> DataFrame:
    """A seeded registry of ``n`` cars: unique car ids of 7 digits (more beyond
    nine million cars), 9-digit driver ids, model and colour ids in ``1..models`` and ``1..colors``.

    Car ids come from the row number, so they never collide; the other columns
    are hashes of (seed, row, column), so the table does not depend on how
    ``spark.range`` is partitioned.
    """
    row = F.col("id")
    return spark.range(n).select(
        (F.lit(1_000_000) + row).alias("car_id"),
        (F.lit(100_000_000) + hashed_int(seed, 0, 900_000_000, row, F.lit("driver"))).cast("bigint").alias("driver_id"),
        hashed_int(seed, 1, models, row, F.lit("model")).alias("model_id"),
        hashed_int(seed, 1, colors, row, F.lit("color")).alias("color_id"),
    )


def generate_readings(cars: DataFrame, ticks: int, start: dt.datetime, seed: int) -> DataFrame:
    """One seeded reading per distinct car per tick.

    Tick ``k`` is ``start`` plus ``k`` seconds.  Speed (0-199), rpm (0-7999)
    and gear (1-7) are hashes of (seed, car, tick, field), so reruns give the
    same rows at any partitioning.  Ticks are generated per car with
    ``sequence`` + ``explode``, so the work stays spread over the cars'
    partitions.
    """
    start_ms = int(start.timestamp() * 1000)
    per_car = cars.select("car_id").where(F.col("car_id").isNotNull()).distinct()
    ticked = per_car.select("car_id", F.explode(F.slice(F.sequence(F.lit(0), F.lit(ticks)), 1, ticks)).alias("tick"))
    car, tick = F.col("car_id"), F.col("tick")
    return ticked.select(
        F.concat_ws("-", F.lit(str(seed)), car.cast("string"), tick.cast("string")).alias("event_id"),
        F.timestamp_millis(F.lit(start_ms) + tick * 1000).alias("current_time"),
        car.alias("car_id"),
        hashed_int(seed, 0, 8000, car, tick, F.lit("rpm")).alias("rpm"),
        hashed_int(seed, 1, 7, car, tick, F.lit("gear")).alias("gear"),
        hashed_int(seed, 0, 200, car, tick, F.lit("speed")).alias("speed"),
    )
