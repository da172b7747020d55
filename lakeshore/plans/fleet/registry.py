"""Alerts with the driver who had the car, while the car registry changes.

The registry is kept as numbered versions, each with the time from which it holds.  An
alert gets the drivers of the version that held when the reading was taken, however late
its message arrives.  A running stream looks for new versions before every micro-batch
and stores which ones it knew, so a batch that is repeated after a failure uses the same.

Publish a version before the readings from its time on arrive.  Alerts that were
published before their version was known keep the drivers they got.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeshore.functions import decode_json, encode_json, round_quotient
from lakeshore.operators import fits_broadcast, salted_left_join
from lakeshore.plans.fleet import transforms as t
from lakeshore.session import cluster_parallelism
from lakeshore.sources import Topic

#: A version's number and the time from which it holds, in microseconds since 1970.
VERSION_SCHEMA = "registry_version int, valid_from long"
ALERT_SCHEMA = "offset long, event_id string, car_id int, `current_time` timestamp, registry_version int, driver_id long"
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _rows_at(spark: SparkSession, path: str) -> list[tuple[int, int]] | None:
    """The versions listed at ``path``, in order, or None if nothing was written there."""
    try:
        return sorted(tuple(r) for r in spark.read.schema(VERSION_SCHEMA).json(path).collect())
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _write_versions(spark: SparkSession, versions: list[tuple[int, int]], path: str, mode: str) -> None:
    spark.createDataFrame(versions, VERSION_SCHEMA).coalesce(1).write.mode(mode).json(path)


@dataclass(frozen=True)
class CarRegistry:
    """The versions of the car registry under ``root``; one job at a time adds to it."""

    root: str

    def versions(self, spark: SparkSession) -> list[tuple[int, int]]:
        """Each version's number and the microsecond from which it holds, in order."""
        return _rows_at(spark, f"{self.root}/versions") or []

    def add(self, cars: DataFrame, valid_from: dt.datetime | None = None) -> int:
        """Publish ``cars`` (``car_id``, ``driver_id``) as the next version; return its number.

        It replaces the version before it for readings taken at ``valid_from``, a time
        with a zone, or later.  The first version holds for all earlier readings too.
        """
        spark = cars.sparkSession
        known = self.versions(spark)
        if known and valid_from is None:
            raise ValueError("a further version needs the time from which it holds")
        since = (valid_from - EPOCH) // dt.timedelta(microseconds=1) if known else -(1 << 63)
        if known and since <= known[-1][1]:
            raise ValueError("a version must hold from a later time than the one before it")
        number = len(known) + 1
        drivers = cars.where("car_id is not null").select("car_id", "driver_id").distinct()
        drivers.write.mode("overwrite").parquet(f"{self.root}/drivers/registry_version={number}")
        # Readers see the version once it is listed, and its drivers are complete by then.
        _write_versions(spark, [(number, since)], f"{self.root}/versions", "append")
        return number

    def drivers(self, spark: SparkSession, versions: list[int]) -> DataFrame:
        """``registry_version``, ``car_id`` and ``driver_id`` of some versions."""
        stored = spark.read.schema("car_id long, driver_id long, registry_version int").parquet(f"{self.root}/drivers")
        return stored.where(F.col("registry_version").isin(versions))


def version_at(time: Column, versions: list[tuple[int, int]]) -> Column:
    """The number of the version that holds at ``time``; NULL for a NULL time."""
    known = F.array(*(F.struct(F.lit(n).alias("number"), F.lit(since).alias("since")) for n, since in versions))
    started = F.filter(known, lambda v: v["since"] <= F.unix_micros(time))
    return F.when(time.isNotNull(), F.try_element_at(started, F.lit(-1))["number"])


def _with_drivers(alerts: DataFrame, drivers: DataFrame, broadcast_rows: int) -> DataFrame:
    """One row for each alert and driver of its car; a NULL driver if there is none."""

    def place(car: str) -> Column:
        # Version and car in one number: decoded car ids have 32 bits.
        return F.col("registry_version").cast("long") * (1 << 32) + F.col(car)

    keyed = alerts.withColumn("_place", place("car_id"))
    known = drivers.where(F.col("car_id").between(-(1 << 31), (1 << 31) - 1))
    known = known.select(place("car_id").alias("_car_place"), "driver_id")
    if fits_broadcast(known, broadcast_rows):
        joined = keyed.join(F.broadcast(known), F.col("_place") == F.col("_car_place"), "left")
    else:
        joined = salted_left_join(keyed, known, "_place", "_car_place", cluster_parallelism(alerts.sparkSession), ["offset"])
    return joined.drop("_place", "_car_place")


def alerts_with_drivers(
    spark: SparkSession,
    sensor_topic: Topic,
    registry: CarRegistry,
    alerts_topic: Topic,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
    broadcast_rows: int = t.CAR_BROADCAST_ROWS,
) -> StreamingQuery:
    """Publish every alert with its driver, as JSON, and follow the registry meanwhile.

    Sensor messages carry their ``offset``.  Redelivered messages alert again.
    """
    publisher = alerts_topic.publisher(spark, checkpoint)

    def publish(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        noted = f"{checkpoint}/registry_versions/batch={number}"
        versions = _rows_at(session, noted)
        if not versions:
            versions = registry.versions(session)
            if not versions:
                raise RuntimeError(f"the car registry at {registry.root} has no version yet")
            _write_versions(session, versions, noted, "overwrite")
        # The rules need no car, so only alerts are joined to the registry.
        readings = t.decode_readings(batch, keep=["offset"])
        found = t.alerts(readings.withColumn("expectedGear", round_quotient("speed", t.GEAR_STEP))).select(
            "offset", "event_id", "car_id", F.col("`current_time`"), version_at(F.col("`current_time`"), versions).alias("registry_version")
        )
        found = found.persist()
        used = [r[0] for r in found.select("registry_version").distinct().collect() if r[0] is not None]
        alerts_topic.publish_batch(encode_json(_with_drivers(found, registry.drivers(session, used), broadcast_rows)), publisher, number)
        found.unpersist()

    messages = sensor_topic.read_stream(spark, fail_on_data_loss=False, max_files_per_trigger=max_files_per_trigger)
    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return writer.trigger(**trigger).start()


def read_alerts(spark: SparkSession, alerts_topic: Topic) -> DataFrame:
    """The published alerts, decoded."""
    return alerts_topic.read(spark).select(decode_json("value", ALERT_SCHEMA).alias("a")).select("a.*")
