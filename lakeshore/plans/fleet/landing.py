"""Land the sensor topic as a table of readings by day.

Messages are delivered again now and then, sometimes long after the first time, so
every micro-batch is compared with what has landed for the same days.  Messages that
hold no reading go to a quarantine.  Small batches leave small files; days with many
of them are merged between batches, while readers go on.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructField, StructType, TimestampType

from lakeshore.operators import broadcast_if_small
from lakeshore.plans.fleet import transforms as t
from lakeshore.sources import Topic, VersionedTable

READING = t.SENSOR_SCHEMA.fieldNames()
LANDED_SCHEMA = StructType(
    [
        StructField("reading_date", DateType()),
        *t.SENSOR_SCHEMA,
        StructField("first_offset", LongType()),
        StructField("received_at", TimestampType()),
    ]
)
#: Fingerprints of repeated readings up to this many (about 50 bytes each) are broadcast.
REPEATS_BROADCAST_ROWS = 1_000_000


def readings_table(root: str) -> VersionedTable:
    """The landed readings under ``root``, with a folder for each day."""
    return VersionedTable(f"{root}/readings", LANDED_SCHEMA, "reading_date")


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Messages without a reading, redelivered ones included."""
    schema = "offset long, timestamp timestamp, value_text string, batch int"
    return spark.read.schema(schema).parquet(f"{root}/quarantine").drop("batch")


def readings_of(messages: DataFrame) -> DataFrame:
    """The readings among some messages, one row per message, with a fingerprint.

    Equal readings have equal fingerprints; different ones hardly ever do.  Messages from
    ``decode_messages`` are not decoded again.
    """
    readings = messages if "event_id" in messages.columns else t.decode_readings(messages, keep=["offset", "timestamp"])
    return readings.where(t.has_reading()).select(
        F.to_date("`current_time`").alias("reading_date"),
        *_fields(),
        F.col("offset").alias("first_offset"),
        F.col("timestamp").alias("received_at"),
        _fingerprint(),
    )


def _fields() -> list[Column]:
    return [F.col(f"`{c}`") for c in READING]


def _fingerprint() -> Column:
    return F.xxhash64(*_fields()).alias("fingerprint")


def first_deliveries(readings: DataFrame) -> DataFrame:
    """Each distinct reading, with the offset and arrival of its first delivery."""
    first = F.min(F.struct("first_offset", "received_at")).alias("first")
    return readings.groupBy("reading_date", *_fields()).agg(first).select("reading_date", *_fields(), "first.*")


def _not_among(new: DataFrame, old: DataFrame) -> DataFrame:
    """The readings of ``new`` that ``old`` does not hold, NULL equal to NULL."""
    return new.join(old, reduce(and_, (new[c].eqNullSafe(old[c]) for c in READING)), "left_anti")


def possible_repeats(readings: DataFrame, landed: DataFrame) -> DataFrame:
    """Fingerprints that stand more than once in a batch and what has landed."""
    prints = readings.select("fingerprint").unionAll(landed.select(_fingerprint()))
    return prints.groupBy("fingerprint").count().where("count > 1").select("fingerprint")


def not_landed(readings: DataFrame, landed: DataFrame, repeats: DataFrame) -> DataFrame:
    """The first delivery of each reading that has not landed.

    Most readings come once.  Whole readings are compared only among those whose
    fingerprint is one of ``repeats``.
    """
    repeats = broadcast_if_small(repeats, REPEATS_BROADCAST_ROWS)
    once = readings.join(repeats, "fingerprint", "left_anti").drop("fingerprint")
    again = first_deliveries(readings.join(repeats, "fingerprint", "left_semi"))
    known = landed.select(*_fields(), _fingerprint()).join(repeats, "fingerprint", "left_semi")
    return once.unionByName(_not_among(again, known))


def land_readings(
    spark: SparkSession,
    sensor_topic: Topic,
    root: str,
    checkpoint: str,
    most_parts: int = 16,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Stream the topic, in the order of its offsets, into the table of readings and
    the quarantine under ``root``.

    A day that lies in more than ``most_parts`` parts after a batch is merged into one.
    A batch that is repeated after a failure finds its versions listed, or writes them
    as it would have the first time.
    """
    table = readings_table(root)

    def land(batch: DataFrame, number: int) -> None:
        # Each message is read and decoded once, for the quarantine and all steps below.
        decoded = t.decode_messages(batch).persist()
        t.decode_failures(decoded).write.mode("overwrite").parquet(f"{root}/quarantine/batch={number}")
        # Even numbers are batches; the merge that may follow has the odd one after it.
        version = 2 * number
        readings = readings_of(decoded)
        landed = table.read(spark, version, table.folders_of(readings))
        repeats = possible_repeats(readings, landed).persist()
        table.write(not_landed(readings, landed, repeats), version)
        repeats.unpersist()
        decoded.unpersist()
        table.merge_parts(spark, version + 1, most_parts)

    messages = sensor_topic.read_stream(spark, fail_on_data_loss=False, max_files_per_trigger=max_files_per_trigger)
    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(land)
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return writer.trigger(**trigger).start()
