"""Message topics with two transports.

A topic carries rows of ``key`` and ``value`` bytes, as Kafka does.

* **Kafka** (``Topic.kafka``) is the deployment transport; it needs the
  ``spark-sql-kafka-0-10`` connector on the classpath.
* **Folder** (``Topic.folder``) keeps the messages as Parquet files under one
  folder on shared storage.  It needs nothing beyond Spark, so jobs run
  wherever Spark runs.  Streams read it with the file stream source.  Batch
  writes append a new part; streaming writes go through ``foreachBatch`` and
  overwrite the part named after the publisher and the batch id, so a replayed
  batch replaces its own output instead of adding to it (exactly once per
  batch), and several publishers never touch each other's messages.

A streaming publisher's name is kept with its checkpoint and starts with the
time it first ran.  Parts are kept in a ``part`` partition column that sorts by
publisher and batch, which is what a reader needs to find each key's latest
update in a changelog; one key's updates should come from one publisher at a
time.

Like a Kafka topic, a folder topic can have a number of partitions: published
messages are then spread over that many files, so the consumers' tasks share
the decoding.  Without it they are written as they arrive.

A folder topic can also be an existing Parquet table of messages, such as a
captured Kafka topic with ``offset``, ``timestamp`` and ``value`` columns.  A
stream over such a table spreads its rows over the cluster's tasks when the
table is one file.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeshore.session import cluster_parallelism
from lakeshore.sources.files import spread_thin_scan, stream_parquet

#: Columns of a folder topic.
FOLDER_SCHEMA = "key binary, value binary, part string"


@dataclass(frozen=True)
class Topic:
    """A named message topic on Kafka or in a folder."""

    name: str
    servers: str | None = None
    path: str | None = None
    partitions: int | None = None
    max_offsets: int | None = None
    max_files: int | None = None

    @classmethod
    def kafka(cls, servers: str, name: str, max_offsets: int | None = None) -> Topic:
        """A Kafka topic; a stream takes at most ``max_offsets`` messages at a time."""
        return cls(name=name, servers=servers, max_offsets=max_offsets)

    @classmethod
    def folder(
        cls, path: str, name: str | None = None, partitions: int | None = None, max_files: int | None = None
    ) -> Topic:
        """A topic in a folder; a stream takes at most ``max_files`` files at a time."""
        named = name or path.rstrip("/").rsplit("/", 1)[-1]
        return cls(name=named, path=path.rstrip("/"), partitions=partitions, max_files=max_files)

    @property
    def is_kafka(self) -> bool:
        return self.servers is not None

    @property
    def position(self) -> str:
        """The column that orders one key's messages: the Kafka offset (a
        keyed message always goes to the same partition), or the folder
        topic's part, which sorts in publication order."""
        return "offset" if self.is_kafka else "part"

    def _is_table(self) -> bool:
        return self.path is not None and self.path.endswith(".parquet")

    # ---- reading -------------------------------------------------------------

    def read_stream(
        self,
        spark: SparkSession,
        starting_offsets: str = "earliest",
        fail_on_data_loss: bool = True,
        max_files_per_trigger: int | None = None,
        min_partitions: int | None = None,
    ) -> DataFrame:
        """Subscribe to the topic as a stream with at least a ``value`` column.

        ``starting_offsets`` and ``fail_on_data_loss`` are Kafka's options; a
        folder topic always starts from its first file, which is ``earliest``.
        Kafka reads one task per topic partition unless ``min_partitions``
        (default: the context's default parallelism) splits the offset ranges,
        so a single-partition topic is still decoded by many tasks.
        """
        max_files_per_trigger = max_files_per_trigger or self.max_files
        if self.is_kafka:
            reader = spark.readStream.format("kafka")
            if self.max_offsets:
                reader = reader.option("maxOffsetsPerTrigger", str(self.max_offsets))
            return (
                reader.option("kafka.bootstrap.servers", self.servers)
                .option("subscribe", self.name)
                .option("startingOffsets", starting_offsets)
                .option("failOnDataLoss", str(fail_on_data_loss).lower())
                .option("minPartitions", str(min_partitions or cluster_parallelism(spark)))
                .load()
            )
        if self._is_table():
            table = spark.read.parquet(self.path)
            stream = stream_parquet(spark, self.path, table.schema, max_files_per_trigger)
            if spread_thin_scan(table) is not table:
                stream = stream.repartition(cluster_parallelism(spark))
            return stream
        return stream_parquet(spark, self.path, FOLDER_SCHEMA, max_files_per_trigger)

    def read(self, spark: SparkSession) -> DataFrame:
        """All messages currently in the topic, as a batch."""
        if self.is_kafka:
            return (
                spark.read.format("kafka")
                .option("kafka.bootstrap.servers", self.servers)
                .option("subscribe", self.name)
                .option("startingOffsets", "earliest")
                .option("minPartitions", str(cluster_parallelism(spark)))
                .load()
            )
        if self._is_table():
            return spark.read.parquet(self.path)
        return spark.read.schema(FOLDER_SCHEMA).parquet(self.path)

    def read_values(self, spark: SparkSession) -> DataFrame:
        """All message values as text."""
        return self.read(spark).select(F.col("value").cast("string").alias("value"))

    # ---- writing -------------------------------------------------------------

    @staticmethod
    def _as_message(df: DataFrame) -> DataFrame:
        key = F.col("key").cast("binary") if "key" in df.columns else F.lit(None).cast("binary")
        return df.select(key.alias("key"), F.col("value").cast("binary").alias("value"))

    def _spread(self, messages: DataFrame) -> DataFrame:
        """Spread messages over the topic's partitions, if it has a number of them."""
        return messages.repartition(self.partitions) if self.partitions else messages

    def publisher(self, spark: SparkSession, checkpoint: str) -> str:
        """The name of the publisher that owns ``checkpoint``, given when it first runs."""
        path = f"{checkpoint.rstrip('/')}/publisher"
        try:
            return spark.read.text(path).first()[0]
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
        name = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        spark.range(1).select(F.lit(name).alias("value")).write.text(path)
        return name

    def publish_batch(self, batch: DataFrame, publisher: str, batch_id: int) -> None:
        """Publish a stream's micro-batch; on a folder, a replay replaces it."""
        if self.is_kafka:
            self.publish(batch)
            return
        part = f"{self.path}/part=s{publisher}-{batch_id:012d}"
        self._spread(self._as_message(batch)).write.mode("overwrite").parquet(part)

    def publish(self, df: DataFrame) -> None:
        """Publish every row of a batch ``df`` (a ``value`` column, optional ``key``)."""
        messages = self._as_message(df)
        if self.is_kafka:
            messages.write.format("kafka").option("kafka.bootstrap.servers", self.servers).option(
                "topic", self.name
            ).save()
            return
        self._spread(messages).write.mode("append").parquet(f"{self.path}/part=b{uuid.uuid4().hex}")

    def publish_stream(
        self,
        stream: DataFrame,
        checkpoint: str,
        mode: str = "append",
        available_now: bool = True,
        processing_time: str | None = None,
    ) -> StreamingQuery:
        """Publish a stream of ``value`` rows in ``append`` or ``update`` mode.

        The checkpoint holds the source offsets (and any aggregation state), so
        a restarted query resumes where it stopped.  Kafka delivery is at least
        once; the folder transport replaces a replayed batch's part.
        """
        messages = self._as_message(stream)
        writer = messages.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
        if processing_time:
            writer = writer.trigger(processingTime=processing_time)
        elif available_now:
            writer = writer.trigger(availableNow=True)
        if self.is_kafka:
            return (
                writer.format("kafka")
                .option("kafka.bootstrap.servers", self.servers)
                .option("topic", self.name)
                .start()
            )
        publisher = self.publisher(stream.sparkSession, checkpoint)
        return writer.foreachBatch(lambda batch, batch_id: self.publish_batch(batch, publisher, batch_id)).start()
