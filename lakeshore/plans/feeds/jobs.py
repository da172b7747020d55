"""Feed jobs over a folder of input tables.

Inputs are ``taxi_pages`` (saved pages of a trip API, each a JSON array) and
``stock_envelopes`` (saved daily-bar API responses).  Topics, sinks and
checkpoints live in a fresh run folder in the shared folder; each streaming
query's checkpoint sits outside its output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from lakeshore.functions import decode_json, encode_json
from lakeshore.plans.feeds import transforms as t
from lakeshore.session import new_run_dir
from lakeshore.sources import Topic, overwrite_parquet, read_table, spread_thin_scan, stream_to_parquet
from lakeshore.streaming import drain

#: The partition column of landed trips.
VENDOR = StructField("vendor", StringType())


def publish_trips(spark: SparkSession, tables_dir: str, trips_topic: Topic) -> None:
    """Split the saved pages and publish one message per trip."""
    trips_topic.publish(t.split_pages(spread_thin_scan(read_table(spark, tables_dir, "taxi_pages"))))


def land_trips(
    spark: SparkSession,
    trips_topic: Topic,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Stream trip messages into Parquet partitioned by vendor, exactly once."""
    trips = t.decode_trips(trips_topic.read_stream(spark, max_files_per_trigger=max_files_per_trigger))
    return stream_to_parquet(
        trips.withColumn("vendor", F.col("vendorid")),
        sink,
        checkpoint,
        partition_by=["vendor"],
        processing_time=processing_time,
    )


def read_landed_trips(spark: SparkSession, path: str, vendor: str | None = None) -> DataFrame:
    """The landed trip table, or one vendor's partition of it, all as text.

    A partition's name cannot tell an empty vendor from a missing one, so
    ``vendorid`` is also stored with the rows and comes from there.
    """
    trips = spark.read.schema(StructType([*t.TRIP_SCHEMA, VENDOR])).parquet(path)
    return (trips.where(F.col("vendor") == vendor) if vendor else trips).select(*t.TRIP_FIELDS)


def _landed(spark: SparkSession, tables_dir: str, run: str) -> str:
    topic = Topic.folder(f"{run}/topics/trips")
    publish_trips(spark, tables_dir, topic)
    sink = f"{run}/sinks/taxi_trips"
    drain(land_trips(spark, topic, sink, f"{run}/checkpoints/land_taxi_trips"))
    return sink


def ingest_taxi_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish one message per trip of the saved pages; return the messages."""
    run = new_run_dir(spark, "ingest_taxi_pages")
    topic = Topic.folder(f"{run}/topics/trips")
    publish_trips(spark, tables_dir, topic)
    return topic.read_values(spark)


def land_taxi_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the trip messages into the partitioned trip table; return it."""
    run = new_run_dir(spark, "land_taxi_trips")
    return read_landed_trips(spark, _landed(spark, tables_dir, run))


def taxi_pages_to_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One batch run from saved pages to the landed trip table: publish the
    trips, then decode the published messages into the partitioned table."""
    run = new_run_dir(spark, "taxi_pages_to_trips")
    topic = Topic.folder(f"{run}/topics/trips")
    publish_trips(spark, tables_dir, topic)
    path = f"{run}/tables/taxi_trips"
    trips = t.decode_trips(topic.read(spark)).withColumn("vendor", F.col("vendorid"))
    overwrite_parquet(trips, path, partition_by=["vendor"])
    return read_landed_trips(spark, path)


def taxi_partitions_read_back(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the trips, read them back as text and count trips per vendor."""
    run = new_run_dir(spark, "taxi_partitions_read_back")
    trips = read_landed_trips(spark, _landed(spark, tables_dir, run))
    return trips.groupBy("vendorid").agg(F.count(F.lit(1)).alias("trips"))


def distinct_taxi_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips of the saved pages with refetched pages counted once: the six
    trip fields of every trip on each distinct (page offset, body)."""
    pages = t.distinct_pages(spread_thin_scan(read_table(spark, tables_dir, "taxi_pages")))
    return t.decode_trips(t.split_pages(pages))


def distinct_stock_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed bars with refetched envelopes counted once: one bar per ticker
    and bar time, from the latest fetch."""
    return t.latest_bars(read_table(spark, tables_dir, "stock_envelopes"))


def stock_price_trends(spark: SparkSession, tables_dir: str, days: int = 20) -> DataFrame:
    """Each ticker's price history with daily returns and a moving average."""
    return t.price_trends(spread_thin_scan(read_table(spark, tables_dir, "stock_envelopes")), days)


def taxi_demand_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips that start in each hour of each day, and their mean duration."""
    return t.demand_by_hour(spread_thin_scan(read_table(spark, tables_dir, "taxi_pages")))


def ingest_stock_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish one message per bar of the saved envelopes; return the messages."""
    run = new_run_dir(spark, "ingest_stock_bars")
    topic = Topic.folder(f"{run}/topics/bars")
    topic.publish(t.split_envelopes(read_table(spark, tables_dir, "stock_envelopes")))
    return topic.read_values(spark)


def publish_bars(spark: SparkSession, tables_dir: str, bars_topic: Topic) -> None:
    """Publish each typed bar of the saved envelopes as a JSON message."""
    bars_topic.publish(encode_json(t.dated_bars(read_table(spark, tables_dir, "stock_envelopes"))))


def land_bars(
    spark: SparkSession,
    bars_topic: Topic,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Stream typed bars into Parquet with a folder for each request date, exactly once."""
    messages = bars_topic.read_stream(spark, max_files_per_trigger=max_files_per_trigger)
    bars = messages.select(decode_json("value", t.BAR_TABLE).alias("bar")).select("bar.*")
    return stream_to_parquet(bars, sink, checkpoint, partition_by=["request_date"], processing_time=processing_time)


def publish_stock_bars_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every typed bar to a topic and land the messages by request date; return
    the landed table."""
    run = new_run_dir(spark, "publish_stock_bars_typed")
    topic = Topic.folder(f"{run}/topics/typed_bars")
    publish_bars(spark, tables_dir, topic)
    sink = f"{run}/sinks/bars"
    drain(land_bars(spark, topic, sink, f"{run}/checkpoints/land_bars"))
    return spark.read.schema(t.BAR_TABLE).parquet(sink)


def stock_bars_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bar of the saved envelopes as a typed row.

    The columns ``T`` and ``t`` differ only by case.  The result belongs to a
    session of its own that tells them apart, so it can be written; reading such
    a file back needs ``spark.sql.caseSensitive`` as well.
    """
    exact = spark.newSession()
    exact.conf.set("spark.sql.caseSensitive", "true")
    return t.typed_bars(read_table(exact, tables_dir, "stock_envelopes"))


def feed_page_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved responses whose body does not parse, with their size."""
    return t.page_failures(read_table(spark, tables_dir, "taxi_pages"), read_table(spark, tables_dir, "stock_envelopes"))
