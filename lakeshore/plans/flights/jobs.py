"""Flight jobs over a folder of input tables.

Inputs are the raw tables ``airport_list``, ``flight_feed`` and
``flight_feed_raw`` (text columns exactly as a header CSV read gives them).
Jobs that persist stages write them to the dataset's lake in the shared folder
and continue from the stored copy, overwriting on every rerun:

==============================  ==========================
``source/airports``             typed airport list
``source/flights``              typed ``flight_feed``
``source/flights_raw``          typed ``flight_feed_raw``
``stg/flight_reconciled``       distinct rows partitioned by
                                ``source_of_data``: ``both`` holds
                                the matched rows, ``flights`` and
                                ``flights_raw`` the unmatched ones
``transformed/flights``         matched rows with their date
``report/...``                  rankings and anomaly lists
==============================  ==========================
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.plans.flights import forecast
from lakeshore.plans.flights import transforms as t
from lakeshore.session import new_run_dir
from lakeshore.sources import Lake, read_table


def _raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _feed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    # Typing is cheap and the reconciliation shuffle follows right away, so
    # the feeds are not spread before it.
    return _raw(spark, tables_dir, name)


def _typed_feeds(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        t.type_flights(_feed(spark, tables_dir, "flight_feed")),
        t.type_flights(_feed(spark, tables_dir, "flight_feed_raw")),
    )


def _typed_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return t.type_airports(_raw(spark, tables_dir, "airport_list"))


def _dated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return t.date_flights(t.matched(t.reconcile(*_typed_feeds(spark, tables_dir))))


def write_reconciled(lake: Lake, presence: DataFrame) -> DataFrame:
    """Overwrite ``stg/flight_reconciled`` with every distinct row, partitioned
    by ``source_of_data``, and return it."""
    return lake.write(t.outcomes(presence), "stg", "flight_reconciled", partition_by=["source_of_data"])


def matched_rows(reconciled: DataFrame) -> DataFrame:
    """The matched flights table: the ``both`` partition of the reconciled table."""
    return reconciled.where(F.col("source_of_data") == t.IN_BOTH).drop("source_of_data")


def unmatched_rows(reconciled: DataFrame) -> DataFrame:
    """The unmatched flights table: the two single-feed partitions."""
    return reconciled.where(F.col("source_of_data") != t.IN_BOTH)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(output, row_count)`` for each named table, computed by Spark."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("output"), "row_count")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


class FlightStages:
    """Writes the stages of the flights batch to the lake, each once per run,
    and hands the stored copies to the next stage.

    :meth:`together` writes independent stages at the same time: Spark's
    scheduler then overlaps their jobs instead of leaving executors idle
    between small writes.  A stage asked for by two threads is built once.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, lake: Lake | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.lake = lake or Lake.for_dataset(spark, tables_dir)
        self._done: dict[str, DataFrame] = {}
        self._locks: dict[str, threading.Lock] = {}
        self._guard = threading.Lock()

    def _stage(self, name: str, zone: str, build, *settings: float) -> DataFrame:
        """Build and write a table once for each combination of settings."""
        key = "/".join([zone, name, *map(str, settings)])
        with self._guard:
            lock = self._locks.setdefault(key, threading.Lock())
        with lock:
            if key not in self._done:
                self._done[key] = self.lake.write(build(), zone, name)
        return self._done[key]

    @staticmethod
    def together(*stages: Callable[[], DataFrame]) -> list[DataFrame]:
        """Run independent stage methods concurrently; return their tables."""
        with ThreadPoolExecutor(max_workers=len(stages)) as pool:
            return [f.result() for f in [pool.submit(stage) for stage in stages]]

    def airports(self) -> DataFrame:
        return self._stage("airports", "source", lambda: _typed_airports(self.spark, self.tables_dir))

    def flights(self) -> DataFrame:
        return self._stage("flights", "source", lambda: t.type_flights(_feed(self.spark, self.tables_dir, "flight_feed")))

    def flights_raw(self) -> DataFrame:
        return self._stage(
            "flights_raw", "source", lambda: t.type_flights(_feed(self.spark, self.tables_dir, "flight_feed_raw"))
        )

    def reconciled(self) -> DataFrame:
        """Both feeds reconciled in one grouping and written once,
        partitioned by outcome."""
        key = "stg/flight_reconciled"
        with self._guard:
            lock = self._locks.setdefault(key, threading.Lock())
        with lock:
            if key not in self._done:
                self._done[key] = write_reconciled(self.lake, t.reconcile(self.flights(), self.flights_raw()))
        return self._done[key]

    def matched(self) -> DataFrame:
        return matched_rows(self.reconciled())

    def unmatched(self) -> DataFrame:
        return unmatched_rows(self.reconciled())

    def dated(self) -> DataFrame:
        return self._stage("flights", "transformed", lambda: t.date_flights(self.matched()))

    def top_airports(self) -> DataFrame:
        return self._stage("top_airports", "report", lambda: t.rank_departure_airports(self.dated(), self.airports()))

    def anomalies_running(self, threshold: float = 3.0) -> DataFrame:
        return self._stage(
            "anomalies_running", "report", lambda: t.running_delay_anomalies(self.dated(), threshold), threshold
        )

    def anomalies_all_time(self, threshold: float = 5.0) -> DataFrame:
        return self._stage(
            "anomalies_all_time", "report", lambda: t.all_time_delay_anomalies(self.dated(), threshold), threshold
        )


# ---- jobs -------------------------------------------------------------------


def ingest_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type the raw airport list and overwrite the airports table."""
    return FlightStages(spark, tables_dir).airports()


def ingest_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type both raw feeds, overwrite their tables; return typed ``flight_feed``."""
    stages = FlightStages(spark, tables_dir)
    stages.flights_raw()
    return stages.flights()


def flights_matched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct typed flights present in both feeds; overwrites the reconciled
    table, whose ``both`` partition is the matched table."""
    lake = Lake.for_dataset(spark, tables_dir)
    return matched_rows(write_reconciled(lake, t.reconcile(*_typed_feeds(spark, tables_dir))))


def flights_unmatched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct typed flights in exactly one feed, tagged with that feed;
    overwrites the reconciled table, whose single-feed partitions are the
    unmatched table."""
    lake = Lake.for_dataset(spark, tables_dir)
    return unmatched_rows(write_reconciled(lake, t.reconcile(*_typed_feeds(spark, tables_dir))))


def unmatched_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unmatched distinct flights counted per source feed."""
    return t.unmatched_per_source(t.unmatched(t.reconcile(*_typed_feeds(spark, tables_dir))))


def unmatched_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unmatched distinct flights counted per source feed and carrier."""
    return t.unmatched_per_carrier(t.unmatched(t.reconcile(*_typed_feeds(spark, tables_dir))))


def explain_unmatched_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which unmatched flights are one flight with a revised delay, and which a feed lacks."""
    return t.explain_unmatched(t.unmatched(t.reconcile(*_typed_feeds(spark, tables_dir))))


def flights_dated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched flights with their latest 2020 date; overwrites the dated table."""
    lake = Lake.for_dataset(spark, tables_dir)
    return lake.write(_dated(spark, tables_dir), "transformed", "flights")


def top_departure_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten airports with the most dated departures, with their names."""
    return t.rank_departure_airports(_dated(spark, tables_dir), _typed_airports(spark, tables_dir))


def busiest_airports_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From the raw airport list and both raw feeds to the ten busiest
    airports, writing every stage on the way."""
    stages = FlightStages(spark, tables_dir)
    stages.together(stages.airports, stages.flights, stages.flights_raw)
    return t.rank_departure_airports(stages.dated(), stages.airports())


def delay_anomalies_running(spark: SparkSession, tables_dir: str, threshold: float = 3.0) -> DataFrame:
    """Dated flights far above their carrier's running average delay."""
    return t.running_delay_anomalies(flights_dated(spark, tables_dir), threshold)


def delay_anomalies_all_time(spark: SparkSession, tables_dir: str, threshold: float = 5.0) -> DataFrame:
    """Dated flights far above their carrier's overall average delay."""
    return t.all_time_delay_anomalies(flights_dated(spark, tables_dir), threshold)


def carrier_delay_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier: dated flights and average departure and arrival delays."""
    return t.carrier_averages(_dated(spark, tables_dir))


def predict_arrival_delay(spark: SparkSession, tables_dir: str, split_date: dt.date = forecast.SPLIT_DATE) -> DataFrame:
    """The arrival delay to expect of every flight from ``split_date`` on."""
    columns = [*t.FLIGHT_COLUMNS, "flight_date", "predicted_delay"]
    return forecast.predict_arrivals(flights_dated(spark, tables_dir), split_date).select(*columns)


def top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten origin-destination pairs with the most dated flights."""
    return t.rank_routes(_dated(spark, tables_dir))


def flight_cast_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw numeric cells per feed and column that could not be typed."""
    feeds = {
        "flights": _feed(spark, tables_dir, "flight_feed"),
        "flights_raw": _feed(spark, tables_dir, "flight_feed_raw"),
    }
    return t.cast_failures(feeds)


def reconcile_flight_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the typed feeds, matched and unmatched flights; report sizes."""
    stages = FlightStages(spark, tables_dir)
    stages.together(stages.flights, stages.flights_raw)
    return row_counts(
        {
            "flights": stages.flights(),
            "flights_raw": stages.flights_raw(),
            "matched": stages.matched(),
            "unmatched": stages.unmatched(),
        }
    )


def flights_batch_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole flights batch, every stage written; one row count per table."""
    stages = FlightStages(spark, tables_dir)
    stages.together(stages.airports, stages.flights, stages.flights_raw)
    stages.together(stages.top_airports, stages.anomalies_running, stages.anomalies_all_time)
    return row_counts(
        {
            "airports": stages.airports(),
            "flights": stages.flights(),
            "flights_raw": stages.flights_raw(),
            "matched": stages.matched(),
            "unmatched": stages.unmatched(),
            "dated": stages.dated(),
            "top_airports": stages.top_airports(),
            "anomalies_running": stages.anomalies_running(3.0),
            "anomalies_all_time": stages.anomalies_all_time(5.0),
        }
    )


def store_delay_summaries(dated: DataFrame, path: str) -> None:
    """Add or replace the daily delay summaries of the given flights' dates.

    There is one folder for each date; those of other dates are neither read nor changed.
    """
    summaries = t.delay_summaries(dated).hint("rebalance", "flight_date")
    summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("flight_date").parquet(path)


def carrier_delay_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 99th percentile of arrival delay per carrier, month and year, from
    stored daily summaries."""
    path = f"{new_run_dir(spark, 'carrier_delay_percentiles')}/delay_summaries"
    store_delay_summaries(_dated(spark, tables_dir), path)
    return t.delay_percentiles(spark.read.schema("carrier string, flights long, delays binary, flight_date date").parquet(path))
