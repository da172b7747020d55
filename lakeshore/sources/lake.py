"""Lake zones: a set of Parquet tables under one root folder."""

from __future__ import annotations

import hashlib
import os
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.session import lake_dir
from lakeshore.sources.sinks import overwrite_parquet


def dataset_key(tables_dir: str) -> str:
    """A short stable name for an input folder, used to keep each input
    dataset's lake apart from the others."""
    clean = tables_dir.rstrip("/")
    digest = hashlib.sha1(clean.encode()).hexdigest()[:10]
    return f"{os.path.basename(clean) or 'root'}-{digest}"


@dataclass(frozen=True)
class Lake:
    """Tables stored under ``<root>/<zone>/<name>``.

    Every write goes to a new version folder, and then the version's name is
    added to the table's ``current`` list, whose last entry readers follow.
    Results of earlier jobs go on reading the version they were given.  Old
    versions stay until whoever runs the lake removes them.

    Zones follow the usual layering: ``source`` holds typed copies of raw
    inputs, ``stg`` reconciled data, ``transformed`` enriched data, ``report``
    small result tables and ``dims`` dimensions.
    """

    root: str

    @classmethod
    def for_dataset(cls, spark: SparkSession, tables_dir: str) -> Lake:
        """The lake that jobs over ``tables_dir`` write to, in the shared folder."""
        return cls(lake_dir(spark, dataset_key(tables_dir)))

    def path(self, zone: str, name: str) -> str:
        return f"{self.root}/{zone}/{name}"

    def write(self, df: DataFrame, zone: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Replace the table by a new version and return that version, read from storage."""
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        written = overwrite_parquet(df, f"{self.path(zone, name)}/{version}", partition_by)
        listed = df.sparkSession.range(1).select(F.lit(version).alias("value"))
        listed.write.mode("append").text(f"{self.path(zone, name)}/current")
        return written

    def location(self, spark: SparkSession, zone: str, name: str) -> str:
        """The folder of the table's current version."""
        versions = spark.read.text(f"{self.path(zone, name)}/current")
        return f"{self.path(zone, name)}/{versions.agg(F.max('value')).first()[0]}"

    def read(self, spark: SparkSession, zone: str, name: str) -> DataFrame:
        return spark.read.parquet(self.location(spark, zone, name))
