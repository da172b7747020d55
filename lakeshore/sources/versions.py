"""A partitioned table that changes while others read it.

Every change writes a new version beside the old ones: of each partition it touches,
either more rows or all of its rows anew.  Then it lists what it wrote.  A partition's
rows are those of its latest whole version and of the versions after it that added to
it.  Readers follow the list as it is when they start, and no file is changed or
deleted, so they see every row once, whatever is written or merged meanwhile.

A version that is listed is complete and is not written again, so a change that is
repeated after a failure does no harm.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class VersionedTable:
    """Rows of ``schema`` under ``root``, with a folder for each value of ``partition``,
    a column whose values are whole numbers, dates or NULL."""

    root: str
    schema: StructType
    partition: str

    @property
    def _folder(self) -> Column:
        """The name of a row's folder."""
        return F.coalesce(F.col(self.partition).cast("string"), F.lit(NO_VALUE))

    def folders_of(self, rows: DataFrame) -> set[str]:
        """The partitions that ``rows`` belong to."""
        return {r[0] for r in rows.select(self._folder).distinct().collect()}

    def _listed(self, spark: SparkSession) -> list[tuple[int, str, bool]]:
        try:
            return [tuple(r) for r in spark.read.schema("version int, folder string, whole boolean").json(f"{self.root}/listed").distinct().collect()]
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def parts(self, spark: SparkSession, before: int | None = None) -> dict[str, list[int]]:
        """The versions that hold each partition's rows, or held them before a version."""
        found: dict[str, list[int]] = {}
        for version, folder, whole in sorted(self._listed(spark)):
            if before is None or version < before:
                found[folder] = [*([] if whole else found.get(folder, [])), version]
        return found

    def read(self, spark: SparkSession, before: int | None = None, only: Iterable[str] | None = None) -> DataFrame:
        """The table, or its state before a version, or only some of its partitions."""
        wanted = None if only is None else set(only)
        paths = [
            f"{self.root}/versions/version={version}/{self.partition}={folder}"
            for folder, versions in self.parts(spark, before).items()
            if wanted is None or folder in wanted
            for version in versions
        ]
        if not paths:
            return spark.createDataFrame([], self.schema)
        base = spark.read.schema(self.schema).option("basePath", f"{self.root}/versions")
        return base.parquet(*paths).select(*(F.col(f"`{c}`") for c in self.schema.names))

    def write(self, rows: DataFrame, version: int, whole: bool = False) -> None:
        """Add ``rows`` as a version, or replace the partitions they belong to by them.

        Versions are numbered in the order in which they apply.
        """
        spark = rows.sparkSession
        if any(version == known for known, _, _ in self._listed(spark)):
            return
        path = f"{self.root}/versions/version={version}"
        # One file for a small partition, several for a very large one.
        spread = rows.select(*(F.col(f"`{c}`") for c in self.schema.names)).hint("rebalance", self.partition)
        spread.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(self.partition).parquet(path)
        stored = spark.read.schema(self.schema).parquet(path)
        listed = [(version, folder, whole) for folder in sorted(self.folders_of(stored))]
        if listed:
            spark.createDataFrame(listed, "version int, folder string, whole boolean").coalesce(1).write.mode("append").json(f"{self.root}/listed")

    def merge_parts(self, spark: SparkSession, version: int, most: int) -> None:
        """Write partitions that lie in more than ``most`` versions as one new version."""
        scattered = [folder for folder, versions in self.parts(spark, version).items() if len(versions) > most]
        if scattered:
            self.write(self.read(spark, version, scattered), version, whole=True)
