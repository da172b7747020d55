"""File readers: CSV and Parquet, batch and streaming.

Raw CSV is read with its header and every column as a string; nothing is
inferred.  Declared schemas are used for every stream, since a stream's schema
is fixed when it starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeshore.session import cluster_parallelism


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def scan_csv(
    spark: SparkSession, path: str, escape: str = '"', multi_line: bool = False, null_text: str = ""
) -> DataFrame:
    """Read header CSV files with every column as a string.

    Doubled quotes inside quoted fields are read as one quote (``escape='"'``)
    so review texts with quotes do not shift columns; set ``multi_line`` when
    quoted fields hold line breaks.  Cells that equal ``null_text`` are NULL.
    """
    return spark.read.csv(path, header=True, escape=escape, multiLine=multi_line, nullValue=null_text)


def scan_parquet_schema(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read Parquet through a declared schema: extra columns are dropped and
    missing ones come back NULL."""
    return spark.read.schema(schema).parquet(path)


def _stream_location(path: str) -> str:
    """The file stream source reads folders or globs; a single file is read
    through a glob that matches only itself."""
    path = path.rstrip("/")
    if path.endswith(".parquet") or path.endswith(".csv"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def stream_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_files_per_trigger: int | None = None,
    multi_line: bool = False,
    null_text: str = "",
) -> DataFrame:
    """Stream new header CSV files with a declared schema.

    ``multi_line`` reads line breaks inside quotes as text; files are then read
    whole, one per task.  Cells that equal ``null_text`` are NULL.
    """
    reader = spark.readStream.schema(schema).option("header", True).option("escape", '"')
    reader = reader.option("multiLine", multi_line).option("nullValue", null_text)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(_stream_location(path))


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream new Parquet files with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_location(path))


def spread_thin_scan(df: DataFrame, parallelism: int | None = None) -> DataFrame:
    """Spread a batch scan that yields too few partitions for the cluster.

    A table stored as one large row group is read by one task, and so is all
    the per-row parsing fused into that scan.  When the scan has fewer than
    half of ``parallelism`` partitions (default: the context's default
    parallelism), its rows are redistributed round-robin first.  A table
    spread over many files already has enough partitions and is returned
    unchanged, so on a large input this adds no shuffle.
    """
    target = parallelism or cluster_parallelism(df.sparkSession)
    try:
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the scan as it is.
        return df
    if partitions * 2 < target:
        return df.repartition(target)
    return df
