"""Readers, writers and message topics."""

from lakeshore.sources.files import (
    read_table,
    scan_csv,
    scan_parquet_schema,
    spread_thin_scan,
    stream_csv,
    stream_parquet,
)
from lakeshore.sources.lake import Lake, dataset_key
from lakeshore.sources.sinks import (
    overwrite_parquet,
    preview,
    stream_to_console,
    stream_to_parquet,
)
from lakeshore.sources.topics import Topic
from lakeshore.sources.versions import VersionedTable

__all__ = [
    "Lake",
    "Topic",
    "dataset_key",
    "overwrite_parquet",
    "preview",
    "read_table",
    "scan_csv",
    "scan_parquet_schema",
    "spread_thin_scan",
    "stream_csv",
    "stream_parquet",
    "stream_to_console",
    "stream_to_parquet",
    "VersionedTable",
]
