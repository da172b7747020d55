"""Web archives (WARC 1.1): a writer and a Spark data source that reads them.

The writer stores pages as ``response`` records.  Pages whose payload an earlier
one already holds become ``revisit`` records: their headers and the original's
id, without the payload.  Records are plain rows until Spark's text writer
stores them, so archives go to any file system Spark writes to and a repeated
task leaves no second copy.

The reader plans one partition for each archive, or for several small ones.  It
parses a record's headers first.  Filters on ``record_type``, ``record_id``,
``target_uri``, ``refers_to`` and ``payload_digest`` are pushed down and decided
on them, and a record that fails is passed over without building its payload.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull

from lakeshore.llm.common import matching, saved
from lakeshore.session import new_run_dir
from lakeshore.sources import read_table

#: Archives are cut after so many records, and a read task takes at least so many bytes.
FILE_RECORDS, TASK_BYTES = 50_000, 4 << 20
#: Bytes read at a time while a payload is passed over.
SKIPPED = 1 << 20

#: What a revisit record states when its payload is that of the record it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
    "payload_bytes long, payload binary, intact boolean"
)
HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}


def payload_digest(payload: bytes) -> str:
    """The payload's SHA-1 in base 32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _bare(value: str | None) -> str | None:
    """A header's value without what encloses an id or names a digest."""
    if value is None:
        return None
    return value.removeprefix("sha1:").removeprefix("<").removesuffix(">")


def read_records(stream, wanted=lambda headers: True, payloads: bool = True) -> Iterator[tuple]:
    """Rows of :data:`SCHEMA` from an archive that is open for reading.

    ``wanted`` sees a record's fields as they stand in its headers.  The payload
    is what follows the HTTP headers of a record, or its whole block if it has
    none.  ``payloads=False`` leaves payloads out, which then are not checked.

    The end of a record whose length is missing or no number is not known: the record
    comes without size and payload and as not ``intact``, and reading goes on at the next
    line that starts one.
    """

    def headers_until_blank(most: int | None = None) -> tuple[dict[str, str], int]:
        found, read = {}, 0
        while most is None or read < most:
            line = stream.readline()
            read += len(line)
            if line in (b"\r\n", b"\n", b""):
                break
            name, _, value = line.decode("utf-8", "replace").partition(":")
            found[name.strip().lower()] = value.strip()
        return found, read

    lost = False
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            if version.strip() and not lost:
                raise ValueError(f"not a WARC record: {version[:40]!r}")
            continue
        headers, _ = headers_until_blank()
        fields = {name: _bare(headers.get(header)) for name, header in HEADERS.items()}
        lost = not headers.get("content-length", "").isdecimal()
        if lost:
            if wanted(fields):
                yield (*fields.values(), None, None, False)
            continue
        left = int(headers["content-length"])
        if not wanted(fields):
            while left > 0 and (chunk := stream.read(min(left, SKIPPED))):
                left -= len(chunk)
            continue
        http = {}
        if headers.get("content-type", "").startswith("application/http"):
            http, read = headers_until_blank(left)
            left -= read
        size = int(http["content-length"]) if http.get("content-length", "").isdecimal() else left
        payload, intact = None, None
        if payloads and fields["record_type"] != "revisit":
            payload = stream.read(left)
            size, left = len(payload), 0
            if fields["payload_digest"]:
                intact = payload_digest(payload) == fields["payload_digest"]
        while left > 0 and (chunk := stream.read(min(left, SKIPPED))):
            left -= len(chunk)
        yield (*fields.values(), size, payload, intact)


def open_store(uri: str, endpoint: str | None = None) -> tuple[pa.fs.FileSystem, str]:
    """The file system of a folder that Spark writes to, and the folder's path there.

    Spark's ``s3a`` and ``s3n`` addresses are ``s3`` here; ``endpoint`` names a store
    other than the default one.
    """
    scheme, _, rest = uri.partition("://")
    if scheme in ("s3a", "s3n"):
        uri = f"s3://{rest}" + (f"?endpoint_override={quote(endpoint, safe='')}" if endpoint else "")
    return pa.fs.FileSystem.from_uri(uri)


@dataclass
class Archives(InputPartition):
    """Archive files that one task reads."""

    files: tuple[str, ...]


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.endpoint = options.get("endpoint")
        self.payloads = options.get("payloads", "true").lower() == "true"
        self.accepted: list[tuple[str, frozenset]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for item in filters:
            name = item.attribute[0] if len(getattr(item, "attribute", ())) == 1 else None
            if name in HEADERS and isinstance(item, EqualTo):
                self.accepted.append((name, frozenset([item.value])))
            elif name in HEADERS and isinstance(item, In):
                self.accepted.append((name, frozenset(item.value)))
            elif not (name in HEADERS and isinstance(item, IsNotNull) and self._present(name)):
                yield item

    def _present(self, name: str) -> bool:
        self.accepted.append((name, frozenset()))
        return True

    def _wanted(self, fields: dict[str, str | None]) -> bool:
        # An empty set of values asks only that the field is there.
        return all(fields[name] is not None and (not values or fields[name] in values) for name, values in self.accepted)

    def partitions(self) -> list[Archives]:
        store, path = open_store(self.path, self.endpoint)
        listed = store.get_file_info(pa.fs.FileSelector(path, recursive=True))
        files = sorted((f.path, f.size) for f in listed if f.is_file and not f.base_name.startswith(("_", ".")))
        planned, own, size = [], [], 0
        for name, length in files:
            own.append(name)
            size += length
            if size >= TASK_BYTES:
                planned.append(Archives(tuple(own)))
                own, size = [], 0
        return [*planned, Archives(tuple(own))] if own or not planned else planned

    def read(self, partition: Archives) -> Iterator[tuple]:
        store, _ = open_store(self.path, self.endpoint)
        for name in partition.files:
            # Compression follows from the name's ending.
            with store.open_input_stream(name) as stream:
                yield from read_records(Lines(stream), self._wanted, self.payloads)


class Lines:
    """Adds ``readline`` to a stream that only reads blocks."""

    def __init__(self, stream):
        self.stream, self.held, self.at = stream, b"", 0

    def read(self, n: int) -> bytes:
        parts = [self.held[self.at : self.at + n]]
        self.at += len(parts[0])
        left = n - len(parts[0])
        while left > 0 and (chunk := self.stream.read(left)):
            parts.append(chunk)
            left -= len(chunk)
        return b"".join(parts)

    def readline(self) -> bytes:
        line = b""
        while True:
            end = self.held.find(b"\n", self.at)
            if end >= 0:
                line += self.held[self.at : end + 1]
                self.at = end + 1
                return line
            line += self.held[self.at :]
            self.held, self.at = self.stream.read(1 << 16), 0
            if not self.held:
                return line


class WarcDataSource(DataSource):
    """``spark.read.format("warc").option("path", folder)``; ``payloads`` may be ``false``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(self.options)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records of all archives in a folder, one row each.

    Turns on ``spark.sql.python.filterPushdown.enabled`` in the session, which
    Spark asks for before it hands filters to a reader.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    reader = spark.read.format("warc").option("path", path).option("payloads", str(payloads).lower())
    endpoint = spark.conf.get("spark.hadoop.fs.s3a.endpoint", None)
    return (reader.option("endpoint", endpoint) if endpoint else reader).load()


def _digests(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts:
        found = [payload_digest(x) for x in part.column("payload").to_pylist()]
        yield part.append_column("digest", pa.array(found, pa.string()))


def _record_id(page_id: str, number: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page_id).cast("string"), F.lit("")), F.lit(":"), F.col(number), F.lit(">"))


def write_archives(
    pages: DataFrame,
    path: str,
    id_column: str = "page_id",
    uri_column: str = "url",
    payload_column: str = "html",
    least_revisited: int = 0,
) -> None:
    """Archive every page in gzip-compressed WARC files in the new folder ``path``.

    Of pages with equal payloads of at least ``least_revisited`` bytes the one
    with the smallest id is a ``response`` and the others revisit it; shorter
    payloads are all responses.  Among rows that repeat that id and payload, one
    is the response.  A record's id is ``urn:page:<id>:<number>``.

    NULL payloads are empty.  A NULL id is left empty and comes after all others.
    NULL addresses are left out, and white space in an address is
    percent-encoded.  Other columns are not read.
    """
    numbered = pages.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(uri_column).cast("string").alias("uri"),
        F.monotonically_increasing_id().alias("number"),
        F.coalesce(F.col(payload_column).cast("binary"), F.lit(b"")).alias("payload"),
    )
    # Stored first, since numbers must not change once another record names them.
    held = saved(
        numbered.mapInArrow(_digests, "id long, uri string, number long, payload binary, digest string"), "pages"
    )
    original = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "number")).alias("original")
    originals = (
        held.where(F.octet_length("payload") >= least_revisited)
        .groupBy("digest")
        .agg(original, F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", F.col("original.id").alias("first_id"), F.col("original.number").alias("first"))
    )
    records = matching(held, saved(originals, "originals"), "digest", keep_all=True)
    revisit = (
        F.col("first").isNotNull() & (F.col("first") != F.col("number")) & (F.octet_length("payload") >= least_revisited)
    )
    blank = {" ": "%20", "\t": "%09", "\r": "%0D", "\n": "%0A"}
    uri = F.col("uri")
    for character, code in blank.items():
        uri = F.replace(uri, F.lit(character), F.lit(code))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("payload").cast("string"),
        F.lit("\r\n\r\n"),
    )
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload").cast("string")))
    captured = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    headers = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id("id", "number")),
        F.lit(f"WARC-Date: {captured}"),
        F.concat(F.lit("WARC-Target-URI: "), uri),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id("first_id", "first"))),
        F.when(revisit, F.lit(f"WARC-Profile: {SAME_PAYLOAD}")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    )
    # Two line breaks end a record; the text writer adds the last character.
    lines = records.select(F.concat(headers, F.lit("\r\n\r\n"), block, F.lit("\r\n\r")).alias("value"))
    lines.write.option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS).text(path)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the whole ``pages`` table and return the index of what the archives hold."""
    path = new_run_dir(spark, "archives")
    write_archives(read_table(spark, tables_dir, "pages"), path)
    page = r"^urn:page:(-?\d*):"
    return read_archives(spark, path).select(
        F.regexp_extract("record_id", page, 1).try_cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.regexp_extract("refers_to", page, 1).try_cast("long").alias("refers_to"),
        "target_uri",
        "intact",
    )
