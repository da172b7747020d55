"""Steps that several corpus operators share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.session import new_run_dir

#: A set of keys is broadcast only after a count found at most this many.
BROADCAST_KEYS = 1_000_000

#: Bytes of rows that a Python task is sent at a time.
ARROW_BYTES = 4 << 20


def limit_batches(spark: SparkSession) -> None:
    """Bound the batches sent to Python tasks by bytes, for this session.

    Spark bounds them by rows alone, so long texts would make batches of any size.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BYTES))


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps start from the stored files, so a lost executor costs one
    step's work and row numbers given before the write never change.
    """
    return saved_at(df, job)[0]


def saved_at(df: DataFrame, job: str) -> tuple[DataFrame, str]:
    """As :func:`saved`, with the new folder's path, for :func:`discard`."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder that :func:`saved_at` made in this run, once nothing reads it."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def matching(df: DataFrame, keys: DataFrame, on: str, keep_all: bool = False) -> DataFrame:
    """Rows of ``df`` whose key is among ``keys``, with the other columns of
    ``keys``; ``keep_all`` keeps the rest too, without them.

    ``keys`` has distinct keys and small rows.  They are broadcast when a count
    shows that they are few, so the wide rows of ``df`` are not shuffled;
    otherwise both sides are.
    """
    few = keys.count() <= BROADCAST_KEYS
    return df.join(F.broadcast(keys) if few else keys, on, "left" if keep_all else "inner")


def grouped(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Split sorted record batches into one table per run of equal keys."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        changed = np.zeros(batch.num_rows - 1, bool)
        for values in columns:
            changed |= values[1:] != values[:-1]
        cuts = [0, *(np.flatnonzero(changed) + 1).tolist(), batch.num_rows]
        for begin, end in zip(cuts[:-1], cuts[1:]):
            key = tuple(values[begin] for values in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(begin, end - begin))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of an undirected graph.

    ``edges`` has long columns ``a`` and ``b``.  Returns ``node`` and
    ``component`` for every node that has an edge.  Each round links every
    node's larger neighbours, then its smaller ones, to the smallest node it
    knows ("large star, small star"), which turns each component into one star
    in a number of rounds that grows with the logarithm of its diameter.  Nodes
    with very many edges only pass through partial minima and joins that
    adaptive execution can split.
    """

    def stars(pairs: DataFrame, larger: bool) -> DataFrame:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else pairs
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        linked = both.join(lowest, "a")
        moved = linked.where("b > a" if larger else "b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        if not larger:
            moved = moved.unionByName(lowest.select("a", F.col("low").alias("b")))
        # Every pair points from the larger node to the smaller one.
        return (
            moved.where("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .distinct()
        )

    def summary(pairs: DataFrame):
        return pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs = saved(pairs, "components")
    before = summary(pairs)
    while True:
        pairs = saved(stars(stars(pairs, True), False), "components")
        after = summary(pairs)
        if after == before:
            break
        before = after
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
