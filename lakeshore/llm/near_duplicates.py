"""Near-duplicate documents by MinHash bands and sequential verification.

Two documents are linked when their sets of word shingles have a Jaccard
similarity of at least ``threshold``.  A scan turns each text into its set's
size, an exact key of the set and a MinHash signature.  Equal sets become one
node at once, so thousands of copies cost no comparisons.  Nodes that agree on
a whole band of the signature are candidates: each bucket names its smallest
node the leader, and everything that shares a bucket with a leader is compared
in that leader's group.

A comparison is sequential: after every few signature values the posterior
probability that the pair reaches the threshold is bounded, and the pair is
dropped once that probability is under ``miss``.  Survivors are verified on
their full shingle sets, so no reported link rests on an estimate.

Groups are cut into blocks of bounded size.  A group of one block is compared
completely there.  In larger groups most members are close to the leader and
are settled by comparing them with it; only the remaining ones go on to meet
the group's other blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import connected_components, grouped, limit_batches, matching, saved
from lakeshore.llm.words import batches, mix, shingle_sets
from lakeshore.sources import read_table

#: Signature values per band and bands per signature.  A pair at a similarity
#: of 0.75 shares no band with a probability of 0.0002.
BAND_ROWS, BANDS = 5, 32
SIGNATURE = BAND_ROWS * BANDS
#: Signature values that a comparison reads before it next decides.
STEP = 32
#: Most nodes in a block.
BLOCK = 512

_random = np.random.default_rng(20240229)
_FACTORS = _random.integers(0, 1 << 63, SIGNATURE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MASKS = _random.integers(0, 1 << 63, SIGNATURE, dtype=np.uint64)


def signatures(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """MinHash signatures (32-bit values) of consecutive, non-empty sets."""
    out = np.empty((len(first), SIGNATURE), np.uint32)
    for k in range(SIGNATURE):
        out[:, k] = np.minimum.reduceat((hashes ^ _MASKS[k]) * _FACTORS[k], first) >> np.uint64(32)
    return out


def _sketch(width: int):
    def run(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            done = 0
            for texts in batches(part.column("text")):
                hashes, first = shingle_sets(texts, width)
                sizes = np.diff(first)
                full = sizes > 0
                keys, signs = [None] * len(texts), [None] * len(texts)
                if full.any():
                    starts = first[:-1][full]
                    low = np.add.reduceat(mix(hashes), starts)
                    high = np.add.reduceat(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)), starts)
                    signed = signatures(hashes, starts)
                    for i, a, b, sign in zip(np.flatnonzero(full).tolist(), low, high, signed):
                        keys[i], signs[i] = a.tobytes() + b.tobytes(), sign.tobytes()
                own = part.slice(done, len(texts))
                done += len(texts)
                yield pa.RecordBatch.from_arrays(
                    [
                        own.column("row"),
                        own.column("text_key"),
                        pa.array(sizes, pa.int64()),
                        pa.array(keys, pa.binary()),
                        pa.array(signs, pa.binary()),
                    ],
                    ["row", "text_key", "n_shingles", "set_key", "signature"],
                )

    return run


@lru_cache
def least_matches(threshold: float, miss: float) -> tuple[int, ...]:
    """For each decision point of a comparison, the fewest equal signature
    values that leave at least a ``miss`` chance of reaching ``threshold``.

    With a uniform prior, the chance that the similarity is at least ``t``
    after ``m`` matches in ``n`` values is that of at most ``m`` successes in
    ``n + 1`` trials of probability ``t``.
    """
    bounds = []
    for n in range(STEP, SIGNATURE + 1, STEP):
        chance, m = 0.0, 0
        while True:
            chance += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
            if chance >= miss:
                break
            m += 1
        bounds.append(m)
    return tuple(bounds)


def _compare(width: int, percent: float, miss: float):
    """Link the nodes of each block; ``part`` 0 meets everything, 1 only part 0."""
    least = least_matches(percent / 100, miss)

    def block_links(block: pa.Table) -> list[tuple[int, int]]:
        order = np.lexsort((block["node"].to_numpy(), block["part"].to_numpy()))
        block = block.take(pa.array(order))
        nodes, part, seed = (block[c].to_pylist() for c in ("node", "part", "component"))
        sets, signed = [], []
        for texts in batches(block["text"]):
            hashes, first = shingle_sets(texts, width)
            sets += np.split(hashes, first[1:-1])
            signed.append(signatures(hashes, first[:-1]))
        signed = np.concatenate(signed)
        sizes = np.array([len(s) for s in sets])
        groups = np.unique(np.array(seed), return_inverse=True)[1]
        found = []
        for i in range(len(nodes)):
            if part[i]:
                break
            # Pairs whose link would join nothing new are not looked at.
            rest = np.flatnonzero(groups[i + 1 :] != groups[i]) + i + 1
            small, large = np.minimum(sizes[rest], sizes[i]), np.maximum(sizes[rest], sizes[i])
            rest = rest[100 * small >= percent * large]
            equal = np.zeros(len(rest), np.int64)
            for k, bound in enumerate(least):
                if not len(rest):
                    break
                at = slice(k * STEP, (k + 1) * STEP)
                equal = equal + (signed[rest, at] == signed[i, at]).sum(1)
                alive = equal >= bound
                rest, equal = rest[alive], equal[alive]
            for j in rest[np.argsort(-equal, kind="stable")].tolist():
                if groups[j] == groups[i]:
                    continue
                shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                    found.append((nodes[i], nodes[j]))
                    groups[groups == groups[j]] = groups[i]
        return found

    def run(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in grouped(parts, ["leader", "left", "right"]):
            if found := block_links(block):
                a, b = zip(*found)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return run


def _links(blocks: DataFrame, texts: DataFrame, width: int, percent: float, miss: float) -> DataFrame:
    """Verified links within the blocks (leader, left, right, node, part, component)."""
    placed = blocks.join(texts, "node").repartition("leader", "left", "right")
    return placed.sortWithinPartitions("leader", "left", "right").mapInArrow(
        _compare(width, percent, miss), "a long, b long"
    )


def near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = 5,
    threshold: float = 0.75,
    miss: float = 1e-4,
) -> DataFrame:
    """Group near-duplicate documents; one row per input row.

    Returns the id column, ``text_key`` (MD5 of the text), ``n_shingles`` (size
    of the text's shingle set), ``component_id`` (smallest id reachable over
    links, the row's own included), ``kept`` (the id is the component's) and
    ``first`` (true for exactly one row of each component, also where ids repeat
    or are NULL; a row with the smallest id if there is any).

    NULL and empty texts have no shingles and are linked with nothing.  A text
    shorter than ``width`` words is one shingle.  Rows with equal sets are
    linked whatever their ids.  NULL ids are passed over when the smallest id
    is chosen; a component without any id has a NULL ``component_id`` and
    ``kept``.  Other columns are not read.
    """
    limit_batches(documents.sparkSession)
    percent = round(100 * threshold, 9)
    source = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    # The key finds a text again for verification.
    keyed = source.select(
        F.struct("id").alias("row"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("text_key", F.unhex(F.md5("text")))
    id_type = source.schema["id"].dataType.simpleString()
    sketches = saved(
        keyed.mapInArrow(
            _sketch(width),
            f"row struct<id:{id_type}>, text_key binary, n_shingles long, set_key binary, signature binary",
        ).select(F.monotonically_increasing_id().alias("row"), "row.id", "text_key", "n_shingles", "set_key", "signature"),
        "sketches",
    )
    place = F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")
    nodes = saved(
        sketches.where("n_shingles > 0")
        .groupBy("set_key", "signature")
        .agg(F.min(place).alias("place"), F.min("text_key").alias("text_key"))
        .withColumn("node", F.monotonically_increasing_id()),
        "nodes",
    )

    length = 4 * BAND_ROWS
    band = F.explode(
        F.transform(
            F.sequence(F.lit(0), F.lit(BANDS - 1)),
            lambda k: F.xxhash64(k, F.substring(F.col("signature"), k * length + 1, F.lit(length))),
        )
    )
    members = nodes.select("node", band.alias("bucket"))
    leaders = members.groupBy("bucket").agg(F.min("node").alias("leader"), F.count("*").alias("n")).where("n > 1")
    spokes = saved(
        members.join(leaders, "bucket").where("node <> leader").select("leader", "node").distinct(), "candidates"
    )

    chunks = spokes.groupBy("leader").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("chunks"))
    placed = spokes.join(chunks, "leader").withColumn("left", F.pmod(F.hash("node"), "chunks"))
    wanted = spokes.select("node").union(spokes.select(F.col("leader").alias("node"))).distinct()
    wanted = nodes.join(wanted, "node").select("node", "text_key")
    texts = saved(
        matching(keyed.select("text_key", "text"), wanted, "text_key").dropDuplicates(["node"]).select("node", "text"),
        "texts",
    )
    own = F.col("node").alias("component")
    first_blocks = placed.select("leader", "left", F.col("left").alias("right"), "node", F.lit(0).alias("part"), own)
    hubs = chunks.select("leader", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("left"))
    first_blocks = first_blocks.unionByName(
        hubs.select("leader", "left", F.col("left").alias("right"), F.col("leader").alias("node"), F.lit(0).alias("part"))
        .withColumn("component", F.col("node"))
    )
    links = saved(_links(first_blocks, texts, width, percent, miss), "links")

    # Larger groups: whatever is not yet with its leader meets the other blocks.
    large = saved(placed.where("chunks > 1").select("leader", "node", "chunks", "left"), "large-groups")
    components = saved(connected_components(links), "components")
    if not large.isEmpty():
        label = components.select("node", "component")
        of_leader = label.select(F.col("node").alias("leader"), F.col("component").alias("leader_component"))
        labelled = (
            large.join(label, "node", "left")
            .join(of_leader, "leader", "left")
            .withColumn("component", F.coalesce("component", "node"))
            .withColumn("leader_component", F.coalesce("leader_component", "leader"))
        )
        apart = labelled.where("component <> leader_component")
        apart_chunks = apart.groupBy("leader").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("apart_chunks"))
        apart = apart.join(apart_chunks, "leader").select(
            "leader",
            F.pmod(F.hash("node", F.lit(1)), "apart_chunks").alias("left"),
            F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("right"),
            "node",
            F.lit(0).alias("part"),
            "component",
        )
        others = labelled.join(apart_chunks, "leader").select(
            "leader",
            F.explode(F.sequence(F.lit(0), F.col("apart_chunks") - 1)).alias("left"),
            F.col("left").alias("right"),
            "node",
            F.lit(1).alias("part"),
            "component",
        )
        more = _links(apart.unionByName(others), texts, width, percent, miss)
        components = connected_components(saved(links.unionByName(more), "links"))

    labels = nodes.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = labels.groupBy("component").agg(F.min("place").alias("smallest"))
    labels = labels.join(smallest, "component").select("set_key", "smallest")
    alone = F.col("set_key").isNull()
    component_id = F.when(alone, F.col("id")).otherwise(F.col("smallest.id"))
    return sketches.join(labels, "set_key", "left").select(
        F.col("id").alias(id_column),
        "text_key",
        "n_shingles",
        component_id.alias("component_id"),
        (F.col("id") == component_id).alias("kept"),
        (alone | (F.col("row") == F.col("smallest.row"))).alias("first"),
    )


def distinct_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Keep one document of each near-duplicate group, with all its columns.

    Texts without words are duplicates of nothing and all stay.
    """
    groups = near_duplicates(documents, id_column, text_column)
    named = groups.groupBy(F.col(id_column).alias("id"), "text_key").agg(
        F.count("*").alias("rows"), F.count_if("first").alias("stay")
    )
    named = saved(named.where("stay > 0").select(F.struct("id", "text_key").alias("key"), "rows", "stay"), "staying")
    text_key = F.unhex(F.md5(F.coalesce(F.col(f"`{text_column}`"), F.lit(""))))
    keyed = documents.select(
        F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row"),
        F.struct(F.col(f"`{id_column}`").alias("id"), text_key.alias("text_key")).alias("key"),
    )
    staying = matching(keyed, named, "key")
    # Only rows that repeat id and text have to be told apart by a shuffle.
    repeats = staying.where("stay < rows").dropDuplicates(["key"])
    return staying.where("stay = rows").select("row.*").unionByName(repeats.select("row.*"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )
