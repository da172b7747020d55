"""Near-duplicate embeddings by refining a neighbour graph.

Vectors of one label are linked when their cosine similarity is at least
``threshold``.  Equal vectors first become one node.  A starting graph comes
from short runs of vectors that random hyperplanes sort next to each other.
Each round then compares every node's neighbours, and nodes that name it as
theirs, with each other (NN-descent): neighbours of neighbours are likely
neighbours.  A node keeps its ``NEIGHBOURS`` nearest, and a longer list while
that list holds nothing but links.

Lists only steer the search.  Of all links between nodes that were compared, as
many are kept apart from the lists as join the same nodes, so a dense group
whose lists are full of its own members stays joined to the groups beside it.

Rounds go on until one finds no new link.  Then a random set of nodes is compared
with all rows to audit the recall: the share of these nodes, of those with links,
whose links are all joined.  It takes more nodes where few have links, and the
recall is logged.  The audit's links count as found.  While the share is
too low, further sorted orders and rounds follow, and an audit of other nodes.
Links join nodes to components, and the number of links of each vector
is counted exactly within its component, in blocks, so that it does not depend
on the length of any list.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.common import connected_components, grouped, saved
from lakeshore.llm.vectors import comparable, matrix
from lakeshore.sources import read_table

log = logging.getLogger(__name__)

#: Pairs of nodes; ``joins`` marks links that are kept whatever the lists hold.
PAIRS = "a long, b long, cosine double, joins boolean"
#: Neighbours that each node keeps, and how far a list of links alone may grow.
NEIGHBOURS, LONGEST = 8, 32
#: Nodes of a run in the starting graph, sorted by so many hyperplanes.
RUN, PLANES = 24, 24
#: Sorted orders, each by its own hyperplanes, that a descent starts from.
STARTS = 8
#: Rounds of a descent at least, and at most; between them it ends with a round
#: that finds no new link.
LEAST_ROUNDS, MOST_ROUNDS = 3, 12
#: Nodes that an audit compares with all rows at a time, until it has seen so many
#: with links or, where links are rare, has compared so many in all.
AUDITED, LEAST_LINKED, MOST_AUDITED = 1000, 200, 64_000
#: The share of audited nodes with links that must have all of them joined.
LEAST_RECALL = 0.999
#: Nodes in a block of the exact count.
BLOCK = 1024


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled by the largest component first, so that squares stay in range.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _joining(linked: np.ndarray) -> np.ndarray:
    """Of a block's links, as few as join its nodes into the same groups as all do."""
    joins, apart = np.zeros_like(linked), linked.any(axis=1)
    for root in np.flatnonzero(apart).tolist():
        reached = [root] if apart[root] else []
        apart[root] = False
        while reached and apart.any():
            node = reached.pop()
            new = np.flatnonzero(linked[node] & apart)
            joins[new, node], apart[new] = True, False
            reached += new.tolist()
    return joins


def _best_pairs(block: pa.Table, threshold: float) -> pa.RecordBatch:
    """For each node of a block, the others nearer than its list's last entry,
    and the links that join the block's nodes."""
    nodes, first = np.unique(block["node"].to_numpy(), return_index=True)
    units = _unit(matrix(block["vector"]))[first]
    similar = units @ units.T
    np.fill_diagonal(similar, -2)
    wanted = similar > block["bound"].to_numpy()[first][:, None]
    if len(nodes) > LONGEST:
        wanted &= similar >= -np.partition(-similar, LONGEST - 1, axis=1)[:, LONGEST - 1 : LONGEST]
    joins = _joining(similar >= threshold)
    a, b = np.nonzero(wanted | joins)
    columns = [nodes[a], nodes[b], similar[a, b], joins[a, b]]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "cosine", "joins"])


def _runs(threshold: float):
    def run(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for label in grouped(parts, ["label", "width"]):
            for at in range(0, len(label), RUN):
                yield _best_pairs(label.slice(at, RUN), threshold)

    return run


def _around(threshold: float):
    def run(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in grouped(parts, ["centre"]):
            yield _best_pairs(block, threshold)

    return run


def _sides(seed: int):
    """The sides of random hyperplanes on which vectors lie, as a sortable text."""

    def run(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            widths = part.column("width").to_numpy()
            sides = np.empty(len(widths), object)
            for width in np.unique(widths):
                own = np.flatnonzero(widths == width)
                planes = np.random.default_rng([seed, width]).standard_normal((width, PLANES))
                above = matrix(part.column("vector").take(pa.array(own))) @ planes > 0
                sides[own] = [row.tobytes() for row in np.packbits(above, axis=1)]
            yield part.append_column("sides", pa.array(sides, pa.binary()))

    return run


def _sorted_runs(nodes: DataFrame, threshold: float, *seeds: int) -> DataFrame:
    """Pairs from runs of nodes that random hyperplanes sort together, for each seed."""
    columns = nodes.select("label", "width", "node", "vector", F.lit(-2.0).alias("bound"))
    schema = "label long, width int, node long, vector array<double>, bound double, sides binary"
    order = ["label", "width", "sides", "node"]
    runs = [
        columns.mapInArrow(_sides(seed), schema)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(_runs(threshold), PAIRS)
        for seed in seeds
    ]
    return reduce(DataFrame.unionByName, runs)


def _nearest(pairs: DataFrame, threshold: float) -> DataFrame:
    """Each node's nearest others are ``listed``; lists of links alone may grow longer.

    Links that join nodes stay as rows outside the lists.
    """
    order = Window.partitionBy("a").orderBy(F.desc("cosine"), "b")
    distinct = pairs.groupBy("a", "b").agg(F.max("cosine").alias("cosine"), F.max("joins").alias("joins"))
    ranked = distinct.withColumn("rank", F.row_number().over(order))
    near = (F.col("rank") <= NEIGHBOURS) | (F.col("cosine") >= threshold)
    ranked = ranked.withColumn("listed", (F.col("rank") <= LONGEST) & near)
    return saved(ranked.where("listed or joins").select("a", "b", "cosine", "listed"), "neighbours")


def _listed(graph: DataFrame) -> DataFrame:
    """The lists of a graph as pairs to go on from."""
    return graph.where("listed").select("a", "b", "cosine", F.lit(False).alias("joins"))


def _refined(graph: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """One round: compare the neighbours of every node with each other."""
    graph = _listed(graph)
    last = graph.groupBy("a").agg(F.count("*").alias("n"), F.min("cosine").alias("last"))
    bound = (
        F.when(F.col("n") < NEIGHBOURS, -2.0)
        .when((F.col("last") >= threshold) & (F.col("n") < LONGEST), threshold - 1e-9)
        .otherwise(F.col("last"))
    )
    bounds = last.select(F.col("a").alias("node"), bound.alias("bound"))
    # Nodes that many others name are met by a few of those in each round.
    naming = Window.partitionBy("b").orderBy(F.xxhash64("a", "cosine"))
    named = graph.withColumn("turn", F.row_number().over(naming)).where(f"turn <= {NEIGHBOURS}")
    around = (
        graph.select(F.col("a").alias("centre"), F.col("b").alias("node"))
        .unionByName(named.select(F.col("b").alias("centre"), F.col("a").alias("node")))
        .unionByName(nodes.select(F.col("node").alias("centre"), "node"))
    )
    vectors = nodes.select("node", "vector").join(bounds, "node", "left").fillna(-2.0, ["bound"])
    groups = around.join(vectors, "node").repartition("centre").sortWithinPartitions("centre")
    found = groups.select("centre", "node", "vector", "bound").mapInArrow(_around(threshold), PAIRS)
    return _nearest(graph.unionByName(found), threshold)


def _descend(pairs: DataFrame, nodes: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """The refined graph, and the links of all rounds."""
    linked = F.col("cosine") >= threshold
    graphs = [_nearest(pairs, threshold)]
    links = graphs[0].where(linked & F.col("listed")).count()
    for done in range(1, MOST_ROUNDS + 1):
        graphs.append(_refined(graphs[-1], nodes, threshold))
        before, links = links, graphs[-1].where(linked & F.col("listed")).count()
        if links == before and done >= LEAST_ROUNDS:
            break
    return graphs[-1], reduce(DataFrame.unionByName, graphs).where(linked).select("a", "b")


def _true_links(nodes: DataFrame, threshold: float, seed: int, passed: int, asked: int) -> tuple[DataFrame, bool]:
    """All links of ``asked`` nodes, by comparing them with every row, and whether
    these are the last nodes there are; ``passed`` nodes were asked before."""
    order = F.xxhash64("node", F.lit(seed))
    ordered = nodes.orderBy(order, "node").offset(passed).limit(asked + 1)
    chosen = ordered.select("label", "width", "node", "vector").toArrow()
    last, chosen = len(chosen) <= asked, chosen.slice(0, asked)
    own_labels, own_widths = chosen["label"].to_numpy(), chosen["width"].to_numpy()
    own_nodes, own_vectors = chosen["node"].to_numpy(), chosen["vector"].combine_chunks()

    def run(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            labels, widths = part.column("label").to_numpy(), part.column("width").to_numpy()
            for label, width in {*zip(labels.tolist(), widths.tolist())}:
                of_label = np.flatnonzero((own_labels == label) & (own_widths == width))
                rows = np.flatnonzero((labels == label) & (widths == width))
                units = _unit(matrix(part.column("vector").take(pa.array(rows)))).T
                for at in range(0, len(of_label), BLOCK):
                    own = of_label[at : at + BLOCK]
                    near = _unit(matrix(own_vectors.take(pa.array(own)))) @ units
                    a, b = np.nonzero(near >= threshold)
                    a, b, cosine = own_nodes[own[a]], part.column("node").to_numpy()[rows[b]], near[a, b]
                    apart = a != b
                    yield pa.RecordBatch.from_arrays([pa.array(x[apart]) for x in (a, b, cosine)], ["a", "b", "cosine"])

    found = nodes.select("label", "width", "node", "vector").mapInArrow(run, "a long, b long, cosine double")
    return saved(found, "audit"), last


def _audit(nodes: DataFrame, threshold: float, seed: int) -> tuple[DataFrame, bool]:
    """All links of random nodes, and whether these are all nodes there are.

    One node in a thousand may have a link, so nodes are added until enough of
    those with links were seen.
    """
    truth, complete = _true_links(nodes, threshold, seed, 0, AUDITED)
    passed = AUDITED
    while not complete and passed < MOST_AUDITED and truth.select("a").distinct().count() < LEAST_LINKED:
        # As many again as were asked so far.
        more, complete = _true_links(nodes, threshold, seed, passed, passed)
        truth, passed = truth.unionByName(more), 2 * passed
    return truth, complete


def _components(nodes: DataFrame, threshold: float) -> DataFrame:
    """The component of each node that has a link."""
    pairs, links = _sorted_runs(nodes, threshold, *range(STARTS)), None
    for turn in count(1):
        graph, found = _descend(pairs, nodes, threshold)
        links = links.unionByName(found) if links else found
        components = saved(connected_components(links), "components")
        truth, complete = _audit(nodes, threshold, turn)
        ends = [components.select(F.col("node").alias(c), F.col("component").alias(f"{c}_in")) for c in "ab"]
        joined = F.coalesce(F.col("a_in") == F.col("b_in"), F.lit(False))
        whole = truth.join(ends[0], "a", "left").join(ends[1], "b", "left").groupBy("a").agg(F.min(joined).alias("whole"))
        recall, linked = whole.agg(F.avg(F.col("whole").cast("int")), F.count("*")).first()
        log.info("audit %d: recall %s over %d vectors with links", turn, recall, linked)
        if recall is None or recall == 1:
            return components
        # A component's links to its smallest node stand for all that were found.
        links = components.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(truth.select("a", "b"))
        if complete or recall >= LEAST_RECALL:
            return saved(connected_components(links), "components")
        more = _sorted_runs(nodes, threshold, *range(turn * STARTS, (turn + 1) * STARTS))
        pairs = _listed(graph).unionByName(more).unionByName(truth.withColumn("joins", F.lit(True)))


def _count_links(threshold: float):
    """Links between the two sides of each block, weighted by copies."""

    def run(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in grouped(parts, ["component", "low", "high"]):
            side, nodes, copies = (block[c].to_numpy() for c in ("side", "node", "copies"))
            units = _unit(matrix(block["vector"]))
            left = np.flatnonzero(side == block["low"][0].as_py())
            right = np.flatnonzero(side == block["high"][0].as_py())
            linked = units[left] @ units[right].T >= threshold
            linked &= nodes[left][:, None] != nodes[right][None, :]
            counts = [(left, linked @ copies[right])]
            if block["low"][0] != block["high"][0]:
                counts.append((right, linked.T @ copies[left]))
            for rows, n in counts:
                yield pa.RecordBatch.from_arrays([pa.array(nodes[rows]), pa.array(n)], ["node", "n"])

    return run


def similar_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    threshold: float = 0.98,
) -> DataFrame:
    """Link near-duplicate vectors of equal labels; one row per input row.

    Returns the id, ``n_links`` (other rows linked with it directly),
    ``component_id`` (smallest id reachable, the row's own included) and
    ``kept`` (the id is the component's).

    Rows without a label and vectors that are NULL, empty, zero or have NULL or
    non-finite components are linked with nothing; vectors of different
    lengths are not compared.  Repeated rows count as separate rows.  NULL ids
    are passed over when the smallest is chosen.  Other columns are not read.
    """
    source = vectors.select(
        F.col(id_column).alias("id"),
        F.col(label_column).cast("long").alias("label"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    ).withColumn("usable", F.col("label").isNotNull() & comparable("vector"))
    # Two hashes of different seeds name a vector; long vectors are not shuffled as keys.
    keys = [F.xxhash64(F.lit(k), "vector", "label").alias(f"key{k}") for k in (1, 2)]
    usable = source.where("usable").select("*", *keys)
    nodes = saved(
        usable.groupBy("key1", "key2")
        .agg(
            F.first("label").alias("label"),
            F.first("vector").alias("vector"),
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
        )
        .select("*", F.monotonically_increasing_id().alias("node"), F.size("vector").alias("width")),
        "vectors",
    )
    components = _components(nodes, threshold)
    sizes = components.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = components.join(sizes, "component").withColumn("side", F.pmod(F.hash("node"), "blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = placed.select("component", "node", "side", other.alias("other")).select(
        "component", "node", "side", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high")
    )
    blocks = placed.join(nodes.select("node", "vector", "copies"), "node").repartition("component", "low", "high")
    counts = (
        blocks.sortWithinPartitions("component", "low", "high")
        .mapInArrow(_count_links(threshold), "node long, n long")
        .groupBy("node")
        .agg(F.sum("n").alias("n"))
    )
    found = nodes.select("key1", "key2", "node", "id", "copies").join(components, "node", "left")
    found = found.withColumn("component", F.coalesce("component", "node"))
    smallest = found.groupBy("component").agg(F.min("id").alias("component_id"))
    found = found.join(counts, "node", "left").join(smallest, "component")
    found = saved(
        found.select("key1", "key2", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"),
        "linked-vectors",
    )
    linked = usable.select("id", "key1", "key2").join(found, ["key1", "key2"]).select("id", "n_links", "component_id")
    alone = source.where("not usable").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone).select(
        F.col("id").alias(id_column), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``embeddings`` table."""
    return similar_vectors(read_table(spark, tables_dir, "embeddings"))
