"""Nearest neighbours by stable projections and a stopping test.

Vectors are projected to a few dimensions with Gaussian weights.  The squared
projected distance of two vectors, divided by their squared true distance,
follows a chi-square distribution, so a small projected distance points to a
near vector and a large one rules it out with a known probability.

The projections are cut into the cells of a kd-tree that is fitted on a bounded
sample; every row is assigned to a cell.  A query first searches its own cell,
which bounds the distance of its last wanted neighbour, and then every cell
that the stopping test does not rule out at that distance.  Within a cell the
rows lie in the leaves of a smaller kd-tree.  Leaves are visited by projected
distance and their rows verified on the original vectors, until the test says
that the next leaf holds nothing nearer.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.llm.common import grouped, saved
from lakeshore.llm.vectors import comparable, matrix
from lakeshore.sources import read_table

#: Projected dimensions; even, so that the distribution has a closed form.
DIMENSIONS = 8
#: Most rows of the sample that the upper tree is fitted on, and rows for each cell.
SAMPLE, CELL_ROWS = 50_000, 8192
#: Rows of a leaf, and queries that share one copy of a cell.
LEAF, QUERY_BLOCK = 64, 8192


def far_quantile(confidence: float) -> float:
    """The chi-square value that a share ``confidence`` of near vectors stays under."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        term, tail = 1.0, 0.0
        for k in range(DIMENSIONS // 2):
            tail += term
            term *= middle / 2 / (k + 1)
        low, high = (middle, high) if 1 - tail * exp(-middle / 2) < confidence else (low, middle)
    return high


def _directions(width: int) -> np.ndarray:
    return np.random.default_rng([7, width]).standard_normal((width, DIMENSIONS))


def _leaves(points: np.ndarray, most: int) -> list[np.ndarray]:
    """Halve the points at the median of their widest dimension until few are left."""
    open_, done = [np.arange(len(points))], []
    while open_:
        rows = open_.pop()
        if len(rows) <= most:
            done.append(rows)
            continue
        own = points[rows]
        order = np.argpartition(own[:, np.ptp(own, axis=0).argmax()], len(rows) // 2)
        open_ += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return done


def _tree(points: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Split dimensions and values of a complete kd-tree, by node number."""
    axes, values = np.zeros(1 << depth, int), np.zeros(1 << depth)
    held = {1: points}
    for node in range(1, 1 << depth):
        own = held.pop(node)
        if len(own):
            axes[node] = np.ptp(own, axis=0).argmax()
            values[node] = np.median(own[:, axes[node]])
        right = own[:, axes[node]] > values[node]
        held[2 * node], held[2 * node + 1] = own[~right], own[right]
    return axes, values


def _assign(points: np.ndarray, axes: np.ndarray, values: np.ndarray, depth: int) -> np.ndarray:
    node = np.ones(len(points), int)
    for _ in range(depth):
        node = 2 * node + (points[np.arange(len(points)), axes[node]] > values[node])
    return node


def _box_distances(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each box."""
    outside = np.maximum(low[None] - points[:, None], 0) + np.maximum(points[:, None] - high[None], 0)
    return (outside * outside).sum(-1)


def _search(k: int, far: float):
    """Nearest rows (part 0) of each query (part 1) within one block."""

    def run(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in grouped(parts, ["cell", "chunk", "turn"]):
            part, ids, vectors = block["part"].to_numpy(), block["id"].to_numpy(), matrix(block["vector"])
            bounds = block["bound"].to_numpy()
            rows, asked = np.flatnonzero(part == 0), np.flatnonzero(part == 1)
            if not len(rows) or not len(asked):
                continue
            points = vectors @ _directions(vectors.shape[1])
            leaves = _leaves(points[rows], LEAF)
            low = np.array([points[rows[leaf]].min(0) for leaf in leaves])
            high = np.array([points[rows[leaf]].max(0) for leaf in leaves])
            out = []
            for q in asked:
                gaps = _box_distances(points[q : q + 1], low, high)[0]
                order, at, step = np.argsort(gaps), 0, 1
                best, near = np.zeros(0, int), np.zeros(0)
                last = bounds[q]
                while at < len(order) and gaps[order[at]] <= far * last * last:
                    seen = rows[np.concatenate([leaves[i] for i in order[at : at + step]])]
                    at, step = at + step, 2 * step
                    seen = seen[ids[seen] != ids[q]]
                    apart = vectors[seen] - vectors[q]
                    best = np.concatenate([best, seen])
                    near = np.concatenate([near, np.sqrt((apart * apart).sum(1))])
                    first = np.lexsort((ids[best], near))[:k]
                    best, near = best[first], near[first]
                    if len(near) == k:
                        last = min(last, near[-1])
                out.append((np.full(len(best), ids[q]), ids[best], near))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x)) for x in zip(*out)], ["query_id", "id", "score"]
            )

    return run


def _searched(rows: DataFrame, visits: DataFrame, chunks: int, k: int, far: float) -> DataFrame:
    """Search the visited cells.  ``chunks`` 1 searches one chunk of each cell only."""
    turns = max(1, -(-visits.select("id").distinct().count() // QUERY_BLOCK))
    turn = F.explode(F.sequence(F.lit(0), F.lit(turns - 1)))
    data = rows.where(F.col("chunk") < chunks).select("width", "cell", "chunk", turn.alias("turn"), F.lit(0).alias("part"), "id", "vector", F.lit(0.0).alias("bound"))
    asked = visits.select(
        "width",
        "cell",
        F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"),
        F.pmod(F.hash("id"), F.lit(turns)).alias("turn"),
        F.lit(1).alias("part"),
        "id",
        "vector",
        "bound",
    )
    keys = ["width", "cell", "chunk", "turn"]
    blocks = data.unionByName(asked).repartition(*keys).sortWithinPartitions(*keys)
    found = blocks.select(
        F.xxhash64("width", "cell").alias("cell"), "chunk", "turn", "part", "id", "vector", "bound"
    ).mapInArrow(_search(k, far), "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    k: int = 10,
    confidence: float = 0.99,
) -> DataFrame:
    """The ``k`` nearest vectors of each query by Euclidean distance.

    Returns ``query_id``, ``rank`` (from 1), the neighbour's id and ``score``,
    its distance in double precision.  Ties go to the smaller id.  Rows with a
    query's own id are not its neighbours.  ``confidence`` is the chance with
    which the stopping test keeps a true neighbour.

    Vectors that are NULL, empty, zero or have NULL or non-finite components and
    rows without an id take no part, as neighbours or as queries.  Vectors of
    other lengths than a query's are not compared with it.  Rows that repeat
    both id and vector count once.  With fewer than ``k`` candidates all are
    returned.  Other columns are not read.
    """
    far = far_quantile(confidence)

    def usable(df: DataFrame) -> DataFrame:
        columns = df.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
        return columns.where(F.col("id").isNotNull() & comparable("vector")).withColumn("width", F.size("vector"))

    # Of equal vectors only the smallest ids can be among the nearest: the
    # query's own id may be one of them, hence one more.
    same = Window.partitionBy(F.xxhash64(F.lit(1), "vector"), F.xxhash64(F.lit(2), "vector")).orderBy("id")
    rows = usable(vectors).withColumn("copy", F.dense_rank().over(same)).where(F.col("copy") <= k + 1)
    rows = saved(rows.groupBy("id", "width", F.xxhash64(F.lit(1), "vector").alias("key")).agg(F.first("vector").alias("vector")).drop("key"), "rows")
    asked = saved(usable(queries).dropDuplicates(["id", "vector"]), "queries")

    sizes = {r["width"]: r["n"] for r in rows.groupBy("width").agg(F.count("*").alias("n")).collect()}
    total = sum(sizes.values())
    sample = rows.where(F.rand(11) < SAMPLE / max(total, 1)).select("width", "vector").limit(2 * SAMPLE).toArrow()
    trees = {}
    for width, n in sizes.items():
        own = matrix(sample.filter(pa.compute.equal(sample["width"], width))["vector"]).reshape(-1, width)
        cells = min(n // CELL_ROWS, len(own) // 32)
        depth = max(0, cells.bit_length() - 1)
        trees[width] = (*_tree(own @ _directions(width), depth), depth)

    def place(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            widths = part.column("width").to_numpy()
            cells, points = np.zeros(len(widths), int), np.zeros((len(widths), DIMENSIONS))
            for width in np.unique(widths):
                own = np.flatnonzero(widths == width)
                points[own] = matrix(part.column("vector").take(pa.array(own))) @ _directions(width)
                if width in trees:
                    cells[own] = _assign(points[own], *trees[width])
            point = pa.FixedSizeListArray.from_arrays(pa.array(points.ravel()), DIMENSIONS).cast(pa.list_(pa.float64()))
            yield part.append_column("cell", pa.array(cells)).append_column("point", point)

    schema = "id long, vector array<double>, width int, cell long, point array<double>"
    columns = ["id", "vector", "width"]
    located = rows.select(*columns).mapInArrow(place, schema)
    edges = [f(F.col("point")[i]).alias(f"{name}{i}") for name, f in (("low", F.min), ("high", F.max)) for i in range(DIMENSIONS)]
    boxes = located.groupBy("width", "cell").agg(F.count("*").alias("n"), *edges).collect()
    chunks = max([1, *(-(-b["n"] // (2 * CELL_ROWS)) for b in boxes)])
    located = saved(located.select("width", "cell", F.pmod(F.hash("id"), F.lit(chunks)).alias("chunk"), "id", "vector"), "cells")
    asked = saved(asked.select(*columns).mapInArrow(place, schema), "located-queries")

    near = _searched(located, asked.withColumn("bound", F.lit(float("inf"))), 1, k, far)
    bounds = near.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("bound"))
    bounded = asked.join(bounds, "id", "left").fillna(float("inf"), ["bound"])
    corners = {}
    for width in sizes:
        own = [b for b in boxes if b["width"] == width]
        corner = [np.array([[b[f"{name}{i}"] for i in range(DIMENSIONS)] for b in own]) for name in ("low", "high")]
        corners[width] = (np.array([b["cell"] for b in own]), *corner)

    def visit(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            widths, bound = part.column("width").to_numpy(), part.column("bound").to_numpy()
            for width in set(np.unique(widths)) & set(corners):
                own = np.flatnonzero(widths == width)
                cells, low, high = corners[width]
                gaps = _box_distances(matrix(part.column("point").take(pa.array(own))), low, high)
                q, c = np.nonzero(gaps <= far * bound[own, None] ** 2)
                picked = part.take(pa.array(own[q]))
                yield pa.RecordBatch.from_arrays(
                    [picked.column(x) for x in ("id", "vector", "width", "bound")] + [pa.array(cells[c])],
                    ["id", "vector", "width", "bound", "cell"],
                )

    visits = saved(
        bounded.select("id", "vector", "width", "point", "bound").mapInArrow(
            visit, "id long, vector array<double>, width int, bound double, cell long"
        ),
        "visits",
    )
    return _searched(located, visits, chunks, k, far).select("query_id", "rank", F.col("id").alias(id_column), "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth id, among all rows."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(embeddings, embeddings.where("vec_id % 100 = 0"))
