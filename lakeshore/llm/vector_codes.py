"""Compress vectors to short codes by a codebook for each part of a vector.

Components become whole numbers, a vector is cut into equal parts, and each part
is replaced by the number of the nearest entry in its position's codebook.  The
codebooks start from the first vectors and are refined in rounds: assign every
part to its nearest entry, then move each entry to the mean of its parts.

Most entries move little from round to round, so most distances need not be
computed again.  For every part the distance to each entry is kept from the round
in which it was last computed, with that round's number (its stamp).  The codebooks
of all rounds are kept too, so the entry's true net displacement since then is
known.  An entry is at least as far away as the kept distance less that
displacement.  Displacements of single rounds add up to more than the net one
wherever an entry turns back, so this bound is the tighter one.  Only entries whose
bound does not rule them out are compared exactly, in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import BROADCAST_KEYS, discard, limit_batches, saved_at
from lakeshore.sources import read_table

#: One unit is this many whole numbers.
SCALE = 4096
#: Whole components stay below this, so that squares and sums fit 64 bits.
LARGEST = 1 << 27
#: What rounding can add to a distance that is kept as a 32-bit float, in shares of it.
ROUNDING = 1e-6


@dataclass(frozen=True)
class Codebooks:
    """Entries by part, number and component, as 64-bit whole numbers."""

    entries: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all components as comma-separated decimal text."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of parts to the entries they are paired with."""
    apart = parts - entries
    return (apart * apart).sum(axis=-1)


def _assign(parts: np.ndarray, history: np.ndarray, kept: np.ndarray, stamps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part of one position, and its squared distance.

    ``history`` holds the position's entries of all rounds.  ``kept`` has each
    part's distance to each entry as of the round in ``stamps``; both are brought
    up to date wherever a distance is computed.
    """
    now = len(history) - 1
    moved = np.sqrt(((history - history[-1]).astype(np.float64) ** 2).sum(axis=2))
    rows, numbers = np.arange(len(parts)), np.arange(history.shape[1])
    least = kept * (1 - ROUNDING) - moved[stamps, numbers] * (1 + ROUNDING)
    # The entry that seems nearest gives the distance that others have to beat.
    code = least.argmin(axis=1)
    best = _distances(parts, history[-1][code])
    kept[rows, code], stamps[rows, code] = np.sqrt(best), now
    reach = np.sqrt(best) * (1 + ROUNDING)
    open_ = least <= reach[:, None]
    open_[rows, code] = False
    for number in numbers:
        asked = np.flatnonzero(open_[:, number])
        found = _distances(parts[asked], history[-1][number])
        kept[asked, number], stamps[asked, number] = np.sqrt(found), now
        nearer = (found < best[asked]) | ((found == best[asked]) & (number < code[asked]))
        best[asked[nearer]], code[asked[nearer]] = found[nearer], number
    return code, best


def _whole(part: pa.RecordBatch, positions: int) -> np.ndarray:
    """Vectors of a batch by row, position and component."""
    values = part.column("parts").flatten().to_numpy()
    return values.reshape(part.num_rows, positions, -1).astype(np.int64)


def _packed(kept: np.ndarray) -> np.ndarray:
    """Distances in 16 bits, rounded down, so that they stay lower bounds."""
    return (kept.view(np.uint32) >> 16).astype(np.uint16)


def _unpacked(rows: pa.Array, shape: tuple[int, ...]) -> np.ndarray:
    kept = np.frombuffer(b"".join(rows.to_pylist()), np.uint16).astype(np.uint32)
    return (kept << 16).view(np.float32).reshape(shape)


def _round(history: np.ndarray):
    """Assign all parts to the entries of the last round and bring the bounds up to date."""
    positions, size = history.shape[1], history.shape[2]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = _whole(batch, positions)
            if batch.column("kept").null_count:
                # Not compared yet: nothing is ruled out.
                kept = np.zeros((batch.num_rows, positions, size), np.float32)
                stamps = np.full(kept.shape, len(history) - 1, np.uint8)
            else:
                kept = _unpacked(batch.column("kept"), (-1, positions, size))
                stamps = np.frombuffer(b"".join(batch.column("stamps").to_pylist()), np.uint8).reshape(kept.shape).copy()
            codes = np.empty((batch.num_rows, positions), np.uint8)
            error = np.zeros(batch.num_rows, np.int64)
            for p in range(positions):
                codes[:, p], apart = _assign(parts[:, p], history[:, p], kept[:, p], stamps[:, p])
                error += apart
            columns = {"kept": _packed(kept), "stamps": stamps, "codes": codes}
            for name, values in columns.items():
                lines = pa.array([row.tobytes() for row in values], pa.binary())
                batch = batch.set_column(batch.schema.get_field_index(name), name, lines)
            yield batch.set_column(batch.schema.get_field_index("error"), "error", pa.array(error))

    return run


def _sums(positions: int, size: int):
    """Count and component sums of the parts of each entry, once for each task."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = totals = None
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = _whole(batch, positions)
            codes = np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.uint8).reshape(-1, positions)
            if counts is None:
                counts, totals = np.zeros((positions, size), np.int64), np.zeros((positions, size, parts.shape[2]), np.int64)
            for p in range(positions):
                counts[p] += np.bincount(codes[:, p], minlength=size)
                np.add.at(totals[p], codes[:, p], parts[:, p])
        if counts is not None:
            place = np.arange(positions * size)
            columns = [pa.array(place), pa.array(counts.ravel()), pa.array(list(totals.reshape(len(place), -1)), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["place", "n", "total"])

    return run


def _moved(state: DataFrame, entries: np.ndarray) -> np.ndarray:
    """The entries after a round: the mean of their parts, rounded down; unused ones stay."""
    positions, size, width = entries.shape
    tasks = state.select("parts", "codes").mapInArrow(_sums(positions, size), "place long, n long, total array<long>")
    summed = tasks.groupBy("place").agg(F.sum("n").alias("n"), *(F.sum(F.col("total")[i]).alias(f"c{i}") for i in range(width)))
    entries = entries.copy()
    # A row for each entry, however many vectors there are.
    for place, n, *totals in summed.collect():
        if n:
            entries[place // size, place % size] = [total // n for total in totals]
    return entries


def compress_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    positions: int = 8,
    size: int = 16,
    rounds: int = 6,
) -> tuple[DataFrame, Codebooks]:
    """Codes of all vectors, and the codebooks.

    The codebooks of the ``positions`` parts have up to ``size`` entries each (at
    most 256) and start from the vectors with the smallest ids; equal ids are taken
    in the order of their vectors, NULL ids last.  Ties between entries go to the
    lower number.  Returns the id, the label, ``codes`` (a byte for each part) and
    ``error`` (squared distances of all parts, in whole numbers).  Other columns are
    not read.

    Rows are left out if their vector is NULL or empty, has NULL or non-finite
    components or some of 32,768 or more, whose squares do not fit 64 bits, or has
    another length than the first vector's.  Repeated rows count each time.  An
    empty table has codebooks without entries.  Vectors whose length is not a
    multiple of ``positions`` raise a ValueError.
    """
    spark = vectors.sparkSession
    limit_batches(spark)
    small = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST // SCALE))
    usable = vectors.where(F.coalesce(small & (F.size(vector_column) > 0), F.lit(False))).select(
        F.col(id_column).alias("id"),
        F.col(label_column).alias("label"),
        F.transform(vector_column, lambda x: F.floor(x.cast("double") * SCALE).cast("int")).alias("parts"),
    )
    first = usable.orderBy(F.asc_nulls_last("id"), "parts").limit(size).select("parts").collect()
    width = len(first[0].parts) if first else positions
    if width % positions:
        raise ValueError(f"vectors of {width} components cannot be cut into {positions} equal parts")
    started = np.array([row.parts for row in first if len(row.parts) == width], np.int64).reshape(-1, positions, width // positions)
    history = started.transpose(1, 0, 2)[None]
    nothing = F.lit(None)
    state = usable.where(F.size("parts") == width).select(
        "*",
        *(nothing.cast("binary").alias(c) for c in ("kept", "stamps", "codes")),
        nothing.cast("long").alias("error"),
    )
    before = None
    for done in range(rounds + 1):
        state, path = saved_at(state.mapInArrow(_round(history), state.schema), "vector-codes")
        if before:
            discard(spark, before)
        before = path
        if done < rounds:
            history = np.concatenate([history, _moved(state, history[-1])[None]])
    codes = state.select(F.col("id").alias(id_column), F.col("label").alias(label_column), "codes", "error")
    return codes, Codebooks(history[-1])


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes and errors of the ``embeddings`` table, with the error of each label."""
    codes, books = compress_vectors(read_table(spark, tables_dir, "embeddings"))
    # Summed within each task first; a label of NULL is one of its own.
    known = F.coalesce("label", F.lit(0)).alias("key"), F.col("label").isNull().alias("missing")
    labels = codes.groupBy(*known).agg(F.sum("error").alias("label_error"))
    few = labels.count() <= BROADCAST_KEYS
    return (
        codes.select("*", *known)
        .join(F.broadcast(labels) if few else labels, ["key", "missing"])
        .select(
            "vec_id",
            F.lower(F.hex("codes")).alias("code"),
            "error",
            "label_error",
            F.lit(books.digest()).alias("codebooks_sha256"),
        )
    )
