"""Quality scores from how well good and bad text helps to compress a document.

One zstandard dictionary is built from texts labelled good, another from texts
labelled bad.  A text like the good ones shrinks more with the first.  The
difference of the two compressed sizes, for each byte of text, is turned into
the probability of a good label by a logistic curve that is fitted on labelled
texts which neither dictionary has seen.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from lakeshore.llm.common import limit_batches
from lakeshore.sources import read_table

#: Labelled texts of each label that a fit reads at most; half go into the
#: dictionary and half into the curve.
LABELLED = 4000
#: Bytes that are compressed together: texts are cut into pieces of this size so
#: that a dictionary counts as much at the end of a long text as at its start.
PIECE = 1024
#: Pieces, evenly spaced, that one text adds to a dictionary at most.
PIECES = 16
DICTIONARY_BYTES = 110 << 10
#: Training fails on fewer pieces; all of their text then serves as the dictionary.
LEAST_PIECES = 16
LEVEL = 3


def _pieces(data: bytes) -> list[bytes]:
    return [data[i : i + PIECE] for i in range(0, len(data), PIECE)] or [b""]


def _build(samples: list[bytes]) -> bytes:
    """A dictionary trained on all samples, an eighth of their size at most."""
    text = b"".join(samples)
    pieces = _pieces(text)
    if len(pieces) < LEAST_PIECES:
        return text
    return zstandard.train_dictionary(min(DICTIONARY_BYTES, len(text) // 8), pieces).as_bytes()


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of bad and good text, and the curve from difference to score."""

    bad: bytes
    good: bytes
    slope: float = 0.0
    offset: float = 0.0

    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        settings = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, write_content_size=False, write_dict_id=False, format=zstandard.FORMAT_ZSTD1_MAGICLESS
        )
        return [
            zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(data) if data else None, compression_params=settings
            )
            for data in (self.bad, self.good)
        ]

    def differences(self, texts: Iterable[bytes | None]) -> np.ndarray:
        """Bytes saved by good over bad text for each byte; damped for very short texts."""
        bad, good = self._compressors()
        out = []
        for data in texts:
            data = data or b""
            saved = sum(len(bad.compress(p)) - len(good.compress(p)) for p in _pieces(data))
            out.append((saved + 2) / (len(data) + 32))
        return np.array(out, float)

    def scores(self, texts: Iterable[bytes | None]) -> np.ndarray:
        raised = np.clip(self.slope * self.differences(texts) + self.offset, -500, 500)
        return 1 / (1 + np.exp(-raised))


def _curve(x: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method with a weak prior."""
    scale = x.std() or 1.0
    features = np.column_stack([x / scale, np.ones(len(x))])
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (p - good) + 0.01 * weights
        step = np.linalg.solve((features * (p * (1 - p))[:, None]).T @ features + 0.01 * np.eye(2), slope)
        weights = weights - step
        if np.abs(step).max() < 1e-8:
            break
    return float(weights[0] / scale), float(weights[1])


def fit_quality(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> QualityModel:
    """Fit on the labelled documents; ``labels`` has the id column and ``quality`` (1 good, 0 bad).

    At most ``LABELLED`` ids of each label are read, chosen by a hash of the id,
    so the fit is the same in every run.  Ids with contradicting labels and
    NULL labels are left out.  A text adds at most ``PIECES`` pieces of ``PIECE``
    bytes, evenly spaced from start to end, to its label's dictionary.  Without
    texts of both labels every score is 0.5.
    """
    limit_batches(documents.sparkSession)
    known = (
        labels.where("quality in (0, 1)")
        .groupBy(F.col(id_column).alias("id"))
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("most"))
        .where("quality = most and id is not null")
    )
    # A bounded top-k for each label: every task sends on at most that many ids.
    of_label = [known.where(F.col("quality") == q).orderBy(F.xxhash64("id"), "id").limit(LABELLED) for q in (0, 1)]
    half = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(2)) == 0
    chosen = of_label[0].unionByName(of_label[1]).select("id", "quality", half.alias("curve"))
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    # The chosen ids are bounded, so they are sent to the texts.
    labelled = texts.join(F.broadcast(chosen), "id").select("quality", "curve", "text")

    def samples(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = []
            for quality, data in zip(part.column("quality").to_pylist(), part.column("text").cast(pa.binary()).to_pylist()):
                pieces = _pieces(data or b"")
                found += [(quality, p) for p in pieces[:: -(-len(pieces) // PIECES)]]
            if found:
                quality, piece = zip(*found)
                yield pa.RecordBatch.from_arrays([pa.array(quality, pa.int32()), pa.array(piece, pa.binary())], ["quality", "piece"])

    pieces = labelled.where("not curve").select(F.col("quality").cast("int"), "text").mapInArrow(samples, "quality int, piece binary").toArrow()
    by_label = {q: sorted(pieces.filter(pa.compute.equal(pieces["quality"], q))["piece"].to_pylist()) for q in (0, 1)}
    model = QualityModel(*(_build(by_label[q]) for q in (0, 1)))

    def differences(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            x = model.differences(part.column("text").cast(pa.binary()).to_pylist())
            yield pa.RecordBatch.from_arrays([part.column("quality"), pa.array(x)], ["quality", "x"])

    known = labelled.where("curve").select(F.col("quality").cast("int"), "text").mapInArrow(differences, "quality int, x double").toArrow()
    good, x = known["quality"].to_numpy(), known["x"].to_numpy()
    if len({*good}) < 2 or not by_label[0] or not by_label[1]:
        return model
    return QualityModel(model.bad, model.good, *_curve(x, good))


def score_quality(documents: DataFrame, model: QualityModel, text_column: str = "text") -> DataFrame:
    """Add ``score``, the probability that a text is good, from the whole text.

    NULL and empty texts get the score of an empty text.  Every input column
    and row is kept; an existing column ``score`` is replaced.
    """
    limit_batches(documents.sparkSession)
    # The columns travel as one, so that their names cannot matter and a text is sent once.
    rows = documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row"))
    place = documents.columns.index(text_column)

    def run(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts = part.column("row").field(place).cast(pa.binary())
            scores = model.scores(text.as_py() for text in texts)
            yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(scores)], ["row", "score"])

    schema = StructType([rows.schema["row"], StructField("score", DoubleType())])
    kept = [F.col(f"row.`{c}`") for c in documents.columns if c != "score"]
    return rows.mapInArrow(run, schema).select(*kept, "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the whole ``documents`` table; a quarter of the labels is held out
    of the fit, to measure the classifier."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_quality(documents, read_table(spark, tables_dir, "labels").where(~held_out))
    return score_quality(documents.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
