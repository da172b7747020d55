"""Find license texts and notices in documents.

Templates are cut into overlapping runs of words.  The smallest hash of every
few neighbouring runs is kept (winnowing), and an inverted index lists where in
which template each kept hash stands.  A document's runs that occur in the index
show which templates it may contain, and at what offset.  There, an alignment of
the two word sequences in a narrow band around that offset measures how much of
the template is present and where it begins and ends.

Licenses of one family differ in a word or a number.  A template has the words
that tell its license apart in braces; these must stand in the text without a gap.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import limit_batches
from lakeshore.llm.license_texts import LICENSE_TEXTS
from lakeshore.llm.words import WordBatch, batches, mix
from lakeshore.sources import read_table

#: Words of a run, and neighbouring runs of which one is kept.  Any stretch of
#: ``RUN + WINDOW - 1`` words that a text shares with a template is found.
RUN, WINDOW = 3, 2
#: Words that may be missing or added before an alignment loses the template.
BAND = 12

#: Everything but letters, digits and bytes of longer characters parts words.
_APART = np.ones(256, bool)
_APART[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def _runs(hashes: np.ndarray) -> np.ndarray:
    rolled = np.zeros(max(len(hashes) - RUN + 1, 0), np.uint64)
    for k in range(RUN):
        rolled = rolled * np.uint64(0xD6E8FEB86659FD93) + hashes[k : k + len(rolled)]
    return mix(rolled)


def _exact(text: str) -> list[tuple[int, np.ndarray]]:
    """The phrases in braces, each with the number of words before it."""
    parts = WordBatch([part.encode() for part in re.split("[{}]", text)], _APART)
    hashes = parts.hashes()
    return [(int(a), hashes[a:b]) for a, b in zip(parts.first[1::2], parts.first[2::2])]


def _stands(phrase: np.ndarray, words: np.ndarray) -> bool:
    """Whether ``phrase`` stands in ``words`` without a gap."""
    begins = np.flatnonzero(words[: max(len(words) - len(phrase) + 1, 0)] == phrase[0])
    return any(np.array_equal(words[i : i + len(phrase)], phrase) for i in begins.tolist())


class TemplateIndex:
    """The templates' words, and where their kept runs stand."""

    def __init__(self, templates: Iterable[tuple[str, str]]):
        self.names = [name for name, _ in templates]
        self.words = [WordBatch([text.encode()], _APART).hashes() for _, text in templates]
        self.exact = [_exact(text) for _, text in templates]
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for number, words in enumerate(self.words):
            runs = _runs(words)
            windows = range(max(len(runs) - WINDOW + 1, 1))
            kept = {i + int(runs[i : i + WINDOW].argmin()) for i in windows} if len(runs) else set()
            for place in sorted(kept):
                self.places[int(runs[place])].append((number, place))
        self.hashes = np.array(sorted(self.places), np.uint64)


def align(template: np.ndarray, words: np.ndarray, shift: int) -> tuple[int, int, int]:
    """Align ``template`` with ``words`` where word ``i`` of the one is near word
    ``i + shift`` of the other.

    Returns the number of template words found in order, and the first and last
    of ``words`` that they match.  Among equally long alignments the most
    compact one counts.
    """
    width = 2 * BAND + 1
    # For each offset in the band: words matched, minus the first word used.
    best = np.zeros((width, 3), np.int64)
    best[:, 1:] = -1
    for i, word in enumerate(template):
        row = best.copy()
        for k in range(width):
            j = i + shift + k - BAND
            if 0 <= j < len(words) and words[j] == word:
                n, first, _ = best[k]
                row[k] = (n + 1, first if n else j, j)
            # Skip a template word: the same text word is now one offset lower.
            if k + 1 < width and best[k + 1][0] > row[k][0]:
                row[k] = best[k + 1]
            # Skip a text word.
            if k and row[k - 1][0] > row[k][0]:
                row[k] = row[k - 1]
        best = row
    n, first, last = max(best.tolist(), key=lambda x: (x[0], x[1] - x[2]))
    return n, first, last


def _found(index: TemplateIndex, words: np.ndarray, least: float) -> list[tuple[int, int, int, int]]:
    """Templates in one text: (template, matched words, first, last word)."""
    runs = _runs(words)
    hits = np.flatnonzero(np.isin(runs, index.hashes))
    shifts: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for at in hits.tolist():
        for number, place in index.places[int(runs[at])]:
            shifts[number].append((at, at - place))
    found = []
    for number, own in shifts.items():
        template = index.words[number]
        spans: list[tuple[int, int]] = []
        failed: set[tuple[int, int, int]] = set()
        exact = index.exact[number]
        for at, shift in own:
            near = [(phrase, max(place + shift - BAND, 0), place + shift + BAND + len(phrase)) for place, phrase in exact]
            if not all(_stands(phrase, words[a : max(b, 0)]) for phrase, a, b in near):
                continue
            # An alignment reports one copy, not always the one at this run.
            while not any(begin <= at <= end for begin, end in spans):
                low = max((end + 1 for _, end in spans if end < at), default=0)
                high = min((begin for begin, _ in spans if begin > at), default=len(words))
                if (shift, low, high) in failed:
                    break
                n, begin, end = align(template, words[low:high], shift - low)
                matched = words[low + begin : low + end + 1]
                if n < least * len(template) or not all(_stands(phrase, matched) for _, phrase in exact):
                    failed.add((shift, low, high))
                    break
                spans.append((low + begin, low + end))
                found.append((number, n, low + begin, low + end))
    # Of overlapping finds, the one that matches the most words stands.
    kept: list[tuple[int, int, int, int]] = []
    for item in sorted(found, key=lambda x: (-x[1], -x[1] / len(index.words[x[0]]), x[2], x[0])):
        if all(item[3] < other[2] or item[2] > other[3] for other in kept):
            kept.append(item)
    return sorted(kept, key=lambda x: x[2])


def find_licenses(
    documents: DataFrame,
    templates: Iterable[tuple[str, str]] = LICENSE_TEXTS,
    id_column: str = "doc_id",
    text_column: str = "text",
    least: float = 0.8,
) -> DataFrame:
    """License texts of which at least a share ``least`` stands in a document.

    Returns one row for each find: the id, ``license``, ``coverage`` (share of
    the template's words, in order), ``begin`` and ``end`` in code points (end
    exclusive) and ``matched``, the text there.  Case and punctuation do not
    matter.  Words of a template in braces must stand in the text exactly so.
    Finds do not overlap.  NULL and empty texts have none; repeated
    rows repeat their finds.  Other columns are not read.
    """
    limit_batches(documents.sparkSession)
    templates = tuple(templates)
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def run(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TemplateIndex(templates)
        for part in parts:
            ids, out, done = part.column("id"), [], 0
            for texts in batches(part.column("text")):
                batch = WordBatch(texts, _APART)
                hashes = batch.hashes()
                # Texts without any indexed run are passed over together.
                near = np.flatnonzero(np.isin(_runs(hashes), index.hashes))
                begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
                for i in np.unique(np.searchsorted(batch.first, near, side="right") - 1).tolist():
                    first, last = batch.first[i], batch.first[i + 1]
                    for number, n, begin, end in _found(index, hashes[first:last], least):
                        a, b = batch.starts[first + begin] - begins[i], batch.ends[first + end] - begins[i]
                        before, text = texts[i][:a].decode("utf-8", "replace"), texts[i][a:b].decode("utf-8", "replace")
                        share = n / len(index.words[number])
                        out.append((done + i, index.names[number], share, len(before), len(before) + len(text), text))
                done += len(texts)
            if out:
                places, *columns = zip(*out)
                types = [pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.string()]
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(places)), *(pa.array(c, t) for c, t in zip(columns, types))],
                    ["id", "license", "coverage", "begin", "end", "matched"],
                )

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        run, f"id {id_type}, license string, coverage double, begin long, end long, matched string"
    ).withColumnRenamed("id", id_column)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License texts and notices in the whole ``documents`` table."""
    return find_licenses(read_table(spark, tables_dir, "documents"))
