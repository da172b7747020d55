"""Pack tokenized documents into training sequences of several lengths.

Each document goes to the tier whose window it fits, from the longest window
down to ``SHORTEST``; a document longer than the longest window is cut into
full windows first.  Windows of each tier are opened with that tier's documents
and their gaps are filled with documents of shorter tiers, the longest that fit
first.  Only what is then left of a gap is filled by cutting a document, so
windows are full and most documents stay whole.

Every task packs the documents it reads: nothing is shuffled, and at most one
sequence of each task needs padding.  Full windows are handed to step groups of
equal size: all windows of a group come from one tier and one task and add up to the
same number of tokens.  The last windows of a task that fill no group have none.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_right, insort
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeshore.llm.common import limit_batches
from lakeshore.llm.words import WordBatch, batches
from lakeshore.sources import read_table

#: The shortest window; a rest shorter than it is padded.
SHORTEST = 64
#: Documents that are packed together, and windows of the longest tier in a step group.
POOL, STEP_WINDOWS = 2048, 8
#: Words whose ids a Python worker remembers.
REMEMBERED = 1_000_000
#: Bytes of text that are tokenized together.
TOKENIZED_BYTES = 1 << 20

#: Byte-level tokenizers show a byte as the character of its number if that is
#: visible, and the others, in order, as characters from 256 on.
_HIDDEN = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_SHOWN = {byte: 256 + i for i, byte in enumerate(_HIDDEN)}
#: Latin letters lie before this character; each is a single code point there.
_LATIN_END = "\u0250"

_LETTER = np.zeros(256, bool)
_LETTER[97:123] = True
_STOP = np.zeros(256, bool)
_STOP[[0x2C, 0x2E]] = True


class WordIds:
    """Token ids of texts for tokenizers that never join words across white space.

    Such a tokenizer gives a word the same ids wherever it stands, so each word
    is tokenized once and found again by its 64-bit hash.  Lower-casing must be
    part of the tokenizer.  Strings of special tokens, written exactly so, have
    their own ids.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        added = self.tokenizer.get_added_tokens_decoder()
        self.special = {token.content.encode(): number for number, token in added.items() if token.special}
        strings = sorted(self.special, key=len, reverse=True)
        self.apart = re.compile(b"(" + b"|".join(map(re.escape, strings)) + b")")
        # Words are lower-cased before they are tokenized, and must not become special by that.
        self.tokenizer.encode_special_tokens = True
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.place = np.zeros(0, np.int64)
        self.begin = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        model, found = self.tokenizer.model, [None] * len(words)
        rest, texts = [], []
        for i, word in enumerate(words):
            text = word.decode("utf-8", "replace")
            # Latin letters alone are one unit to the tokenizer and go straight to its model.
            if text.isalpha() and max(text) < _LATIN_END and "\u0130" not in text:
                shown = text.lower().encode().decode("latin-1").translate(_SHOWN)
                found[i] = [token.id for token in model.tokenize(shown)]
            else:
                rest.append(i)
                texts.append(text)
        for i, encoding in zip(rest, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            found[i] = encoding.ids
        if len(self.known) + len(words) > REMEMBERED:
            self._forget()
        flat = np.fromiter((x for ids in found for x in ids), np.uint32)
        places = len(self.begin) - 1 + np.arange(len(words))
        self.begin = np.concatenate([self.begin, self.begin[-1] + np.cumsum([len(ids) for ids in found])])
        self.ids = np.concatenate([self.ids, flat])
        at = np.searchsorted(self.known, hashes)
        self.known, self.place = np.insert(self.known, at, hashes), np.insert(self.place, at, places)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids of each text."""
        if not any(string in text for string in self.special for text in texts):
            return self._encode_plain(texts)
        parts = [self.apart.split(text) for text in texts]
        plain = iter(self._encode_plain([part for own in parts for part in own[::2]]))
        return [
            np.concatenate([np.array([self.special[part]], np.uint32) if k % 2 else next(plain) for k, part in enumerate(own)])
            for own in parts
        ]

    def _encode_plain(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids of texts without strings of special tokens."""
        words = WordBatch(texts)
        data, starts, ends = words.data, words.starts, words.ends
        # A comma or full stop after a word's last letter is a token of its own.
        stop = _STOP[data[ends - 1]] & (ends - starts > 1) & _LETTER[data[ends - 2]]
        moved = np.concatenate([[0], np.cumsum(stop)])
        after = np.flatnonzero(stop) + 1
        words.starts = np.insert(starts, after, ends[stop] - 1)
        words.ends = np.insert(ends, after - 1, ends[stop] - 1)
        first = words.first + moved[words.first]
        hashes, sample, back = np.unique(words.hashes(), return_index=True, return_inverse=True)
        new = np.ones(len(hashes), bool)
        if len(self.known):
            at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
            new = self.known[at] != hashes
        if new.any():
            raw = data.tobytes()
            if len(self.known) + new.sum() > REMEMBERED:
                self._forget()
                new[:] = True
            picked = sample[new]
            self._learn(hashes[new], [raw[a:b] for a, b in zip(words.starts[picked].tolist(), words.ends[picked].tolist())])
        place = self.place[np.searchsorted(self.known, hashes)][back] if len(hashes) else np.zeros(0, np.int64)
        lengths = self.begin[place + 1] - self.begin[place]
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        flat = self.ids[np.arange(bounds[-1]) + np.repeat(self.begin[place] - bounds[:-1], lengths)]
        return np.split(flat, bounds[first[1:-1]]) if len(texts) > 1 else [flat]


@lru_cache(maxsize=1)
def _word_ids(path: str) -> WordIds:
    """The worker's tokenizer, which keeps the words that its earlier tasks met."""
    # A task has one core; threads of its own would only hold memory.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordIds(path)


class Packer:
    """Packs pieces (document, start, length) into windows of several lengths."""

    def __init__(self, longest: int):
        self.longest = longest
        self.pool: list[tuple[int, int, int]] = []  # (length, document, start), ascending

    def add(self, document: int, length: int) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
        """Take a document; full windows that it yields at once come back."""
        start = 0
        while length - start >= self.longest:
            yield self.longest, [(document, start, self.longest)]
            start += self.longest
        if length > start:
            insort(self.pool, (length - start, document, start))

    def _take(self, most: int) -> tuple[int, int, int] | None:
        """The longest held piece of at most ``most`` ids."""
        at = bisect_right(self.pool, (most, float("inf"), 0)) - 1
        return self.pool.pop(at) if at >= 0 else None

    def windows(self, end: bool = False) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
        """Pack what is held.  Before the ``end``, a rest that fills no window stays."""
        held = sum(length for length, _, _ in self.pool)
        while held >= (SHORTEST if end else self.longest):
            window = self.longest
            while window > SHORTEST and (window > held or self.pool[-1][0] <= window // 2):
                window //= 2
            gap, pieces = window, []
            while gap:
                piece = self._take(gap)
                if piece is None:
                    length, document, start = self.pool.pop(0)
                    insort(self.pool, (length - gap, document, start + gap))
                    piece = (gap, document, start)
                length, document, start = piece
                pieces.append((document, start, length))
                gap -= length
            held -= window
            yield window, pieces
        if end and held:
            yield self.longest, [(document, start, length) for length, document, start in reversed(self.pool)]
            self.pool = []


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    longest: int = 2048,
    end_id: int = 1,
) -> DataFrame:
    """Tokenize whole texts and pack them into sequences of at most ``longest`` ids.

    ``longest`` is a power of two.  Each document is its text's ids and then
    ``end_id``; NULL and empty texts are ``end_id`` alone.  Returns one row for
    each piece: the document's id, ``start`` (its ids before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``, the
    piece's ``sequence_id`` and ``offset`` there, the sequence's ``window``
    length and ``step_group``, which is NULL for the few windows of a task that are left
    over.  Each id of each document is in exactly one
    piece, also where rows repeat.  Every sequence fills its window but for one
    in each task, which needs padding.  Other columns are not read.
    """
    limit_batches(documents.sparkSession)
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    columns = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "window", "step_group"]

    def run(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, packer = _word_ids(tokenizer_file), Packer(longest)
        # Numbers of a task's sequences follow from its partition, so a repeated task repeats them.
        number = group = TaskContext.get().partitionId() << 33
        # Pieces of each tier's group that is not full yet, and how many windows they are.
        waiting: dict[int, list[tuple]] = {}
        filled: dict[int, int] = {}
        held: dict[int, tuple] = {}
        ready: deque = deque()
        taken = 0

        def emit(packed: Iterable) -> None:
            nonlocal number, group
            for window, pieces in packed:
                own_group = waiting.setdefault(window, [])
                offset = 0
                for document, start, length in pieces:
                    key, ids, left = held[document]
                    own = ids[start : start + length]
                    own_group.append((key, start, length, own.tobytes(), len(ids), number, offset, window))
                    offset += length
                    held[document] = (key, ids, left - length)
                    if left == length:
                        del held[document]
                number += 1
                # Only a task's last window can be short, and it fills no group.
                filled[window] = filled.get(window, 0) + (offset == window)
                if offset == window and filled[window] == STEP_WINDOWS * longest // window:
                    ready.extend((*piece, group) for piece in own_group)
                    filled[window], waiting[window] = 0, []
                    group += 1

        def rows_out() -> pa.RecordBatch:
            values = [pa.array(x, t) for x, t in zip(zip(*ready), types)]
            ready.clear()
            return pa.RecordBatch.from_arrays(values, columns)

        types = [None, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
        for part in parts:
            types[0] = part.schema.field("id").type
            keys = iter(part.column("id").to_pylist())
            for texts in batches(part.column("text"), TOKENIZED_BYTES):
                for ids in words.encode(texts):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    held[taken] = (next(keys), ids, len(ids))
                    emit(packer.add(taken, len(ids)))
                    taken += 1
                if len(packer.pool) >= POOL:
                    emit(packer.windows())
                if ready:
                    yield rows_out()
        emit(packer.windows(end=True))
        ready.extend((*piece, None) for own_group in waiting.values() for piece in own_group)
        if ready:
            yield rows_out()

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        run,
        f"id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
        "window int, step_group long",
    ).withColumnRenamed("id", id_column)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the whole ``documents`` table; ``tokenizer_dir`` defaults to ``TOKENIZER_DIR``.

    Returns where each piece lies, with a checksum of its ids in their place.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "window",
        "step_group",
    )
