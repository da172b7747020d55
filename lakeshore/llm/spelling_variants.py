"""Group spelling variants: words that differ by one edit from a more frequent one.

The words of a corpus are counted first; then each is compared with the others of
about its length.  Two words are one edit apart exactly if their common prefix and
common suffix together reach the longer word's length less one (and they differ).
Words therefore lie as rows of code points in padded matrices, one aligned at the
start and one at the end, and two blocks of words are compared at once: column by
column, for all pairs of their rows.

Not every block meets every other.  One edit lies in the first half of a word or in
the second, so two such words share the other half.  Words meet in the groups of
their halves, and large groups are cut into blocks that are compared pair by pair
in tasks of their own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.common import discard, grouped, limit_batches, saved, saved_at

#: A word is a run of these characters.
LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words in a block, and in small groups that are compared together.
BLOCK, SMALL = 2048, 512
#: A pair of blocks: the shorter words' length, which half they share and that half,
#: and the numbers of both blocks.
KEYS = ["length", "by_start", "half", "low", "high"]


def text_words(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """A row for each word of each text: the other columns and ``word``, with A to Z
    in lower case.  NULL texts have no words."""
    others = [F.col(f"`{c}`") for c in documents.columns if c not in (text_column, "word")]
    lowered = F.translate(F.col(f"`{text_column}`"), UPPER, LOWER)
    return documents.select(*others, F.explode(F.regexp_extract_all(lowered, F.lit(LETTERS), F.lit(0))).alias("word"))


def count_words(words: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """``word`` and its occurrences ``n``, without short and rare ones."""
    counted = words.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    return counted.where(F.col("n") >= least_count)


def _matrix(words: list[str], width: int, at_end: bool) -> np.ndarray:
    """Code points by row, padded with zeros after the word or before it."""
    out = np.zeros((len(words), width), np.uint32)
    for row, word in zip(out, words):
        points = np.frombuffer(word.encode("utf-32-le"), np.uint32)
        row[width - len(points) if at_end else 0 :][: len(points)] = points
    return out.astype(np.uint8) if out.max(initial=0) < 256 else out


def _shared(a: np.ndarray, b: np.ndarray, columns: Iterable[int]) -> np.ndarray:
    """How many of ``columns`` are equal, from the first on, for all pairs of rows."""
    length = np.zeros((len(a), len(b)), np.uint16)
    going = np.ones(length.shape, bool)
    for column in columns:
        going &= a[:, column, None] == b[None, :, column]
        if not going.any():
            break
        length += going
    return length


def _one_edit(a: list[str], b: list[str], by_start: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that are one edit apart and share their first half, or, without
    ``by_start``, only their second.  ``a`` holds words of one length, ``b`` words of
    that length or one more."""
    short, long = len(a[0]), len(b[0])
    # Padding is reached only after all of the shorter word.
    prefix = _shared(_matrix(a, long, False), _matrix(b, long, False), range(short))
    suffix = _shared(_matrix(a, long, True), _matrix(b, long, True), range(long - 1, long - short - 1, -1))
    near = (prefix + suffix >= long - 1) & ((prefix >= short // 2) == by_start)
    return np.nonzero(near & (prefix < long) if long == short else near)


def _best(words: list[str], n: np.ndarray) -> np.ndarray:
    """The rank of each word by falling count, then by code points."""
    order = sorted(range(len(words)), key=lambda i: (-n[i], words[i]))
    rank = np.empty(len(words), np.int64)
    rank[order] = np.arange(len(words))
    return rank


def _tiles(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Pairs of blocks; small groups of the same shape are joined into one.

    Words of different groups that meet there are not one edit apart, or they share
    the other half as well and are passed over.
    """
    held: list[pa.Table] = []
    shape = None
    for group in grouped(parts, KEYS):
        length, by_start, _, low, high = (group[k][0].as_py() for k in KEYS)
        if held and (shape != (length, by_start, low, high) or sum(map(len, held)) + len(group) > SMALL):
            yield pa.concat_tables(held)
            held = []
        shape = length, by_start, low, high
        if low or high or len(group) > SMALL:
            yield group
        else:
            held.append(group)
    if held:
        yield pa.concat_tables(held)


def _compare_blocks(parts: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of a pair of blocks, its near words' number and the best of them."""
    for group in _tiles(parts):
        length, by_start, _, low, high = (group[k][0].as_py() for k in KEYS)
        words, n, side = group["word"].to_pylist(), group["n"].to_numpy(), group["side"].to_numpy()
        lengths = np.array([len(w) for w in words])
        found = []
        left, right = side == low, side == high
        for own, other, longer in ((left, right, 0), (left, right, 1), (right, left, 1)):
            if low == high and own is right:
                continue
            a, b = np.flatnonzero(own & (lengths == length)), np.flatnonzero(other & (lengths == length + longer))
            if not len(a) or not len(b):
                continue
            i, j = _one_edit([words[k] for k in a], [words[k] for k in b], by_start)
            found.append((a[i], b[j]))
            # Within one block, words of one length meet in both orders anyway.
            if longer or low != high:
                found.append((b[j], a[i]))
        if not found:
            continue
        word, near = (np.concatenate(x) for x in zip(*found))
        if not len(word):
            continue
        rank = _best(words, n)
        order = np.lexsort((rank[near], word))
        word, near = word[order], near[order]
        rows, first, count = np.unique(word, return_index=True, return_counts=True)
        best = near[first]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([words[k] for k in rows]),
                pa.array(count.astype(np.int64)),
                pa.array([words[k] for k in best]),
                pa.array(n[best]),
            ],
            ["word", "n_near", "form", "form_n"],
        )


def near_words(counts: DataFrame) -> DataFrame:
    """For each word with near ones: their number ``n_near``, and the most frequent
    of them, ``form`` with its count ``form_n`` (ties: the smallest).

    ``counts`` has distinct words, ``word`` and ``n``.
    """
    limit_batches(counts.sparkSession)
    size = F.char_length("word")
    halves = []
    # A word meets words of its own length and of one more or less; a group has one shorter length.
    for length in (size, size - 1):
        half = F.floor(length / 2).cast("int")
        halves += [
            F.struct(length.alias("length"), F.lit(True).alias("by_start"), F.substring("word", F.lit(1), half).alias("half")),
            F.struct(length.alias("length"), F.lit(False).alias("by_start"), F.right("word", length - half).alias("half")),
        ]
    placed = counts.select("word", "n", F.explode(F.array(*halves)).alias("group")).select("word", "n", "group.*").where("length >= 0")
    keys = KEYS[:3]
    sizes = placed.groupBy(*keys).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("words"))
    # Groups of one word have nobody to meet.
    sided = placed.join(sizes.where("words > 1").drop("words"), keys).withColumn("side", F.pmod(F.hash("word"), "blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = sided.select(*keys, "word", "n", "side", other.alias("other")).select(
        *keys, F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"), "side", "word", "n"
    )
    blocks = pairs.repartition(*KEYS).sortWithinPartitions("length", "by_start", "low", "high", "half")
    found = blocks.mapInArrow(_compare_blocks, "word string, n_near long, form string, form_n long")
    return (
        found.groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best"))
        .select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))
    )


def spelling_variants(counts: DataFrame, times: float = 2) -> DataFrame:
    """Each word's more frequent spelling, and the one it leads to in the end.

    ``counts`` has distinct words: ``word`` and its occurrences ``n``; other columns
    are not read, and NULL words are left out.  ``form`` is the most frequent word one
    edit away (ties: the smallest by code point) if it occurs at least ``times`` as
    often (``times`` is above 1), else NULL.  ``root`` follows forms to the last, and is
    the word itself without one.  ``n_near`` counts all words one edit away.
    """
    counts = saved(counts.where("word is not null").select("word", "n"), "word-counts")
    found = counts.join(near_words(counts), "word", "left")
    enough = F.col("form_n") >= times * F.col("n")
    words = saved(
        found.select(
            "word",
            "n",
            F.when(enough, F.col("form")).alias("form"),
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(enough, F.col("form_n")).alias("form_n"),
        ),
        "spellings",
    )
    # Each step doubles how far a word has followed its forms.
    roots, path = saved_at(words.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        before = path
        stepped, path = saved_at(followed, "roots")
        discard(counts.sparkSession, before)
        roots = stepped.select("word", "root")
        if stepped.where("moved").isEmpty():
            break
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
