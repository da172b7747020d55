"""Spelling variants against a plain comparison of all words."""

from __future__ import annotations

import random

import pytest

from lakeshore.llm import spelling_variants as module
from lakeshore.llm.spelling_variants import count_words, spelling_variants, text_words


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected(counts):
    near = {w: [x for x in counts if _one_edit(w, x)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[word] = best if best is not None and counts[best] >= 2 * counts[word] else None

    def root(word):
        while form[word] is not None:
            word = form[word]
        return word

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.mark.parametrize("block, small", [(2048, 512), (16, 8)])
def test_variants_equal_brute_force(spark, monkeypatch, block, small):
    """Also with blocks so small that large groups are cut into many."""
    monkeypatch.setattr(module, "BLOCK", block)
    monkeypatch.setattr(module, "SMALL", small)
    rng = random.Random(block)
    # Few letters, some outside one byte and outside the basic plane.
    letters = "aaabé中\U0001f600"
    counts = {"".join(rng.choices(letters, k=rng.randrange(0, 8))): rng.choice([1, 2, 3, 5, 9, 40, 200]) for _ in range(700)}
    rows = [(w, n, "x") for w, n in counts.items()] + [(None, 3, "x")]
    found = spelling_variants(spark.createDataFrame(rows, "word string, n long, form string"))
    assert {tuple(r) for r in found.collect()} == _expected(counts)


def test_words_of_texts(spark):
    texts = ["Café CAFÉ café, x1y", "", None, "word " * 50_000 + "café"]
    documents = spark.createDataFrame([(i, t, "w") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    words = text_words(documents)
    assert words.columns == ["doc_id", "word"]
    assert {tuple(r) for r in count_words(words, 1, 1).collect()} == {("café", 3), ("cafÉ", 1), ("x", 1), ("y", 1), ("word", 50_000)}
    assert [tuple(r) for r in count_words(words, 4, 3).where("word <> 'word'").collect()] == [("café", 3)]


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
