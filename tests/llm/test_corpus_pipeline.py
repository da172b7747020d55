"""Each stage of the corpus pipeline on small invented documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

#: Columns with the names that stages use for their own results.
SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    "score string, changed int, secrets string, mix string, size int, `a.b` string"
)


def _documents(spark, texts):
    rows = [(i, t, "en", "ab"[i % 2], len(t or ""), "s", i, "x", "m", 1, "d") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture
def tables(spark, tmp_path):
    """Labels: even documents up to 200 are good, odd ones bad."""
    spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def _prose(rng, words, n=60):
    return " ".join(f"{rng.choice(words)}{rng.randrange(90)}" for _ in range(n))


def _run(spark, name, docs, tables):
    found = dict(corpus_pipeline.STAGES)[name](spark, docs, tables)
    assert found.schema == docs.schema or [f.name for f in found.schema] == docs.columns
    return {r.doc_id: r for r in found.collect()}


def test_quality_drops_texts_like_the_bad(spark, tables):
    rng = random.Random(1)
    texts = [_prose(rng, ["river", "stone"] if i % 2 == 0 else ["$$$", "###"]) for i in range(300)]
    kept = _run(spark, "quality", _documents(spark, texts), tables)
    assert set(kept) == set(range(0, 300, 2)) and kept[2].score == "s" and kept[2].changed == 2


def test_one_of_each_group_of_copies_stays(spark, tables):
    rng = random.Random(2)
    texts = [_prose(rng, ["river", "stone"]) for _ in range(6)]
    kept = _run(spark, "near_duplicates", _documents(spark, [*texts, texts[0], texts[1] + " more", None, ""]), tables)
    assert set(kept) == {0, 1, 2, 3, 4, 5, 8, 9}


def test_secrets_are_blacked_out(spark, tables):
    # A made-up token.
    kept = _run(spark, "secrets", _documents(spark, ["a token=abcdefgh1 b", "clean", None]), tables)
    assert (kept[0].text, kept[0].n_chars, kept[0].secrets) == ("a [assign] b", 12, "x")
    assert kept[1].text == "clean" and kept[2].text is None


def test_mix_takes_whole_copies(spark, tables):
    docs = _documents(spark, ["w " * 10] * 40)
    found = dict(corpus_pipeline.STAGES)["mix"](spark, docs, tables).collect()
    assert {r.mix for r in found} == {"m"} and 50 <= len(found) <= 70


def test_all_stages_and_no_documents(spark, tables):
    rng = random.Random(3)
    docs = _documents(spark, [_prose(rng, ["river", "stone"] if i % 2 == 0 else ["$$$", "###"]) for i in range(300)])
    docs.write.parquet(f"{tables}/documents.parquet")
    pieces = corpus_pipeline.run(spark, tables).collect()
    assert pieces and all(p.doc_id % 2 == 0 for p in pieces)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), tables).count() == 0, name
