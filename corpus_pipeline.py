"""Prepare a training corpus from raw documents.

Low-quality documents go first, then near duplicates.  Secrets in what is left
are blacked out, the sources are mixed to their target weights, and the mix is
packed into token sequences.  Each stage takes the documents that the one before
it kept and, but for the last, returns documents of the same columns.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import saved
from lakeshore.llm.mixing import mix_sources, repeated
from lakeshore.llm.near_duplicates import distinct_documents
from lakeshore.llm.packing import pack_documents
from lakeshore.llm.quality import fit_quality, score_quality
from lakeshore.llm.secrets import find_secrets, redact_secrets
from lakeshore.sources import read_table

#: Documents that score lower are dropped.
LEAST_QUALITY = 0.7
#: The columns that stages read.
READ = frozenset(["doc_id", "text", "source", "n_chars"])


def _apart(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Keep columns that no stage reads out of its way, whatever their names are."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        kept = {c: f"kept_{i}" for i, c in enumerate(docs.columns) if c not in READ}
        found = stage(spark, docs.select(*(F.col(f"`{c}`").alias(kept.get(c, c)) for c in docs.columns)), sf_dir)
        return found.select(*(F.col(kept.get(c, c)).alias(c) for c in docs.columns))

    return run_stage


@_apart
def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that resemble those labelled good in the ``labels`` table."""
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return score_quality(docs, model).where(F.col("score") >= LEAST_QUALITY).select(*docs.columns)


@_apart
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return distinct_documents(docs)


@_apart
def black_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by their kind; ``n_chars`` follows the text."""
    found = find_secrets(docs).withColumn("changed", F.size("secrets") > 0)
    length = F.when(F.col("changed"), F.char_length("text").cast("long")).otherwise(F.col("n_chars"))
    return redact_secrets(found).withColumn("n_chars", length).select(*docs.columns)


@_apart
def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's target asks."""
    return repeated(mix_sources(docs)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of at most 2048 ids, as pieces of documents."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", black_out_secrets),
    ("mix", mix_to_weights),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is stored for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
