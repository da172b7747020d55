"""Grouped aggregates."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def conditional_counts(column: str, values: Mapping[str, object]) -> list[Column]:
    """One count column per listed value; NULL and unlisted values add 0."""
    return [F.count_if(F.col(column) == F.lit(v)).alias(name) for name, v in values.items()]


def latest_per_key(changelog: DataFrame, keys: list[str], order: str) -> DataFrame:
    """The rows of each key's latest update in a changelog.

    ``order`` ranks the updates (a batch id or offset).  Several rows may share
    one update (a key joined to k listings emits k rows); all of them are kept.
    The latest position per key is computed with a grouped max and joined back,
    so no key's history is gathered into one task.
    """
    latest = changelog.groupBy(*keys).agg(F.max(order).alias("_latest"))
    cond = [changelog[k].eqNullSafe(latest[k]) for k in keys] + [changelog[order] == latest["_latest"]]
    return changelog.join(latest, cond, "left_semi")
