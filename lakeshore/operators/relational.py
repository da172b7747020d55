"""Projections, filters and NULL handling."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_threshold(df: DataFrame, column: str, threshold: float) -> DataFrame:
    """Rows whose ``column`` is strictly above ``threshold``; NULLs are dropped."""
    return df.where(F.col(column) > F.lit(threshold))


def filter_any_rule(df: DataFrame, rules: Iterable[Column]) -> DataFrame:
    """Rows where at least one rule is true; a NULL rule counts as false."""
    return df.where(reduce(or_, list(rules)))


def fill_missing(df: DataFrame, value: float, columns: list[str] | None = None) -> DataFrame:
    """Replace NULL and NaN in numeric ``columns`` with ``value``.

    String columns are left alone, as ``DataFrame.fillna`` does.
    """
    return df.fillna(value, subset=columns)
