"""Top-k selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def top_k(df: DataFrame, order: list[Column], k: int = 10) -> DataFrame:
    """The first ``k`` rows by ``order``.

    ``orderBy`` followed by ``limit`` plans as ``TakeOrderedAndProject``: each
    task keeps its own best ``k`` and only those reach the final merge, so no
    full sort or single-task gather of the input happens.
    """
    return df.orderBy(*order).limit(k)
