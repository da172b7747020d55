"""Reconciliation of two feeds by row presence.

Instead of running ``intersect`` and two ``subtract`` calls (three shuffles of
both inputs), both feeds are tagged, unioned and grouped once by every column.
Grouping treats NULL as equal to NULL, as set operations do, and the partial
aggregation before the shuffle already collapses repeated rows.  The result is
one row per distinct row with a presence bit mask; matched and unmatched rows
are filters on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Name of the presence column: bit 1 = first feed, bit 2 = second feed.
PRESENCE = "presence"


def feed_presence(first: DataFrame, second: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct rows of both feeds over ``columns`` with their presence mask."""
    tagged = first.select(*columns, F.lit(1).alias(PRESENCE)).unionByName(
        second.select(*columns, F.lit(2).alias(PRESENCE))
    )
    return tagged.groupBy(*columns).agg(F.bit_or(PRESENCE).alias(PRESENCE))


def present_in_both(presence: DataFrame) -> DataFrame:
    """Distinct rows found in both feeds (an ``INTERSECT``)."""
    return presence.where(F.col(PRESENCE) == 3).drop(PRESENCE)


def only_in(presence: DataFrame, first_label: str, second_label: str, tag: str = "source_of_data") -> DataFrame:
    """Distinct rows found in exactly one feed, tagged with that feed's label.

    Equal to ``a.subtract(b)`` tagged ``first_label`` united with
    ``b.subtract(a)`` tagged ``second_label``.
    """
    label = F.when(F.col(PRESENCE) == 1, F.lit(first_label)).otherwise(F.lit(second_label))
    return presence.where(F.col(PRESENCE) != 3).withColumn(tag, label).drop(PRESENCE)
