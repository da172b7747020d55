"""Lookups and joins to dimensions, sized to what is known about them.

* A lookup whose table is a literal mapping of a handful of labels needs no
  join at all: the mapping becomes a map expression evaluated inside the
  scan's code generation, so nothing is shuffled or broadcast.
* A dimension of unknown size is broadcast only after counting that it is
  below a bound (:func:`fits_broadcast`).
* Beyond the bound, :func:`salted_left_join` spreads hot keys over several
  tasks, which also works in streams where adaptive skew handling does not.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_exact(
    df: DataFrame,
    column: str,
    mapping: Mapping[str, object],
    output: str,
    output_type: str,
) -> DataFrame:
    """Add ``output`` = ``mapping[column]`` and drop rows with unlisted labels.

    Labels match exactly (case and spaces count); NULL never matches.  This is
    an inner join with a literal table, done as a map lookup.
    """
    pairs = []
    for label, value in mapping.items():
        pairs += [F.lit(label), F.lit(value).cast(output_type)]
    table = F.create_map(*pairs)
    return df.withColumn(output, F.try_element_at(table, F.col(column))).where(F.col(output).isNotNull())


def fits_broadcast(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows, by counting them.

    Meant for static dimensions joined to a stream: adaptive execution does not
    re-plan micro-batches, so the size check is made once, up front.
    """
    return df.count() <= max_rows


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    salts: int,
    salt_columns: list[str],
) -> DataFrame:
    """Left join on ``left_key == right_key`` that spreads hot keys.

    Each left row gets a salt in ``[0, salts)`` hashed from its own
    ``salt_columns`` (deterministic, so a retried task salts alike) and the
    right side is repeated once per salt; the join is on (key, salt).  A key
    holding a third of the left rows then lands in ``salts`` tasks instead of
    one.  The right side grows ``salts`` times, so salt only joins whose right
    side is a dimension.  Works on streams, where adaptive skew handling does
    not apply.
    """
    salted_left = left.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in salt_columns]), F.lit(salts)))
    salted_right = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    lhs, rhs = salted_left.alias("_l"), salted_right.alias("_r")
    cond = (F.col(f"_l.{left_key}").cast("bigint") == F.col(f"_r.{right_key}")) & (F.col("_l._salt") == F.col("_r._salt"))
    keep = [F.col(f"_l.`{c}`") for c in left.columns] + [F.col(f"_r.`{c}`") for c in right.columns if c not in left.columns]
    return lhs.join(rhs, cond, "left").select(*keep)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` when it has at most ``max_rows`` rows, else leave the
    join strategy to the planner (sort-merge, with adaptive skew splitting)."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df
