"""Arithmetic helpers and seeded pseudo-random values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def abs_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``abs(x / y)`` as a double; NULL when ``y`` is 0 or either side is NULL."""
    return F.abs(F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double")))


def round_quotient(value: Column | str, step: float) -> Column:
    """``value / step`` rounded half up, as a double: with step 30, 15 -> 1.0."""
    return F.round(_col(value) / F.lit(float(step)))


def hashed_int(seed: int, low: int, span: int, *parts: Column) -> Column:
    """A pseudo-random integer in ``[low, low + span)`` from hashing ``parts``.

    The text ``seed|part|part...`` is hashed with MD5 and its first 32 bits,
    read as an unsigned number, are reduced modulo ``span``.  The value
    depends only on the seed and the given columns, never on partitioning or
    execution order, so reruns reproduce it, and any engine with MD5 can
    recompute it.
    """
    text = F.concat_ws("|", F.lit(str(seed)), *[p.cast("string") for p in parts])
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
    return (F.pmod(h, F.lit(span)) + F.lit(low)).cast("int")
