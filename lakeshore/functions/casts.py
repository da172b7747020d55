"""Lenient text-to-number casts.

Raw feeds arrive as text.  With ANSI mode on (the default in Spark 4) a plain
``cast`` raises on bad text, so every cast here is a ``try_cast`` and bad text
becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Text with a fractional part: optional sign, integer digits (maybe none), a
# dot and any fraction digits, surrounded by optional white space.
_DECIMAL_TEXT = r"^\s*([+-]?)(\d*)\.\d*\s*$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c: ColumnOrName) -> Column:
    """Text to a 32-bit integer, truncating any fraction toward zero.

    The text is trimmed of white space; an optional sign, digits and an
    optional fractional part give the integer part if it fits in 32 bits.
    Anything else gives NULL: ``' 7 '`` 7, ``'12.00'`` 12, ``'-3.7'`` -3,
    ``'.5'`` 0, ``'7.'`` 7; ``''``, ``'x'``, ``'1e2'``, ``'99999999999'`` NULL.

    Plain integer text is read by ``try_cast`` directly, without any regular
    expression.  Only text with a decimal point is rewritten to sign, ``0``
    and the integer digits (``'-3.7'`` becomes ``'-03'``) so that ``try_cast``
    reads the integer part; the leading zero makes ``'.5'`` read as 0.  Text
    without any digit is NULL.
    """
    text = _col(c)
    whole = F.regexp_replace(text, _DECIMAL_TEXT, r"$1\0$2")
    with_fraction = F.when(text.contains(".") & text.rlike(r"\d"), whole.try_cast("int"))
    return F.coalesce(text.try_cast("int"), with_fraction)


def _number_text(c: ColumnOrName) -> Column:
    """The text, or NULL where it ends in a type letter (``4.5d``, ``3f``): such
    a letter is how programs write numbers, not part of one."""
    text = _col(c)
    return F.when(~text.rlike(r"[0-9.][dDfF]\s*$"), text)


def to_float(c: ColumnOrName) -> Column:
    """Text to a 32-bit float; text that is not a number gives NULL."""
    return _number_text(c).try_cast("float")


def to_double(c: ColumnOrName) -> Column:
    """Text to a 64-bit float; text that is not a number gives NULL."""
    return _number_text(c).try_cast("double")


def digits_to_number(c: ColumnOrName) -> Column:
    """Delete every non-digit, then read the rest as a double.

    ``'10,000+'`` gives 10000.0; ``'Free'`` leaves nothing and gives NULL.
    Signs and decimal points are deleted too.
    """
    return F.regexp_replace(_col(c), "[^0-9]", "").try_cast("double")


def strip_leading(c: ColumnOrName, symbol: str) -> Column:
    """Remove one leading occurrence of ``symbol`` (such as a currency sign)."""
    text = _col(c)
    return F.when(text.startswith(symbol), F.substring(text, len(symbol) + 1, 1 << 30)).otherwise(text)
