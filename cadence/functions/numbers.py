"""Integer parsing rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional surrounding white space, an optional sign, then decimal digits.
INTEGER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"


def parse_int_text(c: Column, type_name: str = "bigint") -> Column:
    """Integer value of text such as ``' 42'``, ``'+7'`` or ``'031005'``; null otherwise.

    Text with a fraction, an exponent or any other character gives null, and so
    does a value outside the target type.
    """
    digits = F.regexp_extract(c, INTEGER_TEXT, 1)
    return F.when(digits != "", digits.try_cast(type_name))


def count_or_zero(c: Column) -> Column:
    """A count as ``bigint``; a missing or unreadable count is 0."""
    return F.coalesce(c.try_cast("bigint"), F.lit(0).cast("bigint"))
