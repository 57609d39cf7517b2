"""Integer-array column functions: strict parsing and per-row statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z is the very end of the text; $ would also match before a final line break.
INT_TOKEN = r"^-?[0-9]+\z"
SIGNED_INT_TOKEN = r"^[+-]?[0-9]+\z"
FLOAT_TOKEN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

_NUMBER_PATTERNS = {
    "int": SIGNED_INT_TOKEN,
    "bigint": SIGNED_INT_TOKEN,
    "smallint": SIGNED_INT_TOKEN,
    "float": FLOAT_TOKEN,
    "double": FLOAT_TOKEN,
}


def strict_value(text: Column, dtype: str) -> Column:
    """``text`` as ``dtype``; NULL unless it is written as such a value and fits.

    Numbers may have a sign and spaces around them, but no type suffix (``5d``).
    """
    value = F.trim(text).try_cast(dtype)
    pattern = _NUMBER_PATTERNS.get(dtype)
    if pattern is None:
        return value
    # A number beyond the range of a float or double reads as infinity.
    fits = F.trim(text).rlike(pattern) & (F.abs(value) < float("inf")) if pattern == FLOAT_TOKEN else F.trim(text).rlike(pattern)
    return F.when(fits, value)


def to_ints(tokens: Column) -> Column:
    """Token array to ``array<int>``; assumes the tokens were validated."""
    return F.transform(tokens, lambda t: t.try_cast("int"))


def format_ints(values: Column, sep: str = " ") -> Column:
    """Join an integer array back into one line."""
    return F.array_join(values.cast("array<string>"), sep)


def row_sum(values: Column) -> Column:
    """Sum of one array as a 64-bit integer (never wraps at 2^31)."""
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, v: acc + v.cast("bigint"))


def row_sum_multiples(values: Column, divisor: int = 5) -> Column:
    """Sum of the elements divisible by ``divisor``; 0 when there are none."""
    return F.aggregate(
        F.filter(values, lambda v: v % divisor == 0),
        F.lit(0).cast("bigint"),
        lambda acc, v: acc + v.cast("bigint"),
    )
