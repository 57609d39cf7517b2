"""String column functions: classic splitting and character bigrams.

All of them are Spark SQL expressions (no Python UDF), so they stay inside
whole-stage code generation and work the same on batch and streaming frames.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def classic_split(c: Column | str, sep: str = " ") -> Column:
    """Split a string on every occurrence of the literal ``sep``, the classic way.

    Leading and inner empty tokens are kept and trailing empty tokens are
    dropped; the empty string gives ``[""]`` and a string made only of
    separators gives ``[]``.  NULL stays NULL.  ``sep`` is taken literally.
    """
    s = _col(c)
    parts = F.split(s, re.escape(sep), -1)
    # 1-based position of the last non-empty token, 0 when every token is empty.
    last = F.array_max(F.transform(parts, lambda t, i: F.when(t != "", i + 1).otherwise(0)))
    return F.when(s.isNull(), F.lit(None)).when(s == "", F.array(F.lit(""))).otherwise(
        F.slice(parts, 1, last)
    )


def field(tokens: Column, index: int) -> Column:
    """Zero-based optional element of a token array; NULL when the array is shorter."""
    return F.get(tokens, index)


def char_bigrams(c: Column | str) -> Column:
    """Overlapping pairs of consecutive Unicode code points, repeats kept.

    A text of length L >= 2 gives L-1 pairs, a one-character text gives
    itself, the empty text gives ``[]`` and NULL gives NULL.  Splitting on
    the empty pattern walks code points, so emoji stay whole.
    """
    s = _col(c)
    chars = F.split(s, "", -1)
    n = F.size(chars)
    pairs = F.zip_with(
        F.slice(chars, 1, n - 1), F.slice(chars, 2, n - 1), lambda a, b: F.concat(a, b)
    )
    return (
        F.when(s.isNull(), F.lit(None))
        .when(s == "", F.array().cast("array<string>"))
        .when(n < 2, chars)
        .otherwise(pairs)
    )


def char_bigrams_sql(column: str = "text") -> str:
    """The bigram rule as a Spark SQL expression over ``column``.

    Used inside a saved ``SQLTransformer`` so a persisted model needs no
    Python code.  NULL text gives an empty list here: the optimiser may run
    the hashing step before the filter that drops NULL texts, and hashing
    needs a list.  The character split is bound once through a one-element
    ``transform``.
    """
    c = f"`{column}`"
    return (
        f"transform(array(split({c}, '', -1)), ch -> CASE WHEN {c} IS NULL OR {c} = '' "
        "THEN CAST(array() AS array<string>) WHEN size(ch) < 2 THEN ch "
        "ELSE transform(slice(ch, 2, size(ch) - 1), (b, i) -> concat(ch[i], b)) END)[0]"
    )


CHAR_BIGRAMS_SQL = char_bigrams_sql("text")
