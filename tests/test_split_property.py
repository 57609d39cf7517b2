"""The classic split against a plain Python model of the rule, on random strings."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sheaf.functions.text import classic_split


def model_split(s: str, sep: str) -> list[str]:
    """Split on every occurrence of ``sep`` scanning left to right, then drop trailing empties."""
    if s == "":
        return [""]
    parts, start, i = [], 0, 0
    while i <= len(s) - len(sep):
        if s.startswith(sep, i):
            parts.append(s[start:i])
            i += len(sep)
            start = i
        else:
            i += 1
    parts.append(s[start:])
    while parts and parts[-1] == "":
        parts.pop()
    return parts


TEXT = st.text(alphabet=["a", "b", " ", ";", ":", "é", "😀"], max_size=12)


@settings(max_examples=5, deadline=None)
@given(st.lists(TEXT, min_size=60, max_size=60))
def test_classic_split_matches_model(spark, strings):
    df = spark.createDataFrame([(s,) for s in strings], "line string")
    for sep in [" ", ";", "::"]:
        got = [r[0] for r in df.select(classic_split("line", sep)).collect()]
        assert got == [model_split(s, sep) for s in strings]


def model_bigrams(s: str) -> list[str]:
    """Pairs of consecutive code points; one character gives itself, '' gives none."""
    if len(s) < 2:
        return [s] if s else []
    return [s[i: i + 2] for i in range(len(s) - 1)]


BIGRAM_TEXT = st.text(alphabet=["a", "Z", " ", "\n", "é", "ж", "😀", "か", "-"], max_size=10)


@settings(max_examples=5, deadline=None)
@given(st.lists(BIGRAM_TEXT, min_size=60, max_size=60))
def test_char_bigrams_match_model(spark, strings):
    from sheaf.functions.text import char_bigrams, char_bigrams_sql

    df = spark.createDataFrame([(s,) for s in strings], "text string")
    rows = df.select(char_bigrams("text").alias("a"), F.expr(char_bigrams_sql("text")).alias("b")).collect()
    for s, r in zip(strings, rows):
        assert r.a == model_bigrams(s)
        assert r.b == model_bigrams(s)
