"""Delimited records and words: positional parsing, keyed tallies, word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheaf.functions.text import classic_split
from sheaf.sources.delimited import parse_positional


def split_tally_lines(
    lines: DataFrame, line: str = "line", key: str = "line_id", sep: str = ";"
) -> tuple[DataFrame, DataFrame]:
    """Parse ``code;name;count`` records by position; returns ``(valid, quarantine)``.

    Fields follow the classic split; a missing field is NULL and fields after
    the third are ignored.  ``count`` allows surrounding spaces and a sign;
    a present count that is not a 32-bit integer sends the line to quarantine
    (with ``key`` and the line).
    """
    return parse_positional(
        lines, [("code", "string"), ("name", "string"), ("count", "int")], sep=sep, line=line, keep=[key]
    )


def tally_by_name(records: DataFrame, name: str = "name", count: str = "count") -> DataFrame:
    """Records and the 64-bit total of non-NULL counts per exact name (NULL is a group)."""
    return records.groupBy(name).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col(count).cast("bigint")).alias("total")
    )


def line_tokens(lines: DataFrame, line: str = "line", key: str = "line_id", sep: str = " ") -> DataFrame:
    """Each line's tokens in order under the classic split on ``sep``."""
    return lines.select(key, classic_split(F.col(line), sep).alias("tokens"))


def word_count(lines: DataFrame, line: str = "line", sep: str = " ") -> DataFrame:
    """Occurrences of every token over all lines; the empty token counts as a word.

    Counting is combined map-side, so a frequent word costs one row per
    partition in the shuffle.
    """
    return (
        lines.select(F.explode(classic_split(F.col(line), sep)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


# Cross-check SQL (DuckDB), classic split on one space.
_CLASSIC_SPACE_TOKENS = """
CASE WHEN line = '' THEN ['']
     WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
     ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END
"""

PRODUCT_TOKENS_SQL = f"SELECT line_id, {_CLASSIC_SPACE_TOKENS} AS tokens FROM product_lines"

PRODUCT_WORD_COUNT_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT unnest({_CLASSIC_SPACE_TOKENS}) AS word FROM product_lines)
GROUP BY word
"""

_CLASSIC_SEMI_TOKENS = """
CASE WHEN line = '' THEN ['']
     WHEN regexp_replace(line, ';+$', '') = '' THEN []::VARCHAR[]
     ELSE string_split(regexp_replace(line, ';+$', ''), ';') END
"""

TALLY_LINES_PARSE_SQL = f"""
WITH t AS (SELECT line_id, {_CLASSIC_SEMI_TOKENS} AS tok FROM tally_lines),
f AS (SELECT line_id, tok[1] AS code, tok[2] AS name,
             trim(tok[3], ' ') AS c FROM t)
SELECT line_id, code, name, CAST(c AS INTEGER) AS count
FROM f
WHERE c IS NULL OR (regexp_full_match(c, '[+-]?[0-9]+') AND TRY_CAST(c AS INTEGER) IS NOT NULL)
"""

TALLY_BY_NAME_SQL = f"""
SELECT name, CAST(count(*) AS BIGINT) AS n, CAST(sum(CAST(count AS BIGINT)) AS BIGINT) AS total
FROM ({TALLY_LINES_PARSE_SQL}) GROUP BY name
"""

TALLY_LINES_QUARANTINE_SQL = f"""
WITH t AS (SELECT line_id, line, {_CLASSIC_SEMI_TOKENS} AS tok FROM tally_lines),
f AS (SELECT line_id, line, trim(tok[3], ' ') AS c FROM t)
SELECT line_id, line FROM f
WHERE c IS NOT NULL AND NOT (regexp_full_match(c, '[+-]?[0-9]+') AND TRY_CAST(c AS INTEGER) IS NOT NULL)
"""
