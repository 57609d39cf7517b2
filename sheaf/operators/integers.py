"""Integer text lines: strict parsing with quarantine, per-line and global statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheaf.functions.ints import (
    INT_TOKEN,
    format_ints,
    row_sum,
    row_sum_multiples,
    to_ints,
)
from sheaf.functions.text import classic_split


def split_int_lines(
    lines: DataFrame, line: str = "line", key: str = "line_id", sep: str = " "
) -> tuple[DataFrame, DataFrame]:
    """Parse lines of ``sep``-separated integers; returns ``(valid, quarantine)``.

    Tokens follow the classic split (trailing separators are harmless, a
    leading or doubled separator makes an empty token).  A line is valid when
    it has at least one token and each is ``-?digits`` within 32 bits.
    ``valid`` has ``key`` and ``values array<int>``; ``quarantine`` has
    ``key``, the line and a reason: ``no_tokens``, ``bad_token`` or
    ``out_of_range``.
    """
    toks = lines.select(key, line, classic_split(F.col(line), sep).alias("_tok"))
    shape_ok = F.forall("_tok", lambda t: t.rlike(INT_TOKEN))
    range_ok = F.forall("_tok", lambda t: t.try_cast("int").isNotNull())
    reason = (
        F.when(F.size("_tok") == 0, F.lit("no_tokens"))
        .when(~shape_ok, F.lit("bad_token"))
        .when(~range_ok, F.lit("out_of_range"))
    )
    tagged = toks.withColumn("_reason", reason)
    valid = tagged.where(F.col("_reason").isNull()).select(key, to_ints(F.col("_tok")).alias("values"))
    quarantine = tagged.where(F.col("_reason").isNotNull()).select(
        key, line, F.col("_reason").alias("reason")
    )
    return valid, quarantine


def row_stats(parsed: DataFrame, key: str = "line_id", divisor: int = 5) -> DataFrame:
    """Per-line echo, sum, sum of multiples, max, min and first-seen distinct values."""
    v = F.col("values")
    return parsed.select(
        key,
        format_ints(v).alias("line_text"),
        row_sum(v).alias("row_sum"),
        row_sum_multiples(v, divisor).alias(f"sum_multiples_of_{divisor}"),
        F.array_max(v).alias("row_max"),
        F.array_min(v).alias("row_min"),
        format_ints(F.array_distinct(v)).alias("distinct_text"),
    )


def flatten(parsed: DataFrame, key: str = "line_id") -> DataFrame:
    """One row per value occurrence with its 1-based position in the line."""
    return parsed.select(key, F.posexplode("values").alias("pos", "value")).select(
        key, (F.col("pos") + 1).cast("int").alias("position"), "value"
    )


def multiples_of(parsed: DataFrame, divisor: int = 5, key: str = "line_id") -> DataFrame:
    """Every occurrence of a multiple of ``divisor`` (0 and negatives included)."""
    return flatten(parsed, key).where(F.col("value") % divisor == 0)


def distinct_values(parsed: DataFrame) -> DataFrame:
    """Distinct integers over all lines."""
    return parsed.select(F.explode("values").alias("value")).distinct()


def global_stats(parsed: DataFrame, divisor: int = 5) -> DataFrame:
    """One row over all values: count, sum, sum of multiples, extremes, distinct count.

    Values are first counted per distinct value (combined map-side, so a very
    common value such as 0 costs one row per partition), then the global row
    is folded from those counts: one shuffle keyed by value and no
    second distinct pass.
    """
    per_value = (
        parsed.select(F.explode("values").alias("value"))
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    weighted = F.col("value").cast("bigint") * F.col("cnt")
    return per_value.agg(
        F.coalesce(F.sum("cnt"), F.lit(0)).cast("bigint").alias("n_values"),
        F.sum(weighted).cast("bigint").alias("total"),
        F.sum(F.when(F.col("value") % divisor == 0, weighted).otherwise(F.lit(0).cast("bigint")))
        .cast("bigint")
        .alias(f"total_multiples_of_{divisor}"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
        F.count(F.lit(1)).cast("bigint").alias("n_distinct"),
    ).select(
        "n_values",
        "total",
        # The sum of multiples is NULL, like the total, when there is no value at all.
        F.when(F.col("n_values") > 0, F.col(f"total_multiples_of_{divisor}")).alias(
            f"total_multiples_of_{divisor}"
        ),
        "minimum",
        "maximum",
        "n_distinct",
    )


# Cross-check SQL (DuckDB): the classic split and the validity rule written with
# DuckDB list functions, then the statistics.
INT_VALID_LINES_SQL = r"""
WITH toks AS (
  SELECT line_id, line,
         CASE WHEN line = '' THEN [''] ELSE
           string_split(regexp_replace(line, ' +$', ''), ' ') END AS t0
  FROM int_lines
), toks2 AS (
  SELECT line_id, CASE WHEN line <> '' AND regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[] ELSE t0 END AS t
  FROM toks
)
SELECT line_id, list_transform(t, lambda x: CAST(x AS INTEGER)) AS vals
FROM toks2
WHERE len(t) > 0
  AND list_bool_and(list_transform(t, lambda x: regexp_full_match(x, '-?[0-9]+') AND TRY_CAST(x AS INTEGER) IS NOT NULL))
"""

INT_LINES_PARSE_SQL = f'SELECT line_id, vals AS "values" FROM ({INT_VALID_LINES_SQL})'

INT_ROW_STATS_SQL = f"""
WITH v AS ({INT_VALID_LINES_SQL})
SELECT line_id,
       array_to_string(vals, ' ') AS line_text,
       CAST(list_sum(list_transform(vals, lambda x: CAST(x AS BIGINT))) AS BIGINT) AS row_sum,
       CAST(COALESCE(list_sum(list_transform(list_filter(vals, lambda x: x % 5 = 0), lambda x: CAST(x AS BIGINT))), 0) AS BIGINT) AS sum_multiples_of_5,
       list_max(vals) AS row_max,
       list_min(vals) AS row_min,
       array_to_string(list_distinct_ordered, ' ') AS distinct_text
FROM (SELECT *, list_filter(vals, lambda x, i: list_position(vals, x) = i) AS list_distinct_ordered FROM v)
"""

INT_GLOBAL_STATS_SQL = f"""
WITH v AS ({INT_VALID_LINES_SQL}), e AS (SELECT unnest(vals) AS value FROM v)
SELECT CAST(count(value) AS BIGINT) AS n_values,
       CAST(sum(CAST(value AS BIGINT)) AS BIGINT) AS total,
       CAST(sum(CASE WHEN value % 5 = 0 THEN CAST(value AS BIGINT) ELSE 0 END) AS BIGINT) AS total_multiples_of_5,
       min(value) AS minimum, max(value) AS maximum,
       CAST(count(DISTINCT value) AS BIGINT) AS n_distinct
FROM e
"""

INT_DISTINCT_VALUES_SQL = f"""
WITH v AS ({INT_VALID_LINES_SQL})
SELECT DISTINCT unnest(vals) AS value FROM v
"""

INT_FLATTEN_SQL = f"""
WITH v AS ({INT_VALID_LINES_SQL})
SELECT line_id, CAST(generate_subscripts(vals, 1) AS INTEGER) AS position, unnest(vals) AS value FROM v
"""

INT_MULTIPLES_OF_FIVE_SQL = f"""
SELECT * FROM ({INT_FLATTEN_SQL}) WHERE value % 5 = 0
"""

INT_LINES_QUARANTINE_SQL = r"""
WITH toks AS (
  SELECT line_id, line,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS t
  FROM int_lines
), r AS (
  SELECT line_id, line,
         CASE WHEN len(t) = 0 THEN 'no_tokens'
              WHEN NOT list_bool_and(list_transform(t, lambda x: regexp_full_match(x, '-?[0-9]+'))) THEN 'bad_token'
              WHEN NOT list_bool_and(list_transform(t, lambda x: TRY_CAST(x AS INTEGER) IS NOT NULL)) THEN 'out_of_range'
         END AS reason
  FROM toks
)
SELECT line_id, line, reason FROM r WHERE reason IS NOT NULL
"""
