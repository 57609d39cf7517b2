"""Rating and catalog text parsing, with quarantine of malformed lines.

Lines look like ``user::movie::rating::epoch_seconds[::anything]`` and
``movie::title::genres``.  Parsing is all Spark SQL: the classic split on
the literal ``::`` and strict number checks, so a bad line never fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheaf.functions.ints import strict_value
from sheaf.functions.text import classic_split

RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts"]


def _number(tok: Column, dtype: str) -> tuple[Column, Column]:
    """(value, ok) for a token that must be present and valid."""
    value = strict_value(tok, dtype)
    return value, value.isNotNull()


def split_rating_lines(
    lines: DataFrame, line: str = "line", keep: list[str] | None = None, sep: str = "::"
) -> tuple[DataFrame, DataFrame]:
    """Parse rating lines; returns ``(ratings, quarantine)``.

    Fields 1-4 become ``user_id int``, ``movie_id int``, ``rating float`` and
    ``ts bigint``; spaces around numbers are allowed and later fields (such
    as a title) are ignored.  A line with fewer than four fields or a field
    that is not a number of its type is quarantined with a reason.  Columns
    named in ``keep`` (such as a line number) are carried through.
    """
    keep = keep or []
    tok = classic_split(F.col(line), sep)
    user, user_ok = _number(F.get(tok, 0), "int")
    movie, movie_ok = _number(F.get(tok, 1), "int")
    rating, rating_ok = _number(F.get(tok, 2), "float")
    ts, ts_ok = _number(F.get(tok, 3), "bigint")
    reason = (
        F.when(F.size(tok) < 4, F.lit("too_few_fields"))
        .when(~(user_ok & movie_ok), F.lit("bad_id"))
        .when(~rating_ok, F.lit("bad_rating"))
        .when(~ts_ok, F.lit("bad_timestamp"))
    )
    parsed = lines.select(
        *keep,
        F.col(line),
        user.alias("user_id"),
        movie.alias("movie_id"),
        rating.alias("rating"),
        ts.alias("ts"),
        reason.alias("_reason"),
    )
    valid = parsed.where(F.col("_reason").isNull()).select(*keep, *RATING_COLUMNS)
    quarantine = parsed.where(F.col("_reason").isNotNull()).select(
        *keep, F.col(line), F.col("_reason").alias("reason")
    )
    return valid, quarantine


def split_catalog_lines(lines: DataFrame, line: str = "line") -> tuple[DataFrame, DataFrame]:
    """Parse ``movie::title::genres`` lines into ``(movie_id int, title)``; genres dropped.

    The id is the text before the first ``::`` and the genres the text after
    the last one, so a title keeps every colon, comma and space it holds.
    Lines without a valid 32-bit id are quarantined.
    """
    full = F.regexp_extract(F.col(line), r"(?s)^(.*?)::(.*)::(.*)$", 2)
    has_genres = F.col(line).rlike(r"(?s)^.*?::.*::")
    head = F.substring_index(F.col(line), "::", 1)
    rest_after_id = F.expr(f"substring({line}, char_length(substring_index({line}, '::', 1)) + 3)")
    title = F.when(has_genres, full).when(F.col(line).contains("::"), rest_after_id)
    movie, ok = _number(head, "int")
    parsed = lines.select(F.col(line), movie.alias("movie_id"), title.alias("title"), ok.alias("_ok"))
    return (
        parsed.where(F.col("_ok")).select("movie_id", "title"),
        parsed.where(~F.col("_ok")).select(line),
    )


def rating_lines(ratings: DataFrame) -> DataFrame:
    """Ratings as ``user::movie::rating::ts`` text lines (whole-number ratings print without a fraction)."""
    rating_text = F.when(
        F.col("rating") == F.floor("rating"), F.col("rating").cast("bigint").cast("string")
    ).otherwise(F.col("rating").cast("string"))
    return ratings.select(
        F.concat_ws("::", F.col("user_id").cast("string"), F.col("movie_id").cast("string"),
                    rating_text, F.col("ts").cast("string")).alias("line")
    )


def catalog_lines(movies: DataFrame) -> DataFrame:
    """Catalog rows as ``movie::title::genres`` text lines."""
    return movies.select(
        F.concat_ws("::", F.col("movie_id").cast("string"), "title", "genres").alias("line")
    )


# Cross-check SQL (DuckDB): the parse of the personal rating lines.
OWN_RATINGS_PARSE_SQL = r"""
WITH t AS (
  SELECT line_no,
         CASE WHEN line = '' THEN [''] ELSE string_split(regexp_replace(line, '(::)+$', ''), '::') END AS tok
  FROM own_rating_lines
), f AS (
  SELECT line_no, len(tok) AS n, trim(tok[1]) AS u, trim(tok[2]) AS m, trim(tok[3]) AS r, trim(tok[4]) AS s FROM t
)
SELECT line_no, CAST(u AS INTEGER) AS user_id, CAST(m AS INTEGER) AS movie_id,
       CAST(r AS FLOAT) AS rating, CAST(s AS BIGINT) AS ts
FROM f
WHERE n >= 4
  AND regexp_full_match(u, '[+-]?[0-9]+') AND TRY_CAST(u AS INTEGER) IS NOT NULL
  AND regexp_full_match(m, '[+-]?[0-9]+') AND TRY_CAST(m AS INTEGER) IS NOT NULL
  AND regexp_full_match(r, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(r AS FLOAT) IS NOT NULL
  AND regexp_full_match(s, '[+-]?[0-9]+') AND TRY_CAST(s AS BIGINT) IS NOT NULL
"""

OWN_RATINGS_QUARANTINE_SQL = r"""
WITH t AS (
  SELECT line_no, line,
         CASE WHEN line = '' THEN [''] ELSE string_split(regexp_replace(line, '(::)+$', ''), '::') END AS tok
  FROM own_rating_lines
), f AS (
  SELECT line_no, line, len(tok) AS n, trim(tok[1]) AS u, trim(tok[2]) AS m, trim(tok[3]) AS r, trim(tok[4]) AS s FROM t
), c AS (
  SELECT line_no, line,
    CASE WHEN n < 4 THEN 'too_few_fields'
         WHEN NOT (regexp_full_match(u, '[+-]?[0-9]+') AND TRY_CAST(u AS INTEGER) IS NOT NULL
                   AND regexp_full_match(m, '[+-]?[0-9]+') AND TRY_CAST(m AS INTEGER) IS NOT NULL) THEN 'bad_id'
         WHEN NOT (regexp_full_match(r, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND TRY_CAST(r AS FLOAT) IS NOT NULL) THEN 'bad_rating'
         WHEN NOT (regexp_full_match(s, '[+-]?[0-9]+') AND TRY_CAST(s AS BIGINT) IS NOT NULL) THEN 'bad_timestamp'
    END AS reason
  FROM f
)
SELECT line_no, line, reason FROM c WHERE reason IS NOT NULL
"""
