"""Headerless delimited text: fields by position, typed, with quarantine."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sheaf.functions.ints import strict_value
from sheaf.functions.text import classic_split
from sheaf.sources.files import read_lines


def typed_field(tok: Column, dtype: str) -> tuple[Column, Column]:
    """``(value, ok)`` for one optional text field.

    Text stays exactly as written.  A number may have surrounding spaces and a
    sign and must fit its type; ``ok`` is true when the field is absent or
    valid, so only a present, bad value fails.
    """
    if dtype == "string":
        return tok, F.lit(True)
    value = strict_value(tok, dtype)
    return value, tok.isNull() | value.isNotNull()


def parse_positional(
    lines: DataFrame,
    fields: Sequence[tuple[str, str]],
    sep: str = ";",
    line: str = "line",
    keep: Sequence[str] = (),
    min_fields: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Split each line on ``sep`` (classic rule) and type the fields by position.

    ``fields`` lists ``(name, type)`` for positions 1, 2, ...; missing fields
    are NULL and extra fields are ignored.  Returns ``(valid, quarantine)``:
    a line goes to quarantine when it has fewer than ``min_fields`` fields or a
    present field fails its type.  Columns in ``keep`` are carried through.
    """
    tok = classic_split(F.col(line), sep)
    values, oks = [], []
    for i, (name, dtype) in enumerate(fields):
        value, ok = typed_field(F.get(tok, i), dtype)
        values.append(value.alias(name))
        oks.append(ok)
    all_ok = F.size(tok) >= min_fields
    for ok in oks:
        all_ok = all_ok & ok
    parsed = lines.select(*keep, F.col(line), *values, all_ok.alias("_ok"))
    names = [n for n, _ in fields]
    return (
        parsed.where(F.col("_ok")).select(*keep, *names),
        parsed.where(~F.col("_ok")).select(*keep, line),
    )


def read_delimited(
    spark: SparkSession, path: str, fields: Sequence[tuple[str, str]] | StructType | str, sep: str = ";"
) -> tuple[DataFrame, DataFrame]:
    """Read a headerless text file of ``sep``-separated records by position.

    ``fields`` is a list of ``(name, type)``, a ``StructType`` or a DDL string.
    Returns ``(valid, quarantine)`` as in ``parse_positional``.
    """
    if isinstance(fields, str):
        fields = StructType.fromDDL(fields)
    if isinstance(fields, StructType):
        fields = [(f.name, f.dataType.simpleString()) for f in fields.fields]
    return parse_positional(read_lines(spark, path), fields, sep=sep)
