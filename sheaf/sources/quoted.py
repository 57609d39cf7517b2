"""Quoted CSV read by many tasks, and column types settled over all records.

A line break inside quotes belongs to its field, so a task that starts in the middle of
a file cannot tell where records begin.  But the quotes before it can: after an odd
number of them it starts inside a field.  So the quotes of each block are counted first,
and added up along each file.  Then every task puts its own records together, and the
few that cross blocks are joined from their pieces.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheaf.functions.ints import FLOAT_TOKEN, SIGNED_INT_TOKEN

_PIECES = "file string, block bigint, piece int, header boolean, record string"
_WHOLE, _END, _START = 0, 1, 2

_DAY = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
# Types from narrow to wide, with how a value of each is written.
TYPE_PATTERNS = {
    "int": SIGNED_INT_TOKEN,
    "bigint": SIGNED_INT_TOKEN,
    "double": FLOAT_TOKEN,
    "date": rf"^{_DAY}\z",
    "timestamp_ntz": rf"^{_DAY}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?\z",
    "boolean": r"(?i)^(true|false)\z",
}


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole records, and the pieces of those that began before a block or go on after it."""
    place, waiting, is_open, kind, header = None, [], False, _WHOLE, False
    rows: list[tuple] = []

    def close(piece: int) -> None:
        nonlocal header
        rows.append((*place, piece, header and piece != _END, "\n".join(waiting)))
        header = header and piece == _END
        waiting.clear()

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        types = (pa.string(), pa.int64(), pa.int32(), pa.bool_(), pa.string())
        columns = zip(*rows, strict=True) if rows else [()] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["file", "block", "piece", "header", "record"])

    for batch in batches:
        lines = zip(*(batch.column(c).to_pylist() for c in ("file", "block", "inside", "line")), strict=True)
        for file, block, inside, line in lines:
            if place != (file, block):
                if waiting:
                    close(_START if kind == _WHOLE else _END)
                place, is_open, header = (file, block), inside, block == 0
                kind = _END if inside else _WHOLE
            waiting.append(line)
            is_open ^= line.count('"') % 2 == 1
            if not is_open:
                close(kind)
                kind = _WHOLE
        yield as_batch(rows)
        rows.clear()
    if waiting:
        close(_START if kind == _WHOLE else _END)
        yield as_batch(rows)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """``record, header`` of every record of the quoted text files under ``path``, line breaks kept.

    ``header`` marks the first record of each file.  Quotes may only stand around a
    field, and doubled inside it.  The last record may lack its closing quote.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    lines = lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))
    n_quotes = F.char_length("line") - F.char_length(F.replace("line", F.lit('"')))
    along = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.sum(n_quotes).alias("n"))
    # One row for each block of input, some 100 MB, is small enough to go to every task.
    starts = blocks.select("file", "block", (F.coalesce(F.sum("n").over(along), F.lit(0)) % 2 == 1).alias("inside"))
    pieces = lines.join(F.broadcast(starts), ["file", "block"]).select("file", "block", "inside", "line").mapInArrow(_pieces, _PIECES)
    crossing = pieces.where(F.col("piece") != _WHOLE)
    order = Window.partitionBy("file").orderBy("block", "piece")
    crossing = crossing.withColumn("number", F.sum((F.col("piece") == _START).cast("int")).over(order))
    joined = crossing.groupBy("file", "number").agg(
        F.array_sort(F.collect_list(F.struct("block", "piece", "record"))).alias("parts"), F.bool_or("header").alias("header")
    )
    whole = pieces.where(F.col("piece") == _WHOLE).select("record", "header")
    return whole.unionByName(joined.select(F.array_join("parts.record", "\n").alias("record"), "header"))


def read_quoted_csv(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Header CSV with every field read as text, kept exactly; an empty field is NULL.

    A field in double quotes may hold the separator, line breaks and doubled quotes.
    All files have the same columns in the same order.
    """
    names = spark.read.options(header=True, sep=sep, quote='"', escape='"').csv(path).columns
    spaces = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    options = {"sep": sep, "quote": '"', "escape": '"', "nullValue": "", "emptyValue": "", **spaces}
    schema = ", ".join(f"c{i} string" for i in range(len(names)))
    records = read_records(spark, path).where("not header and record <> ''")
    fields = records.select(F.from_csv("record", F.lit(schema), options).alias("f"))
    return fields.select([F.nullif(F.col(f"f.c{i}"), F.lit("")).alias(name) for i, name in enumerate(names)])


def typed(text: Column, kind: str) -> Column:
    """``text`` as a value of ``kind``; NULL unless all of it is written as one and fits."""
    if kind == "string":
        return text
    value = text.try_cast(kind)
    written = text.rlike(TYPE_PATTERNS[kind])
    return F.when(written & (F.abs(value) < float("inf")) if kind == "double" else written, value)


def settle_types(df: DataFrame) -> dict[str, str]:
    """The narrowest type that all non-NULL fields of each text column fit, in one pass over ``df``.

    Every task keeps the types that still fit its records, and what all have in common
    is left in the end.  A column without fields, or with fields of no common type, is ``string``.
    """
    names = [f"`{name.replace('`', '``')}`" for name in df.columns]

    def fit(name: str) -> Column:
        column = F.col(name)
        return F.array(F.count(column) == 0, *[F.bool_and(column.isNull() | typed(column, kind).isNotNull()) for kind in TYPE_PATTERNS])

    found = df.agg(*[fit(name).alias(f"c{i}") for i, name in enumerate(names)]).first()
    kinds = {}
    for name, (absent, *fits) in zip(df.columns, found, strict=True):
        kinds[name] = "string" if absent else next((kind for kind, ok in zip(TYPE_PATTERNS, fits, strict=True) if ok), "string")
    return kinds


def describe_columns(df: DataFrame) -> DataFrame:
    """``position, name, type, n_present, n_distinct`` of every column of ``df``, positions from 1."""
    cells = []
    for i, field in enumerate(df.schema, 1):
        column = F.col(f"`{field.name.replace('`', '``')}`")
        value = column + 0.0 if field.dataType.simpleString() == "double" else column  # one zero, not two
        cells.append(F.struct(F.lit(i).alias("position"), F.sha2(value.cast("string"), 256).alias("value")))
    values = df.select(F.inline(F.array(*cells))).groupBy("position", "value").agg(F.count("value").alias("n"))
    counts = values.groupBy("position").agg(F.sum("n").alias("n_present"), F.count("value").alias("n_distinct"))
    kinds = [(i, f.name, f.dataType.simpleString().replace("timestamp_ntz", "timestamp")) for i, f in enumerate(df.schema, 1)]
    named = df.sparkSession.createDataFrame(kinds, "position int, name string, type string")
    return named.join(counts, "position", "left").fillna(0, ["n_present", "n_distinct"])
