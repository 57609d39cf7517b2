"""File readers: text lines, header CSV (typed with quarantine), JSON Lines.

Readers take paths and schemas as arguments.  Declared schemas avoid the
extra inference pass over the input; where a schema is inferred it is
because the caller asks for it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sheaf.functions.ints import strict_value


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line, column ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_json_lines(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON Lines with a declared (possibly nested) schema; an absent key is NULL.

    Timestamps are parsed as ISO-8601 text with any fraction and offset.  Without a
    schema, fields and types come from all records, in one more pass, and text stays text.
    """
    reader = spark.read.option("mode", "PERMISSIVE")
    return (reader.schema(schema) if schema else reader).json(path)


def describe_fields(df: DataFrame) -> DataFrame:
    """``path, type, n_present`` of every field of ``df``, those inside objects too.

    ``n_present`` counts the rows in which the field is not NULL.
    """

    def walk(fields: StructType, above: tuple[str, ...] = ()) -> Iterator[tuple[tuple[str, ...], str]]:
        for field in fields:
            nested = isinstance(field.dataType, StructType)
            yield (*above, field.name), "struct" if nested else field.dataType.simpleString()
            if nested:
                yield from walk(field.dataType, (*above, field.name))

    found = list(walk(df.schema))
    if not found:
        return df.sparkSession.createDataFrame([], "path string, type string, n_present bigint")
    quoted = [".".join("`" + name.replace("`", "``") + "`" for name in path) for path, _ in found]
    counts = df.agg(*[F.count(F.col(q)).alias(f"c{i}") for i, q in enumerate(quoted)])
    rows = [
        F.struct(F.lit(".".join(path)).alias("path"), F.lit(kind).alias("type"), F.col(f"c{i}").alias("n_present"))
        for i, (path, kind) in enumerate(found)
    ]
    return counts.select(F.inline(F.array(*rows)))


def read_text_csv(spark: SparkSession, path: str, sep: str = ";", quoted: bool = False) -> DataFrame:
    """Header CSV with every field read as text; an empty field is NULL.

    By default no quoting or escaping is applied, so text keeps its quotes and spaces.
    With ``quoted``, a field in double quotes may hold the separator, line breaks and
    doubled quotes; each file is then read by one task.
    """
    mark = '"' if quoted else "\u0000"
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", mark)
        .option("escape", mark)
        .option("multiLine", quoted)
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("inferSchema", False)
        .option("enforceSchema", False)
        .csv(path)
    )


def wall_clock(pattern: str) -> Callable[[Column], Column]:
    """A parser of text in ``pattern`` to ``timestamp_ntz``; NULL when malformed or impossible.

    The pattern holds ``yyyy``, ``MM``, ``dd``, ``HH`` and ``mm``, each once, with
    other characters between them, such as ``MM/dd/yyyy HH:mm``.  One pattern check,
    then the fields are cut at their fixed places and rebuilt as a wall-clock time,
    so no session time zone is involved.
    """
    parts = ("yyyy", "MM", "dd", "HH", "mm")
    if any(pattern.count(part) != 1 for part in parts):
        raise ValueError(f"a time pattern needs each of {', '.join(parts)} once: {pattern!r}")
    digits = re.sub("yyyy|MM|dd|HH|mm", lambda m: f"[0-9]{{{len(m[0])}}}", re.escape(pattern))

    def parse(c: Column) -> Column:
        fields = [F.substring(c, pattern.index(part) + 1, len(part)).try_cast("int") for part in parts]
        return F.when(c.rlike(rf"^{digits}\z"), F.try_make_timestamp_ntz(*fields, F.lit(0)))

    return parse


day_first_timestamp = wall_clock("dd.MM.yyyy HH:mm")


def type_text_columns(
    df: DataFrame,
    types: Mapping[str, str],
    parsers: Mapping[str, Callable[[Column], Column]] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Cast text columns to ``types`` or through ``parsers``; returns ``(typed, quarantine)``.

    A row is quarantined when a present (non-NULL) field fails its type; the
    quarantine keeps the original text of the row.  Bad numbers
    become NULL, as do texts that a parser rejects, so a bad value never fails the job.
    """
    parsers = parsers or {}
    typed_cols = {}
    for name in df.columns:
        src = F.col(name)
        if name in parsers:
            typed_cols[name] = parsers[name](src)
        elif name in types:
            typed_cols[name] = strict_value(src, types[name])
        else:
            typed_cols[name] = src
    failed = F.lit(False)
    for name, expr in typed_cols.items():
        if name in types or name in parsers:
            failed = failed | (F.col(name).isNotNull() & expr.isNull())
    tagged = df.withColumn("_bad", failed)
    typed = tagged.where(~F.col("_bad")).select(*[typed_cols[n].alias(n) for n in df.columns])
    quarantine = tagged.where(F.col("_bad")).drop("_bad")
    return typed, quarantine


def infer_csv_schema(spark: SparkSession, path: str, sep: str = ",", sampling_ratio: float = 1.0) -> StructType:
    """Column types of a header CSV inferred from its well-formed lines.

    A column is ``int``, ``bigint`` or ``double`` if all its values are, and text
    otherwise.  Lines with another number of fields than the header have no say.
    One extra pass over the input (or over a sample of it with ``sampling_ratio``
    < 1, cheaper but it may miss a rare wider value).
    """
    names = spark.read.option("header", True).option("sep", sep).csv(path).columns
    text = StructType([StructField(name, StringType()) for name in names])
    rows = read_csv_keeping_bad_lines(spark, path, text, sep, "_bad_line")
    rows = rows.sample(sampling_ratio, seed=1) if sampling_ratio < 1 else rows
    kinds = ("int", "bigint", "double")

    def fits(name: str, kind: str) -> Column:
        good = strict_value(F.col(f"`{name}`"), kind).isNotNull() | F.col(f"`{name}`").isNull()
        return F.bool_and(F.when(F.col("_bad_line").isNull(), good))

    found = rows.agg(*[F.array(*[fits(name, kind) for kind in kinds]) for name in names]).first()
    types = [next((kind for kind, ok in zip(kinds, flags, strict=True) if ok), "string") for flags in found]
    return StructType([StructField(name, StructType.fromDDL(f"c {kind}")[0].dataType) for name, kind in zip(names, types, strict=True)])


def read_csv_keeping_bad_lines(
    spark: SparkSession, path: str, schema: StructType, sep: str = ",", bad_col: str = "_corrupt_record"
) -> DataFrame:
    """Header CSV parsed with ``schema``; a line that does not fit (such as a wrong
    field count) keeps its raw text in ``bad_col``, which is NULL for good lines."""
    with_bad = StructType(list(schema.fields) + [StructType([]).add(bad_col, "string").fields[0]])
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("nullValue", "")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", bad_col)
        .schema(with_bad)
        .csv(path)
    )


def split_bad_lines(raw: DataFrame, bad_col: str = "_corrupt_record") -> tuple[DataFrame, DataFrame]:
    """``(table, quarantine)`` from a parse made by ``read_csv_keeping_bad_lines``.

    Spark refuses a query on the raw file that needs only the bad-line
    column, so ``raw`` must be persisted (or written) before both parts are used.
    """
    table = raw.where(F.col(bad_col).isNull()).drop(bad_col)
    quarantine = raw.where(F.col(bad_col).isNotNull()).select(F.col(bad_col).alias("line"))
    return table, quarantine


def read_inferred_csv(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    quarantine_col: str = "_corrupt_record",
    sampling_ratio: float = 1.0,
) -> tuple[DataFrame, DataFrame]:
    """Header CSV with inferred column types; returns ``(table, quarantine)``.

    The parse is persisted (memory, spilling to disk) so both parts can be
    used; the quarantine holds the raw text of lines whose field count
    differs from the header's.
    """
    schema = infer_csv_schema(spark, path, sep, sampling_ratio)
    raw = read_csv_keeping_bad_lines(spark, path, schema, sep, quarantine_col)
    return split_bad_lines(raw.persist(StorageLevel.MEMORY_AND_DISK), quarantine_col)
