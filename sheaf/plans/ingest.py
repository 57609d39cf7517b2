"""Ingest jobs: typed tables from exported text files, with quarantines.

* retail lines: ``;`` CSV with header, every field read as text then typed;
* measurements: ``,`` CSV with header and inferred types;
* posts: JSON Lines with the declared nested schema;
* ratings and catalog: ``::`` text lines;
* untyped exports: quoted CSV whose column types are settled over all records;
* till lines: quoted ``;`` CSV, bound by name to a record type with a time pattern.

Each ``run_*`` function reads a path, writes the table (and its quarantine)
under ``out`` and returns the written table.

    python -m sheaf.plans.ingest retail --input <csv folder> --out <folder>
"""

from __future__ import annotations

import argparse

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sheaf.operators import posts as O
from sheaf.operators import ratings as RT
from sheaf.operators.relational import conform
from sheaf.sources.quoted import describe_columns, read_quoted_csv, settle_types, typed
from sheaf.sources.files import (
    day_first_timestamp,
    describe_fields,
    infer_csv_schema,
    read_csv_keeping_bad_lines,
    read_inferred_csv,
    split_bad_lines,
    read_json_lines,
    read_lines,
    read_text_csv,
    type_text_columns,
    wall_clock,
)

TILL_RECORD = "receipt_no bigint, sold_at timestamp_ntz, item_code string, item_name string, quantity int"
TILL_TIME = "MM/dd/yyyy HH:mm"
RETAIL_TYPES = {"quantity": "int", "unit_price": "double", "customer_id": "bigint"}


def _write(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def type_retail_lines(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed invoice lines and the rows whose present fields fail their types."""
    return type_text_columns(raw, RETAIL_TYPES, {"invoice_date": day_first_timestamp})


def read_retail_lines(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Typed invoice lines and quarantined rows from a ';' CSV export with header."""
    return type_retail_lines(read_text_csv(spark, path, sep=";"))


def write_both(spark: SparkSession, raw: DataFrame, split, out: str, name: str) -> DataFrame:
    """Write the quarantine and the table from one parse of ``raw``.

    The raw rows are persisted (memory, spilling to disk) for the two writes,
    so the input is read and split once; lost blocks are recomputed.
    """
    raw = raw.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good, bad = split(raw)
        bad.write.mode("overwrite").parquet(f"{out}/quarantine")
        good.write.mode("overwrite").parquet(f"{out}/{name}")
    finally:
        raw.unpersist()
    return spark.read.parquet(f"{out}/{name}")


def run_retail_ingest(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Write ``retail_lines`` and ``quarantine`` under ``out`` from one read of the export."""
    return write_both(spark, read_text_csv(spark, path, sep=";"), type_retail_lines, out, "retail_lines")


def read_measurements(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Measurements with inferred types (the id widened to bigint) and malformed lines."""
    table, bad = read_inferred_csv(spark, path, sep=",")
    return table.withColumn("record_id", F.col("record_id").cast("bigint")), bad


def _split_measurements(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    table, bad = split_bad_lines(raw)
    return table.withColumn("record_id", F.col("record_id").cast("bigint")), bad


def run_measurements_ingest(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Write ``measurements`` (inferred types) and ``quarantine`` (wrong field counts) under ``out``."""
    raw = read_csv_keeping_bad_lines(spark, path, infer_csv_schema(spark, path, ","), ",")
    return write_both(spark, raw, _split_measurements, out, "measurements")


def run_posts_ingest(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Write ``posts`` under ``out`` from JSON Lines read with the declared nested schema."""
    return _write(spark, read_json_lines(spark, path, O.POSTS_SCHEMA), f"{out}/posts")


def run_rating_lines_parse(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Write typed ``ratings`` and malformed lines (``quarantine``) from '::' text lines."""
    return write_both(spark, read_lines(spark, path), RT.split_rating_lines, out, "ratings")


def run_catalog_parse(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Write ``movies`` (id, title) and lines without a valid id (``quarantine``) from '::' text."""
    return write_both(spark, read_lines(spark, path), RT.split_catalog_lines, out, "movies")


def bind_record(raw: DataFrame, record: str, time_pattern: str) -> tuple[DataFrame, DataFrame]:
    """Text columns of ``raw`` as the ``record`` type (DDL), and the rows that do not fit it.

    Columns are matched by name: others are left out, and a missing one is an error.
    Empty text is NULL; times must be written in ``time_pattern``.
    """
    schema = StructType.fromDDL(record)
    named = raw.select([F.nullif(F.col(name), F.lit("")).alias(name) for name in schema.names])
    kinds = {field.name: field.dataType.simpleString() for field in schema}
    times = {name: wall_clock(time_pattern) for name, kind in kinds.items() if kind == "timestamp_ntz"}
    typed, bad = type_text_columns(named, {n: k for n, k in kinds.items() if n not in times and k != "string"}, times)
    return conform(typed, schema), bad


def run_till_ingest(spark: SparkSession, path: str, out: str, record: str = TILL_RECORD, time_pattern: str = TILL_TIME) -> DataFrame:
    """Write ``till_lines`` of the ``record`` type and ``quarantine`` under ``out`` from a quoted ';' CSV export."""
    raw = read_quoted_csv(spark, path, sep=";")
    return write_both(spark, raw, lambda rows: bind_record(rows, record, time_pattern), out, "till_lines")


def run_untyped_ingest(spark: SparkSession, path: str, out: str, sep: str = ",") -> DataFrame:
    """Write ``table`` under ``out`` from quoted CSV files that declare no types, and return a description of its columns.

    Each column gets the narrowest type that all its fields in all files fit.
    """
    raw = read_quoted_csv(spark, path, sep).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        kinds = settle_types(raw)
        table = raw.select([typed(F.col(f"`{name}`"), kind).alias(name) for name, kind in kinds.items()])
        return describe_columns(_write(spark, table, f"{out}/table"))
    finally:
        raw.unpersist()


def discover_fields(spark: SparkSession, path: str) -> DataFrame:
    """The fields of a JSON Lines file without a known schema, with type and number of records that hold each."""
    return describe_fields(read_json_lines(spark, path))


JOBS = {
    "untyped": run_untyped_ingest,
    "till": run_till_ingest,
    "retail": run_retail_ingest,
    "measurements": run_measurements_ingest,
    "posts": run_posts_ingest,
    "ratings": run_rating_lines_parse,
    "catalog": run_catalog_parse,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("kind", choices=sorted(JOBS))
    parser.add_argument("--input", required=True)
    parser.add_argument("--out", required=True)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"ingest-{args.kind}").getOrCreate()
    JOBS[args.kind](spark, args.input, args.out).show(20, truncate=False)


if __name__ == "__main__":
    main()
