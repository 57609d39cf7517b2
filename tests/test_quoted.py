"""Quoted CSV split over many tasks, and types settled over all records; the fields are made up for the tests."""

from __future__ import annotations

import csv
import random

import pytest

from sheaf.sources import quoted


@pytest.fixture(scope="module")
def table():
    rng = random.Random(2)
    parts = ["a", "é", "🙂", ",", '"', "\n", "\r\n", "\\", " ", "word ", "\n\n", '""']
    rows = [[str(i), "".join(rng.choices(parts, k=rng.randint(0, 30))), rng.choice(["x", ""])] for i in range(400)]
    return [*rows, ["400", "line\n" * 900, "long"], ["401", '"\n",' * 50, "y"]]


@pytest.mark.parametrize("block", [97, 1000, 1 << 27])
def test_records_do_not_depend_on_blocks(spark, scratch, table, block):
    for name, rows in (("a", table[:150]), ("b", table[150:]), ("c", [])):
        with open(f"{scratch}/{name}.csv", "w", newline="", encoding="utf-8") as f:
            csv.writer(f, lineterminator="\n").writerows([["id", "text", "last one"], *rows])
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(name) for name in names]
    try:
        for name in names:
            spark.conf.set(name, str(block))
        read = quoted.read_quoted_csv(spark, scratch)
        found = sorted(read.collect(), key=lambda r: int(r.id))
        assert read.columns == ["id", "text", "last one"]
    finally:
        for name, value in zip(names, before, strict=True):
            spark.conf.set(name, value)
    assert [[value or "" for value in row] for row in found] == table


def test_types_are_the_narrowest_that_all_fields_fit(spark):
    columns = {
        "int": (["1", "+2", None], "int"),
        "wide": (["1", "2147483648", "-3"], "bigint"),
        "number": (["1", "2.5e3", "9999999999999999999"], "double"),
        "endless": (["1", "1e999", None], "string"),
        "spaced": (["1", " 2", None], "string"),
        "day": (["2024-02-29", None, "2023-01-01"], "date"),
        "no day": (["2023-02-29", None, "2023-01-01"], "string"),
        "time": (["2024-02-29", "2024-02-29 23:59:59", None], "timestamp_ntz"),
        "truth": (["true", "FALSE", "False"], "boolean"),
        "mixed": (["true", "1", None], "string"),
        "none": ([None] * 3, "string"),
    }
    rows = list(zip(*(values for values, _ in columns.values()), strict=True))
    df = spark.createDataFrame(rows, ", ".join(f"`{name}` string" for name in columns)).repartition(3)
    kinds = quoted.settle_types(df)
    assert kinds == {name: kind for name, (_, kind) in columns.items()}
    values = df.select([quoted.typed(df[f"`{name}`"], kind).alias(name) for name, kind in kinds.items()])
    described = {r.name: (r.type, r.n_present, r.n_distinct) for r in quoted.describe_columns(values).collect()}
    assert described["time"] == ("timestamp", 2, 2) and described["truth"] == ("boolean", 3, 2) and described["none"] == ("string", 0, 0)
