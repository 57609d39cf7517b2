"""Integer lines, tallies and product words: invented edge cases and SQL cross-checks."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from oracle import assert_same

from sheaf.functions.text import classic_split
from sheaf.operators import integers as I
from sheaf.operators import records as R
from sheaf.plans import lines as P


def _lines(spark, rows):
    return spark.createDataFrame(list(enumerate(rows)), "line_id bigint, line string")


def test_classic_split_rules(spark):
    df = spark.createDataFrame(
        [("  a b  ",), ("",), ("   ",), ("a",), ("a  b",), (None,)], "line string"
    )
    got = [r[0] for r in df.select(classic_split("line", " ")).collect()]
    assert got == [["", "", "a", "b"], [""], [], ["a"], ["a", "", "b"], None]


def test_classic_split_multichar_separator(spark):
    df = spark.createDataFrame([("a::b:::",), ("1::2::3::4::t: x",), ("::",)], "line string")
    got = [r[0] for r in df.select(classic_split("line", "::")).collect()]
    # Scanning left to right, 'b:::' splits at the first '::' and leaves ':'.
    assert got == [["a", "b", ":"], ["1", "2", "3", "4", "t: x"], []]


def test_int_parse_and_stats_sample_lines(spark):
    lines = _lines(spark, ["1 2 3 3 5", "6 7 8 10 10", "11 12 14 14 15"])
    valid, bad = I.split_int_lines(lines)
    assert bad.count() == 0
    stats = {r.line_id: r for r in I.row_stats(valid).collect()}
    assert (stats[0].row_sum, stats[0].sum_multiples_of_5, stats[0].row_max, stats[0].row_min) == (14, 5, 5, 1)
    assert stats[0].distinct_text == "1 2 3 5"
    assert stats[1].sum_multiples_of_5 == 20 and stats[2].sum_multiples_of_5 == 15
    g = I.global_stats(valid).collect()[0]
    assert tuple(g) == (15, 121, 40, 1, 15, 12)


def test_int_validity_rules(spark):
    # Invented lines, some deliberately malformed.
    lines = _lines(
        spark,
        ["1 2  ", "", " 1", "1  2", "12a", "3.5", "2147483648", "-2147483648 2147483647", "-10 0 7", "   "],
    )
    valid, bad = I.split_int_lines(lines)
    ok = {r.line_id: r["values"] for r in valid.collect()}
    assert ok == {0: [1, 2], 7: [-2147483648, 2147483647], 8: [-10, 0, 7]}
    reasons = {r.line_id: r.reason for r in bad.collect()}
    assert reasons[1] == "bad_token" and reasons[9] == "no_tokens" and reasons[6] == "out_of_range"
    stats = {r.line_id: r for r in I.row_stats(valid).collect()}
    assert stats[7].row_sum == -1 and stats[8].sum_multiples_of_5 == -10
    mult = sorted((r.line_id, r.position, r.value) for r in I.multiples_of(valid).collect())
    assert mult == [(8, 1, -10), (8, 2, 0)]


def test_int_row_sum_passes_32_bits(spark):
    valid, _ = I.split_int_lines(_lines(spark, ["2147483647 2147483647 5"]))
    assert I.row_stats(valid).collect()[0].row_sum == 2 * 2147483647 + 5


def test_int_global_stats_empty(spark):
    valid, _ = I.split_int_lines(_lines(spark, ["x", ""]))
    assert tuple(I.global_stats(valid).collect()[0]) == (0, None, None, None, None, 0)


def test_tally_parsing(spark):
    # Invented records, some deliberately malformed.
    rows = [
        "a;Night Owl;3", "b;night owl; +4 ", "c;Night Owl ;n/a", "", ";;;", "d;Ünïcode", "e;x;5;extra",
        "f;;-2",
    ]
    valid, bad = R.split_tally_lines(_lines(spark, rows))
    got = {r.line_id: (r.code, r.name, r["count"]) for r in valid.collect()}
    assert got[0] == ("a", "Night Owl", 3)
    assert got[1] == ("b", "night owl", 4)
    assert got[3] == ("", None, None)
    assert got[4] == (None, None, None)
    assert got[5] == ("d", "Ünïcode", None)
    assert got[6] == ("e", "x", 5)
    assert got[7] == ("f", "", -2)
    assert [r.line_id for r in bad.collect()] == [2]
    by_name = {r.name: (r.n, r.total) for r in R.tally_by_name(valid).collect()}
    assert by_name["Night Owl"] == (1, 3) and by_name[None] == (2, None) and by_name[""] == (1, -2)


def test_word_count_keeps_empty_tokens(spark):
    wc = {r.word: r.n for r in R.word_count(_lines(spark, ["  a b  ", "", "Mug mug;", "   "])).collect()}
    assert wc == {"": 3, "a": 1, "b": 1, "Mug": 1, "mug;": 1}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_line_queries_match_sql(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    assert_same(P.int_row_stats(spark, root), root, I.INT_ROW_STATS_SQL, ["int_lines"])
    assert_same(P.int_global_stats(spark, root), root, I.INT_GLOBAL_STATS_SQL, ["int_lines"])
    assert_same(P.int_distinct_values(spark, root), root, I.INT_DISTINCT_VALUES_SQL, ["int_lines"])
    assert_same(P.int_flatten(spark, root), root, I.INT_FLATTEN_SQL, ["int_lines"])
    assert_same(P.int_multiples_of_five(spark, root), root, I.INT_MULTIPLES_OF_FIVE_SQL, ["int_lines"])
    assert_same(P.tally_lines_parse(spark, root), root, R.TALLY_LINES_PARSE_SQL, ["tally_lines"])
    assert_same(P.tally_by_name(spark, root), root, R.TALLY_BY_NAME_SQL, ["tally_lines"])
    assert_same(P.product_tokens(spark, root), root, R.PRODUCT_TOKENS_SQL, ["product_lines"])
    assert_same(P.product_word_count(spark, root), root, R.PRODUCT_WORD_COUNT_SQL, ["product_lines"])
    assert_same(P.int_lines_parse(spark, root), root, I.INT_LINES_PARSE_SQL, ["int_lines"])
    assert_same(P.int_lines_quarantine(spark, root), root, I.INT_LINES_QUARANTINE_SQL, ["int_lines"])
    assert_same(P.tally_lines_quarantine(spark, root), root, R.TALLY_LINES_QUARANTINE_SQL, ["tally_lines"])


def test_positional_reader_and_conform(spark, scratch):
    from sheaf.operators.relational import conform
    from sheaf.sources.delimited import read_delimited

    path = f"{scratch}/keyed.txt"
    with open(path, "w", encoding="utf-8") as fh:
        # Records made up for this test: one bad number, one short line.
        fh.write("k7;red barn;61\nk8;mill pond; 5 \nk8;mill pond;x\nk9;old oak\n")
    valid, bad = read_delimited(spark, path, "id string, name string, visits int", sep=";")
    got = sorted((r.id, r.name, r.visits) for r in valid.collect())
    assert got == [("k7", "red barn", 61), ("k8", "mill pond", 5), ("k9", "old oak", None)]
    assert [r.line for r in bad.collect()] == ["k8;mill pond;x"]
    shaped = conform(valid, "visits bigint, name string")
    assert shaped.columns == ["visits", "name"] and dict(shaped.dtypes)["visits"] == "bigint"


def test_numbers_are_checked_to_their_last_character(spark):
    from sheaf.functions.ints import strict_value

    texts = ["2", " +2 ", "2\r", "2\n", "5d", "", "9999999999"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    got = rows.select(strict_value(F.col("t"), "int"), strict_value(F.col("t"), "double")).collect()
    assert [r[0] for r in got] == [2, 2, None, None, None, None, None]
    assert [r[1] for r in got] == [2.0, 2.0, None, None, None, None, 9999999999.0]
