"""Generic operators: running sums, ranks, top-k with ties, row folding, splits."""

from __future__ import annotations

from pyspark.sql import functions as F

from sheaf.operators.relational import (
    conform,
    global_rank,
    keyed_split,
    running_sum,
    side_by_side,
    top_k,
    top_k_per_group,
)


def test_running_sum_matches_prefix_sums(spark):
    rows = [(i, (i * 37) % 11 - 5) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, v int").repartition(7)
    got = {r.k: r.running for r in running_sum(df, [F.col("k").asc()], F.col("v").cast("bigint")).collect()}
    total = 0
    for k, v in rows:
        total += v
        assert got[k] == total


def test_global_rank_with_a_hot_value(spark):
    # A third of the rows share one value of the first key; the second key breaks the tie.
    rows = [(7 if i % 3 == 0 else i, i) for i in range(900)]
    df = spark.createDataFrame(rows, "a int, b int")
    ranked = global_rank(df, [F.col("a").asc(), F.col("b").asc()]).collect()
    want = sorted(rows)
    got = sorted(ranked, key=lambda r: r["rank"])
    assert [(r.a, r.b) for r in got] == want
    assert [r["rank"] for r in got] == list(range(1, 901))


def test_top_k_tie_break_and_per_group(spark):
    df = spark.createDataFrame([("x", 3), ("a", 3), ("b", 2), ("c", 3)], "key string, n int")
    got = [(r["rank"], r.key) for r in top_k(df, [F.col("n").desc(), F.col("key").asc()], 3).collect()]
    assert sorted(got) == [(1, "a"), (2, "c"), (3, "x")]
    groups = spark.createDataFrame([(g, i) for g in "pq" for i in range(5)], "g string, v int")
    per = top_k_per_group(groups, ["g"], [F.col("v").desc()], 2).collect()
    assert sorted((r.g, r["rank"], r.v) for r in per) == [("p", 1, 4), ("p", 2, 3), ("q", 1, 4), ("q", 2, 3)]


def test_side_by_side_folds_single_rows(spark):
    a = spark.range(10).agg(F.count(F.lit(1)).alias("n_a"))
    b = spark.range(3).agg(F.sum("id").alias("s_b"))
    c = spark.createDataFrame([], "x int").agg(F.max("x").alias("m_c"))
    row = side_by_side(a, b, c).collect()
    assert len(row) == 1 and tuple(row[0]) == (10, 3, None)


def test_keyed_split_keeps_equal_keys_together(spark):
    df = spark.createDataFrame([(i % 50, i % 7) for i in range(1000)], "u int, m int")
    parts = keyed_split(df, 42, 0.75, ["u", "m"]).groupBy("u", "m").agg(F.countDistinct("part").alias("p"))
    assert parts.where("p > 1").count() == 0


def test_conform_orders_and_casts(spark):
    df = spark.createDataFrame([(1, "x", 2.5)], "a int, b string, c double")
    out = conform(df, "c double, a bigint")
    assert out.columns == ["c", "a"] and dict(out.dtypes)["a"] == "bigint"


def test_running_sum_splits_a_run_of_copies(spark):
    # A third of the rows are exact copies sharing one sort key.
    rows = [(1, 1)] * 300 + [(k, 1) for k in range(2, 602)]
    df = spark.createDataFrame(rows, "k int, v int")
    out = running_sum(df, [F.col("k").asc()], F.col("v").cast("bigint"), "r")
    per_part = out.withColumn("p", F.spark_partition_id()).groupBy("p").count().collect()
    assert max(r["count"] for r in per_part) < 300
    got = sorted(r.r for r in out.collect())
    assert got == list(range(1, 901))


def test_running_sum_output_may_reuse_any_name(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "k int")
    for name in ["_row", "_v", "_pid", "rank"]:
        got = sorted((r.k, r[name]) for r in global_rank(df, [F.col("k").asc()], name).collect())
        assert got == [(1, 1), (2, 2), (3, 3)]


def test_count_by_key_keeps_null_group(spark):
    from sheaf.operators.relational import count_by_key

    # Names made up for this test.
    df = spark.createDataFrame(
        [("oak",), ("elm",), ("elm",), (None,), (None,), ("elm",), ("elm",)], "name string"
    )
    got = {r.name: r.n for r in count_by_key(df, "name").collect()}
    assert got == {"elm": 4, "oak": 1, None: 2}


def test_random_split_labels_every_row_once(spark):
    from sheaf.operators.relational import random_split_labeled

    parts = random_split_labeled(spark.range(20_000), [2, 1, 1], 7, ("a", "b", "c"))
    counts = {r.part: r["count"] for r in parts.groupBy("part").count().collect()}
    assert sum(counts.values()) == 20_000 == parts.select("id").distinct().count()
    assert abs(counts["a"] - 10_000) < 400 and abs(counts["b"] - 5_000) < 400
