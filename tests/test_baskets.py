"""Basket mining against brute-force counts on small invented invoices."""

from __future__ import annotations

import itertools
import math
import os
import random

import pytest
from oracle import assert_same

from sheaf.operators import baskets as B
from sheaf.operators.relational import global_rank
from sheaf.plans import baskets as P


def _lines(spark, pairs):
    return spark.createDataFrame(pairs, "invoice_no string, stock_code string")


def _brute_itemsets(baskets: dict[str, set], min_support: float):
    n = len(baskets)
    need = math.ceil(min_support * n)
    items = sorted(set().union(*baskets.values()))
    out = {}
    for size in range(1, len(items) + 1):
        found = False
        for combo in itertools.combinations(items, size):
            f = sum(1 for b in baskets.values() if set(combo) <= b)
            if f >= need:
                out[combo] = f
                found = True
        if not found:
            break
    return out, n


# Invoices made up for the tests: repeated codes, case and space variants, a cancellation.
INVOICES = {
    "536365": ["A", "B", "C", "A"],
    "536366": ["A", "B", "C"],
    "536367": ["A", "B"],
    "536368": ["B", "C", "D"],
    "C536369": ["A", "D"],
    "536370": ["E"],
    "536371": ["A", "B", "C", "D"],
    "536372": ["a", "A "],
}


def _invoice_lines(spark):
    rows = [(inv, code) for inv, codes in INVOICES.items() for code in codes]
    rows.append(("536370", None))
    return _lines(spark, rows)


def test_baskets_sorted_distinct(spark):
    got = {r.invoice_no: r["items"] for r in B.build_baskets(_invoice_lines(spark)).collect()}
    assert got["536365"] == ["A", "B", "C"]
    assert got["536370"] == ["E"]
    assert got["536372"] == ["A ", "a"]


@pytest.mark.parametrize("support", [0.25, 0.5])
def test_itemsets_and_rules_match_brute_force(spark, support):
    baskets_df = B.build_baskets(_invoice_lines(spark))
    patterns = B.mine_itemsets(baskets_df, min_support=support, min_confidence=0.0)
    got = {tuple(r["items"]): r.freq for r in patterns.itemsets.collect()}
    sets = {k: set(v) for k, v in INVOICES.items()}
    want, n = _brute_itemsets(sets, support)
    assert got == want
    assert any(len(k) == 3 for k in want) or support == 0.5
    rules = {(tuple(r.antecedent), r.consequent[0]): r for r in B.association_rules(patterns).collect()}
    expected = {}
    for combo, f in want.items():
        if len(combo) < 2:
            continue
        for c in combo:
            ante = tuple(x for x in combo if x != c)
            conf = f / want[ante]
            expected[(ante, c)] = (conf, conf / (want[(c,)] / n), f / n)
    assert set(rules) == set(expected)
    for key, (conf, lift, sup) in expected.items():
        r = rules[key]
        assert r.confidence == pytest.approx(conf) and r.lift == pytest.approx(lift)
        assert r.support == pytest.approx(sup)


def test_support_exactly_at_threshold(spark):
    # 4 baskets, support 0.5 -> need 2; {X, Y} is in exactly 2.
    lines = _lines(spark, [("1", "X"), ("1", "Y"), ("2", "X"), ("2", "Y"), ("3", "X"), ("4", "Z")])
    patterns = B.mine_itemsets(B.build_baskets(lines), min_support=0.5, min_confidence=0.0)
    got = {tuple(r["items"]): r.freq for r in patterns.itemsets.collect()}
    assert got == {("X",): 3, ("Y",): 2, ("X", "Y"): 2}


def test_completion_matches_brute_force(spark):
    baskets_df = B.build_baskets(_invoice_lines(spark))
    patterns = B.mine_itemsets(baskets_df, min_support=0.25, min_confidence=0.5)
    rules = B.association_rules(patterns)
    rule_list = [(set(r.antecedent), r.consequent[0]) for r in rules.collect()]
    got = {r.invoice_no: r.prediction for r in B.complete_baskets(baskets_df, rules).collect()}
    for inv, codes in INVOICES.items():
        items = set(c for c in codes)
        want = sorted({c for a, c in rule_list if a <= items} - items)
        assert got[inv] == want, inv
    assert got["536370"] == []


def test_rules_ranked_by_confidence(spark):
    baskets_df = B.build_baskets(_invoice_lines(spark))
    rules = B.association_rules(B.mine_itemsets(baskets_df, 0.25, 0.0))
    ranked = B.rules_by_confidence(rules).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1))
    keys = [(r.confidence, r.antecedent, r.consequent) for r in ranked]
    assert keys == sorted(keys)


def test_global_rank_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).selectExpr("id", "(id * 7919) % 1000 AS k")
    from pyspark.sql import functions as F

    ranked = global_rank(df, [F.col("k").desc(), F.col("id").asc()]).collect()
    by_rank = sorted(ranked, key=lambda r: r["rank"])
    assert [r["rank"] for r in by_rank] == list(range(1, 1001))
    assert [r.k for r in by_rank] == sorted((r.k for r in ranked), reverse=True)


def test_first_baskets_by_code_point(spark):
    lines = _lines(spark, [(f"{i:03d}", "X") for i in range(20)] + [("C001", "Y"), ("a", "Z")])
    first = B.first_baskets(B.build_baskets(lines), 20)
    got = sorted(r.invoice_no for r in first.collect())
    assert got == [f"{i:03d}" for i in range(20)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_baskets_match_sql(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    assert_same(P.invoice_baskets(spark, root), root, B.INVOICE_BASKETS_SQL, ["retail_lines"])


def _planted_retail(spark, scratch):
    """Invented invoice lines where some code pairs and a triple pass 2% of invoices."""
    import random

    rng = random.Random(7)
    rows = []
    for i in range(300):
        inv = f"{'C' if i % 37 == 0 else ''}{536000 + i}"
        codes = set()
        if rng.random() < 0.3:
            codes |= {"85123A", "71053", "84406B"}
        if rng.random() < 0.2:
            codes |= {"22633", "22632"}
        if rng.random() < 0.5:
            codes.add("POST")
        codes |= {f"{rng.randint(10000, 10200)}" for _ in range(rng.randint(1, 6))}
        for c in sorted(codes):
            rows.append((inv, c, "d", 1, "01.12.2025 08:26", 1.0, None, "UK"))
            if rng.random() < 0.05:
                rows.append((inv, c, "d", 1, "01.12.2025 08:26", 1.0, None, "UK"))
    schema = ("invoice_no string, stock_code string, description string, quantity int, "
              "invoice_date string, unit_price double, customer_id bigint, country string")
    path = f"{scratch}/planted"
    spark.createDataFrame(rows, schema).write.parquet(f"{path}/retail_lines.parquet")
    return path


def test_basket_queries_match_sql_on_planted_pairs(spark, scratch):
    root = _planted_retail(spark, scratch)
    t = ["retail_lines"]
    fi = P.frequent_itemsets(spark, root)
    assert fi.where("size(items) = 3").count() >= 1
    assert_same(fi, root, B.FREQUENT_ITEMSETS_SQL, t)
    assert_same(P.frequent_itemsets_first_baskets(spark, root), root, B.FREQUENT_ITEMSETS_FIRST_BASKETS_SQL, t)
    rules = P.association_rules(spark, root)
    assert rules.count() > 0
    assert_same(rules, root, B.ASSOCIATION_RULES_SQL, t)
    assert_same(P.basket_completion(spark, root), root, B.BASKET_COMPLETION_SQL, t)
    assert_same(P.basket_mining_job(spark, root), root, B.BASKET_MINING_JOB_SQL, t)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_basket_mining_matches_sql_on_tables(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    t = ["retail_lines"]
    assert_same(P.frequent_itemsets(spark, root), root, B.FREQUENT_ITEMSETS_SQL, t)
    assert_same(P.basket_completion(spark, root), root, B.BASKET_COMPLETION_SQL, t)


def test_completion_equals_brute_force_on_popular_items(spark):
    """Popular items are in most antecedents; unknown items, repeated items and empty baskets match nothing wrongly."""
    rng = random.Random(11)
    names = [f"i{k}" for k in range(9)]
    baskets = {n: [x for k, x in enumerate(names) if rng.random() < 0.9 / (k + 1) ** 0.5] for n in range(60)} | {60: [], 61: ["i0", "i0", "i1"]}
    rules = {(tuple(sorted(rng.sample([*names, "unsold"], rng.randint(1, 4)))), rng.choice([*names, "new"])) for _ in range(80)}
    frame = spark.createDataFrame(list(baskets.items()), "invoice_no int, items array<string>")
    ruled = spark.createDataFrame([(list(a), [c]) for a, c in rules], "antecedent array<string>, consequent array<string>")
    got = {r.invoice_no: r.prediction for r in B.complete_baskets(frame, ruled).collect()}
    assert got == {n: sorted({c for a, c in rules if set(a) <= set(held)} - set(held)) for n, held in baskets.items()}
