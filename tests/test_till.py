"""Till receipts: rules by lift and their check on later receipts, and the typed export."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime
from fractions import Fraction
from itertools import combinations

import pytest

from sheaf.operators import baskets as B
from sheaf.plans import baskets as PB
from sheaf.plans import ingest as PI


def _receipts(seed: int, n: int) -> dict[int, set[str]]:
    """Receipts made up for the test, with a few items often bought together."""
    rng = random.Random(seed)
    groups = [{"tea", "milk"}, {"bread", "jam", "butter"}, set()]
    return {i: rng.choice(groups) | set(rng.choices(["bag", "salt", "Tea", "egg"], k=rng.randint(1, 3))) for i in range(n)}


def _rules(receipts, support=0.02, confidence=0.01):
    """All rules by brute force: (antecedent, consequent) to support, confidence and lift as fractions."""
    freq = Counter(c for items in receipts for k in range(1, len(items) + 1) for c in combinations(sorted(items), k))
    n, found = len(receipts), {}
    for items, count in freq.items():
        for item in items if len(items) > 1 and count >= support * n else ():
            rest = tuple(i for i in items if i != item)
            sure = Fraction(count, freq[rest])
            if sure >= confidence:
                found[rest, item] = Fraction(count, n), sure, sure * n / freq[(item,)]
    return found


def test_rules_by_lift_equal_brute_force(spark):
    receipts = _receipts(1, 90)
    rows = [(r, item) for r, items in receipts.items() for item in items] * 2
    lines = spark.createDataFrame(rows, "receipt_no bigint, item_code string")
    got = B.rules_by_lift(B.mine_itemsets(B.build_baskets(lines, "receipt_no", "item_code"))).collect()
    want = sorted(_rules(receipts.values()).items(), key=lambda r: (-r[1][2], r[0]))
    assert [(tuple(r.antecedent), r.consequent[0]) for r in sorted(got, key=lambda r: r["rank"])] == [rule for rule, _ in want]
    by_rule = {(tuple(r.antecedent), r.consequent[0]): (r.support, r.confidence, r.lift) for r in got}
    assert all(by_rule[rule] == pytest.approx([float(v) for v in values]) for rule, values in want)


def test_rules_hold_on_later_receipts(spark, tmp_path):
    receipts = _receipts(2, 120)
    late = {r for r in receipts if r % 3 == 0}
    times = {r: "09/01/2026 00:00" if r in late else "08/31/2026 23:59" for r in receipts}
    times[1] = times[3] = "13/31/2026 10:00"
    rows = [(r, times[r], item) for r, items in receipts.items() for item in items]
    lines = spark.createDataFrame(rows, "receipt_no bigint, sold_at string, item_code string")
    got = PB.run_rule_holdout(spark, lines, str(tmp_path)).collect()
    rules = _rules([items for r, items in receipts.items() if r not in late and r != 1])
    later = {r: receipts[r] for r in late - {3}}
    assert {(tuple(r.antecedent), r.consequent[0]) for r in got} == set(rules)
    for r in got:
        held = [items for items in later.values() if set(r.antecedent) <= items]
        hits = sum(r.consequent[0] in items for items in held)
        assert (r.n_late, r.n_hit, r.late_confidence) == (len(held), hits, hits / len(held) if held else None)
    suggested = {r.receipt_no: r.suggestions for r in spark.read.parquet(f"{tmp_path}/suggestions").collect()}
    assert suggested == {r: sorted({c for a, c in rules if set(a) <= items} - items) for r, items in later.items()}


def test_till_export_is_bound_by_name_and_bad_lines_are_kept(spark, tmp_path):
    source = tmp_path / "export.csv"
    source.write_text(
        "till;quantity;receipt_no;item_name;item_code;sold_at\n"
        '1;2;10;" say ""hi""; twice";A1;12/31/2026 09:05\n'
        '1;;11;"two\nlines";a1;\n'
        "1;2;12;x;B;02/30/2026 09:05\n"
        "1;5d;13;x;B;01/02/2026 09:05\n"
        "1;1;14;x;B;1/02/2026 09:05\n"
    )
    table = PI.run_till_ingest(spark, str(source), str(tmp_path / "out"))
    assert table.dtypes == [("receipt_no", "bigint"), ("sold_at", "timestamp_ntz"), ("item_code", "string"), ("item_name", "string"), ("quantity", "int")]
    assert sorted(map(tuple, table.collect())) == [
        (10, datetime(2026, 12, 31, 9, 5), "A1", ' say "hi"; twice', 2),
        (11, None, "a1", "two\nlines", None),
    ]
    assert sorted(r.receipt_no for r in spark.read.parquet(str(tmp_path / "out/quarantine")).collect()) == ["12", "13", "14"]
    with pytest.raises(Exception, match="price"):
        PI.run_till_ingest(spark, str(source), str(tmp_path / "other"), "receipt_no bigint, price double")


def test_fields_of_json_lines_without_a_schema(spark, tmp_path):
    source = tmp_path / "posts.json"
    source.write_text('{"id": "7", "actor": {"n": 1, "tags": []}}\n{"id": "", "actor": {"n": 2}, "at": "2026-01-01T00:00:00Z"}\n{"actor": null}\n')
    got = {tuple(r) for r in PI.discover_fields(spark, str(source)).collect()}
    assert got == {("id", "string", 2), ("actor", "struct", 2), ("actor.n", "bigint", 2), ("actor.tags", "array<string>", 1), ("at", "string", 1)}
