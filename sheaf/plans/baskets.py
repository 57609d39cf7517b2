"""Basket job: which stock codes are bought together.

Reads the invoice lines, builds one basket per invoice, mines frequent
itemsets and single-consequent rules, suggests items for every basket and
writes the three tables.

    python -m sheaf.plans.baskets --lines <retail_lines.parquet> --out <folder>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.operators import baskets as B
from sheaf.plans.ingest import TILL_TIME
from sheaf.session import checkpoint_dir, load_table, scratch_path
from sheaf.sources.files import wall_clock

SPLIT_AT = "2026-09-01 00:00"


def _baskets(spark: SparkSession, root: str) -> DataFrame:
    return B.build_baskets(load_table(spark, root, "retail_lines"))


def invoice_baskets(spark: SparkSession, root: str) -> DataFrame:
    """One row per invoice: invoice_no and its sorted distinct stock codes."""
    return _baskets(spark, root)


def frequent_itemsets(spark: SparkSession, root: str) -> DataFrame:
    """Stock-code sets in at least 2% of all invoices, with their basket counts."""
    return B.mine_itemsets(_baskets(spark, root)).itemsets


def frequent_itemsets_first_baskets(spark: SparkSession, root: str) -> DataFrame:
    """Frequent itemsets of the 1000 invoices whose number sorts first."""
    return B.mine_itemsets(B.first_baskets(_baskets(spark, root), 1000)).itemsets


def association_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rules antecedent -> [consequent] with confidence, lift and support."""
    return B.association_rules(B.mine_itemsets(_baskets(spark, root)))


def basket_completion(spark: SparkSession, root: str) -> DataFrame:
    """Every invoice with the codes the rules suggest that it does not hold yet."""
    checkpoint_dir(spark)
    baskets = _baskets(spark, root).checkpoint(eager=True)
    rules = B.association_rules(B.mine_itemsets(baskets))
    return B.complete_baskets(baskets, rules)


def run_basket_job(
    spark: SparkSession,
    lines: DataFrame,
    out: str,
    min_support: float = B.MIN_SUPPORT,
    min_confidence: float = B.MIN_CONFIDENCE,
) -> DataFrame:
    """Mine ``lines`` and write ``itemsets``, ``rules`` and ``predictions`` under ``out``.

    Returns the written rules, ranked by ascending confidence.
    """
    checkpoint_dir(spark)
    baskets = B.build_baskets(lines).checkpoint(eager=True)
    patterns = B.mine_itemsets(baskets, min_support, min_confidence)
    patterns.itemsets.write.mode("overwrite").parquet(f"{out}/itemsets")
    rules = B.rules_by_confidence(B.association_rules(patterns))
    rules.write.mode("overwrite").parquet(f"{out}/rules")
    written = spark.read.parquet(f"{out}/rules")
    B.complete_baskets(baskets, written).write.mode("overwrite").parquet(f"{out}/predictions")
    return written


def basket_mining_job(spark: SparkSession, root: str) -> DataFrame:
    """The whole basket job on ``<root>/retail_lines.parquet``, written to a scratch folder."""
    return run_basket_job(spark, load_table(spark, root, "retail_lines"), scratch_path(spark, "baskets"))


def rules_by_lift(spark: SparkSession, root: str) -> DataFrame:
    """Rules between items on till receipts, the strongest pairings first."""
    lines = load_table(spark, root, "till_lines")
    return B.rules_by_lift(B.mine_itemsets(B.build_baskets(lines, "receipt_no", "item_code")))


def run_rule_holdout(
    spark: SparkSession,
    lines: DataFrame,
    out: str,
    split_at: str = SPLIT_AT,
    min_support: float = B.MIN_SUPPORT,
    min_confidence: float = B.MIN_CONFIDENCE,
) -> DataFrame:
    """Mine rules from the receipts before ``split_at`` and measure them on the later ones.

    Writes ``rules`` with their later results, and ``suggestions`` for every later
    receipt, under ``out``; returns the written rules.  A receipt's time is the
    earliest valid one of its lines; receipts without any take no part.
    """
    checkpoint_dir(spark)
    sold = F.min(wall_clock(TILL_TIME)(F.col("sold_at"))).alias("sold")
    items = F.array_sort(F.collect_set("item_code")).alias("items")
    baskets = lines.groupBy("receipt_no").agg(items, sold).where("sold is not null").checkpoint(eager=True)
    early = F.col("sold") < F.lit(split_at).cast("timestamp_ntz")
    mined = B.association_rules(B.mine_itemsets(baskets.where(early), min_support, min_confidence)).checkpoint(eager=True)
    late = baskets.where(~early).drop("sold")
    B.rule_outcomes(mined, late, "receipt_no").write.mode("overwrite").parquet(f"{out}/rules")
    suggested = B.complete_baskets(late, mined, "receipt_no").select("receipt_no", F.col("prediction").alias("suggestions"))
    suggested.write.mode("overwrite").parquet(f"{out}/suggestions")
    return spark.read.parquet(f"{out}/rules")


def rule_holdout_job(spark: SparkSession, root: str) -> DataFrame:
    """The whole rule check on ``<root>/till_lines.parquet``, written to a scratch folder."""
    return run_rule_holdout(spark, load_table(spark, root, "till_lines"), scratch_path(spark, "rule-holdout"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("--lines", required=True, help="Parquet table of invoice lines, or of till lines with --split-at")
    parser.add_argument("--split-at", help="check rules of earlier till receipts on later ones, e.g. '2026-09-01 00:00'")
    parser.add_argument("--out", required=True, help="folder for itemsets, rules, predictions")
    parser.add_argument("--min-support", type=float, default=B.MIN_SUPPORT)
    parser.add_argument("--min-confidence", type=float, default=B.MIN_CONFIDENCE)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("basket-job").getOrCreate()
    lines = spark.read.parquet(args.lines)
    if args.split_at:
        run_rule_holdout(spark, lines, args.out, args.split_at, args.min_support, args.min_confidence).show(50, truncate=False)
        return
    rules = run_basket_job(spark, lines, args.out, args.min_support, args.min_confidence)
    rules.orderBy("rank").show(50, truncate=False)


if __name__ == "__main__":
    main()
