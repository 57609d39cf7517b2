"""Market-basket mining: baskets per invoice, frequent itemsets, rules, completion.

Itemsets come from Spark's parallel FP-growth (``pyspark.ml.fpm.FPGrowth``);
rules and basket completion are derived from the itemsets with ordinary
joins, so nothing is collected to the driver and large rule sets still work.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheaf.operators.relational import global_rank
from sheaf.session import checkpoint_dir

# The thresholds the basket job runs with: itemsets in at least 2% of baskets,
# rules with confidence of at least 1%.
MIN_SUPPORT = 0.02
MIN_CONFIDENCE = 0.01


def build_baskets(
    lines: DataFrame, basket: str = "invoice_no", item: str = "stock_code", out: str = "items"
) -> DataFrame:
    """One row per basket id with its distinct items, sorted by code point.

    Items are compared exactly; NULL items are skipped and repeated lines
    change nothing.  Sets are formed map-side, so a basket sends one set per
    input partition through a single shuffle.
    """
    return lines.groupBy(basket).agg(F.array_sort(F.collect_set(item)).alias(out))


def first_baskets(baskets: DataFrame, n: int = 1000, basket: str = "invoice_no") -> DataFrame:
    """The ``n`` baskets whose id sorts first by code point (a top-n, no full sort)."""
    return baskets.orderBy(F.col(basket).asc()).limit(n)


@dataclass
class Patterns:
    """Mined patterns: the itemsets table, the number of baskets mined, the settings."""

    itemsets: DataFrame
    n_baskets: int
    min_support: float
    min_confidence: float


def mine_itemsets(
    baskets: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    items: str = "items",
    num_partitions: int | None = None,
) -> Patterns:
    """Frequent itemsets of any size in at least ``ceil(min_support * N)`` baskets.

    FP-growth counts single items, then grows conditional trees in parallel,
    one group of items per partition.  The resulting (small) itemsets table
    is checkpointed, so later rules and completions do not rerun the mining.
    """
    spark = baskets.sparkSession
    checkpoint_dir(spark)
    fp = FPGrowth(itemsCol=items, minSupport=min_support, minConfidence=min_confidence)
    if num_partitions:
        fp = fp.setNumPartitions(num_partitions)
    # The baskets are kept for the count, the item counting pass and the tree
    # building pass of FP-growth, then released once the itemsets are written.
    source = baskets.select(items).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = source.count()
        model = fp.fit(source)
        itemsets = model.freqItemsets.select(
            F.array_sort("items").alias("items"), F.col("freq").cast("bigint").alias("freq")
        ).checkpoint(eager=True)
    finally:
        source.unpersist()
    return Patterns(itemsets, n, min_support, min_confidence)


def association_rules(patterns: Patterns) -> DataFrame:
    """``antecedent, consequent, confidence, lift, support`` of the single-consequent rules."""
    return _counted_rules(patterns).drop("lift_order")


def _counted_rules(patterns: Patterns) -> DataFrame:
    """Single-consequent rules from the frequent itemsets.

    For every frequent set S with two or more items and each item c in S:
    antecedent S - {c}, consequent [c], confidence freq(S)/freq(S - {c}),
    lift confidence / (freq(c)/N) and support freq(S)/N.  Rules below the
    minimum confidence are dropped.  Every subset of a frequent set is
    frequent, so both lookups always find their row.  ``lift_order`` orders as the
    lift does, but comes from one division of whole numbers, so equal lifts tie.
    """
    sets = patterns.itemsets
    n = float(patterns.n_baskets)
    candidates = (
        sets.where(F.size("items") >= 2)
        .select("items", "freq", F.explode("items").alias("item"))
        .select(
            F.array_except("items", F.array("item")).alias("antecedent"),
            "item",
            F.col("freq").alias("freq_union"),
        )
    )
    antecedents = sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("freq_ante"))
    singles = sets.where(F.size("items") == 1).select(
        F.col("items")[0].alias("item"), F.col("freq").alias("freq_item")
    )
    rules = candidates.join(antecedents, "antecedent").join(singles, "item")
    confidence = F.col("freq_union") / F.col("freq_ante")
    return (
        rules.select(
            "antecedent",
            F.array("item").alias("consequent"),
            confidence.alias("confidence"),
            (confidence / (F.col("freq_item") / F.lit(n))).alias("lift"),
            (F.col("freq_union") / F.lit(n)).alias("support"),
            (F.col("freq_union") / (F.col("freq_ante") * F.col("freq_item"))).alias("lift_order"),
        ).where(F.col("confidence") >= patterns.min_confidence)
    )


def _held_antecedents(baskets: DataFrame, rules: DataFrame, basket: str, items: str) -> DataFrame:
    """Every pair of a basket and a rule antecedent that it holds in full.

    Each antecedent is looked up by one item only, the one that fewest baskets hold
    (ties by name), so a popular item meets just the antecedents that have nothing rarer.
    The pairs found that way are then checked against the whole basket.
    """
    sold = baskets.select(basket, F.explode(F.array_distinct(items)).alias("item"))
    ante = rules.select("antecedent").distinct()
    parts = ante.select("antecedent", F.explode("antecedent").alias("item"))
    n_sold = sold.join(parts.select("item").distinct(), "item", "left_semi").groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    # An antecedent with an item that no basket holds has a null count here and matches nothing.
    rarest = parts.join(n_sold, "item", "left").groupBy("antecedent").agg(F.min(F.struct("n", "item"))["item"].alias("item"))
    return (
        sold.join(rarest, "item")
        .select(basket, "antecedent")
        .join(baskets.select(basket, F.col(items).alias("__held")), basket)
        .where(F.size(F.array_except("antecedent", "__held")) == 0)
        .select(basket, "antecedent")
    )


def complete_baskets(
    baskets: DataFrame, rules: DataFrame, basket: str = "invoice_no", items: str = "items"
) -> DataFrame:
    """Add ``prediction``: consequents of every rule whose antecedent lies in the basket.

    Items already in the basket are removed and the list is sorted; a basket
    no rule matches gets ``[]``.  A rule applies when all of its antecedent's
    items are found among the basket's items.  Baskets meet antecedents in a join
    on each antecedent's rarest item, so the rule set is never collected to the driver.
    """
    matched = _held_antecedents(baskets, rules, basket, items)
    consequents = rules.groupBy("antecedent").agg(
        F.collect_set(F.col("consequent")[0]).alias("suggested")
    )
    suggested = (
        matched.join(consequents, "antecedent")
        .select(basket, F.explode("suggested").alias("item"))
        .groupBy(basket)
        .agg(F.collect_set("item").alias("suggested"))
    )
    return (
        baskets.join(suggested, basket, "left")
        .withColumn(
            "prediction",
            F.array_sort(
                F.array_except(
                    F.coalesce(F.col("suggested"), F.array().cast("array<string>")), F.col(items)
                )
            ),
        )
        .drop("suggested")
    )


def rules_by_lift(patterns: Patterns) -> DataFrame:
    """Rules numbered 1..n by descending lift, ties by antecedent then consequent."""
    order = [F.col("lift_order").desc(), F.col("antecedent").asc(), F.col("consequent").asc()]
    ranked = global_rank(_counted_rules(patterns), order)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "antecedent", "consequent", "lift", "support", "confidence")


def rule_outcomes(rules: DataFrame, baskets: DataFrame, basket: str = "invoice_no", items: str = "items") -> DataFrame:
    """How well ``rules`` hold on other ``baskets`` than they were mined from.

    Returns ``antecedent, consequent, confidence, n_late, n_hit, late_confidence``:
    the baskets that hold the antecedent, those that hold the consequent too, and
    their share, which is NULL where no basket holds the antecedent.
    """
    held = _held_antecedents(baskets, rules, basket, items).join(baskets.select(basket, items), basket)
    n_held = held.groupBy("antecedent").agg(F.count(F.lit(1)).alias("n_late"))
    hits = held.select("antecedent", F.explode(items).alias("item")).groupBy("antecedent", "item").agg(F.count(F.lit(1)).alias("n_hit"))
    found = (
        rules.select("antecedent", "consequent", "confidence", F.col("consequent")[0].alias("item"))
        .join(n_held, "antecedent", "left")
        .join(hits, ["antecedent", "item"], "left")
        .fillna(0, ["n_late", "n_hit"])
    )
    share = F.when(F.col("n_late") > 0, F.col("n_hit") / F.col("n_late"))
    return found.select("antecedent", "consequent", "confidence", "n_late", "n_hit", share.alias("late_confidence"))


def rules_by_confidence(rules: DataFrame) -> DataFrame:
    """Rules numbered 1..n by ascending confidence, ties by antecedent then consequent."""
    ranked = global_rank(
        rules, [F.col("confidence").asc(), F.col("antecedent").asc(), F.col("consequent").asc()]
    )
    return ranked.select("rank", "antecedent", "consequent", "confidence", "lift", "support")


# Cross-check SQL (DuckDB) over the raw retail lines.
INVOICE_BASKETS_SQL = """
SELECT invoice_no, list_sort(list(DISTINCT stock_code)) AS items
FROM retail_lines GROUP BY invoice_no
"""


def _itemset_ctes(first_baskets: int | None = None, min_support: float = MIN_SUPPORT) -> str:
    """DuckDB CTEs ``b`` (baskets), ``n`` (their count) and ``sets`` (frequent itemsets).

    Itemsets grow one item at a time from the frequent singles, keeping
    those contained in at least ceil(min_support * N) baskets; items inside a
    set stay in ascending order.
    """
    head = f"ORDER BY invoice_no LIMIT {first_baskets}" if first_baskets else ""
    return f"""
WITH RECURSIVE b AS (
  SELECT invoice_no, list_sort(list(DISTINCT stock_code)) AS items FROM retail_lines
  GROUP BY invoice_no {head}
),
n AS (SELECT count(*) AS n, ceil(CAST({min_support} AS DOUBLE) * count(*)) AS need FROM b),
singles AS (
  SELECT code, count(*) AS freq FROM (SELECT unnest(items) AS code FROM b) GROUP BY code
  HAVING count(*) >= (SELECT need FROM n)
),
sets(items, freq) AS (
  SELECT [code], freq FROM singles
  UNION ALL
  SELECT cand, f FROM (
    SELECT c.cand, (SELECT count(*) FROM b WHERE list_has_all(b.items, c.cand)) AS f
    FROM (SELECT list_append(s.items, x.code) AS cand
          FROM sets s JOIN singles x ON x.code > s.items[len(s.items)]) c
  ) WHERE f >= (SELECT need FROM n)
)"""


def _rules_cte(min_confidence: float = MIN_CONFIDENCE) -> str:
    return f""",
cand AS (SELECT items, freq, unnest(items) AS c FROM sets WHERE len(items) >= 2),
rules AS (
  SELECT list_filter(cand.items, lambda x: x <> cand.c) AS antecedent, [cand.c] AS consequent,
         cand.freq / a.freq AS confidence,
         (cand.freq / a.freq) / (s.freq / (SELECT n FROM n)) AS lift,
         cand.freq / (SELECT n FROM n) AS support
  FROM cand
  JOIN sets a ON a.items = list_filter(cand.items, lambda x: x <> cand.c)
  JOIN sets s ON s.items = [cand.c]
  WHERE cand.freq / a.freq >= {min_confidence}
)"""


FREQUENT_ITEMSETS_SQL = _itemset_ctes() + "\nSELECT items, CAST(freq AS BIGINT) AS freq FROM sets"

FREQUENT_ITEMSETS_FIRST_BASKETS_SQL = (
    _itemset_ctes(first_baskets=1000) + "\nSELECT items, CAST(freq AS BIGINT) AS freq FROM sets"
)

ASSOCIATION_RULES_SQL = (
    _itemset_ctes() + _rules_cte()
    + "\nSELECT antecedent, consequent, confidence, lift, support FROM rules"
)

BASKET_COMPLETION_SQL = _itemset_ctes() + _rules_cte() + """
SELECT b.invoice_no, b.items,
       list_sort(coalesce((SELECT list(DISTINCT r.consequent[1]) FROM rules r
                           WHERE list_has_all(b.items, r.antecedent)
                             AND NOT list_contains(b.items, r.consequent[1])), []::VARCHAR[])) AS prediction
FROM b
"""

BASKET_MINING_JOB_SQL = _itemset_ctes() + _rules_cte() + """
SELECT CAST(row_number() OVER (ORDER BY confidence, antecedent, consequent) AS INTEGER) AS rank,
       antecedent, consequent, confidence, lift, support
FROM rules
"""
