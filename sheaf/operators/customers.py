"""Customer scores by recency, frequency and spend of their purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheaf.operators.relational import running_sum

# Prices as exact decimals, so that a sum does not depend on the order of the lines.
PRICE = "decimal(20,6)"


def customer_totals(lines: DataFrame) -> DataFrame:
    """``customer_id, last_purchase, n_purchases, spend`` of every customer with a purchase.

    ``lines`` are typed invoice lines; those without a customer are left out.  An
    invoice number that starts with ``C`` is a cancellation: no purchase, but its
    lines lower the spend.  Lines are summed per customer and invoice first, so one
    customer with very many lines does not fill a single task.
    """
    purchase = ~F.col("invoice_no").startswith("C")
    invoices = (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "invoice_no")
        .agg(
            F.sum(F.col("quantity") * F.col("unit_price").try_cast(PRICE)).alias("spend"),
            F.max("invoice_date").alias("invoice_date"),
        )
    )
    totals = invoices.groupBy("customer_id").agg(
        F.max(F.when(purchase, F.col("invoice_date"))).alias("last_purchase"),
        F.count(F.when(purchase, 1)).alias("n_purchases"),
        F.round(F.sum("spend"), 2).cast("double").alias("spend"),
    )
    return totals.where("n_purchases > 0")


def add_score(df: DataFrame, value: str, out: str, n_rows: int, steps: int = 5) -> DataFrame:
    """Add ``out``, from 1 to ``steps``: the share of rows with a strictly smaller ``value``, in equal steps.

    Rows are counted by value and these counts summed up over value ranges, so no
    task sorts the whole table.  NULL counts as the smallest value.
    """
    counts = df.groupBy(F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    upto = running_sum(counts, [F.col("_value").asc_nulls_first()], F.col("_n"), "_upto")
    below = F.col("_upto") - F.col("_n")
    scores = upto.select("_value", (F.floor(steps * below / F.lit(n_rows)) + 1).cast("int").alias(out))
    return df.join(scores, F.col(value).eqNullSafe(F.col("_value"))).drop("_value")


def score_customers(lines: DataFrame) -> DataFrame:
    """Every customer with a purchase, scored from 1 to 5 by last purchase, number of purchases and spend.

    5 is best; equal values score the same.
    """
    totals = customer_totals(lines).checkpoint()
    n_rows = totals.count()
    for value, out in [("last_purchase", "recency_score"), ("n_purchases", "frequency_score"), ("spend", "spend_score")]:
        totals = add_score(totals, value, out, max(n_rows, 1))
    return totals


# Cross-check SQL (DuckDB) over the table of invoice lines.
CUSTOMER_SCORES_SQL = """
WITH lines AS (
  SELECT customer_id, invoice_no, try_strptime(invoice_date, '%d.%m.%Y %H:%M') AS day,
         quantity * CAST(unit_price AS DECIMAL(20, 6)) AS value
  FROM retail_lines WHERE customer_id IS NOT NULL
), totals AS (
  SELECT customer_id, max(day) FILTER (WHERE invoice_no NOT LIKE 'C%') AS last_purchase,
         count(DISTINCT invoice_no) FILTER (WHERE invoice_no NOT LIKE 'C%') AS n_purchases,
         CAST(round(sum(value), 2) AS DOUBLE) AS spend
  FROM lines GROUP BY customer_id
), kept AS (SELECT * FROM totals WHERE n_purchases > 0)
SELECT customer_id, last_purchase, n_purchases, spend,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS INT) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY n_purchases) - 1) // count(*) OVER () AS INT) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INT) AS spend_score
FROM kept
"""
