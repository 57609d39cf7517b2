"""Customer job: score every retail customer by recency, frequency and spend.

    python -m sheaf.plans.customers --lines <retail_lines.parquet> --out <folder>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from sheaf.operators.customers import score_customers
from sheaf.session import load_table
from sheaf.sources.files import day_first_timestamp, type_text_columns


def run_customer_scores(lines: DataFrame) -> DataFrame:
    """Scores from invoice lines whose ``invoice_date`` is text; lines with a date that cannot be read are left out."""
    typed, _ = type_text_columns(lines, {}, {"invoice_date": day_first_timestamp})
    return score_customers(typed)


def customer_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every customer with a purchase, scored from 1 to 5 three times, from the table of invoice lines."""
    return run_customer_scores(load_table(spark, root, "retail_lines"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("--lines", required=True)
    parser.add_argument("--out", required=True)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("customer-scores").getOrCreate()
    run_customer_scores(spark.read.parquet(args.lines)).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
