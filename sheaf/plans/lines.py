"""Jobs over text-line tables: integer lines, ``;`` tallies and product text.

Each function takes the folder holding the Parquet tables and returns a
DataFrame; ``run_line_jobs`` writes every result and the quarantines.

    python -m sheaf.plans.lines --tables <folder> --out <folder>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from sheaf.operators import integers as I
from sheaf.operators import records as R
from sheaf.plans.ingest import write_both
from sheaf.session import load_table, scratch_path


def _int_lines(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return I.split_int_lines(load_table(spark, root, "int_lines"))


def int_lines_parse(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Valid integer lines as ``(line_id, values array<int>)``.

    Writes them and the ``quarantine`` under ``out``, a scratch folder by default.
    """
    lines = load_table(spark, root, "int_lines")
    return write_both(spark, lines, I.split_int_lines, out or scratch_path(spark, "int-lines"), "int_lines")


def int_lines_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Integer lines that do not parse, with the reason."""
    return _int_lines(spark, root)[1]


def int_row_stats(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per valid line: the values joined again, sum, sum of multiples of 5, max, min and first-seen distinct values.

    Writes the parsed lines and the ``quarantine`` as ``int_lines_parse`` does.
    """
    return I.row_stats(int_lines_parse(spark, root, out))


def int_global_stats(spark: SparkSession, root: str) -> DataFrame:
    """One row over all values of valid lines: count, sum, sum of multiples of 5, min, max, distinct count."""
    return I.global_stats(_int_lines(spark, root)[0])


def int_distinct_values(spark: SparkSession, root: str) -> DataFrame:
    """Distinct integers over all valid lines."""
    return I.distinct_values(_int_lines(spark, root)[0])


def int_multiples_of_five(spark: SparkSession, root: str) -> DataFrame:
    """Every occurrence of a multiple of 5, with its line and 1-based position."""
    return I.multiples_of(_int_lines(spark, root)[0], 5)


def int_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Every value occurrence of the valid lines, with its line and 1-based position."""
    return I.flatten(_int_lines(spark, root)[0])


def tally_lines_parse(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """code;name;count records typed by position.

    Writes them, and the lines with a bad count as ``quarantine``, under ``out``,
    a scratch folder by default.
    """
    lines = load_table(spark, root, "tally_lines")
    return write_both(spark, lines, R.split_tally_lines, out or scratch_path(spark, "tally-lines"), "tally_lines")


def tally_lines_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Tally lines whose count field is present but not a 32-bit integer."""
    return R.split_tally_lines(load_table(spark, root, "tally_lines"))[1]


def tally_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Records and total count per exact name."""
    return R.tally_by_name(R.split_tally_lines(load_table(spark, root, "tally_lines"))[0])


def product_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every space-separated token of the product lines."""
    return R.word_count(load_table(spark, root, "product_lines"))


def product_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Each product line's space-separated tokens in order."""
    return R.line_tokens(load_table(spark, root, "product_lines"))


def run_line_jobs(spark: SparkSession, root: str, out: str) -> None:
    """Write every line statistic and both quarantines under ``out``."""
    parsed, bad = _int_lines(spark, root)
    bad.write.mode("overwrite").parquet(f"{out}/int_lines_quarantine")
    I.row_stats(parsed).write.mode("overwrite").parquet(f"{out}/int_row_stats")
    I.global_stats(parsed).write.mode("overwrite").parquet(f"{out}/int_global_stats")
    tallies, tally_bad = R.split_tally_lines(load_table(spark, root, "tally_lines"))
    tally_bad.write.mode("overwrite").parquet(f"{out}/tally_lines_quarantine")
    R.tally_by_name(tallies).write.mode("overwrite").parquet(f"{out}/tally_by_name")
    product_word_count(spark, root).write.mode("overwrite").parquet(f"{out}/product_word_count")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("--tables", required=True)
    parser.add_argument("--out", required=True)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("line-jobs").getOrCreate()
    run_line_jobs(spark, args.tables, args.out)


if __name__ == "__main__":
    main()
