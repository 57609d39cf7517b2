"""Customer scores on small tables and against SQL."""

from __future__ import annotations

import os

import pytest
from oracle import assert_same

from sheaf.operators.customers import CUSTOMER_SCORES_SQL
from sheaf.plans.customers import customer_scores, run_customer_scores

LINES = "invoice_no string, invoice_date string, quantity int, unit_price double, customer_id bigint"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_scores_equal_sql(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    assert_same(customer_scores(spark, root), root, CUSTOMER_SCORES_SQL, ["retail_lines"])


def test_cancellations_lower_the_spend_and_ties_share_a_score(spark):
    rows = [(f"{i}", "01.02.2025 10:00", 1, 2.0, i) for i in range(1, 5)]
    rows += [
        ("5", "03.02.2025 10:00", 3, 0.335, 5),
        ("5", "03.02.2025 10:00", 3, 0.335, 5),
        ("C6", "04.02.2025 10:00", -1, 1.0, 5),
        ("C7", "04.02.2025 10:00", -1, 1.0, 7),  # never bought: no row
        ("8", "04.02.2025 10:00", 1, 1.0, None),
    ]
    got = {r.customer_id: r for r in run_customer_scores(spark.createDataFrame(rows, LINES)).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5]
    assert got[5].spend == 1.01 and got[5].n_purchases == 1 and got[5].last_purchase.day == 3
    assert [got[i].recency_score for i in (1, 2, 3, 4, 5)] == [1, 1, 1, 1, 5]
    assert [got[i].spend_score for i in (1, 2, 3, 4, 5)] == [2, 2, 2, 2, 1]


def test_no_lines_give_no_customers(spark):
    assert run_customer_scores(spark.createDataFrame([], LINES)).count() == 0
