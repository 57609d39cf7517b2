"""Classifier pieces: label index, splits, AUC, optimality of the fit, sweep ranking."""

from __future__ import annotations

import os

import numpy as np
import pytest
from oracle import assert_same
from pyspark.sql import functions as F

from sheaf.operators import classification as C
from sheaf.plans import classifier as P


def _measurements(spark, n=400, seed=3, majority_one=False):
    """Measurements made up for the tests, with outcomes drawn from a known logistic model."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        x = rng.normal(size=8)
        logit = 1.5 * x[1] - 1.0 * x[5] + 0.5 * x[6] + (0.8 if majority_one else -0.3)
        y = int(rng.random() < 1 / (1 + np.exp(-logit)))
        rows.append(
            (i, int(abs(x[0]) * 3), int(100 + 30 * x[1]), int(70 + 10 * x[2]), int(20 + 8 * x[3]),
             int(max(0, 80 + 40 * x[4])), float(32 + 6 * x[5]), float(abs(0.5 + 0.3 * x[6])),
             int(30 + 10 * abs(x[7])), y)
        )
    schema = ("record_id bigint, pregnancies int, glucose int, blood_pressure int, skin_thickness int, "
              "insulin int, bmi double, pedigree double, age int, outcome int")
    return spark.createDataFrame(rows, schema)


def test_label_index_majority_first_and_ties(spark):
    df = spark.createDataFrame([(i, 1 if i < 7 else 0) for i in range(10)], "record_id bigint, outcome int")
    idx = C.fit_label_index(df)
    got = {r.outcome: r.label for r in C.apply_label_index(idx, df).collect()}
    assert got == {1: 0.0, 0: 1.0}
    tied = spark.createDataFrame([(i, i % 2) for i in range(10)], "record_id bigint, outcome int")
    m = {r.outcome_text: (r.label, r.n) for r in C.label_mapping(C.fit_label_index(tied), tied).collect()}
    assert m == {"0": (0.0, 5), "1": (1.0, 5)}


def test_null_features_are_quarantined(spark):
    df = _measurements(spark, 20).withColumn(
        "glucose", F.when(F.col("record_id") == 3, None).otherwise(F.col("glucose"))
    )
    valid, bad = C.split_valid(df)
    assert [r.record_id for r in bad.collect()] == [3]
    feats = {r.record_id: r.features for r in C.feature_arrays(valid).collect()}
    assert 3 not in feats and len(feats[0]) == 8


def test_keyed_split_is_layout_independent(spark):
    df = spark.range(0, 500).withColumnRenamed("id", "record_id")
    a = {r.record_id: r.part for r in C.keyed_parts(df.repartition(1)).collect()}
    b = {r.record_id: r.part for r in C.keyed_parts(df.repartition(7)).collect()}
    assert a == b
    share = sum(1 for v in a.values() if v == "train") / len(a)
    assert abs(share - 0.6) < 0.08


def test_random_split_disjoint_and_covering(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "record_id")
    parts = C.random_parts(df).collect()
    ids = [r.record_id for r in parts]
    assert sorted(ids) == list(range(2000))
    t = sum(1 for r in parts if r.part == "train")
    assert abs(t / 2000 - 0.6) <= 0.01 + 3 * np.sqrt(0.24 / 2000)


def _brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1.0]
    neg = [s for s, y in zip(scores, labels) if y == 0.0]
    total = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return total / (len(pos) * len(neg))


def test_auc_with_ties_matches_pairs(spark):
    rng = np.random.default_rng(0)
    scores = rng.integers(0, 6, size=200).astype(float)
    labels = (rng.random(200) < 0.4).astype(float)
    df = spark.createDataFrame([(float(s), float(y)) for s, y in zip(scores, labels)], "score double, label double")
    row = C.auc_table(df, "score").collect()[0]
    assert row.auc == pytest.approx(_brute_auc(scores, labels), abs=1e-12)
    assert (row.n_pos, row.n_neg) == (int(labels.sum()), int(200 - labels.sum()))
    one_class = spark.createDataFrame([(1.0, 0.0), (2.0, 0.0)], "score double, label double")
    assert C.auc_table(one_class, "score").collect()[0].auc is None


def test_fit_reaches_the_penalised_optimum(spark):
    df = _measurements(spark, 400)
    data = C.assemble(C.apply_label_index(C.fit_label_index(df), df))
    model = C.fit_classifier(data, reg=0.1, elastic_net=0.3, max_iter=1000)
    rows = data.select("features", "label").collect()
    x = np.array([r.features.toArray() for r in rows])
    y = np.array([r.label for r in rows])
    w, b = model.coefficients.toArray(), model.intercept
    sigma = x.std(axis=0, ddof=1)
    p = 1 / (1 + np.exp(-(x @ w + b)))
    reg, en = 0.1, 0.3
    grad = x.T @ (p - y) / len(y) + reg * (1 - en) * sigma**2 * w
    assert abs(np.mean(p - y)) < 1e-5
    for j in range(8):
        if abs(w[j]) > 1e-9:
            assert grad[j] + reg * en * sigma[j] * np.sign(w[j]) == pytest.approx(0.0, abs=1e-5)
        else:
            assert abs(grad[j]) <= reg * en * sigma[j] + 1e-5
    scored = C.score(model, data).collect()
    for r, prob in zip(scored, p):
        assert r.probability == pytest.approx(prob, abs=1e-9)
        assert r.prediction == (1.0 if r.probability > 0.5 else 0.0)


def test_sweep_ranks_and_best(spark):
    df = _measurements(spark, 300, seed=5, majority_one=True)
    data = C.keyed_parts(C.assemble(C.apply_label_index(C.fit_label_index(df), df)))
    result = C.sweep(data.where("part = 'train'"), data.where("part = 'test'"))
    rows = result.table.orderBy("rank").collect()
    assert [r["rank"] for r in rows] == [1, 2, 3, 4, 5]
    assert sorted(r.reg for r in rows) == pytest.approx([0.01, 0.02, 0.03, 0.04, 0.05])
    assert all(r.reg == r.elastic_net for r in rows)
    keys = [(-r.auc, r.reg) for r in rows]
    assert keys == sorted(keys)
    best = C.best_params(result.table).collect()[0]
    assert best.auc == max(r.auc for r in rows) and best.reg == rows[0].reg


def test_top_predictions_and_counts(spark):
    scored = spark.createDataFrame(
        [(i, float(i % 2), (i % 7) / 7.0, 1.0 if (i % 7) / 7.0 > 0.5 else 0.0) for i in range(150)],
        "record_id bigint, label double, probability double, prediction double",
    )
    top = C.top_predictions(scored).orderBy("rank").collect()
    assert len(top) == 100
    keys = [(-r.prediction, -r.probability, r.record_id) for r in top]
    assert keys == sorted(keys)
    c = C.correct_counts(scored).collect()[0]
    assert c.n_total == 150 and 0 <= c.n_correct <= 150


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_classifier_queries_match_sql(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    t = ["measurements"]
    assert_same(P.measurement_features(spark, root), root, C.MEASUREMENT_FEATURES_SQL, t)
    assert_same(P.outcome_label_index(spark, root), root, C.OUTCOME_LABEL_INDEX_SQL, t)
    assert_same(P.outcome_label_mapping(spark, root), root, C.OUTCOME_LABEL_MAPPING_SQL, t)
    assert_same(P.measurements_keyed_split(spark, root), root, C.MEASUREMENTS_KEYED_SPLIT_SQL, t)
    assert_same(P.auc_fixed_score(spark, root), root, C.AUC_FIXED_SCORE_SQL, t)
    assert_same(P.measurement_quarantine(spark, root), root, C.MEASUREMENT_QUARANTINE_SQL, t)


def test_cross_validation_equals_folds_fitted_by_hand(spark, small):
    table = spark.read.parquet(f"{small}/measurements.parquet")
    valid, _ = C.split_valid(table)
    data = C.assemble(C.apply_label_index(C.fit_label_index(table), valid)).select("record_id", "features", "label")
    got = C.cross_validate(data, [0.01, 0.5], folds=3).collect()
    folds = data.withColumn("fold", F.conv(F.substring(F.md5(F.concat(F.lit("11:"), "record_id")), 1, 8), 16, 10).cast("bigint") % 3)
    for row in got:
        scored = []
        for i in range(3):
            model = C.logistic(row.reg, row.reg, 500).fit(folds.where(F.col("fold") != i))
            scored += [(r.probability, r.label) for r in C.score(model, folds.where(F.col("fold") == i)).collect()]
        ones, zeros = ([p for p, y in scored if y == want] for want in (1.0, 0.0))
        wins = sum((a > b) + (a == b) / 2 for a in ones for b in zeros)
        assert abs(row.cv_auc - wins / (len(ones) * len(zeros))) < 1e-6
    assert [r["rank"] for r in got] == [1, 2] and got[0].cv_auc >= got[1].cv_auc


def test_only_the_chosen_setting_meets_the_held_out_records(spark, small, scratch):
    table = spark.read.parquet(f"{small}/measurements.parquet")
    rows = {r["rank"]: r for r in P.run_model_choice(spark, table, scratch).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5]
    assert 0 < rows[1].test_auc <= 1 and all(rows[i].test_auc is None for i in range(2, 6))
