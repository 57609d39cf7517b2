"""Queries without a SQL statement, checked on the sf0.001 tables by their defining properties."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sheaf.operators import classification as C
from sheaf.plans import classifier as PC
from sheaf.plans import recommender as PR


def _train_test(spark, small):
    m = spark.read.parquet(f"{small}/measurements.parquet")
    idx = C.fit_label_index(m)
    valid, _ = C.split_valid(m)
    data = C.keyed_parts(C.apply_label_index(idx, valid))
    cols = C.FEATURES
    rows = data.select("record_id", "part", "label", *cols).collect()
    x = {r.record_id: np.array([float(r[c]) for c in cols]) for r in rows}
    return rows, x


def test_coefficients_are_the_penalised_optimum(spark, small):
    weights = {r.feature: r.weight for r in PC.outcome_coefficients(spark, small).collect()}
    rows, x = _train_test(spark, small)
    train = [r for r in rows if r.part == "train"]
    X = np.array([x[r.record_id] for r in train])
    y = np.array([r.label for r in train])
    w = np.array([weights[c] for c in C.FEATURES])
    b = weights["(intercept)"]
    sigma = X.std(axis=0, ddof=1)
    p = 1 / (1 + np.exp(-(X @ w + b)))
    grad = X.T @ (p - y) / len(y) + 0.1 * 0.7 * sigma**2 * w
    assert abs(np.mean(p - y)) < 1e-5
    for j in range(8):
        bound = 0.1 * 0.3 * sigma[j]
        if abs(w[j]) > 1e-9:
            assert grad[j] + bound * np.sign(w[j]) == pytest.approx(0.0, abs=1e-5)
        else:
            assert abs(grad[j]) <= bound + 1e-5


def test_scoring_follows_the_weights(spark, small):
    weights = {r.feature: r.weight for r in PC.outcome_coefficients(spark, small).collect()}
    w = np.array([weights[c] for c in C.FEATURES])
    rows, x = _train_test(spark, small)
    test_ids = {r.record_id: r.label for r in rows if r.part == "test"}
    scored = PC.outcome_scoring(spark, small).collect()
    assert sorted(r.record_id for r in scored) == sorted(test_ids)
    for r in scored:
        p = 1 / (1 + np.exp(-(x[r.record_id] @ w + weights["(intercept)"])))
        assert r.probability == pytest.approx(p, abs=1e-6)
        assert r.label == test_ids[r.record_id]
    counts = PC.outcome_correct_counts(spark, small).collect()[0]
    assert counts.n_total == len(scored)
    assert counts.n_correct == sum(1 for r in scored if r.prediction == r.label)


def test_sweep_on_table(spark, small):
    rows = PC.outcome_param_sweep(spark, small).orderBy("rank").collect()
    assert [round(r.reg, 2) for r in sorted(rows, key=lambda r: r.reg)] == [0.01, 0.02, 0.03, 0.04, 0.05]
    assert [(-r.auc, r.reg) for r in rows] == sorted((-r.auc, r.reg) for r in rows)
    assert all(0.0 <= r.auc <= 1.0 for r in rows)


def test_recommender_counts_and_order(spark, small):
    ev = PR.recommender_holdout_rmse(spark, small).collect()[0]
    split = PR.ratings_keyed_split(spark, small)
    test = split.where("part = 'test'")
    assert ev.n_test == test.count()
    assert ev.n_cold == PR.cold_test_pairs(spark, small).count()
    rms = test.agg(F.sqrt(F.avg(F.col("rating") ** 2))).collect()[0][0]
    assert ev.rmse < rms
    recs = PR.recommend_own_users(spark, small).collect()
    users = {r.user_id for r in PR.own_ratings_parse(spark, small).collect()}
    n_movies = spark.read.parquet(f"{small}/movies.parquet").select("movie_id").distinct().count()
    by_user = {}
    for r in recs:
        by_user.setdefault(r.user_id, []).append(r)
    assert set(by_user) == users
    for u, rs in by_user.items():
        rs.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rs] == list(range(1, min(100, n_movies) + 1))
        assert [(-r.prediction, r.movie_id) for r in rs] == sorted((-r.prediction, r.movie_id) for r in rs)
    top = PR.recommend_top10_all_users(spark, small)
    per_user = top.groupBy("user_id").count().select(F.min("count"), F.max("count")).collect()[0]
    assert tuple(per_user) == (10, 10)


def test_top_predictions_follow_scoring(spark, small):
    scored = PC.outcome_scoring(spark, small).collect()
    order = sorted(scored, key=lambda r: (-r.prediction, -r.probability, r.record_id))[:100]
    top = sorted(PC.outcome_top_predictions(spark, small).collect(), key=lambda r: r["rank"])
    assert [r.record_id for r in top] == [r.record_id for r in order]
    assert [r["rank"] for r in top] == list(range(1, len(order) + 1))


def test_rescored_ratings_are_factor_products(spark, small):
    factors = PR.recommender_fit(spark, small).collect()
    users = {r.id: np.array(r.features, dtype=np.float64) for r in factors if r.kind == "user"}
    items = {r.id: np.array(r.features, dtype=np.float64) for r in factors if r.kind == "movie"}
    own = PR.own_ratings_parse(spark, small).collect()
    rescored = PR.rescore_own_ratings(spark, small).collect()
    warm = [r for r in own if r.user_id in users and r.movie_id in items]
    assert len(rescored) == len(warm)
    for r in rescored:
        assert r.prediction == pytest.approx(float(users[r.user_id] @ items[r.movie_id]), rel=1e-4, abs=1e-5)
