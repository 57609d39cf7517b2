"""Rating parsing, splits, cold pairs, ALS scoring invariants and top-N ranking."""

from __future__ import annotations

import os

import numpy as np
import pytest
from oracle import assert_same
from pyspark.sql import functions as F

from sheaf.operators import ratings as RT
from sheaf.operators import recommendation as R
from sheaf.plans import recommender as P


def _lines(spark, rows):
    return spark.createDataFrame(list(enumerate(rows)), "line_no bigint, line string")


def test_rating_line_rules(spark):
    # Invented rating lines, some deliberately malformed.
    rows = [
        "0::10::4::1709299548::Paper: Falcon Returns (1980)",
        "0:: 11 ::0::1709299548::Seen (2001)",
        "0::12::3.5::1709299548",
        "0::13::4",
        "",
        "0::x::4::1709299548::Bad",
        "0::14::4::17092995480000000000000",
        "2147483648::1::1::1",
        "1::2::3::4::",
    ]
    valid, bad = RT.split_rating_lines(_lines(spark, rows), keep=["line_no"])
    got = {r.line_no: (r.user_id, r.movie_id, r.rating, r.ts) for r in valid.collect()}
    assert got == {
        0: (0, 10, 4.0, 1709299548),
        1: (0, 11, 0.0, 1709299548),
        2: (0, 12, 3.5, 1709299548),
        8: (1, 2, 3.0, 4),
    }
    reasons = {r.line_no: r.reason for r in bad.collect()}
    assert reasons == {3: "too_few_fields", 4: "too_few_fields", 5: "bad_id", 6: "bad_timestamp", 7: "bad_id"}


def test_catalog_line_keeps_colons(spark):
    # Invented catalog lines.
    rows = ["1::Star: Wars, The (1977)::Action|Sci-Fi", "2::Odd:::Drama", "x::Bad::Drama", "3::Plain (1999)::Comedy"]
    valid, bad = RT.split_catalog_lines(spark.createDataFrame([(r,) for r in rows], "line string"))
    got = {r.movie_id: r.title for r in valid.collect()}
    assert got == {1: "Star: Wars, The (1977)", 2: "Odd:", 3: "Plain (1999)"}
    assert bad.count() == 1


def test_rating_lines_round_trip(spark):
    df = spark.createDataFrame([(1, 2, 4.0, 10), (3, 4, 2.5, 20)], "user_id bigint, movie_id bigint, rating float, ts bigint")
    back, bad = RT.split_rating_lines(RT.rating_lines(df))
    assert bad.count() == 0
    assert sorted(tuple(r) for r in back.collect()) == [(1, 2, 4.0, 10), (3, 4, 2.5, 20)]


def test_summary_merge_and_titles(spark):
    # Invented ratings and catalog rows.
    ratings = spark.createDataFrame(
        [(1, 10, 4.0, 5), (1, 10, 4.0, 5), (1, 10, 5.0, 9), (2, 99, 3.0, 1)],
        "user_id bigint, movie_id bigint, rating float, ts bigint",
    )
    movies = spark.createDataFrame(
        [(10, "A (1990)", "Drama"), (10, "B (1991)", "Drama"), (11, "C (2000)", "Comedy")],
        "movie_id bigint, title string, genres string",
    )
    s = R.rating_summary(ratings, movies).collect()[0]
    assert (s.n_ratings, s.n_users, s.n_movies) == (3, 2, 3)
    titled = R.attach_titles(ratings.select("user_id", "movie_id", "ts"), movies).collect()
    assert len(titled) == 4
    assert {r.movie_id: r.title for r in titled} == {10: "B (1991)", 99: None}
    own = spark.createDataFrame([(7, 10, 0.0, 3)], "user_id int, movie_id int, rating float, ts int")
    merged = R.merge_ratings(ratings, own)
    assert merged.count() == 5 and dict(merged.dtypes)["user_id"] == "int"


def test_cold_pairs(spark):
    split = spark.createDataFrame(
        [(1, 10, 4.0, 1, "train"), (2, 11, 3.0, 2, "train"), (1, 11, 2.0, 3, "test"),
         (3, 10, 5.0, 4, "test"), (1, 12, 1.0, 5, "test"), (3, 12, 1.0, 6, "test")],
        "user_id int, movie_id int, rating float, ts bigint, part string",
    )
    got = sorted((r.user_id, r.movie_id, r.cold_user, r.cold_item) for r in R.cold_test_pairs(split).collect())
    assert got == [(1, 12, False, True), (3, 10, True, False), (3, 12, True, True)]


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(1)
    u = rng.random((40, 3))
    v = rng.random((30, 3))
    full = u @ v.T
    rows = [(i, j, float(np.clip(np.round(full[i, j] * 2), 1, 5)), 1000 + i * 100 + j)
            for i in range(40) for j in range(30) if rng.random() < 0.6]
    df = spark.createDataFrame(rows, "user_id int, movie_id int, rating float, ts bigint")
    return R.split_ratings(df).checkpoint(eager=True)


def test_factors_non_negative_and_scores_are_dot_products(spark, planted):
    model = R.fit_recommender(planted.where("part = 'train'"))
    uf = {r.id: np.array(r.features) for r in model.userFactors.collect()}
    vf = {r.id: np.array(r.features) for r in model.itemFactors.collect()}
    assert all((f >= 0).all() for f in list(uf.values()) + list(vf.values()))
    pairs = spark.createDataFrame([(0, 0), (1, 2), (39, 29), (999, 0), (0, 999)], "user_id int, movie_id int")
    got = {(r.user_id, r.movie_id): r.prediction for r in R.predict(model, pairs, "zero").collect()}
    for (i, j), p in got.items():
        want = float(uf[i] @ vf[j]) if i in uf and j in vf else 0.0
        assert p == pytest.approx(want, rel=1e-5, abs=1e-6)
    assert R.predict(model, pairs, "drop").count() == 3
    ev = R.holdout_rmse(model, planted).collect()[0]
    test = planted.where("part = 'test'")
    rms = test.agg(F.sqrt(F.avg(F.col("rating") ** 2))).collect()[0][0]
    assert ev.n_test == test.count() and ev.rmse < rms


def test_recommend_ranks_and_cold_user(spark, planted):
    model = R.fit_recommender(planted.where("part = 'train'"))
    movies = spark.createDataFrame(
        [(j, f"T{j}", "g") for j in range(35)] + [(3, "T3 again", "g")], "movie_id bigint, title string, genres string"
    )
    users = spark.createDataFrame([(0,), (5,), (777,)], "user_id int")
    recs = R.recommend(model, users, movies, n=10).collect()
    by_user = {}
    for r in recs:
        by_user.setdefault(r.user_id, []).append(r)
    assert sorted(by_user) == [0, 5, 777]
    cold = sorted(by_user[777], key=lambda r: r["rank"])
    assert [r.movie_id for r in cold] == list(range(10)) and all(r.prediction == 0.0 for r in cold)
    warm = sorted(by_user[0], key=lambda r: r["rank"])
    keys = [(-r.prediction, r.movie_id) for r in warm]
    assert keys == sorted(keys) and [r["rank"] for r in warm] == list(range(1, 11))
    top_all = R.recommend_all_users(model, 5).collect()
    per_user = {}
    for r in top_all:
        per_user.setdefault(r.user_id, []).append(r)
    assert all(len(v) == 5 for v in per_user.values())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rating_queries_match_sql(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    t = ["ratings", "movies", "own_rating_lines"]
    own = RT.OWN_RATINGS_PARSE_SQL
    assert_same(P.own_ratings_parse(spark, root), root, own, t)
    assert_same(P.own_ratings_quarantine(spark, root), root, RT.OWN_RATINGS_QUARANTINE_SQL, t)
    assert_same(P.rating_summary(spark, root), root, R.RATING_SUMMARY_SQL, t)
    assert_same(P.merge_ratings(spark, root), root, R.merged_ratings_sql(own), t)
    assert_same(P.ratings_keyed_split(spark, root), root, R.keyed_split_sql(own), t)
    assert_same(P.cold_test_pairs(spark, root), root, R.cold_test_pairs_sql(own), t)
    assert_same(P.candidate_pairs(spark, root), root, R.candidate_pairs_sql(own), t)
    assert_same(P.attach_titles(spark, root), root, R.ATTACH_TITLES_SQL, t)
    assert_same(P.rmse_fixed_prediction(spark, root), root, R.rmse_movie_mean_sql(own), t)


def test_top_n_for_all_users_breaks_ties_by_movie_id(spark):
    # Every rating equal: many users end with identical scores for many movies.
    rows = [(u, m, 3.0, u * 100 + m) for u in range(6) for m in range(25)]
    train = spark.createDataFrame(rows, "user_id int, movie_id int, rating float, ts bigint")
    model = R.fit_recommender(train, rank=2, max_iter=5)
    got = R.recommend_all_users(model, 10).collect()
    uf = {r.id: np.array(r.features, dtype=np.float64) for r in model.userFactors.collect()}
    vf = {r.id: np.array(r.features, dtype=np.float64) for r in model.itemFactors.collect()}
    by_user = {}
    for r in got:
        by_user.setdefault(r.user_id, []).append(r)
    assert sorted(by_user) == list(range(6))
    for u, recs in by_user.items():
        recs.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in recs] == list(range(1, 11))
        scores = {m: np.float32(uf[u] @ vf[m]) for m in vf}
        cut = sorted(scores.values(), reverse=True)[9]
        # Every movie scoring strictly above the 10th score is in the list.
        assert {m for m, s in scores.items() if s > cut * (1 + 1e-6)} <= {r.movie_id for r in recs}
        keys = [(-r.prediction, r.movie_id) for r in recs]
        assert keys == sorted(keys)
        # Movies tied with the 10th score but left out have larger ids than those kept.
        tol = 1e-6 * max(abs(cut), 1e-12)
        listed = {r.movie_id for r in recs}
        tied_in = [m for m in listed if abs(scores[m] - cut) <= tol]
        tied_out = [m for m, s in scores.items() if abs(s - cut) <= tol and m not in listed]
        assert not tied_out or min(tied_out) > max(tied_in)


def test_recommend_equals_all_pairs_for_any_block_size(spark, planted, monkeypatch):
    model = R.fit_recommender(planted.where("part = 'train'"))
    # Catalog: trained ids 0..24 only (25..29 trained but not listed), plus untrained ids 40..44.
    movies = spark.createDataFrame(
        [(j, f"T{j}", "g") for j in list(range(25)) + list(range(40, 45))],
        "movie_id bigint, title string, genres string",
    )
    users = spark.createDataFrame([(u,) for u in range(0, 40, 3)] + [(500,), (501,)], "user_id int")
    pairs = R.predict(model, R.candidate_pairs(users, movies)).collect()
    by_user = {}
    for r in sorted(pairs, key=lambda r: (-r.prediction, r.movie_id)):
        by_user.setdefault(r.user_id, []).append((r.movie_id, r.prediction))
    for rows in (R.BLOCK_ROWS, 7):
        monkeypatch.setattr(R, "BLOCK_ROWS", rows)
        got = sorted((r.user_id, r["rank"], r.movie_id, r.prediction) for r in R.recommend(model, users, movies, n=8).collect())
        assert [g[:3] for g in got] == [(u, i + 1, m) for u in sorted(by_user) for i, (m, _) in enumerate(by_user[u][:8])]
        assert np.allclose([g[3] for g in got], [p for u in sorted(by_user) for _, p in by_user[u][:8]], atol=1e-5)
    rows_b = [g[:3] for g in got]
    assert [m for u, _, m in rows_b if u == 500] == [0, 1, 2, 3, 4, 5, 6, 7]


def test_wide_ids_through_a_dense_id_table(spark):
    from sheaf.operators.relational import dense_ids

    # Invented ratings whose ids do not fit in 32 bits.
    base = 1 << 40
    rows = [(base + u, base * 2 + m, float(1 + (u + m) % 5)) for u in range(12) for m in range(9)]
    wide = spark.createDataFrame(rows, "user_key bigint, movie_key bigint, rating float")
    users = dense_ids(wide, "user_key", "user_id")
    items = dense_ids(wide, "movie_key", "movie_id")
    assert sorted(r.user_id for r in users.collect()) == list(range(1, 13))
    mapped = wide.join(users, "user_key").join(items, "movie_key").select("user_id", "movie_id", "rating")
    model = R.fit_recommender(mapped, rank=3, max_iter=5)
    back = (
        R.recommend_all_users(model, 3)
        .join(users, "user_id")
        .join(items, "movie_id")
        .select("user_key", "rank", "movie_key")
    )
    got = back.collect()
    assert len(got) == 12 * 3
    assert all(r.user_key >= base and r.movie_key >= 2 * base for r in got)


def test_newcomers_are_solved_against_fixed_movie_factors(spark):
    """The factors fulfil the conditions of the non-negative least squares problem, for every user on their own."""
    rng = np.random.default_rng(9)
    factors = {m: rng.random(4) * (rng.random(4) > 0.3) for m in range(1, 30)}
    items = spark.createDataFrame([(m, f.tolist()) for m, f in factors.items()], "id int, features array<float>")
    rows = [(u, int(m), float(rng.integers(0, 6))) for u in range(1, 40) for m in rng.integers(1, 33, rng.integers(1, 25))]
    rows += [rows[0], (99, 1000, 5.0)]
    ratings = spark.createDataFrame(rows, "user_id int, movie_id int, rating float")
    found = {r.id: np.array(r.features) for r in R.fold_in_users(items, ratings, 0.01).collect()}
    assert set(found) == {u for u, _, _ in rows} and not found[99].any()
    single = {m: np.array(np.float32(f), float) for m, f in factors.items()}
    for user, x in found.items():
        own = [(single[m], r) for u, m, r in rows if u == user and m in single]
        slope = sum(((m @ x - r) * m for m, r in own), 0.01 * len(own) * x)
        assert (x >= 0).all() and np.all(slope > -1e-8) and np.allclose(slope * x, 0, atol=1e-7)
    movies = spark.createDataFrame([(m, f"Movie {m}") for m in range(1, 35)], "movie_id bigint, title string")
    top = R.recommend_newcomers(items, ratings, movies, 5).where("user_id = 1").orderBy("rank").collect()
    scores = {m: float(np.float32(found[1] @ single[m])) if m in single else 0.0 for m in range(1, 35)}
    assert [r.movie_id for r in top] == sorted(scores, key=lambda m: (-scores[m], m))[:5] and top[0].title == f"Movie {top[0].movie_id}"
