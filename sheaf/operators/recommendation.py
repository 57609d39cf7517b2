"""Movie recommendation: summaries, merged and split ratings, ALS factorisation, top-N.

The factorisation is Spark's block ALS (``pyspark.ml.recommendation.ALS``);
scoring, cold-start handling and ranking are DataFrame joins and windows.
A pair is *cold* when its user or movie has no training row, so the model
has no factor for it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheaf.operators.relational import (
    keyed_split,
    side_by_side,
    top_k_per_group,
)

# Settings of the rating factorisation: rank 10, 10 sweeps, L2 weight 0.01,
# non-negative factors, seed 42; the keyed 75/25 split uses seed 42.
ALS_RANK = 10
ALS_BLOCKS = 10
ALS_MAX_ITER = 10
ALS_REG = 0.01
ALS_SEED = 42
SPLIT_SEED = 42
TRAIN_SHARE = 0.75

# Users and movies are scored against each other in blocks of about so many.
BLOCK_ROWS = 1 << 13


def rating_summary(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """One row: distinct whole rating rows, distinct users, catalog rows.

    Each count is its own aggregation (partial aggregation dedups before the
    shuffle), which avoids the row expansion a plan with two distinct
    aggregates in one pass would need.
    """
    n_ratings = ratings.select("user_id", "movie_id", "rating", "ts").distinct().agg(
        F.count(F.lit(1)).alias("n_ratings")
    )
    n_users = ratings.select("user_id").distinct().agg(F.count(F.lit(1)).alias("n_users"))
    n_movies = movies.agg(F.count(F.lit(1)).alias("n_movies"))
    return side_by_side(n_ratings, n_users, n_movies)


def merge_ratings(ratings: DataFrame, own: DataFrame) -> DataFrame:
    """All general ratings followed by the personal ones, repeats kept, ids as int."""
    cols = [
        F.col("user_id").cast("int").alias("user_id"),
        F.col("movie_id").cast("int").alias("movie_id"),
        F.col("rating").cast("float").alias("rating"),
        F.col("ts").cast("bigint").alias("ts"),
    ]
    return ratings.select(*cols).unionByName(own.select(*cols))


def split_ratings(merged: DataFrame, seed: int = SPLIT_SEED, train_share: float = TRAIN_SHARE) -> DataFrame:
    """Add ``part``: a keyed train/test split on (user, movie, ts), so equal rows land together."""
    return keyed_split(merged, seed, train_share, ["user_id", "movie_id", "ts"])


def _known(train: DataFrame, key: str, flag: str) -> DataFrame:
    return train.select(key).distinct().withColumn(flag, F.lit(True))


def flag_cold(test: DataFrame, train: DataFrame) -> DataFrame:
    """Add ``cold_user`` and ``cold_item``: whether the user or movie is absent from ``train``."""
    users = _known(train, "user_id", "_u")
    items = _known(train, "movie_id", "_i")
    return (
        test.join(users, "user_id", "left")
        .join(items, "movie_id", "left")
        .withColumn("cold_user", F.col("_u").isNull())
        .withColumn("cold_item", F.col("_i").isNull())
        .drop("_u", "_i")
    )


def cold_test_pairs(split: DataFrame) -> DataFrame:
    """Test rows whose user or movie never occurs in the train rows."""
    train = split.where(F.col("part") == "train")
    test = split.where(F.col("part") == "test")
    return (
        flag_cold(test, train)
        .where(F.col("cold_user") | F.col("cold_item"))
        .select("user_id", "movie_id", "rating", "ts", "cold_user", "cold_item")
    )


def catalog_titles(movies: DataFrame) -> DataFrame:
    """One title per movie id: the one that sorts last by code point."""
    return movies.groupBy("movie_id").agg(F.max("title").alias("title"))


def attach_titles(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Left-join the catalog title by ``movie_id``; unknown ids get NULL, rows never multiply."""
    titles = catalog_titles(movies)
    return df.join(titles.withColumnRenamed("movie_id", "_mid"), df["movie_id"] == F.col("_mid"), "left").drop("_mid")


def rmse_movie_mean(split: DataFrame) -> DataFrame:
    """Hold-out RMSE of predicting each movie's mean train rating (0 for unseen movies)."""
    means = (
        split.where(F.col("part") == "train")
        .groupBy("movie_id")
        .agg(F.avg("rating").alias("prediction"))
    )
    test = split.where(F.col("part") == "test")
    scored = test.join(means, "movie_id", "left").withColumn(
        "prediction", F.coalesce("prediction", F.lit(0.0))
    )
    return scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).alias("rmse"),
    )


def fit_recommender(
    train: DataFrame,
    rank: int = ALS_RANK,
    max_iter: int = ALS_MAX_ITER,
    reg: float = ALS_REG,
    nonnegative: bool = True,
    seed: int = ALS_SEED,
    num_blocks: int = ALS_BLOCKS,
) -> ALSModel:
    """Explicit-feedback ALS on ``(user_id, movie_id, rating)``; cold pairs score NaN.

    Users and movies are each split into ``num_blocks`` blocks, and every sweep
    runs that many tasks per side.  The starting factors depend on the blocks, so
    the default is fixed: the same ratings give the same model on any cluster.
    """
    als = ALS(
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        rank=rank,
        maxIter=max_iter,
        regParam=reg,
        nonnegative=nonnegative,
        seed=seed,
        userCol="user_id",
        itemCol="movie_id",
        ratingCol="rating",
        coldStartStrategy="nan",
        implicitPrefs=False,
    )
    return als.fit(train.select("user_id", "movie_id", "rating"))


def factors(model: ALSModel) -> DataFrame:
    """The fitted factors as rows ``(kind, id, features)``, kind ``user`` or ``movie``."""
    users = model.userFactors.select(F.lit("user").alias("kind"), "id", "features")
    items = model.itemFactors.select(F.lit("movie").alias("kind"), "id", "features")
    return users.unionByName(items)


def predict(model: ALSModel, pairs: DataFrame, cold: str = "zero") -> DataFrame:
    """Add ``prediction``, the factor dot product; ``cold`` = ``zero``, ``drop`` or ``nan``.

    Predictions are not clipped to the rating scale.
    """
    scored = model.transform(pairs)
    if cold == "zero":
        return scored.withColumn(
            "prediction", F.when(F.isnan("prediction"), F.lit(0.0)).otherwise(F.col("prediction")).cast("float")
        )
    if cold == "drop":
        return scored.where(~F.isnan("prediction"))
    if cold == "nan":
        return scored
    raise ValueError(f"unknown cold-start policy {cold!r}")


def holdout_rmse(model: ALSModel, split: DataFrame) -> DataFrame:
    """One row: test rows, cold test rows, and RMSE with cold pairs predicted as 0."""
    test = split.where(F.col("part") == "test")
    scored = model.transform(test)
    cold = F.isnan("prediction")
    pred = F.when(cold, F.lit(0.0)).otherwise(F.col("prediction").cast("double"))
    return scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count(F.when(cold, 1)).alias("n_cold"),
        F.sqrt(F.avg(F.pow(F.col("rating").cast("double") - pred, 2))).alias("rmse"),
    )


def candidate_pairs(users: DataFrame, movies: DataFrame) -> DataFrame:
    """Every distinct target user paired with every distinct catalog movie id.

    The product is the result; Spark broadcasts a side whose measured size allows it.
    """
    u = users.select("user_id").distinct()
    m = movies.select(F.col("movie_id").cast("bigint").alias("movie_id")).distinct()
    return m.crossJoin(u).select("user_id", "movie_id")


def rescore_rated(model: ALSModel, own: DataFrame, movies: DataFrame) -> DataFrame:
    """Scores of the users' own rated movies with titles; cold pairs are dropped."""
    pairs = own.select("user_id", "movie_id")
    scored = predict(model, pairs, cold="drop")
    return attach_titles(scored, movies).select(
        "user_id", "movie_id", "title", F.col("prediction").cast("float").alias("prediction")
    )


def _best_in_block(n: int, users: pa.Table, movies: pa.Table) -> pa.Table:
    """The ``n`` best movies of a block for each user of a block; equal scores go to the smaller movie id."""

    def ids_and_factors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        features = table.column("features").to_pylist()
        rank = max((len(f) for f in features if f), default=1)
        return table.column("id").to_numpy(), np.array([f or [0.0] * rank for f in features], np.float64)

    user_ids, u = ids_and_factors(users)
    movie_ids, v = ids_and_factors(movies.sort_by("id"))
    if u.shape[1] != v.shape[1]:  # one side has no factors at all
        u, v = np.zeros((len(u), 1)), np.zeros((len(v), 1))
    found = []
    for start in range(0, len(u), 256):
        scores = (u[start : start + 256] @ v.T).astype(np.float32)
        least = np.partition(scores, -n, axis=1)[:, -n] if n < len(v) else np.full(len(scores), -np.inf)
        user, movie = np.nonzero(scores >= least[:, None])
        value = scores[user, movie]
        order = np.lexsort((movie, -value, user))
        place = np.arange(len(user)) - np.searchsorted(user, user)
        kept = order[place < n]
        found.append((user_ids[start + user[kept]], movie_ids[movie[kept]], value[kept]))
    columns = [pa.array(np.concatenate(c)) for c in zip(*found, strict=True)]
    return pa.table(columns, ["user_id", "movie_id", "prediction"])


def _top_scored(users: DataFrame, movies: DataFrame, n: int) -> DataFrame:
    """``user_id, rank, movie_id, prediction``: the ``n`` best ``movies`` of each of the ``users``.

    Both have ``id, features`` with distinct ids; without features a row scores 0.
    Every block of users meets every block of movies in a task of its own, which
    returns at most ``n`` rows a user, so pairs never become rows.
    """
    n_users, n_movies = (F.lit(df.count() // BLOCK_ROWS + 1) for df in (users, movies))

    def dealt(df: DataFrame, own: str, own_blocks: Column, other: str, other_blocks: Column) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0).cast("bigint"), other_blocks.cast("bigint") - 1))
        return df.select("id", "features", F.pmod(F.xxhash64("id"), own_blocks).cast("bigint").alias(own), every.alias(other))

    def compare(user_block: pa.Table, movie_block: pa.Table) -> pa.Table:
        if not (user_block.num_rows and movie_block.num_rows):
            return empty
        return _best_in_block(n, user_block, movie_block)

    empty = pa.table([pa.array([], pa.int32()), pa.array([], pa.int32()), pa.array([], pa.float32())], ["user_id", "movie_id", "prediction"])
    left = dealt(users, "i", n_users, "j", n_movies).groupBy("i", "j")
    right = dealt(movies, "j", n_movies, "i", n_users).groupBy("i", "j")
    best = left.cogroup(right).applyInArrow(compare, "user_id int, movie_id int, prediction float")
    return top_k_per_group(best, ["user_id"], [F.col("prediction").desc(), F.col("movie_id").asc()], n).select(
        "user_id", "rank", "movie_id", "prediction"
    )


def recommend(model: ALSModel, users: DataFrame, movies: DataFrame, n: int = 100) -> DataFrame:
    """Top ``n`` catalog movies per target user by score, cold pairs scoring 0.

    Rated movies stay in.  Ties go to the smaller movie id, so a user with
    no training row gets the ``n`` lowest ids, all 0.
    """
    target = users.select(F.col("user_id").cast("int").alias("id")).where("id is not null").distinct()
    return _top_of_catalog(target.join(model.userFactors, "id", "left"), model.itemFactors, movies, n)


def _top_of_catalog(users: DataFrame, item_factors: DataFrame, movies: DataFrame, n: int) -> DataFrame:
    """The ``n`` best catalog movies, with titles, for ``users`` (``id, features``)."""
    catalog = movies.select(F.col("movie_id").cast("int").alias("id")).where("id is not null").distinct()
    top = _top_scored(users, catalog.join(item_factors, "id", "left"), n)
    return attach_titles(top, movies).select(
        "user_id", "rank", F.col("movie_id").cast("bigint").alias("movie_id"), "title", "prediction"
    )


def _least_squares(gram: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The non-negative ``x`` that minimises x'Gx - 2t'x for a positive definite ``gram``, by active sets."""
    x, free = np.zeros(len(target)), np.zeros(len(target), bool)
    for _ in range(30 * len(target)):
        slope = np.where(free, -np.inf, target - gram @ x)
        if slope.max() <= 1e-12 * max(np.abs(target).max(), 1e-300):
            break
        free[slope.argmax()] = True
        while free.any():
            step = np.zeros(len(x))
            step[free] = np.linalg.solve(gram[np.ix_(free, free)], target[free])
            low = free & (step <= 0)
            if not low.any():
                x = step
                break
            x = x + (x[low] / (x[low] - step[low])).min() * (step - x)
            free &= x > 1e-14 * max(x.max(), 1e-300)
            x[~free] = 0.0
    return x


def fold_in_users(item_factors: DataFrame, ratings: DataFrame, reg: float = ALS_REG) -> DataFrame:
    """``id, features`` of every user in ``ratings``, solved against fixed ``item_factors`` (``id, features``).

    The features are the non-negative ones with the least squared error on the user's
    ratings plus ``reg`` times their number times the squared length, as in training.
    Movies without factors have no say; without any rated movie the features are zero.
    Ratings are added up to one small system a user before the shuffle, so a user with
    very many ratings costs no more than others.
    """
    rank = len(item_factors.select("features").first()["features"])
    pairs = [(i, j) for i in range(rank) for j in range(i, rank)]
    items = item_factors.select("id", *[F.col("features")[i].cast("double").alias(f"f{i}") for i in range(rank)])
    rated = ratings.select("user_id", F.col("movie_id").alias("id"), F.col("rating").cast("double").alias("rating")).join(items, "id", "left")
    known = F.col("f0").isNotNull()
    sums = rated.groupBy(F.col("user_id").alias("id")).agg(
        F.count_if(known).alias("n"),
        F.array(*[F.coalesce(F.sum(F.col(f"f{i}") * F.col(f"f{j}")), F.lit(0.0)) for i, j in pairs]).alias("products"),
        F.array(*[F.coalesce(F.sum(F.col(f"f{i}") * F.col("rating")), F.lit(0.0)) for i in range(rank)]).alias("target"),
    )

    def solve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        upper = tuple(np.array(pairs).T)
        for batch in batches:
            found = []
            for n, products, target in zip(*(batch.column(c).to_pylist() for c in ("n", "products", "target")), strict=True):
                gram = np.zeros((rank, rank))
                gram[upper] = products
                gram = gram + np.triu(gram, 1).T + np.eye(rank) * (reg * n)
                found.append(_least_squares(gram, np.array(target)) if n else np.zeros(rank))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([x.tolist() for x in found], pa.list_(pa.float64()))], ["id", "features"])

    return sums.select(F.col("id").cast("int").alias("id"), "n", "products", "target").mapInArrow(solve, "id int, features array<double>")


def recommend_newcomers(item_factors: DataFrame, ratings: DataFrame, movies: DataFrame, n: int = 100) -> DataFrame:
    """Top ``n`` catalog movies for users that the model never saw, from their own ``ratings``.

    As ``recommend``, with the users' factors solved against the fixed ones of the movies.
    """
    users = fold_in_users(item_factors, ratings.where("user_id is not null"))
    return _top_of_catalog(users, item_factors, movies, n)


def recommend_all_users(model: ALSModel, n: int = 10) -> DataFrame:
    """Top ``n`` trained movies for every trained user, ranked by score then movie id."""
    return _top_scored(model.userFactors, model.itemFactors, n)


# Cross-check SQL (DuckDB).
RATING_SUMMARY_SQL = """
SELECT (SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id, rating, ts FROM ratings)) AS n_ratings,
       (SELECT count(DISTINCT user_id) FROM ratings) AS n_users,
       (SELECT count(*) FROM movies) AS n_movies
"""

ATTACH_TITLES_SQL = """
SELECT r.user_id, r.movie_id, r.ts, t.title
FROM ratings r LEFT JOIN (SELECT movie_id, max(title) AS title FROM movies GROUP BY movie_id) t
  ON r.movie_id = t.movie_id
"""

_KEYED_PART = """CASE WHEN CAST(('0x' || substr(md5('42:' || user_id || ':' || movie_id || ':' || ts), 1, 8)) AS BIGINT) % 10000 < 7500
     THEN 'train' ELSE 'test' END"""


def merged_ratings_sql(own_parse_sql: str) -> str:
    """Cross-check SQL of the merged ratings, given the SQL of the parsed personal lines."""
    return f"""
SELECT CAST(user_id AS INTEGER) AS user_id, CAST(movie_id AS INTEGER) AS movie_id, rating, ts FROM ratings
UNION ALL
SELECT user_id, movie_id, rating, ts FROM ({own_parse_sql})
"""


def keyed_split_sql(own_parse_sql: str) -> str:
    return f"SELECT *, {_KEYED_PART} AS part FROM ({merged_ratings_sql(own_parse_sql)})"


def cold_test_pairs_sql(own_parse_sql: str) -> str:
    return f"""
WITH s AS ({keyed_split_sql(own_parse_sql)}),
tu AS (SELECT DISTINCT user_id FROM s WHERE part = 'train'),
tm AS (SELECT DISTINCT movie_id FROM s WHERE part = 'train'),
f AS (SELECT s.user_id, s.movie_id, s.rating, s.ts,
             s.user_id NOT IN (SELECT user_id FROM tu) AS cold_user,
             s.movie_id NOT IN (SELECT movie_id FROM tm) AS cold_item
      FROM s WHERE part = 'test')
SELECT * FROM f WHERE cold_user OR cold_item
"""


def rmse_movie_mean_sql(own_parse_sql: str) -> str:
    return f"""
WITH s AS ({keyed_split_sql(own_parse_sql)}),
m AS (SELECT movie_id, avg(rating) AS p FROM s WHERE part = 'train' GROUP BY movie_id)
SELECT count(*) AS n_test, sqrt(avg(power(s.rating - coalesce(m.p, 0.0), 2))) AS rmse
FROM s LEFT JOIN m ON s.movie_id = m.movie_id WHERE s.part = 'test'
"""


def candidate_pairs_sql(own_parse_sql: str) -> str:
    return f"""
SELECT u.user_id, m.movie_id
FROM (SELECT DISTINCT user_id FROM ({own_parse_sql})) u, (SELECT DISTINCT movie_id FROM movies) m
"""
