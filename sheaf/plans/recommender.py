"""Recommender job: parse, summarise, merge, split, fit, evaluate, rescore, recommend.

Inputs are the general ratings, the personal ``::`` rating lines and the
movie catalog.  The job writes the quarantined lines, the rescored personal
ratings, the top-100 recommendations and the fitted model, and returns one
summary row.

    python -m sheaf.plans.recommender --ratings <parquet> --own-lines <parquet> \
        --movies <parquet> --out <folder>
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.operators import ratings as RT
from sheaf.operators import recommendation as R
from sheaf.operators import similarity as SM
from sheaf.operators.relational import side_by_side
from sheaf.plans.ingest import write_both
from sheaf.session import load_table, scratch_path


def _own(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return RT.split_rating_lines(load_table(spark, root, "own_rating_lines"), keep=["line_no"])


def _split(spark: SparkSession, root: str) -> DataFrame:
    merged = R.merge_ratings(load_table(spark, root, "ratings"), _own(spark, root)[0])
    return R.split_ratings(merged)


def _model(split: DataFrame):
    return R.fit_recommender(split.where(F.col("part") == "train"))


def own_ratings_parse(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Valid personal rating lines: line_no, user_id, movie_id, rating, ts.

    Writes them, and the malformed lines as ``quarantine``, under ``out``, a
    scratch folder by default.
    """
    lines = load_table(spark, root, "own_rating_lines")
    split = partial(RT.split_rating_lines, keep=["line_no"])
    return write_both(spark, lines, split, out or scratch_path(spark, "own-ratings"), "own_ratings")


def own_ratings_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Malformed personal rating lines with line_no, line and reason."""
    return _own(spark, root)[1]


def rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Distinct rating rows, distinct users and catalog rows."""
    return R.rating_summary(load_table(spark, root, "ratings"), load_table(spark, root, "movies"))


def merge_ratings(spark: SparkSession, root: str) -> DataFrame:
    """General ratings followed by the valid personal ones."""
    return R.merge_ratings(load_table(spark, root, "ratings"), _own(spark, root)[0])


def ratings_keyed_split(spark: SparkSession, root: str) -> DataFrame:
    """Merged ratings with a keyed 75/25 part."""
    return _split(spark, root)


def ratings_random_split(spark: SparkSession, root: str) -> DataFrame:
    """Merged ratings with a seeded random 75/25 part."""
    from sheaf.operators.relational import random_split_labeled

    return random_split_labeled(merge_ratings(spark, root), [0.75, 0.25], seed=42)


def cold_test_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Test ratings whose user or movie has no train row."""
    return R.cold_test_pairs(_split(spark, root))


def candidate_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Each personal user paired with every catalog movie."""
    return R.candidate_pairs(_own(spark, root)[0], load_table(spark, root, "movies"))


def attach_titles(spark: SparkSession, root: str) -> DataFrame:
    """Every rating with its catalog title."""
    ratings = load_table(spark, root, "ratings").select("user_id", "movie_id", "ts")
    return R.attach_titles(ratings, load_table(spark, root, "movies"))


def rmse_fixed_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out RMSE of predicting each movie's mean train rating."""
    return R.rmse_movie_mean(_split(spark, root))


def recommender_fit(spark: SparkSession, root: str) -> DataFrame:
    """User and movie factors of the model fitted on the train part."""
    return R.factors(_model(_split(spark, root)))


def recommender_holdout_rmse(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out RMSE of the factorisation, cold pairs predicted as 0."""
    split = _split(spark, root)
    return R.holdout_rmse(_model(split), split)


def rescore_own_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Predicted scores of the personal users' rated movies, with titles."""
    split = _split(spark, root)
    return R.rescore_rated(_model(split), _own(spark, root)[0], load_table(spark, root, "movies"))


def recommend_own_users(spark: SparkSession, root: str) -> DataFrame:
    """Top 100 catalog movies for each personal user."""
    split = _split(spark, root)
    return R.recommend(_model(split), _own(spark, root)[0], load_table(spark, root, "movies"), 100)


def recommend_top10_all_users(spark: SparkSession, root: str) -> DataFrame:
    """Top 10 trained movies for every trained user."""
    split = _split(spark, root)
    return R.recommend_all_users(_model(split), 10)


def similar_movies(spark: SparkSession, root: str) -> DataFrame:
    """The ten movies most like each movie by the ratings of the same people."""
    return SM.similar_movies(load_table(spark, root, "ratings"), load_table(spark, root, "movies"))


def run_recommender_job(
    spark: SparkSession, ratings: DataFrame, own_lines: DataFrame, movies: DataFrame, out: str, num_blocks: int = R.ALS_BLOCKS
) -> DataFrame:
    """The whole job; writes side tables and the model under ``out`` and returns the summary.

    Give large tables more ``num_blocks``: each side of the model is fitted by that many tasks.
    """
    own, bad = RT.split_rating_lines(own_lines, keep=["line_no"])
    bad.write.mode("overwrite").parquet(f"{out}/own_lines_quarantine")
    summary = R.rating_summary(ratings, movies)
    split = R.split_ratings(R.merge_ratings(ratings, own))
    model = R.fit_recommender(split.where(F.col("part") == "train"), num_blocks=num_blocks)
    model.write().overwrite().save(f"{out}/model")
    R.rescore_rated(model, own, movies).write.mode("overwrite").parquet(f"{out}/rescored_own")
    R.recommend(model, own, movies, 100).write.mode("overwrite").parquet(f"{out}/recommendations")
    evaluation = R.holdout_rmse(model, split).select("n_test", "rmse")
    side_by_side(summary, evaluation).write.mode("overwrite").parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/summary")


def recommender_job(spark: SparkSession, root: str) -> DataFrame:
    """The whole job on the tables in ``root``, written to a scratch folder."""
    return run_recommender_job(
        spark,
        load_table(spark, root, "ratings"),
        load_table(spark, root, "own_rating_lines"),
        load_table(spark, root, "movies"),
        scratch_path(spark, "recommender"),
    )


def train_recommender(ratings: DataFrame, model_path: str, num_blocks: int = R.ALS_BLOCKS) -> None:
    """Fit the model on all general ``ratings`` and save it."""
    R.fit_recommender(ratings, num_blocks=num_blocks).write().overwrite().save(model_path)


def run_newcomer_job(spark: SparkSession, model_path: str, own_lines: DataFrame, movies: DataFrame, out: str) -> DataFrame:
    """Recommend movies to people whose ratings came after training, with the saved model and no new fit.

    Writes the malformed rating lines and the recommendations under ``out``.
    """
    own, bad = RT.split_rating_lines(own_lines, keep=["line_no"])
    bad.write.mode("overwrite").parquet(f"{out}/own_lines_quarantine")
    model = ALSModel.load(model_path)
    R.recommend_newcomers(model.itemFactors, own, movies, 100).write.mode("overwrite").parquet(f"{out}/recommendations")
    return spark.read.parquet(f"{out}/recommendations")


def newcomer_recommend_job(spark: SparkSession, root: str) -> DataFrame:
    """Train on the general ratings in ``root``, then recommend to the personal users by the saved model."""
    out = scratch_path(spark, "newcomers")
    train_recommender(load_table(spark, root, "ratings"), f"{out}/model")
    return run_newcomer_job(spark, f"{out}/model", load_table(spark, root, "own_rating_lines"), load_table(spark, root, "movies"), out)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("--ratings", required=True)
    parser.add_argument("--own-lines", required=True)
    parser.add_argument("--movies", required=True)
    parser.add_argument("--out", required=True)
    parser.add_argument("--blocks", type=int, default=R.ALS_BLOCKS, help="tasks that fit each side of the model")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("recommender-job").getOrCreate()
    run_recommender_job(
        spark,
        spark.read.parquet(args.ratings),
        spark.read.parquet(args.own_lines),
        spark.read.parquet(args.movies),
        args.out,
        args.blocks,
    ).show(truncate=False)


if __name__ == "__main__":
    main()
