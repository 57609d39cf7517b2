"""Post analytics job: read posts once, report top languages, devices and authors.

    python -m sheaf.plans.posts --posts <posts.parquet or JSON Lines folder> --out <folder>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from sheaf.operators import posts as O
from sheaf.session import load_table, scratch_path
from sheaf.sources.files import read_json_lines


def _posts(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "posts")


def post_bodies(spark: SparkSession, root: str) -> DataFrame:
    """Id and body of every post."""
    return O.post_bodies(_posts(spark, root))


def posts_by_author(spark: SparkSession, root: str) -> DataFrame:
    """Each post's body beside the author's display name."""
    return O.posts_by_author(_posts(spark, root))


def top_post_languages(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent author language lists, by posts."""
    return O.top_languages(_posts(spark, root))


def top_post_devices(spark: SparkSession, root: str) -> DataFrame:
    """The ten client applications with the most posts."""
    return O.top_devices(_posts(spark, root))


def active_authors(spark: SparkSession, root: str) -> DataFrame:
    """Authors with more than ten posts."""
    return O.active_authors(_posts(spark, root))


def earliest_latest_posts(spark: SparkSession, root: str) -> DataFrame:
    """The ten earliest and ten latest posts, which show the period that the posts cover."""
    return O.earliest_latest(_posts(spark, root))


def posts_per_display_name(spark: SparkSession, root: str) -> DataFrame:
    """Posts with a body per author display name."""
    return O.posts_per_display_name(_posts(spark, root))


def run_post_report(spark: SparkSession, posts: DataFrame, out: str) -> DataFrame:
    """Write the three-section report under ``out/report`` and return it."""
    O.activity_report(posts).write.mode("overwrite").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def post_activity_report(spark: SparkSession, root: str) -> DataFrame:
    """The report job on ``<root>/posts.parquet``, written to a scratch folder."""
    return run_post_report(spark, _posts(spark, root), scratch_path(spark, "post-report"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("--posts", required=True)
    parser.add_argument("--format", choices=["parquet", "json"], default="parquet")
    parser.add_argument("--out", required=True)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("post-report").getOrCreate()
    if args.format == "json":
        posts = read_json_lines(spark, args.posts, O.POSTS_SCHEMA)
    else:
        posts = spark.read.parquet(args.posts)
    run_post_report(spark, posts, args.out).orderBy("section", "rank").show(40, truncate=False)


if __name__ == "__main__":
    main()
