"""Analytics on nested social posts: projections, top-k groups, active authors, report.

Posts follow the activity-stream shape: ``actor`` and ``generator`` are
structs, ``actor.languages`` an ordered list.  Grouping keys are compared
exactly and NULL (a NULL struct or a NULL field) forms one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from sheaf.operators.relational import top_k

POSTS_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("posted_time", TimestampType()),
        StructField("verb", StringType()),
        StructField("body", StringType()),
        StructField(
            "actor",
            StructType(
                [
                    StructField("id", StringType()),
                    StructField("displayName", StringType()),
                    StructField("languages", ArrayType(StringType())),
                    StructField("followersCount", IntegerType()),
                ]
            ),
        ),
        StructField(
            "generator",
            StructType([StructField("displayName", StringType()), StructField("link", StringType())]),
        ),
    ]
)


def post_bodies(posts: DataFrame) -> DataFrame:
    """Id and body of every post, NULL and empty bodies kept."""
    return posts.select("id", "body")


def posts_by_author(posts: DataFrame) -> DataFrame:
    """Each post's body beside the author's display name (NULL when the actor is NULL)."""
    return posts.select("id", "body", F.col("actor.displayName").alias("author_name"))


def top_languages(posts: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent whole ``actor.languages`` lists, by posts.

    ``[en, ru]`` and ``[ru, en]`` are different groups; ties go to the smaller
    list (element-wise, prefix first) with the NULL group first.
    """
    counts = posts.groupBy(F.col("actor.languages").alias("languages")).agg(
        F.count(F.lit(1)).alias("n")
    )
    ranked = top_k(counts, [F.col("n").desc(), F.col("languages").asc_nulls_first()], k)
    return ranked.select("rank", "languages", "n")


def top_devices(posts: DataFrame, k: int = 10) -> DataFrame:
    """The k client applications (``generator.displayName``) with the most posts."""
    counts = posts.groupBy(F.col("generator.displayName").alias("device")).agg(
        F.count(F.lit(1)).alias("n")
    )
    ranked = top_k(counts, [F.col("n").desc(), F.col("device").asc_nulls_first()], k)
    return ranked.select("rank", "device", "n")


def active_authors(posts: DataFrame, more_than: int = 10) -> DataFrame:
    """Authors (``actor.id``) with strictly more than ``more_than`` posts, all rows counted."""
    return (
        posts.groupBy(F.col("actor.id").alias("author_id"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > more_than)
    )


def earliest_latest(posts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` earliest and the ``k`` latest posts; ties go to the id that sorts first.

    Repeated rows of one id count once.  Times and ids alone are ranked, and
    the rest of at most 2k posts follows by a broadcast join.
    """
    times = posts.select("posted_time", "id").distinct()
    sections = [
        top_k(times, [order, F.col("id").asc()], k).select(F.lit(name).alias("section"), "rank", "id")
        for name, order in (("earliest", F.col("posted_time").asc()), ("latest", F.col("posted_time").desc()))
    ]
    found = posts.join(F.broadcast(sections[0].unionByName(sections[1])), "id")
    author = F.col("actor.displayName").alias("author_name")
    return found.select("section", "rank", "id", "posted_time", author, "body").dropDuplicates(["section", "rank"])


EARLIEST_LATEST_POSTS_SQL = """
WITH once AS (SELECT id, any_value(posted_time) AS posted_time, first(actor.displayName) AS author_name, first(body) AS body
              FROM posts GROUP BY id)
SELECT 'earliest' AS section, CAST(row_number() OVER (ORDER BY posted_time, id) AS INTEGER) AS rank, *
FROM once QUALIFY rank <= 10
UNION ALL
SELECT 'latest', CAST(row_number() OVER (ORDER BY posted_time DESC, id) AS INTEGER) AS rank, *
FROM once QUALIFY rank <= 10
"""


def posts_per_display_name(posts: DataFrame) -> DataFrame:
    """Posts with a non-NULL body per exact display name (names shared by ids merge)."""
    return posts.groupBy(F.col("actor.displayName").alias("author_name")).agg(
        F.count("body").alias("n_bodies")
    )


def posts_per_display_name_sql(posts: DataFrame, view: str = "posts") -> DataFrame:
    """The same count as ``posts_per_display_name``, written in Spark SQL over a view.

    For users who keep their analytics as SQL: the posts are registered as a
    temporary view and queried with ``spark.sql``; Catalyst plans it the same way.
    """
    posts.createOrReplaceTempView(view)
    return posts.sparkSession.sql(
        f"SELECT actor.displayName AS author_name, count(body) AS n_bodies FROM `{view}` GROUP BY actor.displayName"
    )


def activity_report(posts: DataFrame, k: int = 10, more_than: int = 10) -> DataFrame:
    """Top languages, top devices and most active authors from one scan of ``posts``.

    One aggregation with three grouping sets counts all three keys in the
    same pass and shuffle; a per-section ``row_number`` then keeps the top k
    of each section (Spark limits each partition to k rows per section before
    the final exchange).  Rows: section, rank, key (text) and n.
    """
    keyed = posts.select(
        F.col("actor.languages").alias("languages"),
        F.col("generator.displayName").alias("device"),
        F.col("actor.id").alias("author_id"),
    )
    counts = keyed.groupingSets(
        [["languages"], ["device"], ["author_id"]], "languages", "device", "author_id"
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.grouping("languages").alias("g_lang"),
        F.grouping("device").alias("g_dev"),
    )
    sectioned = counts.withColumn(
        "section",
        F.when(F.col("g_lang") == 0, F.lit("languages"))
        .when(F.col("g_dev") == 0, F.lit("devices"))
        .otherwise(F.lit("authors")),
    ).where((F.col("section") != "authors") | (F.col("n") > more_than))
    w = Window.partitionBy("section").orderBy(
        F.col("n").desc(),
        F.col("languages").asc_nulls_first(),
        F.col("device").asc_nulls_first(),
        F.col("author_id").asc_nulls_first(),
    )
    key = (
        F.when(F.col("section") == "languages", F.array_join("languages", ","))
        .when(F.col("section") == "devices", F.col("device"))
        .otherwise(F.col("author_id"))
    )
    return (
        sectioned.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("section", "rank", key.alias("key"), "n")
    )


# Cross-check SQL (DuckDB) over the posts table.
POST_BODIES_SQL = "SELECT id, body FROM posts"
POSTS_BY_AUTHOR_SQL = "SELECT id, body, actor.displayName AS author_name FROM posts"
TOP_POST_LANGUAGES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, languages ASC NULLS FIRST) AS INTEGER) AS rank, languages, n
FROM (SELECT actor.languages AS languages, count(*) AS n FROM posts GROUP BY 1)
ORDER BY n DESC, languages ASC NULLS FIRST LIMIT 10
"""
TOP_POST_DEVICES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, device ASC NULLS FIRST) AS INTEGER) AS rank, device, n
FROM (SELECT generator.displayName AS device, count(*) AS n FROM posts GROUP BY 1)
ORDER BY n DESC, device ASC NULLS FIRST LIMIT 10
"""
ACTIVE_AUTHORS_SQL = """
SELECT actor.id AS author_id, count(*) AS n FROM posts GROUP BY 1 HAVING count(*) > 10
"""
POSTS_PER_DISPLAY_NAME_SQL = """
SELECT actor.displayName AS author_name, count(body) AS n_bodies FROM posts GROUP BY 1
"""
POST_ACTIVITY_REPORT_SQL = f"""
SELECT 'languages' AS section, rank, array_to_string(languages, ',') AS key, n FROM ({TOP_POST_LANGUAGES_SQL})
UNION ALL
SELECT 'devices', rank, device, n FROM ({TOP_POST_DEVICES_SQL})
UNION ALL
SELECT 'authors', CAST(row_number() OVER (ORDER BY n DESC, author_id ASC NULLS FIRST) AS INTEGER), author_id, n
FROM ({ACTIVE_AUTHORS_SQL}) QUALIFY row_number() OVER (ORDER BY n DESC, author_id ASC NULLS FIRST) <= 10
"""
