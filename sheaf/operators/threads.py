"""Conversations of the post feed: posts joined by their replies.

Replies form a graph that may hold loops, posts that the feed lacks, and chains of
any length, so threads are its connected components.  These come from alternating
large-star and small-star steps, whose number grows with the logarithm of the size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheaf.session import checkpoint_dir


def _towards_least(links: DataFrame, large: bool) -> DataFrame:
    """Link nodes to the smallest node around them: the larger neighbours (``large``) or the node and the smaller ones.

    Nodes are joined with one row per node instead of being gathered, so
    adaptive execution can split a node with very many neighbours.
    """
    around = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low"))) if large else links
    least = around.groupBy("high").agg(F.least("high", F.min("low")).alias("least"))
    moved = around.join(least, "high")
    if large:
        out = moved.where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        out = moved.select(F.col("low").alias("high"), F.col("least").alias("low")).unionByName(
            least.select("high", F.col("least").alias("low"))
        )
    return out.where("high > low").distinct().checkpoint()


def connected(links: DataFrame) -> DataFrame:
    """``node, root`` for every node but the smallest of each component of ``links`` (two bigint columns).

    ``root`` is the smallest node that can be reached.  Direction, repeats, loops
    and rows with a NULL do not matter.
    """
    checkpoint_dir(links.sparkSession)
    a, b = (F.col(c) for c in links.columns)
    edges = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(a.isNotNull() & b.isNotNull())
    edges = edges.where("high > low").distinct().checkpoint()
    before = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before = now
        edges = _towards_least(_towards_least(edges, large=True), large=False)


def reply_threads(feed: DataFrame) -> DataFrame:
    """One row per conversation: its first post id, posts, users and time span.

    A reply belongs with the post it names even if the feed lacks that post, so
    replies to one absent post share a thread.  Redelivered posts count once.
    """
    roots = connected(feed.select("status_id", "in_reply_to_status_id"))
    posts = feed.select("status_id", F.col("user.id").alias("user_id"), "created_at")
    # One row per post and user before the join, so that redeliveries do not travel.
    posts = posts.groupBy("status_id", "user_id").agg(F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"))
    placed = posts.join(roots, F.col("status_id") == F.col("node"), "left")
    return (
        placed.groupBy(F.coalesce("root", "status_id").alias("root"))
        .agg(
            F.min("status_id").alias("thread_id"),
            F.count_distinct("status_id").alias("n_posts"),
            F.count_distinct("user_id").alias("n_users"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
        .drop("root")
    )


# Cross-check SQL (DuckDB): every post with all it can reach.
REPLY_THREADS_SQL = """
WITH RECURSIVE links AS (
  SELECT status_id AS a, in_reply_to_status_id AS b FROM status_feed WHERE in_reply_to_status_id IS NOT NULL
  UNION SELECT in_reply_to_status_id, status_id FROM status_feed WHERE in_reply_to_status_id IS NOT NULL
), reached(node, other) AS (
  SELECT status_id, status_id FROM status_feed
  UNION SELECT r.node, l.b FROM reached r JOIN links l ON l.a = r.other
), roots AS (SELECT node, min(other) AS root FROM reached GROUP BY node)
SELECT min(status_id) AS thread_id, count(DISTINCT status_id) AS n_posts, count(DISTINCT "user".id) AS n_users,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM status_feed JOIN roots ON node = status_id GROUP BY root
"""
