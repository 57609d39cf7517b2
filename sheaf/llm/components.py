"""Connected components of a large graph by alternating large-star and small-star.

Each step replaces the neighbours of a node by links to the smallest node around
it, so every component shrinks to a star.  Nodes with many neighbours are handled
by joins against one row per node, which adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheaf.llm.texts import stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One step over ``links`` (``a`` above ``b``, without repeats)."""
    around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else links
    least = stored(around.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "least")
    moved = around.join(least, "a")
    if large:
        out = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
    return stored(out.where("a > b").distinct(), "links")


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` but the smallest of each component.

    ``links`` has two bigint columns ``a`` and ``b``; direction, repeats, loops
    and rows with a null do not matter.  ``component`` is the smallest node that
    can be reached.  An empty table gives an empty result.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    edges = stored(edges.distinct(), "links")
    before = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
        edges = _star(_star(edges, large=True), large=False)
