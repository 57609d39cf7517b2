"""Generic table operators: ranking, top-k, size-checked broadcast, keyed splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sheaf.functions.keys import keyed_part
from sheaf.session import checkpoint_dir



def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under a total ``order``, numbered 1..k in ``rank_col``.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a
    merge of k rows per partition (TakeOrderedAndProject), so no full sort or
    shuffle of the input happens; the numbering then runs over k rows only.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered 1..k.

    ``row_number() <= k`` lets Spark insert a partial WindowGroupLimit before
    the shuffle, so at most k rows per group and input partition move.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def running_sum(
    df: DataFrame, order: Sequence[Column], value: Column, out: str = "running"
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows up to and including each row under ``order``.

    The table is range-partitioned on the order keys and checkpointed (so the
    partition layout is fixed), sums run inside each partition, and each
    partition's offset comes from the running total of the per-partition
    sums, a table of one row per partition.  No task ever holds more than its
    own range.  A row id is appended to the range keys, so even a run of rows
    with equal keys (say, many exact copies) is split across partitions.
    ``order`` must be total for the result to be deterministic.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n_parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    keys = [*order, F.col("__rs_row").asc()]
    ranged = (
        df.withColumn("__rs_v", value)
        .withColumn("__rs_row", F.monotonically_increasing_id())
        .repartitionByRange(n_parts, *keys)
        .withColumn("__rs_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    totals = ranged.groupBy("__rs_pid").agg(F.sum("__rs_v").alias("__rs_t"))
    offsets = totals.select(
        "__rs_pid", (F.sum("__rs_t").over(Window.orderBy("__rs_pid")) - F.col("__rs_t")).alias("__rs_offset")
    )
    local = F.sum("__rs_v").over(
        Window.partitionBy("__rs_pid").orderBy(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # offsets has one row per partition, so its broadcast is bounded by the partition count.
    return (
        ranged.join(F.broadcast(offsets), "__rs_pid")
        .withColumn(out, F.col("__rs_offset") + local)
        .drop("__rs_pid", "__rs_offset", "__rs_v", "__rs_row")
    )


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number every row 1..n under ``order`` without gathering the table in one task.

    A running count: see ``running_sum``.  ``order`` must be total for the
    numbering to be deterministic.
    """
    return running_sum(df, order, F.lit(1).cast("bigint"), rank_col)


def dense_ids(df: DataFrame, key: str, out: str = "dense_id") -> DataFrame:
    """A table giving each distinct value of ``key`` a dense id 1..n, in key order.

    Useful where an algorithm needs 32-bit ids (such as ALS) but the data's
    keys are wider; join the table on ``key`` to map rows there and back.
    """
    ids = global_rank(df.select(key).distinct(), [F.col(key).asc()], out)
    return ids.withColumn(out, F.col(out).cast("int"))


def conform(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Bind columns by name to a record type: reorder, cast and drop extras.

    A DDL string such as ``"invoice_no string, items array<string>"`` works as
    well as a ``StructType``.  Missing columns raise.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return df.to(schema)


def side_by_side(*rows: DataFrame) -> DataFrame:
    """Join single-row tables column-wise into one row.

    Each input is one aggregate row with its own column names; they are
    stacked with the other columns NULL and folded by one global aggregate,
    so no cross join is planned.
    """
    names = [c for r in rows for c in r.columns]
    types = {f.name: f.dataType for r in rows for f in r.schema.fields}
    stacked = None
    for r in rows:
        padded = r.select(
            *[F.col(c) if c in r.columns else F.lit(None).cast(types[c]).alias(c) for c in names]
        )
        stacked = padded if stacked is None else stacked.unionByName(padded)
    return stacked.agg(*[F.max(c).alias(c) for c in names])


def count_by_key(df: DataFrame, key: str, out: str = "n") -> DataFrame:
    """Rows per key; NULL is its own group."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(out))


def keyed_split(
    df: DataFrame, seed: int, train_share: float, key_cols: Sequence[str], part_col: str = "part"
) -> DataFrame:
    """Label each row ``train`` or ``test`` from a hash of its key columns.

    Independent of partitioning and of the row order; equal keys always land
    in the same part.
    """
    return df.withColumn(part_col, keyed_part(seed, train_share, *[F.col(c) for c in key_cols]))


def random_split_labeled(
    df: DataFrame, weights: Sequence[float], seed: int, names: Sequence[str] = ("train", "test"),
    part_col: str = "part",
) -> DataFrame:
    """Label every row with a random part, in one pass over the input.

    Shares follow ``weights`` approximately.  Membership depends on the input
    layout, so equal layouts and seeds reproduce it.
    """
    total, reached = sum(weights), 0.0
    bounds = []
    for weight, name in zip(weights, names):
        reached += weight / total
        bounds.append((reached, name))
    part = F.lit(names[-1])
    for bound, name in reversed(bounds[:-1]):
        part = F.when(F.col("__draw") < bound, F.lit(name)).otherwise(part)
    return df.withColumn("__draw", F.rand(seed)).withColumn(part_col, part).drop("__draw")
