"""Hashed bucket of a key, for train/test splits that do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_bucket(seed: int, *parts: Column, buckets: int = 10000) -> Column:
    """Bucket in ``[0, buckets)`` of the text ``'<seed>:' || p1 || ':' || p2 ...``.

    The bucket is the first 8 hex digits of the lowercase MD5 of that text,
    read as a base-16 integer, modulo ``buckets``.  Equal keys always share a
    bucket, on any number of partitions.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[p.cast("string") for p in parts])
    head = F.substring(F.md5(text), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % buckets).cast("int")


def keyed_part(seed: int, train_share: float, *parts: Column, buckets: int = 10000) -> Column:
    """``'train'`` when the key's bucket is below ``train_share * buckets``, else ``'test'``."""
    cut = int(round(train_share * buckets))
    return F.when(md5_bucket(seed, *parts, buckets=buckets) < cut, F.lit("train")).otherwise(
        F.lit("test")
    )
