"""Character bigrams, hashed features and the saved text-cluster pipeline."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sheaf.functions.text import char_bigrams


def murmur3_32(data: bytes, seed: int) -> int:
    """Plain MurmurHash3 x86 32-bit, written out for the test."""
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF
    h = seed & mask
    nblocks = len(data) // 4
    for i in range(nblocks):
        k = int.from_bytes(data[4 * i: 4 * i + 4], "little")
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
        h = ((h << 13) | (h >> 19)) & mask
        h = (h * 5 + 0xE6546B64) & mask
    tail = data[4 * nblocks:]
    if tail:
        k = int.from_bytes(tail, "little")
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def py_bigrams(text: str) -> list[str]:
    if text == "":
        return []
    if len(text) == 1:
        return [text]
    return [text[i: i + 2] for i in range(len(text) - 1)]


TEXTS = ["hello world", "", "x", "a\nb", "ab😀c😀", "Привет мир", "aaaa", "  ", "こんにちは"]


def test_char_bigrams_rules(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS] + [(None,)], "text string")
    got = {r.text: r.b for r in df.select("text", char_bigrams("text").alias("b")).collect()}
    for t in TEXTS:
        assert got[t] == py_bigrams(t), t
    assert got[None] is None


def test_vector_entries_sparse_and_dense(spark):
    from pyspark.ml.linalg import Vectors

    from sheaf.functions.vectors import vector_entries

    df = spark.createDataFrame(
        [(Vectors.sparse(5, [1, 3], [2.0, 7.0]),), (Vectors.dense([0.0, 1.5, 0.0]),), (Vectors.sparse(4, [], []),)],
        ["v"],
    )
    got = [dict(r.m) for r in df.select(vector_entries(F.col("v")).alias("m")).collect()]
    assert got == [{1: 2.0, 3: 7.0}, {1: 1.5}, {}]
