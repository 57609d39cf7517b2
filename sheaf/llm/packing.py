"""Packing of tokenised documents into sequences by vector best-fit.

A sequence has a capacity for tokens, for documents and for attention cost (the
sum of squared lengths).  An item goes to the open sequence that it leaves with
the smallest weighted residual, among those that hold it under every constraint.
Items of equal length are alike, so the fit runs over counts by length, a table
no longer than the token capacity, and Spark then numbers the items within their
length to find their places.  Packing is as tight at any size and on any cluster.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

from sheaf.llm.texts import id_and_text, read_file, stored, text_blocks, worker_object

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
PLACES = "__length bigint, __first bigint, __last bigint, __each bigint, __sequence bigint, __offset bigint"
_BUCKETS = 1024

_ENDLESS = re.compile(r"\s{100000}")

# How byte-level BPE splits a text before it merges bytes.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_level_encoding(tokenizer: bytes) -> Encoding:
    """A fast encoder with the vocabulary and special tokens of a byte-level BPE tokenizer file.

    Such files write each byte as a printable character: printable Latin-1 bytes
    as themselves, all others in order as the characters from U+0100 on.
    """
    settings = json.loads(tokenizer)
    vocabulary = settings["model"]["vocab"]
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    byte_of = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    special = {token["content"]: token["id"] for token in settings["added_tokens"]}
    pairs = [m if isinstance(m, list) else m.split(" ") for m in settings["model"]["merges"]]
    order = [vocabulary[a + b] for a, b in pairs]
    if order != sorted(order):
        raise ValueError("the merges of this tokenizer are not in the order of their ids")
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    return Encoding("pieces", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """``doc_id, piece, start, length, ids`` of every document's tokens, ended by ``end_id``.

    ``ids`` are little-endian unsigned 32-bit.  A document longer than
    ``capacity`` is cut into pieces of that length, the first of which may be
    shorter.  A null or empty text is one piece that holds only ``end_id``.
    The tokenizer must be byte-level BPE with the usual split into words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_file(tokenizer_file))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = worker_object(("packing", hash(shared.value)), lambda: byte_level_encoding(shared.value))
        end = np.array([end_id], "<u4").tobytes()

        def encoded(encoding: Encoding, text: str) -> np.ndarray:
            if _ENDLESS.search(text):  # too long a run for the pattern matcher of the fast encoder
                whole = worker_object(("packing-whole", hash(shared.value)), lambda: Tokenizer.from_str(shared.value.decode()))
                return np.array(whole.encode(text, add_special_tokens=False).ids, np.uint32)
            return encoding.encode_to_numpy(text, allowed_special="all")

        for batch in batches:
            for block, texts in text_blocks(batch):
                rows = []
                for doc_id, text in zip(block.column("doc_id").to_pylist(), texts, strict=True):
                    ids = encoded(encoding, text).astype("<u4").tobytes() + end
                    total = len(ids) // 4
                    cuts = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                    rows += [(doc_id, i, a, b - a, ids[4 * a : 4 * b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                columns = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    return id_and_text(docs).mapInArrow(encode, PIECES)


@dataclass(frozen=True)
class Limits:
    """Capacities of a sequence and their weights in the residual norm."""

    tokens: int
    documents: int
    attention: int
    weights: tuple[float, float, float] = (1.0, 1e-3, 1e-3)


def best_fit(counts: dict[int, int], limits: Limits) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` items of each length, longest first.

    A place (length, first, last, per_sequence, sequence_id, offset) takes the
    items numbered ``first`` to ``last`` of its length: ``per_sequence`` side by
    side from ``offset`` on in sequence ``sequence_id``, as many in the next, and
    so on.  Sequences that are filled alike are kept as one entry with a count.
    """
    full = np.array([limits.tokens, limits.documents, limits.attention], float)
    weights = np.array(limits.weights) / full**2
    left = np.empty((1024, 3))
    first, many = np.zeros(1024, np.int64), np.zeros(1024, np.int64)
    entries = sequences = 0
    places = []

    def add(residual: np.ndarray, start: int, count: int) -> None:
        nonlocal left, first, many, entries
        if entries == len(left):
            left, first, many = np.concatenate([left, left]), np.tile(first, 2), np.tile(many, 2)
        left[entries], first[entries], many[entries] = residual, start, count
        entries += 1

    for length in sorted(counts, reverse=True):
        item = np.array([length, 1, length * length], float)
        if (item > full).any():
            raise ValueError(f"an item of {length} tokens exceeds the capacities of an empty sequence")
        placed, total = 0, counts[length]
        while placed < total:
            after = left[:entries] - item
            norm = np.where((after >= 0).all(axis=1) & (many[:entries] > 0), after**2 @ weights, np.inf)
            if not entries or np.isinf(best := norm.min()):
                each = int((full // item).min())
                add(full, sequences, -(-(total - placed) // each))
                sequences += many[entries - 1]
                continue
            at = int(np.flatnonzero(norm == best)[0])
            each = min(int((left[at] // item).min()), total - placed)
            used = min(int(many[at]), (total - placed) // each)
            places.append((length, placed, placed + used * each - 1, each, int(first[at]), int(full[0] - left[at][0])))
            placed += used * each
            add(left[at] - each * item, int(first[at]), used)
            first[at] += used
            many[at] -= used
        live = many[:entries] > 0
        n = int(live.sum())
        left[:n], first[:n], many[:n] = left[:entries][live], first[:entries][live], many[:entries][live]
        entries = n
    return places


def pack(pieces: DataFrame, limits: Limits) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``pieces``, which has ``doc_id, piece, length``.

    Other columns are carried along, save for older ones of these two names.  An empty
    table gives an empty result.  Repeated rows are packed as separate items.  An item
    that fills a sequence alone needs no fitting; its sequence has a negative number.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    every = stored(pieces.withColumn("__bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(_BUCKETS))), "pieces")
    full = every.where(F.col("length") == limits.tokens)
    alone = full.select(*pieces.columns, (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    items = every.where(F.col("length") != limits.tokens)
    key = ["length", "__bucket"]
    sizes = items.groupBy(*key).agg(F.count(F.lit(1)).alias("__n"))
    counts = {row["length"]: row["n"] for row in sizes.groupBy("length").agg(F.sum("__n").alias("n")).collect()}
    # One row for each step of the fit over distinct lengths; it does not grow with the number of items.
    places = F.broadcast(spark.createDataFrame(best_fit(counts, limits), PLACES))
    before = F.sum("__n").over(Window.partitionBy("length").orderBy("__bucket")) - F.col("__n")
    within = F.row_number().over(Window.partitionBy(*key).orderBy("doc_id", "piece")) - 1
    ranked = items.withColumn("__within", within).join(sizes.select(*key, before.alias("__before")), key)
    ranked = ranked.withColumn("__rank", F.col("__before") + F.col("__within"))
    at = F.col("__rank") - F.col("__first")
    placed = ranked.join(places, (F.col("length") == F.col("__length")) & F.col("__rank").between(F.col("__first"), F.col("__last")))
    fitted = placed.select(
        *pieces.columns,
        (F.col("__sequence") + F.floor(at / F.col("__each"))).alias("sequence_id"),
        (F.col("__offset") + at % F.col("__each") * F.col("length")).alias("offset"),
    )
    return fitted.unionByName(alone)
