"""Near-duplicate documents: MinHash banding, signature checks, exact links, components.

Documents are sets of word shingles.  Many universal hash minima form a signature,
whose bands gather documents that may be alike.  A band shared by two documents
only is checked by their signatures; larger ones link their members to the least.
This gives rough groups that hold every wanted link.  Inside a group the full sets
are compared, and the confirmed links are joined into components.

A group of any size is cut into blocks of bounded size.  Two blocks are compared
by one product of their shingle matrices, and only a spanning star of each block's
links is returned, so no pairs are listed and no task holds a whole large group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheaf.llm.components import components
from sheaf.llm.hashing import fixed_run_hashes, mixed, run_hashes, words
from sheaf.llm.texts import blocks, id_and_text, stored

BANDS, ROWS = 40, 5
# Pairs whose signatures agree in fewer places are far below any similarity of 0.75 (8 standard deviations).
LEAST_AGREEMENT = 0.5
BLOCK_SHINGLES = 1 << 20
BLOCK_DOCUMENTS = 1 << 10

_SIGNATURES = "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>, signature binary"


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle, an empty one none."""
    found = words(texts, lower=True)
    runs = fixed_run_hashes(found.hashes, size)
    for a, b in zip(found.bounds, found.bounds[1:], strict=False):
        if b - a >= size:
            yield np.unique(runs[a : b - size + 1])
        elif b > a:
            yield run_hashes(found.hashes[a:b], np.zeros(1, np.int64), np.full(1, b - a))
        else:
            yield np.zeros(0, np.uint64)


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """Set size, set digest, band keys and one byte of every hash minimum for each document."""
    factors = np.random.default_rng(7).integers(0, 1 << 31, (BANDS * ROWS, 1), np.uint32) * np.uint32(2) + np.uint32(1)

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = np.arange(BANDS) * ROWS
        for batch in batches:
            for part in blocks(batch):
                rows = []
                for doc_id, found in zip(part.column("doc_id").to_pylist(), shingle_sets(part.column("text"), size), strict=True):
                    if not len(found):
                        rows.append((doc_id, 0, None, None, None))
                        continue
                    short = (found >> np.uint64(32)).astype(np.uint32)
                    minima = np.full(BANDS * ROWS, (1 << 32) - 1, np.uint32)
                    for i in range(0, len(short), 1 << 12):
                        np.minimum(minima, (factors * short[i : i + (1 << 12)]).min(axis=1), out=minima)
                    digest = np.array([found.sum(), mixed(found).sum()]).tobytes()
                    bands = run_hashes(minima.astype(np.uint64), starts, starts + ROWS)
                    bands = mixed(bands + np.arange(BANDS, dtype=np.uint64))
                    rows.append((doc_id, len(found), digest, bands.view(np.int64), (minima >> np.uint32(24)).astype(np.uint8).tobytes()))
                kinds = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary()]
                columns = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest", "bands", "signature"])

    return docs.mapInArrow(sign, _SIGNATURES)


def _agreeing(pairs: DataFrame, signed: DataFrame) -> DataFrame:
    """The ``pairs`` whose signatures agree in at least LEAST_AGREEMENT of their places."""

    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, BANDS * ROWS) for c in ("x", "y"))
            alike = (left == right).mean(axis=1) >= LEAST_AGREEMENT
            yield batch.select(["a", "b"]).filter(pa.array(alike))

    left = signed.select(F.col("doc_id").alias("a"), F.col("signature").alias("x"))
    right = signed.select(F.col("doc_id").alias("b"), F.col("signature").alias("y"))
    return pairs.join(left, "a").join(right, "b").mapInArrow(check, "a bigint, b bigint")


def rough_groups(signed: DataFrame) -> DataFrame:
    """``doc_id, group`` of documents that may have a near-duplicate."""
    keyed = signed.select("doc_id", F.explode("bands").alias("band"))
    shared = keyed.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("b"), F.max("doc_id").alias("a"))
    shared = stored(shared.where("n > 1"), "bands")
    pairs = _agreeing(shared.where("n = 2").select("a", "b").distinct(), signed)
    stars = keyed.join(shared.where("n > 2").select("band", "b"), "band").select(F.col("doc_id").alias("a"), "b").distinct()
    found = stored(components(pairs.unionByName(stars)), "groups")
    least = found.select("component").distinct()
    return found.select(F.col("node").alias("doc_id"), F.col("component").alias("group")).unionByName(
        least.select(F.col("component").alias("doc_id"), F.col("component").alias("group"))
    )


def _blocked(groups: DataFrame, signed: DataFrame) -> DataFrame:
    """Deal each group's documents into blocks and name, for each document, the block pairs it takes part in."""
    cost = F.greatest(F.col("n_shingles"), F.lit(BLOCK_SHINGLES // BLOCK_DOCUMENTS))
    members = stored(groups.join(signed.select("doc_id", "n_shingles"), "doc_id").withColumn("cost", cost), "members")
    n_blocks = F.ceil(F.sum("cost") / F.lit(BLOCK_SHINGLES)).alias("n_blocks")
    sizes = stored(members.groupBy("group").agg(n_blocks), "group-sizes")
    block = F.pmod(F.xxhash64("doc_id"), F.col("n_blocks"))
    dealt = members.join(sizes, "group").select("doc_id", "group", block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("other"))
    return dealt.select("doc_id", "group", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))


def linked(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Link documents whose sets share ``percent`` of their union: each with the least of those it reaches."""
    lengths = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), lengths)
    _, shingle, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = uses > 1
    column = (np.cumsum(common) - 1)[shingle]
    keep = common[shingle]
    owner, column = owner[keep], column[keep]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    width = 2048
    for start in range(0, int(common.sum()), width):
        a, b = np.searchsorted(column, [start, start + width])
        has = np.zeros((len(sets), width), np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        both += has @ has.T
    shared = both.astype(np.int64)
    near = 100 * shared >= percent * (lengths[:, None] + lengths[None, :] - shared)
    least = np.arange(len(sets))
    order = np.argsort(ids, kind="stable")
    near, ids = near[np.ix_(order, order)], ids[order]
    while True:
        lower = np.where(near, least[None, :], len(sets)).min(axis=1)
        lower = np.minimum(lower, least)
        lower = lower[lower]
        if (lower == least).all():
            break
        least = lower
    moved = np.flatnonzero(least != np.arange(len(sets)))
    return ids[moved], ids[least[moved]]


def confirmed_links(docs: DataFrame, blocked: DataFrame, size: int, percent: int) -> DataFrame:
    """``a, b``: links between documents of one group, confirmed on their full shingle sets."""

    def shingle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch):
                sets = [s.view(np.int64) for s in shingle_sets(part.column("text"), size)]
                ends = np.cumsum([0, *map(len, sets)])
                column = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(sets)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), column], ["doc_id", "shingles"])

    def compare(table: pa.Table) -> pa.Table:
        sets = [s.values.to_numpy() for s in table.column("shingles")]
        a, b = linked(table.column("doc_id").to_numpy(), sets, percent)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    sets = docs.join(blocked.select("doc_id").distinct(), "doc_id", "left_semi").mapInArrow(shingle, "doc_id bigint, shingles array<bigint>")
    return sets.join(blocked, "doc_id").groupBy("group", "i", "j").applyInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles share ``percent`` of their union.

    Returns ``doc_id, n_shingles, component_id, kept`` for every row with an id.
    Words are compared without regard to the case of A-Z.  A text of fewer words
    is one shingle; a null or blank one has none and is linked with nothing.
    ``component_id`` is the least id reachable over links, and only that document
    is ``kept``.  Rows that repeat an id must hold equal texts and share a result.
    """
    texts = id_and_text(docs).where("doc_id is not null")
    signed = stored(signatures(texts, size), "signatures")
    same = signed.where("n_shingles > 0").groupBy("n_shingles", "digest").agg(F.min_by(F.struct("bands", "signature"), "doc_id").alias("s"), F.min("doc_id").alias("doc_id"))
    first = stored(same.select("doc_id", "n_shingles", "digest", "s.bands", "s.signature"), "distinct-sets")
    blocked = stored(_blocked(rough_groups(first), first), "blocks")
    found = components(confirmed_links(texts, blocked, size, percent))
    heads = first.select("n_shingles", "digest", F.col("doc_id").alias("first"))
    heads = stored(heads.join(found, F.col("first") == F.col("node"), "left").select("n_shingles", "digest", F.coalesce("component", "first").alias("component_id")), "heads")
    every = signed.select("doc_id", "n_shingles", "digest").join(heads, ["n_shingles", "digest"], "left")
    component = F.coalesce("component_id", "doc_id")
    return every.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
