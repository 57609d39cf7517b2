"""Removal of repeated byte strings with suffix arrays; the earliest copy stays.

Only strings whose mark (see ``marks``) occurs at several places can repeat.  They
are cut out with the text around them, and equal cuttings are settled at once.  The
others meet by mark: each batch of cuttings gets a suffix array, and neighbours in it
with equal prefixes are copies, of which all but the earliest are removed.

A mark inside a very common passage can bring together more cuttings than one task
should hold.  Such a group is dealt anew by longer and longer strings around the mark.
At the full length a group is one string, so this ends with small groups only.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheaf.llm.hashing import byte_values, fixed_run_hashes, text_bytes
from sheaf.llm.marks import window_runs, with_repeated_marks
from sheaf.llm.suffix_array import suffix_array
from sheaf.llm.texts import BLOCK_BYTES, blocks, id_and_text, stored

RESULT = "doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, removed array<struct<start:int,length:int>>"
# A suffix array covers about so many bytes; a larger group is split first.
BATCH_BYTES = 1 << 20


def _read_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = text_bytes(texts)
    return byte_values(data), bounds


def cuttings(docs: DataFrame, length: int, short: int) -> DataFrame:
    """``mark, doc_id, start, content``: stretches of text whose strings of ``length`` bytes share a repeated mark."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch):
                data, bounds = text_bytes(part.column("text"))
                mark, doc, start, count = window_runs(part, byte_values(data), bounds, length, short)
                raw = data.tobytes()
                content = [raw[a:b] for a, b in zip(start.tolist(), (start + count + length - 1).tolist(), strict=True)]
                columns = [pa.array(mark), part.column("doc_id").take(pa.array(doc)), pa.array(start - bounds[doc], pa.int32()), pa.array(content, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["mark", "doc_id", "start", "content"])

    return docs.mapInArrow(cut, "mark bigint, doc_id bigint, start int, content binary")


def later_copies(contents: list[bytes], docs: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Strings of ``length`` bytes in ``contents`` that also begin earlier: content number and position in it."""
    sizes = np.array([len(c) for c in contents])
    # A symbol of its own after each content keeps matches from running on into the next.
    first = np.cumsum(sizes + 1) - sizes - 1
    owner = np.repeat(np.arange(len(contents)), sizes + 1)
    text = np.empty(len(owner), np.int64)
    text[first + sizes] = 256 + np.arange(len(contents))
    inside = np.ones(len(text), bool)
    inside[first + sizes] = False
    text[inside] = np.frombuffer(b"".join(contents), np.uint8)
    place = np.arange(len(text)) - first[owner]
    order = suffix_array(text)
    order = order[place[order] + length <= sizes[owner[order]]]

    packed = np.zeros(len(text) + length, np.uint64)
    for i in range(8):
        packed[: len(text) - i] |= (text[i:].astype(np.uint64) & np.uint64(255)) << np.uint64(8 * i)
    same = np.ones(max(0, len(order) - 1), bool)
    for i in [*range(0, length - 8, 8), length - 8]:
        value = packed[order + i]
        same &= value[1:] == value[:-1]
    group = np.cumsum(np.concatenate([np.zeros(min(1, len(order)), np.int64), ~same]))
    origin = owner[order]
    by_age = np.lexsort((starts[origin] + place[order], docs[origin], group))
    later = by_age[1:][np.diff(group[by_age]) == 0]
    return origin[later], place[order][later]


def _may_repeat(table: pa.Table, short: int) -> np.ndarray:
    """Whether each content shares its mark with another one, or has it at two places itself."""
    mark = table.column("mark").to_numpy()
    _, group, members = np.unique(mark, return_inverse=True, return_counts=True)
    data, bounds = text_bytes(table.column("content").combine_chunks())
    runs = fixed_run_hashes(byte_values(data), short)
    owner = np.repeat(np.arange(len(mark)), np.diff(bounds))[: len(runs)]
    places = np.bincount(owner[runs == mark.view(np.uint64)[owner]], minlength=len(mark))
    return (members[group] > 1) | (places > 1)


def _ordered(distinct: DataFrame, length: int, short: int) -> DataFrame:
    """``doc_id, start, count`` of the later copies among contents that share a mark."""

    def batches_by_mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, size = [], 0
        for batch in batches:
            mark = batch.column("mark").to_numpy()
            total = np.cumsum([len(c) for c in batch.column("content").to_pylist()])
            begin = 0
            for end in np.flatnonzero(np.diff(mark, append=mark[-1:])) + 1:
                if size + total[end - 1] - (total[begin - 1] if begin else 0) >= BATCH_BYTES:
                    yield pa.Table.from_batches([*held, batch.slice(begin, end - begin)])
                    held, size, begin = [], 0, int(end)
            held.append(batch.slice(begin))
            size += int(total[-1] - (total[begin - 1] if begin else 0)) if len(total) else 0
        if size:
            yield pa.Table.from_batches(held)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in batches_by_mark(batches):
            table = table.filter(pa.array(_may_repeat(table, short)))
            if not table.num_rows:
                continue
            docs, starts = table.column("doc_id").to_numpy(), table.column("start").to_numpy().astype(np.int64)
            origin, place = later_copies(table.column("content").to_pylist(), docs, starts, length)
            order = np.lexsort((place, origin))
            origin, place = origin[order], place[order]
            new = np.ones(len(origin), bool)
            new[1:] = (np.diff(origin) != 0) | (np.diff(place) != 1)
            first = np.flatnonzero(new)
            count = np.diff(np.append(first, len(origin)))
            columns = [pa.array(docs[origin[first]]), pa.array(starts[origin[first]] + place[first], pa.int32()), pa.array(count, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "count"])

    dealt = distinct.select("mark", "doc_id", "start", "content").repartition("mark").sortWithinPartitions("mark")
    return dealt.mapInArrow(compare, "doc_id bigint, start int, count int")


def _distinct(cut: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """The earliest of equal contents under each mark, and ``doc_id, start, count`` of the strings in all others."""
    place = F.min(F.struct("doc_id", "start")).alias("place")
    first = [F.any_value(c).alias(c) for c in cut.columns if c not in ("mark", "digest", "doc_id", "start")]
    distinct = stored(cut.groupBy("mark", "digest").agg(place, *first), "distinct-cuttings")
    copied = cut.select("mark", "digest", "doc_id", "start").join(
        distinct.select("mark", "digest", "place", F.octet_length("content").alias("size")), ["mark", "digest"]
    )
    copied = copied.where(F.struct("doc_id", "start") > F.col("place"))
    return distinct.select("*", "place.*").drop("place", "digest"), copied.select("doc_id", "start", (F.col("size") - (length - 1)).alias("count"))


def _split_at_marks(crowded: DataFrame, length: int, short: int) -> DataFrame:
    """Split contents until all strings of one have their first mark at the same place, ``core``."""

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> pa.RecordBatch:
            columns = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
            return pa.RecordBatch.from_arrays(columns, ["mark", "doc_id", "start", "core", "content"])

        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
        rows, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                content, begin = row["content"], 0
                runs = fixed_run_hashes(byte_values(np.frombuffer(content, np.uint8)), short)
                for core in np.flatnonzero(runs.view(np.int64) == row["mark"]).tolist():
                    end = min(core, len(content) - length) + length
                    if end >= begin + length:
                        rows.append((row["mark"], row["doc_id"], row["start"] + begin, core - begin, content[begin:end]))
                        size += end - begin
                    begin = core + 1
                    if size > BLOCK_BYTES:
                        yield found()
                        rows, size = [], 0
        if rows:
            yield found()

    columns = crowded.select("mark", "doc_id", "start", "content")
    return columns.mapInArrow(split, "mark bigint, doc_id bigint, start int, core int, content binary")


def _widened(pieces: DataFrame, length: int, width: int, more: int) -> DataFrame:
    """Regroup ``pieces`` by their core of ``width`` bytes and ``more`` bytes next to it.

    Strings with so many bytes before the core take those; the others take the
    bytes after it.  Equal strings choose alike, so they stay together.
    """
    pieces = pieces.withColumn("ahead", F.greatest(F.lit(0), F.least(F.col("core") - more, F.octet_length("content") - length) + 1))
    halves = f"""array(
        named_struct('start', start, 'core', core - {more}, 'content', substring(content, 1, ahead + {length - 1})),
        named_struct('start', start + ahead, 'core', core - ahead, 'content', substring(content, ahead + 1)))"""
    split = pieces.select("doc_id", F.inline(F.filter(F.expr(halves), lambda half: F.octet_length(half["content"]) >= length)))
    return split.withColumns({"mark": F.expr(f"xxhash64(substring(content, core + 1, {width + more}))"), "digest": F.xxhash64("content")})


def _small_groups(distinct: DataFrame, length: int, short: int) -> tuple[DataFrame, DataFrame]:
    """``distinct`` with every group above BATCH_BYTES split, and the later copies found on the way."""
    columns, width = ["mark", "doc_id", "start", "content"], short
    copied = small = None
    while True:
        sizes = distinct.groupBy("mark").agg(F.sum(F.octet_length("content")).alias("size"))
        crowded = stored(sizes.where(F.col("size") > BATCH_BYTES).select("mark"), "crowded-marks")
        done = crowded.isEmpty()
        rest = (distinct if done else distinct.join(crowded, "mark", "left_anti")).select(columns)
        small = rest if small is None else small.unionByName(rest)
        if done:
            return small, copied
        pieces = distinct.join(crowded, "mark", "left_semi")
        if width == short:
            pieces = _split_at_marks(pieces, length, short)
        more = (length - width + 1) // 2
        distinct, later = _distinct(stored(_widened(pieces, length, width, more), "wider-cuttings"), length)
        copied = later if copied is None else copied.unionByName(later)
        width += more


def _cut(docs: DataFrame, length: int) -> DataFrame:
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch):
                data, bounds = text_bytes(part.column("text"))
                rows = []
                for doc_id, copies, a, b in zip(part.column("doc_id").to_pylist(), part.column("copies"), bounds, bounds[1:], strict=False):
                    cover = np.zeros(b - a + 1, np.int64)
                    if copies.is_valid:
                        at, count = (copies.values.field(f).to_numpy() for f in ("start", "count"))
                        np.add.at(cover, at, 1)
                        np.add.at(cover, at + count + length - 1, -1)
                    gone = np.cumsum(cover)[:-1] > 0
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
                    spans = [{"start": s, "length": e - s} for s, e in edges.reshape(-1, 2).tolist()]
                    rows.append((doc_id, data[a:b][~gone].tobytes(), int(b - a), int(gone.sum()), spans))
                kinds = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))]
                columns = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "kept", "n_bytes", "n_removed", "removed"])

    return docs.mapInArrow(cut, RESULT)


def remove_later_copies(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte under a string of ``length`` bytes that also begins earlier.

    Earlier means in a document with a smaller id, or further ahead in the same
    one; copies may overlap.  Returns ``doc_id, kept, n_bytes, n_removed, removed``
    for every row with an id; ``kept`` is binary, since a cut may split a character.
    Null, empty and shorter texts stay whole.  Rows that repeat an id must hold
    equal texts and are cut alike.  ``length`` is at least 16.
    """
    short = length // 3
    texts = id_and_text(docs).where("doc_id is not null")
    cut = cuttings(with_repeated_marks(texts, _read_bytes, length, short), length, short)
    cut = stored(cut.withColumn("digest", F.xxhash64("content")), "cuttings")
    distinct, copied = _distinct(cut, length)
    small, more_copied = _small_groups(distinct, length, short)
    found = _ordered(small, length, short).unionByName(copied)
    if more_copied is not None:
        found = found.unionByName(more_copied)
    copies = found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias("copies"))
    return _cut(texts.join(stored(copies, "copies"), "doc_id", "left"), length)
