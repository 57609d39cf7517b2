"""Removal of repeated passages: Rabin-Karp hashes of every window of words, counted in Spark.

Windows whose mark (see ``marks``) occurs at one place in the corpus cannot repeat
and need no shuffle.  The others are counted by mark and hash, 128 bits together.  Repeated windows
merge into maximal runs of words, which are removed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheaf.llm.hashing import fixed_run_hashes, words
from sheaf.llm.marks import window_runs, with_repeated_marks
from sheaf.llm.texts import blocks, id_and_text, stored

RESULT = "doc_id bigint, kept string, n_words bigint, n_removed bigint, removed array<struct<start:int,length:int>>"


def _word_values(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    found = words(texts)
    return found.hashes, found.bounds


def candidate_windows(docs: DataFrame, window: int, short: int) -> DataFrame:
    """``mark, doc_id, start, windows``: hashes of consecutive windows that share one of the document's ``marks``."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch):
                values, bounds = _word_values(part.column("text"))
                mark, doc, start, count = window_runs(part, values, bounds, window, short)
                ends = np.cumsum([0, *count])
                each = np.repeat(start - ends[:-1], count) + np.arange(ends[-1])
                hashes = fixed_run_hashes(values, window)[each].view(np.int64)
                columns = [
                    pa.array(mark),
                    part.column("doc_id").take(pa.array(doc)),
                    pa.array(start - bounds[doc], pa.int32()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["mark", "doc_id", "start", "windows"])

    return docs.mapInArrow(find, "mark bigint, doc_id bigint, start int, windows array<bigint>")


def _repeated(runs: DataFrame) -> DataFrame:
    """``doc_id, repeats``: the windows that occur more than once, as ``start`` and ``count`` of consecutive ones.

    Equal runs of windows are counted as one first.  Only the windows of runs
    that occur once are then looked up one by one.
    """
    runs = runs.withColumn("digest", F.xxhash64("windows"))
    count, place = F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "start")).alias("place")
    distinct = stored(runs.groupBy("mark", "digest").agg(count, place, F.any_value("windows").alias("windows")), "distinct-windows")
    each = distinct.select("mark", "n", "place", F.posexplode("windows").alias("i", "hash"))
    twice = stored(each.groupBy("mark", "hash").agg(F.sum("n").alias("n")).where("n > 1").drop("n"), "repeated-windows")
    single = each.where("n = 1").join(twice, ["mark", "hash"], "left_semi")
    single = single.select("place.doc_id", (F.col("place.start") + F.col("i")).alias("start"), F.lit(1).alias("count"))
    copied = stored(distinct.where("n > 1").select("mark", "digest"), "copied-windows")
    whole = runs.join(copied, ["mark", "digest"], "left_semi").select("doc_id", "start", F.size("windows").alias("count"))
    return single.unionByName(whole).groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias("repeats"))


def _cut(docs: DataFrame, window: int) -> DataFrame:
    """Remove the words under the windows in ``repeats`` and list the runs removed."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch):
                found = words(part.column("text"))
                data = found.data.tobytes()
                rows = []
                for i, (doc_id, repeats) in enumerate(zip(part.column("doc_id").to_pylist(), part.column("repeats"), strict=True)):
                    a, b = found.bounds[i], found.bounds[i + 1]
                    cover = np.zeros(b - a + 1, np.int64)
                    if repeats.is_valid:
                        at, count = (repeats.values.field(f).to_numpy() for f in ("start", "count"))
                        np.add.at(cover, at, 1)
                        np.add.at(cover, at + count + window - 1, -1)
                    gone = np.cumsum(cover)[:-1] > 0
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
                    spans = [{"start": s, "length": e - s} for s, e in edges.reshape(-1, 2).tolist()]
                    stay = np.flatnonzero(~gone) + a
                    kept = b" ".join([data[s:e] for s, e in zip(found.starts[stay].tolist(), found.ends[stay].tolist(), strict=True)])
                    rows.append((doc_id, kept.decode(), int(b - a), int(gone.sum()), spans))
                names = ["doc_id", "kept", "n_words", "n_removed", "removed"]
                kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))]
                columns = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names)

    return docs.mapInArrow(cut, RESULT)


def remove_repeated_windows(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word under a window of ``window`` words that begins anywhere else too.

    Returns ``doc_id, kept, n_words, n_removed, removed`` for every row with an
    id: the remaining words joined by one space, and the runs of words removed.
    All copies of a passage go, those within one document too.  Null, empty and
    short texts keep all their words.  Rows that repeat an id are taken as
    documents of their own when windows are counted, and must hold equal texts.
    """
    short = max(1, window // 5)
    texts = id_and_text(docs).where("doc_id is not null")
    runs = stored(candidate_windows(with_repeated_marks(texts, _word_values, window, short), window, short), "windows")
    return _cut(texts.join(stored(_repeated(runs), "repeats"), "doc_id", "left"), window)
