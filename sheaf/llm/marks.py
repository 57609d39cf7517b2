"""Marks: a cheap, exact way to find the windows of a corpus that can repeat.

A window is a fixed number of consecutive symbols (words or bytes) of one text.
Its mark is the least hash among the shorter runs inside it.  Equal windows have
equal marks, and neighbouring windows mostly share theirs, so there are far fewer
marks than windows.  A window whose mark occurs at one place only cannot repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheaf.llm.hashing import fixed_run_hashes, sliding_min
from sheaf.llm.texts import blocks, stored

# Turns a block of texts into one row of symbol values and the offsets where each text begins.
Reader = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_TOP = np.uint64((1 << 64) - 1)


def marks(values: np.ndarray, bounds: np.ndarray, window: int, short: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Short-run hashes, and the mark of each window start with whether the window lies in one text."""
    runs = fixed_run_hashes(values, short)
    width = window - short + 1
    if len(values) < window:
        return runs, np.zeros(0, np.uint64), np.zeros(0, bool)
    least = sliding_min(runs, width)
    whole = np.zeros(len(values) + 1, np.int64)
    fits = np.diff(bounds) >= window
    np.add.at(whole, bounds[:-1][fits], 1)
    np.add.at(whole, bounds[1:][fits] - window + 1, -1)
    return runs, least, np.cumsum(whole)[: len(least)] > 0


def mark_places(runs: np.ndarray, found: np.ndarray, whole: np.ndarray, width: int) -> np.ndarray:
    """Positions of the short runs that are the mark of a window around them."""
    edge = np.full(width - 1, _TOP)
    highest = ~sliding_min(np.concatenate([edge, np.where(whole, ~found, _TOP), edge]), width)
    return np.flatnonzero((highest == runs) & (highest > 0))


def mark_counts(docs: DataFrame, read: Reader, window: int, short: int) -> DataFrame:
    """``doc_id, mark, places``: at how many places of a document each mark occurs."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch):
                values, bounds = read(part.column("text"))
                runs, found, whole = marks(values, bounds, window, short)
                if not whole.any():
                    continue
                at = mark_places(runs, found, whole, window - short + 1)
                doc = np.searchsorted(bounds, at, "right") - 1
                pairs = np.rec.fromarrays([doc, runs[at].view(np.int64)], names="doc,mark")
                order = np.lexsort((pairs.mark, pairs.doc))
                pairs = pairs[order]
                first = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))
                places = np.diff(np.append(first, len(pairs)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(pairs.doc[first])), pa.array(pairs.mark[first]), pa.array(places, pa.int64())],
                    ["doc_id", "mark", "places"],
                )

    return docs.mapInArrow(count, "doc_id bigint, mark bigint, places bigint")


def with_repeated_marks(docs: DataFrame, read: Reader, window: int, short: int) -> DataFrame:
    """The ``docs`` that hold marks which occur at several places, with these in an array ``marks``.

    Counting reads the texts twice rather than keep a table of all marks.
    """
    counted = mark_counts(docs, read, window, short)
    repeated = counted.groupBy("mark").agg(F.sum("places").alias("n")).where("n > 1").select("mark")
    own = counted.select("doc_id", "mark").join(stored(repeated, "repeated-marks"), "mark", "left_semi")
    return docs.join(own.groupBy("doc_id").agg(F.collect_set("mark").alias("marks")), "doc_id")


def window_runs(part: pa.RecordBatch, values: np.ndarray, bounds: np.ndarray, window: int, short: int) -> tuple[np.ndarray, ...]:
    """Runs of consecutive windows that share one repeated mark of their text.

    Returns the mark, text number, first position and number of windows of each run.
    """
    _, found, whole = marks(values, bounds, window, short)
    hot = np.zeros(len(found), bool)
    for own, a, b in zip(part.column("marks"), bounds, bounds[1:], strict=False):
        if b - a >= window:
            hot[a : b - window + 1] = np.isin(found[a : b - window + 1], own.values.to_numpy().view(np.uint64))
    at = np.flatnonzero(hot & whole)
    doc = np.searchsorted(bounds, at, "right") - 1
    new = (np.diff(at) > 1) | (np.diff(doc) > 0) | (np.diff(found[at].view(np.int64)) != 0)
    first = np.flatnonzero(np.concatenate([np.ones(min(1, len(at)), bool), new]))
    count = np.diff(np.append(first, len(at)))
    start = at[first]
    return found[start].view(np.int64), doc[first], start, count
