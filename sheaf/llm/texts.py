"""Helpers shared by the operators: documents, Arrow text blocks and chunk tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheaf.session import checkpoint_dir, load_table, scratch_path

BLOCK_BYTES = 1 << 18

_WORKER: dict[Any, Any] = {}


def load_documents(spark: SparkSession, root: str) -> DataFrame:
    """The id and whole text of every row of ``<root>/documents.parquet``."""
    return id_and_text(load_table(spark, root, "documents"))


def id_and_text(docs: DataFrame) -> DataFrame:
    """``doc_id bigint, text string`` of ``docs``: other columns go, a null text is empty."""
    return docs.select(
        docs["doc_id"].cast("bigint").alias("doc_id"),
        F.coalesce(docs["text"], F.lit("")).alias("text"),
    )


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold inside a ``with`` block only."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


_STORED: list[str] = []


@contextmanager
def cleared(spark: SparkSession) -> Iterator[Callable[[], None]]:
    """Gives a function that deletes the tables which ``stored`` has written inside the ``with`` block.

    Call it once no table that was read from them is needed any more.
    """
    first = len(_STORED)

    def clear() -> None:
        for path in _STORED[first:]:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        del _STORED[first:]

    yield clear


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint store and read it back, which cuts its lineage.

    The shuffle files behind it are of no more use then and go at once.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    path = scratch_path(spark, label)
    with settings(spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}):
        df.write.parquet(path)
    _STORED.append(path)
    return spark.read.schema(df.schema).parquet(path)


def worker_object(key: Any, make: Callable[[], Any]) -> Any:
    """An object built once per Python worker and reused by its later tasks."""
    if key not in _WORKER:
        _WORKER[key] = make()
    return _WORKER[key]


def read_file(path: str | Path) -> bytes:
    """The bytes of a vocabulary file (1 to 2 MB), read where the job is planned."""
    return Path(path).read_bytes()


def blocks(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Consecutive slices of ``batch``, each with up to BLOCK_BYTES of text or one row."""
    start = total = 0
    for i, size in enumerate(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()):
        if total and total + size > BLOCK_BYTES:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += size
    if start < batch.num_rows:
        yield batch.slice(start)


def text_blocks(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """The slices of ``blocks`` with their texts as strings."""
    return ((part, part.column(column).to_pylist()) for part in blocks(batch, column))


class ChunkTable:
    """The code of each distinct chunk of text, made once and looked up afterwards.

    ``encode`` turns a list of chunks into a list of codes.  ``fixed`` codes
    always stay; others are forgotten together when ``limit`` of them are held,
    which bounds a worker's memory and changes no result.
    """

    def __init__(self, encode: Callable[[list[str]], list], fixed: dict | None = None, limit: int = 1 << 18):
        self._encode = encode
        self._fixed = fixed or {}
        self._codes = dict(self._fixed)
        self._limit = limit + len(self._fixed)

    def codes(self, chunks: Iterable[Iterable[str]]) -> Callable[[str], Any]:
        """A lookup that knows every chunk in the given lists."""
        if len(self._codes) > self._limit:
            self._codes = dict(self._fixed)
        distinct: set[str] = set()
        distinct.update(*chunks)
        new = list(distinct.difference(self._codes))
        if new:
            self._codes.update(zip(new, self._encode(new), strict=True))
        return self._codes.__getitem__
