"""A stream over text files that keep growing.

Spark's own file stream sees new files only; this source also sees what is appended
to known ones.  Its position is one byte offset per file, always at the end of a
complete line, and Spark keeps it in the query's checkpoint.

    spark.dataSource.register(GrowingLines)
    spark.readStream.format("growing_lines").load("hdfs:///feed")
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

# Bytes that one task reads, and bytes per read within it.
RANGE = 64 << 20
BLOCK = 1 << 20
SCHEMA = "file string, start bigint, value string"


@dataclass
class ByteRange(InputPartition):
    """The lines of ``file`` that start in ``[first, last)``; ``end`` is the end of a complete line."""

    file: str
    first: int
    last: int
    end: int
    line_start: bool


def last_line_end(source: fs.FileSystem, path: str, known: int, size: int) -> int:
    """The byte after the last line break in ``[known, size)``, or ``known`` if there is none yet."""
    with source.open_input_file(path) as file:
        upto = size
        while upto > known:
            begin = max(known, upto - BLOCK)
            at = file.read_at(upto - begin, begin).rfind(b"\n")
            if at >= 0:
                return begin + at + 1
            upto = begin
    return known


def lines_in(file, part: ByteRange) -> Iterator[tuple[int, bytes]]:
    """``(start, line)`` of the lines that start in the range, the last one read beyond it where needed."""
    at, rest, skip = part.first, b"", not part.line_start
    if skip:
        # The byte before the range tells whether its first byte starts a line.
        at -= 1
    start = at
    while start < part.last and at < part.end:
        block = file.read_at(min(BLOCK, part.end - at), at)
        at += len(block)
        *whole, last = block.split(b"\n")
        if whole:
            whole[0] = rest + whole[0]
            rest = last
        else:
            rest += last
        for line in whole:
            if not skip and start < part.last:
                yield start, line
            start += len(line) + 1
            skip = False


class GrowingReader(DataSourceStreamReader):
    def __init__(self, path: str) -> None:
        self.path = path
        self.known: dict[str, int] = {}

    def _source(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.path)

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        source, root = self._source()
        for info in source.get_file_info(fs.FileSelector(root, allow_not_found=True)):
            known = self.known.get(info.base_name, 0)
            if info.is_file and not info.base_name.startswith((".", "_")) and info.size > known:
                end = last_line_end(source, info.path, known, info.size)
                if end > known:
                    self.known[info.base_name] = end
        return dict(self.known)

    def partitions(self, start: dict, end: dict) -> list[ByteRange]:
        return [
            ByteRange(name, first, min(first + RANGE, upto), upto, first == start.get(name, 0))
            for name, upto in sorted(end.items())
            for first in range(start.get(name, 0), upto, RANGE)
        ]

    def read(self, partition: ByteRange) -> Iterator[pa.RecordBatch]:
        source, root = self._source()
        starts, values, size = [], [], 0

        def batch() -> pa.RecordBatch:
            files = pa.array([partition.file] * len(starts), pa.string())
            return pa.RecordBatch.from_arrays([files, pa.array(starts, pa.int64()), pa.array(values, pa.string())], ["file", "start", "value"])

        with source.open_input_file(f"{root}/{partition.file}") as file:
            for start, line in lines_in(file, partition):
                starts.append(start)
                values.append(line.decode("utf-8", "replace"))
                size += len(line)
                if size > 4 * BLOCK or len(starts) == 10_000:
                    yield batch()
                    starts, values, size = [], [], 0
        if starts:
            yield batch()


class GrowingLines(DataSource):
    """Lines appended to the files of a folder: ``file, start`` (its first byte) and ``value``.

    A line arrives once, when its line break is there; an unfinished one waits.
    Files may only grow: one that is cut short or replaced is not read right.
    Names that start with ``.`` or ``_`` are left out.  The folder can lie in
    any store that Arrow opens by its address.
    """

    @classmethod
    def name(cls) -> str:
        return "growing_lines"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema: StructType) -> GrowingReader:
        return GrowingReader(self.options["path"])
