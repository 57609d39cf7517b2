"""Files that grow while they are read, in portions that end anywhere."""

from __future__ import annotations

import os
import random

from sheaf.sources import growing
from sheaf.sources.growing import GrowingReader


def append(folder, name, data):
    with open(os.path.join(folder, name), "ab") as f:
        f.write(data)


def expected(data):
    starts, at = [], 0
    for line in data.split(b"\n")[:-1]:
        starts.append((at, line.decode()))
        at += len(line) + 1
    return starts


def test_ranges_share_out_the_lines(scratch, monkeypatch):
    rng = random.Random(1)
    data = b"".join(b"x" * rng.choice([0, 1, 2, 9, 40]) + b"\n" for _ in range(60))
    append(scratch, "f", data + b"unfinished")
    reader = GrowingReader(scratch)
    for size in (1, 3, 10, 64, 1000):
        monkeypatch.setattr(growing, "RANGE", size)
        monkeypatch.setattr(growing, "BLOCK", 7)
        end = GrowingReader(scratch).latestOffset()
        assert end == {"f": len(data)}
        got = []
        for part in reader.partitions({}, end):
            for batch in reader.read(part):
                got += zip(batch.column("start").to_pylist(), batch.column("value").to_pylist())
        assert got == expected(data)
