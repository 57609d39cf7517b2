"""Vectorised hashes of words and of runs of symbols over whole blocks of texts.

All hashes are 64-bit polynomials of Rabin-Karp kind, computed from prefix sums,
so that every run of a fixed length costs the same however long it is.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
# Long strings exist that such polynomials confuse whatever the base; words beyond this many bytes get a digest.
_LONG_WORD = 256
_SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


@lru_cache(maxsize=2)
def _value_table(lower: bool) -> np.ndarray:
    """A fixed random 64-bit value per byte; ``lower`` gives A-Z the values of a-z."""
    values = np.random.default_rng(1).integers(1, 1 << 64, 256, np.uint64)
    if lower:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


def byte_values(data: np.ndarray, lower: bool = False) -> np.ndarray:
    return _value_table(lower)[data]


_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2^64."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        _powers = tuple(np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, b)])) for b in (_BASE, _INVERSE))
    return _powers[0][:n], _powers[1][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of ``values[start:end]`` for each pair of positions."""
    up, down = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def fixed_run_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` consecutive values."""
    starts = np.arange(max(0, len(values) - length + 1))
    return run_hashes(values, starts, starts + length)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values, by doubling."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offset where each begins (and the last ends)."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    every = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return every[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass(frozen=True)
class Words:
    """The words of a block of texts: byte ranges, hashes, and the first word of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def words(texts: pa.Array, lower: bool = False) -> Words:
    """Words are runs of bytes other than space and 0x09 to 0x0D; none crosses two texts."""
    data, offsets = text_bytes(texts)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    inside = ~_SPACES[data]
    before = np.concatenate([[False], inside[:-1]]) & ~edge[:-1] if len(data) else inside
    after = np.concatenate([inside[1:], [False]]) & ~edge[1:] if len(data) else inside
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    hashes = run_hashes(byte_values(data, lower), starts, ends)
    for i in np.flatnonzero(ends - starts > _LONG_WORD):
        word = data[starts[i] : ends[i]].tobytes()
        hashes[i] = int.from_bytes(blake2b(word.lower() if lower else word, digest_size=8).digest())
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets))
