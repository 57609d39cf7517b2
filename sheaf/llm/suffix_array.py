"""Suffix arrays by the difference-cover algorithm, vectorised.

Suffixes that begin at two of every three positions are sorted by their first three
symbols and named.  If names repeat, the order of the shorter string of names, found
the same way, settles them.  The remaining suffixes follow from one symbol and the
rank of the suffix after it, and are merged in.
"""

from __future__ import annotations

import numpy as np


def joined(*keys: np.ndarray) -> np.ndarray:
    """One integer per position, in the order of the tuples that ``keys`` (non-negative) make there."""
    value, bits = keys[0], int(keys[0].max(initial=0)).bit_length()
    for key in keys[1:]:
        more = int(key.max(initial=0)).bit_length()
        if bits + more > 63:
            value = np.unique(value, return_inverse=True)[1]
            bits = len(value).bit_length()
        value, bits = (value << more) | key, bits + more
    return value


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``text`` (non-negative integers) in lexicographic order."""
    n = len(text)
    if n < 4:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    padded = np.concatenate([text.astype(np.int64) + 1, np.zeros(4, np.int64)])
    # One suffix past the end keeps the two halves of the string of names apart.
    sample = np.concatenate([np.arange(1, n + 1, 3), np.arange(2, n + 1, 3)])
    triples = joined(padded[sample], padded[sample + 1], padded[sample + 2])
    order = np.argsort(triples)
    new = np.diff(triples[order]) != 0
    if not new.all():
        names = np.zeros(len(sample), np.int64)
        names[order[1:]] = np.cumsum(new)
        order = suffix_array(names)
    rank = np.zeros(n + 4, np.int64)
    rank[sample[order]] = np.arange(1, len(sample) + 1)
    sample = sample[order]
    sample = sample[sample < n]
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(joined(padded[rest], rank[rest + 1]))]

    # How many sampled suffixes of either kind come before each remaining one.
    before = np.zeros(len(rest), np.int64)
    for kind in (1, 2):
        ones = sample[sample % 3 == kind]
        both = np.concatenate([ones, rest])
        symbols = [padded[both + i] for i in range(kind)]
        merged = joined(*symbols, rank[both + kind])
        before += np.searchsorted(merged[: len(ones)], merged[len(ones) :])
    result = np.empty(n, np.int64)
    at = before + np.arange(len(rest))
    result[at] = rest
    free = np.ones(n, bool)
    free[at] = False
    result[free] = sample
    return result
