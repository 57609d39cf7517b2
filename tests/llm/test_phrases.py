"""Phrase counts and scores against a direct count over small texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from sheaf.llm import phrases

SCHEMA = "doc_id bigint, text string, lang string, n bigint, phrase string"


def _lower(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def _expected(rows, k: int, least: int) -> set:
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", _lower(text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i : i + m])) for m in range(1, 5) for i in range(len(words) - m + 1))
    frequent = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    inner = {(lang, w[i:j]) for (lang, w), a in frequent.items() for i in range(len(w)) for j in range(i + 2, len(w) + 1)
             if j - i < len(w) and 100 * a >= 80 * counts[lang, w[i:j]]}
    found = {}
    for (lang, w), a in frequent.items():
        if (lang, w) not in inner:
            sides = [(counts[lang, w[:i]], counts[lang, w[i:]]) for i in range(1, len(w))]
            score, _, (left, right) = min((2_000_000 * a // sum(side), i, side) for i, side in enumerate(sides))
            found.setdefault(lang, []).append((-score, -a, " ".join(w).encode(), left, right))
    return {(lang, i, p.decode(), -a, left, right, totals[lang], -score)
            for lang, rows in found.items() for i, (score, a, p, left, right) in enumerate(sorted(rows)[:k], 1)}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    words = ["the", "The", "of", "new", "York", "city", "é", "a\x1cb", "🙂", "x-y", *"abcdefgh"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", "?!"]) for _ in range(60)) for _ in range(150)]
    texts += ["New York city hall"] * 40 + [None, "", " \t ", "...", "one" * 5000, "and so on " * 2000]
    return [(text, rng.choice(["en", "de", None])) for text in texts]


def test_phrases_as_counted_directly(spark, rows):
    df = spark.createDataFrame([(i, text, lang, 1, "x") for i, (text, lang) in enumerate(rows)], SCHEMA).repartition(4)
    found = {tuple(row) for row in phrases.collocations(df, 40, 5).collect()}
    assert found == _expected(rows, 40, 5) and len(found) > 60


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA), 10).count() == 0


@pytest.mark.parametrize(("limit", "burst"), [(50, 8), (1000, 20), (1 << 18, 1 << 14)])
def test_runs_hold_every_phrase(limit, burst):
    """However often containers burst and subtrees are written out, counts add up and runs are sorted."""
    rng = random.Random(6)
    texts = [" ".join(rng.choices(["a", "b", "c", "dd", "é", "f"], k=200)) for _ in range(30)]
    counter = phrases.PhraseCounter((2, 3, 4), None, limit, burst)
    runs = [run for text in texts for run in counter.add("en", [text])] + list(counter.runs())
    total, places = Counter(), {}
    for run in runs:
        for row in run.to_pylist():
            names = [name.encode() for name in row["phrases"].split("\n")]
            assert names == sorted(names) and row["lang"] == "en"
            total.update(dict(zip(names, row["counts"], strict=True)))
            for name in names:
                assert places.setdefault(b" ".join(name.split()[:2]), row["prefix"]) == row["prefix"]
    split = [text.encode().split() for text in texts]
    assert total == Counter(b" ".join(w[i : i + m]) for w in split for m in (2, 3, 4) for i in range(len(w) - m + 1))


def test_bit_table_knows_frequent_parts(spark):
    known = spark.createDataFrame([("en", "a b"), ("de", "é 🙂"), ("en", "b c")], "lang string, phrase string")
    counter = phrases.PhraseCounter((3, 4), np.frombuffer(phrases.bit_table(known), np.uint8))
    found = {lang: [*counter.add(lang, ["a b c d é 🙂 é 🙂"])] + [*counter.runs()] for lang in ("en", "de")}
    assert [row["phrases"] for run in found["en"] for row in run.to_pylist()] == ["a b c"]
    assert not found["de"]
