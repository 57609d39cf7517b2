"""Phrases whose words occur together more often than apart, by counting in a burst trie.

Each task files phrases in a shallow trie by their first two words.  Its leaves are hash
containers, and one that grows too large bursts into smaller ones for parts of its
prefixes.  When a trie holds too many phrases, whole subtrees are written out as
sorted runs, the largest first.  Spark deals the runs out by prefix, and each task merges
those of its own.

A phrase is as rare as its rarest part, so pairs are counted only between frequent
words, and longer phrases only over frequent pairs.  A fixed-size bit table tells
which are frequent; its rare false hits cost time but change no count.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheaf.llm.texts import blocks, stored
from sheaf.operators.relational import top_k_per_group

MIN_COUNT = 30
LONGEST = 4
ABSORBED_PERCENT = 80
SCALE = 2_000_000

RUNS = "lang string, prefix int, phrases string, counts array<int>"
_TABLE_BITS = 27  # 16 MB, whatever the number of phrases
_FACTOR = 1_000_003
_DIGIT_BITS, _DEPTH = 6, 2
_WORD_BITS = 21
_WORDS = 1 << _WORD_BITS
_TEXT_BYTES = 1 << 20

# Capitals become small, tabs spaces, and marks that end a piece line breaks.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)


class PhraseTrie:
    """A node of the trie: a hash container of phrases, or one child for each digit of their prefix.

    A phrase is a row ``prefix, head, tail, n``: the number that stands for its first two
    words, the words themselves as two packed numbers, and its count.
    """

    def __init__(self, burst: int, depth: int = 0):
        self._burst, self._depth = burst, depth
        self._held: list[pa.Table] = []
        self._children: list[PhraseTrie] | None = None
        self.size = 0

    def _counted(self) -> pa.Table:
        grouped = pa.concat_tables(self._held).group_by(["prefix", "head", "tail"], use_threads=False).aggregate([("n", "sum")])
        return grouped.select(["prefix", "head", "tail", "n_sum"]).rename_columns(["prefix", "head", "tail", "n"])

    def add(self, phrases: pa.Table) -> None:
        if not phrases.num_rows:
            return
        if self._children is not None:
            shift = _DIGIT_BITS * (_DEPTH - 1 - self._depth)
            digits = (phrases["prefix"].to_numpy() >> shift & (1 << _DIGIT_BITS) - 1).astype(np.uint8)
            phrases = phrases.take(pa.array(np.argsort(digits, kind="stable")))
            ends = np.cumsum(np.bincount(digits, minlength=1 << _DIGIT_BITS)).tolist()
            for child, start, end in zip(self._children, [0, *ends], ends, strict=False):
                child.add(phrases.slice(start, end - start))
            self.size = sum(child.size for child in self._children)
            return
        self._held.append(phrases)
        self.size += phrases.num_rows
        if self.size > self._burst:
            counted = self._counted()
            self._held, self.size = [counted], counted.num_rows
            if self.size > self._burst // 2 and self._depth < _DEPTH:
                self._held, self._children = [], [PhraseTrie(self._burst, self._depth + 1) for _ in range(1 << _DIGIT_BITS)]
                self.add(counted)

    def subtrees(self) -> list[PhraseTrie]:
        """The nodes that hold phrases."""
        return [self] if self._children is None else [node for child in self._children for node in child.subtrees() if node.size]

    def take(self, left: int) -> pa.Table | None:
        """Remove whole subtrees, largest first, until at most ``left`` phrases are held; None if there was nothing to remove."""
        taken = []
        for node in sorted(self.subtrees(), key=lambda node: node.size, reverse=True):
            if self.size <= left:
                break
            self.size -= node.size if node is not self else 0
            taken.append(node._counted())
            node._held, node.size = [], 0
        return pa.concat_tables(taken) if taken else None


class PhraseCounter:
    """Counts the phrases of some lengths in the texts of one task, and hands them out as sorted runs."""

    def __init__(self, lengths: Sequence[int], frequent: np.ndarray | None, limit: int = 1 << 21, burst: int = 1 << 19):
        self._lengths, self._frequent = lengths, frequent
        # How many words the phrases in the table of frequent ones have.
        self._tabled = 0 if frequent is None else min(lengths) - 1
        self._trie, self._limit = PhraseTrie(burst), limit
        self._forget()

    def _forget(self) -> None:
        self._numbers: dict[str, dict[bytes, int]] = {}
        self._seen = 0
        # Number 0 stands for no word.
        self._words, self._langs, self._codes = [b""], [""], array("q", [0])

    def _known(self, codes: np.ndarray) -> np.ndarray:
        at = codes & (1 << _TABLE_BITS) - 1
        return self._frequent[at >> 3] >> (at & 7).astype(np.uint8) & 1 > 0

    def _number(self, lang: str, words: list[bytes]) -> np.ndarray:
        """The number of each word: -2 if it is empty, -1 between pieces, 0 if it is not frequent."""
        numbers = self._numbers.setdefault(lang, {b"": -2, b"\n": -1})
        new = [w for w in words if w not in numbers]
        if new:
            seed = zlib.crc32(lang.encode())
            codes = [zlib.crc32(w, seed) for w in new]
            kept = self._known(np.array(codes)).tolist() if self._tabled == 1 else [True] * len(new)
            for word, code, keep in zip(new, codes, kept, strict=True):
                numbers[word] = len(self._words) if keep else 0
                if keep:
                    self._words.append(word)
                    self._langs.append(lang)
                    self._codes.append(code)
            self._seen += len(new)
        return np.array([numbers[w] for w in words], np.int64)

    def add(self, lang: str, texts: list[str]) -> Iterator[pa.RecordBatch]:
        """Count the phrases of ``texts``; yields the runs that no longer fit."""
        marked = "\n".join(texts).encode().translate(_PLAIN).replace(b"\n", b" \n ")
        found = pc.split_pattern(pa.array([marked], pa.large_binary()), " ").flatten().dictionary_encode()
        if self._seen + len(found.dictionary) > _WORDS // 4:
            yield from self.runs(0)
            self._forget()
        if len(found.dictionary) > _WORDS - 2:
            raise ValueError("a text holds more different words than can be numbered")
        words = self._number(lang, found.dictionary.to_pylist())[found.indices.to_numpy()]
        words = words[words != -2]
        for length in self._lengths:
            self._trie.add(self._phrases(words, length))
        if self._trie.size > self._limit:
            yield from self.runs(self._limit // 2)

    def _pair_codes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        codes = np.frombuffer(self._codes, np.int64)
        return codes[a] * _FACTOR + codes[b]

    def _phrases(self, words: np.ndarray, length: int) -> pa.Table:
        """Every phrase of ``length`` words that may be frequent."""
        n = max(len(words) - length + 1, 0)
        good = np.ones(n, bool)
        for i in range(length):
            good &= words[i : i + n] > 0
        if self._tabled == 2 and n:
            whole = (words[:-1] > 0) & (words[1:] > 0)
            at = np.flatnonzero(whole)
            whole[at] = self._known(self._pair_codes(words[at], words[at + 1]))
            for i in range(length - 1):
                good &= whole[i : i + n]
        at = np.flatnonzero(good)
        first, second, third, fourth = (words[at + i] if i < length else np.zeros(len(at), np.int64) for i in range(LONGEST))
        prefix = self._pair_codes(first, second) >> _TABLE_BITS & (1 << _DIGIT_BITS * _DEPTH) - 1
        columns = [prefix.astype(np.int32), first << _WORD_BITS | second, third << _WORD_BITS | fourth, np.ones(len(at), np.int64)]
        return pa.table(columns, ["prefix", "head", "tail", "n"])

    def runs(self, left: int = 0) -> Iterator[pa.RecordBatch]:
        """The subtrees that must go until ``left`` phrases are held: a row for each language and prefix, phrases sorted."""
        taken = self._trie.take(left)
        if taken is None:
            return
        packed = [taken["head"].to_numpy(), taken["tail"].to_numpy()]
        parts = [number for p in packed for number in (p >> _WORD_BITS, p & _WORDS - 1)]
        names = pa.array(self._words, pa.large_binary())
        filled = [names.take(pa.array(p, mask=p == 0)) for p in parts]
        phrase = pc.binary_join_element_wise(*filled, pa.scalar(b" ", pa.large_binary()), null_handling="skip")
        lang = pa.array(self._langs).dictionary_encode()
        table = pa.table([lang.indices.take(pa.array(parts[0])), taken["prefix"], phrase, taken["n"]], ["lang", "prefix", "phrase", "n"])
        table = table.sort_by([("lang", "ascending"), ("prefix", "ascending"), ("phrase", "ascending")]).combine_chunks()
        key = table["lang"].to_numpy().astype(np.int64) << 32 | table["prefix"].to_numpy()
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        ends = np.append(first, len(key))
        for start in range(0, len(first), 1024):
            rows, cuts = first[start : start + 1024], ends[start : start + 1025]
            part = table.slice(cuts[0], cuts[-1] - cuts[0]).combine_chunks()
            offsets = pa.array(cuts - cuts[0], pa.int64())
            lists = pa.LargeListArray.from_arrays(offsets, part["phrase"].chunk(0))
            counts = pa.ListArray.from_arrays(offsets.cast(pa.int32()), part["n"].chunk(0).cast(pa.int32()))
            columns = [
                lang.dictionary.take(table["lang"].chunk(0).take(pa.array(rows))),
                table["prefix"].chunk(0).take(pa.array(rows)),
                pc.binary_join(lists, pa.scalar(b"\n", pa.large_binary())).cast(pa.large_string()).cast(pa.string()),
                counts,
            ]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "prefix", "phrases", "counts"])


def count_phrases(docs: DataFrame, lengths: tuple[int, ...], frequent: bytes | None = None) -> DataFrame:
    """``lang, phrase, n`` of every phrase of the given ``lengths`` in ``docs`` (``lang, text``).

    With the bit table ``frequent`` of the next shorter phrases, those with a part
    that is not in it are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PhraseCounter(lengths, None if shared.value is None else np.frombuffer(shared.value, np.uint8))
        waiting: dict[str, list[str]] = {}
        size = 0
        for batch in batches:
            for part in blocks(batch):
                for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist(), strict=True):
                    waiting.setdefault(lang, []).append(text)
                size += part.column("text").nbytes
                if size > _TEXT_BYTES:
                    for lang in list(waiting):
                        yield from counter.add(lang, waiting.pop(lang))
                    size = 0
        for lang, texts in waiting.items():
            yield from counter.add(lang, texts)
        yield from counter.runs()

    runs = docs.mapInArrow(count, RUNS).repartition("lang", "prefix")
    each = runs.select("lang", F.inline(F.arrays_zip(F.split("phrases", "\n").alias("phrase"), F.col("counts").alias("n"))))
    return each.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def bit_table(counts: DataFrame) -> bytes:
    """A table of 2^27 bits with those set that stand for the words or pairs in ``counts``."""

    def code(place: int) -> Column:
        return F.crc32(F.concat("lang", F.get(F.split("phrase", " "), place)).cast("binary"))

    codes = F.when(F.contains("phrase", F.lit(" ")), code(0) * _FACTOR + code(1)).otherwise(code(0))
    places = counts.select((codes % (1 << _TABLE_BITS)).alias("place"))
    # At most 4,096 rows of 4 KB come back.
    bits = places.groupBy(F.floor(F.col("place") / 32768).alias("part")).agg(F.bitmap_construct_agg(F.col("place") % 32768).alias("bits"))
    table = np.zeros(1 << (_TABLE_BITS - 3), np.uint8)
    for row in bits.collect():
        table[row["part"] * 4096 :][:4096] = np.frombuffer(row["bits"], np.uint8)
    return table.tobytes()


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce(docs["lang"].cast("string"), F.lit("und")).alias("lang"), F.coalesce(docs["text"], F.lit("")).alias("text"))


def collocations(docs: DataFrame, k: int, min_count: int = MIN_COUNT) -> DataFrame:
    """The ``k`` best phrases of two to four words in each language of ``docs`` (``lang, text``).

    Returns ``lang, rank, phrase, a, l, r, n, score``: the phrase occurs ``a`` times
    among ``n`` words; at its weakest cut the first part occurs ``l`` times and the
    rest ``r`` times.  Only phrases with ``a >= min_count`` count, and none that
    mostly occurs inside a longer one.  A null language is ``und``; a null or empty
    text holds no words, and an empty table gives no rows.  Repeated rows count
    each time.
    """
    texts = _texts(docs)
    words = stored(count_phrases(texts, (1,)), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = stored(words.where(F.col("n") >= min_count), "frequent-words")
    pairs = stored(count_phrases(texts, (2,), bit_table(frequent)).where(F.col("n") >= min_count), "pairs")
    longer = stored(count_phrases(texts, (3, LONGEST), bit_table(pairs)).where(F.col("n") >= min_count), "longer-phrases")
    phrases = pairs.unionByName(longer).select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    counts = frequent.unionByName(pairs).unionByName(longer).select("lang", "phrase", "n")

    def part(start: Column, length: Column) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    size = F.size("words")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("head"), part(F.col("k") + 1, size - F.col("k")).alias("tail"))
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"])
    score = F.expr(f"cast({SCALE} * cast(a as decimal(20, 0)) div (cast(l as decimal(20, 0)) + r) as bigint)")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = phrases.where(size > 2).withColumn("length", F.explode(F.sequence(F.lit(2), size - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)))
    inner = inner.groupBy("lang", part(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("around"))
    own = weakest.join(inner, ["lang", "phrase"], "left")
    own = own.where(f"around is null or cast(around as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * {ABSORBED_PERCENT}")
    found = own.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = top_k_per_group(found, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], k)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
