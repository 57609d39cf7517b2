"""Token counts of whole texts under a word-level BPE vocabulary.

The vocabulary must drop white space before it splits, so that the count of a
text is the sum over its runs of other characters.  Two tiers answer for a run:
a broadcast table with the lengths of the frequent ones, then a cache in each
Python worker, which encodes a run when it first meets it.  No run is shuffled.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sheaf.llm.texts import ChunkTable, id_and_text, read_file, text_blocks, worker_object

FREQUENT_RUNS = 1 << 15

# str.split() also breaks at these four separators, which the vocabulary counts as symbols.
_SEPARATORS = re.compile("[\x1c-\x1f]")


def _tokenizer(vocabulary: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(vocabulary)


def _lengths(tokenizer: Tokenizer, runs: list[str]) -> list[int]:
    return [len(e.ids) for e in tokenizer.encode_batch_fast(runs, add_special_tokens=False)]


def frequent_runs(docs: DataFrame, size: int = FREQUENT_RUNS) -> list[str]:
    """Up to ``size`` frequent runs of non-space characters over all texts.

    Each task counts its own runs and reports those that make up at least
    1/``size`` of them, so a task sends at most ``size`` rows.  A run with that
    share of the whole corpus has it in at least one task and is never missed.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        total = dropped = 0
        for batch in batches:
            for _, texts in text_blocks(batch):
                for text in texts:
                    runs = text.split()
                    total += len(runs)
                    counts.update(runs)
                if len(counts) > 8 * size:
                    dropped = total // size
                    counts = Counter({r: n for r, n in counts.items() if n > dropped})
        least = max(2, total // size - dropped)
        found = [(r, n) for r, n in counts.items() if n >= least]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r for r, _ in found], pa.string()), pa.array([n for _, n in found], pa.int64())], ["run", "n"]
        )

    counted = id_and_text(docs).select("text").mapInArrow(count, "run string, n bigint")
    top = counted.groupBy("run").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "run").limit(size)
    return [row["run"] for row in top.collect()]


def count_tokens(docs: DataFrame, vocabulary_file: str, frequent: int = FREQUENT_RUNS) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every row of ``docs``.

    Counts equal the length of the library's encoding of the whole text without
    added special tokens.  Null and empty texts have 0 tokens.  Rows without an
    id and repeated rows are counted like any other.
    """
    vocabulary = read_file(vocabulary_file).decode()
    runs = frequent_runs(docs, frequent)
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((vocabulary, dict(zip(runs, _lengths(_tokenizer(vocabulary), runs), strict=True))))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def build() -> tuple[Tokenizer, ChunkTable]:
            vocabulary, known = shared.value
            tokenizer = _tokenizer(vocabulary)
            return tokenizer, ChunkTable(lambda runs: _lengths(tokenizer, runs), known)

        tokenizer, table = worker_object(("token counts", hash(shared.value[0]), len(shared.value[1])), build)
        for batch in batches:
            for part, texts in text_blocks(batch):
                split = [text.split() for text in texts]
                length = table.codes(split)
                counts = [sum(map(length, runs)) for runs in split]
                for i, text in enumerate(texts):
                    if _SEPARATORS.search(text):
                        counts[i] = _lengths(tokenizer, [text])[0]
                sizes = pc.binary_length(part.column("text")).cast(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), sizes, pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
                )

    return id_and_text(docs).mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint")
