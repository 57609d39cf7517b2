"""Toxicity scores from a string-subsequence kernel machine.

Words are compared by the characters that they share in the same order, gaps
allowed: each shared subsequence of three characters within a span of five counts,
less for every character skipped.  So an insult is still recognised with another
ending, with inserted characters or with letters left out.

Landmarks, the words that tell labelled toxic texts from clean ones, span the
feature space (Nyström).  A linear support vector machine in that space learns
from labelled texts.  A text is as toxic as its worst word, so an insult made of
several harmless words, or spelt with spaces between its letters, is not recognised.
The kernel is linear in the subsequences, so the fitted machine becomes one weight
per subsequence, and a text is scored without comparing it with any landmark.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheaf.llm.hashing import mixed
from sheaf.llm.texts import ChunkTable, id_and_text, text_blocks

SPAN = 5
DECAY = 0.7
LANDMARKS = 160
# At most so many labelled texts of each class, and none longer, are learned from.
SAMPLE_PER_CLASS = 2000
SAMPLE_CHARS = 20_000

_MARKS = re.compile(r"[\W_]+")


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every subsequence of three characters in each word: word index, code and gap weight.

    Words are taken without punctuation and with a mark before their first letter.
    """
    plain = ["^" + _MARKS.sub("", word) for word in words]
    chars = np.frombuffer("".join(plain).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(plain)), [len(p) for p in plain])
    found = []
    for i, j in combinations(range(1, SPAN), 2):
        same = np.flatnonzero(owner[:-j] == owner[j:]) if len(owner) > j else np.zeros(0, np.int64)
        code = mixed((chars[same] << np.uint64(42)) | (chars[same + i] << np.uint64(21)) | chars[same + j])
        found.append((owner[same], code, np.full(len(same), DECAY ** (j - 2))))
    owners, codes, weights = (np.concatenate(part) for part in zip(*found, strict=True))
    return owners, codes, weights


@dataclass(frozen=True)
class Machine:
    """A fitted machine: weight of each subsequence, and the logistic scale of its scores."""

    codes: np.ndarray
    weights: np.ndarray
    offset: float
    slope: float
    shift: float

    def word_scores(self, words: list[str]) -> list[float]:
        scores = []
        for start in range(0, len(words), 1 << 14):
            part = words[start : start + (1 << 14)]
            owners, codes, weights = subsequences(part)
            at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
            weights = np.where(self.codes[at] == codes, self.weights[at] * weights, 0.0)
            scores += (np.bincount(owners, weights, len(part)) + self.offset).tolist()
        return scores

    def probability(self, score: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * score + self.shift, -30, 30)))


def _landmarks(bags: list[set[str]], labels: np.ndarray, size: int) -> list[str]:
    """Words that occur in more toxic than clean texts, beyond what chance explains."""
    toxic, clean = Counter(), Counter()
    for bag, label in zip(bags, labels, strict=True):
        (toxic if label else clean).update(bag)
    share = labels.mean()
    excess = {w: (n - share * (n + clean[w])) / (n + clean[w]) ** 0.5 for w, n in toxic.items() if n > 1}
    return sorted(excess, key=lambda w: (-excess[w], w))[:size]


def _svm(x: np.ndarray, y: np.ndarray, steps: int = 30) -> np.ndarray:
    """Weights of the linear machine with squared hinge loss, by Newton steps; the last column of ``x`` is 1."""
    w = np.zeros(x.shape[1])
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(steps):
        inside = y * (x @ w) < 1
        new = np.linalg.solve(ridge + x[inside].T @ x[inside], x[inside].T @ y[inside])
        if np.allclose(new, w, atol=1e-9):
            break
        w = new
    return w


def fit(texts: list[str], labels: list[int], landmarks: int = LANDMARKS, rounds: int = 8) -> Machine:
    """Fit a machine on labelled texts, of which some are toxic and some clean.

    Each text is an example by its worst word.  Which one that is follows from the machine of the round before, at
    first from the landmarks alone.  Clean words that come out worst stay among
    the examples, and the worst of them join the landmarks.
    """
    y = np.array(labels, float)
    bags = [set(text.lower().split()) for text in texts]
    vocabulary = sorted(set().union(*bags))
    index = {word: i for i, word in enumerate(vocabulary)}
    members = [np.array(sorted(index[word] for word in bag) or [-1]) for bag in bags]
    chosen = _landmarks(bags, y, landmarks // 2)
    # The value after the last word stands for a text without words.
    worst = np.zeros(len(vocabulary) + 1)
    worst[[index[word] for word in chosen]] = np.arange(len(chosen), 0, -1)
    innocent: dict[int, None] = {}
    for _ in range(rounds):
        top = np.array([m[np.argmax(worst[m])] for m in members])
        top = top[top >= 0], y[top >= 0]
        clean = top[0][top[1] == 0].tolist()
        innocent |= dict.fromkeys(clean)
        hard = sorted(set(clean), key=lambda i: (-worst[i], i))[: landmarks // 8]
        chosen = list(dict.fromkeys([*chosen, *(vocabulary[i] for i in hard)]))
        examples = [*top[0][top[1] == 1].tolist(), *innocent]
        sign = np.where(np.arange(len(examples)) < len(examples) - len(innocent), 1.0, -1.0)
        machine = _fit_words([vocabulary[i] for i in examples], sign, chosen)
        worst = np.array([*machine.word_scores(vocabulary), machine.offset])
    slope, shift = _scale(np.array([worst[m].max() for m in members]), y)
    return Machine(machine.codes, machine.weights, machine.offset, slope, shift)


def _fit_words(words: list[str], sign: np.ndarray, landmarks: list[str]) -> Machine:
    """The linear machine in the space that the landmarks span, as a weight per subsequence."""

    def counts(words: list[str]) -> np.ndarray:
        owners, codes, weights = subsequences(words)
        at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
        hit = known[at] == codes
        table = np.zeros((len(words), len(known)))
        np.add.at(table, (owners[hit], at[hit]), weights[hit])
        return table

    known = np.unique(subsequences(landmarks)[1])
    basis = counts(landmarks)
    values, vectors = np.linalg.eigh(basis @ basis.T)
    keep = values > 1e-8 * values[-1]
    project = (basis.T @ vectors[:, keep]) / np.sqrt(values[keep])
    points = np.concatenate([counts(words[i : i + 512]) @ project for i in range(0, len(words), 512)])
    w = _svm(np.column_stack([points, np.ones(len(words))]), sign)
    return Machine(known, project @ w[:-1], float(w[-1]), 1.0, 0.0)


def _scale(scores: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn scores into probabilities (Platt)."""
    target = np.where(y == 1, (y.sum() + 1) / (y.sum() + 2), 1 / ((1 - y).sum() + 2))
    x = np.column_stack([scores, np.ones(len(scores))])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 1e-3 * np.eye(2)
        w = w + np.linalg.solve(curve, x.T @ (target - p) - 1e-3 * w)
    return float(w[0]), float(w[1])


def train(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> Machine | None:
    """Fit a machine on a sample of the labelled ``docs``; None unless both labels occur in it.

    ``labels`` has ``doc_id, toxic``.  The sample takes up to ``per_class`` labels
    of each kind in the order of a hash of their id, and leaves out texts of more
    than ``SAMPLE_CHARS`` characters, so it fits one machine at any corpus size.
    """
    rows = labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), "toxic").where("doc_id is not null")
    order = F.xxhash64("doc_id")
    picked = [rows.where(F.col("toxic") == label).orderBy(order, "doc_id").limit(per_class) for label in (0, 1)]
    found = id_and_text(docs).join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")
    sample = sorted(found.where(F.char_length("text") <= SAMPLE_CHARS).select("doc_id", "toxic", "text").collect())
    seen = [row["toxic"] for row in sample]
    return fit([row["text"] for row in sample], seen) if len(set(seen)) == 2 else None


def score(docs: DataFrame, machine: Machine | None) -> DataFrame:
    """``doc_id, score`` of every row of ``docs``: the probability that its text is toxic.

    A null or blank text gets the score of a text without insults.  Without a
    machine every score is 0.  Repeated rows and rows without an id are scored too.
    """
    if machine is None:
        return id_and_text(docs).select("doc_id", F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, scores in _scored(batches, shared.value):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return id_and_text(docs).mapInArrow(measure, "doc_id bigint, score double")


def below(docs: DataFrame, machine: Machine | None, threshold: float) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores less than ``threshold``."""
    if machine is None:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, scores in _scored(batches, shared.value):
            yield part.filter(pa.array(scores < threshold))

    return docs.mapInArrow(clean, docs.schema)


def _scored(batches: Iterable[pa.RecordBatch], machine: Machine) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    table = ChunkTable(machine.word_scores)
    for batch in batches:
        for part, texts in text_blocks(batch):
            bags = [set((text or "").lower().split()) for text in texts]
            word_score = table.codes(bags)
            worst = np.array([max(map(word_score, bag), default=machine.offset) for bag in bags])
            yield part, machine.probability(worst)
