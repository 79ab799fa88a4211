"""Toxicity scores from a factorization machine over hashed terms.

The terms of a document are its distinct words and their first letters, so that
inflected and made-up forms of an insult are known by their stem. Besides a
weight, every term has a short vector, and the product of two terms' vectors
weighs their meeting in one document: an insult next to the name of a group
counts for more than either alone, which additive weights can't express.

The machine is fitted to a bounded sample of labelled documents (``max_docs``),
chosen by a hash of their id, on the ``max_terms`` terms that tell the labels
apart best in it. Every document is then scored whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.llm.batches import by_size, text_bytes, texts_of
from feedgate.llm.decontamination import WORD_BYTES

STEMS = (3, 4, 5)
TERM_BITS = 22


def words_of(text: bytes) -> set[bytes]:
    return set(text.decode().lower().encode().translate(WORD_BYTES).split())


def terms_of(word: bytes) -> set[int]:
    """Hashed terms of a word: itself and its stems."""
    letters = word.decode(errors="replace")
    terms = {letters, *(letters[:n] + "-" for n in STEMS if len(letters) > n)}
    return {xxhash.xxh32_intdigest(t) >> (32 - TERM_BITS) for t in terms}


@dataclass
class FactorizationMachine:
    terms: dict[int, int]  # hashed term to its row below
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, rows: list[int]) -> float:
        v = self.factors[rows]
        pairs = ((v.sum(axis=0) ** 2).sum() - (v**2).sum()) / 2
        return float(sigmoid(self.bias + self.weights[rows].sum() + pairs))


class WordRows(dict):
    """The machine's rows for each word, remembered until ``limit`` distinct words are held."""

    def __init__(self, terms: dict[int, int], limit: int = 300_000):
        super().__init__()
        self.terms, self.limit = terms, limit

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        if len(self) >= self.limit:
            self.clear()
        rows = self[word] = tuple(self.terms[t] for t in terms_of(word) if t in self.terms)
        return rows


def sigmoid(x: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_machine(x: np.ndarray, y: np.ndarray, rank: int = 4, steps: int = 250, rate: float = 0.03,
                penalty: float = 2e-4) -> tuple[float, np.ndarray, np.ndarray]:
    """Bias, weights and factors for 0/1 rows ``x`` and labels ``y``, by gradient steps with Adam."""
    parts = [np.array([np.log((y.mean() + 1e-3) / (1 - y.mean() + 1e-3))], np.float32), np.zeros(x.shape[1], np.float32),
             np.random.default_rng(7).normal(0, 0.02, (x.shape[1], rank)).astype(np.float32)]
    mean, spread = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, steps + 1):
        bias, w, v = parts
        sums = x @ v
        logits = bias + x @ w + ((sums**2).sum(axis=1) - x @ (v**2).sum(axis=1)) / 2
        error = ((sigmoid(logits) - y) / len(y)).astype(np.float32)
        per_term = x.T @ error
        slopes = [error.sum(keepdims=True), per_term + penalty * w, x.T @ (error[:, None] * sums) - per_term[:, None] * v + penalty * v]
        for k, slope in enumerate(slopes):
            mean[k] = 0.9 * mean[k] + 0.1 * slope
            spread[k] = 0.999 * spread[k] + 0.001 * slope**2
            parts[k] = parts[k] - rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.999**step)) + 1e-8)
    return float(parts[0][0]), parts[1], parts[2]


def telling_terms(terms: list[np.ndarray], y: np.ndarray, max_terms: int) -> np.ndarray:
    """Terms whose presence tells the two labels apart best (chi-squared), sorted."""
    flat = np.concatenate([*terms, np.zeros(0, np.int32)])
    size = 1 << TERM_BITS
    seen = np.bincount(flat, minlength=size).astype(float)
    toxic = np.bincount(flat, np.repeat(y, [len(t) for t in terms]), minlength=size)
    expected = seen * y.mean()
    chi = np.where(seen >= 3, (toxic - expected) ** 2 / np.maximum(expected * (1 - seen / (len(y) + 1)), 1e-9), 0)
    best = np.argsort(-chi, kind="stable")[:max_terms]
    return np.sort(best[chi[best] > 0])


def fit_toxicity(labelled: DataFrame, max_docs: int = 10_000, max_terms: int = 1024) -> FactorizationMachine:
    """Learn from ``doc_id, text, toxic`` (0 or 1); rows with a null label are ignored.

    If the labelled documents are more than ``max_docs``, about so many are
    chosen by a hash of their id. Without any, every text scores 0.5.
    """
    labelled = labelled.filter("toxic IS NOT NULL")
    count = labelled.select("toxic").count()
    chosen = labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * min(1.0, max_docs / max(count, 1)))

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in by_size(batches):
            found = [np.array(sorted(set(chain.from_iterable(map(terms_of, words_of(t))))), "<i4").tobytes()
                     for t in part["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["toxic"], pa.array(found, pa.binary())], ["doc_id", "toxic", "terms"])

    columns = chosen.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"), text_bytes().alias("text"))
    rows = sorted(columns.mapInArrow(extract, "doc_id long, toxic int, terms binary").collect(), key=lambda r: (r["doc_id"] or 0, r["terms"]))
    y = np.array([r["toxic"] for r in rows], np.float32)
    if not len(y):
        return FactorizationMachine({}, 0.0, np.zeros(0), np.zeros((0, 1)))
    terms = [np.frombuffer(r["terms"], "<i4") for r in rows]
    kept = telling_terms(terms, y, max_terms)
    x = np.zeros((len(y), len(kept)), np.float32)
    for row, own in enumerate(terms):
        x[row, np.flatnonzero(np.isin(kept, own))] = 1
    return FactorizationMachine({int(t): i for i, t in enumerate(kept)}, *fit_machine(x, y))


def score_toxicity(docs: DataFrame, machine: FactorizationMachine, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score, predicted``: how likely each whole text is toxic, and whether at least 0.5.

    Null and empty texts have no terms and get the machine's base rate. Repeated
    rows each get their row.
    """
    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordRows(machine.terms)
        for part in by_size(batches):
            scores = []
            for text in part["text"].to_pylist():
                scores.append(machine.score(sorted(set(chain.from_iterable(map(known.__getitem__, words_of(text)))))))
            scores = np.array(scores)
            yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "score": pa.array(scores, pa.float64()),
                                              "predicted": pa.array((scores >= 0.5).astype(np.int32))})

    return texts_of(docs, id_col, text_col).mapInArrow(predict, "doc_id long, score double, predicted int")
