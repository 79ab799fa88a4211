"""Language identification by character n-grams.

A sparse multinomial logistic regression over TF-IDF weighted character n-grams.
Document frequencies are counted over all labelled documents. The weights are
learned online by follow-the-regularised-leader with elastic-net penalties from a
bounded sample: about equally many documents of each language, chosen by a hash
of their id. A fifth of the sample is set aside to find the temperature that
makes the scores honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.llm.batches import by_size, text_bytes, texts_of

UNDETERMINED = "und"
SIZES = (1, 2, 3)


def gram_counts(text: str, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character n-grams of a text and how often each occurs; ASCII non-letters read as spaces."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    codes = np.where((codes < 97) | (codes > 122) & (codes < 128), np.uint32(32), codes)
    found, grams = [], codes
    for n in SIZES:
        if n > 1:
            grams = grams[:-1] * np.uint32(0x01000193) + codes[n - 1:] if len(grams) > 1 else grams[:0]
        found.append((grams + np.uint32(n)) * np.uint32(0x9E3779B1) >> np.uint32(32 - bits))
    counts = np.bincount(np.concatenate(found), minlength=1 << bits)
    buckets = np.flatnonzero(counts)
    return buckets, counts[buckets]


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # one row for each language
    idf: np.ndarray
    temperature: float
    bits: int

    def vector(self, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values = np.log1p(counts) * self.idf[buckets]
        return values / (np.linalg.norm(values) or 1.0)

    def probabilities(self, text: str) -> np.ndarray:
        buckets, counts = gram_counts(text, self.bits)
        return softmax(self.weights[:, buckets] @ self.vector(buckets, counts) / self.temperature)


def softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return odds / odds.sum(axis=-1, keepdims=True)


def fit_ftrl(rows: list[tuple[np.ndarray, np.ndarray, int]], classes: int, size: int, alpha: float = 0.5, beta: float = 1.0,
             l1: float = 0.02, l2: float = 0.01, passes: int = 4) -> np.ndarray:
    """Weights of a multinomial logistic regression; ``rows`` hold buckets, values and the class."""
    z, n = np.zeros((classes, size)), np.zeros((classes, size))
    order = np.random.default_rng(7)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2), 0.0)

    for _ in range(passes):
        for row in order.permutation(len(rows)):
            buckets, values, label = rows[row]
            now, seen = weights(z[:, buckets], n[:, buckets]), n[:, buckets]
            error = softmax(now @ values)
            error[label] -= 1
            slope = error[:, None] * values
            z[:, buckets] += slope - (np.sqrt(seen + slope**2) - np.sqrt(seen)) / alpha * now
            n[:, buckets] += slope**2
    return weights(z, n)


def _document_frequencies(docs: DataFrame, bits: int) -> tuple[np.ndarray, int]:
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total = np.zeros(1 << bits, np.int64), 0
        for part in by_size(batches):
            for text in part["text"].to_pylist():
                seen[gram_counts(text.decode(), bits)[0]] += 1
            total += part.num_rows
        buckets = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array([-1, *buckets.tolist()], pa.int32()),
                                          "docs": pa.array([total, *seen[buckets].tolist()], pa.int64())})

    frequencies, total = np.zeros(1 << bits), 0
    for row in texts_of(docs).mapInArrow(count, "bucket int, docs long").groupBy("bucket").agg(F.sum("docs").alias("docs")).collect():
        if row["bucket"] < 0:
            total = row["docs"]
        else:
            frequencies[row["bucket"]] = row["docs"]
    return frequencies, total


def fit_language_model(labelled: DataFrame, per_language: int = 400, sample_size: int = 10_000, bits: int = 15) -> LanguageModel | None:
    """Learn from ``doc_id, text, lang`` of documents with a known language; None if there are none.

    Every language is learned. The sample has about ``per_language`` documents of each,
    or fewer where so many languages would take it beyond ``sample_size`` documents. A
    language with few documents has all of them in the sample.
    """
    labelled = labelled.filter("lang IS NOT NULL AND text IS NOT NULL")
    sizes = labelled.groupBy("lang").count().collect()
    if not sizes:
        return None
    languages = sorted(r["lang"] for r in sizes)
    frequencies, total = _document_frequencies(labelled, bits)
    idf = np.log((1 + total) / (1 + frequencies)) + 1

    def sample(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in by_size(batches):
            found = [gram_counts(t.decode(), bits) for t in part["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([
                part["lang"], pa.array([b.astype("<i4").tobytes() for b, _ in found], pa.binary()),
                pa.array([c.astype("<i4").tobytes() for _, c in found], pa.binary())], ["lang", "buckets", "counts"])

    wanted = max(10, min(per_language, sample_size / len(languages)))  # of fewer than ten, chance might leave none
    # From an Arrow table, which takes no Python workers on the executors, as a list would.
    shares = pa.table({"lang": pa.array([r["lang"] for r in sizes], pa.string()), "_share": pa.array([min(1.0, wanted / r["count"]) for r in sizes], pa.float64())})
    shares = F.broadcast(labelled.sparkSession.createDataFrame(shares))
    chosen = labelled.join(shares, "lang").filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.col("_share") * 1_000_000)
    rows = chosen.select("lang", text_bytes().alias("text")).mapInArrow(sample, "lang string, buckets binary, counts binary")
    model = LanguageModel(languages, np.zeros((len(languages), 1 << bits)), idf, 1.0, bits)
    data, place = [], {lang: i for i, lang in enumerate(languages)}
    for r in rows.collect():
        buckets = np.frombuffer(r["buckets"], "<i4")
        data.append((buckets, model.vector(buckets, np.frombuffer(r["counts"], "<i4")), place[r["lang"]]))
    data.sort(key=lambda r: (r[2], len(r[0]), r[1].sum()))  # the same model whatever order the rows came in
    aside, used = data[::5], [r for i, r in enumerate(data) if i % 5] or data
    model.weights = fit_ftrl(used, len(languages), 1 << bits)
    model.temperature = _temperature(np.array([model.weights[:, b] @ v for b, v, _ in aside]), np.array([y for *_, y in aside]))
    model.weights = model.weights.astype(np.float32)
    return model


def _temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits under which the labels are likeliest."""
    if not len(labels):
        return 1.0
    choices = np.geomspace(0.05, 20, 121)
    return float(min(choices, key=lambda t: -np.log(softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean()))


def identify_languages(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score``: the likeliest language of each whole text and its probability.

    A text that is null, empty or has no letter is ``und`` with score 0, and so
    is every text if the model is None. Repeated rows each get their row.
    """
    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in by_size(batches):
            found = []
            for text in (t.decode() for t in part["text"].to_pylist()):
                if model is None or not any(map(str.isalpha, text)):
                    found.append((UNDETERMINED, 0.0))
                    continue
                chances = model.probabilities(text)
                best = int(chances.argmax())
                found.append((model.languages[best], float(chances[best])))
            yield pa.RecordBatch.from_pydict({
                "doc_id": part["doc_id"], "lang_pred": pa.array([x[0] for x in found], pa.string()),
                "score": pa.array([x[1] for x in found], pa.float64())})

    return texts_of(docs, id_col, text_col).mapInArrow(predict, "doc_id long, lang_pred string, score double")
