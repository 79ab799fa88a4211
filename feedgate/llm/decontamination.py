"""Find benchmark passages in training documents.

The benchmark's word windows form a hash set that is broadcast to the tasks
scanning the documents. A small presence table rules out almost every document
window with one vectorized lookup; what is left is compared word by word. The
set's size is checked first: a benchmark with more windows than one broadcast
may hold is split by hash into blocks, and the documents are scanned once for
each block, so a task never holds more than ``BLOCK_WINDOWS`` windows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.llm.batches import WordHashes, by_size, gram_hashes, text_bytes, texts_of

BLOCK_WINDOWS = 200_000

# Byte translation that lower-cases A-Z and blanks every other ASCII byte that is not a letter or digit.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def normalized_words(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def benchmark_windows(benchmark: DataFrame, n: int = 10, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Distinct ``words`` (a window, joined by spaces), ``n_words`` and ``item_id`` of all items.

    An item of fewer than n words is one window; an item without words has none.
    """
    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in by_size(batches):
            found = []
            for item, text in zip(part["item_id"].to_pylist(), part["text"].to_pylist()):
                words = normalized_words(text)
                found += [(b" ".join(words[i:i + n]), min(n, len(words)), item)
                          for i in range(max(1, len(words) - n + 1)) if words]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[k] for x in found], t) for k, t in enumerate((pa.binary(), pa.int32(), pa.string()))],
                ["words", "n_words", "item_id"])

    items = benchmark.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("item_id"), text_bytes(text_col).alias("text"))
    return items.mapInArrow(windows, "words binary, n_words int, item_id string").distinct()


class WindowSet:
    """Benchmark windows for lookup by a document's words."""

    def __init__(self, rows: Iterable[tuple[bytes, int, str]]):
        self.items: dict[bytes, list[str]] = defaultdict(list)
        lengths: dict[int, list[bytes]] = defaultdict(list)
        for words, n, item in rows:
            if words not in self.items:
                lengths[n].append(words)
            self.items[words].append(item)
        self.bits = max(16, len(self.items).bit_length() + 5)
        self.present = {n: self._table(n, windows) for n, windows in lengths.items()}

    def _slot(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self.bits)).astype(np.int64)

    def _table(self, n: int, windows: list[bytes]) -> np.ndarray:
        table = np.zeros(1 << self.bits, bool)
        hashes = WordHashes().of(list(chain.from_iterable(w.split(b" ") for w in windows)))
        table[self._slot(gram_hashes(hashes, n)[::n])] = True
        return table

    def matches(self, words: list[bytes], hashes: np.ndarray) -> Iterator[tuple[int, int, list[str]]]:
        """Start, length and items of every window of the set that occurs in the words."""
        for n, table in self.present.items():
            for start in np.flatnonzero(table[self._slot(gram_hashes(hashes, n))]).tolist():
                items = self.items.get(b" ".join(words[start:start + n]))
                if items:
                    yield start, n, items


def _scan(docs: DataFrame, window_rows: list[tuple[bytes, int, str]], full: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(window_rows)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, cache = WindowSet(shared.value), WordHashes()
        for part in by_size(batches):
            texts = [normalized_words(t) for t in part["text"].to_pylist()]
            ends = np.cumsum([0, *map(len, texts)])
            flat = list(chain.from_iterable(texts))
            hit = [set() for _ in texts]
            items = [set() for _ in texts]
            covers: list[dict] = [defaultdict(set) for _ in texts]
            for start, n, names in windows.matches(flat, cache.of(flat)):
                doc = int(np.searchsorted(ends, start, side="right")) - 1
                if start + n <= ends[doc + 1]:
                    place = range(start - ends[doc], start - ends[doc] + n)
                    hit[doc].update(place)
                    items[doc].update(names)
                    if n < full:
                        covers[doc][tuple(flat[start:start + n])].update(place)
                    else:
                        covers[doc][()] = texts[doc]
            yield pa.RecordBatch.from_pydict({
                "doc_id": part["doc_id"],
                "text_key": pa.array(map(xxhash.xxh3_128_digest, part["text"].to_pylist()), pa.binary()),
                "n_words": pa.array(np.diff(ends), pa.int64()),
                "hit_words": pa.array([sorted(map(int, x)) for x in hit], pa.list_(pa.int32())),
                "item_ids": pa.array(map(sorted, items), pa.list_(pa.string())),
                "weight": pa.array([max(map(len, c.values()), default=0) / max(1, len(t)) for c, t in zip(covers, texts)], pa.float64()),
            })

    return docs.mapInArrow(scan, "doc_id long, text_key binary, n_words long, hit_words array<int>, item_ids array<string>, weight double")


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, n: int = 10, id_col: str = "doc_id",
                      text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                      block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """Where benchmark items occur in each document.

    Words are runs of letters, digits and non-ASCII characters after lower-casing
    A-Z. Returns one row for each document: ``doc_id, n_words, hit_words``
    (0-based positions of words inside any occurring window), ``item_ids``
    (sorted, each once) and ``weight``: 1 if a window of n words occurs, otherwise
    the largest share of the words that one shorter item makes up. A null text has no words; a null item id reads as ''.
    Every input row gets its row, also if ids repeat or are null. Empty tables are fine.
    """
    texts = texts_of(docs, id_col, text_col)
    windows = benchmark_windows(benchmark, n, item_col, item_text_col)
    blocks = -(-windows.count() // block_windows)
    if blocks <= 1:
        return _scan(texts, [tuple(r) for r in windows.collect()], n).drop("text_key")
    found = None
    for block in range(blocks):
        rows = windows.filter(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block).collect()
        part = _scan(texts, [tuple(r) for r in rows], n)
        found = part if found is None else found.unionByName(part)
    # Rows of the same id and text have the same hits: they are merged together and then dealt out again.
    merged = [F.array_sort(F.array_distinct(F.flatten(F.collect_set(c)))).alias(c) for c in ("hit_words", "item_ids")]
    merged = found.groupBy("doc_id", "text_key").agg(
        F.max("n_words").alias("n_words"), *merged, F.max("weight").alias("weight"), F.count("*").alias("scanned"))
    each = merged.withColumn("copy", F.explode(F.sequence(F.lit(1), F.expr(f"scanned div {blocks}"))))
    return each.drop("text_key", "scanned", "copy")


def contamination_report(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """One row for each document: how many of its words and which items are hit, and whether any is."""
    found = benchmark_overlap(docs, benchmark, **options)
    return found.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.0, short_share: float = 0.0,
                      id_col: str = "doc_id", **options) -> DataFrame:
    """The documents, unchanged, without those whose share of hit words is above ``min_share``.

    An item shorter than a window may be a common phrase. If only such items hit a
    document, one of them must also make up more than ``short_share`` of its words.
    A document whose id is null cannot be named in a verdict and stays.
    """
    found = benchmark_overlap(docs, benchmark, id_col=id_col, **options)
    hit = found.filter((F.size("hit_words") > F.lit(min_share) * F.col("n_words")) & (F.col("weight") > short_share)).select(F.col("doc_id").alias("_hit_id"))
    return docs.join(hit, docs[id_col].cast("long") == F.col("_hit_id"), "left_anti")
