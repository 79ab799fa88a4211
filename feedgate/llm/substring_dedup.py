"""Remove passages that an earlier document already has.

Every run of ``window`` words is looked up across the corpus by super-k-mers.
The minimiser of a window is the smallest hash among its ``anchor``-word runs.
Consecutive windows that share it travel as one packed string to the task that
owns this minimiser. There the windows are sorted, equal ones meet, and those of
all documents but the first are reported back as word ranges to remove.

Most minimisers occur in one document only. A first pass therefore sends just the
minimisers and places of the super-k-mers, and only those whose minimiser turns
up in another document are packed in the second.

Hot passages: of equal packed strings in one slice of documents only the one
with the smallest id travels. The other documents have the same words in a
smaller document, so their range is known at once. A passage that a third of the
corpus shares therefore reaches its task as one row for each slice. Windows that
straddle such a passage's edge differ in their other words but share its
minimisers. The most widespread minimisers are therefore dealt out window by
window, each window by a hash of all its words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.llm.batches import WordHashes, by_size, gram_hashes, mixed, texts_of, whole_groups
from feedgate.store import new_work_dir

#: A minimiser is hot if at least so many slices of documents have it; the most widespread ones come first.
HOT_SLICES = 100
MOST_HOT = 100_000

TRAVEL = "minimiser long, doc_id long, start int, stop int, words binary"


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values."""
    span, low = 1, values
    while span * 2 <= width:
        low = np.minimum(low[:-span], low[span:]) if len(low) > span else low[:0]
        span *= 2
    rest = width - span
    if rest:
        low = np.minimum(low[:-rest], low[rest:]) if len(low) > rest else low[:0]
    return low


def super_kmers(hashes: np.ndarray, ends: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, last window and minimiser of each run of windows that share one.

    ``ends`` holds, for each word, where its document ends; no window crosses it.
    """
    low = window_minima(gram_hashes(hashes, anchor), window - anchor + 1)
    inside = np.arange(len(low)) + window <= ends[: len(low)]
    follows = np.zeros(len(low), bool)
    follows[1:] = inside[1:] & inside[:-1] & (low[1:] == low[:-1])
    first = np.flatnonzero(inside & ~follows)
    last = np.flatnonzero(inside & ~np.append(follows[1:], False))
    return first, last, low[first]


def _words(part: pa.RecordBatch) -> tuple[list[bytes], np.ndarray]:
    """All words of the texts in one list, and the number of words of each text."""
    texts = [t.split() for t in part["text"].to_pylist()]
    return list(chain.from_iterable(texts)), np.fromiter(map(len, texts), np.int64, len(texts))


def _survey(window: int, anchor: int):
    """Minimiser and place of every super-k-mer. In a slice, a minimiser that several documents share is
    ``settled`` for all of them, and one row tells other slices of it."""
    def survey(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordHashes()
        for part in by_size(batches):
            flat, sizes = _words(part)
            ends = np.cumsum(sizes)
            first, _, low = super_kmers(cache.of(flat), np.repeat(ends, sizes), window, anchor)
            doc = np.searchsorted(ends, first, side="right")
            ids, start = part["doc_id"].to_numpy()[doc], first - (ends - sizes)[doc]
            order = np.lexsort((ids, low))
            low, ids, start = low[order], ids[order], start[order]
            new, settled = _groups(low, ids)
            key = np.where(settled & ~new, mixed(ids.astype(np.uint64) ^ mixed(start.astype(np.uint64))), low)
            yield pa.RecordBatch.from_pydict({"minimiser": pa.array(key.view(np.int64)), "doc_id": pa.array(ids, pa.int64()),
                                              "start": pa.array(start, pa.int32()), "settled": pa.array(settled)})

    return survey


def _groups(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows begin a run of equal keys, and which are in a run with different ids."""
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    begins = np.flatnonzero(new)
    if not len(begins):
        return new, new
    return new, (np.minimum.reduceat(ids, begins) != np.maximum.reduceat(ids, begins))[np.cumsum(new) - 1]


def _shared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places of super-k-mers whose minimiser several documents have; then widespread minimisers, without a place."""
    for table in whole_groups(batches, ["minimiser"]):
        low, ids, start = (table[c].to_numpy() for c in ("minimiser", "doc_id", "start"))
        new, several = _groups(low, ids)
        found = several | table["settled"].to_numpy()
        begins = np.flatnonzero(new)
        slices = np.diff(np.append(begins, len(low)))
        hot = slices >= HOT_SLICES
        none = [None] * int(hot.sum())
        yield pa.RecordBatch.from_pydict({
            "doc_id": pa.array([*ids[found].tolist(), *none], pa.int64()), "start": pa.array([*start[found].tolist(), *none], pa.int32()),
            "minimiser": pa.array([*[None] * int(found.sum()), *low[begins[hot]].tolist()], pa.int64()),
            "slices": pa.array([*[None] * int(found.sum()), *slices[hot].tolist()], pa.int64())})


def shared_super_kmers(texts: DataFrame, window: int, anchor: int) -> tuple[DataFrame, np.ndarray]:
    """``_id, starts``: super-k-mers of each document whose minimiser another document has; and the hot minimisers."""
    spark = texts.sparkSession
    places = texts.mapInArrow(_survey(window, anchor), "minimiser long, doc_id long, start int, settled boolean")
    places = places.repartition("minimiser").sortWithinPartitions("minimiser")
    path = new_work_dir(spark, "shared-passages")
    places.mapInArrow(_shared, "doc_id long, start int, minimiser long, slices long").write.parquet(path)
    found = spark.read.parquet(path)
    hot = found.filter("minimiser IS NOT NULL").orderBy(F.desc("slices"), "minimiser").limit(MOST_HOT).select("minimiser").collect()
    starts = found.filter("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list("start").alias("starts"))
    return starts, np.array([r["minimiser"] for r in hot], np.int64).view(np.uint64)


def _pack(window: int, anchor: int, hot: np.ndarray):
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordHashes()
        for part in by_size(batch.filter(batch["starts"].is_valid()) for batch in batches):
            part = part.sort_by("doc_id")
            ids = part["doc_id"].to_numpy()
            flat, sizes = _words(part)
            ends = np.cumsum(sizes)
            hashes = cache.of(flat)
            first, last, low = super_kmers(hashes, np.repeat(ends, sizes), window, anchor)
            wanted = np.zeros(len(flat), bool)
            starts = part["starts"]
            wanted[starts.flatten().to_numpy() + np.repeat(ends - sizes, starts.value_lengths().to_numpy())] = True
            first, last, low = (x[wanted[first]] for x in (first, last, low))
            if (single := np.isin(low, hot)).any():
                count = (last - first + 1)[single]
                each = np.repeat(first[single], count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                first, last = np.append(first[~single], each), np.append(last[~single], each)
                low = np.append(low[~single], gram_hashes(hashes, window)[each])
            stop = last + window
            packed = [b" ".join(flat[a:b]) for a, b in zip(first.tolist(), stop.tolist())]
            seen: dict[bytes, int] = {}
            leader = np.fromiter((seen.setdefault(p, i) for i, p in enumerate(packed)), np.int64, len(packed))
            doc = np.searchsorted(ends, first, side="right")
            begin = (ends - sizes)[doc]
            known = ids[doc] != ids[doc[leader]]
            yield pa.RecordBatch.from_pydict({
                "minimiser": pa.array(np.where(known, mixed(ids[doc].astype(np.uint64)), low).view(np.int64)),
                "doc_id": pa.array(ids[doc], pa.int64()),
                "start": pa.array(first - begin, pa.int32()),
                "stop": pa.array(stop - begin, pa.int32()),
                "words": pa.array([None if k else p for p, k in zip(packed, known.tolist())], pa.binary()),
            })

    return pack


def repeated_windows(words: list[bytes], starts: np.ndarray, docs: np.ndarray, window: int) -> np.ndarray:
    """Of the windows starting at ``starts``, those whose words also start in a smaller document.

    ``docs`` holds each window's document. Windows are sorted by a hash of exact
    word numbers and equal neighbours are compared word by word; if two different
    windows share a hash, the sort is repeated on the words themselves.
    """
    numbers: dict[bytes, int] = {}
    exact = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    hashes = gram_hashes(exact.view(np.uint64), window)[starts]
    order = np.lexsort((docs, hashes))
    keys = hashes[order]
    new = np.append(True, keys[1:] != keys[:-1])
    at = starts[order]
    if any((~new[1:] & (exact[at[1:] + k] != exact[at[:-1] + k])).any() for k in range(window)):
        order = np.lexsort((docs, *(exact[starts + k] for k in range(window))))
        at = starts[order]
        new = np.append(True, np.any([exact[at[1:] + k] != exact[at[:-1] + k] for k in range(window)], axis=0))
    smallest = docs[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    out = np.zeros(len(starts), bool)
    out[order] = docs[order] > smallest
    return out


def _compare(window: int):
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["minimiser"]):
            known = table["words"].is_null().to_numpy()
            ids, start, stop = (table[c].to_numpy() for c in ("doc_id", "start", "stop"))
            yield _ranges(ids[known], start[known], stop[known])
            low = table["minimiser"].to_numpy()[~known]
            ids, start = ids[~known], start[~known]
            alone = np.ones(len(low), bool)
            alone[1:] &= low[1:] != low[:-1]
            alone[:-1] &= low[1:] != low[:-1]
            rows = np.flatnonzero(~alone)
            if not len(rows):
                continue
            texts = [t.split(b" ") for t in table["words"].filter(pa.array(~known)).take(pa.array(rows)).to_pylist()]
            sizes = np.fromiter(map(len, texts), np.int64, len(texts))
            windows = sizes - window + 1
            row = np.repeat(np.arange(len(rows)), windows)
            offset = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
            begins = np.cumsum(sizes) - sizes
            gone = repeated_windows(list(chain.from_iterable(texts)), begins[row] + offset, ids[rows][row], window)
            # Neighbouring windows to remove become one range.
            joined = np.zeros(len(row), bool)
            joined[1:] = gone[1:] & gone[:-1] & (row[1:] == row[:-1])
            a = np.flatnonzero(gone & ~joined)
            b = np.flatnonzero(gone & ~np.append(joined[1:], False))
            yield _ranges(ids[rows][row[a]], start[rows][row[a]] + offset[a], start[rows][row[b]] + offset[b] + window)

    return compare


def _ranges(ids: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"doc_id": pa.array(ids, pa.int64()), "start": pa.array(start, pa.int32()),
                                       "stop": pa.array(stop, pa.int32())})


def repeated_ranges(docs: DataFrame, window: int = 13, anchor: int = 5, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Word ranges ``doc_id, start, stop`` whose windows all start in a document with a smaller id too."""
    texts = texts_of(docs, id_col, text_col)
    starts, hot = shared_super_kmers(texts.filter("doc_id IS NOT NULL"), window, anchor)
    # A left join, so that this and the last join of the texts can share one shuffle of them.
    joined = texts.join(starts, F.col("doc_id") == F.col("_id"), "left").select("doc_id", "text", "starts")
    packed = joined.mapInArrow(_pack(window, anchor, hot), TRAVEL)
    dealt = packed.repartition("minimiser").sortWithinPartitions("minimiser")
    return dealt.mapInArrow(_compare(window), "doc_id long, start int, stop int")


def _keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in by_size(batches):
        kept, counts = [], []
        for text, ranges in zip(part["text"].to_pylist(), part["ranges"].to_pylist()):
            words = text.split()
            rest, at = [], 0
            for r in sorted(ranges or (), key=lambda r: r["start"]):
                rest += words[at:r["start"]]
                at = max(at, r["stop"])
            rest += words[at:]
            kept.append(b" ".join(rest))
            counts.append((len(words), len(words) - len(rest)))
        yield pa.RecordBatch.from_pydict({
            "doc_id": part["doc_id"],
            "n_words": pa.array([n for n, _ in counts], pa.int64()),
            "n_removed": pa.array([n for _, n in counts], pa.int64()),
            "kept_text": pa.array(kept, pa.binary()).cast(pa.string()),
            "kept_sha256": pa.array([hashlib.sha256(t).hexdigest() for t in kept], pa.string()),
        })


def remove_repeated_passages(docs: DataFrame, window: int = 13, anchor: int = 5, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Each document without the words of passages that a document with a smaller id has.

    Words are separated by ASCII white space. A word goes if any run of
    ``window`` words covering it also starts in a document with a smaller id;
    runs are judged on the input. Returns ``doc_id, n_words, n_removed,
    kept_text`` (words joined by one space) and ``kept_sha256``, one row for each
    input row. A null text has no words. Rows that repeat an id are copies of one
    document and lose the same words. A document without an id is left whole and
    removes nothing from others.
    """
    ranges = repeated_ranges(docs, window, anchor, id_col, text_col).groupBy(F.col("doc_id").alias("_range_id")).agg(
        F.collect_list(F.struct("start", "stop")).alias("ranges"))
    texts = texts_of(docs, id_col, text_col)
    joined = texts.join(ranges, F.col("doc_id") == F.col("_range_id"), "left").select("doc_id", "text", "ranges")
    return joined.mapInArrow(_keep, "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string")
