"""Draw documents whose words resemble a target collection.

Words and word runs are features, hashed into buckets by the CRC-32 of their bytes.
A bucket's gain is the logarithm of how much more frequent it is in the target than
in the corpus. A document weighs the mean gain of its features. Gumbel noise, fixed
by the document's id, turns the highest scores into a weighted draw without
replacement (importance resampling).

Checksums are computed for many features at a time: a slice's distinct features of
equal length form a matrix of bytes, and all their CRCs advance column by column.

The corpus is read twice, once for the buckets' counts and once for the weights.
What leaves a task is at most one count for each bucket, and the driver holds one
number for each bucket and for each different score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgate.llm.batches import SLICE_BYTES, by_size, saved, texts_of

#: Lower-cases A-Z; whatever is no letter, digit or part of a non-ASCII character becomes a space.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
GAP = re.compile(b" +")


def crc_table() -> np.ndarray:
    """What one byte adds to a CRC-32, for each of the 256 bytes."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, np.uint32(0xEDB88320) ^ (table >> np.uint32(1)), table >> np.uint32(1))
    return table


CRC_TABLE = crc_table()


def checksums(features: pa.BinaryArray) -> np.ndarray:
    """CRC-32 of every value, computed for all values of a length at once."""
    offsets = np.frombuffer(features.buffers()[1], np.int32)[features.offset:features.offset + len(features) + 1]
    data = np.frombuffer(features.buffers()[2] or b"", np.uint8)
    length, out = np.diff(offsets), np.zeros(len(features), np.uint32)
    order = np.argsort(length, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(length[order])) + 1):
        if not len(rows):
            continue
        width = int(length[rows[0]])
        for part in np.array_split(rows, 1 + len(rows) * width // SLICE_BYTES):
            matrix = data[offsets[part][:, None] + np.arange(width)]
            crc = np.full(len(part), 0xFFFFFFFF, np.uint32)
            for column in matrix.T:
                crc = CRC_TABLE[(crc ^ column) & np.uint32(255)] ^ (crc >> np.uint32(8))
            out[part] = ~crc
    return out


def feature_buckets(texts: list[bytes], longest: int, buckets: int, limit: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For about ``limit`` bytes at a time: the text and the bucket of each feature, and the text of each word."""
    joined = b"\n".join(GAP.sub(b" ", t.translate(WORD_BYTES)) for t in texts)
    begin = passed = 0
    while begin < len(joined):
        end = joined.find(b" ", begin + limit)
        end = stop = len(joined) if end < 0 else end + 1
        for _ in range(longest - 1):  # runs that start in this piece may end after it
            stop = joined.find(b" ", stop) + 1 or len(joined)
        piece = np.frombuffer(joined, np.uint8, stop - begin, begin)
        inside = (piece != 32) & (piece != 10)
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        first, last = edges[::2], edges[1::2]
        breaks = np.flatnonzero(piece == 10)
        text = np.searchsorted(breaks, first) + passed
        own = int((first < end - begin).sum())
        found = [(np.zeros(0, np.int64), first[:0], first[:0])]
        for run in range(1, longest + 1):
            here = np.arange(min(own, len(first) - run + 1))
            here = here[text[here] == text[here + run - 1]]
            found.append((text[here], first[here], last[here + run - 1]))
        of_text, start, stops = (np.concatenate(x) for x in zip(*found))
        size = stops - start
        offsets = np.append(0, np.cumsum(size))
        data = piece[np.repeat(start - offsets[:-1], size) + np.arange(offsets[-1])]
        values = pa.BinaryArray.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
        distinct = values.dictionary_encode()
        bucket = checksums(distinct.dictionary).astype(np.int64) % buckets
        yield of_text, bucket[distinct.indices.to_numpy()], text[:own]
        passed += int((breaks < end - begin).sum())
        begin = end


def bucket_counts(docs: DataFrame, longest: int, buckets: int, text_col: str) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for part in by_size(batches):
            for _, bucket, _ in feature_buckets(part["text"].to_pylist(), longest, buckets):
                total += np.bincount(bucket, minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(filled, pa.int64()), "n": pa.array(total[filled])})

    texts = texts_of(docs.select(F.lit(None).alias("doc_id"), F.col(text_col).alias("text")))
    found = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(buckets, np.int64)
    for row in found:
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus, rounded down."""
    n, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_corpus + n) / ((s + 1) * (all_target + n))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _weigh(gains: np.ndarray, longest: int):
    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in by_size(batches):
            n, words, total = (np.zeros(part.num_rows, np.int64) for _ in range(3))
            for text, bucket, of_word in feature_buckets(part["text"].to_pylist(), longest, len(gains)):
                n += np.bincount(text, minlength=len(n))
                words += np.bincount(of_word, minlength=len(n))
                np.add.at(total, text, gains[bucket])
            yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "n_words": pa.array(words), "n_features": pa.array(n),
                                              "weight": pa.array(total // np.maximum(n, 1))})

    return weigh


def target_scores(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10_000, seed: int = 2024,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` of every document."""
    gains = bucket_gains(*(bucket_counts(d, longest, buckets, text_col) for d in (docs, target)))
    weighed = texts_of(docs, id_col, text_col).mapInArrow(
        _weigh(gains, longest), "doc_id long, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(share))))


def resample_towards(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 1,
                     buckets: int = 10_000, seed: int = 2024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every document; ``rank`` is null unless it was drawn.

    Of the documents with ``min_words`` words or more, ``percent`` percent are drawn:
    those with the highest scores, and of equal scores those with smaller ids.
    Features are runs of 1 to ``longest`` words. A null text has none and weighs 0.
    Repeated rows are judged one by one. A document without an id has no score and is
    never drawn. Empty tables give an empty result; an empty target favours no text.
    """
    scored = saved(target_scores(docs, target, longest, buckets, seed, id_col, text_col))
    able = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    counts = scored.filter(able).groupBy("score").count().collect()  # one row for each different score
    left = sum(r["count"] for r in counts) * percent // 100
    before, passed = [], 0
    for score, count in sorted(((r["score"], r["count"]) for r in counts), reverse=True):
        if passed >= left:
            break
        before.append((score, passed))
        passed += count
    lowest = before[-1][0] if before else None
    drawn = able & F.coalesce(F.col("score") >= F.lit(lowest).cast("long"), F.lit(False))
    starts = docs.sparkSession.createDataFrame(before, "_score long, _before long")
    place = F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    ranked = scored.filter(drawn).withColumn("_place", place).join(F.broadcast(starts), F.col("score") == F.col("_score"))
    rank = F.col("_before") + F.col("_place")
    columns = ["doc_id", "n_features", "weight", "score"]
    ranked = ranked.select(*columns, F.when(rank <= left, rank).alias("rank"))
    return ranked.unionByName(scored.filter(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))
