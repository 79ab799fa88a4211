"""Helpers for functions that run over Arrow batches inside Spark tasks.

They keep a task's memory bounded: batches are cut by text size, sorted input is
handed on in whole groups, and the word cache starts over when it is full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.store import shared_work_root

SLICE_BYTES = 4 << 20


def texts_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id (as long) and the text's UTF-8 bytes; a null text is empty."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text_bytes(text_col).alias("text"))


def text_bytes(text_col: str = "text") -> Column:
    return F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")


def saved(df: DataFrame) -> DataFrame:
    """The rows, computed once and kept in the cluster's shared checkpoint folder."""
    shared_work_root(df.sparkSession)
    return df.checkpoint()


def by_size(batches: Iterable[pa.RecordBatch], column: str = "text",
            limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds at most ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def whole_groups(batches: Iterable[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that all rows of a key arrive in one table.

    Only the last, possibly unfinished group is held back between batches.
    """
    held: list[pa.RecordBatch] = []
    held_key = None
    for batch in batches:
        if not batch.num_rows:
            continue
        last_key = tuple(batch[k][-1].as_py() for k in keys)
        in_last = np.ones(batch.num_rows, bool)
        for k, value in zip(keys, last_key):
            in_last &= pc.equal(batch[k], pa.scalar(value, batch[k].type)).to_numpy(zero_copy_only=False)
        start = int(np.argmax(in_last))
        if start or (held and held_key != last_key):
            if whole := [*held, *([batch.slice(0, start)] if start else [])]:
                yield pa.Table.from_batches(whole)
            held = []
        held.append(batch.slice(start))
        held_key = last_key
    if held:
        yield pa.Table.from_batches(held)


class WordHashes(dict):
    """XXH64 of words, remembered until ``limit`` distinct words are held."""

    def __init__(self, limit: int = 300_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: Sequence[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that any of their bits can serve as a hash."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """One hash for each run of n consecutive word hashes; run i starts at word i."""
    out = words[: max(0, len(words) - n + 1)].copy()
    for k in range(1, n):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += words[k: k + len(out)]
    return mixed(out)
