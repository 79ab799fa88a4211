"""Token counts from a digest cache.

The cache is a Parquet folder of ``content_digest, tokenizer_digest, n_tokens``.
Documents are joined to it by the digest of their content and of the tokenizer
file. Only distinct texts without an entry are encoded, and their counts are
appended, so a later run over a grown corpus encodes what is new.

Within a task, a text is cut where the tokenizer itself cuts before merging, and
each distinct piece is encoded by the tokenizer library once.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.llm.batches import by_size, text_bytes

CACHE = "content_digest string, tokenizer_digest string, n_tokens long"

#: Where a byte-level tokenizer with its standard pattern cuts a text.
PIECE = regex.compile(r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters on whose class the pattern engines agree; other texts go to the library whole.
PLAIN = regex.compile(r"[\t-\r -~¡-ſ‐-‧€]*+")


class TokenCounter:
    """Counts the tokens that a ``tokenizers`` file gives for a text, without added special tokens."""

    def __init__(self, definition: str, limit: int = 200_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks in parallel
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(definition)
        cut = spec.get("pre_tokenizer") or {}
        self.by_piece = spec.get("normalizer") is None and cut.get("type") == "ByteLevel" and cut.get("use_regex", True) \
            and not cut.get("add_prefix_space")
        self.added = [t["content"] for t in spec.get("added_tokens", [])]
        self.counts: dict[str, int] = {}
        self.limit = limit

    def whole(self, texts: list[str]) -> list[int]:
        return [len(self.tokenizer.encode(t, add_special_tokens=False)) for t in texts]

    def count(self, text: str) -> int:
        if not self.by_piece or not PLAIN.fullmatch(text) or any(t in text for t in self.added):
            return self.whole([text])[0]
        pieces = PIECE.findall(text)
        if len(self.counts) > self.limit:
            self.counts.clear()
        if new := list({p for p in pieces if p not in self.counts}):
            self.counts.update(zip(new, self.whole(new)))
        return sum(map(self.counts.__getitem__, pieces))


@lru_cache(maxsize=1)
def _counter(definition: str) -> TokenCounter:
    """A worker's counter: its tasks share one tokenizer and the pieces counted so far."""
    return TokenCounter(definition)


def _cached(docs: DataFrame, cache_dir: str) -> DataFrame:
    spark = docs.sparkSession
    try:
        return spark.read.schema(CACHE).parquet(f"{cache_dir}/*")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE)


def token_counts(docs: DataFrame, tokenizer_file: str, cache_dir: str, limit: int = 1024, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every document, from the cache in ``cache_dir``.

    Counts are those of the tokenizer library without begin, end or padding
    tokens and without truncation; special strings inside a text are read as the
    library does by default. Texts are not normalised but for null, which counts
    as empty. Repeated rows each get their row; their text is encoded once.

    Each call appends the counts of new texts as one folder, in one write job.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    version = hashlib.sha256(definition.encode()).hexdigest()
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for part in by_size(batches):
            counts = [counter.count(t.decode()) for t in part["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "content_digest": part["content_digest"],
                "tokenizer_digest": pa.array([version] * len(counts), pa.string()),
                "n_tokens": pa.array(counts, pa.int64())})

    digest = F.sha2(text_bytes(text_col), 256)
    known = _cached(docs, cache_dir).filter(F.col("tokenizer_digest") == version).select("content_digest")
    texts = docs.select(digest.alias("content_digest"), text_bytes(text_col).alias("text"))
    missing = texts.join(known, "content_digest", "left_anti").dropDuplicates(["content_digest"])
    missing.mapInArrow(encode, CACHE).write.parquet(f"{cache_dir}/{uuid.uuid4().hex}")

    counted = _cached(docs, cache_dir).filter(F.col("tokenizer_digest") == version)
    counted = counted.groupBy("content_digest").agg(F.first("n_tokens").alias("n_tokens"))
    own = docs.select(F.col(id_col).alias("doc_id"), F.octet_length(text_bytes(text_col)).cast("long").alias("n_bytes"),
                      digest.alias("content_digest"))
    return own.join(counted, "content_digest", "left").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
