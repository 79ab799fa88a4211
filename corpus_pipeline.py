"""Corpus preparation in five stages, from raw documents to token ids.

Each stage takes what its predecessor kept as Parquet, so a failed run can go on
from the last finished stage. All stages but the last keep the documents' columns.
Every stage has a defined result for null ids and texts (see the operators), for
repeated rows, which share one verdict, and for an empty table, which stays empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.llm import queries
from feedgate.llm.decontamination import drop_contaminated
from feedgate.llm.language import UNDETERMINED, fit_language_model, identify_languages
from feedgate.llm.line_dedup import cut_repeated_lines
from feedgate.llm.sentencepiece import encode_pieces
from feedgate.llm.simhash import near_duplicates
from feedgate.store import new_work_dir


def bound_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of at most 8 MB; by default 10,000 texts go at a time, however long."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no recognisable language: without letters, or no language likelier than not.

    If no document says its language, there is none to learn, and only texts without letters go.
    """
    bound_batches(spark)
    model = fit_language_model(docs.select("doc_id", "text", "lang"))
    if model is None:
        return without(docs, docs.filter(~F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))))
    found = identify_languages(docs, model)
    rejected = found.filter((F.col("lang_pred") == UNDETERMINED) | (F.col("score") < 0.5))
    return without(docs, rejected)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that repeat an earlier line; a document that loses all its text goes."""
    bound_batches(spark)
    return cut_repeated_lines(docs, length_col="n_chars")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate class."""
    return without(docs, near_duplicates(docs, shingle=3, max_bits=2).filter("doc_id != component_id"))


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark, or that are mostly one of its short items."""
    return drop_contaminated(docs, queries.table(spark, folder, "benchmark"), short_share=0.5)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add SentencePiece ids, which decode to the text."""
    return encode_pieces(docs, queries.tokenizer_file("piece_bpe_32k.model"))


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose id is not in ``dropped``; a document without an id can't be named and stays."""
    gone = dropped.select(F.col("doc_id").alias("gone_id"))
    return docs.join(gone, docs["doc_id"] == gone["gone_id"], "left_anti")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` in the folder; stage results go to a new shared work folder."""
    docs, work = queries.table(spark, folder, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{work}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
