"""The corpus operators applied to a folder of tables.

Every function takes the session and a folder with ``documents.parquet`` and, as
needed, ``benchmark``, ``labels`` or ``embeddings``, and covers the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.llm.decontamination import contamination_report
from feedgate.llm.exact_dedup import exact_duplicates
from feedgate.llm.importance import resample_towards
from feedgate.llm.language import fit_language_model, identify_languages
from feedgate.llm.line_dedup import remove_repeated_lines
from feedgate.llm.minhash_forest import similar_documents
from feedgate.llm.sentencepiece import encode_pieces
from feedgate.llm.simhash import near_duplicates
from feedgate.llm.substring_dedup import remove_repeated_passages
from feedgate.llm.token_counts import token_counts
from feedgate.llm.toxicity import fit_toxicity, score_toxicity
from feedgate.llm.whitening import whiten
from feedgate.store import new_work_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(parts: int, id_col: str = "doc_id") -> Column:
    """Which of ``parts`` equal shares a row belongs to, by the CRC-32 of its id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % parts


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without lines that repeat an earlier line."""
    return remove_repeated_lines(table(spark, folder, "documents"))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 13 words that an earlier document has."""
    return remove_repeated_passages(table(spark, folder, "documents")).drop("kept_text")


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate class of each document."""
    return near_duplicates(table(spark, folder, "documents"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, learned from the labelled ones in four of five folds."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").filter(fold(5) != 0).select("doc_id", "toxic")
    machine = fit_toxicity(docs.select("doc_id", "text").join(labels, "doc_id"))
    scores = score_toxicity(docs, machine)
    return scores.select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted")


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from two of three folds."""
    docs = table(spark, folder, "documents")
    model = fit_language_model(docs.select("doc_id", "text", "lang").filter(fold(3) != 1))
    found = identify_languages(docs, model)
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score")


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and of which items."""
    return contamination_report(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_duplicates(table(spark, folder, "documents"))


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of each document; the digest cache starts empty, so every distinct text is encoded."""
    return token_counts(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), new_work_dir(spark, "token-counts"))


def sentencepiece(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of each document, and whether decoding them gives the text back."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return encode_pieces(docs, tokenizer_file("piece_bpe_32k.model")).drop("text")


def embedding_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's coordinates along the 32 main components, at unit variance."""
    white = whiten(table(spark, folder, "embeddings"))
    return white.withColumn("deviation", F.col("deviation").cast("long"))


def target_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents of 20 words or more, drawn by how much they resemble the benchmark."""
    return resample_towards(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def minhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of each document by its runs of four words."""
    return similar_documents(table(spark, folder, "documents"), shingle=4)
