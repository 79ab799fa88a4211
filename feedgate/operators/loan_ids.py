"""One id for a loan that deliveries spell in several ways."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def same_loan(loan_id: Column) -> Column:
    """The text that all spellings of a loan share: no outer white space, and a to z read as A to Z."""
    return F.translate(F.btrim(loan_id, F.lit(" \t\r\n")), ascii_lowercase, ascii_uppercase)


def loan_id_map(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Each spelling of a loan id in bronze with the loan's main one: the one that most rows have.

    Ties go to the least spelling by code point. A row that a retried write stored twice counts
    once. ``superseded`` marks a spelling whose row in the clean view is older than the row of
    another spelling, so that the view without superseded rows holds each loan once.
    """
    counts = bronze.filter("loan_id IS NOT NULL").select("loan_id", "file_record_unique_key").distinct().groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("n_rows"))
    rank = F.struct(F.col("updated_at").isNull(), "updated_at", F.col("loan_id"))
    shown = silver.select("loan_id", rank.alias("shown"))
    loan = Window.partitionBy("loan")
    return counts.join(shown, "loan_id", "left").withColumn("loan", same_loan(F.col("loan_id"))).select(
        "loan_id",
        F.min(F.struct(-F.col("n_rows"), F.col("loan_id").alias("spelling"))).over(loan)["spelling"].alias("main_loan_id"),
        "n_rows",
        F.count(F.lit(1)).over(loan).alias("n_spellings"),
        F.coalesce(F.col("shown") < F.max("shown").over(loan), F.lit(False)).alias("superseded"),
    )
