"""Monitoring and repair queries over bronze, gold and the load ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.config import BRONZE_COLUMNS, LINEAGE_COLUMNS as LINEAGE, LOADED
from feedgate.functions.keys import file_month


def _month_start(month):
    """First day of a ``yyyy-MM`` month."""
    return F.to_date(F.concat(month, F.lit("-01")))


def repeated_loads(bronze: DataFrame) -> DataFrame:
    """Files that bronze holds from more than one load, with first and last load times."""
    per_load = bronze.groupBy("file_name", "file_unique_key").agg(
        F.min("loaded_at").alias("_first"), F.max("loaded_at").alias("_last"), F.count(F.lit(1)).alias("_rows")
    )
    per_file = per_load.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_loads"),
        F.min("_first").alias("first_loaded_at"),
        F.max("_last").alias("last_loaded_at"),
        F.sum("_rows").alias("rows_total"),
    )
    return per_file.filter(F.col("n_loads") > 1)


def repeated_bronze_rows(bronze: DataFrame) -> DataFrame:
    """Rows stored more than once with every column equal (NULL equals NULL), with their copy count.

    Rows are grouped by their record key, load key, file name and a 64-bit
    hash of all fifteen columns, so the shuffle carries four narrow columns
    instead of whole rows. Rows with equal record keys are copies of each
    other, so the hash only separates rows that would break that rule.
    """
    row_hash = F.xxhash64(*[F.col(c) for c in BRONZE_COLUMNS]).alias("_row_hash")
    copies = bronze.groupBy("file_record_unique_key", "file_name", "file_unique_key", row_hash).agg(
        F.count(F.lit(1)).alias("n_copies")
    )
    return copies.filter(F.col("n_copies") > 1).select(
        "file_record_unique_key", "file_name", "file_unique_key", "n_copies"
    )


def duplicate_business_keys(bronze: DataFrame, key: str = "loan_id_reporting_month") -> DataFrame:
    """Business keys held by more than one bronze row, with the loads and files holding them.

    Rows are first reduced to one per (key, load, file), so a hot key is
    combined map-side before the distinct counts.
    """
    per_load = bronze.filter(F.col(key).isNotNull()).groupBy(key, "file_unique_key", "file_name").agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_key = per_load.groupBy(key).agg(
        F.sum("_n").alias("n_rows"),
        F.count_distinct("file_unique_key").alias("n_loads"),
        F.count_distinct("file_name").alias("n_files"),
    )
    return per_key.filter(F.col("n_rows") > 1).select(
        F.col(key).alias("business_key"), "n_rows", "n_loads", "n_files"
    )


def row_count_reconciliation(bronze: DataFrame, gold: DataFrame) -> DataFrame:
    """Per file in bronze or gold: bronze rows and loads against gold rows."""
    raw = bronze.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("bronze_rows"), F.count_distinct("file_unique_key").alias("bronze_loads")
    )
    target = gold.groupBy("file_name").agg(F.count(F.lit(1)).alias("gold_rows"))
    joined = raw.join(target, "file_name", "full_outer")
    gold_rows = F.coalesce(F.col("gold_rows"), F.lit(0)).cast("bigint")
    return joined.select(
        "file_name",
        F.coalesce(F.col("bronze_rows"), F.lit(0)).cast("bigint").alias("bronze_rows"),
        F.coalesce(F.col("bronze_loads"), F.lit(0)).cast("bigint").alias("bronze_loads"),
        gold_rows.alias("gold_rows"),
        (gold_rows > 0).alias("in_gold"),
    )


def approx_distinct_loans_per_file(bronze: DataFrame, key: str = "loan_id", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL loans per file (relative std. error ``rsd``)."""
    return bronze.groupBy("file_name").agg(
        F.approx_count_distinct(key, rsd).cast("double").alias("approx_loans")
    )


def ledger_gaps(bronze: DataFrame, ledger: DataFrame) -> DataFrame:
    """Bronze loads without a LOADED ledger row, as the ledger rows that would restore them.

    ``rows_loaded`` counts distinct record keys, so rows a retried write stored
    twice count once.
    """
    recorded = ledger.filter(F.col("status") == LOADED).select("file_unique_key").distinct()
    missing = bronze.join(recorded, "file_unique_key", "left_anti")
    per_load = missing.groupBy("file_unique_key").agg(
        F.max("file_name").alias("file_name"),
        F.max("loaded_at").alias("loaded_at"),
        F.count_distinct("file_record_unique_key").alias("rows_loaded"),
    )
    return per_load.withColumn("status", F.lit(LOADED))


def ledger_repair_rows(gaps: DataFrame, run_id: str) -> DataFrame:
    """Ledger rows for the gaps, attributed to the repair run."""
    return gaps.select(
        F.lit(run_id).alias("run_id"),
        "file_name",
        "file_unique_key",
        "loaded_at",
        F.col("status"),
        F.lit(1).cast("int").alias("error_limit"),
        F.lit(0).cast("bigint").alias("errors_seen"),
        F.lit(None).cast("string").alias("first_error"),
    )


def servicer_delivery_gaps(bronze: DataFrame, pattern: str) -> DataFrame:
    """Months with no load in bronze between a servicer folder's first and last loaded month.

    The servicer is the folder holding the file (the path up to the last
    ``/``); the month comes from the file name. Each folder's span of months
    is generated from its first and last month, so the work is one row per
    folder and month, never per loaded row.
    """
    months = bronze.select(
        F.regexp_extract(F.col("file_name"), r"^(.*)/[^/]*$", 1).alias("servicer_folder"),
        file_month(F.col("file_name"), pattern).alias("month"),
    ).filter(F.col("month").isNotNull()).distinct()
    spans = months.groupBy("servicer_folder").agg(F.min("month").alias("first"), F.max("month").alias("last"))
    expected = spans.select(
        "servicer_folder",
        F.explode(F.sequence(_month_start(F.col("first")), _month_start(F.col("last")),
                             F.expr("INTERVAL 1 MONTH"))).alias("d"),
    ).select("servicer_folder", F.date_format("d", "yyyy-MM").alias("month"))
    return expected.join(months, ["servicer_folder", "month"], "left_anti")


def redelivered_file_changes(staged_rows: DataFrame, bronze: DataFrame, merged_files: DataFrame,
                             business_key: str = "loan_id_reporting_month") -> DataFrame:
    """How staged files that were already merged differ from the rows loaded from them.

    A corrected file delivered again under a merged name is never loaded again,
    so its corrections would go unseen. ``staged_rows`` are the parsed data rows
    of the staged files, compared with the latest load of their file in bronze.

    Rows with equal payloads cancel out first, wherever they stand in the file,
    so a line inserted at the top is one added row. Of the rest, rows with the
    same business key (or both without one) are changed rows, and what has no
    counterpart is added or removed. One row per merged staged file:
    ``staged_rows, loaded_rows, changed_rows, added_rows, removed_rows, changed``.
    """
    payload = [c for c in BRONZE_COLUMNS if c not in LINEAGE]
    files = merged_files.select("file_name").distinct()
    staged = staged_rows.join(files, "file_name", "left_semi").select("file_name", *payload, F.lit(1).alias("_side"))
    loads = bronze.join(files, "file_name", "left_semi")
    latest = loads.groupBy("file_name").agg(F.max(F.struct("loaded_at", "file_unique_key")).alias("_latest"))
    loaded = loads.join(latest.select("file_name", F.col("_latest.file_unique_key").alias("file_unique_key")),
                        ["file_name", "file_unique_key"], "left_semi")
    loaded = loaded.dropDuplicates(["file_name", "file_row_number"]).select("file_name", *payload, F.lit(-1).alias("_side"))
    side = F.col("_side")
    distinct = staged.unionByName(loaded).groupBy("file_name", *payload).agg(
        F.count_if(side == 1).alias("staged"), F.count_if(side == -1).alias("loaded"), F.sum(side).alias("surplus"))
    per_key = distinct.groupBy("file_name", business_key).agg(
        F.sum("staged").alias("staged"), F.sum("loaded").alias("loaded"),
        F.sum(F.greatest("surplus", F.lit(0))).alias("only_staged"), F.sum(F.greatest(-F.col("surplus"), F.lit(0))).alias("only_loaded"))
    matched = F.least("only_staged", "only_loaded")
    per_file = per_key.groupBy("file_name").agg(
        F.sum("staged").alias("staged_rows"),
        F.sum("loaded").alias("loaded_rows"),
        F.sum(matched).alias("changed_rows"),
        F.sum(F.col("only_staged") - matched).alias("added_rows"),
        F.sum(F.col("only_loaded") - matched).alias("removed_rows"),
    )
    changed = (F.col("changed_rows") + F.col("added_rows") + F.col("removed_rows")) > 0
    return per_file.withColumn("changed", changed)
