"""Finding the staged files a run must look at.

Names compare as exact text everywhere: case, spaces and suffixes matter. The
target and the ledger hold many rows per file, so each is first reduced to its
distinct file names (an aggregate combined map-side) before the anti join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.config import LOAD_SKIPPED, LOADED, TO_LOAD
from feedgate.functions.keys import file_month


def stage_listing(stage: DataFrame) -> DataFrame:
    """The staged files with their sizes, zero-byte files included, each once."""
    return stage.select("file_name", "size_bytes").dropDuplicates(["file_name"])


def loaded_names(ledger: DataFrame) -> DataFrame:
    """Distinct file names that have a LOADED row in the ledger."""
    return ledger.filter(F.col("status") == LOADED).select("file_name").distinct()


def merged_names(gold: DataFrame) -> DataFrame:
    """Distinct file names present in the target."""
    return gold.select("file_name").distinct()


def new_files(stage: DataFrame, gold: DataFrame, ledger: DataFrame | None = None, against: str = "gold") -> DataFrame:
    """Staged files whose name is not in the target (``'gold'``) or has no LOADED ledger row (``'ledger'``)."""
    if against == "gold":
        seen = merged_names(gold)
    elif against == "ledger":
        if ledger is None:
            raise ValueError("against='ledger' needs the ledger")
        seen = loaded_names(ledger)
    else:
        raise ValueError(f"against must be 'gold' or 'ledger', got {against!r}")
    return stage.select("file_name").join(seen, "file_name", "left_anti")


def skip_loaded_files(
    files: DataFrame, ledger: DataFrame, bronze: DataFrame | None = None, loaded_by: str = "ledger"
) -> DataFrame:
    """Mark files loaded before as ``LOAD_SKIPPED``, the rest ``TO_LOAD``.

    ``loaded_by='ledger_or_bronze'`` also counts any bronze row of the file,
    which covers a crash between the bronze write and the ledger write.
    """
    loaded = loaded_names(ledger)
    if loaded_by == "ledger_or_bronze":
        if bronze is None:
            raise ValueError("loaded_by='ledger_or_bronze' needs bronze")
        loaded = loaded.unionByName(bronze.select("file_name").distinct()).distinct()
    elif loaded_by != "ledger":
        raise ValueError(f"loaded_by must be 'ledger' or 'ledger_or_bronze', got {loaded_by!r}")
    flagged = files.select("file_name").join(loaded.withColumn("_loaded", F.lit(True)), "file_name", "left")
    status = F.when(F.col("_loaded"), F.lit(LOAD_SKIPPED)).otherwise(F.lit(TO_LOAD))
    return flagged.select("file_name", status.alias("status"))


def file_manifest(files: DataFrame) -> DataFrame:
    """One row: ``n_files`` and their names sorted by code point, joined with ', '."""
    return files.agg(
        F.count(F.lit(1)).alias("n_files"),
        F.array_join(F.array_sort(F.collect_list("file_name")), ", ").alias("file_list"),
    )


def previous_month_files(stage: DataFrame, as_of: Column, pattern: str) -> DataFrame:
    """Staged files whose month (from the name) is the calendar month before ``as_of``'s month."""
    target = F.date_format(F.add_months(F.trunc(as_of.cast("date"), "month"), -1), "yyyy-MM")
    months = stage.select("file_name", file_month(F.col("file_name"), pattern).alias("file_month"))
    return months.filter(F.col("file_month") == target)


# Statuses recorded at the same instant are resolved in this order: the first wins.
STATUS_PREFERENCE = (LOADED, "LOAD_FAILED", LOAD_SKIPPED)


def _status_rank(status: Column) -> Column:
    rank = F.lit(0)
    for i, name in enumerate(reversed(STATUS_PREFERENCE), start=1):
        rank = F.when(status == name, F.lit(i)).otherwise(rank)
    return rank


def stage_backlog(files: DataFrame, stage: DataFrame, ledger: DataFrame, as_of: Column) -> DataFrame:
    """Each file not yet merged: how long it has waited and what its last load attempt did.

    ``days_waiting`` is whole days from arrival to ``as_of``; ``last_status`` is
    the status of the latest ledger attempt; ``attempts`` counts distinct
    ``(run_id, loaded_at)`` pairs.
    """
    attempts = ledger.select("file_name", "run_id", "loaded_at", "status").distinct()
    rank = F.struct(
        F.col("loaded_at"), _status_rank(F.col("status")),
        F.col("status"),
    )
    per_file = attempts.groupBy("file_name").agg(
        F.max(rank).alias("_last"),
        F.count_distinct(F.col("run_id"), F.col("loaded_at")).alias("attempts"),
    )
    listed = files.select("file_name").join(stage.select("file_name", "last_modified"), "file_name", "left")
    joined = listed.join(per_file, "file_name", "left")
    waited = F.floor((F.unix_micros(as_of) - F.unix_micros(F.col("last_modified"))) / F.lit(86_400_000_000))
    return joined.select(
        "file_name",
        "last_modified",
        waited.cast("bigint").alias("days_waiting"),
        F.col("_last.status").alias("last_status"),
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
    )
