"""Loading staged files into bronze and reporting what each load did."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.config import (
    ALREADY_MERGED,
    BRONZE_COLUMNS,
    LOAD_FAILED,
    LOAD_SKIPPED,
    LOADED,
    PARTIALLY_LOADED,
    SCHEMA_MISMATCH,
)
from feedgate.functions.keys import file_month, file_unique_key, record_unique_key
from feedgate.functions.text import split_fields
from feedgate.sources.delimited import data_lines, errors_from_profile, headed_files
from feedgate.sources.tables import Contract

LOAD_RESULT_COLUMNS = (
    "file", "status", "rows_parsed", "rows_loaded", "error_limit", "errors_seen", "first_error_line",
)


def lineage_columns(lines: DataFrame, loaded_at: Column) -> DataFrame:
    """Every data line tagged with its file name and the run's load time."""
    return data_lines(lines).select("file_name", "line_number", loaded_at.alias("loaded_at"))


def bronze_rows(rows: DataFrame, loaded_at: Column, pattern: str) -> DataFrame:
    """Bronze rows from parsed data rows: lineage columns first, then the payload as text.

    ``rows`` holds ``file_name, file_row_number`` and the payload columns (see
    ``delimited_rows``). Keys are MD5 hashes of the UTC load time text, the file
    name and, for records, the row number.
    """
    lineage = {
        "loaded_at": loaded_at,
        "file_month": file_month(F.col("file_name"), pattern),
        "file_unique_key": file_unique_key(loaded_at, F.col("file_name")),
        "file_record_unique_key": record_unique_key(loaded_at, F.col("file_name"), F.col("file_row_number")),
    }
    return rows.withColumns(lineage).select(*BRONZE_COLUMNS)


def file_fates(files: DataFrame, profile: DataFrame, n_fields: int, mismatched: DataFrame, loaded: DataFrame,
               merged: DataFrame | None = None, skip_bad_lines: bool = False) -> DataFrame:
    """What a run does with each file: ``file_name, status, rows_parsed, rows_loaded, errors_seen, first_error_line``.

    In order: ALREADY_MERGED (named in ``merged``), SCHEMA_MISMATCH (named in
    ``mismatched``, or without a header line), LOAD_SKIPPED (named in ``loaded``),
    LOAD_FAILED (a data line without ``n_fields`` fields), else LOADED. With
    ``skip_bad_lines``, a file that also has good lines is PARTIALLY_LOADED instead of failing.
    """
    flags = files.select("file_name").distinct()
    named = {"_mismatch": mismatched, "_loaded": loaded, "_headed": headed_files(profile)}
    if merged is not None:
        named["_merged"] = merged
    for flag, names in named.items():
        flags = flags.join(names.select("file_name").distinct().withColumn(flag, F.lit(True)), "file_name", "left")
    flags = flags.join(errors_from_profile(profile, n_fields), "file_name", "left")
    parsed, errors = (F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("rows_parsed", "errors_seen"))
    status = (
        F.when(F.col("_merged") if merged is not None else F.lit(False), F.lit(ALREADY_MERGED))
        .when(F.col("_mismatch") | F.col("_headed").isNull(), F.lit(SCHEMA_MISMATCH))
        .when(F.col("_loaded"), F.lit(LOAD_SKIPPED))
        .when(F.lit(skip_bad_lines) & (errors > 0) & (errors < parsed), F.lit(PARTIALLY_LOADED))
        .when(errors > 0, F.lit(LOAD_FAILED))
        .otherwise(F.lit(LOADED))
    )
    return flags.select("file_name", status.alias("status"), parsed.alias("rows_parsed"), errors.alias("errors_seen"),
                        F.col("first_error_line").cast("bigint").alias("first_error_line")).select(
        "file_name", "status", "rows_parsed", F.when(F.col("status").isin(LOADED, PARTIALLY_LOADED), F.col("rows_parsed") - F.col("errors_seen")).otherwise(0).alias("rows_loaded"),
        "errors_seen", "first_error_line")


def load_attempts(fates: DataFrame, error_limit: int) -> DataFrame:
    """The load results of the files that a run tried to load.

    A skipped file was not looked into. One that was loaded without its malformed lines is LOADED, with their number.
    """
    skipped = F.col("status") == LOAD_SKIPPED
    status = F.when(F.col("status") == PARTIALLY_LOADED, LOADED).otherwise(F.col("status"))
    return fates.filter(F.col("status").isin(LOADED, PARTIALLY_LOADED, LOAD_FAILED, LOAD_SKIPPED)).select(
        F.col("file_name").alias("file"), status.alias("status"),
        F.when(skipped, 0).otherwise(F.col("rows_parsed")).cast("bigint").alias("rows_parsed"), "rows_loaded",
        F.lit(error_limit).cast("int").alias("error_limit"),
        F.when(skipped, 0).otherwise(F.col("errors_seen")).cast("bigint").alias("errors_seen"),
        F.when(~skipped, F.col("first_error_line")).alias("first_error_line"))


def load_results(files: DataFrame, errors: DataFrame, ledger_loaded: DataFrame, error_limit: int = 1) -> DataFrame:
    """What loading each file does under an error limit of one: abort the file on its first error.

    ``files``: the files to load; ``errors``: per-file line counts (see
    ``errors_from_profile``); ``ledger_loaded``: names already loaded (those
    become ``LOAD_SKIPPED`` with zero counts).
    """
    skipped = ledger_loaded.select("file_name").distinct().withColumn("_skip", F.lit(True))
    joined = files.select("file_name").join(skipped, "file_name", "left").join(errors, "file_name", "left")
    skip = F.coalesce(F.col("_skip"), F.lit(False))
    parsed = F.coalesce(F.col("rows_parsed"), F.lit(0))
    errs = F.coalesce(F.col("errors_seen"), F.lit(0))
    failed = errs >= F.lit(error_limit)
    status = F.when(skip, F.lit(LOAD_SKIPPED)).when(failed, F.lit(LOAD_FAILED)).otherwise(F.lit(LOADED))
    return joined.select(
        F.col("file_name").alias("file"),
        status.alias("status"),
        F.when(skip, 0).otherwise(parsed).cast("bigint").alias("rows_parsed"),
        F.when(skip | failed, 0).otherwise(parsed).cast("bigint").alias("rows_loaded"),
        F.lit(error_limit).cast("int").alias("error_limit"),
        F.when(skip, 0).otherwise(errs).cast("bigint").alias("errors_seen"),
        F.when(skip, None).otherwise(F.col("first_error_line")).cast("bigint").alias("first_error_line"),
    )


def load_report_json(results: DataFrame) -> DataFrame:
    """One row: ``n_files`` and a JSON array of the per-file results ordered by file.

    Keys ascending, NULL fields left out, no white space between tokens.
    """
    keys = sorted(LOAD_RESULT_COLUMNS)
    objects = results.select(F.col("file"), F.to_json(F.struct(*[F.col(k) for k in keys])).alias("obj"))
    ordered = F.array_sort(F.collect_list(F.struct("file", "obj")))
    return objects.agg(
        F.count(F.lit(1)).alias("n_files"),
        F.concat(F.lit("["), F.array_join(F.transform(ordered, lambda x: x["obj"]), ","), F.lit("]")).alias("report"),
    )


def load_failure_check(ledger: DataFrame) -> DataFrame:
    """Per run: files attempted, files with a status other than LOADED, and whether the load failed."""
    rows = ledger.select("run_id", "file_name", "status").distinct()
    per_run = rows.groupBy("run_id").agg(
        F.count_distinct("file_name").alias("n_files"),
        F.count_distinct(F.when(F.col("status") != LOADED, F.col("file_name"))).alias("n_not_loaded"),
    )
    return per_run.withColumn("load_failed", F.col("n_not_loaded") > 0)


def load_with_error_policy(profile: DataFrame, contract: Contract, on_error: str = "abort") -> DataFrame:
    """Per staged file with a header: what a load under ``on_error`` does, from the files' line profile.

    ``'abort'``: any malformed line fails the file (error limit 1).
    ``'skip'``: malformed lines are dropped; the file is LOADED without errors,
    PARTIALLY_LOADED when some rows remain, LOAD_FAILED when none do.
    """
    if on_error not in ("abort", "skip"):
        raise ValueError(f"on_error must be 'abort' or 'skip', got {on_error!r}")
    joined = headed_files(profile).join(errors_from_profile(profile, len(contract)), "file_name", "left")
    parsed = F.coalesce(F.col("rows_parsed"), F.lit(0)).cast("bigint")
    errs = F.coalesce(F.col("errors_seen"), F.lit(0)).cast("bigint")
    if on_error == "abort":
        status = F.when(errs > 0, F.lit(LOAD_FAILED)).otherwise(F.lit(LOADED))
        loaded = F.when(errs > 0, F.lit(0)).otherwise(parsed)
        limit = F.lit(1).cast("int")
    else:
        good = parsed - errs
        status = (F.when(errs == 0, F.lit(LOADED)).when(good > 0, F.lit(PARTIALLY_LOADED))
                  .otherwise(F.lit(LOAD_FAILED)))
        loaded = good
        limit = F.lit(None).cast("int")
    return joined.select(
        F.col("file_name").alias("file"),
        status.alias("status"),
        parsed.alias("rows_parsed"),
        loaded.cast("bigint").alias("rows_loaded"),
        limit.alias("error_limit"),
        errs.alias("errors_seen"),
        F.col("first_error_line").cast("bigint").alias("first_error_line"),
    )


def rejected_lines(lines: DataFrame, contract: Contract) -> DataFrame:
    """Malformed data lines (``file_name, line_number, line``) for a rejects table."""
    rows = data_lines(lines).filter(F.size(split_fields(F.col("text"))) != len(contract))
    return rows.select("file_name", "line_number", F.col("text").alias("line"))


def ledger_rows(results: DataFrame, run_id: str, loaded_at: Column) -> DataFrame:
    """Ledger rows for load attempts: one per file, keyed only when the file was LOADED."""
    loaded = F.col("status") == LOADED
    return results.select(
        F.lit(run_id).alias("run_id"),
        F.col("file").alias("file_name"),
        F.when(loaded, file_unique_key(loaded_at, F.col("file"))).alias("file_unique_key"),
        loaded_at.alias("loaded_at"),
        F.col("status"),
        F.col("error_limit").cast("int").alias("error_limit"),
        F.col("errors_seen").cast("bigint").alias("errors_seen"),
        F.when(F.col("first_error_line").isNotNull(),
               F.concat(F.lit("malformed line "), F.col("first_error_line").cast("string"))).alias("first_error"),
    )
