"""The scheduled jobs: one ingestion run, and ingestion followed by the merge into gold.

An ingestion run finds staged files that are not in gold yet, checks each
against the contract, loads the accepted ones into bronze with lineage, writes
one ledger row per load attempt and records the run in the audit trail.

Every file's fate is decided in one set-based plan over all staged files and
written to the run's work folder before any table changes, so the report does
not shift when bronze and the ledger are appended to afterwards. Only a
one-row summary per decision comes back to the driver.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedgate.config import (
    ALL_FILES_MISMATCH,
    ALREADY_MERGED,
    LOAD_FAILED,
    LOAD_FAILURE,
    LOAD_SKIPPED,
    LOADED,
    MERGE_FAILED,
    NO_NEW_FILES,
    PARTIALLY_LOADED,
    RUN_ERROR,
    SCHEMA_MISMATCH,
    SUCCESS,
    SUCCESS_SKIPPED_FILES,
    LOAN_FEED,
    FeedConfig,
)
from feedgate.operators.audit import AUDIT_SCHEMA, new_run_id
from feedgate.operators.contract import column_order_check, infer_from_profile, mismatch_report_json, schema_diff
from feedgate.operators.discovery import loaded_names, merged_names, new_files
from feedgate.operators.gold import cast_strict, new_records
from feedgate.operators.load import bronze_rows, file_fates, ledger_rows, load_attempts, load_report_json, rejected_lines
from feedgate.operators.quality import load_gates
from feedgate.operators.silver import silver_clean_view
from feedgate.sources.delimited import checkpointed_profile, delimited_rows
from feedgate.sources.tables import Contract, load_contract
from feedgate.store import TableStore


# Texts that readers of the run record look for.
NO_NEW_FILES_MESSAGE = "No new files to ingest"
SOME_MISMATCH_MESSAGE = "Some files failed file schema check. Check procedure_run_report column for details"
ALL_MISMATCH_MESSAGE = "All files failed file schema check, see variant object for mismatched columns"
LOAD_FAILURE_MESSAGE = "Copy into failure: not all file/rows successfully loaded"


def _utc(ts: datetime) -> datetime:
    return ts if ts.tzinfo else ts.replace(tzinfo=timezone.utc)


def file_statuses(
    stage: DataFrame,
    gold: DataFrame,
    lines: DataFrame,
    ledger: DataFrame,
    contract: Contract,
    widen_numbers: bool = False,
    bronze: DataFrame | None = None,
    diff: DataFrame | None = None,
    check_order: bool = False,
    profile: DataFrame | None = None,
    skip_bad_lines: bool = False,
) -> DataFrame:
    """Fate of every staged file: ``file_name, status, rows_parsed, rows_loaded, errors_seen, first_error_line``.

    See ``file_fates``. A file also mismatches if, with ``check_order``, its matching
    columns sit at other positions than the contract's; and it also counts as loaded
    if ``bronze`` is given and has any row of that name.
    """
    if profile is None:
        profile = checkpointed_profile(lines)
    inferred = infer_from_profile(profile)
    if diff is None:
        diff = schema_diff(inferred, contract, widen_numbers)
    mismatched = diff.select(F.col("inbound_file_name").alias("file_name"))
    if check_order:
        mismatched = mismatched.unionByName(column_order_check(inferred, diff, contract).select("file_name"))
    loaded = loaded_names(ledger)
    if bronze is not None:
        loaded = loaded.unionByName(bronze.select("file_name").distinct())
    return file_fates(stage, profile, len(contract), mismatched, loaded, merged_names(gold), skip_bad_lines)


def decide_outcome(n_new: int, n_mismatch: int, n_not_loaded: int) -> str:
    if n_new == 0:
        return NO_NEW_FILES
    if n_mismatch == n_new:
        return ALL_FILES_MISMATCH
    if n_not_loaded > 0:
        return LOAD_FAILURE
    if n_mismatch > 0:
        return SUCCESS_SKIPPED_FILES
    return SUCCESS


@dataclass
class AuditWriter:
    """Appends a run's events in seq order.

    ``note`` queues an event and ``flush`` appends all queued events in one
    write; ``event`` does both. Event times are the run time plus the
    wall-clock time elapsed since the writer was made, so a run replayed at a
    given instant keeps a consistent clock. A message may be a frame of one row
    ``text``, such as a list of all files of the run: it goes from the executors to
    the audit table without passing through the driver.
    """

    store: TableStore
    run_id: str
    run_time: datetime
    store_name: str = "audit_events"
    seq: int = 0

    def __post_init__(self) -> None:
        self.run_time = _utc(self.run_time)
        self._wall_start = datetime.now(timezone.utc)
        self._pending: list[tuple] = []
        self._long: list[DataFrame] = []
        self.some_mismatched = False

    def note(self, step: str, status: str, message: str | DataFrame | None, is_exception: bool = False) -> None:
        self.seq += 1
        if isinstance(message, DataFrame):
            event = (self.run_id, self.seq, self.now(), step, status, None, is_exception)
            values = dict(zip(AUDIT_SCHEMA.fieldNames(), event))
            self._long.append(message.select(*(
                (F.col("text") if f.name == "message" else F.lit(values[f.name])).cast(f.dataType).alias(f.name) for f in AUDIT_SCHEMA)))
        else:
            self._pending.append((self.run_id, self.seq, self.now(), step, status, message, is_exception))

    def now(self) -> datetime:
        return self.run_time + (datetime.now(timezone.utc) - self._wall_start)

    def flush(self) -> None:
        if self._pending or self._long:
            rows = self.store.spark.createDataFrame(self._pending, AUDIT_SCHEMA)
            self.store.append(self.store_name, reduce(DataFrame.unionByName, self._long, rows))
            self._pending, self._long = [], []

    def event(self, step: str, status: str, message: str | None, is_exception: bool = False) -> None:
        self.note(step, status, message, is_exception)
        self.flush()

    @contextmanager
    def closes_on_error(self) -> Iterator[None]:
        """End the run in the audit with the whole error text if anything inside fails."""
        try:
            yield
        except Exception as exc:
            self.note("error", "FAILED", str(exc), True)
            self.event("end", "FAILURE", "run ended by an unexpected error")
            raise


@dataclass
class IngestResult:
    run_id: str
    outcome: str
    files: DataFrame
    files_loaded: int
    rows_loaded: int
    bronze_append: str | None
    fates: DataFrame  # the run's decision on every file, as ``file_fates`` has it


def ingest_run(
    store: TableStore,
    feed: FeedConfig = LOAN_FEED,
    run_time: datetime | None = None,
    run_id: str | None = None,
    widen_numbers: bool = False,
    close_run: bool = True,
    audit: AuditWriter | None = None,
    check_order: bool = False,
    count_bronze_loads: bool = False,
    skip_bad_lines: bool = False,
) -> IngestResult:
    """Discover, check, load and report one run; returns each staged file's fate.

    Appends bronze rows of LOADED files (one write), one ledger row per load
    attempt (one write) and the run's audit events. Stops before loading when
    no file is new or every new file mismatches the contract.

    ``widen_numbers`` ignores number precision in the schema check;
    ``check_order`` also rejects files whose columns sit at other positions;
    ``count_bronze_loads`` counts a file as loaded when bronze holds it, even
    if a crash kept its ledger row from being written. With ``skip_bad_lines``,
    malformed lines go to the rejects table and the rest of their file is loaded.
    """
    run_time = _utc(run_time or datetime.now(timezone.utc))
    run_id = run_id or new_run_id()
    if audit is not None:  # the caller opened the run and closes it
        return _ingest(store, feed, run_time, run_id, widen_numbers, close_run, audit, check_order, count_bronze_loads, skip_bad_lines)
    audit = AuditWriter(store, run_id, run_time, feed.tables.audit)
    audit.event("start", "STARTED", f"{feed.name} ingestion run opened")
    with audit.closes_on_error():
        return _ingest(store, feed, run_time, run_id, widen_numbers, close_run, audit, check_order, count_bronze_loads, skip_bad_lines)


def _ingest(store: TableStore, feed: FeedConfig, run_time: datetime, run_id: str, widen_numbers: bool, close_run: bool,
            audit: AuditWriter, check_order: bool, count_bronze_loads: bool, skip_bad_lines: bool) -> IngestResult:
    """The steps of an opened run."""
    spark = store.spark
    names = feed.tables
    contract = load_contract(store.read(names.contract), names.contract)
    lines = store.read(names.lines)
    stage = store.read(names.stage)
    gold = store.read(names.gold)
    ledger = store.read(names.ledger)

    # Decisions are written before any table changes: the schema diff, then each file's fate.
    # The fate of merged files is known, so only the lines of the others are parsed.
    profile = checkpointed_profile(lines.join(new_files(stage, gold), "file_name", "left_semi"))
    diff = schema_diff(infer_from_profile(profile), contract, widen_numbers)
    diff = spark.read.parquet(store.append(f"_runs/{run_id}/schema_diff", diff))
    bronze = store.read(names.bronze) if count_bronze_loads else None
    statuses = file_statuses(stage, gold, lines, ledger, contract, widen_numbers, bronze=bronze, diff=diff,
                             check_order=check_order, profile=profile, skip_bad_lines=skip_bad_lines)
    status_path = store.append(f"_runs/{run_id}/file_status", statuses)
    statuses = spark.read.parquet(status_path)

    attempts = load_attempts(statuses, feed.error_limit)
    summary = run_summary(statuses)
    outcome = decide_outcome(summary["n_new"], summary["n_mismatch"], summary["n_not_loaded"])

    new = statuses.filter(F.col("status") != ALREADY_MERGED)
    audit.note("discover", "OK", joined_text(new, F.col("file_name"), f"{summary['n_new']} new files: "))
    if outcome == NO_NEW_FILES:
        audit.note("discover", "STOPPED", NO_NEW_FILES_MESSAGE, True)
        if close_run:
            audit.note("end", "SUCCESS", "process suspended: no new files to load")
        audit.flush()
        return _finish(spark, run_id, outcome, 0, 0, None, status_path)

    if summary["n_mismatch"] > 0:
        unknown = diff.join(new.select(F.col("file_name").alias("inbound_file_name")), "inbound_file_name", "left_semi")
        reports = mismatch_report_json(unknown)
        if outcome == ALL_FILES_MISMATCH:
            audit.note("schema_check", "FAILED", joined_text(reports, F.col("report"), "every new file mismatches the contract: "), True)
            if close_run:
                audit.note("end", "FAILURE", "process suspended: bad file content")
            audit.flush()
            return _finish(spark, run_id, outcome, 0, 0, None, status_path)
        audit.some_mismatched = True
        audit.note("schema_check", "WARNING", joined_text(reports, F.col("report"), "some files failed the schema check: "), True)
    else:
        audit.note("schema_check", "OK", "schema check: every file matches the contract")
    audit.flush()

    loaded_files = statuses.filter(F.col("status").isin(LOADED, PARTIALLY_LOADED)).select("file_name")
    rows = delimited_rows(lines.join(loaded_files, "file_name", "left_semi"), contract.payload_names).filter("NOT malformed")
    loaded_at = F.lit(run_time).cast("timestamp")
    bronze_path = None
    if summary["n_loaded"] > 0:
        bronze_path = store.append(names.bronze, bronze_rows(rows, loaded_at, feed.file_month_pattern))
    if skip_bad_lines:
        torn = statuses.filter(F.col("status").isin(PARTIALLY_LOADED, LOAD_FAILED)).select("file_name")
        rejects = rejected_lines(lines.join(torn, "file_name", "left_semi"), contract)
        store.append(names.rejects, rejects.withColumn("policy", F.lit("skip")))
    store.append(names.ledger, ledger_rows(attempts, run_id, loaded_at))
    failed = outcome == LOAD_FAILURE
    audit.note("load", "FAILED" if failed else "OK", load_report_json(attempts).select(F.col("report").alias("text")), failed)
    if close_run:
        audit.note("end", "FAILURE" if failed else "SUCCESS", "load failed" if failed else "ingestion complete")
    audit.flush()
    return _finish(spark, run_id, outcome, summary["n_loaded"], summary["rows_loaded"], bronze_path, status_path)


def run_summary(statuses: DataFrame) -> dict:
    """The figures that decide how the run goes on, from one aggregate over the per-file decisions."""
    return statuses.agg(
        F.count_if(F.col("status") != ALREADY_MERGED).alias("n_new"),
        F.count_if(F.col("status") == SCHEMA_MISMATCH).alias("n_mismatch"),
        F.count_if(F.col("status").isin(LOAD_SKIPPED, LOAD_FAILED)).alias("n_not_loaded"),
        F.count_if(F.col("status").isin(LOADED, PARTIALLY_LOADED)).alias("n_loaded"),
        F.coalesce(F.sum("rows_loaded"), F.lit(0)).alias("rows_loaded"),
    ).first().asDict()


def joined_text(rows: DataFrame, text: Column, lead: str) -> DataFrame:
    """One row ``text``: the texts of all rows in order after ``lead``, as a run report has them."""
    return rows.agg(F.concat(F.lit(lead), F.array_join(F.array_sort(F.collect_list(text)), ", ")).alias("text"))


def _finish(spark: SparkSession, run_id: str, outcome: str, files_loaded: int, rows_loaded: int,
            bronze_path: str | None, status_path: str) -> IngestResult:
    fates = spark.read.parquet(status_path)
    report = fates.select(
        "file_name", "status", "rows_loaded", F.lit(outcome).alias("outcome")
    )
    return IngestResult(run_id, outcome, report, int(files_loaded), int(rows_loaded), bronze_path, fates)


def tolerant_ingest_run(store: TableStore, feed: FeedConfig = LOAN_FEED, run_time: datetime | None = None) -> DataFrame:
    """An ingestion run in which a malformed line costs only itself, with the number of lines it set aside per file."""
    run = ingest_run(store, feed, run_time, skip_bad_lines=True)
    rejected = F.when(F.col("status").isin(PARTIALLY_LOADED, LOAD_FAILED), F.col("errors_seen")).otherwise(F.lit(0))
    return run.fates.select("file_name", "status", "rows_loaded", rejected.cast("bigint").alias("lines_rejected"),
                            F.lit(run.outcome).alias("outcome"))


@dataclass
class MergeResult:
    rows_inserted: int
    path: str | None
    rows: DataFrame | None


def merge_into_gold(store: TableStore, silver: DataFrame, gold_name: str = "target_loan_monthly",
                    target_schema: StructType | None = None) -> MergeResult:
    """Insert every clean record gold lacks, in one write; a value gold cannot hold fails it all.

    Existing gold rows are never touched. The write job either commits all new
    rows or none, so a failed cast leaves gold unchanged.
    """
    gold = store.read(gold_name)
    schema = target_schema or gold.schema
    # The clean view is written once, so the key probe and the insert read the same rows.
    clean_path = store.append("_runs/merge_source", silver.select(*schema.fieldNames()))
    clean = store.spark.read.parquet(clean_path)
    fresh = cast_strict(new_records(clean, gold), schema)
    path = store.append(gold_name, fresh)
    written = store.read_append(path)
    return MergeResult(written.count(), path, written)


def ingest_and_merge_run(
    store: TableStore,
    feed: FeedConfig = LOAN_FEED,
    run_time: datetime | None = None,
    widen_numbers: bool = False,
    target_schema: StructType | None = None,
) -> DataFrame:
    """Ingest, then (only after a successful ingest) merge the recomputed clean view into gold.

    One row: ``run_id, outcome, files_loaded, rows_inserted``. A failed merge
    reports MERGE_FAILED, leaves gold unchanged and keeps this run's bronze rows.
    """
    audit = _open_scheduled_run(store, feed, run_time)
    with audit.closes_on_error():
        outcome, files_loaded, inserted, _ = _ingest_and_merge(store, feed, audit, widen_numbers, target_schema)
    row = [(audit.run_id, outcome, files_loaded, inserted)]
    return store.spark.createDataFrame(row, "run_id string, outcome string, files_loaded bigint, rows_inserted bigint")


def audited_ingest_run(store: TableStore, feed: FeedConfig = LOAN_FEED, run_time: datetime | None = None) -> DataFrame:
    """The scheduled run's own record, one row, however it ends: an error is recorded, not raised."""
    audit = _open_scheduled_run(store, feed, run_time)
    try:
        with audit.closes_on_error():
            outcome, _, _, error = _ingest_and_merge(store, feed, audit)
    except Exception as exc:
        outcome, error = RUN_ERROR, str(exc)
    ended = audit.now()
    seconds = int((ended - audit.run_time).total_seconds())
    by_outcome = {NO_NEW_FILES: NO_NEW_FILES_MESSAGE, ALL_FILES_MISMATCH: ALL_MISMATCH_MESSAGE, LOAD_FAILURE: LOAD_FAILURE_MESSAGE}
    messages = [SOME_MISMATCH_MESSAGE] if audit.some_mismatched else []
    messages += [m for m in (by_outcome.get(outcome, error),) if m is not None]
    text = "".join(f"\n--{m}" for m in messages) or None
    took = f"{seconds // 3600:02d}:{seconds // 60 % 60:02d}:{seconds % 60:02d}"
    return store.spark.createDataFrame(
        [(audit.run_id, outcome, audit.run_time, ended, took, text)],
        "run_id string, outcome string, start_time timestamp, end_time timestamp, processing_time_hhmmss string, "
        "exception_messages string")


def _open_scheduled_run(store: TableStore, feed: FeedConfig, run_time: datetime | None) -> AuditWriter:
    audit = AuditWriter(store, new_run_id(), run_time or datetime.now(timezone.utc), feed.tables.audit)
    audit.event("start", "STARTED", f"{feed.name} scheduled run opened")
    return audit


def _ingest_and_merge(store: TableStore, feed: FeedConfig, audit: AuditWriter, widen_numbers: bool = False,
                      target_schema: StructType | None = None) -> tuple[str, int, int, str | None]:
    """Outcome, files loaded, rows inserted and the merge's error text of an opened run."""
    ingest = ingest_run(store, feed, audit.run_time, audit.run_id, widen_numbers, close_run=False, audit=audit)
    outcome, inserted, error = ingest.outcome, 0, None
    if outcome in (SUCCESS, SUCCESS_SKIPPED_FILES):
        try:
            silver = silver_clean_view(store.read(feed.tables.bronze), feed)
            inserted = merge_into_gold(store, silver, feed.tables.gold, target_schema).rows_inserted
        except Exception as exc:  # the merge step reports its own failure
            outcome, error = MERGE_FAILED, str(exc)
            audit.note("merge", "FAILED", f"merge into gold failed: {error}", True)
            audit.event("end", "FAILURE", "merge failed; loaded rows stay in bronze")
        else:
            audit.note("merge", "OK", inserted_report(inserted))
            audit.event("end", "SUCCESS", "ingestion and merge complete")
    else:
        failed = outcome == LOAD_FAILURE
        audit.event("end", "FAILURE" if failed else "SUCCESS",
                    "load failed; merge skipped" if failed else "process suspended; merge skipped")
    return outcome, int(ingest.files_loaded), int(inserted), error


def inserted_report(rows: int) -> str:
    return json.dumps([{"number of rows inserted": rows}])


def retry_failed_merge(store: TableStore, feed: FeedConfig = LOAN_FEED, run_time: datetime | None = None) -> DataFrame:
    """Merge the clean view into gold without new files, and tell what became of each waiting load.

    One row per load without rows in gold beforehand, or with rows inserted now:
    MERGED, REJECTED by the gates, or SUPERSEDED by later updates of its loans.
    """
    names = feed.tables
    bronze, gold = store.read(names.bronze), store.read(names.gold)
    audit = AuditWriter(store, new_run_id(), run_time or datetime.now(timezone.utc), names.audit)
    audit.event("start", "STARTED", f"{feed.name} merge repeated")
    with audit.closes_on_error():
        merged = merge_into_gold(store, silver_clean_view(bronze, feed), names.gold)
        audit.note("merge", "OK", inserted_report(merged.rows_inserted))
        audit.event("end", "SUCCESS", "merge complete")
    loads = bronze.select("file_unique_key", "file_name").distinct().groupBy("file_unique_key").agg(F.min("file_name").alias("file_name"))
    gates = load_gates(bronze, feed.rules).select("file_unique_key", "accepted")
    inserted = merged.rows.groupBy("file_unique_key").agg(F.count(F.lit(1)).alias("rows_inserted"))
    before = gold.select("file_unique_key").distinct().withColumn("in_gold", F.lit(True))
    judged = loads.join(gates, "file_unique_key").join(inserted, "file_unique_key", "left").join(before, "file_unique_key", "left")
    result = F.when(F.col("rows_inserted") > 0, "MERGED").when(~F.col("accepted"), "REJECTED").otherwise("SUPERSEDED")
    return judged.filter("in_gold IS NULL OR rows_inserted > 0").select(
        "file_unique_key", "file_name", result.alias("result"), F.coalesce("rows_inserted", F.lit(0).cast("bigint")).alias("rows_inserted"))
