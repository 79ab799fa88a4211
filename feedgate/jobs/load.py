"""Jobs that load, merge and repair: they append to the feed's tables.

The base tables under ``tables_dir`` are never changed: each run appends to a
fresh work folder under the session's shared work root
(``spark.checkpoint.dir``), and reads see base rows plus those appends. The
returned frames read back what was written, so they do not change when the
tables grow afterwards.

Default instants are the latest activity recorded in the tables, so a replay
against the same tables returns the same rows.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.config import LOAN_FEED, LOADED
from feedgate.jobs import stage as stage_sql
from feedgate.jobs.common import after_last_load, contract_of, latest_activity, open_store, ts_literal
from feedgate.operators import contract as contract_ops
from feedgate.operators import discovery, load, monitoring, redelivery
from feedgate.operators.audit import audit_event, new_run_id
from feedgate.operators.compaction import compaction_effect
from feedgate.operators.evolve import evolve_schema as evolve
from feedgate.operators.portfolio import typed_records
from feedgate.operators.silver import silver_clean_view
from feedgate.plans import ingest as ingest_plan
from feedgate.plans.rebuild import rebuild_gold_by_month as rebuild
from feedgate.sources.delimited import checkpointed_profile, delimited_rows, errors_from_profile

T = LOAN_FEED.tables


def _load_candidates(store, contract):
    """New files (against gold) that pass the schema check, and per-file line counts.

    Both come from one profile of the new files' lines, so those are read once
    and the lines of merged files are not parsed.
    """
    files = discovery.new_files(store.read(T.stage), store.read(T.gold))
    profile = checkpointed_profile(store.read(T.lines).join(files, "file_name", "left_semi"))
    accepted = contract_ops.accepted_from_inferred(contract_ops.infer_from_profile(profile), contract)
    return files.join(accepted, "file_name", "left_semi"), errors_from_profile(profile, len(contract))


def load_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file the load would attempt: status, rows parsed and loaded, errors against a limit of one."""
    store = open_store(spark, tables_dir)
    contract = contract_of(store)
    files, errors = _load_candidates(store, contract)
    return load.load_results(files, errors, discovery.loaded_names(store.read(T.ledger)), LOAN_FEED.error_limit)


def load_report_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load's per-file results as one JSON text for the run report."""
    return load.load_report_json(load_results(spark, tables_dir))


def load_failure_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per past run: whether any file's load status was other than LOADED."""
    return load.load_failure_check(open_store(spark, tables_dir).read(T.ledger))


def load_with_error_policy(spark: SparkSession, tables_dir: str, on_error: str = "abort",
                           loaded_at: datetime | None = None) -> DataFrame:
    """Load every staged file that has a header under an error policy; returns what became of each.

    Under ``'abort'`` a malformed line keeps its whole file out; under ``'skip'`` only
    the line itself, which goes to the rejects table. The good rows go to bronze.
    """
    store = open_store(spark, tables_dir, "error-policy")
    contract, lines = contract_of(store), store.read(T.lines)
    results = load.load_with_error_policy(checkpointed_profile(lines), contract, on_error)
    loaded = results.filter("rows_loaded > 0").select(F.col("file").alias("file_name"))
    rows = delimited_rows(lines.join(loaded, "file_name", "left_semi"), contract.payload_names).filter(~F.col("malformed"))
    when = ts_literal(loaded_at or datetime.now(timezone.utc))
    store.append(T.bronze, load.bronze_rows(rows, when, LOAN_FEED.file_month_pattern))
    if on_error == "skip":
        store.append(T.rejects, load.rejected_lines(lines, contract).withColumn("policy", F.lit(on_error)))
    return results


def bronze_load(spark: SparkSession, tables_dir: str, loaded_at: datetime | None = None) -> DataFrame:
    """Append accepted new files to bronze with full lineage; one LOADED ledger row per file.

    Files: new (against gold), schema-accepted, not LOADED in the ledger and
    without a malformed line. Returns the appended rows.
    """
    store = open_store(spark, tables_dir, "bronze-load")
    contract = contract_of(store)
    when = ts_literal(loaded_at or latest_activity(store))
    candidates, errors = _load_candidates(store, contract)
    lines = store.read(T.lines)
    files = candidates.join(discovery.loaded_names(store.read(T.ledger)), "file_name", "left_anti")
    clean = files.join(errors.filter(F.col("errors_seen") > 0).select("file_name"), "file_name", "left_anti")
    rows = delimited_rows(lines.join(clean, "file_name", "left_semi"), contract.payload_names)
    path = store.append(T.bronze, load.bronze_rows(rows, when, LOAN_FEED.file_month_pattern))
    appended = store.read_append(path)
    store.append(T.ledger, load.ledger_rows(_loaded_results(appended), new_run_id(), when))
    return appended


def partial_file_load(spark: SparkSession, tables_dir: str, loaded_at: datetime | None = None) -> DataFrame:
    """Load the good rows of files that fail over malformed lines; returns the appended rows.

    Files: new, schema-accepted, never loaded, with a malformed line. Those
    lines go to the rejects table, and each file with a good row gets a LOADED
    ledger row with its number of errors, so a second run appends nothing.
    """
    store = open_store(spark, tables_dir, "partial-load")
    contract = contract_of(store)
    when = ts_literal(loaded_at or latest_activity(store))
    candidates, errors = _load_candidates(store, contract)
    unloaded = candidates.join(discovery.loaded_names(store.read(T.ledger)), "file_name", "left_anti")
    failed = unloaded.join(errors.filter("errors_seen > 0"), "file_name")
    lines = store.read(T.lines).join(failed.select("file_name"), "file_name", "left_semi")
    store.append(T.rejects, load.rejected_lines(lines, contract).withColumn("policy", F.lit("skip")))
    good = delimited_rows(lines, contract.payload_names).filter(~F.col("malformed"))
    path = store.append(T.bronze, load.bronze_rows(good, when, LOAN_FEED.file_month_pattern))
    appended = store.read_append(path)
    results = appended.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_loaded")).join(errors, "file_name").select(
        F.col("file_name").alias("file"), F.lit(LOADED).alias("status"), "rows_loaded",
        F.lit(LOAN_FEED.error_limit).alias("error_limit"), "errors_seen", "first_error_line")
    store.append(T.ledger, load.ledger_rows(results, new_run_id(), when))
    return appended


def load_corrected_files(spark: SparkSession, tables_dir: str, loaded_at: datetime | None = None) -> DataFrame:
    """Load files that were delivered again, corrected, under a name already merged; returns the appended rows.

    Discovery by name passes such files over. They are loaded anew, whole, if they match
    the contract, have no malformed line and hold other rows than the file's latest load.
    Earlier loads and gold stay as they are; a second run finds nothing to load.
    """
    store = open_store(spark, tables_dir, "corrected-files")
    contract, bronze = contract_of(store), store.read(T.bronze)
    lines = store.read(T.lines).join(discovery.merged_names(store.read(T.gold)), "file_name", "left_semi")
    profile = checkpointed_profile(lines)
    errors = errors_from_profile(profile, len(contract)).filter("errors_seen = 0")
    sound = contract_ops.accepted_from_inferred(contract_ops.infer_from_profile(profile), contract).join(errors, "file_name", "left_semi")
    rows = delimited_rows(lines.join(sound, "file_name", "left_semi"), contract.payload_names)
    changed = redelivery.changed_files(rows, bronze)
    when = ts_literal(loaded_at or after_last_load(bronze))
    appended = store.read_append(store.append(
        T.bronze, load.bronze_rows(rows.join(changed, "file_name", "left_semi"), when, LOAN_FEED.file_month_pattern)))
    store.append(T.ledger, load.ledger_rows(_loaded_results(appended), new_run_id(), when))
    return appended


def _loaded_results(appended: DataFrame) -> DataFrame:
    """Load results of files that were loaded without an error, from their appended rows."""
    return appended.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_loaded")).select(
        F.col("file_name").alias("file"), F.lit(LOADED).alias("status"),
        F.col("rows_loaded").alias("rows_parsed"), "rows_loaded",
        F.lit(LOAN_FEED.error_limit).alias("error_limit"), F.lit(0).cast("bigint").alias("errors_seen"),
        F.lit(None).cast("bigint").alias("first_error_line"),
    )


def publish_typed_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold written with real dates, numbers and instants; returns the published rows."""
    store = open_store(spark, tables_dir, "publish")
    return store.read_append(store.append(T.published, typed_records(store.read(T.gold))))


def ingest_run(spark: SparkSession, tables_dir: str, run_time: datetime | None = None) -> DataFrame:
    """One ingestion run; each staged file's status, rows loaded and the run outcome."""
    store = open_store(spark, tables_dir, "ingest-run")
    result = ingest_plan.ingest_run(store, LOAN_FEED, run_time or latest_activity(store))
    return result.files


def tolerant_ingest_run(spark: SparkSession, tables_dir: str, run_time: datetime | None = None) -> DataFrame:
    """One ingestion run that loads every good line; each staged file's status, rows loaded and lines set aside."""
    store = open_store(spark, tables_dir, "tolerant-run")
    return ingest_plan.tolerant_ingest_run(store, LOAN_FEED, run_time or latest_activity(store))


def compact_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rewritten into few large files with every row once; each load's size and verdict before and after."""
    store = open_store(spark, tables_dir, "compaction")
    before = store.read(T.bronze)
    return compaction_effect(before, store.replace(T.bronze, lambda bronze: bronze.distinct()), LOAN_FEED.rules)


def ingest_and_merge_run(spark: SparkSession, tables_dir: str, run_time: datetime | None = None) -> DataFrame:
    """The scheduled run: ingest, then merge the clean view into gold if ingestion succeeded."""
    store = open_store(spark, tables_dir, "scheduled-run")
    return ingest_plan.ingest_and_merge_run(store, LOAN_FEED, run_time or latest_activity(store))


def gold_merge_insert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert every clean record gold lacks; returns the inserted rows."""
    store = open_store(spark, tables_dir, "gold-merge")
    silver = silver_clean_view(store.read(T.bronze), LOAN_FEED)
    merged = ingest_plan.merge_into_gold(store, silver, T.gold)
    report = ingest_plan.inserted_report(merged.rows_inserted)
    store.append(T.audit, audit_event(spark, new_run_id(), 1, datetime.now(timezone.utc), "merge", "OK", report, False))
    return merged.rows


def audited_ingest_run(spark: SparkSession, tables_dir: str, run_time: datetime | None = None) -> DataFrame:
    """The scheduled run, with its audit record as the result: times, outcome and exception messages."""
    store = open_store(spark, tables_dir, "audited-run")
    return ingest_plan.audited_ingest_run(store, LOAN_FEED, run_time or latest_activity(store))


def retry_failed_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze loads that waited for a merge, after merging what the clean view has of them."""
    return ingest_plan.retry_failed_merge(open_store(spark, tables_dir, "merge-retry"), LOAN_FEED)


def ledger_gap_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze loads the ledger lacks, appended to the ledger as LOADED rows."""
    store = open_store(spark, tables_dir, "ledger-repair")
    gaps = monitoring.ledger_gaps(store.read(T.bronze), store.read(T.ledger))
    path = store.append("_runs/ledger_gaps", gaps)
    found = store.read_append(path)
    store.append(T.ledger, monitoring.ledger_repair_rows(found, new_run_id()))
    return found


def rebuild_gold_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rebuilt from bronze by replaying the monthly merges in file-month order."""
    store = open_store(spark, tables_dir, "gold-rebuild")
    return rebuild(store, LOAN_FEED)


def evolve_schema(spark: SparkSession, tables_dir: str, policy: str = "add") -> DataFrame:
    """Bronze extended with staged files that add columns; the added columns are recorded."""
    store = open_store(spark, tables_dir, "evolve-schema")
    result = evolve(store.read(T.bronze), store.read(T.lines), contract_of(store), discovery.merged_names(store.read(T.gold)), policy)
    store.append(T.schema_changes, result.added)
    return result.rows


def audit_open_run(spark: SparkSession, tables_dir: str, start: datetime | None = None) -> DataFrame:
    """Open a new run: a fresh id and a start event appended to the audit trail."""
    store = open_store(spark, tables_dir, "open-run")
    event = audit_event(spark, new_run_id(), 1, start or datetime.now(timezone.utc), "start", "STARTED", f"{LOAN_FEED.name} run opened", False)
    path = store.append(T.audit, event)
    return store.read_append(path)


LOAD_FAILURE_CHECK_SQL = """
SELECT run_id, count(DISTINCT file_name) AS n_files,
       count(DISTINCT file_name) FILTER (WHERE status <> 'LOADED') AS n_not_loaded,
       count(DISTINCT file_name) FILTER (WHERE status <> 'LOADED') > 0 AS load_failed
FROM load_history GROUP BY run_id
"""

LEDGER_GAP_REPAIR_SQL = """
SELECT file_unique_key, max(file_name) AS file_name, max(loaded_at) AS loaded_at,
       count(DISTINCT file_record_unique_key) AS rows_loaded, 'LOADED' AS status
FROM raw_loan_monthly
WHERE file_unique_key NOT IN (
  SELECT file_unique_key FROM load_history WHERE status = 'LOADED' AND file_unique_key IS NOT NULL)
GROUP BY file_unique_key
"""

COMPACT_BRONZE_SQL = """
WITH loads AS (
  SELECT file_unique_key, min(file_name) AS file_name, count(*) AS rows_before, count(DISTINCT file_record_unique_key) AS rows_after
  FROM raw_loan_monthly GROUP BY file_unique_key
), thresholds AS (
  SELECT ceil(2.5 * stddev_samp(rows_before)) AS before, ceil(2.5 * stddev_samp(rows_after)) AS after FROM loads
)
SELECT loads.*, CASE WHEN rows_before >= before THEN 'Pass' ELSE 'Fail' END AS verdict_before,
       CASE WHEN rows_after >= after THEN 'Pass' ELSE 'Fail' END AS verdict_after
FROM loads, thresholds
"""

_ERRORS_CTE_SQL = stage_sql.LINES_CTE_SQL + """,
errors AS (
  SELECT file_name, count(*) AS rows_parsed, count(*) FILTER (WHERE len(raw) <> 9) AS errors_seen,
         min(line_number) FILTER (WHERE len(raw) <> 9) AS first_error_line
  FROM parsed GROUP BY file_name
)"""

LOAD_WITH_ERROR_POLICY_SQL = "WITH " + _ERRORS_CTE_SQL + """
SELECT h.file_name AS file,
       CASE WHEN coalesce(e.errors_seen, 0) > 0 THEN 'LOAD_FAILED' ELSE 'LOADED' END AS status,
       coalesce(e.rows_parsed, 0) AS rows_parsed,
       CASE WHEN coalesce(e.errors_seen, 0) > 0 THEN 0 ELSE coalesce(e.rows_parsed, 0) END AS rows_loaded,
       1 AS error_limit, coalesce(e.errors_seen, 0) AS errors_seen, e.first_error_line
FROM (SELECT DISTINCT file_name FROM inbound_lines WHERE line_number = 1) h
LEFT JOIN errors e ON e.file_name = h.file_name
"""

LOAD_RESULTS_SQL = stage_sql.SCHEMA_ACCEPTED_FILES_SQL.replace(
    "\nSELECT file_name FROM headers WHERE file_name NOT IN (SELECT inbound_file_name FROM diff)", ""
) + """,
accepted AS (SELECT file_name FROM headers WHERE file_name NOT IN (SELECT inbound_file_name FROM diff)),
candidates AS (
  SELECT file_name FROM stage_files
  WHERE file_name NOT IN (SELECT file_name FROM target_loan_monthly) AND file_name IN (SELECT file_name FROM accepted)
),
errors AS (
  SELECT file_name, count(*) AS rows_parsed, count(*) FILTER (WHERE len(raw) <> 9) AS errors_seen,
         min(line_number) FILTER (WHERE len(raw) <> 9) AS first_error_line
  FROM parsed GROUP BY file_name
),
judged AS (
  SELECT c.file_name, c.file_name IN (SELECT file_name FROM load_history WHERE status = 'LOADED') AS skip,
         coalesce(e.rows_parsed, 0) AS parsed, coalesce(e.errors_seen, 0) AS errs, e.first_error_line
  FROM candidates c LEFT JOIN errors e ON e.file_name = c.file_name
)
SELECT file_name AS file,
       CASE WHEN skip THEN 'LOAD_SKIPPED' WHEN errs >= 1 THEN 'LOAD_FAILED' ELSE 'LOADED' END AS status,
       CASE WHEN skip THEN 0 ELSE parsed END AS rows_parsed,
       CASE WHEN skip OR errs >= 1 THEN 0 ELSE parsed END AS rows_loaded,
       1 AS error_limit,
       CASE WHEN skip THEN 0 ELSE errs END AS errors_seen,
       CASE WHEN skip THEN NULL ELSE first_error_line END AS first_error_line
FROM judged
"""
