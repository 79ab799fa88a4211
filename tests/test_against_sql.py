"""Each job's rows against the DuckDB SQL that states the same result, over the sample tables."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest

from feedgate.jobs import audit as audit_jobs
from feedgate.jobs import deliveries as delivery_jobs
from feedgate.jobs import load as load_jobs
from feedgate.jobs import quality as quality_jobs
from feedgate.jobs import silver as silver_jobs
from feedgate.jobs import stage as stage_jobs
from feedgate.jobs import streaming as streaming_jobs

TABLES = ["file_schema_contract", "raw_loan_monthly", "target_loan_monthly", "inbound_lines", "stage_files",
          "load_history", "audit_events"]

CASES = {
    "audit_run_state": (audit_jobs.audit_run_state, audit_jobs.AUDIT_RUN_STATE_SQL),
    "audit_messages": (audit_jobs.audit_messages, audit_jobs.AUDIT_MESSAGES_SQL),
    "latest_audit_run": (audit_jobs.latest_audit_run, audit_jobs.LATEST_AUDIT_RUN_SQL),
    "run_outcomes": (audit_jobs.run_outcomes, audit_jobs.RUN_OUTCOMES_SQL),
    "repeated_loads": (audit_jobs.repeated_loads, audit_jobs.REPEATED_LOADS_SQL),
    "repeated_bronze_rows": (audit_jobs.repeated_bronze_rows, audit_jobs.REPEATED_BRONZE_ROWS_SQL),
    "duplicate_business_keys": (audit_jobs.duplicate_business_keys, audit_jobs.DUPLICATE_BUSINESS_KEYS_SQL),
    "row_count_reconciliation": (audit_jobs.row_count_reconciliation, audit_jobs.ROW_COUNT_RECONCILIATION_SQL),
    "skip_loaded_files": (stage_jobs.skip_loaded_files, stage_jobs.SKIP_LOADED_FILES_SQL),
    "load_failure_check": (load_jobs.load_failure_check, load_jobs.LOAD_FAILURE_CHECK_SQL),
    "ledger_gap_repair": (load_jobs.ledger_gap_repair, load_jobs.LEDGER_GAP_REPAIR_SQL),
    "bronze_scan": (quality_jobs.bronze_scan, quality_jobs.BRONZE_SCAN_SQL),
    "rule_required_columns": (quality_jobs.rule_required_columns, quality_jobs.RULE_REQUIRED_COLUMNS_SQL),
    "rule_negative_balance": (quality_jobs.rule_negative_balance, quality_jobs.RULE_NEGATIVE_BALANCE_SQL),
    "rule_rate_range": (quality_jobs.rule_rate_range, quality_jobs.RULE_RATE_RANGE_SQL),
    "bad_records": (quality_jobs.bad_records, quality_jobs.BAD_RECORDS_SQL),
    "rows_per_load": (quality_jobs.rows_per_load, quality_jobs.ROWS_PER_LOAD_SQL),
    "row_count_threshold": (quality_jobs.row_count_threshold, quality_jobs.ROW_COUNT_THRESHOLD_SQL),
    "row_count_verdict": (quality_jobs.row_count_verdict, quality_jobs.ROW_COUNT_VERDICT_SQL),
    "exclude_low_count_loads": (quality_jobs.exclude_low_count_loads, quality_jobs.EXCLUDE_LOW_COUNT_LOADS_SQL),
    "exclude_bad_record_loads": (quality_jobs.exclude_bad_record_loads, quality_jobs.EXCLUDE_BAD_RECORD_LOADS_SQL),
    "load_quality_summary": (quality_jobs.load_quality_summary, quality_jobs.LOAD_QUALITY_SUMMARY_SQL),
    "silver_clean_view": (silver_jobs.silver_clean_view, silver_jobs.SILVER_CLEAN_VIEW_SQL),
    "row_scope_quality_filter": (silver_jobs.row_scope_quality_filter, silver_jobs.ROW_SCOPE_QUALITY_FILTER_SQL),
    "silver_ordered": (silver_jobs.silver_ordered, silver_jobs.SILVER_ORDERED_SQL),
    "latest_record_per_key": (silver_jobs.latest_record_per_key, silver_jobs.LATEST_RECORD_PER_KEY_SQL),
    "normalize_state": (silver_jobs.normalize_state, silver_jobs.NORMALIZE_STATE_SQL),
    "latest_record_by_instant": (silver_jobs.latest_record_by_instant, silver_jobs.LATEST_RECORD_BY_INSTANT_SQL),
    "silver_fallback_loans": (silver_jobs.silver_fallback_loans, silver_jobs.SILVER_FALLBACK_LOANS_SQL),
    "gold_current_snapshot": (silver_jobs.gold_current_snapshot, silver_jobs.GOLD_CURRENT_SNAPSHOT_SQL),
    "silver_as_of": (silver_jobs.silver_as_of, silver_jobs.SILVER_AS_OF_SQL),
    "stage_listing": (stage_jobs.stage_listing, stage_jobs.STAGE_LISTING_SQL),
    "new_files": (stage_jobs.new_files, stage_jobs.NEW_FILES_SQL),
    "file_manifest": (stage_jobs.file_manifest, stage_jobs.FILE_MANIFEST_SQL),
    "file_month": (stage_jobs.file_month, stage_jobs.FILE_MONTH_SQL),
    "file_unique_key": (stage_jobs.file_unique_key, stage_jobs.FILE_UNIQUE_KEY_SQL),
    "record_unique_key": (stage_jobs.record_unique_key, stage_jobs.RECORD_UNIQUE_KEY_SQL),
    "file_row_number": (stage_jobs.file_row_number, stage_jobs.FILE_ROW_NUMBER_SQL),
    "contract_scan": (stage_jobs.contract_scan, stage_jobs.CONTRACT_SCAN_SQL),
    "contract_projection": (stage_jobs.contract_projection, stage_jobs.CONTRACT_PROJECTION_SQL),
    "stream_run_status": (streaming_jobs.stream_run_status, audit_jobs.STREAM_RUN_STATUS_SQL),
    "servicer_delivery_gaps": (audit_jobs.servicer_delivery_gaps, audit_jobs.SERVICER_DELIVERY_GAPS_SQL),
    "quarantine_records": (quality_jobs.quarantine_records, quality_jobs.QUARANTINE_RECORDS_SQL),
    "delimited_scan": (stage_jobs.delimited_scan, stage_jobs.DELIMITED_SCAN_SQL),
    "infer_file_schemas": (stage_jobs.infer_file_schemas, stage_jobs.INFER_FILE_SCHEMAS_SQL),
    "schema_diff": (stage_jobs.schema_diff, stage_jobs.SCHEMA_DIFF_SQL),
    "schema_diff_widened": (stage_jobs.schema_diff_widened, stage_jobs.SCHEMA_DIFF_WIDENED_SQL),
    "combine_mismatches": (stage_jobs.combine_mismatches, stage_jobs.COMBINE_MISMATCHES_SQL),
    "schema_accepted_files": (stage_jobs.schema_accepted_files, stage_jobs.SCHEMA_ACCEPTED_FILES_SQL),
    "column_order_check": (stage_jobs.column_order_check, stage_jobs.COLUMN_ORDER_CHECK_SQL),
    "normalize_type_label": (stage_jobs.normalize_type_label, stage_jobs.NORMALIZE_TYPE_LABEL_SQL),
    "schema_gate_outcome": (stage_jobs.schema_gate_outcome, stage_jobs.SCHEMA_GATE_OUTCOME_SQL),
    "lineage_columns": (stage_jobs.lineage_columns, stage_jobs.LINEAGE_COLUMNS_SQL),
    "previous_month_files": (stage_jobs.previous_month_files, stage_jobs.PREVIOUS_MONTH_FILES_SQL),
    "stage_backlog": (stage_jobs.stage_backlog, stage_jobs.STAGE_BACKLOG_SQL),
    "load_with_error_policy": (load_jobs.load_with_error_policy, load_jobs.LOAD_WITH_ERROR_POLICY_SQL),
    "clean_view_changes": (silver_jobs.clean_view_changes, silver_jobs.CLEAN_VIEW_CHANGES_SQL),
    "loan_id_map": (silver_jobs.loan_id_map, silver_jobs.LOAN_ID_MAP_SQL),
    "compact_bronze": (load_jobs.compact_bronze, load_jobs.COMPACT_BRONZE_SQL),
    "delivery_profile": (delivery_jobs.delivery_profile, delivery_jobs.DELIVERY_PROFILE_SQL),
    "servicer_follow_up": (delivery_jobs.servicer_follow_up, delivery_jobs.SERVICER_FOLLOW_UP_SQL),
    "load_results": (load_jobs.load_results, load_jobs.LOAD_RESULTS_SQL),
}


def norm(value):
    if isinstance(value, datetime):
        return ("ts", round(value.timestamp() * 1_000_000))
    if isinstance(value, Decimal):
        return ("num", str(value.normalize()))
    if isinstance(value, float):
        return ("num", str(Decimal(repr(value)).normalize()))
    if isinstance(value, list):
        return ("list", tuple(norm(v) for v in value))
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("num", str(Decimal(value).normalize()))
    return ("v", value)


def rows_key(rows):
    normed = [tuple(norm(v) for v in r) for r in rows]
    return sorted(normed, key=lambda t: tuple((x[1] is None, str(x)) for x in t))


def table_sets(data_dir: Path):
    sets = [data_dir / "sf0.001"]
    odd = data_dir.parent / "odd" if not (data_dir / "odd").exists() else data_dir / "odd"
    if (odd / "raw_loan_monthly.parquet").exists():
        sets.append(odd)
    return sets


@pytest.fixture(scope="module")
def duck_for():
    cache = {}

    def connect(folder: Path):
        if folder not in cache:
            con = duckdb.connect()
            con.execute("SET TimeZone='UTC'")
            for t in TABLES:
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
            cache[folder] = con
        return cache[folder]

    return connect


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, duck_for, name):
    job, sql = CASES[name]
    for folder in table_sets(data_dir):
        got = job(spark, str(folder))
        cols = got.columns
        ours = rows_key(got.collect())
        con = duck_for(folder)
        cur = con.execute(sql)
        names = [d[0] for d in cur.description]
        theirs = rows_key([tuple(r[names.index(c)] for c in cols) for r in cur.fetchall()])
        assert ours == theirs, f"{name} differs on {folder.name}"
