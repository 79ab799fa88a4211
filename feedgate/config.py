"""Configuration of a monthly delimited feed: names, layout and quality rules.

Everything a job needs to know about one feed lives in a frozen ``FeedConfig``;
the loan feed is the default instance. Operators take the pieces they need as
arguments, so a second feed only needs a second config.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Lineage columns that lead every bronze row, in table order.
LINEAGE_COLUMNS = (
    "loaded_at",
    "file_name",
    "file_month",
    "file_unique_key",
    "file_row_number",
    "file_record_unique_key",
)

# Payload columns of the loan feed as bronze stores them, in contract order.
# The delivered header `loan_id + reporting_month` is stored as
# `loan_id_reporting_month`.
LOAN_PAYLOAD_COLUMNS = (
    "reporting_month",
    "loan_id",
    "servicer_name",
    "balance",
    "interest_rate",
    "state",
    "updated_at",
    "loan_id_reporting_month",
    "testing_note",
)

BRONZE_COLUMNS = LINEAGE_COLUMNS + LOAN_PAYLOAD_COLUMNS

# State names tidied into two-letter codes; every other value is kept.
# Values starting with "NEW " additionally become "N" plus their fifth character.
STATE_CODES = {"GUAM": "GU", "OHIO": "OH", "D.C.": "DC"}
STATE_NEW_PREFIX = "NEW "

# Load statuses written to the ledger and the per-file run report.
LOADED = "LOADED"
LOAD_FAILED = "LOAD_FAILED"
LOAD_SKIPPED = "LOAD_SKIPPED"
PARTIALLY_LOADED = "PARTIALLY_LOADED"
SCHEMA_MISMATCH = "SCHEMA_MISMATCH"
ALREADY_MERGED = "ALREADY_MERGED"
TO_LOAD = "TO_LOAD"

# Run outcomes of one ingestion run.
NO_NEW_FILES = "NO_NEW_FILES"
ALL_FILES_MISMATCH = "ALL_FILES_MISMATCH"
LOAD_FAILURE = "LOAD_FAILURE"
SUCCESS_SKIPPED_FILES = "SUCCESS_SKIPPED_FILES"
SUCCESS = "SUCCESS"
MERGE_FAILED = "MERGE_FAILED"
RUN_ERROR = "ERROR"


@dataclass(frozen=True)
class TableNames:
    """Logical table names of one feed; a TableStore maps them to paths."""

    contract: str = "file_schema_contract"
    bronze: str = "raw_loan_monthly"
    gold: str = "target_loan_monthly"
    lines: str = "inbound_lines"
    stage: str = "stage_files"
    ledger: str = "load_history"
    audit: str = "audit_events"
    quarantine: str = "quarantine_loan_monthly"
    rejects: str = "rejected_lines_loan_monthly"
    schema_changes: str = "schema_changes_loan_monthly"
    published: str = "published_loan_monthly"
    loan_ids: str = "loan_id_map"
    follow_up: str = "servicer_follow_up"


@dataclass(frozen=True)
class QualityRules:
    """Row rules and the row-count gate applied before the latest-record step."""

    required: tuple[str, ...] = ("reporting_month", "loan_id", "loan_id_reporting_month")
    balance_column: str = "balance"
    rate_column: str = "interest_rate"
    rate_low: float = 0.0
    rate_high: float = 25.0
    # Minimum load size = ceil(k * sample stddev of all load sizes); no mean term.
    count_k: float = 2.5


@dataclass(frozen=True)
class FeedConfig:
    """One feed: file naming, keys, ordering and table names."""

    name: str = "LOAN_MONTHLY"
    # The month sits in the file name as LOAN_MONTHLY_yyyyMM.csv.gz.
    file_month_pattern: str = r"LOAN_MONTHLY_(\d{6})\.csv\.gz"
    entity_key: str = "loan_id"
    business_key: str = "loan_id_reporting_month"
    update_column: str = "updated_at"
    state_column: str = "state"
    error_limit: int = 1
    tables: TableNames = field(default_factory=TableNames)
    rules: QualityRules = field(default_factory=QualityRules)
    payload_columns: tuple[str, ...] = LOAN_PAYLOAD_COLUMNS

    @property
    def bronze_columns(self) -> tuple[str, ...]:
        return LINEAGE_COLUMNS + tuple(self.payload_columns)


LOAN_FEED = FeedConfig()


def payload_name(contract_column: str) -> str:
    """Bronze name of a contract column: non-identifier characters collapse to one underscore."""
    out = []
    prev_sep = False
    for ch in contract_column.strip():
        if ch.isalnum() or ch == "_":
            out.append(ch)
            prev_sep = False
        elif not prev_sep:
            out.append("_")
            prev_sep = True
    return "".join(out).strip("_")
