"""Jobs over the run audit trail and the monitoring views of bronze, gold and the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgate.config import LOAN_FEED
from feedgate.jobs.common import contract_of, open_store
from feedgate.operators import audit, discovery, history, monitoring, portfolio
from feedgate.sources.delimited import delimited_rows

T = LOAN_FEED.tables


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return open_store(spark, tables_dir).read(T.audit)


def audit_run_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's start, end, duration and final status from its events."""
    return audit.audit_run_state(_events(spark, tables_dir))


def audit_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's report text and exception messages, in event order."""
    return audit.audit_messages(_events(spark, tables_dir))


def latest_audit_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recently started run and its start time."""
    return audit.latest_audit_run(_events(spark, tables_dir))


def run_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs per start month and outcome, INCOMPLETE for runs without an end."""
    return audit.run_outcomes(_events(spark, tables_dir))


def loan_revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each loan's accepted revisions and what each one changed."""
    return history.loan_revision_history(open_store(spark, tables_dir).read(T.bronze))


def gold_integrity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per merged load: whether bronze still holds its rows unchanged and the gates still accept it."""
    store = open_store(spark, tables_dir)
    return history.gold_integrity_audit(store.read(T.bronze), store.read(T.gold))


def portfolio_roll_forward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month by month, how each servicer's loan balance moved from opening to closing."""
    return portfolio.portfolio_roll_forward(open_store(spark, tables_dir).read(T.bronze))


def repeated_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that bronze holds from more than one load."""
    return monitoring.repeated_loads(open_store(spark, tables_dir).read(T.bronze))


def repeated_bronze_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows stored more than once, with their copy counts."""
    return monitoring.repeated_bronze_rows(open_store(spark, tables_dir).read(T.bronze))


def duplicate_business_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business keys held by more than one bronze row."""
    return monitoring.duplicate_business_keys(open_store(spark, tables_dir).read(T.bronze), LOAN_FEED.business_key)


def row_count_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per file in bronze against rows that reached gold."""
    store = open_store(spark, tables_dir)
    return monitoring.row_count_reconciliation(store.read(T.bronze), store.read(T.gold))


def servicer_delivery_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months missing from each servicer folder's loaded history, for chasing deliveries."""
    bronze = open_store(spark, tables_dir).read(T.bronze)
    return monitoring.servicer_delivery_gaps(bronze, LOAN_FEED.file_month_pattern)


def redelivered_file_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged files already merged: how their staged rows differ from the rows loaded from them."""
    store = open_store(spark, tables_dir)
    contract = contract_of(store)
    staged = delimited_rows(store.read(T.lines), contract.payload_names)
    merged = discovery.merged_names(store.read(T.gold)).join(store.read(T.stage).select("file_name"), "file_name",
                                                               "left_semi")
    return monitoring.redelivered_file_changes(staged, store.read(T.bronze), merged)


def approx_distinct_loans_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct loans per delivered file, for completeness monitoring."""
    return monitoring.approx_distinct_loans_per_file(open_store(spark, tables_dir).read(T.bronze))


_EVENTS_ONCE = "(SELECT DISTINCT ON (run_id, seq) * FROM audit_events)"

AUDIT_RUN_STATE_SQL = f"""
WITH per_run AS (
  SELECT run_id, min(event_time) AS start_time,
         max(event_time) FILTER (WHERE step = 'end') AS end_time,
         arg_max(status, seq) AS final_status,
         bool_or(step = 'end') AS has_end
  FROM {_EVENTS_ONCE} GROUP BY run_id
), secs AS (
  SELECT *, CAST(floor((epoch_us(end_time) - epoch_us(start_time)) / 1000000) AS BIGINT) AS processing_seconds
  FROM per_run
)
SELECT run_id, start_time, end_time, processing_seconds,
       CASE WHEN processing_seconds IS NULL THEN NULL ELSE
         lpad(CAST(processing_seconds // 3600 AS VARCHAR), 2, '0') || ':' ||
         lpad(CAST((processing_seconds // 60) % 60 AS VARCHAR), 2, '0') || ':' ||
         lpad(CAST(processing_seconds % 60 AS VARCHAR), 2, '0') END AS processing_time_hhmmss,
       final_status, has_end
FROM secs
"""

AUDIT_MESSAGES_SQL = f"""
SELECT run_id,
       string_agg(coalesce(message, ''), chr(10) ORDER BY seq) AS procedure_run_report,
       string_agg(chr(10) || '--' || coalesce(message, ''), '' ORDER BY seq) FILTER (WHERE is_exception)
         AS exception_messages
FROM {_EVENTS_ONCE} GROUP BY run_id
"""

LATEST_AUDIT_RUN_SQL = """
SELECT run_id, start_time FROM (SELECT run_id, min(event_time) AS start_time FROM audit_events GROUP BY run_id)
ORDER BY start_time DESC, run_id DESC LIMIT 1
"""

RUN_OUTCOMES_SQL = f"""
WITH per_run AS (
  SELECT run_id, min(event_time) AS start_time,
         coalesce(arg_max(status, seq) FILTER (WHERE step = 'end'), 'INCOMPLETE') AS outcome
  FROM {_EVENTS_ONCE} GROUP BY run_id
)
SELECT strftime(timezone('UTC', start_time), '%Y-%m') AS month, outcome, count(*) AS n_runs
FROM per_run GROUP BY 1, 2
"""

STREAM_RUN_STATUS_SQL = f"""
SELECT run_id, count(*) AS n_events, max(seq) AS last_seq,
       arg_max(step, seq) AS last_step, arg_max(status, seq) AS last_status,
       bool_or(step = 'end') AS has_end,
       count(*) FILTER (WHERE is_exception) AS n_exceptions,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM {_EVENTS_ONCE} GROUP BY run_id
"""

REPEATED_LOADS_SQL = """
SELECT file_name, count(DISTINCT file_unique_key) AS n_loads, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at, count(*) AS rows_total
FROM raw_loan_monthly GROUP BY file_name HAVING count(DISTINCT file_unique_key) > 1
"""

REPEATED_BRONZE_ROWS_SQL = """
SELECT file_record_unique_key, file_name, file_unique_key, count(*) AS n_copies
FROM raw_loan_monthly
GROUP BY loaded_at, file_name, file_month, file_unique_key, file_row_number, file_record_unique_key,
         reporting_month, loan_id, servicer_name, balance, interest_rate, state, updated_at,
         loan_id_reporting_month, testing_note
HAVING count(*) > 1
"""

DUPLICATE_BUSINESS_KEYS_SQL = """
SELECT loan_id_reporting_month AS business_key, count(*) AS n_rows,
       count(DISTINCT file_unique_key) AS n_loads, count(DISTINCT file_name) AS n_files
FROM raw_loan_monthly WHERE loan_id_reporting_month IS NOT NULL
GROUP BY loan_id_reporting_month HAVING count(*) > 1
"""

ROW_COUNT_RECONCILIATION_SQL = """
WITH b AS (SELECT file_name, count(*) AS bronze_rows, count(DISTINCT file_unique_key) AS bronze_loads
           FROM raw_loan_monthly GROUP BY file_name),
     g AS (SELECT file_name, count(*) AS gold_rows FROM target_loan_monthly GROUP BY file_name)
SELECT coalesce(b.file_name, g.file_name) AS file_name,
       coalesce(b.bronze_rows, 0) AS bronze_rows, coalesce(b.bronze_loads, 0) AS bronze_loads,
       coalesce(g.gold_rows, 0) AS gold_rows, coalesce(g.gold_rows, 0) > 0 AS in_gold
FROM b FULL OUTER JOIN g ON b.file_name = g.file_name
"""

SERVICER_DELIVERY_GAPS_SQL = r"""
WITH months AS (
  SELECT DISTINCT regexp_extract(file_name, '^(.*)/[^/]*$', 1) AS servicer_folder,
         substr(regexp_extract(file_name, 'LOAN_MONTHLY_(\d{6})\.csv\.gz', 1), 1, 4) || '-' ||
         substr(regexp_extract(file_name, 'LOAN_MONTHLY_(\d{6})\.csv\.gz', 1), 5, 2) AS month
  FROM raw_loan_monthly
  WHERE regexp_matches(regexp_extract(file_name, 'LOAN_MONTHLY_(\d{6})\.csv\.gz', 1), '^\d{4}(0[1-9]|1[0-2])$')
), spans AS (
  SELECT servicer_folder, min(month) AS first, max(month) AS last FROM months GROUP BY servicer_folder
), expected AS (
  SELECT servicer_folder, strftime(d, '%Y-%m') AS month
  FROM spans, generate_series(CAST(first || '-01' AS DATE), CAST(last || '-01' AS DATE), INTERVAL 1 MONTH) AS g(d)
)
SELECT servicer_folder, month FROM expected
WHERE (servicer_folder, month) NOT IN (SELECT servicer_folder, month FROM months)
"""
