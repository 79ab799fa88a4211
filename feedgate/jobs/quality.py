"""Jobs over bronze: the raw history and its quality gates.

Each job takes the Spark session and the folder holding the feed's tables.
The ``*_SQL`` constants state the same results in DuckDB SQL over those
tables, registered as views under their names; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedgate.config import LOAN_FEED
from feedgate.jobs.common import open_store
from feedgate.operators import quality
from feedgate.sources.tables import bronze_scan as scan_bronze


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return open_store(spark, tables_dir).read(LOAN_FEED.tables.bronze)


def bronze_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole bronze history as stored, nothing filtered."""
    return scan_bronze(_bronze(spark, tables_dir))


def rule_required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows missing reporting month, loan id or the business key."""
    return quality.rule_required_columns(_bronze(spark, tables_dir), LOAN_FEED.rules)


def rule_negative_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows whose balance, rounded to two places, is negative."""
    return quality.rule_negative_balance(_bronze(spark, tables_dir), LOAN_FEED.rules)


def rule_rate_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows whose rate, percent signs removed and rounded, lies outside 0..25."""
    return quality.rule_rate_range(_bronze(spark, tables_dir), LOAN_FEED.rules)


def bad_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bronze row that breaks a quality rule."""
    return quality.bad_records(_bronze(spark, tables_dir), LOAN_FEED.rules)


def rows_per_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each load, bad and repeated rows included."""
    return quality.rows_per_load(_bronze(spark, tables_dir))


def row_count_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each load with the shared minimum load size."""
    return quality.row_count_threshold(_bronze(spark, tables_dir), LOAN_FEED.rules)


def row_count_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass or Fail for each load against the shared threshold."""
    return quality.row_count_verdict(_bronze(spark, tables_dir), LOAN_FEED.rules)


def exclude_low_count_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows of loads that pass the row-count gate."""
    return quality.exclude_low_count_loads(_bronze(spark, tables_dir), LOAN_FEED.rules)


def exclude_bad_record_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows of loads that hold no bad row."""
    return quality.exclude_bad_record_loads(_bronze(spark, tables_dir), LOAN_FEED.rules)


def load_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per load: size, threshold, bad rows, verdicts and the reject reason."""
    return quality.load_gates(_bronze(spark, tables_dir), LOAN_FEED.rules)


def quarantine_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bad bronze rows with the rules each breaks, written to the quarantine table.

    The rows are appended to the quarantine table in one write and the
    written rows are returned.
    """
    store = open_store(spark, tables_dir, "quarantine")
    rows = quality.quarantine_records(store.read(LOAN_FEED.tables.bronze), LOAN_FEED.rules)
    path = store.append(LOAN_FEED.tables.quarantine, rows)
    return store.read_append(path)


# DuckDB SQL of the same results. A plain decimal is an optional sign, digits
# and an optional fraction, white space around it ignored.
_NUM = r"'^\s*[+-]?\d+(\.\d+)?\s*$'"
_BALANCE_VALUE = (
    f"CASE WHEN regexp_matches(balance, {_NUM}) "
    "THEN TRY_CAST(regexp_replace(balance, '^\\s+|\\s+$', '', 'g') AS DECIMAL(38,2)) END"
)
_RATE_TEXT = "replace(interest_rate, '%', '')"
_RATE_VALUE = (
    f"CASE WHEN regexp_matches({_RATE_TEXT}, {_NUM}) "
    f"THEN TRY_CAST(regexp_replace({_RATE_TEXT}, '^\\s+|\\s+$', '', 'g') AS DECIMAL(38,2)) END"
)
BAD_ROW_PREDICATE_SQL = f"""(
    reporting_month IS NULL OR loan_id IS NULL OR loan_id_reporting_month IS NULL
    OR (balance IS NOT NULL AND NOT regexp_matches(balance, {_NUM}))
    OR coalesce(({_BALANCE_VALUE}) < 0, false)
    OR ({_RATE_TEXT} IS NOT NULL AND NOT regexp_matches({_RATE_TEXT}, {_NUM}))
    OR coalesce(({_RATE_VALUE}) < 0 OR ({_RATE_VALUE}) > 25, false)
)"""
BRONZE_COLUMNS_SQL = (
    "loaded_at, file_name, file_month, file_unique_key, file_row_number, file_record_unique_key, "
    "reporting_month, loan_id, servicer_name, balance, interest_rate, state, updated_at, "
    "loan_id_reporting_month, testing_note"
)

BRONZE_SCAN_SQL = f"SELECT {BRONZE_COLUMNS_SQL} FROM raw_loan_monthly"

RULE_REQUIRED_COLUMNS_SQL = """
SELECT file_unique_key, file_row_number,
       reporting_month IS NULL AS null_reporting_month,
       loan_id IS NULL AS null_loan_id,
       loan_id_reporting_month IS NULL AS null_business_key
FROM raw_loan_monthly
WHERE reporting_month IS NULL OR loan_id IS NULL OR loan_id_reporting_month IS NULL
"""

RULE_NEGATIVE_BALANCE_SQL = f"""
SELECT * FROM (
  SELECT file_unique_key, file_row_number, balance, {_BALANCE_VALUE} AS balance_value FROM raw_loan_monthly
) WHERE balance_value < 0
"""

RULE_RATE_RANGE_SQL = f"""
SELECT * FROM (
  SELECT file_unique_key, file_row_number, interest_rate, {_RATE_VALUE} AS rate_value FROM raw_loan_monthly
) WHERE rate_value < 0 OR rate_value > 25
"""

BAD_RECORDS_SQL = f"SELECT {BRONZE_COLUMNS_SQL} FROM raw_loan_monthly WHERE {BAD_ROW_PREDICATE_SQL}"

ROWS_PER_LOAD_SQL = """
SELECT file_unique_key, max(file_name) AS file_name, count(*) AS record_count
FROM raw_loan_monthly GROUP BY file_unique_key
"""

ROW_COUNT_THRESHOLD_SQL = f"""
WITH loads AS ({ROWS_PER_LOAD_SQL})
SELECT file_unique_key, file_name, record_count,
       CAST(ceil(2.5 * (SELECT stddev_samp(record_count) FROM loads)) AS BIGINT) AS threshold
FROM loads
"""

ROW_COUNT_VERDICT_SQL = f"""
WITH t AS ({ROW_COUNT_THRESHOLD_SQL})
SELECT *, CASE WHEN record_count >= threshold THEN 'Pass' ELSE 'Fail' END AS file_record_count_evaluation
FROM t
"""

EXCLUDE_LOW_COUNT_LOADS_SQL = f"""
WITH v AS ({ROW_COUNT_VERDICT_SQL})
SELECT {BRONZE_COLUMNS_SQL} FROM raw_loan_monthly
WHERE file_unique_key IN (SELECT file_unique_key FROM v WHERE file_record_count_evaluation = 'Pass')
"""

EXCLUDE_BAD_RECORD_LOADS_SQL = f"""
SELECT {BRONZE_COLUMNS_SQL} FROM raw_loan_monthly
WHERE file_unique_key NOT IN (
  SELECT file_unique_key FROM raw_loan_monthly WHERE {BAD_ROW_PREDICATE_SQL}
)
"""

LOAD_QUALITY_SUMMARY_SQL = f"""
WITH per_load AS (
  SELECT file_unique_key, max(file_name) AS file_name, max(loaded_at) AS loaded_at,
         count(*) AS record_count,
         count(*) FILTER (WHERE {BAD_ROW_PREDICATE_SQL}) AS bad_rows
  FROM raw_loan_monthly GROUP BY file_unique_key
), g AS (
  SELECT *, CAST(ceil(2.5 * (SELECT stddev_samp(record_count) FROM per_load)) AS BIGINT) AS threshold
  FROM per_load
), v AS (
  SELECT *, coalesce(record_count >= threshold, false) AS count_pass FROM g
)
SELECT file_unique_key, file_name, loaded_at, record_count, threshold, bad_rows, count_pass,
       count_pass AND bad_rows = 0 AS accepted,
       CASE WHEN count_pass AND bad_rows = 0 THEN NULL
            WHEN NOT count_pass AND bad_rows > 0 THEN 'both'
            WHEN NOT count_pass THEN 'low_count'
            ELSE 'bad_records' END AS reject_reason
FROM v
"""

QUARANTINE_RECORDS_SQL = f"""
SELECT {BRONZE_COLUMNS_SQL}, list_filter([
    CASE WHEN reporting_month IS NULL THEN 'null_reporting_month' END,
    CASE WHEN loan_id IS NULL THEN 'null_loan_id' END,
    CASE WHEN loan_id_reporting_month IS NULL THEN 'null_business_key' END,
    CASE WHEN balance IS NOT NULL AND NOT regexp_matches(balance, {_NUM}) THEN 'balance_not_numeric' END,
    CASE WHEN coalesce(({_BALANCE_VALUE}) < 0, false) THEN 'negative_balance' END,
    CASE WHEN {_RATE_TEXT} IS NOT NULL AND NOT regexp_matches({_RATE_TEXT}, {_NUM}) THEN 'rate_not_numeric' END,
    CASE WHEN coalesce(({_RATE_VALUE}) < 0 OR ({_RATE_VALUE}) > 25, false) THEN 'rate_out_of_range' END
  ], lambda x: x IS NOT NULL) AS reasons
FROM raw_loan_monthly WHERE {BAD_ROW_PREDICATE_SQL}
"""
