"""Jobs that publish and inspect the clean view and the target.

Rows tied on the update time are resolved by load time, file name, row number
and record key, all descending; the SQL below uses the same order so that it
states exactly the rows these jobs return.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from feedgate.config import LOAN_FEED
from feedgate.jobs.common import after_last_load, open_store, ts_literal
from feedgate.jobs.quality import BAD_ROW_PREDICATE_SQL, BRONZE_COLUMNS_SQL
from feedgate.operators import audit as audit_ops
from feedgate.operators import loan_ids, silver, view_changes


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    return open_store(spark, tables_dir).read(LOAN_FEED.tables.bronze)


def silver_clean_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current clean record for each loan."""
    return silver.silver_clean_view(_bronze(spark, tables_dir), LOAN_FEED)


def silver_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean view in presentation order (servicer, loan, latest update first)."""
    return silver.silver_ordered(silver.silver_clean_view(_bronze(spark, tables_dir), LOAN_FEED))


def latest_record_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each loan's latest bronze row by update time as text, no gates."""
    return silver.latest_record_per_key(_bronze(spark, tables_dir), LOAN_FEED.entity_key, LOAN_FEED.update_column)


def normalize_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct bronze state value with its tidied form."""
    return silver.state_mapping(_bronze(spark, tables_dir), LOAN_FEED.state_column)


def latest_record_by_instant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean view ordering each loan's updates by the instant they denote."""
    return silver.latest_record_by_instant(_bronze(spark, tables_dir), LOAN_FEED)


def row_scope_quality_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean view that drops only bad rows, not their whole load."""
    return silver.silver_clean_view(_bronze(spark, tables_dir), LOAN_FEED, scope="row")


def silver_fallback_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans whose newest raw row sits in a rejected load."""
    bronze = _bronze(spark, tables_dir)
    return silver.silver_fallback_loans(bronze, silver.silver_clean_view(bronze, LOAN_FEED))


def gold_current_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each loan's current row in the insert-only target."""
    gold = open_store(spark, tables_dir).read(LOAN_FEED.tables.gold)
    return silver.gold_current_snapshot(gold, LOAN_FEED.entity_key, LOAN_FEED.update_column)


def silver_as_of(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    """The clean view as it stood at ``as_of``.

    By default, the start of the most recently started run in the audit trail:
    the view as that run saw it.
    """
    store = open_store(spark, tables_dir)
    bronze = store.read(LOAN_FEED.tables.bronze)
    if as_of is None:
        start = audit_ops.latest_audit_run(store.read(LOAN_FEED.tables.audit)).select("start_time")
        cutoff = start.scalar()
    else:
        cutoff = ts_literal(as_of)
    return silver.silver_as_of(bronze, cutoff, LOAN_FEED)


def clean_view_changes(spark: SparkSession, tables_dir: str, since: datetime | None = None) -> DataFrame:
    """What the loads from ``since`` on changed in the clean view; by default, those of the latest month (UTC)."""
    bronze = _bronze(spark, tables_dir)
    if since is None:
        latest = after_last_load(bronze, seconds=0).astimezone(timezone.utc)
        since = latest.replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    return view_changes.clean_view_changes(bronze, ts_literal(since), LOAN_FEED)


def loan_id_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every spelling of a loan's id mapped to one id, written as a table."""
    store = open_store(spark, tables_dir, "loan-ids")
    bronze = store.read(LOAN_FEED.tables.bronze)
    found = loan_ids.loan_id_map(bronze, silver.silver_clean_view(bronze, LOAN_FEED))
    return store.read_append(store.append(LOAN_FEED.tables.loan_ids, found))


_TIE_BREAK_SQL = "loaded_at DESC, file_name DESC, file_row_number DESC, file_record_unique_key DESC"
_STATE_SQL = """CASE WHEN state = 'GUAM' THEN 'GU' WHEN state = 'OHIO' THEN 'OH' WHEN state = 'D.C.' THEN 'DC'
            WHEN starts_with(state, 'NEW ') THEN 'N' || substr(state, 5, 1) ELSE state END"""
_SILVER_COLUMNS_SQL = BRONZE_COLUMNS_SQL.replace(" state,", f" {_STATE_SQL} AS state,")


def _accepted_rows_sql(scope: str = "load", source: str = "raw_loan_monthly") -> str:
    count_gate = f"""
    per_load AS (SELECT file_unique_key, count(*) AS n FROM {source} GROUP BY file_unique_key),
    passing AS (
      SELECT file_unique_key FROM per_load
      WHERE n >= CAST(ceil(2.5 * (SELECT stddev_samp(n) FROM per_load)) AS BIGINT)
    )"""
    if scope == "load":
        return f"""WITH {count_gate},
    bad AS (SELECT DISTINCT file_unique_key FROM {source} WHERE {BAD_ROW_PREDICATE_SQL}),
    accepted AS (
      SELECT * FROM {source}
      WHERE file_unique_key IN (SELECT file_unique_key FROM passing)
        AND file_unique_key NOT IN (SELECT file_unique_key FROM bad)
    )"""
    return f"""WITH {count_gate},
    accepted AS (
      SELECT * FROM {source}
      WHERE file_unique_key IN (SELECT file_unique_key FROM passing) AND NOT {BAD_ROW_PREDICATE_SQL}
    )"""


def _silver_sql(scope: str = "load", source: str = "raw_loan_monthly") -> str:
    return f"""{_accepted_rows_sql(scope, source)}
SELECT {_SILVER_COLUMNS_SQL} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY loan_id ORDER BY updated_at IS NULL DESC, updated_at DESC, {_TIE_BREAK_SQL}) AS rn
  FROM accepted
) WHERE rn = 1"""


SILVER_CLEAN_VIEW_SQL = _silver_sql("load")
ROW_SCOPE_QUALITY_FILTER_SQL = _silver_sql("row")
SILVER_ORDERED_SQL = (
    f"SELECT * FROM ({SILVER_CLEAN_VIEW_SQL}) "
    "ORDER BY servicer_name ASC NULLS LAST, loan_id ASC, updated_at DESC NULLS FIRST"
)

LATEST_RECORD_PER_KEY_SQL = f"""
SELECT {BRONZE_COLUMNS_SQL} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY loan_id ORDER BY updated_at IS NULL DESC, updated_at DESC, {_TIE_BREAK_SQL}) AS rn
  FROM raw_loan_monthly
) WHERE rn = 1
"""

NORMALIZE_STATE_SQL = f"SELECT state, {_STATE_SQL} AS state_out FROM (SELECT DISTINCT state FROM raw_loan_monthly)"

GOLD_CURRENT_SNAPSHOT_SQL = f"""
SELECT {BRONZE_COLUMNS_SQL} FROM (
  SELECT *, row_number() OVER (
    PARTITION BY loan_id ORDER BY updated_at IS NULL DESC, updated_at DESC, {_TIE_BREAK_SQL}) AS rn
  FROM target_loan_monthly WHERE loan_id IS NOT NULL
) WHERE rn = 1
"""

SILVER_FALLBACK_LOANS_SQL = f"""
WITH silver AS ({SILVER_CLEAN_VIEW_SQL}),
raw AS (
  SELECT loan_id, bool_or(updated_at IS NULL) AS has_null, max(updated_at) AS max_text
  FROM raw_loan_monthly WHERE loan_id IS NOT NULL GROUP BY loan_id
)
SELECT r.loan_id,
       CASE WHEN r.has_null THEN NULL ELSE r.max_text END AS raw_latest_updated_at,
       s.updated_at AS silver_updated_at,
       s.loan_id IS NOT NULL AS in_silver
FROM raw r LEFT JOIN silver s ON r.loan_id = s.loan_id
WHERE s.loan_id IS NULL
   OR (NOT r.has_null AND s.updated_at IS NOT NULL AND s.updated_at < r.max_text)
   OR (r.has_null AND s.updated_at IS NOT NULL)
"""

_ISO_SQL = r"'^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$'"
_INSTANT_SQL = f"""CASE WHEN regexp_matches(updated_at, {_ISO_SQL}) THEN
      TRY_CAST(CASE WHEN regexp_matches(updated_at, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN updated_at
                    ELSE updated_at || 'Z' END AS TIMESTAMPTZ) END"""
LATEST_RECORD_BY_INSTANT_SQL = f"""{_accepted_rows_sql("load")},
    timed AS (SELECT *, {_INSTANT_SQL} AS updated_at_utc FROM accepted)
SELECT {_SILVER_COLUMNS_SQL}, updated_at_utc FROM (
  SELECT *, row_number() OVER (
    PARTITION BY loan_id
    ORDER BY CASE WHEN updated_at IS NULL THEN 2 WHEN updated_at_utc IS NULL THEN 0 ELSE 1 END DESC,
             updated_at_utc DESC, updated_at DESC, {_TIE_BREAK_SQL}) AS rn
  FROM timed
) WHERE rn = 1
"""

SILVER_AS_OF_SQL = f"""WITH cutoff AS (
  SELECT max(start_time) AS t FROM (SELECT run_id, min(event_time) AS start_time FROM audit_events GROUP BY run_id)
), bronze_then AS (SELECT * FROM raw_loan_monthly WHERE loaded_at <= (SELECT t FROM cutoff))
{_silver_sql("load", "bronze_then").replace("WITH ", ", ", 1)}"""

_PAYLOAD_SQL = BRONZE_COLUMNS_SQL.split("file_record_unique_key, ")[1]
CLEAN_VIEW_CHANGES_SQL = f"""
WITH cutoff AS (SELECT date_trunc('month', timezone('UTC', max(loaded_at))) AS t FROM raw_loan_monthly),
bronze_then AS (SELECT * FROM raw_loan_monthly WHERE timezone('UTC', loaded_at) < (SELECT t FROM cutoff)),
old AS (SELECT *, ({_PAYLOAD_SQL}) AS payload FROM ({_silver_sql("load", "bronze_then")})),
new AS (SELECT *, ({_PAYLOAD_SQL}) AS payload FROM ({_silver_sql("load")}))
SELECT coalesce(old.loan_id, new.loan_id) AS loan_id,
       CASE WHEN old.loan_id IS NULL THEN 'ADDED' WHEN new.loan_id IS NULL THEN 'REMOVED' ELSE 'CHANGED' END AS change,
       CASE WHEN timezone('UTC', new.loaded_at) >= (SELECT t FROM cutoff) THEN 'NEW_LOAD' ELSE 'OLD_VERDICT' END AS cause,
       old.file_name AS file_before, new.file_name AS file_after, old.balance AS balance_before, new.balance AS balance_after
FROM old FULL JOIN new ON old.loan_id = new.loan_id
WHERE old.loan_id IS NULL OR new.loan_id IS NULL OR old.payload IS DISTINCT FROM new.payload
"""

LOAN_ID_MAP_SQL = f"""
WITH counts AS (
  SELECT loan_id, count(DISTINCT file_record_unique_key) AS n_rows,
         translate(trim(loan_id, E' \t\r\n'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS loan
  FROM raw_loan_monthly WHERE loan_id IS NOT NULL GROUP BY loan_id
), shown AS (
  SELECT c.loan, s.loan_id, row_number() OVER (
    PARTITION BY c.loan ORDER BY s.updated_at IS NULL DESC, s.updated_at DESC, s.loan_id DESC) AS place
  FROM ({SILVER_CLEAN_VIEW_SQL}) s JOIN counts c ON c.loan_id = s.loan_id
)
SELECT c.loan_id, first_value(c.loan_id) OVER (PARTITION BY c.loan ORDER BY c.n_rows DESC, c.loan_id) AS main_loan_id,
       c.n_rows, count(*) OVER (PARTITION BY c.loan) AS n_spellings, coalesce(s.place > 1, false) AS superseded
FROM counts c LEFT JOIN shown s ON s.loan_id = c.loan_id
"""

__all__ = [
    "clean_view_changes",
    "gold_current_snapshot",
    "latest_record_by_instant",
    "latest_record_per_key",
    "loan_id_map",
    "normalize_state",
    "row_scope_quality_filter",
    "silver_as_of",
    "silver_clean_view",
    "silver_fallback_loans",
    "silver_ordered",
]
