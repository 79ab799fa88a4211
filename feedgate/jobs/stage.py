"""Jobs over the stage: listing, discovery, parsing and the schema contract check.

The stage text is read as lines ``(file_name, line_number, line)``; here it
comes from the feed's ``inbound_lines`` table, which stores every staged file
that way. ``feedgate.sources.stage.read_stage_lines`` produces the same shape
from the files themselves.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.config import LOAN_FEED
from feedgate.functions.keys import file_month as file_month_expr
from feedgate.functions.keys import file_unique_key as file_key_expr
from feedgate.functions.keys import record_unique_key as record_key_expr
from feedgate.jobs.common import contract_of, latest_activity, open_store, ts_literal
from feedgate.operators import contract as contract_ops
from feedgate.operators import discovery
from feedgate.operators.load import lineage_columns as lineage_expr
from feedgate.sources import delimited
from feedgate.sources.tables import contract_scan as scan_contract

T = LOAN_FEED.tables


def stage_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged files and their sizes."""
    return discovery.stage_listing(open_store(spark, tables_dir).read(T.stage))


def new_files(spark: SparkSession, tables_dir: str, against: str = "gold") -> DataFrame:
    """Staged files not yet in the target (or, with ``against='ledger'``, not yet loaded)."""
    store = open_store(spark, tables_dir)
    return discovery.new_files(store.read(T.stage), store.read(T.gold), store.read(T.ledger), against)


def file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and sorted list of the files a run will examine."""
    return discovery.file_manifest(new_files(spark, tables_dir))


def skip_loaded_files(spark: SparkSession, tables_dir: str, loaded_by: str = "ledger") -> DataFrame:
    """New files marked LOAD_SKIPPED when loaded before, else TO_LOAD."""
    store = open_store(spark, tables_dir)
    files = discovery.new_files(store.read(T.stage), store.read(T.gold))
    return discovery.skip_loaded_files(files, store.read(T.ledger), store.read(T.bronze), loaded_by)


def previous_month_files(spark: SparkSession, tables_dir: str, as_of_date: datetime | None = None) -> DataFrame:
    """Staged files of the calendar month before ``as_of_date`` (default: the latest recorded activity)."""
    store = open_store(spark, tables_dir)
    when = as_of_date or latest_activity(store)
    as_of = F.lit(when.strftime("%Y-%m-%d")).cast("date")
    return discovery.previous_month_files(store.read(T.stage), as_of, LOAN_FEED.file_month_pattern)


def stage_backlog(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Unmerged staged files: days waiting and the last load attempt (default instant: latest activity)."""
    store = open_store(spark, tables_dir)
    when = ts_literal(as_of or latest_activity(store))
    stage = store.read(T.stage)
    files = discovery.new_files(stage, store.read(T.gold))
    return discovery.stage_backlog(files, stage, store.read(T.ledger), when)


def file_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staged file's month from its name, NULL when the name does not follow the pattern."""
    stage = open_store(spark, tables_dir).read(T.stage)
    return stage.select("file_name", file_month_expr(F.col("file_name"), LOAN_FEED.file_month_pattern).alias("file_month"))


def file_unique_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load key of each (load time, file name) in bronze, recomputed."""
    bronze = open_store(spark, tables_dir).read(T.bronze)
    loads = bronze.select("loaded_at", "file_name").distinct()
    return loads.withColumn("file_unique_key", file_key_expr(F.col("loaded_at"), F.col("file_name")))


def record_unique_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The record key of each (load time, file name, row number) in bronze, recomputed."""
    bronze = open_store(spark, tables_dir).read(T.bronze)
    rows = bronze.select("loaded_at", "file_name", "file_row_number").distinct()
    key = record_key_expr(F.col("loaded_at"), F.col("file_name"), F.col("file_row_number"))
    return rows.withColumn("file_record_unique_key", key)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return open_store(spark, tables_dir).read(T.lines)


def file_row_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each data line's 1-based position among its file's data lines."""
    rows = delimited.numbered_data_lines(_lines(spark, tables_dir))
    return rows.select("file_name", "line_number", "file_row_number")


def lineage_columns(spark: SparkSession, tables_dir: str, loaded_at: datetime | None = None) -> DataFrame:
    """Every data line tagged with its file name and one load time (default: latest activity)."""
    store = open_store(spark, tables_dir)
    when = ts_literal(loaded_at or latest_activity(store))
    return lineage_expr(store.read(T.lines), when)


def delimited_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged data lines as the contract's nine text columns, with a malformed flag."""
    store = open_store(spark, tables_dir)
    contract = contract_of(store)
    rows = delimited.delimited_rows(store.read(T.lines), contract.payload_names)
    return rows.drop("line_number")


def infer_file_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staged file's own columns: name, position and inferred type."""
    return contract_ops.infer_file_schemas(_lines(spark, tables_dir))


def contract_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The contract's columns in position order."""
    return scan_contract(open_store(spark, tables_dir).read(T.contract))


def contract_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load layout: field position bound to each contract column, loaded as text."""
    return contract_ops.contract_projection(open_store(spark, tables_dir).read(T.contract))


def _diff(spark: SparkSession, tables_dir: str, widen: bool = False) -> tuple[DataFrame, DataFrame, object]:
    store = open_store(spark, tables_dir)
    contract = contract_of(store)
    lines = store.read(T.lines)
    inferred = contract_ops.infer_file_schemas(lines)
    return contract_ops.schema_diff(inferred, contract, widen), lines, (inferred, contract, store)


def normalize_type_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct type labels of the staged files and the contract, with their display form."""
    store = open_store(spark, tables_dir)
    inferred = contract_ops.infer_file_schemas(store.read(T.lines))
    return contract_ops.type_labels(inferred, store.read(T.contract))


def schema_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns found in a staged file or the contract but not both (raw type labels)."""
    return _diff(spark, tables_dir)[0]


def schema_diff_widened(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema comparison that ignores number precision."""
    return _diff(spark, tables_dir, widen=True)[0]


def schema_accepted_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged files with a header and no schema mismatch."""
    store = open_store(spark, tables_dir)
    inferred = contract_ops.infer_file_schemas(store.read(T.lines))
    return contract_ops.accepted_from_inferred(inferred, contract_of(store))


def column_order_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of otherwise matching files that sit at another position than the contract's."""
    diff, _, (inferred, contract, _) = _diff(spark, tables_dir)
    return contract_ops.column_order_check(inferred, diff, contract)


def combine_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file mismatch lists concatenated into one list for the run, duplicates kept."""
    diff = _diff(spark, tables_dir)[0]
    return contract_ops.combine_mismatches(contract_ops.mismatch_lists(diff))


def mismatch_report_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's mismatches as a JSON text for the run report."""
    return contract_ops.mismatch_report_json(_diff(spark, tables_dir)[0])


def schema_gate_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the run continues, continues with a warning, or stops after the schema check."""
    store = open_store(spark, tables_dir)
    files = discovery.new_files(store.read(T.stage), store.read(T.gold))
    inferred = contract_ops.infer_file_schemas(store.read(T.lines).join(files, "file_name", "left_semi"))
    return contract_ops.schema_gate_outcome(files, contract_ops.accepted_from_inferred(inferred, contract_of(store)))


STAGE_LISTING_SQL = "SELECT DISTINCT file_name, size_bytes FROM stage_files"

NEW_FILES_SQL = """
SELECT file_name FROM stage_files
WHERE file_name NOT IN (SELECT file_name FROM target_loan_monthly)
"""

FILE_MANIFEST_SQL = f"""
SELECT count(*) AS n_files,
       coalesce(string_agg(file_name, ', ' ORDER BY file_name), '') AS file_list
FROM ({NEW_FILES_SQL})
"""

SKIP_LOADED_FILES_SQL = f"""
SELECT file_name,
       CASE WHEN file_name IN (SELECT file_name FROM load_history WHERE status = 'LOADED')
            THEN 'LOAD_SKIPPED' ELSE 'TO_LOAD' END AS status
FROM ({NEW_FILES_SQL})
"""

FILE_MONTH_SQL = r"""
SELECT file_name,
       CASE WHEN regexp_matches(regexp_extract(file_name, 'LOAN_MONTHLY_(\d{6})\.csv\.gz', 1), '^\d{4}(0[1-9]|1[0-2])$')
            THEN substr(regexp_extract(file_name, 'LOAN_MONTHLY_(\d{6})\.csv\.gz', 1), 1, 4) || '-' ||
                 substr(regexp_extract(file_name, 'LOAN_MONTHLY_(\d{6})\.csv\.gz', 1), 5, 2)
       END AS file_month
FROM stage_files
"""

_UTC_TEXT = "strftime(timezone('UTC', loaded_at), '%Y-%m-%d %H:%M:%S.%f')"

FILE_UNIQUE_KEY_SQL = f"""
SELECT loaded_at, file_name, md5({_UTC_TEXT} || file_name) AS file_unique_key
FROM (SELECT DISTINCT loaded_at, file_name FROM raw_loan_monthly)
"""

RECORD_UNIQUE_KEY_SQL = f"""
SELECT loaded_at, file_name, file_row_number,
       md5({_UTC_TEXT} || file_name || CAST(file_row_number AS VARCHAR)) AS file_record_unique_key
FROM (SELECT DISTINCT loaded_at, file_name, file_row_number FROM raw_loan_monthly)
"""

FILE_ROW_NUMBER_SQL = """
SELECT file_name, line_number,
       row_number() OVER (PARTITION BY file_name ORDER BY line_number) AS file_row_number
FROM inbound_lines
WHERE line_number > 1 AND regexp_replace(line, '\\r$', '') <> ''
"""

CONTRACT_SCAN_SQL = "SELECT order_id, type, column_name FROM file_schema_contract ORDER BY order_id"

CONTRACT_PROJECTION_SQL = """
SELECT CAST(order_id + 1 AS INTEGER) AS field_position, column_name, type AS declared_type, 'string' AS load_type
FROM file_schema_contract
"""

# DuckDB SQL of the parser-based jobs. A line is split on "|" into raw fields
# (a double-quoted run may hold "|" and doubled quotes); a raw field's value
# drops the enclosing quotes, reads "" as " and is NULL when empty.
_TEXT_SQL = r"regexp_replace(line, '\r$', '')"
_FIELDS_RE_SQL = r"""'\|("(?:[^"]|"")*"|[^|]*)'"""
_QUOTED_RE_SQL = r"""'^"(?:[^"]|"")*"$'"""


def _fields_sql(text: str) -> str:
    return "regexp_extract_all('|' || " + text + ", " + _FIELDS_RE_SQL + ", 1)"


def _value_sql(raw: str) -> str:
    return ("NULLIF(CASE WHEN regexp_matches(" + raw + ", " + _QUOTED_RE_SQL + ") THEN replace(" + raw
            + "[2:-2], '\"\"', '\"') ELSE " + raw + " END, '')")


_DISPLAY_SQL = r"""CASE WHEN regexp_matches(%s, '^NUMBER\(\d+, \d+\)$')
    THEN 'NUMBER(38, ' || regexp_extract(%s, '^NUMBER\(\d+, (\d+)\)$', 1) || ')' ELSE %s END"""


def _display_sql(col: str) -> str:
    return _DISPLAY_SQL % (col, col, col)


LINES_CTE_SQL = (
    "lines AS (SELECT file_name, line_number, " + _TEXT_SQL + " AS text FROM inbound_lines),\n"
    "data AS (SELECT * FROM lines WHERE line_number > 1 AND text <> ''),\n"
    "numbered AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_number) AS file_row_number "
    "FROM data),\n"
    "parsed AS (SELECT *, " + _fields_sql("text") + " AS raw FROM numbered),\n"
    "headers AS (SELECT file_name, list_transform(" + _fields_sql("text") + ", lambda t: " + _value_sql("t")
    + ") AS header FROM lines WHERE line_number = 1)"
)

_PAYLOAD = ["reporting_month", "loan_id", "servicer_name", "balance", "interest_rate", "state", "updated_at",
            "loan_id_reporting_month", "testing_note"]

DELIMITED_SCAN_SQL = (
    "WITH " + LINES_CTE_SQL + "\nSELECT file_name, file_row_number, "
    + ", ".join(_value_sql(f"raw[{i + 1}]") + f" AS {name}" for i, name in enumerate(_PAYLOAD))
    + ", len(raw) <> 9 AS malformed FROM parsed"
)

_ISO_RE_SQL = r"'^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$'"

INFERRED_CTE_SQL = LINES_CTE_SQL + r""",
cols AS (
  SELECT file_name, unnest(header) AS column_name, generate_subscripts(header, 1) - 1 AS order_id FROM headers
),
vals AS (
  SELECT file_name, pos - 1 AS order_id, """ + _value_sql("t") + r""" AS v FROM (
    SELECT p.file_name, unnest(p.raw) AS t, generate_subscripts(p.raw, 1) AS pos
    FROM parsed p JOIN headers h ON p.file_name = h.file_name WHERE len(p.raw) = len(h.header)
  )
),
stats AS (
  SELECT file_name, order_id, count(*) AS n,
         bool_and(regexp_matches(v, '^[+-]?\d+(\.\d+)?$')) AS all_num,
         max(greatest(length(ltrim(regexp_extract(v, '^[+-]?(\d+)', 1), '0')), 1)) AS int_digits,
         max(length(regexp_extract(v, '\.(\d+)$', 1))) AS scale,
         bool_and(regexp_matches(v, """ + _ISO_RE_SQL + r""")) AS all_ts
  FROM vals WHERE v IS NOT NULL GROUP BY file_name, order_id
),
inferred AS (
  SELECT c.file_name, CAST(c.order_id AS INTEGER) AS order_id, c.column_name,
         CASE WHEN coalesce(s.n, 0) = 0 THEN 'TEXT'
              WHEN s.all_num THEN 'NUMBER(' || CAST(s.int_digits + s.scale AS VARCHAR) || ', '
                                   || CAST(s.scale AS VARCHAR) || ')'
              WHEN s.all_ts THEN 'TIMESTAMP_NTZ' ELSE 'TEXT' END AS type
  FROM cols c LEFT JOIN stats s ON c.file_name = s.file_name AND c.order_id = s.order_id
)"""

INFER_FILE_SCHEMAS_SQL = "WITH " + INFERRED_CTE_SQL + "\nSELECT * FROM inferred"


def _diff_sql(widen: bool) -> str:
    lt = _display_sql("i.type") if widen else "i.type"
    rt = _display_sql("c.type") if widen else "c.type"
    return "WITH " + INFERRED_CTE_SQL + """,
files AS (SELECT DISTINCT file_name FROM inferred),
diff AS (
  SELECT i.file_name AS inbound_file_name, i.column_name AS inbound_file_column_name,
         i.order_id AS inbound_file_order_id, """ + _display_sql("i.type") + """ AS inbound_file_datatype,
         'file_schema_contract' AS admin_file_name, CAST(NULL AS VARCHAR) AS admin_file_schema_column_name,
         CAST(NULL AS INTEGER) AS admin_file_schema_order_id, CAST(NULL AS VARCHAR) AS admin_file_schema_datatype
  FROM inferred i
  WHERE NOT EXISTS (SELECT 1 FROM file_schema_contract c WHERE c.column_name = i.column_name AND """ + rt + " = " + lt + """)
  UNION ALL
  SELECT f.file_name, NULL, NULL, NULL, 'file_schema_contract', c.column_name, c.order_id, """ + _display_sql("c.type") + """
  FROM files f, file_schema_contract c
  WHERE NOT EXISTS (SELECT 1 FROM inferred i
                    WHERE i.file_name = f.file_name AND i.column_name = c.column_name AND """ + lt + " = " + rt + """)
)"""


SCHEMA_DIFF_SQL = _diff_sql(False) + "\nSELECT * FROM diff"
SCHEMA_DIFF_WIDENED_SQL = _diff_sql(True) + "\nSELECT * FROM diff"
COMBINE_MISMATCHES_SQL = SCHEMA_DIFF_SQL
SCHEMA_ACCEPTED_FILES_SQL = (
    _diff_sql(False) + "\nSELECT file_name FROM headers WHERE file_name NOT IN (SELECT inbound_file_name FROM diff)"
)
COLUMN_ORDER_CHECK_SQL = _diff_sql(False) + """
SELECT i.file_name, i.column_name, i.order_id AS file_order_id, c.order_id AS contract_order_id
FROM inferred i JOIN file_schema_contract c ON i.column_name = c.column_name
WHERE i.file_name NOT IN (SELECT inbound_file_name FROM diff) AND i.order_id <> c.order_id"""
NORMALIZE_TYPE_LABEL_SQL = "WITH " + INFERRED_CTE_SQL + """,
labels AS (SELECT type FROM inferred UNION SELECT type FROM file_schema_contract)
SELECT type, """ + _display_sql("type") + " AS display_type FROM labels"
SCHEMA_GATE_OUTCOME_SQL = _diff_sql(False) + """,
new_files AS (SELECT file_name FROM stage_files WHERE file_name NOT IN (SELECT file_name FROM target_loan_monthly)),
judged AS (
  SELECT n.file_name,
         n.file_name IN (SELECT inbound_file_name FROM diff) OR n.file_name NOT IN (SELECT file_name FROM headers)
           AS failed
  FROM new_files n
)
SELECT count(*) AS n_files, count(*) FILTER (WHERE failed) AS n_failed,
       CASE WHEN count(*) = 0 THEN 'NO_FILES' WHEN count(*) FILTER (WHERE failed) = 0 THEN 'ALL_PASSED'
            WHEN count(*) FILTER (WHERE failed) < count(*) THEN 'SOME_FAILED' ELSE 'ALL_FAILED' END AS outcome
FROM judged"""

LATEST_ACTIVITY_SQL = """(SELECT date_trunc('second', max(t)) + INTERVAL 1 SECOND FROM (
  SELECT max(last_modified) AS t FROM stage_files UNION ALL SELECT max(loaded_at) FROM load_history
  UNION ALL SELECT max(event_time) FROM audit_events UNION ALL SELECT max(loaded_at) FROM raw_loan_monthly))"""

LINEAGE_COLUMNS_SQL = ("WITH " + LINES_CTE_SQL + "\nSELECT file_name, line_number, " + LATEST_ACTIVITY_SQL
                       + " AS loaded_at FROM data")

PREVIOUS_MONTH_FILES_SQL = r"""
WITH months AS (
  SELECT file_name,
         CASE WHEN regexp_matches(regexp_extract(file_name, 'LOAN_MONTHLY_(\d{6})\.csv\.gz', 1), '^\d{4}(0[1-9]|1[0-2])$')
              THEN substr(regexp_extract(file_name, 'LOAN_MONTHLY_(\d{6})\.csv\.gz', 1), 1, 4) || '-' ||
                   substr(regexp_extract(file_name, 'LOAN_MONTHLY_(\d{6})\.csv\.gz', 1), 5, 2) END AS file_month
  FROM stage_files
)
SELECT file_name, file_month FROM months
WHERE file_month = strftime(date_trunc('month', timezone('UTC', """ + LATEST_ACTIVITY_SQL + r""")) - INTERVAL 1 MONTH,
                            '%Y-%m')
"""

STAGE_BACKLOG_SQL = """
WITH t AS (SELECT """ + LATEST_ACTIVITY_SQL + """ AS now),
files AS (SELECT file_name, last_modified FROM stage_files
          WHERE file_name NOT IN (SELECT file_name FROM target_loan_monthly)),
attempts AS (SELECT DISTINCT file_name, run_id, loaded_at, status FROM load_history),
ranked AS (
  SELECT file_name, status, row_number() OVER (
    PARTITION BY file_name ORDER BY loaded_at DESC,
      CASE status WHEN 'LOADED' THEN 3 WHEN 'LOAD_FAILED' THEN 2 WHEN 'LOAD_SKIPPED' THEN 1 ELSE 0 END DESC,
      status DESC) AS rn
  FROM attempts
),
counts AS (SELECT file_name, count(DISTINCT (run_id, loaded_at)) AS attempts FROM attempts GROUP BY file_name)
SELECT f.file_name, f.last_modified,
       CAST(floor((epoch_us((SELECT now FROM t)) - epoch_us(f.last_modified)) / 86400000000) AS BIGINT)
         AS days_waiting,
       r.status AS last_status, coalesce(c.attempts, 0) AS attempts
FROM files f LEFT JOIN ranked r ON r.file_name = f.file_name AND r.rn = 1
LEFT JOIN counts c ON c.file_name = f.file_name
"""
