"""Jobs that look at deliveries from the servicer's side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.config import LOAN_FEED
from feedgate.jobs.common import contract_of, open_store
from feedgate.jobs.quality import BAD_ROW_PREDICATE_SQL, LOAD_QUALITY_SUMMARY_SQL
from feedgate.jobs.stage import SCHEMA_DIFF_SQL
from feedgate.operators import deliveries

T = LOAN_FEED.tables


def delivery_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every column of every monthly delivery against the servicer's previous month."""
    return deliveries.delivery_profile(open_store(spark, tables_dir).read(T.bronze))


def servicer_follow_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What keeps each servicer's files out of gold, written as one list per servicer folder."""
    store = open_store(spark, tables_dir, "follow-up")
    found = deliveries.servicer_follow_up(
        store.read(T.stage), store.read(T.lines), store.read(T.bronze), store.read(T.gold), contract_of(store), LOAN_FEED)
    path = f"{store.append_root(T.follow_up)}/lists"
    # The folder stays a column of its own: as part of a path, an empty one would be read back as NULL.
    found.withColumn("list", F.col("folder")).repartition("list").write.partitionBy("list").parquet(path)
    return spark.read.schema(found.schema).parquet(path).select(*found.columns)


_COLUMNS = ("reporting_month", "loan_id", "servicer_name", "balance", "interest_rate", "state", "updated_at",
            "loan_id_reporting_month", "testing_note")
_FOLDER_SQL = "regexp_replace(file_name, '(^|/)[^/]*$', '')"

DELIVERY_PROFILE_SQL = f"""
WITH latest AS (SELECT file_name, max(loaded_at) AS loaded_at FROM raw_loan_monthly GROUP BY file_name),
stored AS (
  SELECT DISTINCT ON (file_record_unique_key) *, {_FOLDER_SQL} AS folder
  FROM raw_loan_monthly SEMI JOIN latest USING (file_name, loaded_at) WHERE file_month IS NOT NULL
),
cells AS ({" UNION ALL ".join(f"SELECT folder, file_month, '{c}' AS column_name, {c} AS value FROM stored" for c in _COLUMNS)}),
months AS (
  SELECT folder, file_month, lag(file_month) OVER (PARTITION BY folder ORDER BY file_month) AS previous_month
  FROM (SELECT DISTINCT folder, file_month FROM stored)
),
sets AS (
  SELECT folder, file_month, column_name, count(*) AS n_rows, count(*) - count(value) AS n_nulls,
         coalesce(list(DISTINCT value) FILTER (WHERE value IS NOT NULL), []) AS vals,
         count(*) FILTER (WHERE regexp_matches(replace(value, '%', ''), '^\\s*[+-]?\\d+(\\.\\d+)?\\s*$')) AS n_numeric
  FROM cells GROUP BY ALL
)
SELECT s.folder, s.file_month, s.column_name, s.n_rows, s.n_nulls, len(s.vals) AS n_distinct, s.n_numeric, m.previous_month,
       CASE WHEN p.vals IS NOT NULL THEN len(s.vals) - len(list_intersect(s.vals, p.vals)) END AS new_values,
       len(p.vals) - len(list_intersect(s.vals, p.vals)) AS lost_values
FROM sets s JOIN months m ON m.folder = s.folder AND m.file_month = s.file_month
LEFT JOIN sets p ON p.folder = s.folder AND p.file_month = m.previous_month AND p.column_name = s.column_name
"""

SERVICER_FOLLOW_UP_SQL = SCHEMA_DIFF_SQL.removesuffix("\nSELECT * FROM diff") + f""",
gates AS ({LOAD_QUALITY_SUMMARY_SQL}),
latest AS (
  SELECT file_name, arg_max(file_unique_key, (loaded_at, file_unique_key)) AS file_unique_key
  FROM raw_loan_monthly GROUP BY file_name
),
judged AS (
  SELECT l.file_name, l.file_unique_key, g.record_count, g.count_pass, g.accepted
  FROM latest l JOIN gates g ON g.file_unique_key = l.file_unique_key
  WHERE l.file_name NOT IN (SELECT file_name FROM target_loan_monthly)
),
staged AS (
  SELECT file_name FROM stage_files
  WHERE file_name NOT IN (SELECT file_name FROM target_loan_monthly)
    AND file_name NOT IN (SELECT file_name FROM judged WHERE accepted)
),
data_rows AS (
  SELECT file_name, len(raw) <> 9 AS malformed, row_number() OVER (PARTITION BY file_name ORDER BY line_number) AS n FROM parsed
),
found AS (
  SELECT file_name, 'NO_HEADER' AS issue, 0 AS n_found, NULL AS first_row FROM staged
  WHERE file_name NOT IN (SELECT file_name FROM inbound_lines WHERE line_number = 1)
  UNION ALL
  SELECT inbound_file_name, 'SCHEMA_MISMATCH', count(*), NULL FROM diff
  WHERE inbound_file_name IN (SELECT file_name FROM staged) GROUP BY inbound_file_name
  UNION ALL
  SELECT file_name, 'MALFORMED_LINES', count(*), min(n) FROM data_rows
  WHERE malformed AND file_name IN (SELECT file_name FROM staged) AND file_name NOT IN (SELECT inbound_file_name FROM diff)
  GROUP BY file_name
  UNION ALL
  SELECT j.file_name, 'BAD_RECORDS', count(DISTINCT b.file_record_unique_key), min(b.file_row_number)
  FROM judged j JOIN (SELECT * FROM raw_loan_monthly WHERE {BAD_ROW_PREDICATE_SQL}) b ON b.file_unique_key = j.file_unique_key
  GROUP BY j.file_name
  UNION ALL
  SELECT file_name, 'LOW_COUNT', record_count, NULL FROM judged WHERE NOT count_pass
)
SELECT {_FOLDER_SQL} AS folder, * FROM found
"""
