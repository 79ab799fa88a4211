"""Builders for small test inputs: bronze rows, staged lines and table folders.

Every loan, servicer and file in these tests is made up for the test.
"""

from __future__ import annotations

import gzip
import os
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from feedgate.config import BRONZE_COLUMNS

BRONZE_DDL = (
    "loaded_at timestamp, file_name string, file_month string, file_unique_key string, "
    "file_row_number bigint, file_record_unique_key string, reporting_month string, loan_id string, "
    "servicer_name string, balance string, interest_rate string, state string, updated_at string, "
    "loan_id_reporting_month string, testing_note string"
)
LINES_DDL = "file_name string, line_number bigint, line string"
CONTRACT_ROWS = [
    (0, "TEXT", "reporting_month"),
    (1, "TEXT", "loan_id"),
    (2, "TEXT", "servicer_name"),
    (3, "NUMBER(8, 2)", "balance"),
    (4, "TEXT", "interest_rate"),
    (5, "TEXT", "state"),
    (6, "TIMESTAMP_NTZ", "updated_at"),
    (7, "TEXT", "loan_id + reporting_month"),
    (8, "TEXT", "testing_note"),
]
HEADER = '"' + '"|"'.join(name for _, _, name in CONTRACT_ROWS) + '"'


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def bronze_row(load: str, row: int, loan: str | None, updated: str | None, *, month: str = "2026-01",
               balance: str | None = "100.00", rate: str | None = "4.50%", state: str | None = "AK",
               reporting: str | None = "2026-01", servicer: str | None = "SERV A", note: str | None = None,
               loaded_at: datetime | None = None, file_name: str | None = None,
               business_key: str | None = "auto") -> tuple:
    """One bronze row; the load id stands in for the load key and the file name."""
    key = (loan or "") + (reporting or "") if business_key == "auto" else business_key
    if business_key == "auto" and (loan is None or reporting is None):
        key = None
    return (
        loaded_at or utc(2026, 2, 1),
        file_name or f"monthly/SVC/LOAN_MONTHLY_{(month or 'x').replace('-', '')}.csv.gz",
        month,
        load,
        row,
        f"{load}-{row}",
        reporting,
        loan,
        servicer,
        balance,
        rate,
        state,
        updated,
        key,
        note,
    )


def bronze(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, BRONZE_DDL).select(*BRONZE_COLUMNS)


def lines_of(files: dict[str, list[str]]) -> list[tuple]:
    """Rows of a lines table: each file's lines numbered from 1."""
    out = []
    for name, lines in files.items():
        for i, line in enumerate(lines, start=1):
            out.append((name, i, line))
    return out


def lines_frame(spark: SparkSession, files: dict[str, list[str]]) -> DataFrame:
    return spark.createDataFrame(lines_of(files), LINES_DDL)


def contract_frame(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(CONTRACT_ROWS, "order_id int, type string, column_name string")


def write_table(df: DataFrame, folder: Path, name: str) -> None:
    df.coalesce(1).write.mode("overwrite").parquet(str(folder / f"{name}.parquet"))


def write_stage(folder: Path, files: dict[str, list[str]], compress: bool = True) -> None:
    """Write staged files as a delivery would: lines joined by line feeds, optionally gzip."""
    for name, lines in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        data = "\n".join(lines).encode("utf-8")
        if compress:
            with gzip.open(path, "wb") as fh:
                fh.write(data)
        else:
            path.write_bytes(data)
        os.utime(path, None)


def ordered(rows) -> list[tuple]:
    """Rows as tuples in a total order that tolerates NULLs."""
    return sorted((tuple(r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))
