"""Admitting deliveries that add columns to the feed.

A header name is new when neither the contract nor bronze has it. Files that
carry new names bind their fields by header name instead of by position; old
rows hold NULL in the new columns. The list of new names is schema, not data:
it is the only thing brought to the driver, and it is bounded by the number of
distinct header names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.config import BRONZE_COLUMNS, LINEAGE_COLUMNS
from feedgate.functions.text import field_value, split_fields
from feedgate.sources.delimited import data_lines, file_headers, numbered_data_lines
from feedgate.sources.tables import Contract


class SchemaEvolutionStopped(RuntimeError):
    """Raised under policy 'stop' when a staged file adds columns; nothing is written."""


@dataclass(frozen=True)
class Evolution:
    rows: DataFrame
    new_columns: tuple[str, ...]
    added: DataFrame


def _well_formed_files(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Files whose every data line has as many fields as the header."""
    sized = data_lines(lines).select("file_name", F.size(split_fields(F.col("text"))).alias("n"))
    bad = sized.join(headers.select("file_name", F.size("header").alias("h")), "file_name").filter(
        F.col("n") != F.col("h")
    ).select("file_name").distinct()
    return headers.join(bad, "file_name", "left_anti")


def evolve_schema(
    bronze: DataFrame,
    lines: DataFrame,
    contract: Contract,
    merged_files: DataFrame,
    policy: str = "add",
) -> Evolution:
    """Bronze extended with the rows of staged files that add columns.

    Candidate files have a header with a new name, are not yet merged and have
    no malformed line. Output columns: bronze's, then each new name in order of
    first appearance (files by name, then header position). New rows carry
    ``file_name`` and ``file_row_number``; their other lineage columns are NULL.

    Names count as delivered, so ``BALANCE`` comes beside ``balance``. Spark takes
    such names for one unless ``spark.sql.caseSensitive`` is set, and then neither
    writes nor reads the rows. The setting is therefore switched on in the session
    when two columns differ in case only, and stays on for whatever reads them.
    """
    if policy not in ("add", "stop"):
        raise ValueError(f"policy must be 'add' or 'stop', got {policy!r}")
    known = set(contract.names) | set(bronze.columns)
    headers = file_headers(lines)
    candidates = _well_formed_files(lines, headers).join(merged_files.select("file_name"), "file_name", "left_anti")
    named = candidates.select("file_name", F.posexplode("header").alias("pos", "name"))
    fresh = named.filter(F.col("name").isNotNull() & ~F.col("name").isin(sorted(known)))
    firsts = fresh.groupBy("name").agg(F.min(F.struct("file_name", "pos")).alias("first"))
    ordered = firsts.orderBy(F.col("first.file_name"), F.col("first.pos")).collect()
    new_names = tuple(r["name"] for r in ordered)
    added = firsts.select(
        F.col("name").alias("column_name"),
        F.col("first.file_name").alias("first_file_name"),
        F.col("first.pos").cast("int").alias("header_position"),
    )
    if new_names and policy == "stop":
        raise SchemaEvolutionStopped(f"staged files add columns {list(new_names)}; policy is 'stop'")

    columns = [*BRONZE_COLUMNS, *new_names]
    if len({name.lower() for name in columns}) < len(columns):
        bronze.sparkSession.conf.set("spark.sql.caseSensitive", "true")

    files = fresh.select("file_name").distinct().join(headers, "file_name")
    numbered = numbered_data_lines(lines.join(files.select("file_name"), "file_name", "left_semi"))
    rows = numbered.join(files, "file_name").withColumn("_raw", split_fields(F.col("text")))

    def by_name(header_name: str):
        position = F.array_position(F.col("header"), F.lit(header_name)).cast("int") - 1
        return field_value(F.get(F.col("_raw"), position))

    payload = {c.payload_name: by_name(c.column_name) for c in contract.columns}
    new_cols = [by_name(n).alias(n) for n in new_names]
    lineage = [
        F.col(c) if c in ("file_name", "file_row_number") else F.lit(None).cast(bronze.schema[c].dataType).alias(c)
        for c in LINEAGE_COLUMNS
    ]
    new_rows = rows.select(*lineage, *[payload[c].alias(c) for c in BRONZE_COLUMNS[len(LINEAGE_COLUMNS):]], *new_cols)
    old_rows = bronze.select(*BRONZE_COLUMNS, *[F.lit(None).cast("string").alias(n) for n in new_names])
    # Both sides have their columns in this order; names that differ in case only would clash by name.
    return Evolution(old_rows.union(new_rows), new_names, added)
