"""Parsing staged lines into header columns and data rows.

Rules: line 1 of a file is its header; a trailing carriage return belongs to
the line break; lines that are then empty are skipped. Fields are split on
``|``; a field that starts with a double quote runs to its closing quote, may
contain ``|``, and ``""`` inside it stands for one quote. Enclosing quotes are
dropped and an empty field, quoted or not, is NULL. Every other value is kept
exactly as delivered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.functions.text import ISO_DATETIME, PLAIN_DECIMAL, field_value, parse_fields, split_fields, strip_line_break
from feedgate.operators.ranking import position_among_kept
from feedgate.store import shared_work_root


def clean_lines(lines: DataFrame) -> DataFrame:
    """``file_name, line_number, text`` with the line break's carriage return removed."""
    return lines.select("file_name", "line_number", strip_line_break(F.col("line")).alias("text"))


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header that are not empty: ``file_name, line_number, text``."""
    cleaned = clean_lines(lines)
    return cleaned.filter((F.col("line_number") > 1) & (F.col("text") != ""))


def numbered_data_lines(lines: DataFrame) -> DataFrame:
    """Data lines plus ``file_row_number``: 1-based rank among the file's data lines."""
    cleaned = clean_lines(lines)
    is_data = (F.col("line_number") > 1) & (F.col("text") != "")
    return position_among_kept(cleaned, "file_name", "line_number", is_data, "file_row_number")


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file with a header line: ``file_name, header`` (array of names)."""
    cleaned = clean_lines(lines).filter(F.col("line_number") == 1)
    return cleaned.select("file_name", parse_fields(F.col("text")).alias("header"))


def header_columns(lines: DataFrame) -> DataFrame:
    """One row per header field: ``file_name, order_id`` (0-based), ``column_name``."""
    return file_headers(lines).select(
        "file_name", F.posexplode("header").alias("order_id", "column_name")
    ).withColumn("order_id", F.col("order_id").cast("int"))


def delimited_rows(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Data rows bound by position to ``columns`` (field i goes to column i-1).

    Output: ``file_name, line_number, file_row_number``, one string column per
    name, then ``malformed``: the field count differs from ``len(columns)``.
    Missing fields are NULL and extra fields are dropped. The line is split
    once; each bound field is then unquoted on its own.
    """
    rows = numbered_data_lines(lines).withColumn("_raw", split_fields(F.col("text")))
    return rows.select(
        "file_name",
        "line_number",
        "file_row_number",
        *[field_value(F.get(F.col("_raw"), i)).alias(name) for i, name in enumerate(columns)],
        (F.size("_raw") != len(columns)).alias("malformed"),
    )


def line_profile(lines: DataFrame) -> DataFrame:
    """Per (file, field count, position): the header's name and statistics of the data lines' values.

    Columns: ``file_name, n_fields, order_id, header`` (a struct holding the
    header field's value when line 1 has this field count, else NULL),
    ``n_lines, first_line`` (data lines of this field count and the first of
    them; position 0 only), and over the non-NULL values of data lines:
    ``n_values, all_number, int_digits, scale, all_datetime``.

    The result has one row per file, field count and position, so it is small,
    and every check of a staged file's shape (inferred columns, malformed
    lines) reads it instead of the lines. The statistics have a fixed width, so
    they are summed up in a hash table before anything is shuffled; headers, one
    line for each file, are read on their own.
    """
    rows = data_lines(lines).select("file_name", "line_number", split_fields(F.col("text")).alias("raw"))
    exploded = rows.select(
        "file_name", "line_number", F.size("raw").alias("n_fields"), F.posexplode("raw").alias("order_id", "raw_value"),
    ).withColumn("v", field_value(F.col("raw_value")))
    v = F.col("v")
    data_value = v.isNotNull()
    first_field = F.col("order_id") == 0
    integer_digits = F.greatest(
        F.length(F.regexp_replace(F.regexp_extract(v, r"^[+-]?(\d+)", 1), r"^0+", "")), F.lit(1)
    )
    scale = F.length(F.regexp_extract(v, r"\.(\d+)\z", 1))
    values = exploded.groupBy("file_name", "n_fields", "order_id").agg(
        F.count_if(first_field).alias("n_lines"),
        F.min(F.when(first_field, F.col("line_number"))).alias("first_line"),
        F.count_if(data_value).alias("n_values"),
        F.bool_and(F.when(data_value, v.rlike(rf"^{PLAIN_DECIMAL}\z"))).alias("all_number"),
        F.max(F.when(data_value, integer_digits)).alias("int_digits"),
        F.max(F.when(data_value, scale)).alias("scale"),
        F.bool_and(F.when(data_value, v.rlike(rf"^{ISO_DATETIME}\z"))).alias("all_datetime"),
    )
    named = file_headers(lines).select("file_name", F.size("header").alias("n_fields"), F.posexplode("header").alias("order_id", "name"))
    headers = named.distinct().select("file_name", "n_fields", "order_id", F.struct("name").alias("header"))
    return values.join(headers, ["file_name", "n_fields", "order_id"], "full").select(
        "file_name", "n_fields", "order_id", "header", F.coalesce("n_lines", F.lit(0)).alias("n_lines"), "first_line",
        F.coalesce("n_values", F.lit(0)).alias("n_values"), "all_number", "int_digits", "scale", "all_datetime",
    )


def headed_files(profile: DataFrame) -> DataFrame:
    """Names of the files that have a header line; one without bytes has none."""
    return profile.filter(F.col("header").isNotNull()).select("file_name").distinct()


def errors_from_profile(profile: DataFrame, n_fields: int) -> DataFrame:
    """Per file with data lines: rows parsed, malformed rows and the first malformed line number."""
    lines = profile.filter(F.col("order_id") == 0)
    bad = F.col("n_fields") != n_fields
    per_file = lines.groupBy("file_name").agg(
        F.sum("n_lines").cast("bigint").alias("rows_parsed"),
        F.coalesce(F.sum(F.when(bad, F.col("n_lines"))), F.lit(0)).cast("bigint").alias("errors_seen"),
        F.min(F.when(bad, F.col("first_line"))).alias("first_error_line"),
    )
    return per_file.filter(F.col("rows_parsed") > 0)


def checkpointed_profile(lines: DataFrame) -> DataFrame:
    """The line profile computed once and checkpointed to the shared checkpoint folder.

    Jobs that read the profile more than once (inference and line counts) use
    this, so the lines are scanned once; the profile itself is small.
    """
    shared_work_root(lines.sparkSession)
    return line_profile(lines).checkpoint(eager=True)
