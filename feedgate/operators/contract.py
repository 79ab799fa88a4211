"""Schema contract checks: infer each staged file's columns and compare them with the contract.

All staged files are checked in one set-based plan instead of one query per
file. Inference is an aggregate over exploded data fields grouped by
``(file, position)``; Spark combines it map-side, so the shuffle carries one
row per file position per map task however large a file is.

The contract is bounded configuration (one row per expected column). It is
turned into literal rows, so that comparing "contract columns missing from a
file" needs no join against a file-times-contract product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgate.functions.labels import TEXT, TIMESTAMP_NTZ, display_type_label, number_label
from feedgate.sources.delimited import file_headers, line_profile
from feedgate.sources.tables import Contract

MISMATCH_COLUMNS = (
    "inbound_file_name",
    "inbound_file_column_name",
    "inbound_file_order_id",
    "inbound_file_datatype",
    "admin_file_name",
    "admin_file_schema_column_name",
    "admin_file_schema_order_id",
    "admin_file_schema_datatype",
)


def infer_file_schemas(lines: DataFrame) -> DataFrame:
    """One row per header field of each staged file: ``file_name, order_id, column_name, type``.

    Types come from the non-NULL values at that position in the file's data
    lines that have as many fields as its header:

    * ``NUMBER(p, s)`` when every value is a plain decimal number; ``s`` is the
      most digits after the point and ``p`` is ``s`` plus the most digits
      before it (leading zeros ignored, at least one);
    * ``TIMESTAMP_NTZ`` when every value is an ISO date-time;
    * ``TEXT`` otherwise, and when there is no value at all.

    The lines are read once (see ``line_profile``).
    """
    return infer_from_profile(line_profile(lines))


def infer_from_profile(profile: DataFrame) -> DataFrame:
    """Inferred columns from a line profile (see ``infer_file_schemas``).

    The rows of the header's field count carry both the header names and the
    statistics of the data lines shaped like the header; the header's field
    count comes from a window over the file's few profile rows.
    """
    per_file = Window.partitionBy("file_name")
    header_width = F.max(F.when(F.col("header").isNotNull(), F.col("n_fields"))).over(per_file)
    shaped = profile.withColumn("_width", header_width).filter(F.col("n_fields") == F.col("_width"))
    label = (
        F.when(F.coalesce(F.col("n_values"), F.lit(0)) == 0, F.lit(TEXT))
        .when(F.col("all_number"), number_label(F.col("int_digits") + F.col("scale"), F.col("scale")))
        .when(F.col("all_datetime"), F.lit(TIMESTAMP_NTZ))
        .otherwise(F.lit(TEXT))
    )
    return shaped.select(
        "file_name", F.col("order_id").cast("int").alias("order_id"), F.col("header.name").alias("column_name"),
        label.alias("type"),
    )


def widen_label(label: Column) -> Column:
    """Comparison label that ignores number precision: NUMBER(p, s) becomes NUMBER(38, s)."""
    return display_type_label(label)


def _contract_rows(contract: Contract, widen: bool) -> Column:
    """The contract as an array literal of structs, one per column."""
    items = []
    for c in contract.columns:
        match = widen_label(F.lit(c.type)) if widen else F.lit(c.type)
        items.append(
            F.struct(
                F.lit(c.column_name).alias("column_name"),
                F.lit(c.order_id).cast("int").alias("order_id"),
                F.lit(c.type).alias("type"),
                match.alias("match_type"),
            )
        )
    return F.array(*items)


def compare_with_contract(inferred: DataFrame, contract: Contract, widen: bool = False) -> DataFrame:
    """Per file: ``file_only`` and ``contract_only``, the (name, type) pairs found on one side only.

    A file pair matches a contract pair when the names are equal
    (case-sensitive) and the types are equal (with ``widen``, after number
    precision is dropped on both sides); positions are not compared. A file's
    columns are gathered into one small array, so the comparison is one
    grouped pass over the inferred columns with no join.
    """
    match = widen_label(F.col("type")) if widen else F.col("type")
    per_file = inferred.groupBy("file_name").agg(
        F.collect_list(F.struct("column_name", "order_id", "type", match.alias("match_type"))).alias("cols")
    )
    expected = _contract_rows(contract, widen)

    def same(a, b):
        return (a["column_name"] == b["column_name"]) & (a["match_type"] == b["match_type"])

    file_only = F.filter("cols", lambda c: ~F.coalesce(F.exists(expected, lambda k: same(c, k)), F.lit(False)))
    contract_only = F.filter(expected, lambda k: ~F.coalesce(F.exists("cols", lambda c: same(c, k)), F.lit(False)))
    return per_file.select("file_name", file_only.alias("file_only"), contract_only.alias("contract_only"))


def schema_diff(inferred: DataFrame, contract: Contract, widen: bool = False) -> DataFrame:
    """Columns found on one side only, per file: a full outer comparison on (name, type).

    Names compare case-sensitively; positions are not compared. With
    ``widen=True`` number precision is ignored on both sides. Types are shown
    in display form (``NUMBER(38, s)``).
    """
    compared = compare_with_contract(inferred, contract, widen)
    null_s = F.lit(None).cast("string")
    null_i = F.lit(None).cast("int")
    left = compared.select("file_name", F.explode("file_only").alias("c")).select(
        F.col("file_name").alias("inbound_file_name"),
        F.col("c.column_name").alias("inbound_file_column_name"),
        F.col("c.order_id").alias("inbound_file_order_id"),
        display_type_label(F.col("c.type")).alias("inbound_file_datatype"),
        F.lit(contract.source_name).alias("admin_file_name"),
        null_s.alias("admin_file_schema_column_name"),
        null_i.alias("admin_file_schema_order_id"),
        null_s.alias("admin_file_schema_datatype"),
    )
    right = compared.select("file_name", F.explode("contract_only").alias("c")).select(
        F.col("file_name").alias("inbound_file_name"),
        null_s.alias("inbound_file_column_name"),
        null_i.alias("inbound_file_order_id"),
        null_s.alias("inbound_file_datatype"),
        F.lit(contract.source_name).alias("admin_file_name"),
        F.col("c.column_name").alias("admin_file_schema_column_name"),
        F.col("c.order_id").alias("admin_file_schema_order_id"),
        display_type_label(F.col("c.type")).alias("admin_file_schema_datatype"),
    )
    return left.unionByName(right)


def accepted_from_inferred(inferred: DataFrame, contract: Contract, widen: bool = False) -> DataFrame:
    """Files with a header line and no schema mismatch, from their inferred columns alone."""
    compared = compare_with_contract(inferred, contract, widen)
    return compared.filter((F.size("file_only") == 0) & (F.size("contract_only") == 0)).select("file_name")


def schema_accepted_files(lines: DataFrame, diff: DataFrame) -> DataFrame:
    """Files with a header line and no schema mismatch; column order is not checked."""
    with_header = file_headers(lines).select("file_name")
    failed = diff.select(F.col("inbound_file_name").alias("file_name"))
    return with_header.join(failed, "file_name", "left_anti")


def column_order_check(inferred: DataFrame, diff: DataFrame, contract: Contract) -> DataFrame:
    """Columns of otherwise matching files that sit at another position than the contract's."""
    clean = inferred.join(diff.select(F.col("inbound_file_name").alias("file_name")), "file_name", "left_anti")
    expected = F.explode(
        F.array(*[F.struct(F.lit(c.column_name).alias("cn"), F.lit(c.order_id).cast("int").alias("co"))
                  for c in contract.columns])
    )
    positions = clean.select("file_name", "column_name", "order_id").join(
        clean.select("file_name").distinct().select("file_name", expected.alias("e")).select(
            "file_name", F.col("e.cn").alias("column_name"), F.col("e.co").alias("contract_order_id")
        ),
        ["file_name", "column_name"],
    )
    return positions.filter(F.col("order_id") != F.col("contract_order_id")).select(
        "file_name", "column_name", F.col("order_id").alias("file_order_id"), "contract_order_id"
    )


def mismatch_lists(diff: DataFrame) -> DataFrame:
    """Per file its own mismatch list, as the check of that file alone returns it."""
    return diff.groupBy("inbound_file_name").agg(
        F.collect_list(F.struct(*MISMATCH_COLUMNS)).alias("mismatches")
    )


def combine_mismatches(lists: DataFrame) -> DataFrame:
    """Concatenate per-file mismatch lists into one list for the run, duplicates kept."""
    return lists.select(F.explode("mismatches").alias("m")).select("m.*")


def _json_object(cols: list[tuple[str, str]]) -> Column:
    """JSON text of a struct with keys in the given order; NULL fields are left out."""
    return F.to_json(F.struct(*[F.col(src).alias(key) for key, src in cols]))


def mismatch_report_json(diff: DataFrame) -> DataFrame:
    """Per file with mismatches: ``n_mismatches`` and a JSON array, one object per mismatch.

    Keys are upper-case and ascending, NULL fields left out, objects ordered by
    their own text.
    """
    keyed = sorted((c.upper(), c) for c in MISMATCH_COLUMNS)
    objects = diff.select("inbound_file_name", _json_object(keyed).alias("obj"))
    return objects.groupBy("inbound_file_name").agg(
        F.count(F.lit(1)).alias("n_mismatches"),
        F.concat(F.lit("["), F.array_join(F.array_sort(F.collect_list("obj")), ","), F.lit("]")).alias("report"),
    )


def type_labels(inferred: DataFrame, contract_table: DataFrame) -> DataFrame:
    """Distinct type labels of files and contract with their display form."""
    labels = inferred.select("type").unionByName(contract_table.select("type")).distinct()
    return labels.select("type", display_type_label(F.col("type")).alias("display_type"))


def contract_projection(contract_table: DataFrame) -> DataFrame:
    """The load layout: 1-based field position bound to each contract column, loaded as text."""
    return contract_table.select(
        (F.col("order_id") + 1).cast("int").alias("field_position"),
        "column_name",
        F.col("type").alias("declared_type"),
        F.lit("string").alias("load_type"),
    )


def schema_gate_outcome(new_files: DataFrame, accepted: DataFrame) -> DataFrame:
    """Continue, continue with a warning, or stop: ``n_files, n_failed, outcome``.

    A new file fails unless it is accepted (it has a header line and no schema
    mismatch).
    """
    judged = new_files.select("file_name").join(accepted.withColumn("_ok", F.lit(True)), "file_name", "left")
    counts = judged.agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(F.col("_ok").isNull()).alias("n_failed"),
    )
    outcome = (
        F.when(F.col("n_files") == 0, F.lit("NO_FILES"))
        .when(F.col("n_failed") == 0, F.lit("ALL_PASSED"))
        .when(F.col("n_failed") < F.col("n_files"), F.lit("SOME_FAILED"))
        .otherwise(F.lit("ALL_FAILED"))
    )
    return counts.select("n_files", "n_failed", outcome.alias("outcome"))
