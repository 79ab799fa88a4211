"""Deliveries seen from the servicer's side: how each month's values moved, and what keeps files out of gold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgate.config import BRONZE_COLUMNS, LINEAGE_COLUMNS, LOAN_FEED, FeedConfig
from feedgate.functions.text import is_plain_decimal
from feedgate.operators.contract import infer_from_profile, schema_diff
from feedgate.operators.discovery import merged_names
from feedgate.operators.quality import bad_row_condition, load_gates
from feedgate.sources.delimited import checkpointed_profile, delimited_rows, errors_from_profile, headed_files
from feedgate.sources.tables import Contract

PAYLOAD = [c for c in BRONZE_COLUMNS if c not in LINEAGE_COLUMNS]


def servicer_folder(file_name: Column) -> Column:
    """The file name before its last slash; empty without one."""
    return F.regexp_replace(file_name, r"(?s)(^|/)[^/]*\z", "")


def delivery_profile(bronze: DataFrame) -> DataFrame:
    """Every column of every monthly delivery, compared with the servicer's month before.

    Only the latest load of a file counts, and a row stored twice counts once. Rows are reduced
    to counts per value before anything is compared. A value then looks at its own neighbours
    in time only: it is new if it was not there the month before, and lost to the next month
    if it is not there any more. So no month's values are gathered in one place.
    """
    latest = bronze.groupBy("file_name").agg(F.max("loaded_at").alias("loaded_at"))
    rows = bronze.filter("file_month IS NOT NULL").join(latest, ["file_name", "loaded_at"], "left_semi").withColumn(
        "folder", servicer_folder(F.col("file_name")))
    order = Window.partitionBy("folder").orderBy("file_month")
    months = rows.select("folder", "file_month").distinct().withColumn("month_no", F.row_number().over(order))
    values = rows.select("folder", "file_month", "file_record_unique_key", *PAYLOAD).distinct().unpivot(
        ["folder", "file_month"], PAYLOAD, "column_name", "value")
    counted = values.groupBy("folder", "file_month", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    through_time = Window.partitionBy("folder", "column_name", "value").orderBy("month_no")
    placed = counted.join(months, ["folder", "file_month"]).withColumns({
        "was_there": F.coalesce(F.lag("month_no").over(through_time) == F.col("month_no") - 1, F.lit(False)),
        "stays": F.coalesce(F.lead("month_no").over(through_time) == F.col("month_no") + 1, F.lit(False)),
    })
    known = F.col("value").isNotNull()
    profile = placed.groupBy("folder", "file_month", "column_name").agg(
        F.sum("n").alias("n_rows"),
        F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).alias("n_nulls"),
        F.count("value").alias("n_distinct"),
        F.coalesce(F.sum(F.when(is_plain_decimal(F.replace("value", F.lit("%"), F.lit(""))), F.col("n"))), F.lit(0)).alias("n_numeric"),
        F.count_if(known & ~F.col("was_there")).alias("appeared"),
        F.count_if(known & ~F.col("stays")).alias("left"),
    )
    column = Window.partitionBy("folder", "column_name").orderBy("file_month")
    before = F.lag("file_month").over(column)
    return profile.select(
        "folder", "file_month", "column_name", "n_rows", "n_nulls", "n_distinct", "n_numeric", before.alias("previous_month"),
        F.when(before.isNotNull(), F.col("appeared")).alias("new_values"), F.lag("left").over(column).alias("lost_values"))


def servicer_follow_up(stage: DataFrame, lines: DataFrame, bronze: DataFrame, gold: DataFrame, contract: Contract,
                       feed: FeedConfig = LOAN_FEED) -> DataFrame:
    """One row for each file that gold lacks and each reason that keeps it out.

    Reasons: NO_HEADER, SCHEMA_MISMATCH, MALFORMED_LINES (told only if the columns match),
    BAD_RECORDS and LOW_COUNT, the last two of the file's latest load. A file whose latest load
    the gates accept only waits for the next merge and is not listed.
    """
    latest = bronze.select("file_name", "loaded_at", "file_unique_key").distinct().groupBy("file_name").agg(
        F.max(F.struct("loaded_at", "file_unique_key"))["file_unique_key"].alias("file_unique_key"))
    gates = load_gates(bronze, feed.rules).select("file_unique_key", "record_count", "count_pass", "accepted")
    judged = latest.join(merged_names(gold), "file_name", "left_anti").join(gates, "file_unique_key")
    waiting = judged.filter("accepted").select("file_name")
    rejected = judged.filter("NOT accepted")
    staged = stage.select("file_name").distinct().join(merged_names(gold), "file_name", "left_anti").join(waiting, "file_name", "left_anti")

    staged_lines = lines.join(staged, "file_name", "left_semi")
    profile = checkpointed_profile(staged_lines)
    mismatches = schema_diff(infer_from_profile(profile), contract).select(F.col("inbound_file_name").alias("file_name"))
    torn = errors_from_profile(profile, len(contract)).filter("errors_seen > 0").join(mismatches, "file_name", "left_anti")
    malformed = delimited_rows(staged_lines.join(torn, "file_name", "left_semi"), contract.payload_names).filter("malformed")
    bad = bronze.filter(bad_row_condition(feed.rules)).select("file_unique_key", "file_record_unique_key", "file_row_number").distinct()
    bad = rejected.select("file_name", "file_unique_key").join(bad, "file_unique_key")

    def issue(rows: DataFrame, name: str, n_found: Column, first_row: Column) -> DataFrame:
        return rows.groupBy("file_name").agg(n_found.cast("bigint").alias("n_found"), first_row.cast("bigint").alias("first_row")).select(
            servicer_folder(F.col("file_name")).alias("folder"), "file_name", F.lit(name).alias("issue"), "n_found", "first_row")

    rows, nowhere, first_row = F.count(F.lit(1)), F.lit(None), F.min("file_row_number")
    return reduce(DataFrame.unionByName, [
        issue(staged.join(headed_files(profile), "file_name", "left_anti"), "NO_HEADER", F.lit(0), nowhere),
        issue(mismatches, "SCHEMA_MISMATCH", rows, nowhere),
        issue(malformed, "MALFORMED_LINES", rows, first_row),
        issue(bad, "BAD_RECORDS", F.count_distinct("file_record_unique_key"), first_row),
        issue(rejected.filter("NOT count_pass"), "LOW_COUNT", F.max("record_count"), nowhere),
    ])
