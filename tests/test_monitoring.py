"""Monitoring over bronze and the stage: corrected re-deliveries of merged files."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedgate.operators.load import bronze_rows
from feedgate.operators.monitoring import redelivered_file_changes
from feedgate.sources.delimited import delimited_rows
from tests import scenario
from tests.builders import lines_frame, utc

PAYLOAD = ["reporting_month", "loan_id", "servicer_name", "balance", "interest_rate", "state", "updated_at",
           "loan_id_reporting_month", "testing_note"]


def test_corrected_redelivery_is_reported(spark):
    august = scenario.PREFIX + "LOAN_MONTHLY_202408.csv.gz"
    original = scenario.FILES[august]
    # A made-up correction: the second data row's balance changes and one row is added.
    corrected = list(original)
    corrected[2] = corrected[2].replace("96310.75", "96311.75")
    corrected.append(corrected[3])
    loaded_rows = delimited_rows(lines_frame(spark, {august: original}), PAYLOAD)
    bronze = bronze_rows(loaded_rows, F.lit(utc(2026, 2, 1)).cast("timestamp"), r"LOAN_MONTHLY_(\d{6})\.csv\.gz")
    staged = delimited_rows(lines_frame(spark, {august: corrected}), PAYLOAD)
    merged = spark.createDataFrame([(august,)], "file_name string")
    row = redelivered_file_changes(staged, bronze, merged).first()
    assert (row.staged_rows, row.loaded_rows, row.changed_rows, row.added_rows, row.removed_rows, row.changed) == (
        12, 11, 1, 1, 0, True)
    unchanged = redelivered_file_changes(delimited_rows(lines_frame(spark, {august: original}), PAYLOAD), bronze,
                                         merged).first()
    assert unchanged.changed is False and unchanged.changed_rows == 0


def test_inserted_removed_and_changed_rows_are_told_apart(spark):
    name = scenario.PREFIX + "LOAN_MONTHLY_202408.csv.gz"
    header, *rows = scenario.FILES[name]
    loaded = bronze_rows(delimited_rows(lines_frame(spark, {name: [header, *rows]}), PAYLOAD),
                         F.lit(utc(2026, 2, 1)).cast("timestamp"), r"LOAN_MONTHLY_(\d{6})\.csv\.gz")
    merged = spark.createDataFrame([(name,)], "file_name string")

    def counts(lines: list[str]) -> tuple:
        got = redelivered_file_changes(delimited_rows(lines_frame(spark, {name: [header, *lines]}), PAYLOAD), loaded, merged)
        return tuple(got.select("changed_rows", "added_rows", "removed_rows").first())

    new = rows[0].replace("HB-", "NEW-")  # a made-up loan
    assert counts([new, *rows]) == (0, 1, 0)
    assert counts(rows[:4] + rows[5:]) == (0, 0, 1)
    assert counts(rows[::-1]) == (0, 0, 0)
