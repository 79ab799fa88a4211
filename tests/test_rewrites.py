"""Tables replaced as a whole, and runs in which a malformed line costs only itself."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedgate.config import LOAN_FEED
from feedgate.operators.load import file_fates
from feedgate.operators.view_changes import clean_view_changes
from feedgate.plans.ingest import ingest_run, tolerant_ingest_run
from feedgate.sources.delimited import line_profile
from feedgate.store import TableStore
from tests import scenario
from tests.builders import bronze, bronze_row, lines_frame, ordered, utc, write_table

T = LOAN_FEED.tables
AUGUST, SEPTEMBER, OCTOBER = (scenario.PREFIX + f"LOAN_MONTHLY_2024{m}.csv.gz" for m in ("08", "09", "10"))


def bronze_store(spark, folder, rows) -> TableStore:
    write_table(bronze(spark, rows), folder, T.bronze)
    return TableStore(spark, str(folder)).with_fresh_writes("rewrite")


def keys(table):
    return sorted(r["file_record_unique_key"] for r in table.collect())


def test_replaced_table_covers_old_appends_and_keeps_new_ones(spark, scratch):
    store = bronze_store(spark, scratch, [bronze_row("A", 1, "L1", "u")] * 2)
    store.append(T.bronze, bronze(spark, [bronze_row("A", 1, "L1", "u"), bronze_row("B", 1, "L1", "u")]))

    def distinct_while_another_job_appends(table):
        store.append(T.bronze, bronze(spark, [bronze_row("C", 1, "L1", "u")]))
        return table.distinct()

    written = store.replace(T.bronze, distinct_while_another_job_appends)
    assert keys(written) == ["A-1", "B-1"]
    assert keys(store.read(T.bronze)) == ["A-1", "B-1", "C-1"]
    store.append(T.bronze, bronze(spark, [bronze_row("D", 1, "L1", "u")]))
    store.replace(T.bronze, lambda table: table.filter("file_unique_key <> 'B'"))
    assert keys(store.read(T.bronze)) == ["A-1", "C-1", "D-1"]


def test_failed_replacement_leaves_the_table(spark, scratch):
    store = bronze_store(spark, scratch, [bronze_row("A", 1, "L1", "u")] * 2)
    with pytest.raises(Exception, match="made to fail"):
        store.replace(T.bronze, lambda table: table.withColumn("loan_id", F.raise_error(F.lit("made to fail")).cast("string")))
    assert keys(store.read(T.bronze)) == ["A-1", "A-1"]
    assert keys(store.replace(T.bronze, lambda table: table.distinct())) == ["A-1"] == keys(store.read(T.bronze))


def test_tolerant_run_loads_every_good_line_once(spark, scratch):
    head, *rows = scenario.FILES[AUGUST]
    files = {
        AUGUST: [head, rows[0], "too|short", *rows[1:], "short|too"],
        SEPTEMBER: scenario.FILES[SEPTEMBER],
        OCTOBER: [head, "nothing|good"],
    }
    scenario.write_feed(spark, scratch / "feed", files)
    store = TableStore(spark, str(scratch / "feed")).with_fresh_writes("tolerant")
    got = {r.file_name: tuple(r)[1:] for r in tolerant_ingest_run(store, run_time=utc(2026, 5, 2)).collect()}
    assert got == {
        AUGUST: ("PARTIALLY_LOADED", 11, 2, "SUCCESS_SKIPPED_FILES"),
        SEPTEMBER: ("LOADED", 14, 0, "SUCCESS_SKIPPED_FILES"),
        OCTOBER: ("SCHEMA_MISMATCH", 0, 0, "SUCCESS_SKIPPED_FILES"),  # no line has a balance that could be a number
    }
    august = store.read(T.bronze).filter(F.col("file_name") == AUGUST)
    assert sorted(r["file_row_number"] for r in august.collect()) == [1, *range(3, 13)]  # malformed lines leave gaps
    assert ordered(store.read(T.rejects).select("file_name", "line_number").collect()) == [(AUGUST, 14), (AUGUST, 3)]
    ledger = {r.file_name: (r.status, r.errors_seen, r.file_unique_key is not None) for r in store.read(T.ledger).collect()}
    assert ledger == {AUGUST: ("LOADED", 2, True), SEPTEMBER: ("LOADED", 0, True)}
    again = {r.file_name: tuple(r)[1:3] for r in tolerant_ingest_run(store, run_time=utc(2026, 5, 3)).collect()}
    assert again == {AUGUST: ("LOAD_SKIPPED", 0), SEPTEMBER: ("LOAD_SKIPPED", 0), OCTOBER: ("SCHEMA_MISMATCH", 0)}
    assert store.read(T.bronze).count() == 25


def test_file_without_a_good_line_fails_under_either_policy(spark):
    profile = line_profile(lines_frame(spark, {"torn": ["a|b", "1", "2"], "mixed": ["a|b", "1", "2|3"], "sound": ["a|b", "2|3"]}))
    none = spark.createDataFrame([], "file_name string")
    files = profile.select("file_name").distinct()
    got = {skip: {r.file_name: (r.status, r.rows_loaded) for r in file_fates(files, profile, 2, none, none, skip_bad_lines=skip).collect()}
           for skip in (False, True)}
    assert got == {
        False: {"torn": ("LOAD_FAILED", 0), "mixed": ("LOAD_FAILED", 0), "sound": ("LOADED", 1)},
        True: {"torn": ("LOAD_FAILED", 0), "mixed": ("PARTIALLY_LOADED", 1), "sound": ("LOADED", 1)}}


def test_strict_run_still_fails_files_with_a_malformed_line(spark, scratch):
    scenario.write_feed(spark, scratch / "feed", {AUGUST: [*scenario.FILES[AUGUST], "too|short"]})
    store = TableStore(spark, str(scratch / "feed")).with_fresh_writes("strict")
    assert ingest_run(store, run_time=utc(2026, 5, 2)).files.first()["status"] == "LOAD_FAILED"
    assert not store.exists(T.rejects)


def test_view_changes_tell_new_rows_from_new_verdicts(spark):
    old, new = utc(2026, 1, 5), utc(2026, 2, 5)

    def load(name, size, when, updated, balance):
        return [bronze_row(name, i, f"L{i}", updated, loaded_at=when, balance=balance, file_name=name) for i in range(1, size + 1)]

    # Sizes 3 and 4 need 2 rows to pass. With a load of 8 the threshold is ceil(2.5 * 2.65) = 7: both older loads fail.
    before = load("a", 3, old, "2026-01-02", "1.00") + [
        bronze_row("b", i, f"X{i}", "2026-01-01", loaded_at=old, file_name="b") for i in range(1, 5)]
    rows = before + load("c", 8, new, "2026-02-01", "2.00")
    got = ordered(clean_view_changes(bronze(spark, rows), F.lit(new).cast("timestamp")).collect())
    assert got == ordered(
        [(f"L{i}", "CHANGED", "NEW_LOAD", "a", "c", "1.00", "2.00") for i in range(1, 4)]
        + [(f"L{i}", "ADDED", "NEW_LOAD", None, "c", None, "2.00") for i in range(4, 9)]
        + [(f"X{i}", "REMOVED", "OLD_VERDICT", "b", None, "100.00", None) for i in range(1, 5)])
