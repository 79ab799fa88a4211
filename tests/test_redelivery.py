"""Files delivered again under a merged name: corrected ones load once more, unchanged ones never."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedgate.config import LOAN_FEED
from feedgate.jobs import load as load_jobs
from feedgate.operators.redelivery import changed_files
from tests import scenario
from tests.builders import BRONZE_DDL, bronze, bronze_row, ordered, utc, write_table

T = LOAN_FEED.tables
AUGUST, SEPTEMBER, OCTOBER = (scenario.PREFIX + f"LOAN_MONTHLY_2024{m}.csv.gz" for m in ("08", "09", "10"))


def load_as(spark, folder, files, when):
    """Bronze rows of the given staged files, loaded by an ordinary first run."""
    scenario.write_feed(spark, folder, files)
    return load_jobs.bronze_load(spark, str(folder), when)


def test_only_corrected_files_load_again(spark, scratch):
    first = {name: scenario.FILES[name] for name in (AUGUST, SEPTEMBER, OCTOBER)}
    loaded = load_as(spark, scratch / "before", first, utc(2026, 5, 2))
    head, *rows = scenario.FILES[SEPTEMBER]
    again = {
        AUGUST: [scenario.FILES[AUGUST][0], *reversed(scenario.FILES[AUGUST][1:]), ""],  # other order, same rows
        SEPTEMBER: [head, *(r for r in rows if r != scenario.COPIED), scenario.COPIED],  # one of three repeats left
        OCTOBER: [*scenario.FILES[OCTOBER], "too|short"],  # malformed
        scenario.PREFIX + "LOAN_MONTHLY_202412.csv.gz": scenario.FILES[AUGUST],  # never merged
    }
    folder = scenario.write_feed(spark, scratch / "after", again)
    write_table(loaded.unionByName(loaded.filter(F.col("file_row_number") < 4)), folder, T.bronze)  # a retried write stored rows twice
    write_table(loaded.filter(F.col("file_row_number") < 3), folder, T.gold)
    appended = load_jobs.load_corrected_files(spark, str(folder))
    assert [tuple(r) for r in appended.groupBy("file_name", "loaded_at").count().collect()] == [
        (SEPTEMBER, loaded.agg(F.max("loaded_at") + F.expr("INTERVAL 1 SECOND")).first()[0], 12)]
    assert sorted(r["file_row_number"] for r in appended.collect()) == list(range(1, 13))
    # With the new load in bronze, a second run appends nothing.
    write_table(spark.createDataFrame(loaded.unionByName(appended).collect(), BRONZE_DDL), folder, T.bronze)
    assert load_jobs.load_corrected_files(spark, str(folder)).count() == 0


def test_rows_compare_with_nulls_and_repeats(spark):
    def rows(name, *values):
        return [bronze_row("k", i, loan, "u", state=state, file_name=name, business_key="b") for i, (loan, state) in enumerate(values, 1)]

    stored = bronze(spark, rows("same", ("a", None), ("b", "x")) + rows("moved", ("a", None)) + rows("repeat", ("a", "x")) + rows("gone", ("a", "x")))
    staged = bronze(spark, rows("same", ("b", "x"), ("a", None)) + rows("moved", (None, "a")) + rows("repeat", ("a", "x"), ("a", "x")) + rows("new", ("a", "x")))
    assert ordered(changed_files(staged, stored).collect()) == [("moved",), ("new",), ("repeat",)]


def test_error_policies_load_good_rows(spark, scratch):
    files = {AUGUST: scenario.FILES[AUGUST], OCTOBER: [*scenario.FILES[OCTOBER], "too|short"]}
    folder = str(scenario.write_feed(spark, scratch / "feed", files))
    results = {policy: {r["file"]: (r["status"], r["rows_loaded"]) for r in load_jobs.load_with_error_policy(spark, folder, policy).collect()}
               for policy in ("abort", "skip")}
    assert results == {"abort": {AUGUST: ("LOADED", 11), OCTOBER: ("LOAD_FAILED", 0)}, "skip": {AUGUST: ("LOADED", 11), OCTOBER: ("PARTIALLY_LOADED", 6)}}
