"""Whole runs over a made-up stage: every outcome of ingestion and of the merge."""

from __future__ import annotations

import json

from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from feedgate.config import LOAN_FEED
from feedgate.operators.audit import audit_messages, audit_run_state
from feedgate.plans.ingest import ingest_and_merge_run, ingest_run, merge_into_gold
from feedgate.operators.silver import silver_clean_view
from feedgate.store import TableStore
from tests import scenario
from tests.builders import utc, write_table

T = LOAN_FEED.tables


def fresh_store(spark, folder, files=None) -> TableStore:
    scenario.write_feed(spark, folder, files)
    return TableStore(spark, str(folder)).with_fresh_writes("test-run")


def statuses(result):
    return {r.file_name.split("_")[-1]: (r.status, r.rows_loaded, r.outcome) for r in result.files.collect()}


def test_first_run_loads_three_files_and_skips_two(spark, scratch):
    store = fresh_store(spark, scratch / "feed")
    result = ingest_run(store, run_time=utc(2026, 5, 2))
    assert result.outcome == "SUCCESS_SKIPPED_FILES"
    assert statuses(result) == {
        "202407.csv.gz": ("SCHEMA_MISMATCH", 0, "SUCCESS_SKIPPED_FILES"),
        "202408.csv.gz": ("LOADED", 11, "SUCCESS_SKIPPED_FILES"),
        "202409.csv.gz": ("LOADED", 14, "SUCCESS_SKIPPED_FILES"),
        "202410.csv.gz": ("LOADED", 6, "SUCCESS_SKIPPED_FILES"),
        "202411.csv.gz": ("SCHEMA_MISMATCH", 0, "SUCCESS_SKIPPED_FILES"),
    }
    bronze = store.read(T.bronze)
    assert bronze.count() == 31
    assert bronze.select("file_unique_key").distinct().count() == 3
    ledger = store.read(T.ledger)
    assert {r.status for r in ledger.collect()} == {"LOADED"} and ledger.count() == 3
    state = audit_run_state(store.read(T.audit)).first()
    assert state.final_status == "SUCCESS" and state.has_end
    messages = audit_messages(store.read(T.audit)).first()
    assert "branch_code" in messages.exception_messages and messages.exception_messages.startswith("\n--")


def test_scheduled_run_merges_sixteen_and_rerun_fails_on_skipped(spark, scratch):
    store = fresh_store(spark, scratch / "feed")
    first = ingest_and_merge_run(store, run_time=utc(2026, 5, 2)).first()
    assert (first.outcome, first.files_loaded, first.rows_inserted) == ("SUCCESS_SKIPPED_FILES", 3, 16)
    gold = store.read(T.gold)
    assert gold.count() == 16
    assert {r.loan_id: (r.updated_at, r.state) for r in gold.collect()} == scenario.EXPECTED_SILVER
    # The October load never reached gold, so the next run finds it again and skips it.
    second = ingest_run(store, run_time=utc(2026, 5, 3))
    got = statuses(second)
    assert second.outcome == "LOAD_FAILURE"
    assert got["202410.csv.gz"][0] == "LOAD_SKIPPED"
    assert got["202408.csv.gz"][0] == "ALREADY_MERGED" and got["202409.csv.gz"][0] == "ALREADY_MERGED"
    assert store.read(T.bronze).count() == 31
    # Merging again inserts nothing.
    again = merge_into_gold(store, silver_clean_view(store.read(T.bronze)), T.gold)
    assert again.rows_inserted == 0 and store.read(T.gold).count() == 16


def test_merge_failure_keeps_gold_and_bronze(spark, scratch):
    store = fresh_store(spark, scratch / "feed")
    gold_schema = store.read(T.gold).schema
    typed = StructType([StructField(f.name, IntegerType() if f.name == "file_month" else f.dataType, True)
                        for f in gold_schema.fields])
    result = ingest_and_merge_run(store, run_time=utc(2026, 5, 2), target_schema=typed).first()
    assert result.outcome == "MERGE_FAILED" and result.rows_inserted == 0
    assert store.read(T.gold).count() == 0
    assert store.read(T.bronze).count() == 31
    events = store.read(T.audit).filter(F.col("step") == "merge").first()
    assert events.status == "FAILED" and events.is_exception


def test_no_new_files_and_all_mismatched(spark, scratch):
    only_bad = {k: v for k, v in scenario.FILES.items() if k.endswith(("202407.csv.gz", "202411.csv.gz"))}
    store = fresh_store(spark, scratch / "bad", only_bad)
    result = ingest_run(store, run_time=utc(2026, 5, 2))
    assert result.outcome == "ALL_FILES_MISMATCH"
    assert store.read(T.bronze).count() == 0 and store.read(T.ledger).count() == 0
    store = fresh_store(spark, scratch / "none", {})
    assert ingest_run(store, run_time=utc(2026, 5, 2)).outcome == "NO_NEW_FILES"


def test_malformed_line_fails_its_file(spark, scratch):
    files = dict(scenario.FILES)
    key = scenario.PREFIX + "LOAN_MONTHLY_202409.csv.gz"
    files[key] = files[key] + ['"totals for ops only"']
    store = fresh_store(spark, scratch / "feed", files)
    result = ingest_run(store, run_time=utc(2026, 5, 2))
    got = statuses(result)
    assert result.outcome == "LOAD_FAILURE"
    assert got["202409.csv.gz"][:2] == ("LOAD_FAILED", 0)
    ledger = {r.file_name.split("_")[-1]: r for r in store.read(T.ledger).collect()}
    assert ledger["202409.csv.gz"].errors_seen == 1 and ledger["202409.csv.gz"].first_error == "malformed line 16"
    assert store.read(T.bronze).count() == 17


def test_file_without_bytes_is_a_schema_mismatch(spark, scratch):
    folder = scenario.write_feed(spark, scratch / "feed")
    stage = spark.read.parquet(str(folder / "stage_files.parquet"))
    empty = spark.createDataFrame([(scenario.PREFIX + "LOAN_MONTHLY_202412.csv.gz", 0, utc(2026, 5, 1))], stage.schema)
    stage = spark.createDataFrame(stage.collect(), stage.schema).unionByName(empty)
    write_table(stage, folder, "stage_files")
    store = TableStore(spark, str(folder)).with_fresh_writes("empty-file")
    row = ingest_and_merge_run(store, run_time=utc(2026, 5, 2)).first()
    assert (row.outcome, row.files_loaded) == ("SUCCESS_SKIPPED_FILES", 3)
    assert "202412" not in "".join(r["file_name"] for r in store.read(T.ledger).collect())
    only_empty = fresh_store(spark, scratch / "none", {})
    write_table(empty, scratch / "none", "stage_files")
    result = ingest_run(only_empty, run_time=utc(2026, 5, 2))
    assert statuses(result) == {"202412.csv.gz": ("SCHEMA_MISMATCH", 0, "ALL_FILES_MISMATCH")}


def test_run_report_names_all_files_and_results(spark, scratch):
    store = fresh_store(spark, scratch / "feed")
    ingest_run(store, run_time=utc(2026, 5, 2))
    events = store.read(T.audit).orderBy("seq").collect()
    assert [e.step for e in events] == ["start", "discover", "schema_check", "load", "end"]
    assert events[1].message == f"5 new files: {', '.join(sorted(scenario.FILES))}"
    report = json.loads(events[3].message)
    assert [(r["status"], r["rows_loaded"]) for r in report] == [("LOADED", 11), ("LOADED", 14), ("LOADED", 6)]


def test_all_files_pass_gives_success(spark, scratch):
    good = {k: v for k, v in scenario.FILES.items() if k.endswith(("202408.csv.gz", "202409.csv.gz"))}
    store = fresh_store(spark, scratch / "feed", good)
    result = ingest_run(store, run_time=utc(2026, 5, 2))
    assert result.outcome == "SUCCESS"
    assert {r.status for r in result.files.collect()} == {"LOADED"}
    assert store.read(T.bronze).count() == 25


def test_scheduled_run_over_delivered_gzip_files(spark, scratch):
    from tests.builders import write_stage

    scenario.write_feed(spark, scratch / "feed", {})
    write_stage(scratch / "stage", scenario.FILES)
    store = TableStore(spark, str(scratch / "feed"), stage_root=str(scratch / "stage")).with_fresh_writes("files")
    result = ingest_and_merge_run(store, run_time=utc(2026, 5, 2)).first()
    assert (result.outcome, result.files_loaded, result.rows_inserted) == ("SUCCESS_SKIPPED_FILES", 3, 16)
    gold = {r.loan_id: (r.updated_at, r.state) for r in store.read(T.gold).collect()}
    assert gold == scenario.EXPECTED_SILVER


def test_order_check_rejects_shifted_columns_and_bronze_counts_as_loaded(spark, scratch):
    from tests.builders import HEADER

    swapped = [HEADER.replace('"balance"|"interest_rate"', '"interest_rate"|"balance"')] + [
        "|".join(r.split("|")[i] for i in (0, 1, 2, 4, 3, 5, 6, 7, 8)) for r in scenario.AUGUST]
    files = {scenario.PREFIX + "LOAN_MONTHLY_202408.csv.gz": swapped,
             scenario.PREFIX + "LOAN_MONTHLY_202409.csv.gz": scenario.FILES[scenario.PREFIX + "LOAN_MONTHLY_202409.csv.gz"]}
    store = fresh_store(spark, scratch / "feed", files)
    plain = statuses(ingest_run(store.with_fresh_writes("a"), run_time=utc(2026, 5, 2)))
    assert plain["202408.csv.gz"][0] == "LOADED"
    checked = statuses(ingest_run(store.with_fresh_writes("b"), run_time=utc(2026, 5, 2), check_order=True))
    assert checked["202408.csv.gz"][0] == "SCHEMA_MISMATCH" and checked["202409.csv.gz"][0] == "LOADED"


def test_bronze_load_without_ledger_row_counts_only_when_asked(spark, scratch):
    from feedgate.operators.load import bronze_rows
    from feedgate.sources.delimited import delimited_rows
    from tests.builders import lines_frame, write_table

    august = scenario.PREFIX + "LOAN_MONTHLY_202408.csv.gz"
    september = scenario.PREFIX + "LOAN_MONTHLY_202409.csv.gz"
    folder = scenario.write_feed(spark, scratch / "feed", {august: scenario.FILES[august], september: scenario.FILES[september]})
    # August reached bronze in an earlier run that crashed before writing its ledger row.
    payload = ["reporting_month", "loan_id", "servicer_name", "balance", "interest_rate", "state", "updated_at",
               "loan_id_reporting_month", "testing_note"]
    rows = delimited_rows(lines_frame(spark, {august: scenario.FILES[august]}), payload)
    loaded = bronze_rows(rows, F.lit(utc(2026, 4, 1)).cast("timestamp"), LOAN_FEED.file_month_pattern)
    write_table(loaded, folder, "raw_loan_monthly")
    store = TableStore(spark, str(folder))
    by_ledger = statuses(ingest_run(store.with_fresh_writes("a"), run_time=utc(2026, 5, 2)))
    assert by_ledger["202408.csv.gz"][0] == "LOADED"
    by_bronze = statuses(ingest_run(store.with_fresh_writes("b"), run_time=utc(2026, 5, 2), count_bronze_loads=True))
    assert by_bronze["202408.csv.gz"][0] == "LOAD_SKIPPED" and by_bronze["202409.csv.gz"][0] == "LOADED"
