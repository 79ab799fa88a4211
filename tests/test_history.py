"""Loan revisions, merged loads judged again, and runs that end in an error or merge late."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from feedgate.config import LOAN_FEED
from feedgate.functions.text import decimal2
from feedgate.operators.audit import audit_run_state
from feedgate.operators.history import gold_integrity_audit, loan_revision_history
from feedgate.plans import ingest
from feedgate.store import TableStore
from tests import scenario
from tests.builders import bronze, bronze_row, utc

T = LOAN_FEED.tables


def scenario_store(spark, folder) -> TableStore:
    scenario.write_feed(spark, folder, None)
    return TableStore(spark, str(folder)).with_fresh_writes("test-run")


def test_revisions_show_what_changed(spark):
    rows = [
        bronze_row("A", 1, "L1", "2026-01-01", balance="10.00", rate="4%", state="AK"),
        bronze_row("A", 2, "L1", "2026-01-02", balance="10", rate="4.00%", state=None),
        bronze_row("B", 1, "L1", "2026-01-02", balance="10", rate="4.00%", state=None),  # delivered again
        bronze_row("B", 2, "L1", None, balance="12.00", rate=None, state=None),
    ]
    got = [tuple(r) for r in loan_revision_history(bronze(spark, rows)).orderBy("revision_no").select(
        "revision_no", "updated_at", "balance_changed", "interest_rate_changed", "state_changed", "previous_balance",
        "file_record_unique_key").collect()]
    assert got == [
        (1, "2026-01-01", None, None, None, None, "A-1"),
        (2, "2026-01-02", False, False, True, "10.00", "B-1"),
        (3, None, True, True, False, "10", "B-2"),
    ]


def test_integrity_audit_finds_missing_and_changed_rows(spark):
    rows = [bronze_row(load, i, f"L{i}", "2026-01-01") for load in "AB" for i in (1, 2)]
    changed = bronze_row("B", 2, "L2", "2026-01-01", balance="7.00")
    gold = bronze(spark, [*rows[:3], changed, bronze_row("C", 1, "L9", "2026-01-01")])
    got = {r.file_unique_key: tuple(r)[2:] for r in gold_integrity_audit(bronze(spark, rows + rows[:1]), gold).collect()}
    # Load A holds a repeated row, so its size differs from B's: the threshold is ceil(2.5 * 0.71) = 2.
    assert got == {"A": (2, 0, 0, True, True), "B": (2, 0, 1, True, False), "C": (1, 1, 0, False, False)}


def test_numbers_beyond_the_decimal_type_keep_their_sign(spark):
    df = spark.createDataFrame([("-" + "9" * 40,), ("9" * 40 + ".5",)], "v string")
    low, high = (r.d for r in df.select(decimal2(F.col("v")).alias("d")).collect())
    assert (low, high) == (Decimal("-" + "9" * 36 + ".99"), Decimal("9" * 36 + ".99"))


def test_an_unexpected_error_closes_the_run(spark, scratch, monkeypatch):
    def fail(*args, **kwargs):
        raise RuntimeError("disk on fire\nsecond line")

    store = scenario_store(spark, scratch / "feed")
    monkeypatch.setattr(ingest, "delimited_rows", fail)
    record = ingest.audited_ingest_run(store, run_time=utc(2026, 5, 2)).first()
    assert record.outcome == "ERROR" and record.processing_time_hhmmss.startswith("00:")
    assert record.exception_messages == f"\n--{ingest.SOME_MISMATCH_MESSAGE}\n--disk on fire\nsecond line"
    state = audit_run_state(store.read(T.audit).filter(F.col("run_id") == record.run_id)).first()
    assert state.has_end and state.final_status == "FAILURE"


def test_waiting_loads_are_merged_once(spark, scratch):
    store = scenario_store(spark, scratch / "feed")
    ingest.ingest_run(store, run_time=utc(2026, 5, 2))
    results = ingest.retry_failed_merge(store).collect()
    assert sum(r.rows_inserted for r in results) == store.read(T.gold).count() == 16
    assert {r.result for r in results} == {"MERGED", "REJECTED"}
    again = ingest.retry_failed_merge(store).collect()
    assert {(r.result, r.rows_inserted) for r in again} == {("REJECTED", 0)}
