"""Typed records, monthly balances, and loading past malformed lines."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from feedgate.config import LOAN_FEED
from feedgate.jobs import load as load_jobs
from feedgate.operators.portfolio import portfolio_roll_forward, typed_records
from feedgate.plans import ingest
from tests import scenario
from tests.builders import bronze, bronze_row


def test_unreadable_values_are_named(spark):
    rows = [
        bronze_row("A", 1, "L1", "2026-01-01T10:00:00+02:00", balance=" -7.005", rate="4.57%", reporting="2024-3"),
        bronze_row("A", 2, "L2", "yesterday", balance="9" * 40, rate=None, reporting="2024-13"),
    ]
    good, bad = typed_records(bronze(spark, rows)).orderBy("loan_id").collect()
    assert (good.file_month, good.reporting_month) == (date(2026, 1, 1), date(2024, 3, 1))
    assert (good.balance, good.interest_rate, good.unreadable) == (Decimal("-7.01"), Decimal("4.57"), None)
    assert (bad.balance, bad.interest_rate, bad.unreadable) == (None, None, "reporting_month,balance,updated_at")


def test_balances_roll_forward(spark):
    def load(name: str, month: str, loans: dict[str, str | None]) -> list[tuple]:
        return [bronze_row(name, i, loan, "2026-01-01", month=month, balance=b) for i, (loan, b) in enumerate(loans.items(), 1)]

    rows = load("A", "2026-01", {"L1": "10", "L2": "5.005"}) + load("B", "2026-03", {"L1": "12", "L3": "1"})
    first, second = (tuple(r) for r in portfolio_roll_forward(bronze(spark, rows)).orderBy("file_month").collect())
    amounts = [Decimal(x) for x in ("0.00", "15.01", "0.00", "0.00", "15.01")]
    assert first == ("monthly/SVC", "2026-01", None, 0, amounts[0], 2, amounts[1], 0, amounts[2], amounts[3], 2, amounts[4])
    amounts = [Decimal(x) for x in ("15.01", "1.00", "5.01", "2.00", "13.00")]
    assert second == ("monthly/SVC", "2026-03", "2026-01", 2, amounts[0], 1, amounts[1], 1, amounts[2], amounts[3], 2, amounts[4])


def test_good_rows_load_past_malformed_lines(spark, scratch):
    name = scenario.PREFIX + "LOAN_MONTHLY_202408.csv.gz"
    lines = list(scenario.FILES[name])
    lines.insert(3, "made up|for the test")
    scenario.write_feed(spark, scratch, {name: lines})
    rows = load_jobs.partial_file_load(spark, str(scratch))
    assert sorted(r.file_row_number for r in rows.collect()) == [n for n in range(1, len(lines)) if n != 3]


def test_lines_of_merged_files_are_not_parsed(spark, scratch, monkeypatch):
    scenario.write_feed(spark, scratch)
    merged = scenario.PREFIX + "LOAN_MONTHLY_202408.csv.gz"
    gold = bronze(spark, [bronze_row("A", 1, "L1", "2026-01-01", file_name=merged)])
    gold.write.mode("overwrite").parquet(str(scratch / f"{LOAN_FEED.tables.gold}.parquet"))
    parsed = []

    def profile(lines):
        parsed.append({r.file_name for r in lines.select("file_name").distinct().collect()})
        return original(lines)

    original = ingest.checkpointed_profile
    monkeypatch.setattr(ingest, "checkpointed_profile", profile)
    load_jobs.ingest_run(spark, str(scratch))
    assert parsed == [set(scenario.FILES) - {merged}]
