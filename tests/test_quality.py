"""Row rules and the row-count gate on small made-up bronze tables."""

from __future__ import annotations

import math
import statistics

from pyspark.sql import functions as F

from feedgate.operators import quality
from tests.builders import bronze, bronze_row


def test_rules_flag_exactly_the_bad_rows(spark):
    # Made-up rows for the test: one clean row and one per rule, plus edge values.
    rows = [
        bronze_row("L1", 1, "A", "t1"),
        bronze_row("L1", 2, None, "t1"),
        bronze_row("L1", 3, "B", "t1", reporting=None),
        bronze_row("L1", 4, "C", "t1", business_key=None),
        bronze_row("L1", 5, "D", "t1", balance="-0.005"),
        bronze_row("L1", 6, "E", "t1", balance="-0.004"),
        bronze_row("L1", 7, "F", "t1", balance="N/A"),
        bronze_row("L1", 8, "G", "t1", balance="1,234.50"),
        bronze_row("L1", 9, "H", "t1", rate="25.004%"),
        bronze_row("L1", 10, "I", "t1", rate="25.005%"),
        bronze_row("L1", 11, "J", "t1", rate="-1%"),
        bronze_row("L1", 12, "K", "t1", rate="%"),
        bronze_row("L1", 13, "L", "t1", rate=None, balance=None),
        bronze_row("L1", 14, "M", "t1", rate="0%", balance=" 5 "),
        bronze_row("L1", 15, "", "t1", reporting=""),
    ]
    df = bronze(spark, rows)
    bad = {r.file_row_number for r in quality.bad_records(df).collect()}
    assert bad == {2, 3, 4, 5, 7, 8, 10, 11, 12}
    reasons = {r.file_row_number: r.reasons for r in quality.quarantine_records(df).collect()}
    assert reasons[2] == ["null_loan_id", "null_business_key"]
    assert reasons[7] == ["balance_not_numeric"]
    assert reasons[10] == ["rate_out_of_range"]
    assert reasons[12] == ["rate_not_numeric"]
    assert {r.file_row_number for r in quality.rule_negative_balance(df).collect()} == {5}
    assert {r.file_row_number for r in quality.rule_rate_range(df).collect()} == {10, 11}
    assert {r.file_row_number for r in quality.rule_required_columns(df).collect()} == {2, 3, 4}


def test_threshold_has_no_mean_term(spark):
    rows = []
    for load, n in (("A", 10), ("B", 12), ("C", 5)):
        rows += [bronze_row(load, i, f"x{i}", "t") for i in range(1, n + 1)]
    verdict = {r.file_unique_key: r for r in quality.row_count_verdict(bronze(spark, rows)).collect()}
    expected = math.ceil(2.5 * statistics.stdev([10, 12, 5]))
    assert expected == 10
    assert {k: (v.threshold, v.file_record_count_evaluation) for k, v in verdict.items()} == {
        "A": (10, "Pass"), "B": (10, "Pass"), "C": (10, "Fail")}


def test_equal_loads_give_zero_threshold_and_single_load_fails(spark):
    rows = [bronze_row(load, i, "x", "t") for load in ("A", "B") for i in range(1, 4)]
    assert {r.threshold for r in quality.row_count_threshold(bronze(spark, rows)).collect()} == {0}
    one = quality.row_count_verdict(bronze(spark, rows[:3])).first()
    assert one.threshold is None and one.file_record_count_evaluation == "Fail"


def test_load_gates_and_reasons(spark):
    # Twelve normal loads keep the spread small enough for 40-row loads to pass.
    rows = []
    for n in range(12):
        rows += [bronze_row(f"A{n:02d}", i, f"a{i}", "t") for i in range(1, 41)]
    rows += [bronze_row("B", i, f"b{i}", "t") for i in range(1, 40)] + [bronze_row("B", 40, None, "t")]
    rows += [bronze_row("C", 1, "c", "t"), bronze_row("C", 2, "c", "t", balance="-5")]
    rows += [bronze_row("D", 1, "d", "t")]
    counts = [40] * 13 + [2, 1]
    threshold = math.ceil(2.5 * statistics.stdev(counts))
    gates = {r.file_unique_key: r for r in quality.load_gates(bronze(spark, rows)).collect()}
    assert {g.threshold for g in gates.values()} == {threshold} and threshold <= 40
    assert gates["A00"].accepted and gates["A00"].reject_reason is None
    assert gates["B"].reject_reason == "bad_records" and gates["B"].bad_rows == 1
    assert gates["C"].reject_reason == "both"
    assert gates["D"].reject_reason == "low_count"
    accepted = quality.accepted_rows(bronze(spark, rows))
    assert accepted.select("file_unique_key").distinct().count() == 12
    row_scope = quality.accepted_rows(bronze(spark, rows), scope="row")
    assert row_scope.count() == 12 * 40 + 39


def test_exclusions_keep_repeated_rows(spark):
    rows = [bronze_row("A", i, f"a{i}", "t") for i in range(1, 6)] * 2
    rows += [bronze_row("B", i, f"b{i}", "t") for i in range(1, 10)]
    df = bronze(spark, rows)
    assert quality.exclude_bad_record_loads(df).count() == 19
    kept = quality.exclude_low_count_loads(df)
    assert kept.filter(F.col("file_unique_key") == "A").count() == 10
