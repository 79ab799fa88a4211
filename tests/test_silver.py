"""The clean view and its variants on small made-up histories."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedgate.operators import silver
from feedgate.operators.quality import accepted_rows
from tests import scenario
from tests.builders import bronze, bronze_row, lines_frame
from feedgate.operators.load import bronze_rows
from feedgate.sources.delimited import delimited_rows
from tests.builders import utc

PAYLOAD = ["reporting_month", "loan_id", "servicer_name", "balance", "interest_rate", "state", "updated_at",
           "loan_id_reporting_month", "testing_note"]


def scenario_bronze(spark):
    files = {k: v for k, v in scenario.FILES.items() if "202407" not in k and "202411" not in k}
    rows = delimited_rows(lines_frame(spark, files), PAYLOAD)
    return bronze_rows(rows, F.lit(utc(2026, 4, 1)).cast("timestamp"), r"LOAN_MONTHLY_(\d{6})\.csv\.gz")


def test_scenario_clean_view(spark):
    b = scenario_bronze(spark)
    assert b.count() == 31
    view = {r.loan_id: (r.updated_at, r.state) for r in silver.silver_clean_view(b).collect()}
    assert view == scenario.EXPECTED_SILVER


def test_exact_duplicates_resolve_to_the_later_row(spark):
    b = scenario_bronze(spark)
    row = silver.silver_clean_view(b).filter(F.col("loan_id") == "HB-0101").first()
    assert row.file_row_number == 9


def test_latest_by_text_ignores_offsets_and_null_wins(spark):
    # Made-up rows: text order says +09:00 at 01:00 beats -05:00 at 23:00 the day before.
    rows = [
        bronze_row("A", 1, "k1", "2025-03-02T01:00:00+09:00"),
        bronze_row("A", 2, "k1", "2025-03-01T23:00:00-05:00"),
        bronze_row("A", 3, "k2", "2025-03-01T00:00:00Z"),
        bronze_row("A", 4, "k2", None),
        bronze_row("A", 5, None, "x"),
        bronze_row("A", 6, None, "y"),
        bronze_row("A", 7, "k3 ", "a"),
        bronze_row("A", 8, "K3", "b"),
    ]
    df = bronze(spark, rows)
    got = {r.loan_id: r.file_row_number for r in silver.latest_record_per_key(df).collect()}
    assert got == {"k1": 1, "k2": 4, None: 6, "k3 ": 7, "K3": 8}
    keyed = [r for r in rows if r[7] is not None] + [bronze_row("A", 9, "k4", "soon"),
                                                     bronze_row("A", 10, "k4", "2020-01-01T00:00:00Z")]
    # A second load of the same size makes the count threshold 0, so both loads pass.
    filler = [bronze_row("B", i, f"f{i}", "t") for i in range(1, len(keyed) + 1)]
    by_instant = {r.loan_id: r.file_row_number
                  for r in silver.latest_record_by_instant(bronze(spark, keyed + filler)).collect()}
    assert by_instant["k1"] == 2 and by_instant["k2"] == 4 and by_instant["k4"] == 10


def test_fallback_when_newest_row_is_rejected(spark):
    b = scenario_bronze(spark)
    view = silver.silver_clean_view(b)
    fallback = {r.loan_id: r for r in silver.silver_fallback_loans(b, view).collect()}
    assert fallback["HB-0007"].silver_updated_at == "2024-09-02T09:15:00-04:00"
    assert fallback["HB-0007"].raw_latest_updated_at == "2024-10-02T09:15:00-04:00"
    assert all(r.in_silver for r in fallback.values())


def test_row_scope_keeps_good_rows_of_bad_loads(spark):
    rows = [bronze_row("A", i, f"a{i}", "t1") for i in range(1, 6)]
    rows += [bronze_row("B", i, f"a{i}", "t2") for i in range(1, 5)] + [bronze_row("B", 5, "a5", "t3", balance="-1")]
    df = bronze(spark, rows)
    load_scope = {r.loan_id: r.file_unique_key for r in silver.silver_clean_view(df).collect()}
    row_scope = {r.loan_id: r.file_unique_key for r in silver.silver_clean_view(df, scope="row").collect()}
    assert set(load_scope.values()) == {"A"}
    assert row_scope == {"a1": "B", "a2": "B", "a3": "B", "a4": "B", "a5": "A"}
    assert set(load_scope) <= set(row_scope)


def test_as_of_only_sees_earlier_loads(spark):
    b = scenario_bronze(spark)
    later = b.withColumn("loaded_at", F.when(F.col("file_month") == "2024-09", F.lit(utc(2026, 5, 1)))
                         .otherwise(F.col("loaded_at")))
    view = silver.silver_as_of(later, F.lit(utc(2026, 4, 15)).cast("timestamp"))
    # Without September, August (11 rows) passes against October (6 rows): threshold ceil(2.5 * 3.54) = 9.
    assert {r.file_month for r in view.collect()} == {"2024-08"} and view.count() == 11
    full = silver.silver_as_of(later, F.lit(utc(2027, 1, 1)).cast("timestamp"))
    assert full.count() == 16


def test_gold_snapshot_keeps_state(spark):
    rows = [bronze_row("A", 1, "k", "t1", state="GUAM"), bronze_row("B", 1, "k", "t2", state="OHIO"),
            bronze_row("B", 2, None, "t9")]
    got = silver.gold_current_snapshot(bronze(spark, rows)).collect()
    assert [(r.loan_id, r.state) for r in got] == [("k", "OHIO")]


def test_accepted_rows_are_whole_loads(spark):
    b = scenario_bronze(spark)
    assert accepted_rows(b).count() == 25
