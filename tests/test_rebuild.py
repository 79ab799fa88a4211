"""The one-job gold rebuild against a month-by-month replay of the merges."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedgate.operators.silver import silver_clean_view
from feedgate.plans.rebuild import REBUILT_COLUMNS, rebuild_plan
from tests.builders import bronze, bronze_row, ordered


def replay(df):
    """Gold built the slow way: one clean view per month, inserting what gold lacks."""
    months = sorted(r.file_month for r in df.select("file_month").distinct().collect() if r.file_month)
    gold = {}
    for m in months:
        for r in silver_clean_view(df.filter(F.col("file_month") <= m)).select(*REBUILT_COLUMNS).collect():
            gold.setdefault(r.file_record_unique_key, tuple(r) + (m,))
    return ordered(gold.values())


def history(spark):
    # Made-up history: sizes change over time so that loads pass, then fail, then pass the count gate.
    rows = []
    sizes = {"2025-01": 10, "2025-02": 10, "2025-03": 30, "2025-04": 11, "2025-05": 2, "2025-06": 12,
             "2025-07": 12}
    for month, n in sizes.items():
        load = f"L{month}"
        for i in range(1, n + 1):
            loan = f"k{i % 9}"
            rows.append(bronze_row(load, i, loan, f"{month}-{i:02d}", month=month, reporting=month))
    rows.append(bronze_row("Lbad", 1, "k1", "2025-09-99", month="2025-04", balance="-3"))
    rows += [bronze_row("Lbad", i, f"k{i}", "2025-09-99", month="2025-04") for i in range(2, 12)]
    rows.append(bronze_row("Lnull", 1, "k2", "2030-01-01", month=None))
    return bronze(spark, rows)


def test_rebuild_equals_monthly_replay(spark):
    df = history(spark)
    fast = ordered(rebuild_plan(df).collect())
    assert fast == replay(df)
    assert all(r[-1] is not None for r in fast)
