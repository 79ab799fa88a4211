"""Admitting files that add columns: new columns appended, old rows NULL, or a stop."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedgate.operators.evolve import SchemaEvolutionStopped, evolve_schema
from feedgate.sources.tables import load_contract
from tests import scenario
from tests.builders import bronze, bronze_row, contract_frame, lines_frame


def test_new_header_names_extend_bronze(spark):
    files = {k: v for k, v in scenario.FILES.items() if k.endswith(("202411.csv.gz", "202408.csv.gz"))}
    old = bronze(spark, [bronze_row("A", 1, "k", "t")])
    gold = spark.createDataFrame([("other",)], "file_name string")
    result = evolve_schema(old, lines_frame(spark, files), load_contract(contract_frame(spark)), gold)
    assert result.new_columns == ("branch_code",)
    rows = result.rows
    assert rows.columns[-1] == "branch_code" and len(rows.columns) == 16
    assert rows.filter(F.col("file_unique_key") == "A").first().branch_code is None
    added = rows.filter(F.col("file_name").endswith("202411.csv.gz")).orderBy("file_row_number").collect()
    assert [(r.file_row_number, r.branch_code, r.loan_id, r.state, r.balance) for r in added] == [
        (1, "310", "HB-0012", "ME", "401990.55"), (2, "317", "44120931", "OHIO", "95210.00")]
    assert all(r.loaded_at is None and r.file_unique_key is None for r in added)
    # Files without new names are not admitted here.
    assert rows.filter(F.col("file_name") == scenario.PREFIX + "LOAN_MONTHLY_202408.csv.gz").count() == 0


def test_stop_policy_raises_before_writing(spark):
    files = {k: v for k, v in scenario.FILES.items() if k.endswith("202411.csv.gz")}
    old = bronze(spark, [bronze_row("A", 1, "k", "t")])
    gold = spark.createDataFrame([], "file_name string")
    with pytest.raises(SchemaEvolutionStopped):
        evolve_schema(old, lines_frame(spark, files), load_contract(contract_frame(spark)), gold, policy="stop")


def test_merged_files_are_not_admitted(spark):
    files = {k: v for k, v in scenario.FILES.items() if k.endswith("202411.csv.gz")}
    old = bronze(spark, [bronze_row("A", 1, "k", "t")])
    gold = spark.createDataFrame([(next(iter(files)),)], "file_name string")
    result = evolve_schema(old, lines_frame(spark, files), load_contract(contract_frame(spark)), gold)
    assert result.new_columns == () and result.rows.count() == 1


def test_names_that_differ_in_case_only_are_columns_of_their_own(spark, scratch):
    files = {"F.csv": ['"LOAN_ID"|"balance"|"Loan_Id"', '"L1"|"5.00"|"L2"']}
    old = bronze(spark, [bronze_row("A", 1, "k", "t")])
    gold = spark.createDataFrame([], "file_name string")
    before = spark.conf.get("spark.sql.caseSensitive")
    try:
        result = evolve_schema(old, lines_frame(spark, files), load_contract(contract_frame(spark)), gold)
        result.rows.write.parquet(str(scratch / "rows"))
        rows = spark.read.parquet(str(scratch / "rows"))
        assert rows.columns[15:] == ["LOAN_ID", "Loan_Id"]
        new = rows.filter("file_name = 'F.csv'").select("loan_id", "balance", "LOAN_ID", "Loan_Id").collect()
        assert [tuple(r) for r in new] == [(None, "5.00", "L1", "L2")]
        assert rows.filter("file_unique_key = 'A'").select("LOAN_ID", "Loan_Id").collect() == [(None, None)]
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)
