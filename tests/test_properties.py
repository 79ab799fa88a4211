"""Laws the clean view and the gates keep, whatever the input order or partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedgate.config import BRONZE_COLUMNS
from feedgate.operators import quality, silver
from tests.builders import ordered


def bronze_sample(spark, tables_small):
    return spark.read.parquet(f"{tables_small}/raw_loan_monthly.parquet")


def test_clean_view_has_one_row_per_loan(spark, tables_small):
    view = silver.silver_clean_view(bronze_sample(spark, tables_small))
    assert view.count() == view.select("loan_id").distinct().count()
    assert view.filter(F.col("loan_id").isNull()).count() == 0


def test_result_does_not_depend_on_order_or_partitioning(spark, tables_small):
    bronze = bronze_sample(spark, tables_small)
    shuffled = bronze.repartition(13, F.rand(seed=3)).orderBy(F.rand(seed=5))
    assert ordered(silver.silver_clean_view(bronze).collect()) == ordered(silver.silver_clean_view(shuffled).collect())
    assert ordered(quality.load_gates(bronze).collect()) == ordered(quality.load_gates(shuffled).collect())


def test_accepted_and_rejected_rows_make_up_bronze(spark, tables_small):
    bronze = bronze_sample(spark, tables_small)
    accepted = quality.accepted_rows(bronze)
    gates = quality.load_gates(bronze)
    rejected = bronze.join(gates.filter(~F.col("accepted")).select("file_unique_key"), "file_unique_key", "left_semi")
    assert accepted.count() + rejected.count() == bronze.count()
    assert ordered(accepted.unionByName(rejected.select(*BRONZE_COLUMNS)).collect()) == ordered(bronze.collect())
    accepted_sizes = gates.filter("accepted").agg(F.sum("record_count")).first()[0]
    assert accepted_sizes == accepted.count()


def test_row_scope_covers_every_loan_of_the_load_scope(spark, tables_small):
    bronze = bronze_sample(spark, tables_small)
    load_scope = {r.loan_id for r in silver.silver_clean_view(bronze).select("loan_id").collect()}
    row_scope = {r.loan_id for r in silver.silver_clean_view(bronze, scope="row").select("loan_id").collect()}
    assert load_scope <= row_scope
