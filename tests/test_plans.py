"""Physical plans: no Python in the row path, and hot keys combined before they are shuffled."""

from __future__ import annotations

import pytest

from feedgate.jobs import audit as audit_jobs
from feedgate.jobs import quality as quality_jobs
from feedgate.jobs import silver as silver_jobs
from feedgate.jobs import stage as stage_jobs

JOBS = [
    silver_jobs.silver_clean_view, silver_jobs.latest_record_by_instant, silver_jobs.row_scope_quality_filter,
    quality_jobs.load_quality_summary, quality_jobs.bad_records, audit_jobs.duplicate_business_keys,
    audit_jobs.repeated_bronze_rows, stage_jobs.delimited_scan, stage_jobs.infer_file_schemas,
    stage_jobs.schema_diff, audit_jobs.audit_run_state,
]


def physical_plan(spark, df) -> str:
    df.createOrReplaceTempView("plan_under_test")
    return spark.sql("EXPLAIN FORMATTED SELECT * FROM plan_under_test").first()[0]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, tables_small, job):
    plan = physical_plan(spark, job(spark, tables_small))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_latest_row_is_combined_before_the_shuffle(spark, tables_small):
    plan = physical_plan(spark, silver_jobs.silver_clean_view(spark, tables_small))
    assert "partial_max(struct(" in plan
