"""Every job runs over the odd sample tables (nulls, repeated rows, repeated keys), and repair laws hold."""

from __future__ import annotations

import inspect
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from feedgate.jobs import audit as audit_jobs
from feedgate.jobs import deliveries as delivery_jobs
from feedgate.jobs import load as load_jobs
from feedgate.jobs import quality as quality_jobs
from feedgate.jobs import silver as silver_jobs
from feedgate.jobs import stage as stage_jobs
from feedgate.jobs import streaming as streaming_jobs
from feedgate.operators import monitoring

MODULES = [audit_jobs, delivery_jobs, load_jobs, quality_jobs, silver_jobs, stage_jobs, streaming_jobs]


def jobs():
    found = []
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                found.append(fn)
    return found


@pytest.fixture(scope="module")
def odd_tables(data_dir: Path) -> str:
    folder = data_dir / "odd" if (data_dir / "odd").exists() else data_dir.parent / "odd"
    if not (folder / "raw_loan_monthly.parquet").exists():
        pytest.skip("no odd table set next to the sample tables")
    return str(folder)


def test_every_job_is_found():
    assert len(jobs()) >= 70


@pytest.mark.parametrize("job", jobs(), ids=lambda j: j.__name__)
def test_job_runs_on_odd_tables(spark, odd_tables, job):
    df = job(spark, odd_tables)
    df.write.format("noop").mode("overwrite").save()
    assert df.columns


def test_repaired_ledger_has_no_gaps(spark, odd_tables):
    bronze = spark.read.parquet(f"{odd_tables}/raw_loan_monthly.parquet")
    ledger = spark.read.parquet(f"{odd_tables}/load_history.parquet")
    gaps = monitoring.ledger_gaps(bronze, ledger)
    repaired = ledger.unionByName(monitoring.ledger_repair_rows(gaps, "repair-run"))
    assert monitoring.ledger_gaps(bronze, repaired).count() == 0
    counts = {r.file_unique_key: r.rows_loaded for r in gaps.collect()}
    for key, n in counts.items():
        assert bronze.filter(F.col("file_unique_key") == key).select("file_record_unique_key").distinct().count() == n
