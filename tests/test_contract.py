"""Schema inference and the contract comparison on made-up staged files."""

from __future__ import annotations

from feedgate.operators import contract as contract_ops
from feedgate.sources.tables import load_contract
from tests import scenario
from tests.builders import HEADER, contract_frame, lines_frame, ordered


def diff_rows(spark, files, widen=False):
    contract = load_contract(contract_frame(spark))
    inferred = contract_ops.infer_file_schemas(lines_frame(spark, files))
    return contract, inferred, contract_ops.schema_diff(inferred, contract, widen)


def test_scenario_reports_the_three_mismatches(spark):
    _, _, diff = diff_rows(spark, scenario.FILES)
    got = ordered((r.inbound_file_name.split("_")[-1], r.inbound_file_column_name, r.inbound_file_order_id,
                   r.inbound_file_datatype, r.admin_file_schema_column_name, r.admin_file_schema_order_id,
                   r.admin_file_schema_datatype, r.admin_file_name) for r in diff.collect())
    assert got == ordered([
        ("202407.csv.gz", None, None, None, "testing_note", 8, "TEXT", "file_schema_contract"),
        ("202411.csv.gz", None, None, None, "interest_rate", 4, "TEXT", "file_schema_contract"),
        ("202411.csv.gz", "branch_code", 2, "NUMBER(38, 0)", None, None, None, "file_schema_contract"),
    ])


def test_inference_rules(spark):
    # Made-up file: numbers with leading zeros and signs, ISO times, mixed columns and a short line.
    files = {"f": [
        '"n"|"t"|"m"|"e"|"s"',
        '007|"2025-01-01T00:00:00Z"|12|| x',
        '-12.345|"2025-01-01T00:00:00.5+05:30"|"a"||1',
        '0.5|"2025-01-01T00:00:00"|7||2',
        "1|2",
    ]}
    types = {r.column_name: r.type for r in contract_ops.infer_file_schemas(lines_frame(spark, files)).collect()}
    assert types == {"n": "NUMBER(5, 3)", "t": "TIMESTAMP_NTZ", "m": "TEXT", "e": "TEXT", "s": "TEXT"}


def test_precision_widening_and_case(spark):
    jumbo = scenario.AUGUST[:3] + ['"2026-01"|"X1"|"S"|1234567.00|1%|"AK"|"2026-01-01T00:00:00Z"|"X12026-01"|']
    upper = [HEADER.upper()] + scenario.AUGUST[:3]
    files = {"jumbo": [HEADER] + jumbo, "upper": upper}
    _, _, raw = diff_rows(spark, files)
    _, _, wide = diff_rows(spark, files, widen=True)
    raw_rows = {(r.inbound_file_name, r.inbound_file_column_name, r.admin_file_schema_column_name)
                for r in raw.collect()}
    wide_rows = {(r.inbound_file_name, r.inbound_file_column_name, r.admin_file_schema_column_name)
                 for r in wide.collect()}
    assert ("jumbo", "balance", None) in raw_rows and ("jumbo", None, "balance") in raw_rows
    assert not any(name == "jumbo" for name, _, _ in wide_rows)
    assert wide_rows <= raw_rows
    assert sum(1 for name, _, _ in raw_rows if name == "upper") == 18


def test_accepted_files_and_column_order(spark):
    swapped_header = HEADER.replace('"balance"|"interest_rate"', '"interest_rate"|"balance"')
    swapped = [swapped_header] + ["|".join(r.split("|")[i] for i in (0, 1, 2, 4, 3, 5, 6, 7, 8))
                                  for r in scenario.AUGUST]
    files = dict(scenario.FILES)
    files["swapped"] = swapped
    files["empty"] = []
    contract, inferred, diff = diff_rows(spark, {k: v for k, v in files.items() if v})
    lines = lines_frame(spark, {k: v for k, v in files.items() if v})
    accepted = {r.file_name for r in contract_ops.schema_accepted_files(lines, diff).collect()}
    assert accepted == {r.file_name for r in contract_ops.accepted_from_inferred(inferred, contract).collect()}
    assert accepted == {scenario.PREFIX + f"LOAN_MONTHLY_2024{m}.csv.gz" for m in ("08", "09", "10")} | {"swapped"}
    order = sorted((r.file_name, r.column_name, r.file_order_id, r.contract_order_id)
                   for r in contract_ops.column_order_check(inferred, diff, contract).collect())
    assert order == [("swapped", "balance", 4, 3), ("swapped", "interest_rate", 3, 4)]


def test_mismatch_lists_combine_to_the_whole(spark):
    _, _, diff = diff_rows(spark, scenario.FILES)
    combined = contract_ops.combine_mismatches(contract_ops.mismatch_lists(diff))
    assert ordered(combined.collect()) == ordered(diff.collect())
    # Checking a file alone gives the same rows as checking it with the others.
    alone = diff_rows(spark, {k: v for k, v in scenario.FILES.items() if k.endswith("202411.csv.gz")})[2]
    assert ordered(alone.collect()) == ordered(
        r for r in diff.collect() if r.inbound_file_name.endswith("202411.csv.gz"))


def test_mismatch_report_json(spark):
    _, _, diff = diff_rows(spark, scenario.FILES)
    reports = {r.inbound_file_name.split("_")[-1]: r for r in contract_ops.mismatch_report_json(diff).collect()}
    november = reports["202411.csv.gz"]
    assert november.n_mismatches == 2
    assert november.report == (
        '[{"ADMIN_FILE_NAME":"file_schema_contract","ADMIN_FILE_SCHEMA_COLUMN_NAME":"interest_rate",'
        '"ADMIN_FILE_SCHEMA_DATATYPE":"TEXT","ADMIN_FILE_SCHEMA_ORDER_ID":4,'
        '"INBOUND_FILE_NAME":"monthly/HARBOR/LOAN_MONTHLY_202411.csv.gz"},'
        '{"ADMIN_FILE_NAME":"file_schema_contract","INBOUND_FILE_COLUMN_NAME":"branch_code",'
        '"INBOUND_FILE_DATATYPE":"NUMBER(38, 0)","INBOUND_FILE_NAME":"monthly/HARBOR/LOAN_MONTHLY_202411.csv.gz",'
        '"INBOUND_FILE_ORDER_ID":2}]'
    )


def test_contract_projection(spark):
    rows = contract_ops.contract_projection(contract_frame(spark)).orderBy("field_position").collect()
    assert [(r.field_position, r.column_name, r.load_type) for r in rows][7] == (
        8, "loan_id + reporting_month", "string")
