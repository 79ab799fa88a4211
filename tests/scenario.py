"""A small delivery history that exercises every branch of a run.

Five monthly files from one servicer. All loans, names and values are made up
for the test:

* July lacks the testing_note column (schema mismatch);
* August holds eleven loans, one without balance and rate;
* September holds fourteen rows: five new loans, one of them delivered three
  times over, three revisions of a loan out of order, and a row older than
  August's;
* October holds six rows. Two are fine, but four break a rule, and the file is
  too short;
* November adds branch_code at position 2 and drops interest_rate (schema
  mismatch).

Load sizes 11, 14 and 6 have a sample standard deviation of 4.04, so the minimum
load size is ceil(10.1) = 11: August passes on the boundary, September passes and
October fails both gates. Sixteen loans remain.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import SparkSession

from tests.builders import BRONZE_DDL, HEADER, LINES_DDL, contract_frame, lines_of, write_table

PREFIX = "monthly/HARBOR/"


def q(v: str | None) -> str:
    return "" if v is None else '"' + v.replace('"', '""') + '"'


def row(month: str, loan: str | None, bare_loan: bool, servicer: str, balance: str | None, rate: str | None,
        state: str | None, updated: str, note: str | None, reporting: str | None = None) -> str:
    rep = month if reporting is None else reporting
    key = None if (loan is None or reporting == "") else f"{loan}{rep}"
    rep_text = "" if reporting == "" else q(rep)
    loan_text = "" if loan is None else (loan if bare_loan else q(loan))
    fields = [rep_text, loan_text, q(servicer), balance or "", rate or "", q(state), q(updated), q(key), q(note)]
    return "|".join(fields)


AUGUST = [
    row("2024-08", "HB-0007", False, "HARBOR", "118250.40", "6.125%", "VT", "2024-08-02T09:15:00-04:00", None),
    row("2024-08", "44120931", True, "HARBOR", "96310.75", "3.9%", "OHIO", "2024-08-30T18:00:00Z", "autopay"),
    row("2024-08", "HB-0012", False, "Harbor West", "402775.10", "2.875%", "ME", "2024-08-11T00:30:10-04:00", None),
    row("2024-08", "LN/88/A", False, "HARBOR", "7020", "0%", "GUAM", "2024-08-19T06:45:00+10:00", "in dispute, see file"),
    row("2024-08", "44120977", True, "Harbor West", "250000.00", "7.5%", "D.C.", "2024-08-07T12:00:00Z", None),
    row("2024-08", "HB-0033", False, "HARBOR", "15999.99", "11.25%", "PUERTO RICO", "2024-08-21T10:10:10Z", None),
    row("2024-08", "LN/90/C", False, "HARBOR", "333410.05", "4%", "WA", "2024-08-25T23:59:59-07:00", None),
    row("2024-08", "44121001", True, "HARBOR", "61200.3", "5.05%", "NEW MEXICO", "2024-08-14T08:08:08Z", None),
    row("2024-08", "HB-0041", False, "Harbor West", "88.8", "24.99%", "TX", "2024-08-28T14:20:00-05:00", None),
    row("2024-08", "LN/91/D", False, "HARBOR", "140000.5", "3.333%", "NEW JERSEY", "2024-08-05T05:05:05Z", None, reporting="2024-8"),
    row("2024-08", "HB-0058", False, "HARBOR", None, None, "OR", "2024-08-16T16:16:16-07:00", "balance to follow"),
]

COPIED = row("2024-09", "HB-0101", False, "HARBOR", "205050.50", "6%", "NV", "2024-09-09T09:09:09Z", None)
SEPTEMBER = [
    row("2024-09", "HB-0041", False, "Harbor West", "80.25", "24.99%", "TX", "2024-09-28T14:20:00-05:00", None),
    row("2024-09", "HB-0090", False, "HARBOR", "512300.00", "3.1%", "UTAH", "2024-09-01T01:00:00-06:00", None),
    row("2024-09", "LN/88/A", False, "HARBOR", "6900", "0%", "GUAM", "2024-09-03T06:45:00+10:00", 'offer "A"'),
    row("2024-09", "LN/88/A", False, "HARBOR", "6500", "1%", "GUAM", "2024-09-20T06:45:00+10:00", "settled"),
    row("2024-09", "LN/88/A", False, "HARBOR", "6700", "0%", "GUAM", "2024-09-11T06:45:00+10:00", None),
    row("2024-09", "44120931", True, "HARBOR", "95800.10", "3.9%", "OHIO", "2024-09-30T18:00:00Z", None),
    COPIED,
    COPIED,
    COPIED,
    row("2024-09", "44125500", True, "Harbor West", "71000.00", "8.2%", "ID", "2024-09-17T20:00:00-06:00", None),
    row("2024-09", "HB-0007", False, "HARBOR", "117900.00", "6.125%", "VT", "2024-09-02T09:15:00-04:00", None, reporting="2024-08"),
    row("2024-09", "LN/95/K", False, "HARBOR", "39999.00", "5%", "KS", "2024-09-12T11:00:00-05:00", None),
    row("2024-09", "HB-0033", False, "HARBOR", "16200.00", "11.25%", "PUERTO RICO", "2024-08-01T00:00:00Z", "sent late"),
    row("2024-09", "LN/96/M", False, "Harbor West", "620000.00", "2.5%", "HI", "2024-09-22T02:00:00-10:00", None),
]

OCTOBER = [
    row("2024-10", "HB-0007", False, "HARBOR", "117500.00", "6.125%", "VT", "2024-10-02T09:15:00-04:00", None),
    row("2024-10", "LN/90/C", False, "HARBOR", "332900.00", "30%", "WA", "2024-10-25T23:59:59-07:00", "rate too high"),
    row("2024-10", None, False, "HARBOR", "100.00", "5%", "WY", "2024-10-04T04:04:04Z", "no loan"),
    row("2024-10", "LN/95/K", False, "HARBOR", "39500.00", "5%", "KS", "2024-10-12T11:00:00-05:00", None),
    row("2024-10", "HB-0012", False, "Harbor West", "-5200.75", "2.875%", "ME", "2024-10-11T00:30:10-04:00", "below zero"),
    row("2024-10", "44120977", True, "Harbor West", "249000.00", "-1%", "D.C.", "2024-10-07T12:00:00Z", "rate below zero"),
]

JULY_HEADER = HEADER.removesuffix('|"testing_note"')
JULY = [r.replace("2024-08", "2024-07").rpartition("|")[0] for r in AUGUST[4:7]]
NOVEMBER_HEADER = '"reporting_month"|"loan_id"|"branch_code"|"servicer_name"|"balance"|"state"|"updated_at"|' \
                  '"loan_id + reporting_month"|"testing_note"'
NOVEMBER = [
    '"2024-11"|"HB-0012"|310|"Harbor West"|401990.55|"ME"|"2024-11-11T00:30:10-05:00"|"HB-00122024-11"|',
    '"2024-11"|44120931|317|"HARBOR"|95210.00|"OHIO"|"2024-11-29T18:00:00Z"|"441209312024-11"|"autopay ended"',
]

FILES = {
    PREFIX + "LOAN_MONTHLY_202407.csv.gz": [JULY_HEADER] + JULY,
    PREFIX + "LOAN_MONTHLY_202408.csv.gz": [HEADER] + AUGUST,
    PREFIX + "LOAN_MONTHLY_202409.csv.gz": [HEADER] + SEPTEMBER,
    PREFIX + "LOAN_MONTHLY_202410.csv.gz": [HEADER] + OCTOBER,
    PREFIX + "LOAN_MONTHLY_202411.csv.gz": [NOVEMBER_HEADER] + NOVEMBER,
}

EXPECTED_SILVER = {
    "HB-0007": ("2024-09-02T09:15:00-04:00", "VT"),
    "44120931": ("2024-09-30T18:00:00Z", "OH"),
    "HB-0012": ("2024-08-11T00:30:10-04:00", "ME"),
    "LN/88/A": ("2024-09-20T06:45:00+10:00", "GU"),
    "44120977": ("2024-08-07T12:00:00Z", "DC"),
    "HB-0033": ("2024-08-21T10:10:10Z", "PUERTO RICO"),
    "LN/90/C": ("2024-08-25T23:59:59-07:00", "WA"),
    "44121001": ("2024-08-14T08:08:08Z", "NM"),
    "HB-0041": ("2024-09-28T14:20:00-05:00", "TX"),
    "LN/91/D": ("2024-08-05T05:05:05Z", "NJ"),
    "HB-0058": ("2024-08-16T16:16:16-07:00", "OR"),
    "HB-0090": ("2024-09-01T01:00:00-06:00", "UTAH"),
    "HB-0101": ("2024-09-09T09:09:09Z", "NV"),
    "44125500": ("2024-09-17T20:00:00-06:00", "ID"),
    "LN/95/K": ("2024-09-12T11:00:00-05:00", "KS"),
    "LN/96/M": ("2024-09-22T02:00:00-10:00", "HI"),
}


def write_feed(spark: SparkSession, folder: Path, files: dict[str, list[str]] | None = None) -> Path:
    """A table folder for the feed: the given staged files and empty bronze, gold, ledger and audit."""
    from datetime import datetime, timezone

    files = FILES if files is None else files
    folder.mkdir(parents=True, exist_ok=True)
    write_table(contract_frame(spark), folder, "file_schema_contract")
    write_table(spark.createDataFrame(lines_of(files), LINES_DDL), folder, "inbound_lines")
    stage = [(name, 100 + i, datetime(2026, 5, 1, 0, i, tzinfo=timezone.utc)) for i, name in enumerate(files)]
    write_table(spark.createDataFrame(stage, "file_name string, size_bytes bigint, last_modified timestamp"),
                folder, "stage_files")
    write_table(spark.createDataFrame([], BRONZE_DDL), folder, "raw_loan_monthly")
    write_table(spark.createDataFrame([], BRONZE_DDL), folder, "target_loan_monthly")
    write_table(spark.createDataFrame([], "run_id string, file_name string, file_unique_key string, "
                                          "loaded_at timestamp, status string, error_limit int, errors_seen bigint, "
                                          "first_error string"), folder, "load_history")
    write_table(spark.createDataFrame([], "run_id string, seq int, event_time timestamp, step string, "
                                          "status string, message string, is_exception boolean"),
                folder, "audit_events")
    return folder
