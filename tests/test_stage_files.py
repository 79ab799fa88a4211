"""Reading delivered files from a stage folder into numbered lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedgate.sources.stage import read_stage_lines, stage_listing
from tests.builders import ordered, write_stage


def expected_lines(files):
    return ordered((name, i, line) for name, lines in files.items() for i, line in enumerate(lines, start=1))


def test_gzip_files_round_trip_with_line_numbers(spark, scratch):
    # Made-up deliveries: CRLF endings, a name with a space and a plus sign, a nested folder.
    files = {
        "monthly/S1/LOAN_MONTHLY_202601.csv.gz": ['"h1"|"h2"', "a|b\r", "c|d", "", "e|f"],
        "monthly/S2/LOAN_MONTHLY_202601 (1)+x.csv.gz": ['"h1"|"h2"', "1|2"],
    }
    write_stage(scratch / "stage", files)
    got = read_stage_lines(spark, str(scratch / "stage")).collect()
    assert ordered(got) == expected_lines(files)


def test_plain_file_split_in_many_pieces_keeps_line_order(spark, scratch):
    lines = ["header"] + [f"row-{i:06d}|{'x' * (i % 50)}" for i in range(20000)]
    files = {"big/LOAN_MONTHLY_202601.csv": lines}
    write_stage(scratch / "stage", files, compress=False)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        scanned = read_stage_lines(spark, str(scratch / "stage"))
        assert scanned.rdd.getNumPartitions() > 5
        got = scanned.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert ordered(got) == expected_lines(files)


def test_listing_reports_sizes_and_zero_byte_files(spark, scratch):
    files = {"a/LOAN_MONTHLY_202601.csv.gz": ["h", "1"], "b/LOAN_MONTHLY_202602.csv.gz": ["h"]}
    write_stage(scratch / "stage", files)
    (scratch / "stage" / "b" / "LOAN_MONTHLY_202602 (1).csv.gz").write_bytes(b"")
    listed = {r.file_name: r.size_bytes for r in stage_listing(spark, str(scratch / "stage")).collect()}
    assert set(listed) == set(files) | {"b/LOAN_MONTHLY_202602 (1).csv.gz"}
    assert listed["b/LOAN_MONTHLY_202602 (1).csv.gz"] == 0
    assert all(size > 0 for name, size in listed.items() if name in files)
    assert stage_listing(spark, str(scratch / "stage")).filter(F.col("last_modified").isNull()).count() == 0


def test_an_append_cut_short_is_not_read(spark, scratch):
    from pathlib import Path

    from feedgate.store import TableStore

    store = TableStore(spark, str(scratch / "none"), write_root=str(scratch / "appends"))
    whole = store.append("events", spark.range(3))
    broken = store.append("events", spark.range(5))
    (Path(broken) / "_SUCCESS").unlink()
    assert store.read("events").count() == 3
    assert [Path(p.removeprefix("file:")) for p in store.committed_appends("events")] == [Path(whole)]
