"""Column expressions: numbers, keys, months, labels, states and time stamps."""

from __future__ import annotations

import hashlib
from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from feedgate.functions import (
    decimal2,
    display_type_label,
    file_month,
    file_unique_key,
    hhmmss,
    iso_instant,
    normalize_state,
    record_unique_key,
    utc_text,
)

PATTERN = r"LOAN_MONTHLY_(\d{6})\.csv\.gz"


def test_decimal_rounding_half_away_from_zero(spark):
    values = ["-0.004", "-0.005", "25.004", "25.005", " 12 ", "+3.5", "1e3", "N/A", "1,234.50", "5.", ".5", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.d for r in df.select(decimal2(F.col("v")).alias("d")).collect()]
    assert got == [Decimal("0.00"), Decimal("-0.01"), Decimal("25.00"), Decimal("25.01"), Decimal("12.00"),
                   Decimal("3.50"), None, None, None, None, None, None]


def test_keys_match_md5_of_utc_text(spark):
    # A session in New York must still hash the UTC text.
    ts = datetime(2023, 2, 6, 1, 50, 17, 682270, tzinfo=timezone.utc)
    name = "monthly/SVC/LOAN_MONTHLY_202301.csv.gz"
    df = spark.createDataFrame([(ts, name, 7)], "t timestamp, n string, r bigint")
    row = df.select(utc_text(F.col("t")).alias("txt"), file_unique_key(F.col("t"), F.col("n")).alias("k"),
                    record_unique_key(F.col("t"), F.col("n"), F.col("r")).alias("rk")).first()
    assert row.txt == "2023-02-06 01:50:17.682270"
    assert row.k == hashlib.md5(f"{row.txt}{name}".encode()).hexdigest()
    assert row.rk == hashlib.md5(f"{row.txt}{name}7".encode()).hexdigest()


def test_utc_text_before_epoch_and_whole_seconds(spark):
    ts = [datetime(1969, 12, 31, 23, 59, 59, 500000, tzinfo=timezone.utc), datetime(2026, 1, 1, tzinfo=timezone.utc)]
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp")
    assert [r.x for r in df.select(utc_text(F.col("t")).alias("x")).collect()] == [
        "1969-12-31 23:59:59.500000", "2026-01-01 00:00:00.000000"]


def test_file_month_rules(spark):
    names = {
        "monthly/S/LOAN_MONTHLY_202511.csv.gz": "2025-11",
        "LOAN_MONTHLY_202512.csv.gz": "2025-12",
        "monthly/S/loan_monthly_202511.csv.gz": None,
        "monthly/S/LOAN_MONTHLY_202512_resend.csv.gz": None,
        "monthly/S/LOAN_MONTHLY_202513.csv.gz": None,
        "monthly/S/LOAN_MONTHLY_202500.csv.gz": None,
        "monthly/S/LOAN_MONTHLY_2025123.csv.gz": None,
        "monthly/S/LOAN_MONTHLY_202512 (1).csv.gz": None,
    }
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = {r.n: r.m for r in df.select("n", file_month(F.col("n"), PATTERN).alias("m")).collect()}
    assert got == names


def test_type_label_display(spark):
    labels = {"NUMBER(9, 2)": "NUMBER(38, 2)", "NUMBER(38, 0)": "NUMBER(38, 0)", "NUMBER(8,2)": "NUMBER(8,2)",
              "number(8, 2)": "number(8, 2)", "TEXT": "TEXT", "NUMBER(8, 02)": "NUMBER(38, 02)"}
    df = spark.createDataFrame([(k,) for k in labels], "t string")
    got = {r.t: r.d for r in df.select("t", display_type_label(F.col("t")).alias("d")).collect()}
    assert got == labels


def test_state_rewrite_is_exact(spark):
    states = {"GUAM": "GU", "OHIO": "OH", "D.C.": "DC", "NEW JERSEY": "NJ", "NEW  YORK": "N ", "NEW ": "N",
              "NEW": "NEW", "new york": "new york", " NJ": " NJ", "Ohio": "Ohio", "PUERTO RICO": "PUERTO RICO",
              None: None}
    df = spark.createDataFrame([(k,) for k in states], "s string")
    got = {r.s: r.o for r in df.select("s", normalize_state(F.col("s")).alias("o")).collect()}
    assert got == states


def test_iso_instant_applies_offsets(spark):
    values = ["2025-03-02T01:00:00+09:00", "2025-03-01T23:00:00-05:00", "2025-03-01T12:00:00Z",
              "2025-03-01T12:00:00", "2025-03-01T12:00:00.123456+05:30", "2025-13-01T00:00:00", "soon", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.t for r in df.select(F.unix_micros(iso_instant(F.col("v"))).alias("t")).collect()]

    def micros(s):
        return int(datetime.fromisoformat(s).timestamp() * 1_000_000)

    assert got == [micros("2025-03-01T16:00:00+00:00"), micros("2025-03-02T04:00:00+00:00"),
                   micros("2025-03-01T12:00:00+00:00"), micros("2025-03-01T12:00:00+00:00"),
                   micros("2025-03-01T06:30:00.123456+00:00"), None, None, None]


def test_hhmmss_does_not_wrap(spark):
    df = spark.createDataFrame([(0,), (59,), (3661,), (90061,), (None,)], "s bigint")
    assert [r.h for r in df.select(hhmmss(F.col("s")).alias("h")).collect()] == [
        "00:00:00", "00:00:59", "01:01:01", "25:01:01", None]
