"""The delimited parser against a plain-Python reading of the same rules."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from feedgate.functions.text import parse_fields, strip_line_break
from feedgate.operators.ranking import position_among_kept
from feedgate.sources.delimited import delimited_rows, file_headers, numbered_data_lines
from tests.builders import lines_frame, ordered


def brute_fields(line: str) -> list[str | None]:
    """Split one line by the feed's rules, character by character."""
    if line.endswith("\r"):
        line = line[:-1]
    out, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j = i + 1
            buf = []
            closed = False
            while j < n:
                if line[j] == '"' and j + 1 < n and line[j + 1] == '"':
                    buf.append('"')
                    j += 2
                elif line[j] == '"':
                    closed = True
                    j += 1
                    break
                else:
                    buf.append(line[j])
                    j += 1
            if closed and (j == n or line[j] == "|"):
                value = "".join(buf)
                out.append(value if value != "" else None)
                i = j
            else:
                k = line.find("|", i)
                k = n if k < 0 else k
                raw = line[i:k]
                out.append(raw if raw != "" else None)
                i = k
        else:
            k = line.find("|", i)
            k = n if k < 0 else k
            raw = line[i:k]
            out.append(raw if raw != "" else None)
            i = k
        if i >= n:
            break
        i += 1  # skip the separator
        if i == n:
            out.append(None)
            break
    return out


# Made-up field values for the test, including quotes, pipes, spaces and non-Latin text.
PIECES = ['"a"', "b", '""', "", '"x|y"', '"he said ""hi"""', " 12.5 ", '"Zürich, 東京"', "4.57%", '"  "', "-0.005"]


def test_parser_matches_brute_force(spark):
    rng = random.Random(7)
    lines = ["|".join(rng.choice(PIECES) for _ in range(rng.randint(1, 11))) for _ in range(300)]
    lines += ["", "|", "||||||||", '"unclosed|quote', '"ab"cd|e', "tail\r", '"only"']
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r.i: r.f for r in df.select("i", parse_fields(strip_line_break(F.col("line"))).alias("f")).collect()}
    for i, line in enumerate(lines):
        assert got[i] == brute_fields(line), (line, got[i])


def test_long_note_does_not_overflow(spark):
    note = '"' + ('word, ""quoted"" | piped ' * 2000) + '"'
    df = spark.createDataFrame([(f"a|{note}|c",)], "line string")
    fields = df.select(parse_fields(F.col("line")).alias("f")).first().f
    assert len(fields) == 3 and fields[2] == "c" and fields[1].startswith('word, "quoted" | piped')


def test_data_lines_skip_header_and_empty_lines(spark):
    files = {"f1": ["h1|h2", "a|b", "\r", "", "c|d\r", "   "], "f2": ["h"]}
    rows = numbered_data_lines(lines_frame(spark, files)).orderBy("file_name", "line_number").collect()
    assert [(r.file_name, r.line_number, r.file_row_number, r.text) for r in rows] == [
        ("f1", 2, 1, "a|b"), ("f1", 5, 2, "c|d"), ("f1", 6, 3, "   "),
    ]


def test_row_numbers_equal_a_plain_window(spark):
    # Empty lines sprinkled in, long runs of them, gaps in the numbering and files of one word or less.
    lines = ["h"] + ["" if i % 7 == 0 or 900 < i < 1300 else f"v{i}" for i in range(1, 5000)]
    files = {"big": lines, "word": lines[:64], "next": lines[:65], "head": lines[:1]}
    df = lines_frame(spark, files).filter("line_number NOT IN (5, 64, 2000)").repartition(5)
    kept = (F.col("line_number") > 1) & (F.col("line") != "")
    window = F.row_number().over(Window.partitionBy("file_name").orderBy("line_number"))
    got = position_among_kept(df, "file_name", "line_number", kept, "n")
    assert got.columns == [*df.columns, "n"]
    assert ordered(got.collect()) == ordered(df.filter(kept).withColumn("n", window).collect())


def test_half_blank_file_is_numbered_in_linear_time(spark):
    # A made-up file of 300,000 lines, every other one blank.
    lines = spark.range(1, 300_001).select(F.lit("f").alias("file_name"), F.col("id").alias("line_number"),
                                           F.when(F.col("id") % 2 == 1, "x|y").otherwise("").alias("line"))
    rows = numbered_data_lines(lines)
    assert rows.agg(F.count("*"), F.count_if(F.col("file_row_number") * 2 + 1 == F.col("line_number"))).first() == (149_999, 149_999)


def test_delimited_rows_bind_by_position_and_flag_field_counts(spark):
    cols = ["a", "b", "c"]
    files = {"f": ["x|y|z", '1|"two|2"|3', "1|2", "1|2|3|4"]}
    rows = delimited_rows(lines_frame(spark, files), cols).orderBy("line_number").collect()
    assert [(r.a, r.b, r.c, r.malformed) for r in rows] == [
        ("1", "two|2", "3", False), ("1", "2", None, True), ("1", "2", "3", True),
    ]


def test_headers_drop_quotes_and_keep_case(spark):
    files = {"f": ['"Reporting_Month"|"loan_id + reporting_month"|plain\r', "1|2|3"]}
    header = file_headers(lines_frame(spark, files)).first().header
    assert header == ["Reporting_Month", "loan_id + reporting_month", "plain"]
