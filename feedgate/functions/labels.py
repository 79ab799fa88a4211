"""Type labels of the schema contract and the display form used in reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT = "TEXT"
TIMESTAMP_NTZ = "TIMESTAMP_NTZ"

_NUMBER_LABEL = r"^NUMBER\((\d+), (\d+)\)\z"


def display_type_label(label: Column) -> Column:
    """Any ``NUMBER(p, s)`` label becomes ``NUMBER(38, s)``; other labels are unchanged."""
    return F.when(
        label.rlike(_NUMBER_LABEL),
        F.concat(F.lit("NUMBER(38, "), F.regexp_extract(label, _NUMBER_LABEL, 2), F.lit(")")),
    ).otherwise(label)


def number_label(precision: Column, scale: Column) -> Column:
    return F.concat(F.lit("NUMBER("), precision.cast("string"), F.lit(", "), scale.cast("string"), F.lit(")"))
