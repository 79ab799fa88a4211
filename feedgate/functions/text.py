"""Column expressions over delivered text: line clean-up, field splitting, number checks.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never move a row into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field of a pipe-delimited line. Every field is preceded by a "|" (a "|" is
# prepended to the line), then either a double-quoted run in which "" stands for
# one quote and which must end at the next "|" or the end of the line, or any run
# of characters up to the next "|". Possessive quantifiers keep long notes from
# backtracking.
_FIELD_PATTERN = r'\|("[^"]*+(?:""[^"]*+)*+"(?=\||\z)|[^|]*+)'
# A whole field that is one well-formed quoted run.
_QUOTED_FIELD = r'^"[^"]*+(?:""[^"]*+)*+"\z'

# A plain decimal number: optional sign, digits, optional point and digits.
PLAIN_DECIMAL = r"[+-]?\d+(\.\d+)?"
LARGEST_DECIMAL2 = "9" * 36 + ".99"
# An ISO 8601 date-time with optional fraction and optional Z or +hh:mm offset.
ISO_DATETIME = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?"


def strip_line_break(line: Column) -> Column:
    """Drop one trailing carriage return: it belongs to a CRLF line break."""
    return F.regexp_replace(line, r"\r\z", "")


def split_fields(text: Column) -> Column:
    """Raw fields of a pipe-delimited line, quotes still on: array<string>."""
    return F.regexp_extract_all(F.concat(F.lit("|"), text), F.lit(_FIELD_PATTERN), F.lit(1))


def field_value(raw: Column) -> Column:
    """Value of one raw field: enclosing quotes dropped, "" read as ", empty as NULL."""
    quoted = raw.rlike(_QUOTED_FIELD)
    inner = F.replace(F.substring(raw, 2, F.length(raw) - 2), F.lit('""'), F.lit('"'))
    value = F.when(quoted, inner).otherwise(raw)
    return F.when(value == "", F.lit(None).cast("string")).otherwise(value)


def parse_fields(text: Column) -> Column:
    """Field values of a pipe-delimited line: array<string>, NULL for empty fields."""
    return F.transform(split_fields(text), field_value)


def trim_outer(text: Column) -> Column:
    """Remove white space at both ends."""
    return F.regexp_replace(text, r"^\s+|\s+\z", "")


def is_plain_decimal(text: Column, allow_outer_space: bool = True) -> Column:
    """True when the text is a plain decimal number; NULL stays NULL."""
    body = PLAIN_DECIMAL
    pattern = rf"^\s*{body}\s*\z" if allow_outer_space else rf"^{body}\z"
    return text.rlike(pattern)


def decimal2(text: Column) -> Column:
    """Value of a plain decimal text rounded half away from zero to two places.

    NULL when the text is NULL or not a plain decimal. A number beyond
    DECIMAL(38, 2) becomes the outermost value of its sign, so range checks see it.
    """
    number = trim_outer(text)
    outermost = F.when(number.startswith("-"), F.lit("-" + LARGEST_DECIMAL2)).otherwise(F.lit(LARGEST_DECIMAL2))
    return F.when(is_plain_decimal(text), F.coalesce(number.try_cast("decimal(38,2)"), outermost.cast("decimal(38,2)")))


def is_iso_datetime(text: Column) -> Column:
    return text.rlike(rf"^{ISO_DATETIME}\z")
