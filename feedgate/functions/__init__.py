"""Column expressions used by the operators; all are built-in Spark expressions."""

from feedgate.functions.keys import file_month, file_unique_key, record_unique_key, utc_month, utc_text
from feedgate.functions.labels import display_type_label
from feedgate.functions.state import normalize_state
from feedgate.functions.text import decimal2, is_plain_decimal, parse_fields, strip_line_break
from feedgate.functions.timefmt import hhmmss, iso_instant, whole_seconds_between

__all__ = [
    "decimal2",
    "display_type_label",
    "file_month",
    "file_unique_key",
    "hhmmss",
    "is_plain_decimal",
    "iso_instant",
    "normalize_state",
    "parse_fields",
    "record_unique_key",
    "strip_line_break",
    "utc_month",
    "utc_text",
    "whole_seconds_between",
]
