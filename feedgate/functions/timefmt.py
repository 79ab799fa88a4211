"""Durations and vendor time stamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedgate.functions.text import ISO_DATETIME


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from start to end, rounded down."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000)).cast("bigint")


def hhmmss(seconds: Column) -> Column:
    """Seconds as ``HH:MM:SS``; hours keep at least two digits and do not wrap at 24."""
    return F.when(
        seconds.isNotNull(),
        F.format_string(
            "%02d:%02d:%02d",
            F.floor(seconds / F.lit(3600)),
            F.pmod(F.floor(seconds / F.lit(60)), F.lit(60)),
            F.pmod(seconds, F.lit(60)),
        ),
    )


def iso_instant(text: Column) -> Column:
    """The instant an ISO date-time text denotes, its offset applied; no offset means UTC.

    NULL when the text is NULL or not of the form yyyy-MM-ddTHH:mm:ss[.f][Z|+hh:mm].
    """
    has_zone = text.rlike(r"(Z|[+-]\d{2}:\d{2})\z")
    zoned = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(rf"^{ISO_DATETIME}\z"), zoned.try_cast("timestamp"))
