"""Lineage keys and file metadata derived from load time and file name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_text(ts: Column) -> Column:
    """Timestamp as UTC text ``yyyy-MM-dd HH:mm:ss.SSSSSS``, whatever the session zone.

    Built from the epoch microseconds, so no time-zone rule of the session is
    involved.
    """
    micros = F.unix_micros(ts)
    day = F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int")
    rem = F.pmod(micros, F.lit(_MICROS_PER_DAY))
    clock = F.format_string(
        "%02d:%02d:%02d.%06d",
        F.floor(rem / F.lit(3_600_000_000)),
        F.pmod(F.floor(rem / F.lit(60_000_000)), F.lit(60)),
        F.pmod(F.floor(rem / F.lit(1_000_000)), F.lit(60)),
        F.pmod(rem, F.lit(1_000_000)),
    )
    text = F.concat(F.date_from_unix_date(day).cast("string"), F.lit(" "), clock)
    return F.when(ts.isNotNull(), text)


def utc_month(ts: Column) -> Column:
    """UTC calendar month of a timestamp as ``yyyy-MM``."""
    return F.substring(utc_text(ts), 1, 7)


def file_unique_key(loaded_at: Column, file_name: Column) -> Column:
    """MD5 hex of the load time text immediately followed by the file name."""
    return F.md5(F.concat(utc_text(loaded_at), file_name))


def record_unique_key(loaded_at: Column, file_name: Column, row_number: Column) -> Column:
    """MD5 hex of load time text, file name and the row number in decimal; NULL if any is."""
    return F.md5(F.concat(utc_text(loaded_at), file_name, row_number.cast("string")))


def file_month(file_name: Column, pattern: str) -> Column:
    """``yyyy-MM`` from the first six digits the pattern captures; NULL if none or month not 01-12."""
    digits = F.regexp_extract(file_name, pattern, 1)
    valid = digits.rlike(r"^\d{4}(0[1-9]|1[0-2])\z")
    return F.when(valid, F.concat(F.substring(digits, 1, 4), F.lit("-"), F.substring(digits, 5, 2)))
