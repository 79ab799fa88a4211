"""Loan balances for analysis: typed records, and how each servicer's balance moves by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgate.config import LOAN_FEED, FeedConfig
from feedgate.functions.state import normalize_state
from feedgate.functions.text import decimal2, is_plain_decimal, trim_outer
from feedgate.functions.timefmt import iso_instant
from feedgate.operators.quality import accepted_rows, rate_text
from feedgate.operators.ranking import top_row_per_key
from feedgate.operators.silver import latest_rank

MONEY = "decimal(38,2)"


def _month_start(text: Column) -> Column:
    """First day of a month written as yyyy-MM or yyyy-M, else NULL."""
    year, month = F.split_part(text, F.lit("-"), F.lit(1)), F.split_part(text, F.lit("-"), F.lit(2))
    day = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lit("01"))
    return F.when(text.rlike(r"^[0-9]{4}-(0?[1-9]|1[0-2])\z"), day.try_cast("date"))


def _number(text: Column) -> Column:
    """A plain decimal rounded to two places; NULL for other text and for numbers too large for the type."""
    return F.when(is_plain_decimal(text), trim_outer(text).try_cast(MONEY))


def typed_records(gold: DataFrame, feed: FeedConfig = LOAN_FEED) -> DataFrame:
    """Every gold row with real dates, numbers and instants.

    Text that can't be read as its column's type becomes NULL, and
    ``unreadable`` names such columns; it is NULL if there are none.
    """
    typed = {
        "file_month": _month_start(F.col("file_month")),
        "reporting_month": _month_start(F.col("reporting_month")),
        "balance": _number(F.col("balance")),
        "interest_rate": _number(rate_text(feed.rules)),
        "updated_at": iso_instant(F.col("updated_at")),
    }
    lost = F.concat_ws(",", *(F.when(F.col(c).isNotNull() & v.isNull(), F.lit(c)) for c, v in typed.items()))
    value = {**typed, "state": normalize_state(F.col("state"))}
    columns = ("file_record_unique_key", "file_name", "file_month", "reporting_month", "loan_id", "servicer_name",
               "balance", "interest_rate", "state", "updated_at")
    return gold.select(*(value.get(c, F.col(c)).alias(c) for c in columns), F.nullif(lost, F.lit("")).alias("unreadable"))


def portfolio_roll_forward(bronze: DataFrame, feed: FeedConfig = LOAN_FEED) -> DataFrame:
    """Opening, new, gone, changed and closing balance of each servicer folder and file month.

    Only loads that pass the quality gates count, and of each loan the latest
    row of the month. A month is compared with the folder's month before it
    that has loans, so ``opening + new - gone + balance_change = closing``.
    """
    rows = accepted_rows(bronze, feed.rules).filter("file_month IS NOT NULL")
    rows = rows.withColumn("folder", F.regexp_extract("file_name", r"(?s)^(.*)/", 1))
    latest = top_row_per_key(rows, ["folder", "file_month", feed.entity_key], latest_rank(feed.update_column))
    held = latest.select("folder", "file_month", F.col(feed.entity_key).alias("loan"),
                         F.coalesce(decimal2(F.col("balance")), F.lit(0).cast(MONEY)).alias("balance"))
    by_month = Window.partitionBy("folder").orderBy("file_month")
    months = rows.select("folder", "file_month").distinct().select(
        "folder", "file_month", F.lag("file_month").over(by_month).alias("previous_month"))
    # Each balance counts in its own month and, as the one before, in the folder's next month.
    following = months.select("folder", F.col("file_month").alias("next_month"), F.col("previous_month").alias("file_month"))
    nothing = F.lit(None).cast(MONEY)
    before = held.join(following, ["folder", "file_month"]).select(
        "folder", F.col("next_month").alias("file_month"), "loan", nothing.alias("now"), F.col("balance").alias("then"))
    both = held.select("folder", "file_month", "loan", F.col("balance").alias("now"), nothing.alias("then")).unionByName(before)
    loans = both.groupBy("folder", "file_month", "loan").agg(F.max("now").alias("now"), F.max("then").alias("then"))
    is_new, is_gone = F.col("then").isNull(), F.col("now").isNull()

    def total(value: Column, where: Column) -> Column:
        return F.coalesce(F.sum(F.when(where, value)), F.lit(0)).cast(MONEY)

    moved = loans.groupBy("folder", "file_month").agg(
        F.count("then").alias("opening_loans"), total(F.col("then"), ~is_new).alias("opening_balance"),
        F.count_if(is_new).alias("new_loans"), total(F.col("now"), is_new).alias("new_balance"),
        F.count_if(is_gone).alias("gone_loans"), total(F.col("then"), is_gone).alias("gone_balance"),
        total(F.col("now") - F.col("then"), ~is_new & ~is_gone).alias("balance_change"),
        F.count("now").alias("closing_loans"), total(F.col("now"), ~is_gone).alias("closing_balance"))
    moved = moved.join(months, ["folder", "file_month"])
    return moved.select("folder", "file_month", "previous_month", *moved.columns[2:-1])
