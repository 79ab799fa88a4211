"""The clean view: gated bronze rows reduced to each loan's latest record.

"Latest" is the greatest vendor update time compared as text (by code point),
with a NULL update time ranking above every text; load time is deliberately
not used, since vendor files arrive late and out of order. Rows tied on the
update time are resolved by load time, file name, row number and record key,
so the result is reproducible.

The latest row is picked with a grouped ``max`` over a struct (see
``top_row_per_key``): rows are combined map-side before the shuffle on the
loan key, so a placeholder loan that appears in every file does not land in
one task with all of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.config import BRONZE_COLUMNS, LOAN_FEED, FeedConfig
from feedgate.functions.state import normalize_state as state_expr
from feedgate.functions.timefmt import iso_instant
from feedgate.operators.quality import accepted_rows
from feedgate.operators.ranking import text_desc_nulls_high, top_row_per_key

TIE_BREAK = ("loaded_at", "file_name", "file_row_number", "file_record_unique_key")


def latest_rank(order_col: str) -> list[str | Column]:
    return [*text_desc_nulls_high(order_col), *TIE_BREAK]


def latest_record_per_key(rows: DataFrame, key: str = "loan_id", order_col: str = "updated_at") -> DataFrame:
    """One row per distinct key (NULL keys form one group), the one updated last as text."""
    return top_row_per_key(rows, [key], latest_rank(order_col))


def normalize_state(rows: DataFrame, column: str = "state") -> DataFrame:
    """Rewrite the state column in place; the column keeps its position."""
    return rows.withColumn(column, state_expr(F.col(column)))


def state_mapping(bronze: DataFrame, column: str = "state") -> DataFrame:
    """Each distinct state value (NULL included) with its tidied form."""
    values = bronze.select(column).distinct()
    return values.select(F.col(column).alias("state"), state_expr(F.col(column)).alias("state_out"))


def silver_clean_view(bronze: DataFrame, feed: FeedConfig = LOAN_FEED, scope: str = "load") -> DataFrame:
    """The current clean record per loan: gates, then latest row per loan, then state tidy-up."""
    rows = accepted_rows(bronze, feed.rules, scope)
    latest = latest_record_per_key(rows, feed.entity_key, feed.update_column)
    return normalize_state(latest, feed.state_column).select(*BRONZE_COLUMNS)


def silver_ordered(silver: DataFrame) -> DataFrame:
    """Presentation order: servicer (NULL last), loan, then update time descending (NULL first)."""
    return silver.orderBy(
        F.col("servicer_name").asc_nulls_last(), F.col("loan_id").asc(), F.col("updated_at").desc_nulls_first()
    )


def latest_record_by_instant(bronze: DataFrame, feed: FeedConfig = LOAN_FEED) -> DataFrame:
    """Clean view that orders a loan's updates by the instant they denote (offsets applied).

    Ranking: a NULL update time is highest, an unreadable one lowest, others by
    instant. Adds ``updated_at_utc``.
    """
    rows = accepted_rows(bronze, feed.rules).withColumn("updated_at_utc", iso_instant(F.col(feed.update_column)))
    u = F.col(feed.update_column)
    klass = F.when(u.isNull(), F.lit(2)).when(F.col("updated_at_utc").isNull(), F.lit(0)).otherwise(F.lit(1))
    rank = [klass, "updated_at_utc", feed.update_column, *TIE_BREAK]
    latest = top_row_per_key(rows, [feed.entity_key], rank)
    return normalize_state(latest, feed.state_column).select(*BRONZE_COLUMNS, "updated_at_utc")


def gold_current_snapshot(gold: DataFrame, key: str = "loan_id", order_col: str = "updated_at") -> DataFrame:
    """Each non-NULL loan's current gold row (latest update as text); state unchanged."""
    rows = gold.filter(F.col(key).isNotNull()).select(*BRONZE_COLUMNS)
    return latest_record_per_key(rows, key, order_col)


def silver_fallback_loans(bronze: DataFrame, silver: DataFrame, key: str = "loan_id",
                          order_col: str = "updated_at") -> DataFrame:
    """Loans whose newest raw row is not what the clean view shows.

    Compares, per non-NULL loan, the greatest update time over all bronze rows
    with the one in the clean view (text order, NULL highest); lists loans that
    are missing from the view or shown with an older update.
    """
    raw = bronze.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.max(F.struct(F.col(order_col).isNull().alias("n"), F.col(order_col).alias("v"))).alias("_raw")
    )
    shown = silver.select(
        F.col(key), F.struct(F.col(order_col).isNull().alias("n"), F.col(order_col).alias("v")).alias("_silver")
    )
    joined = raw.join(shown, key, "left")
    behind = F.col("_silver").isNull() | (F.col("_silver") < F.col("_raw"))
    return joined.filter(behind).select(
        F.col(key).alias("loan_id"),
        F.col("_raw.v").alias("raw_latest_updated_at"),
        F.col("_silver.v").alias("silver_updated_at"),
        F.col("_silver").isNotNull().alias("in_silver"),
    )


def silver_as_of(bronze: DataFrame, as_of: Column, feed: FeedConfig = LOAN_FEED) -> DataFrame:
    """The clean view as it stood at ``as_of``: only loads with ``loaded_at <= as_of`` count."""
    return silver_clean_view(bronze.filter(F.col("loaded_at") <= as_of), feed)
