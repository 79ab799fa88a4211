"""What became of loans and loads over time: revisions per loan, and merged loads judged again."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgate.config import BRONZE_COLUMNS, LINEAGE_COLUMNS, LOAN_FEED, FeedConfig
from feedgate.functions.state import normalize_state
from feedgate.functions.text import decimal2
from feedgate.operators.quality import accepted_rows, load_gates, rate_text
from feedgate.operators.silver import TIE_BREAK


def loan_revision_history(bronze: DataFrame, feed: FeedConfig = LOAN_FEED) -> DataFrame:
    """Each loan's accepted revisions in update order, with what each one changed.

    Rows with equal payloads (repeats, reloads) are one revision, with the
    lineage of the first. They are combined before the shuffle on the loan, so
    a loan's window holds its distinct revisions only, and it spills if need be.
    Balance and rate compare as rounded numbers, the state as its tidied text.
    A loan's first revision has no previous values and no change flags.
    """
    payload = [c for c in BRONZE_COLUMNS if c not in LINEAGE_COLUMNS]
    first = F.min(F.struct(*TIE_BREAK)).alias("first")
    revisions = accepted_rows(bronze, feed.rules).groupBy(*payload).agg(first).select(*payload, "first.*")
    revisions = revisions.withColumn("state", normalize_state(F.col("state")))
    order = Window.partitionBy("loan_id").orderBy(F.col("updated_at").asc_nulls_last(), *TIE_BREAK)
    values = {"balance": decimal2(F.col("balance")), "interest_rate": decimal2(rate_text(feed.rules)), "state": F.col("state")}
    ranked = revisions.withColumn("revision_no", F.row_number().over(order).cast("bigint")).withColumns(
        {f"{name}_value": value for name, value in values.items()})
    ranked = ranked.withColumns({f"previous_{c}": F.lag(c).over(order) for name in values for c in (name, f"{name}_value")})
    changes = []
    for name in values:
        same = F.col(f"{name}_value").eqNullSafe(F.col(f"previous_{name}_value"))
        changes += [F.col(name), F.col(f"previous_{name}"), F.when(F.col("revision_no") > 1, ~same).alias(f"{name}_changed")]
    return ranked.select("loan_id", "revision_no", "updated_at", "reporting_month", *changes, "file_name", "file_record_unique_key")


def _as_merged(rows: DataFrame, name: str) -> Column:
    """A column as the merge writes it: the state is tidied."""
    return normalize_state(rows[name]) if name == "state" else rows[name]


def gold_integrity_audit(bronze: DataFrame, gold: DataFrame, feed: FeedConfig = LOAN_FEED) -> DataFrame:
    """Per load in gold: rows that bronze lacks or holds otherwise, and whether today's gates accept the load.

    Gold only grows, while every new load moves the row-count threshold, so a
    load merged long ago may fail the gates now. Repeated bronze rows count once.
    """
    key = "file_record_unique_key"
    stored = bronze.select(F.col(key).alias("_key"), F.struct(*(_as_merged(bronze, c).alias(c) for c in BRONZE_COLUMNS)).alias("_stored"))
    joined = gold.join(stored, gold[key] == F.col("_key"), "left")
    same = reduce(and_, (_as_merged(gold, c).eqNullSafe(F.col(f"_stored.{c}")) for c in BRONZE_COLUMNS))
    rows = joined.groupBy(gold["file_unique_key"], gold["file_name"], gold[key]).agg(
        F.bool_or(F.col("_key").isNull()).alias("missing"), F.bool_and(same).alias("same"))
    loads = rows.groupBy("file_unique_key").agg(
        F.min("file_name").alias("file_name"), F.count(F.lit(1)).alias("gold_rows"),
        F.count_if("missing").alias("missing_rows"), F.count_if(~F.col("missing") & ~F.col("same")).alias("changed_rows"))
    accepted = load_gates(bronze, feed.rules).select("file_unique_key", F.col("accepted").alias("accepted_now"))
    judged = loads.join(accepted, "file_unique_key", "left").withColumn("accepted_now", F.coalesce("accepted_now", F.lit(False)))
    sound = F.col("accepted_now") & (F.col("missing_rows") + F.col("changed_rows") == 0)
    return judged.withColumn("sound", sound)
