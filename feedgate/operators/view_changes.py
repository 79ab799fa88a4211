"""What new loads changed in the clean view.

A new load changes the view in two ways: it brings newer rows, and it moves the row-count
threshold, so that older loads may be judged differently. Both views, before and after, are
picked in one pass over bronze: each load carries its two verdicts, and each loan's group
keeps the best row of either view.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.config import BRONZE_COLUMNS, LINEAGE_COLUMNS, LOAN_FEED, FeedConfig, QualityRules
from feedgate.functions.state import normalize_state
from feedgate.operators.quality import bad_row_condition, count_threshold
from feedgate.operators.silver import latest_rank

PAYLOAD = [c for c in BRONZE_COLUMNS if c not in LINEAGE_COLUMNS]


def _verdicts(bronze: DataFrame, since: Column, rules: QualityRules) -> DataFrame:
    """Per load, whether the gates accept it before and after the loads made at or after ``since``."""
    known, bad = F.col("loaded_at") < since, bad_row_condition(rules)
    loads = bronze.groupBy("file_unique_key").agg(
        F.nullif(F.count_if(known), F.lit(0)).alias("rows_before"), F.count_if(known & bad).alias("bad_before"),
        F.count(F.lit(1)).alias("rows_after"), F.count_if(bad).alias("bad_after"))
    accepted = {
        f"in_{view}": F.coalesce(
            (F.col(f"rows_{view}") >= count_threshold(rules.count_k, f"rows_{view}")) & (F.col(f"bad_{view}") == 0), F.lit(False))
        for view in ("before", "after")}
    return loads.withColumns(accepted).select("file_unique_key", *accepted).filter("in_before OR in_after")


def clean_view_changes(bronze: DataFrame, since: Column, feed: FeedConfig = LOAN_FEED) -> DataFrame:
    """Loans that the clean view gained, lost or shows with another payload since the loads from ``since`` on.

    ``cause`` is NEW_LOAD if the loan's row now comes from one of these loads. It is OLD_VERDICT
    if only the verdict on an older load changed, as for every loan that vanished.
    """
    rows = bronze.join(_verdicts(bronze, since, feed.rules), "file_unique_key").withColumn(
        feed.state_column, normalize_state(F.col(feed.state_column)))
    rank = [(F.col(r) if isinstance(r, str) else r).alias(f"r{i}") for i, r in enumerate(latest_rank(feed.update_column))]
    row = F.struct(*rank, F.struct("loaded_at", "file_name", *PAYLOAD).alias("row"))
    best = rows.groupBy(feed.entity_key).agg(
        F.max(F.when(F.col("in_before") & (F.col("loaded_at") < since), row)).alias("old"),
        F.max(F.when(F.col("in_after"), row)).alias("new"),
    ).select(F.col(feed.entity_key).alias("loan_id"), F.col("old.row").alias("old"), F.col("new.row").alias("new"))
    same = reduce(and_, (F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in PAYLOAD))
    change = F.when(F.col("old").isNull(), "ADDED").when(F.col("new").isNull(), "REMOVED").when(~same, "CHANGED")
    cause = F.when(F.col("new.loaded_at") >= since, "NEW_LOAD").otherwise("OLD_VERDICT")
    return best.filter("old IS NOT NULL OR new IS NOT NULL").select(
        "loan_id", change.alias("change"), cause.alias("cause"),
        F.col("old.file_name").alias("file_before"), F.col("new.file_name").alias("file_after"),
        F.col("old.balance").alias("balance_before"), F.col("new.balance").alias("balance_after"),
    ).filter("change IS NOT NULL")
