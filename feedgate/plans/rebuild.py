"""Rebuilding gold by replaying the monthly merges in file-month order, in one set-based job.

Step M of the replay recomputes the clean view over the loads of file months
up to M (gates and threshold included) and inserts the records gold lacks,
tagged ``merged_in = M``. A record therefore ends up in gold, tagged with the
first step at which it is its loan's clean row. That is computed without
looping over steps:

1. Per load: its month, size and bad-row count (one aggregate over bronze).
2. Per step: the count threshold over the loads of months up to the step
   (loads times steps: a small table), hence per load a bitmask of the steps
   at which it passes both gates.
3. Per (loan, load): the loan's best row in that load (a grouped max, combined
   map-side). The clean row of a loan at a step is its best-ranked candidate
   among the loads accepted at that step.
4. Per loan, candidates in rank order: a running ``bit_or`` of the masks of
   the better candidates tells at which steps a better one exists; the steps
   where a candidate is accepted and nothing better is are where it is the
   clean row, and its lowest such step is ``merged_in``.

The window in step 4 holds one row per load that contains the loan, never the
loan's rows themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgate.config import BRONZE_COLUMNS, LOAN_FEED, FeedConfig
from feedgate.operators.quality import bad_row_condition
from feedgate.operators.ranking import top_row_per_key
from feedgate.operators.silver import latest_rank, normalize_state
from feedgate.store import TableStore

REBUILT_COLUMNS = ("file_record_unique_key",) + tuple(c for c in BRONZE_COLUMNS if c != "file_record_unique_key")

# Steps per mask word; 62 keeps every mask a positive BIGINT.
_WORD = 62


def _lowest_bit_index(word: Column) -> Column:
    """Index of the lowest set bit of a non-zero BIGINT."""
    return F.bit_count(word.bitwiseAND(-word) - F.lit(1))


def rebuild_plan(bronze: DataFrame, feed: FeedConfig = LOAN_FEED) -> DataFrame:
    """The rebuilt gold rows: the bronze columns (record key first) and ``merged_in``."""
    rows = bronze.filter(F.col("file_month").isNotNull())
    loads = rows.groupBy("file_unique_key").agg(
        F.max("file_month").alias("file_month"),
        F.count(F.lit(1)).alias("record_count"),
        F.count_if(bad_row_condition(feed.rules)).alias("bad_rows"),
    )
    month_rows = loads.select("file_month").distinct().orderBy("file_month").collect()
    months = [r["file_month"] for r in month_rows]
    if not months:
        return rows.limit(0).select(*REBUILT_COLUMNS, F.lit(None).cast("string").alias("merged_in"))
    month_list = F.array(*[F.lit(m) for m in months])

    # Each load is present from the step of its own month on; per step the
    # threshold over the loads present, and each load's acceptance.
    first = (F.array_position(month_list, F.col("file_month")) - F.lit(1)).cast("int")
    present = loads.withColumn("step", F.explode(F.sequence(first, F.lit(len(months) - 1))))
    thresholds = present.groupBy("step").agg(
        F.ceil(F.stddev_samp("record_count") * F.lit(feed.rules.count_k)).cast("bigint").alias("threshold")
    )
    accepted = present.join(thresholds, "step").filter(
        F.coalesce(F.col("record_count") >= F.col("threshold"), F.lit(False)) & (F.col("bad_rows") == 0)
    )
    n_words = (len(months) + _WORD - 1) // _WORD
    word_cols = [f"_w{w}" for w in range(n_words)]
    masks = accepted.groupBy("file_unique_key").agg(*[
        F.coalesce(F.sum(F.when(F.floor(F.col("step") / _WORD) == w,
                                F.expr(f"shiftleft(CAST(1 AS BIGINT), step % {_WORD})"))), F.lit(0))
        .cast("bigint").alias(word_cols[w])
        for w in range(n_words)
    ])

    rank = latest_rank(feed.update_column)
    best = top_row_per_key(rows, [feed.entity_key, "file_unique_key"], rank)
    candidates = best.join(masks, "file_unique_key").withColumn("_rank", F.struct(*rank))
    better = Window.partitionBy(feed.entity_key).orderBy(F.col("_rank").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    own = {}
    for w, c in enumerate(word_cols):
        taken = F.coalesce(F.bit_or(c).over(better), F.lit(0).cast("bigint"))
        own[f"_s{w}"] = F.col(c).bitwiseAND(F.bitwise_not(taken))
    scored = candidates.withColumns(own)
    first_step = None
    for w in reversed(range(n_words)):
        word = F.col(f"_s{w}")
        here = F.when(word != 0, _lowest_bit_index(word) + F.lit(w * _WORD))
        first_step = here if first_step is None else F.coalesce(here, first_step)
    # Guarded: element_at with a NULL index from a CASE expression can return
    # the last element instead of NULL.
    month_of = F.when(first_step.isNotNull(), F.element_at(month_list, first_step + F.lit(1)))
    merged = scored.withColumn("merged_in", month_of).filter(F.col("merged_in").isNotNull())
    return normalize_state(merged, feed.state_column).select(*REBUILT_COLUMNS, "merged_in")


def rebuild_gold_by_month(store: TableStore, feed: FeedConfig = LOAN_FEED, table: str = "rebuilt_gold") -> DataFrame:
    """Rebuild gold from bronze history and write it as a new table; returns the written rows."""
    path = store.append(table, rebuild_plan(store.read(feed.tables.bronze), feed))
    return store.read_append(path)
