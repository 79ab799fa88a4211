"""Bronze without the rows that retried writes stored twice, and what that does to the row-count gate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.config import QualityRules
from feedgate.operators.quality import row_count_verdict


def compaction_effect(before: DataFrame, after: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Per load its size and row-count verdict in bronze before and after.

    The threshold comes from all load sizes, so a load without copies can change its verdict too.
    """
    key = "file_unique_key"
    names = before.select(key, "file_name").distinct().groupBy(key).agg(F.min("file_name").alias("file_name"))
    old, new = (
        row_count_verdict(bronze, rules).select(
            key, F.col("record_count").alias(f"rows_{when}"), F.col("file_record_count_evaluation").alias(f"verdict_{when}"))
        for when, bronze in (("before", before), ("after", after)))
    return names.join(old, key).join(new, key).select(key, "file_name", "rows_before", "rows_after", "verdict_before", "verdict_after")
