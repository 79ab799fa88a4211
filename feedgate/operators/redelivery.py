"""Finding files that were delivered again with other rows.

A file's rows are summed up in a digest that does not depend on their order: the number
of rows and two sums of 64-bit row hashes. Two deliveries hold the same rows, repeats
included, if their digests agree. So each side is read once and reduced before anything
is shuffled, and no row is compared with another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgate.config import BRONZE_COLUMNS, LINEAGE_COLUMNS

PAYLOAD = [c for c in BRONZE_COLUMNS if c not in LINEAGE_COLUMNS]


def _row_hash(seed: int) -> Column:
    # A marker before each value keeps NULL apart from text and from its neighbours.
    return F.xxhash64(F.lit(seed), *(F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("")) for c in PAYLOAD))


def _digests(rows: DataFrame, *keys: str) -> DataFrame:
    total = (F.sum(F.col(h).cast("decimal(38,0)")) for h in ("h1", "h2"))
    return rows.groupBy(*keys).agg(F.struct(F.count(F.lit(1)), *total).alias("digest"))


def changed_files(staged: DataFrame, bronze: DataFrame) -> DataFrame:
    """Names of staged files whose data rows differ from those of the file's latest load.

    ``staged`` holds parsed data rows. Rows compare by their payload as exact text, NULL
    equal to NULL. Bronze rows that a retried write stored twice count once. A file without
    data rows has nothing to load and is not returned; one without a load is.
    """
    hashes = (_row_hash(1).alias("h1"), _row_hash(2).alias("h2"))
    now = _digests(staged.select("file_name", *hashes), "file_name")
    files = now.select("file_name")
    stored = bronze.join(files, "file_name", "left_semi").select(
        "file_name", "loaded_at", "file_record_unique_key", *hashes).distinct()
    loads = _digests(stored, "file_name", "loaded_at")
    latest = F.max("loaded_at").over(Window.partitionBy("file_name"))
    before = loads.withColumn("latest", latest).filter("loaded_at = latest").select("file_name", F.col("digest").alias("loaded"))
    return now.join(before, "file_name", "left").filter(~F.col("digest").eqNullSafe(F.col("loaded"))).select("file_name")
