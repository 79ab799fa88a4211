"""Insert-only merge of the clean view into the target table.

Each revision of a loan is its own record: a clean row is new when the target
holds no row with the same record key. Nothing is updated or deleted. The
target is reduced to its key column before the anti join, so only keys are
shuffled from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def new_records(silver: DataFrame, gold: DataFrame, keys: tuple[str, ...] = ("file_record_unique_key",)) -> DataFrame:
    """Clean rows whose key the target lacks.

    The target's key column is probed with the clean keys first (a semi join
    that adaptive execution turns into a broadcast of the clean keys when they
    are small), so only the keys both sides share are shuffled, never the
    whole target.
    """
    k = list(keys)
    shared = gold.select(*k).join(silver.select(*k), k, "left_semi")
    return silver.join(shared, k, "left_anti")


def cast_strict(rows: DataFrame, target: StructType) -> DataFrame:
    """Cast every column to the target type; a value that does not fit fails the job.

    The check does not depend on the session's ANSI setting: a non-NULL value
    that casts to NULL raises an error inside the task, so a write built on
    this frame never commits.
    """
    cols = []
    for field in target.fields:
        src = F.col(field.name)
        cast = src.try_cast(field.dataType)
        message = F.concat(
            F.lit(f"value does not fit target column {field.name} {field.dataType.simpleString()}: "),
            src.cast("string"),
        )
        checked = F.when(src.isNotNull() & cast.isNull(), F.raise_error(message).cast(field.dataType)).otherwise(cast)
        cols.append(checked.alias(field.name))
    return rows.select(*cols)
