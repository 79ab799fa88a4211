"""Live run status from audit events arriving as a stream, out of order and repeated.

Events are de-duplicated on ``(run_id, seq)`` in streaming state, then folded
into per-run aggregates that Structured Streaming keeps in its state store.
Each micro-batch emits the runs it changed (update mode); ``foreachBatch``
writes them under the batch id, overwriting on a replay, so a restart from the
checkpoint never counts an event twice. The current status of a run is its row
from the latest batch that changed it.

The de-duplication keeps every event key it has seen: audit events are few per
run, and a watermark would drop late events, which this status must count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedgate.operators.audit import AUDIT_SCHEMA, finish_run_status, run_status
from feedgate.operators.ranking import top_row_per_key


def start_run_status_stream(
    events: DataFrame,
    output_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the stateful status query over a streaming frame of audit events."""
    state = run_status(events.dropDuplicates(["run_id", "seq"]))

    def write_changes(changed: DataFrame, batch_id: int) -> None:
        rows = finish_run_status(changed).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        rows.write.mode("overwrite").parquet(f"{output_path}/batch={batch_id}")

    writer = state.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path)
    writer = writer.foreachBatch(write_changes)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_run_status(spark: SparkSession, output_path: str) -> DataFrame:
    """Each run's latest status row across all written batches."""
    changes = spark.read.parquet(output_path).drop("batch")
    latest = top_row_per_key(changes, ["run_id"], [F.col("batch_id")])
    return latest.drop("batch_id")


def read_audit_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                      name_filter: str | None = None) -> DataFrame:
    """Audit events from Parquet files appearing under ``path`` (optionally only files matching a glob)."""
    reader = spark.readStream.schema(AUDIT_SCHEMA)
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
