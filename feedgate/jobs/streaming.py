"""Streaming jobs: file ingestion as files arrive, and live run status from audit events.

Both run to completion over what has arrived (``availableNow``) and return
the final result; the same objects run continuously with a processing-time
trigger in production.
"""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from feedgate.config import LOAN_FEED
from feedgate.jobs.common import open_store
from feedgate.operators.audit import new_run_id
from feedgate.operators.monitoring import ledger_gaps, ledger_repair_rows
from feedgate.streaming.ingest_stream import StreamIngest, read_arrivals
from feedgate.streaming.run_status import current_run_status, read_audit_stream, start_run_status_stream

T = LOAN_FEED.tables


def _source(store, name: str) -> tuple[str, None, str | None]:
    folder, name_filter = store.stream_source(name)
    return folder, None, name_filter


def stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the stage listing as a stream; each file's final status and rows loaded."""
    store = open_store(spark, tables_dir, "stream-ingest")
    work = f"{store.write_root}/stream"
    ingest = StreamIngest(store, work, LOAN_FEED)
    query = ingest.start(read_arrivals(spark, *_source(store, T.stage)), f"{work}/checkpoint")
    query.awaitTermination()
    return ingest.results(spark)


def stream_ingest_restart(spark: SparkSession, tables_dir: str, stop_in_batch: int = 0) -> DataFrame:
    """The streaming ingest stopped between a bronze and a ledger write, then restarted.

    The first attempt stops right after batch ``stop_in_batch`` appended to
    bronze; the restart resumes from the checkpoint and the batch manifest. At
    the end, loads that only bronze knows of, older ones too, get their ledger rows.
    """
    store = open_store(spark, tables_dir, "stream-restart")
    work = f"{store.write_root}/stream"
    checkpoint = f"{work}/checkpoint"
    first = StreamIngest(store, work, LOAN_FEED, stop_after_bronze_in_batch=stop_in_batch)
    query = first.start(read_arrivals(spark, *_source(store, T.stage)), checkpoint)
    try:
        query.awaitTermination()
    except StreamingQueryException as exc:
        if "stopped after the bronze write" not in str(exc):
            raise
    resumed = StreamIngest(store, work, LOAN_FEED)
    resumed.start(read_arrivals(spark, *_source(store, T.stage)), checkpoint).awaitTermination()
    gaps = ledger_gaps(store.read(T.bronze), store.read(T.ledger))
    store.append(T.ledger, ledger_repair_rows(gaps, new_run_id()))
    return resumed.results(spark)


def stream_run_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live status of every run from the audit events read as a stream."""
    store = open_store(spark, tables_dir, "run-status")
    out = f"{store.write_root}/run_status"
    query = start_run_status_stream(read_audit_stream(spark, *_source(store, T.audit)), out, f"{out}_checkpoint")
    query.awaitTermination()
    return current_run_status(spark, out)
