"""The run audit trail: append-only events, folded into per-run state on read.

Each run writes events ``(run_id, seq, event_time, step, status, message,
is_exception)``. Nothing is updated in place: the start, end, duration, final
status and report of a run are derived from its events. An event written twice
counts once (events are identified by ``run_id, seq``). Event clocks may run
backwards against ``seq``, so times use least and greatest, and order uses seq.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType, TimestampType

from feedgate.functions.keys import utc_month
from feedgate.functions.timefmt import hhmmss, whole_seconds_between

AUDIT_SCHEMA = StructType([
    StructField("run_id", StringType(), False),
    StructField("seq", IntegerType(), False),
    StructField("event_time", TimestampType(), False),
    StructField("step", StringType(), False),
    StructField("status", StringType(), False),
    StructField("message", StringType(), True),
    StructField("is_exception", BooleanType(), False),
])


def new_run_id() -> str:
    """A fresh run id, made before anything is written and never read back from the table."""
    return str(uuid.uuid4())


def audit_event(spark: SparkSession, run_id: str, seq: int, event_time: datetime, step: str, status: str,
                message: str | None, is_exception: bool = False) -> DataFrame:
    """One audit event as a one-row frame ready to append."""
    return spark.createDataFrame([(run_id, seq, event_time, step, status, message, is_exception)], AUDIT_SCHEMA)


def distinct_events(events: DataFrame) -> DataFrame:
    """Events with repeated writes removed: one row per ``(run_id, seq)``."""
    return events.dropDuplicates(["run_id", "seq"])


def audit_run_state(events: DataFrame) -> DataFrame:
    """Per run: start, end, duration in whole seconds and as HH:MM:SS, final status, has_end."""
    ev = distinct_events(events)
    is_end = F.col("step") == "end"
    per_run = ev.groupBy("run_id").agg(
        F.min("event_time").alias("start_time"),
        F.max(F.when(is_end, F.col("event_time"))).alias("end_time"),
        F.max_by("status", "seq").alias("final_status"),
        F.bool_or(is_end).alias("has_end"),
    )
    seconds = whole_seconds_between(F.col("start_time"), F.col("end_time"))
    return per_run.select(
        "run_id", "start_time", "end_time",
        seconds.alias("processing_seconds"),
        hhmmss(seconds).alias("processing_time_hhmmss"),
        "final_status", "has_end",
    )


def audit_messages(events: DataFrame) -> DataFrame:
    """Per run: the report (messages in seq order, one per line) and the exception messages.

    Exception messages are, for each exception event in seq order, a line feed,
    two hyphens and the message; NULL when the run has none. A run's events are
    few, so they are gathered per run.
    """
    ev = distinct_events(events)
    msg = F.coalesce(F.col("message"), F.lit(""))
    per_run = ev.groupBy("run_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("seq"), msg.alias("m")))).alias("_all"),
        F.array_sort(F.collect_list(F.when(F.col("is_exception"), F.struct(F.col("seq"), msg.alias("m"))))).alias(
            "_exc"
        ),
    )
    report = F.array_join(F.transform("_all", lambda x: x["m"]), "\n")
    exceptions = F.when(
        F.size("_exc") > 0,
        F.array_join(F.transform("_exc", lambda x: F.concat(F.lit("\n--"), x["m"])), ""),
    )
    return per_run.select(
        "run_id", report.alias("procedure_run_report"), exceptions.alias("exception_messages")
    )


def run_starts(events: DataFrame) -> DataFrame:
    return events.groupBy("run_id").agg(F.min("event_time").alias("start_time"))


def latest_audit_run(events: DataFrame) -> DataFrame:
    """The run with the greatest start time (least event time of its events)."""
    best = run_starts(events).agg(F.max(F.struct("start_time", "run_id")).alias("_b"))
    return best.select(F.col("_b.run_id").alias("run_id"), F.col("_b.start_time").alias("start_time")).filter(
        F.col("run_id").isNotNull()
    )


def run_outcomes(events: DataFrame) -> DataFrame:
    """Runs per UTC start month and outcome (status of the last 'end' event, else INCOMPLETE)."""
    ev = distinct_events(events)
    is_end = F.col("step") == "end"
    per_run = ev.groupBy("run_id").agg(
        F.min("event_time").alias("start_time"),
        F.max(F.when(is_end, F.struct("seq", "status"))).alias("_end"),
    )
    outcome = F.coalesce(F.col("_end.status"), F.lit("INCOMPLETE"))
    return per_run.groupBy(utc_month(F.col("start_time")).alias("month"), outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("n_runs")
    )


def run_status(events: DataFrame) -> DataFrame:
    """Live status per run; every term is an aggregate that streaming state can keep.

    ``n_events`` and ``n_exceptions`` count distinct ``seq`` values, so the input
    must already hold each event once.
    """
    last = F.max(F.struct("seq", "step", "status"))
    return events.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        last.alias("_last"),
        F.max((F.col("step") == "end").cast("int")).alias("_has_end"),
        F.sum(F.col("is_exception").cast("int")).alias("_n_exc"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )


def finish_run_status(state: DataFrame) -> DataFrame:
    return state.select(
        "run_id",
        F.col("n_events").cast("bigint").alias("n_events"),
        F.col("_last.seq").alias("last_seq"),
        F.col("_last.step").alias("last_step"),
        F.col("_last.status").alias("last_status"),
        (F.col("_has_end") == 1).alias("has_end"),
        F.coalesce(F.col("_n_exc"), F.lit(0)).cast("bigint").alias("n_exceptions"),
        "first_event_time",
        "last_event_time",
    )
