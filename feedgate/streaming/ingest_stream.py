"""Streaming ingestion: staged files are checked and loaded once each, as they arrive.

The stream's input is the stage listing (``file_name, size_bytes,
last_modified``); a file source delivers new listing files oldest first. Each
micro-batch runs the same set-based checks as a batch run for the files it
brings, then appends bronze rows and ledger rows.

Exactly-once across crashes and restarts rests on names. A stream has an id, kept
inside its checkpoint, so a new checkpoint is another stream. Everything a batch
writes is named after the stream and the batch: first its *manifest* (status, load
time, load key and ledger run id of every file), then its bronze rows, then its
ledger rows. A replayed batch finds what it has committed and goes on from there,
with the same load time and keys. A write that was cut short does not count and is
done again.

Streams and scheduled runs can share a store, one writer at a time: which files are
loaded is read from the ledger, through ``LoadedFiles``.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from feedgate.config import LOADED, LOAN_FEED, FeedConfig
from feedgate.functions.keys import file_unique_key
from feedgate.operators.contract import infer_from_profile, schema_diff
from feedgate.operators.load import bronze_rows, file_fates, ledger_rows, load_attempts
from feedgate.sources.delimited import checkpointed_profile, delimited_rows
from feedgate.sources.stage import relative_name
from feedgate.sources.tables import load_contract
from feedgate.store import TableStore, finished, once
from feedgate.streaming.loaded_files import LoadedFiles

STAGE_SCHEMA = StructType([
    StructField("file_name", StringType()),
    StructField("size_bytes", LongType()),
    StructField("last_modified", TimestampType()),
])


class InjectedStop(RuntimeError):
    """Raised on purpose between the bronze and the ledger write, to drill restarts."""


def stream_identity(spark: SparkSession, checkpoint_path: str) -> str:
    """The id of the stream that owns a checkpoint, drawn when it starts for the first time."""
    drawn = once(spark, f"{checkpoint_path}/stream-id", lambda: spark.createDataFrame([(uuid.uuid4().hex,)], "id string"))
    return spark.read.parquet(drawn).first()["id"]


@dataclass
class StreamIngest:
    """Processes micro-batches of arrivals against a feed's tables."""

    store: TableStore
    work_path: str
    feed: FeedConfig = LOAN_FEED
    stop_after_bronze_in_batch: int | None = None
    stream_id: str | None = None
    _stopped: set = field(default_factory=set)

    @property
    def manifests_path(self) -> str:
        return f"{self.work_path}/manifests/{self.stream_id}"

    def _decide(self, arrivals: DataFrame) -> DataFrame:
        names = self.feed.tables
        at = F.lit(datetime.now(timezone.utc)).cast("timestamp")
        files = arrivals.select("file_name").distinct()
        contract = load_contract(self.store.read(names.contract), names.contract)
        profile = checkpointed_profile(self.store.read_lines_of(files))
        mismatched = schema_diff(infer_from_profile(profile), contract).select(F.col("inbound_file_name").alias("file_name"))
        loaded = LoadedFiles(self.store, names.ledger, f"{self.work_path}/loaded-files").names()
        return file_fates(files, profile, len(contract), mismatched, loaded).select(
            "*", at.alias("loaded_at"), F.when(F.col("status") == LOADED, file_unique_key(at, F.col("file_name"))).alias("file_unique_key"),
            F.lit(f"stream-{uuid.uuid4()}").alias("ledger_run_id"))

    def process(self, arrivals: DataFrame, batch_id: int) -> None:
        """One micro-batch: decide (or reuse the decisions), then append what is missing."""
        spark, names = arrivals.sparkSession, self.feed.tables
        manifest = spark.read.parquet(once(spark, f"{self.manifests_path}/batch-{batch_id}", lambda: self._decide(arrivals)))
        first = manifest.select("loaded_at", "ledger_run_id").first()
        if first is None:
            return
        loaded_at, batch = F.lit(first["loaded_at"]).cast("timestamp"), f"stream-{self.stream_id}-{batch_id}"

        loads = manifest.filter(F.col("status") == LOADED).select("file_name")
        if not loads.isEmpty():
            self.store.append_once(names.bronze, batch, lambda: self._bronze_rows(loads, loaded_at))
        if self.stop_after_bronze_in_batch == batch_id and batch_id not in self._stopped:
            self._stopped.add(batch_id)
            raise InjectedStop(f"stopped after the bronze write of batch {batch_id}")
        attempts = load_attempts(manifest, self.feed.error_limit)
        if not attempts.isEmpty():
            self.store.append_once(names.ledger, batch, lambda: ledger_rows(attempts, first["ledger_run_id"], loaded_at))

    def _bronze_rows(self, loads: DataFrame, loaded_at) -> DataFrame:
        names = self.feed.tables
        contract = load_contract(self.store.read(names.contract), names.contract)
        rows = delimited_rows(self.store.read_lines_of(loads), contract.payload_names)
        return bronze_rows(rows, loaded_at, self.feed.file_month_pattern)

    def results(self, spark: SparkSession) -> DataFrame:
        """Every file the stream has decided on: ``file_name, status, rows_loaded``."""
        manifests = finished(spark, f"{self.manifests_path}/*")
        if not manifests:
            return spark.createDataFrame([], "file_name string, status string, rows_loaded bigint")
        return spark.read.parquet(*manifests).select("file_name", "status", "rows_loaded")

    def start(self, arrivals: DataFrame, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
        self.stream_id = stream_identity(arrivals.sparkSession, checkpoint_path)
        writer = arrivals.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(self.process)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()


def read_arrivals(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                  name_filter: str | None = None) -> DataFrame:
    """Stage listing files appearing under ``path``, oldest first (optionally only files matching a glob)."""
    reader = spark.readStream.schema(STAGE_SCHEMA)
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_stage_arrivals(spark: SparkSession, stage_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Files appearing in a stage folder, oldest first: ``file_name, size_bytes, last_modified``.

    Only file metadata is selected, so file contents are not read by this
    stream; a batch reads the lines of its own files afterwards. Spark's file
    source yields no row for a zero-byte file, so such files are not offered.
    """
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = spark.readStream.format("binaryFile").schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(stage_root)
    return files.select(
        relative_name(F.col("path"), stage_root).alias("file_name"),
        F.col("length").cast("bigint").alias("size_bytes"),
        F.col("modificationTime").alias("last_modified"),
    )
