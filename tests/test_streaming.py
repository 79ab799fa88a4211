"""Streaming jobs against their batch equivalents, including restarts."""

from __future__ import annotations

import os
import time
from pathlib import Path

from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from feedgate.config import LOAN_FEED
from feedgate.operators.audit import finish_run_status, run_status
from feedgate.store import TableStore
from feedgate.streaming.ingest_stream import StreamIngest, read_arrivals, stream_identity
from feedgate.streaming.loaded_files import LoadedFiles
from feedgate.streaming.run_status import current_run_status, read_audit_stream, start_run_status_stream
from tests import scenario
from tests.builders import ordered, utc

T = LOAN_FEED.tables


def write_arrivals(spark, folder: Path, batches: list[list[str]]) -> None:
    """One listing file per arrival batch, with increasing modification times."""
    folder.mkdir(parents=True, exist_ok=True)
    for i, names in enumerate(batches):
        rows = [(n, 100, utc(2026, 5, 1, 0, i)) for n in names]
        path = folder / f"arrival-{i:03d}"
        spark.createDataFrame(rows, "file_name string, size_bytes bigint, last_modified timestamp") \
            .coalesce(1).write.parquet(str(path))
        for f in path.iterdir():
            os.utime(f, (time.time() - 1000 + i, time.time() - 1000 + i))


def run_stream(spark, store, work, arrivals, stop_in=None):
    ingest = StreamIngest(store, str(work), LOAN_FEED, stop_after_bronze_in_batch=stop_in)
    query = ingest.start(read_arrivals(spark, str(arrivals) + "/*", max_files_per_trigger=1), str(work / "ckpt"))
    query.awaitTermination()
    return ingest


def test_stream_ingest_matches_batch_whatever_the_batches(spark, scratch):
    scenario.write_feed(spark, scratch / "feed")
    names = list(scenario.FILES)
    write_arrivals(spark, scratch / "arrivals", [[n] for n in names])
    store = TableStore(spark, str(scratch / "feed"), str(scratch / "out"))
    ingest = run_stream(spark, store, scratch / "work", scratch / "arrivals")
    got = {r.file_name.split("_")[-1]: (r.status, r.rows_loaded) for r in ingest.results(spark).collect()}
    assert got == {
        "202407.csv.gz": ("SCHEMA_MISMATCH", 0), "202408.csv.gz": ("LOADED", 11), "202409.csv.gz": ("LOADED", 14),
        "202410.csv.gz": ("LOADED", 6), "202411.csv.gz": ("SCHEMA_MISMATCH", 0),
    }
    assert store.read(T.bronze).count() == 31
    assert store.read(T.ledger).count() == 3
    # Delivered again in a later batch, a loaded file is skipped and adds no rows.
    write_arrivals(spark, scratch / "arrivals2", [[names[1]]])
    ingest2 = StreamIngest(store, str(scratch / "work2"), LOAN_FEED)
    ingest2.start(read_arrivals(spark, str(scratch / "arrivals2") + "/*"), str(scratch / "work2" / "ckpt")) \
        .awaitTermination()
    assert [r.status for r in ingest2.results(spark).collect()] == ["LOAD_SKIPPED"]
    assert store.read(T.bronze).count() == 31


def test_stream_restart_after_bronze_write_loads_each_file_once(spark, scratch):
    scenario.write_feed(spark, scratch / "feed")
    names = list(scenario.FILES)
    write_arrivals(spark, scratch / "arrivals", [names[:2], names[2:4], names[4:]])
    store = TableStore(spark, str(scratch / "feed"), str(scratch / "out"))
    try:
        run_stream(spark, store, scratch / "work", scratch / "arrivals", stop_in=1)
        raise AssertionError("the first attempt should stop")
    except StreamingQueryException as exc:
        assert "stopped after the bronze write" in str(exc)
    assert store.read(T.ledger).count() == 1
    resumed = run_stream(spark, store, scratch / "work", scratch / "arrivals")
    got = {r.file_name.split("_")[-1]: (r.status, r.rows_loaded) for r in resumed.results(spark).collect()}
    assert got["202409.csv.gz"] == ("LOADED", 14) and got["202410.csv.gz"] == ("LOADED", 6)
    bronze = store.read(T.bronze)
    assert bronze.count() == 31
    assert bronze.select("file_record_unique_key").distinct().count() == 31
    assert bronze.select("file_name", "file_unique_key").distinct().count() == 3
    assert store.read(T.ledger).filter(F.col("status") == "LOADED").count() == 3


def test_two_streams_share_a_store_and_lose_no_file(spark, scratch):
    scenario.write_feed(spark, scratch / "feed")
    names = list(scenario.FILES)
    store = TableStore(spark, str(scratch / "feed"), str(scratch / "out"))
    write_arrivals(spark, scratch / "first", [[names[1]]])
    write_arrivals(spark, scratch / "second", [[names[2], names[1]], [names[3]]])
    run_stream(spark, store, scratch / "work", scratch / "first")
    # The same work folder with a new checkpoint is another stream, whose batches count from 0 again.
    other = StreamIngest(store, str(scratch / "work"), LOAN_FEED)
    other.start(read_arrivals(spark, str(scratch / "second") + "/*", 1), str(scratch / "work" / "new-checkpoint")).awaitTermination()
    got = {r.file_name: (r.status, r.rows_loaded) for r in other.results(spark).collect()}
    assert got == {names[1]: ("LOAD_SKIPPED", 0), names[2]: ("LOADED", 14), names[3]: ("LOADED", 6)}
    loaded = {r["file_name"]: r["count"] for r in store.read(T.bronze).groupBy("file_name").count().collect()}
    assert loaded == {names[1]: 11, names[2]: 14, names[3]: 6}


def test_a_manifest_without_its_commit_marker_is_decided_again(spark, scratch):
    scenario.write_feed(spark, scratch / "feed")
    names = list(scenario.FILES)
    write_arrivals(spark, scratch / "arrivals", [[names[1], names[2]]])
    store = TableStore(spark, str(scratch / "feed"), str(scratch / "out"))
    stream = stream_identity(spark, str(scratch / "work" / "ckpt"))
    # What a crash during the manifest's commit leaves: one of its two files, and no marker.
    cut_short = scratch / "work" / "manifests" / stream / "batch-0-0"
    spark.createDataFrame([(names[1], "LOADED", 11)], "file_name string, status string, rows_loaded bigint").write.parquet(str(cut_short))
    (cut_short / "_SUCCESS").unlink()
    ingest = run_stream(spark, store, scratch / "work", scratch / "arrivals")
    assert ingest.stream_id == stream
    assert {r.file_name: r.rows_loaded for r in ingest.results(spark).collect()} == {names[1]: 11, names[2]: 14}
    assert store.read(T.bronze).count() == 25


def test_loaded_files_follow_the_ledger_through_snapshots(spark, scratch):
    folder = scenario.write_feed(spark, scratch / "feed", {})
    columns = "file_name string, status string"
    spark.createDataFrame([("old", "LOADED"), ("bad", "LOAD_FAILED")], columns).write.mode("overwrite").parquet(str(folder / "load_history.parquet"))
    store = TableStore(spark, str(folder), str(scratch / "out"))
    expected, reads = {"old"}, []
    for k in range(7):
        found = LoadedFiles(store, T.ledger, str(scratch / "names"), every=3).names()
        assert sorted(r["file_name"] for r in found.collect()) == sorted(expected)
        reads.append(len(found.inputFiles()))
        store.append(T.ledger, spark.createDataFrame([(f"new{k}", "LOADED"), ("old", "LOADED")], columns).coalesce(1))
        expected.add(f"new{k}")
    assert len(list((scratch / "names").iterdir())) == 3 and max(reads) <= 2 + 3


def test_run_status_stream_equals_batch_with_repeats_and_disorder(spark, scratch):
    # Made-up audit events for the test, delivered out of order with repeats.
    events = []
    for run in range(4):
        for seq in range(1, 6):
            step = ["start", "discover", "schema_check", "load", "end"][seq - 1]
            events.append((f"run-{run}", seq, utc(2026, 1, 1, run, 10 - seq), step,
                           "FAILURE" if (run, seq) == (2, 5) else "OK", None if seq == 3 else f"m{seq}",
                           seq == 4 and run % 2 == 0))
    events = events[:-1]
    shuffled = list(reversed(events)) + events[:5]
    folder = scratch / "events"
    for i in range(0, len(shuffled), 4):
        spark.createDataFrame(shuffled[i:i + 4], "run_id string, seq int, event_time timestamp, step string, "
                                                 "status string, message string, is_exception boolean") \
            .coalesce(1).write.parquet(str(folder / f"part-{i:03d}"))
    out, ckpt = str(scratch / "status"), str(scratch / "status_ckpt")
    first = start_run_status_stream(read_audit_stream(spark, str(folder) + "/part-*", max_files_per_trigger=2),
                                    out, ckpt)
    first.awaitTermination()
    # Restarting from the checkpoint with nothing new changes nothing.
    again = start_run_status_stream(read_audit_stream(spark, str(folder) + "/part-*"), out, ckpt)
    again.awaitTermination()
    streamed = current_run_status(spark, out)
    table = spark.createDataFrame(events, "run_id string, seq int, event_time timestamp, step string, "
                                          "status string, message string, is_exception boolean")
    batch = finish_run_status(run_status(table.dropDuplicates(["run_id", "seq"])))
    assert ordered(streamed.select(*batch.columns).collect()) == ordered(batch.collect())
    run3 = streamed.filter(F.col("run_id") == "run-3").first()
    assert (run3.n_events, run3.last_seq, run3.has_end, run3.n_exceptions) == (4, 4, False, 0)


def test_stream_from_a_stage_folder_of_gzip_files(spark, scratch):
    from tests.builders import write_stage
    from feedgate.streaming.ingest_stream import read_stage_arrivals

    scenario.write_feed(spark, scratch / "feed", {})
    write_stage(scratch / "stage", scenario.FILES)
    store = TableStore(spark, str(scratch / "feed"), str(scratch / "out"), stage_root=str(scratch / "stage"))
    ingest = StreamIngest(store, str(scratch / "work"), LOAN_FEED)
    arrivals = read_stage_arrivals(spark, str(scratch / "stage"), max_files_per_trigger=2)
    ingest.start(arrivals, str(scratch / "work" / "ckpt")).awaitTermination()
    got = {r.file_name.split("_")[-1]: (r.status, r.rows_loaded) for r in ingest.results(spark).collect()}
    assert got == {
        "202407.csv.gz": ("SCHEMA_MISMATCH", 0), "202408.csv.gz": ("LOADED", 11), "202409.csv.gz": ("LOADED", 14),
        "202410.csv.gz": ("LOADED", 6), "202411.csv.gz": ("SCHEMA_MISMATCH", 0),
    }
    assert store.read(T.bronze).count() == 31
