"""Shared pieces of the job entry points: opening a feed's tables and default instants."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.config import LOAN_FEED, FeedConfig
from feedgate.sources.tables import Contract, load_contract
from feedgate.store import TableStore, store_for


def open_store(spark: SparkSession, tables_dir: str, label: str | None = None) -> TableStore:
    """The feed's tables under ``tables_dir``; with a label, writes go to a fresh work folder."""
    return store_for(spark, tables_dir, label)


def contract_of(store: TableStore, feed: FeedConfig = LOAN_FEED) -> Contract:
    return load_contract(store.read(feed.tables.contract), feed.tables.contract)


def latest_activity(store: TableStore, feed: FeedConfig = LOAN_FEED) -> datetime:
    """One second after the latest instant recorded in the stage, ledger, audit trail or bronze.

    Replaying a run "now" against a snapshot of the tables uses this instant,
    so results are the same on every replay.
    """
    t = feed.tables
    parts = [
        store.read(t.stage).select(F.max("last_modified").alias("ts")),
        store.read(t.ledger).select(F.max("loaded_at").alias("ts")),
        store.read(t.audit).select(F.max("event_time").alias("ts")),
        store.read(t.bronze).select(F.max("loaded_at").alias("ts")),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    micros = union.agg(F.max(F.unix_micros("ts")).alias("m")).first()["m"]
    if micros is None:
        return datetime.now(timezone.utc).replace(microsecond=0)
    latest = datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=int(micros))
    return latest.replace(microsecond=0) + timedelta(seconds=1)


def after_last_load(bronze: DataFrame, seconds: int = 1) -> datetime:
    """One second (or another number) after the latest load, for a replay that must come after all loads."""
    micros = bronze.agg(F.max(F.unix_micros("loaded_at"))).first()[0]
    if micros is None:
        return datetime.now(timezone.utc)
    return datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(seconds=seconds, microseconds=int(micros))


def ts_literal(ts: datetime):
    """A timestamp literal for an instant given in any zone."""
    return F.lit(ts.astimezone(timezone.utc)).cast("timestamp")
