"""The names of all loaded files, without reading the whole ledger for every batch."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame

from feedgate.operators.discovery import loaded_names
from feedgate.store import TableStore, finished


@dataclass
class LoadedFiles:
    """A compacted list of the files that the ledger has as LOADED.

    A snapshot under ``path`` holds each name once, and the ledger appends it was made
    from. Only later appends are read on top of it. Once there are ``every`` of them, the
    next snapshot takes them in. A batch therefore reads the names and at most ``every``
    appends, however many batches, streams or runs came before.
    """

    store: TableStore
    ledger: str
    path: str
    every: int = 20

    def names(self) -> DataFrame:
        """``file_name`` of every file with a LOADED ledger row."""
        spark = self.store.spark
        snapshots = sorted((int(f.split("/")[-2].split("-")[0]), f) for f in finished(spark, f"{self.path}/*/appends"))
        new = appends = set(self.store.committed_appends(self.ledger))
        if snapshots:
            latest = snapshots[-1][1]
            names = spark.read.parquet(latest.removesuffix("appends") + "names")
            new = appends - {r["append"] for r in spark.read.parquet(latest).collect()}
        else:
            base = self.store.read_base(self.ledger)
            names = spark.createDataFrame([], "file_name string") if base is None else loaded_names(base)
        if new:
            names = names.unionByName(loaded_names(spark.read.parquet(*sorted(new)))).distinct()
        if snapshots and len(new) < self.every:
            return names
        # The snapshot counts once the list of its appends has committed.
        folder = f"{self.path}/{snapshots[-1][0] + 1 if snapshots else 0}-{uuid.uuid4().hex}"
        names.write.parquet(f"{folder}/names")
        spark.createDataFrame([(a,) for a in sorted(appends)], "append string").write.parquet(f"{folder}/appends")
        return spark.read.parquet(f"{folder}/names")
