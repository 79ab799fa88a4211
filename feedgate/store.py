"""Where a feed's tables live: read-only base tables plus append-only additions.

A table is the base Parquet data at ``<source_root>/<name>.parquet`` (a file or
a folder) together with every append written under ``<write_root>/<name>/``.
Each append is one Spark write job into its own sub-folder, so it commits as a
whole or not at all, and nothing is ever rewritten in place. A table that must be
rewritten, such as one of many small files, gets a new version beside the old one.

Work folders come from ``spark.checkpoint.dir``, the shared folder that the
cluster names for lineage cuts.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from feedgate.sources.stage import read_stage_lines, stage_listing


def shared_work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    This is the folder named in ``spark.checkpoint.dir``. Where none is set, a
    folder in the warehouse serves, which every executor can reach as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    root = root or f"{spark.conf.get('spark.sql.warehouse.dir')}/feedgate-work"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared work root for one job run."""
    return f"{shared_work_root(spark)}/{label}-{uuid.uuid4().hex}"


def _read_parquet(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def finished(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching a pattern whose write has committed; one without its commit marker was cut short."""
    markers = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = markers.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(markers)
    return [marker.getPath().getParent().toString() for marker in found or []]


def once(spark: SparkSession, path: str, rows: Callable[[], DataFrame]) -> str:
    """Write rows beside ``path`` unless an earlier try has committed them; returns the committed folder.

    Tries go to ``path-0``, ``path-1`` and so on. One that was cut short stays as it is and is never read.
    """
    attempt = 0
    while True:
        folder = f"{path}-{attempt}"
        if finished(spark, folder):
            return folder
        there = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        if not there.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(there):
            rows().write.parquet(folder)
            return folder
        attempt += 1


@dataclass
class TableStore:
    """Reads a feed's tables and appends to them.

    With ``stage_root`` set, the staged files are read from that folder: the
    lines table is the files' numbered lines and the stage table is the
    folder's listing.
    """

    spark: SparkSession
    source_root: str
    write_root: str | None = None
    stage_root: str | None = None
    lines_table: str = "inbound_lines"
    stage_table: str = "stage_files"

    def base_path(self, name: str) -> str:
        return f"{self.source_root.rstrip('/')}/{name}.parquet"

    def append_root(self, name: str) -> str:
        if self.write_root is None:
            raise RuntimeError("this store is read-only: give it a write_root")
        return f"{self.write_root.rstrip('/')}/{name}"

    def committed_appends(self, name: str) -> list[str]:
        """Folders of the table's finished appends; one without its commit marker was cut short."""
        return finished(self.spark, f"{self.append_root(name)}/*")

    def append_once(self, name: str, append_id: str, rows: Callable[[], DataFrame]) -> str:
        """Append rows under an id, unless an earlier try has committed them; returns the folder either way."""
        return once(self.spark, f"{self.append_root(name)}/{append_id}", rows)

    def read_base(self, name: str) -> DataFrame | None:
        """The table without its appends, or None where it has no base data."""
        return _read_parquet(self.spark, self.base_path(name))

    def read(self, name: str) -> DataFrame:
        """The whole table: base rows and every committed append."""
        if self.stage_root is not None and name in (self.lines_table, self.stage_table):
            if name == self.lines_table:
                return read_stage_lines(self.spark, self.stage_root)
            return stage_listing(self.spark, self.stage_root)
        return self._read_with(name, self.committed_appends(name) if self.write_root is not None else [])

    def _read_with(self, name: str, appends: list[str]) -> DataFrame:
        """The table's latest version with those of the given appends that came after it."""
        if versions := self._versions(name):
            base = self.spark.read.parquet(f"{versions[-1]}/rows")
            covered = {r["append"] for r in self.spark.read.parquet(f"{versions[-1]}/covered").collect()}
            appends = [folder for folder in appends if folder.rsplit("/", 1)[-1] not in covered]
        else:
            base = _read_parquet(self.spark, self.base_path(name))
        added = self.spark.read.parquet(*appends) if appends else None
        if base is None and added is None:
            raise FileNotFoundError(f"table {name!r} has no data under {self.source_root}")
        if base is None:
            return added
        if added is None:
            return base
        return base.unionByName(added.select(*base.columns), allowMissingColumns=False)

    def read_lines_of(self, files: DataFrame) -> DataFrame:
        """Lines of the given files only (``files`` holds ``file_name``).

        From a stage folder, only the paths of these files are read; their names
        are a batch's listing, which the driver holds anyway.
        """
        if self.stage_root is None:
            return self.read(self.lines_table).join(files.select("file_name"), "file_name", "left_semi")
        names = [r["file_name"] for r in files.select("file_name").distinct().collect()]
        return read_stage_lines(self.spark, self.stage_root, names) if names else self.read(self.lines_table).limit(0)

    def exists(self, name: str) -> bool:
        try:
            self.read(name)
            return True
        except FileNotFoundError:
            return False

    def append(self, name: str, rows: DataFrame, append_id: str | None = None) -> str:
        """Append rows in one write job; returns the folder of this append."""
        path = f"{self.append_root(name)}/{append_id or uuid.uuid4().hex}"
        rows.write.mode("errorifexists").parquet(path)
        return path

    def replace(self, name: str, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Put ``change(table)`` in the table's place, all or nothing; returns the rows written.

        The new rows are written first. The list of appends that they cover is written last, and
        only with it does the new version count, so a job that fails leaves the table as it was.
        Appends that commit meanwhile are not on the list and stay part of the table. No file is
        removed. One job at a time may replace a table.
        """
        covered = self.committed_appends(name)
        number = len(self._versions(name)) + 1
        path = f"{self.append_root('_versions')}/{name}/{number:08d}-{uuid.uuid4().hex}"
        change(self._read_with(name, covered)).write.parquet(f"{path}/rows")
        names = [(folder.rsplit("/", 1)[-1],) for folder in covered]
        self.spark.createDataFrame(names, "append string").coalesce(1).write.parquet(f"{path}/covered")
        return self.spark.read.parquet(f"{path}/rows")

    def _versions(self, name: str) -> list[str]:
        """Folders of the table's complete replacements, oldest first."""
        if self.write_root is None:
            return []
        return sorted(f.rsplit("/", 1)[0] for f in finished(self.spark, f"{self.append_root('_versions')}/{name}/*/covered"))

    def stream_source(self, name: str) -> tuple[str, str | None]:
        """Folder and file-name filter for reading a base table as a stream of files.

        A table stored as one local file streams from its folder, filtered to
        that file name; a table folder streams as it is.
        """
        path = self.base_path(name)
        local = path[len("file:"):] if path.startswith("file:") else path
        if "://" not in path and os.path.isfile(local):
            return os.path.dirname(local), os.path.basename(local)
        return path, None

    def read_append(self, path: str) -> DataFrame:
        return self.spark.read.parquet(path)

    def with_fresh_writes(self, label: str) -> TableStore:
        """Same base tables, appends going to a new folder under the shared work root."""
        return TableStore(self.spark, self.source_root, new_work_dir(self.spark, label), self.stage_root, self.lines_table, self.stage_table)


def store_for(spark: SparkSession, tables_dir: str, label: str | None = None) -> TableStore:
    """Store over the tables in ``tables_dir``; with a label, appends go to a fresh work folder."""
    store = TableStore(spark, tables_dir)
    return store.with_fresh_writes(label) if label else store
