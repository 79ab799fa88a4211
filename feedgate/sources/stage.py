"""The stage: delivered files, as a listing and as numbered text lines.

A delivered file is pipe-delimited text, usually gzip-compressed, named by its
path relative to the stage root. Every job downstream works on *lines*:
``(file_name, line_number, line)`` with 1-based line numbers and the header on
line 1. ``read_stage_lines`` produces that from real files; a table that
already stores the stage text in that shape can be used directly.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def relative_name(path_col, stage_root: str):
    """A scanned file's path relative to the stage root, URI escapes decoded."""
    # File paths in scan metadata are URIs; '+' is escaped first so that it is
    # not decoded as a space.
    decoded = F.url_decode(F.replace(path_col, F.lit("+"), F.lit("%2B")))
    root = stage_root.rstrip("/") + "/"
    root_noscheme = root.split(":", 1)[1] if root.startswith("file:") else root
    after = F.substring_index(decoded, root_noscheme, -1)
    return F.when(F.locate(root_noscheme, decoded) > 0, after).otherwise(decoded)


def stage_listing(spark: SparkSession, stage_root: str) -> DataFrame:
    """Staged files with their sizes and arrival times; file contents are never read.

    Sizes and times come from the metadata of a ``binaryFile`` scan that
    selects no content. That scan yields no row for a zero-byte file, so files
    the scan's file index lists without a row are added with size 0 (and their
    modification time when the stage is a local folder). The file index is the
    driver-side listing Spark makes for every scan; it holds names only.
    """
    scan = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(stage_root)
    files = scan.select(
        relative_name(F.col("path"), stage_root).alias("file_name"),
        F.col("length").cast("bigint").alias("size_bytes"),
        F.col("modificationTime").alias("last_modified"),
    )
    root = stage_root.rstrip("/") + "/"
    root_path = unquote(urlparse(root).path) if "://" in root else root
    indexed = []
    for uri in scan.inputFiles():
        path = unquote(urlparse(uri).path) if "://" in uri or uri.startswith("file:") else uri
        name = path[len(root_path):] if path.startswith(root_path) else path
        local = os.path.isfile(path) if "://" not in root or root.startswith("file:") else False
        modified = datetime.fromtimestamp(os.path.getmtime(path), timezone.utc) if local else None
        indexed.append((name, 0, modified))
    if not indexed:
        return files
    listed = spark.createDataFrame(indexed, "file_name string, size_bytes bigint, last_modified timestamp")
    empty = listed.join(files.select("file_name"), "file_name", "left_anti")
    return files.unionByName(empty)


# Codecs Spark cannot split: each such file is read as one split.
UNSPLITTABLE_SUFFIXES = (".gz", ".zst", ".deflate", ".snappy", ".lz4")


def _number_within_split(batches):
    """Number rows 1, 2, ... per (file, split), in scan order, across the batches of one partition."""
    import pandas as pd

    seen: dict[str, int] = {}
    for pdf in batches:
        key = pdf["_path"] + "\x00" + pdf["_split"].astype(str)
        position = pdf.groupby(key, sort=False).cumcount().to_numpy() + 1
        base = key.map(seen).fillna(0).astype("int64").to_numpy()
        pdf["_idx"] = base + position
        seen.update(pd.Series(pdf["_idx"].to_numpy()).groupby(key.to_numpy()).max().to_dict())
        yield pdf[["_path", "_split", "_idx", "line"]]


def read_stage_lines(spark: SparkSession, stage_root: str, files: list[str] | None = None) -> DataFrame:
    """Every line of every staged file (or only of ``files``): ``file_name, line_number, line``.

    Lines end at ``\\n`` only, so a ``\\r`` before it stays on the line and is
    removed by the parser. Each split's rows are numbered in scan order inside
    its task (Arrow batches, before any shuffle). Compressed deliveries are one
    split per file, so that number is the line number and the files are read
    once. When some file can be split, each split's number is offset by the
    row counts of the file's earlier splits, from a small per-split count
    table.
    """
    root = stage_root.rstrip("/")
    paths = [f"{root}/{name}" for name in files] if files is not None else [root]
    reader = spark.read.option("lineSep", "\n")
    if files is None:
        reader = reader.option("recursiveFileLookup", "true")
    raw = reader.text(paths)
    scanned = raw.select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.col("value").alias("line"),
    )
    numbered = scanned.mapInPandas(_number_within_split, "_path string, _split bigint, _idx bigint, line string")
    single_split = all(uri.endswith(UNSPLITTABLE_SUFFIXES) for uri in raw.inputFiles())
    if single_split:
        line_number = F.col("_idx")
    else:
        splits = numbered.groupBy("_path", "_split").agg(F.count(F.lit(1)).alias("_n"))
        earlier = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
        offsets = splits.select("_path", "_split", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
        numbered = numbered.join(offsets, ["_path", "_split"])
        line_number = F.col("_off") + F.col("_idx")
    return numbered.select(
        relative_name(F.col("_path"), stage_root).alias("file_name"),
        line_number.cast("bigint").alias("line_number"),
        "line",
    )
