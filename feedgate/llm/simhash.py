"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Each document gets a 64-bit fingerprint of its word shingles. Fingerprints that
differ in at most ``max_bits`` bits are linked, and linked groups form a class.

Two such fingerprints agree on all but ``max_bits`` of their eight bytes, so they
meet in at least one of the groups that share those bytes. A group has at most
256 ** max_bits different fingerprints, however large the corpus is. Inside a
group, the Hamming distances of every fingerprint to fixed reference fingerprints
are tabulated. A pair whose distances to any reference differ by more than
``max_bits`` cannot be near (triangle inequality) and is discarded; survivors are
verified bit by bit. Only links to the smallest member of what is connected leave
a group, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.llm.batches import by_size, mixed, saved, texts_of, whole_groups
from feedgate.llm.components import connected_components

#: Fingerprints to which distances are tabulated.
PIVOTS = mixed(np.arange(1, 17, dtype=np.uint64))


def fingerprint(text: bytes, shingle: int) -> int:
    """Bit i is set if it is set in over half of the shingles' XXH64 values (seed 42)."""
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(42)), "<u8")
    votes = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``print``, the fingerprint as a signed long, of every document."""
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in by_size(batches):
            prints = np.array([fingerprint(t, shingle) for t in part["text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "print": pa.array(prints.view(np.int64))})

    return texts_of(docs, id_col, text_col).mapInArrow(sign, "doc_id long, print long")


def near_pairs(prints: np.ndarray, group: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs of the same group whose fingerprints differ in at most ``max_bits`` bits.

    Rows of a group are neighbours. Each step compares all rows with the one a
    fixed number of rows further on, until no group is that long.
    """
    table = [np.bitwise_count(prints ^ pivot).astype(np.int8) for pivot in PIVOTS]
    left, step = np.arange(len(prints)), 1
    while True:
        left = left[left + step < len(prints)]
        left = left[group[left] == group[left + step]]
        if not len(left):
            return
        near = left
        for distances in table:
            near = near[np.abs(distances[near] - distances[near + step]) <= max_bits]
        near = near[np.bitwise_count(prints[near] ^ prints[near + step]) <= max_bits]
        if len(near):
            yield near, near + step
        step += 1


def smallest_connected(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` rows, the smallest row that the pairs connect it to."""
    label = np.arange(count)
    while True:
        new = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, label, new)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def connected_rows(count: int, pairs: Iterable[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest row that each row is connected to by all pairs, of which a million are held at most."""
    a = b = np.zeros(0, np.int64)
    for left, right in pairs:
        a, b = np.append(a, left), np.append(b, right)
        if len(a) > 1_000_000:  # one link for each row tells as much
            label = smallest_connected(count, a, b)
            a = np.flatnonzero(label != np.arange(count))
            b = label[a]
    return smallest_connected(count, a, b)


def _link(max_bits: int):
    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["band", "shared"]):
            band, shared, prints, node = (table[c].to_numpy() for c in ("band", "shared", "print", "node"))
            group = np.cumsum(np.append(False, (band[1:] != band[:-1]) | (shared[1:] != shared[:-1])))
            label = connected_rows(len(prints), near_pairs(prints.view(np.uint64), group, max_bits))
            linked = np.flatnonzero(label != np.arange(len(label)))
            yield pa.RecordBatch.from_pydict({"a": pa.array(node[linked]), "b": pa.array(node[label[linked]])})

    return link


def fingerprint_links(nodes: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``a, b`` between nodes that connect all fingerprints within ``max_bits`` of each other.

    ``nodes`` has ``node`` (long) and ``print``, every fingerprint once.
    """
    masks = [sum(255 << (8 * k) for k in range(8) if k not in free) for free in combinations(range(8), max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    bands = F.explode(F.array(*(
        F.struct(F.lit(i).alias("band"), F.col("print").bitwiseAND(F.lit(m)).alias("shared")) for i, m in enumerate(signed))))
    rows = nodes.select("node", "print", bands.alias("at")).select("at.band", "at.shared", "print", "node")
    dealt = rows.repartition("band", "shared").sortWithinPartitions("band", "shared")
    return dealt.mapInArrow(_link(max_bits), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    Words are separated by ASCII white space after lower-casing A-Z. A text of
    fewer words than a shingle is one shingle; a text without words (null too)
    has fingerprint zero and is linked like any other. ``component_id`` is the
    smallest id reachable over links of at most ``max_bits`` differing bits, the
    document itself included. Repeated rows each get their row. A document
    without an id gets its fingerprint and the class of equal or near ones.
    """
    if not 1 <= max_bits <= 3:
        raise ValueError("max_bits must be 1, 2 or 3: groups hold up to 256 ** max_bits fingerprints")
    prints = saved(fingerprints(docs, shingle, id_col, text_col))
    nodes = prints.groupBy("print").agg(F.min("doc_id").alias("node")).filter("node IS NOT NULL")
    classes = connected_components(fingerprint_links(nodes, max_bits))
    of_print = nodes.join(classes, "node", "left").select(
        F.col("print").alias("_print"), F.coalesce("component", "node").alias("component_id"))
    joined = prints.join(of_print, F.col("print") == F.col("_print"), "left")
    return joined.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
