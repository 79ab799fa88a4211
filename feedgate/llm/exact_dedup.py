"""Exact duplicate texts, found with compressed radix tries.

Texts are dealt out by their length and a few bits of a content hash, and arrive
sorted. Each task inserts the full byte strings of such a share into a radix trie,
where texts share their common beginnings. Terminal nodes keep the owning id and the
number of copies, so texts count as equal only if every byte is. In sorted order, all
subtrees before the latest text are complete. When a trie has grown to ``TRIE_BYTES``,
they are written out and freed, which bounds a task's memory whatever its share holds.

Copies are counted together before the shuffle, so a text that fills a third of
the corpus reaches its task as one row for each upstream task at least, not as
one row for each document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.llm.batches import SLICE_BYTES, by_size, text_bytes, texts_of


#: Shares that the texts of one length are dealt to.
SHARES = 64
TRIE_BYTES = 16 << 20


class Node:
    __slots__ = ("label", "children", "owner", "copies")

    def __init__(self, label: bytes, owner: int | None = None, copies: int = 0):
        self.label, self.owner, self.copies = label, owner, copies
        self.children: dict[int, Node] = {}


def shared_prefix(a: bytes, b: bytes) -> int:
    """Number of leading bytes that a and b have in common."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class RadixTrie:
    """Byte strings with, for each, the largest id inserted and the number of copies."""

    def __init__(self) -> None:
        self.root = Node(b"")
        self.held = 0  # bytes in all labels

    def insert(self, key: bytes, owner: int | None, copies: int = 1) -> None:
        node, rest = self.root, key
        while rest:
            child = node.children.get(rest[0])
            if child is None:
                node.children[rest[0]] = Node(rest, owner, copies)
                self.held += len(rest)
                return
            same = shared_prefix(child.label, rest)
            if same < len(child.label):
                fork = Node(child.label[:same])
                child.label = child.label[same:]
                fork.children[child.label[0]] = child
                node.children[rest[0]] = child = fork
            node, rest = child, rest[same:]
        node.copies += copies
        node.owner = max((x for x in (node.owner, owner) if x is not None), default=None)

    def terminals(self) -> Iterator[tuple[bytes, int | None, int]]:
        return _below(b"", self.root)

    def take_before(self, key: bytes) -> Iterator[tuple[bytes, int | None, int]]:
        """Take out all subtrees that sort before ``key``, which the trie holds, and return their terminals."""
        node, depth = self.root, 0
        while depth < len(key):
            for first in [b for b in node.children if b < key[depth]]:
                yield from _below(key[:depth], node.children.pop(first))
            node = node.children[key[depth]]
            depth += len(node.label)
        self.held = len(key)


def _below(prefix: bytes, node: Node) -> Iterator[tuple[bytes, int | None, int]]:
    waiting = [(prefix, node)]
    while waiting:
        prefix, node = waiting.pop()
        key = prefix + node.label
        if node.copies:
            yield key, node.owner, node.copies
        waiting += [(key, child) for child in node.children.values()]


def _count_copies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each distinct text of a slice; texts seen to repeat are held on to for the whole task."""
    repeated: dict[bytes, list] = {}
    room = SLICE_BYTES
    for part in by_size(batches):
        found: dict[bytes, list] = {}
        for ident, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
            entry = repeated.get(text) or found.setdefault(text, [None, 0])
            entry[1] += 1
            if ident is not None and (entry[0] is None or ident > entry[0]):
                entry[0] = ident
        for text in [t for t, (_, n) in found.items() if n > 1 and len(t) <= room]:
            repeated[text] = found.pop(text)
            room -= len(text)
            if room <= 0:
                break
        yield _keyed(found)
    yield _keyed(repeated)


def _keyed(found: dict[bytes, list]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "length": pa.array(map(len, found), pa.int64()),
        "share": pa.array([xxhash.xxh64_intdigest(t) % SHARES for t in found], pa.int32()),
        "text": pa.array(found, pa.binary()),
        "keep_id": pa.array([x[0] for x in found.values()], pa.int64()),
        "group_size": pa.array([x[1] for x in found.values()], pa.int64()),
    })


def _own(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trie, share = RadixTrie(), None
    for part in by_size(batches):
        done: list[tuple[str, int | None, int]] = []
        for *own, text, owner, copies in zip(*(part[c].to_pylist() for c in ("length", "share", "text", "keep_id", "group_size"))):
            if own != share:
                done += _repeated(trie.terminals())
                trie, share = RadixTrie(), own
            trie.insert(text, owner, copies)
            if trie.held > TRIE_BYTES + len(text):
                done += _repeated(trie.take_before(text))
        yield _verdicts(done)
    yield _verdicts(_repeated(trie.terminals()))


def _repeated(terminals: Iterable[tuple[bytes, int | None, int]]) -> list[tuple[str, int | None, int]]:
    return [(hashlib.sha256(text).hexdigest(), owner, copies) for text, owner, copies in terminals if copies > 1]


def _verdicts(done: list[tuple[str, int | None, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "text_sha256": pa.array([x[0] for x in done], pa.string()),
        "keep_id": pa.array([x[1] for x in done], pa.int64()),
        "group_size": pa.array([x[2] for x in done], pa.int64())})


def repeated_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text that occurs more than once: ``text_sha256``, ``keep_id`` (largest id), ``group_size``."""
    keyed = texts_of(docs, id_col, text_col).mapInArrow(
        _count_copies, "length long, share int, text binary, keep_id long, group_size long")
    dealt = keyed.repartition("length", "share").sortWithinPartitions("length", "share", "text")
    return dealt.mapInArrow(_own, "text_sha256 string, keep_id long, group_size long")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Verdict on every document: which one of the equal texts stays, and how many there are.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row for each
    input row. The largest id of a group stays. A null text counts as empty.
    Rows that repeat an id with the same text are one document: they share the
    verdict and each counts in ``group_size``. A null id never owns a group that
    has another id. Other columns are ignored; an empty table gives an empty result.
    """
    own = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.sha2(text_bytes(text_col), 256).alias("text_sha256"))
    joined = own.join(repeated_texts(docs, id_col, text_col), "text_sha256", "left")
    keep = F.coalesce("keep_id", "doc_id")
    return joined.select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                         F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")
