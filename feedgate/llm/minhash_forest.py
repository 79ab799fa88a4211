"""Near-duplicate documents by a MinHash LSH forest, confirmed on whole shingle sets.

Each distinct shingle set gets a MinHash signature. A forest is several sorted
orders of the signatures, each led by two other MinHash values. Sets that agree on
these two form a region of the order:

* in a small region all pairs are candidates;
* in a crowded one a set's candidates are its neighbours, which are those with the
  longest common prefix. The more crowded a region is, the deeper they agree.

Candidates whose signatures agree too little are dropped. What hangs together over
the rest is gathered once, with its texts, and there the similarity of the whole
sets decides about every link that could still join two classes.

Hot groups: equal sets travel as one. In a crowd within one slice of sets, those
close to the first are tied to it at once and don't travel. A gathering of more than
``GATHERED`` shingles is spread over tasks, none of which holds it whole. Overlapping
runs of three sorted orders connect most of it. What stays apart from its largest class
then meets every other set of the gathering, so a large one has the links of a small one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.llm.batches import WordHashes, by_size, gram_hashes, mixed, saved, texts_of, whole_groups
from feedgate.llm.components import connected_components
from feedgate.llm.simhash import connected_rows

TREES = 12
#: MinHash values in a signature, of which one byte each is kept.
MARKS = 48
FACTORS = mixed(np.arange(1, MARKS + 1, dtype=np.uint64)) | np.uint64(1)
#: Region size up to which all pairs are candidates; also how far neighbours reach in larger ones.
REACH = 64
GATHERED = 2_000_000


def shingle_sets(texts: list[bytes], shingle: int, cache: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts in one array, and how many each text has."""
    words = [t.lower().split() for t in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    hashes = cache.of(list(chain.from_iterable(words)))
    runs, ends, found = gram_hashes(hashes, shingle), np.cumsum(sizes), []
    for end, size in zip(ends.tolist(), sizes.tolist()):
        own = runs[end - size:end - shingle + 1] if size >= shingle else gram_hashes(hashes[end - size:end], max(size, 1))
        own = np.sort(own)
        found.append(own[np.append(True, own[1:] != own[:-1])] if len(own) else own)
    return np.concatenate([*found, hashes[:0]]), np.fromiter(map(len, found), np.int64, len(found))


def signatures(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The MinHash values, one column for each factor, of the sets that begin at ``starts``."""
    return np.stack([mixed(np.minimum.reduceat(hashes * f, starts)) for f in FACTORS], axis=1)


def least_agreement(similarity: float) -> int:
    """Marks that similar sets share but for about one pair in 100,000."""
    return int(MARKS * similarity - 4.5 * (MARKS * similarity * (1 - similarity)) ** 0.5)


def as_binary(rows: np.ndarray) -> pa.Array:
    """A matrix of bytes as one binary value for each row."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.BinaryArray.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def as_matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, width)


def _sign(shingle: int):
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordHashes()
        for part in by_size(batches):
            hashes, sizes = shingle_sets(part["text"].to_pylist(), shingle, cache)
            filled = np.flatnonzero(sizes)
            ends = np.cumsum(sizes)
            values = np.zeros((len(sizes), MARKS), np.uint64)
            if len(filled):
                values[filled] = signatures(hashes, (ends - sizes)[filled])
            # An empty set equals no other one, so its key is that of its document.
            keys = [xxhash.xxh3_128_digest(hashes[e - n:e] if n else b"no words in %d" % (i or 0))
                    for e, n, i in zip(ends.tolist(), sizes.tolist(), part["doc_id"].to_pylist())]
            lead = mixed(values[:, 0:2 * TREES:2] + mixed(values[:, 1:2 * TREES:2] + np.arange(TREES, dtype=np.uint64)))
            yield pa.RecordBatch.from_pydict({
                "doc_id": part["doc_id"], "n_shingles": pa.array(sizes), "set_key": pa.array(keys, pa.binary()),
                "regions": as_binary(lead.view(np.uint8)), "marks": as_binary(values.astype(np.uint8))})

    return sign


def _plant(least: int):
    """A row for each set and tree; sets close to the first of a local crowd are linked to it instead."""
    def plant(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            regions, marks = as_matrix(batch["regions"], 8 * TREES).view(np.uint64), as_matrix(batch["marks"], MARKS)
            node = batch["node"].to_numpy()
            for tree in range(TREES):
                order = np.argsort(regions[:, tree], kind="stable")
                region = regions[order, tree]
                begins = np.flatnonzero(np.append(True, region[1:] != region[:-1]))
                crowd = np.diff(np.append(begins, len(region)))
                first = order[np.repeat(begins, crowd)]
                tied = np.repeat(crowd > REACH, crowd) & (order != first)
                tied[tied] = (marks[order[tied]] == marks[first[tied]]).sum(axis=1) >= (MARKS + least) // 2
                turned = np.roll(marks[order], -4 * tree, axis=1)
                yield pa.RecordBatch.from_pydict({
                    # A tied set is only a message about a link and may go anywhere.
                    "region": pa.array(np.where(tied, mixed(node[order].view(np.uint64)), region).view(np.int64)),
                    "marks": as_binary(turned), "node": pa.array(node[order]),
                    "tied_to": pa.array(node[first], mask=~tied)})

    return plant


def _neighbours(least: int):
    def near(region: np.ndarray, marks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        left = np.arange(len(region))
        for step in range(1, REACH + 1):
            left = left[left + step < len(region)]
            left = left[region[left] == region[left + step]]
            if not len(left):
                return
            for a in np.array_split(left, 1 + len(left) // 100_000):
                a = a[(marks[a] == marks[a + step]).sum(axis=1) >= least]
                yield a, a + step

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["region"]):
            node, tied = table["node"].to_numpy(), table["tied_to"].is_valid().to_numpy()
            yield pa.RecordBatch.from_pydict({"a": pa.array(node[tied]), "b": table["tied_to"].combine_chunks().drop_null()})
            table, node = table.filter(pa.array(~tied)), node[~tied]
            label = connected_rows(len(node), near(table["region"].to_numpy(), as_matrix(table["marks"], MARKS)))
            linked = np.flatnonzero(label != np.arange(len(label)))
            yield pa.RecordBatch.from_pydict({"a": pa.array(node[linked]), "b": pa.array(node[label[linked]])})

    return search


def confirmed(group: np.ndarray, marks: np.ndarray, sets: list[np.ndarray], similarity: float, label: np.ndarray) -> np.ndarray:
    """The smallest row that each row is linked to, directly or not, by similar sets of its group.

    Rows of a group are neighbours. ``label`` tells what is connected beforehand, in the
    same way. Pairs that are already connected need no comparison.
    """
    label, size, least = label.copy(), np.fromiter(map(len, sets), np.int64, len(sets)), least_agreement(similarity)
    left, step = np.arange(len(sets)), 1
    while True:
        left = left[left + step < len(sets)]
        left = left[group[left] == group[left + step]]
        if not len(left):
            return label
        open_ = left[label[left] != label[left + step]]
        small, great = np.minimum(size[open_], size[open_ + step]), np.maximum(size[open_], size[open_ + step])
        open_ = open_[(small > 0) & (small >= similarity * great - 1e-9)]
        open_ = open_[(marks[open_] == marks[open_ + step]).sum(axis=1) >= least]
        for a in open_.tolist():
            one, other = label[a], label[a + step]
            if one != other:
                shared = len(np.intersect1d(sets[a], sets[a + step], assume_unique=True))
                if shared >= similarity * (size[a] + size[a + step] - shared) - 1e-9:
                    label[label == max(one, other)] = min(one, other)
        step += 1


def overlapping_runs(batches: Iterable[pa.RecordBatch], limit: int = 16 << 20) -> Iterator[pa.Table]:
    """Consecutive rows of up to about ``limit`` bytes of text; each run repeats the latter half of the one before."""
    held: list[pa.RecordBatch] = []
    fresh = False
    for part in by_size(batches, limit=limit // 4):
        held.append(part)
        fresh = True
        if len(held) >= 4:
            yield pa.Table.from_batches(held)
            held, fresh = held[2:], False
    if fresh:
        yield pa.Table.from_batches(held)


def _confirm(shingle: int, similarity: float, gather):
    def confirm(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordHashes()
        for table in gather(batches):
            hashes, sizes = shingle_sets(table["text"].to_pylist(), shingle, cache)
            sets = np.split(hashes, np.cumsum(sizes)[:-1])
            node = table["doc_id"].to_numpy()
            _, first, known = np.unique(table["class"].to_numpy(), return_index=True, return_inverse=True)
            label = confirmed(table["component"].to_numpy(), as_matrix(table["marks"], MARKS), sets, similarity, first[known])
            linked = np.flatnonzero(label != first[known])
            yield pa.RecordBatch.from_pydict({"a": pa.array(node[linked]), "b": pa.array(node[label[linked]])})

    return confirm


def similar_links(texts: DataFrame, signed: DataFrame, shingle: int, similarity: float) -> DataFrame:
    """Links ``a, b`` between documents that connect all sets of the wanted similarity."""
    link = "a long, b long"
    first = F.min(F.struct("doc_id", "regions", "marks")).alias("first")
    sets = signed.filter("doc_id IS NOT NULL AND n_shingles > 0").groupBy("set_key").agg(first)
    sets = sets.select(F.col("first.doc_id").alias("node"), "first.regions", "first.marks")
    least = least_agreement(similarity)
    forest = sets.mapInArrow(_plant(least), "region long, marks binary, node long, tied_to long")
    forest = forest.repartition("region").sortWithinPartitions("region", "marks", "node")
    found = connected_components(forest.mapInArrow(_neighbours(least), link))
    found = found.unionByName(found.select(F.col("component").alias("node"), "component").distinct())
    members = saved(found.join(signed.select(F.col("doc_id").alias("node"), "n_shingles", "marks"), "node").dropDuplicates(["node"]))
    large = members.groupBy("component").agg(F.sum("n_shingles").alias("n")).filter(F.col("n") > GATHERED).select("component")
    members = members.withColumn("class", F.col("node"))
    whole = _with_texts(members.join(large, "component", "left_anti"), texts)
    whole = whole.repartition("component").sortWithinPartitions("component", "marks", "doc_id")
    in_groups = _confirm(shingle, similarity, lambda batches: whole_groups(batches, ["component"]))
    links = whole.mapInArrow(in_groups, link)
    if large.isEmpty():
        return links
    crowd = members.join(large, "component")
    turned = F.explode(F.array(*(F.concat(F.substring("marks", k + 1, MARKS), F.substring("marks", 1, k)) for k in (0, 17, 31))))
    runs = _with_texts(crowd, texts).withColumn("turned", turned)
    runs = runs.repartitionByRange("component", "turned").sortWithinPartitions("component", "turned", "doc_id")
    near = saved(runs.mapInArrow(_confirm(shingle, similarity, overlapping_runs), link))
    rest = _with_texts(_meetings(crowd, connected_components(near)), texts)
    rest = rest.repartition("component").sortWithinPartitions("component", "marks", "doc_id")
    return links.unionByName(near).unionByName(rest.mapInArrow(in_groups, link))


def _with_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    return texts.join(members, F.col("doc_id") == F.col("node")).select("component", "class", "doc_id", "text", "marks")


def _meetings(crowd: DataFrame, classes: DataFrame) -> DataFrame:
    """Members of large gatherings, dealt into groups in which every pair meets that may still join two classes.

    Such a pair has a member outside the gathering's largest class. Those outside are dealt
    into parts, and so are all members; each of the former parts meets each of the latter.
    A group holds about ``GATHERED`` shingles. Where all are of one class, nothing is left.
    """
    crowd = crowd.drop("class").join(classes.select("node", F.col("component").alias("class")), "node", "left")
    crowd = crowd.withColumn("class", F.coalesce("class", "node"))
    sizes = crowd.groupBy("component", "class").agg(F.sum("n_shingles").alias("n")).groupBy("component").agg(
        F.max_by("class", "n").alias("largest"), F.sum("n").alias("all"), (F.sum("n") - F.max("n")).alias("outside"))
    parts = [F.ceil(F.col(n) * 2 / GATHERED).alias(f"{n}_parts") for n in ("all", "outside")]
    dealt = crowd.join(sizes.filter("outside > 0").select("component", "largest", *parts), "component")
    as_any = F.expr("transform(sequence(1, outside_parts), o -> struct(o, pmod(xxhash64(node), all_parts) + 1 AS a))")
    as_outside = F.expr("transform(sequence(1, all_parts), a -> struct(pmod(xxhash64(node), outside_parts) + 1 AS o, a))")
    meetings = F.when(F.col("class") == F.col("largest"), as_any).otherwise(F.array_union(as_any, as_outside))
    dealt = dealt.withColumn("meeting", F.explode(meetings))
    return dealt.select(F.xxhash64("component", "meeting.o", "meeting.a").alias("component"), "class", "node", "marks")


def similar_documents(docs: DataFrame, shingle: int = 5, similarity: float = 0.8, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every document.

    Two documents are linked if the Jaccard similarity of their sets of
    ``shingle``-word runs is ``similarity`` or more. Words are separated by ASCII white
    space after lower-casing A-Z; a text of fewer words is one run, and one without
    words (null too) is linked with nothing. ``component_id`` is the smallest id
    reachable over links, the document itself included; that document is kept.
    Repeated rows each get their row. A document without an id links no others, and has
    the class of documents with an equal set.
    """
    texts = texts_of(docs, id_col, text_col)
    signed = saved(texts.mapInArrow(_sign(shingle), "doc_id long, n_shingles long, set_key binary, regions binary, marks binary"))
    classes = connected_components(similar_links(texts, signed, shingle, similarity))
    of_set = signed.filter("doc_id IS NOT NULL").groupBy(F.col("set_key").alias("_key")).agg(F.min("doc_id").alias("node"))
    of_set = of_set.join(classes, "node", "left").select("_key", F.coalesce("component", "node").alias("component_id"))
    joined = signed.join(of_set, F.col("set_key") == F.col("_key"), "left")
    return joined.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
