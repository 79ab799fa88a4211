"""Remove lines that repeat, or nearly repeat, an earlier line of the corpus.

This is an exact set-similarity join over the sets of words of all lines:

1. Words are counted over the corpus, by hash. A word's number starts with its count,
   so sorting numbers puts the rarest words first.
2. Equal sets meet by a digest. All but the first are copies and go at once.
3. Two sets of Jaccard similarity ``t`` or more share one of the rarest
   ``n - ceil(t * n) + 1`` words of each (prefix filter). Sets meet at these words.
   Pairs fall away by their sizes, by the word's positions, and by parity sketches
   that bound from below how many words differ.
4. Lines with a partner left are looked up again with all their words, and their
   similarity is verified. They meet once for each set of lines that hang together
   at some word, not at every word they share.

Of copies in one slice of documents only the first is sent on, so a line that a
third of the corpus has costs one row for each slice.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from feedgate.llm.batches import by_size, mixed, text_bytes, texts_of, whole_groups
from feedgate.llm.simhash import connected_rows

BLOCK = 1 << 12
#: Lines meet in buckets of about this many words of the corpus.
BUCKET_WORDS = 1 << 20
LINES = "set_key binary, doc_id long, line int, size int, sketch binary, skipped int, prefix binary"
#: What travels for one word of a line's prefix: where the word stands in the sorted line, and the line.
MEETING = np.dtype([("word", "<u4"), ("at", "<i4"), ("size", "<i4"), ("line", "<i4"), ("doc_id", "<i8"), ("sketch", "<u8", 2)])

SHORT = 80
#: At a word with more lines than this, they are compared from line to line, not all at once.
CROWD = 1 << 12

SPACE = re.compile(rb"\s")
IS_SPACE = bytes(b in b" \t\n\r\v\f" for b in range(256))
#: Keeps the lowest 0 to 8 bytes of a 64-bit number.
LOWEST = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)


@dataclass(frozen=True)
class WordCounts:
    """Logarithmic counts of all words by hash; 1 means that a word is unique. ``seed`` is drawn for each run."""

    seed: int
    table: np.ndarray
    total: int

    def of(self, hashes: np.ndarray) -> np.ndarray:
        return self.table[slots(hashes, len(self.table))]


def slots(hashes: np.ndarray, size: int) -> np.ndarray:
    return (hashes >> np.uint64(65 - size.bit_length())).astype(np.int64)


def hashed_words(text: bytes, seed: int, limit: int = 1 << 20) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a text starts, and the words' 64-bit hashes, computed for about ``limit`` bytes at a time.

    Eight bytes of all words are mixed in at a time. Nobody can prepare words that
    share a hash without knowing the seed.
    """
    starts, hashes, begin, padded = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0, text + bytes(8)
    while begin < len(text):
        space = SPACE.search(text, begin + limit)
        end = space.end() if space else len(text)
        outside = np.frombuffer(text[begin:end].translate(IS_SPACE), np.bool_)
        edges = np.flatnonzero(outside[1:] != outside[:-1]) + 1
        edges = np.concatenate([[0] * (not outside[0]), edges, [len(outside)] * (not outside[-1])]).astype(np.int64)
        first, size = edges[::2], edges[1::2] - edges[::2]
        eight = np.ndarray((end - begin + 1,), "<u8", padded, begin, (1,))
        value, left, done = mixed(np.uint64(seed) ^ mixed(size.astype(np.uint64))), np.arange(len(size)), 0
        while len(left):
            value[left] = mixed(mixed(value[left] ^ (eight[first[left] + done] & LOWEST[np.minimum(size[left] - done, 8)])))
            done += 8
            left = left[size[left] > done]
        starts.append(first + begin)
        hashes.append(value)
        begin = end
    return np.concatenate(starts), np.concatenate(hashes)


def count_words(texts: DataFrame) -> WordCounts:
    """Count all words by hash, in a table that grows with the number of texts from 1 to 16 MB."""
    seed, size = secrets.randbits(64), 1 << min(24, max(20, texts.count().bit_length() + 4))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(size, np.uint32)
        for part in by_size(batches):
            _, hashes = hashed_words(b"\n".join(part["text"].to_pylist()).lower(), seed)
            np.add.at(table, slots(hashes, size), np.uint32(1))
        # All lowest bytes first, then the next ones: the high bytes are mostly zero and take no room on disk.
        blocks = table.view(np.uint8).reshape(-1, BLOCK, 4).transpose(0, 2, 1)
        yield pa.RecordBatch.from_pydict({"block": pa.array(range(len(blocks)), pa.int32()), "words": pa.array(table.reshape(-1, BLOCK).sum(axis=1, dtype=np.int64)),
                                          "counts": pa.array([b.tobytes() for b in blocks], pa.binary())})

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch["block"].to_pylist(), batch["counts"].to_pylist()):
                own = np.frombuffer(counts, np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel()
                totals[block] = totals.get(block, 0) + own.astype(np.int64)
        logs = [np.where(t > 0, np.minimum(255, np.ceil(4 * np.log2(np.maximum(t, 1))) + 1), 0) for t in totals.values()]
        yield pa.RecordBatch.from_pydict({"block": pa.array(totals, pa.int32()), "words": pa.array([int(t.sum()) for t in totals.values()], pa.int64()),
                                          "counts": pa.array([x.astype(np.uint8).tobytes() for x in logs], pa.binary())})

    schema = "block int, words long, counts binary"
    table, total = np.zeros((size // BLOCK, BLOCK), np.uint8), 0
    for row in texts.select("text").mapInArrow(count, schema).repartition("block").mapInArrow(add, schema).collect():
        table[row["block"]] = np.frombuffer(row["counts"], np.uint8)
        total += row["words"]
    return WordCounts(seed, table.ravel(), total)


def judged_lines(texts: list[bytes], counts: WordCounts, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All lines of ``min_words`` words or more: their text, their number in it, their words, and the bounds of
    each line's words. Words are sorted and distinct within a line, and stand as 64-bit numbers: the logarithmic
    count in front, then 56 bits of hash."""
    joined = b"\n".join(texts).lower()
    starts, hashes = hashed_words(joined, counts.seed)
    breaks = np.flatnonzero(np.frombuffer(joined, np.uint8) == ord("\n"))
    words = counts.of(hashes).astype(np.uint64) << np.uint64(56) | hashes & np.uint64((1 << 56) - 1)
    bounds = np.concatenate([[0], np.searchsorted(starts, breaks), [len(starts)]])
    size = np.diff(bounds)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        words[a:b].sort()
    new = np.ones(len(words), bool)
    new[1:] = words[1:] != words[:-1]
    new[bounds[:-1][size > 0]] = True
    judged = size >= max(min_words, 1)
    new &= np.repeat(judged, size)
    distinct = np.diff(np.append(0, np.cumsum(new))[bounds])[judged]
    n_lines = np.array([t.count(b"\n") + 1 for t in texts])
    number = np.arange(len(judged)) - np.repeat(np.cumsum(n_lines) - n_lines, n_lines)
    return np.repeat(np.arange(len(texts)), n_lines)[judged], number[judged], words[new], np.append(0, np.cumsum(distinct))


def parity_sketches(words: np.ndarray, size: np.ndarray) -> np.ndarray:
    """128 bits for each line, as two numbers. A word flips one bit, so two sets differ in at least as many words as
    their sketches do in bits. For lines of up to ``SHORT`` words, 64 bits are enough: the second number is zero."""
    bit = np.repeat(np.arange(len(size)) * 128, size) + (words & np.uint64(127)).astype(np.int64)
    odd = (np.bincount(bit, minlength=128 * len(size)) & 1).astype(bool)
    sketch = np.packbits(odd, bitorder="little").view("<u8").reshape(-1, 2)
    short = size <= SHORT
    sketch[short, 0] ^= sketch[short, 1]
    sketch[short, 1] = 0
    return sketch


def slices_of(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of a one-dimensional array between neighbouring bounds, as binary values."""
    offsets = (bounds * data.itemsize).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def runs(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All numbers from each start on, as many as its length says."""
    ends = np.cumsum(length)
    return np.repeat(start - (ends - length), length) + np.arange(ends[-1] if len(ends) else 0)


def packed(rows: np.ndarray, begins: np.ndarray) -> list[bytes]:
    """The rows from each beginning to the next, compressed, with all first bytes before the second ones."""
    table, small = rows.view(np.uint8).reshape(len(rows), rows.itemsize), zstandard.ZstdCompressor(level=1)
    return [small.compress(table[a:b].T.tobytes()) for a, b in zip(begins.tolist(), [*begins[1:].tolist(), len(rows)])]


def unpacked(values: list[bytes], kind: np.dtype) -> np.ndarray:
    whole = zstandard.ZstdDecompressor()
    tables = [np.frombuffer(whole.decompress(v), np.uint8).reshape(kind.itemsize, -1).T for v in values]
    return np.ascontiguousarray(np.concatenate(tables)).view(kind).ravel()


def _describe(counts, similarity: float, min_words: int):
    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in by_size(batches):
            part = part.sort_by("doc_id")
            text, line, words, bounds = judged_lines(part["text"].to_pylist(), counts.value, min_words)
            if not len(text):
                continue
            start, size, doc = bounds[:-1], np.diff(bounds), part["doc_id"].to_numpy()[text]
            # A similar set shares one of a set's rarest words. Unique words are first and can't be shared.
            prefix = size - np.ceil(similarity * size - 1e-9).astype(np.int64) + 1
            prefix[size < similarity * (size + 1) - 1e-9] = 0  # so few words that only equal sets are similar
            unique = np.add.reduceat(words < np.uint64(2 << 56), start, dtype=np.int64)
            skipped = np.minimum(prefix, unique)
            content, seen = memoryview(words).cast("B"), {}
            keys = [xxhash.xxh3_128_digest(content[8 * a:8 * b]) for a, b in zip(start.tolist(), bounds[1:].tolist())]
            first = np.fromiter((seen.setdefault(k, i) for i, k in enumerate(keys)), np.int64, len(keys))
            # The slice's later lines of a set are copies whatever else there is, and are dealt out by their place.
            copy = (doc[first] != doc) | (line[first] != line)
            for i in np.flatnonzero(copy).tolist():
                keys[i] = xxhash.xxh3_128_digest(b"%d %d" % (doc[i], line[i]))
            sent = np.where(copy, 0, prefix - skipped)
            short = words[runs(start + skipped, sent)].astype(np.uint32)  # other words there cost comparisons, not results
            yield pa.RecordBatch.from_pydict({
                "set_key": pa.array(keys, pa.binary()), "doc_id": pa.array(doc), "line": pa.array(line, pa.int32()),
                "size": pa.array(size, pa.int32(), mask=copy), "sketch": slices_of(parity_sketches(words, size).ravel(), 2 * np.arange(len(size) + 1)),
                "skipped": pa.array(skipped, pa.int32()), "prefix": slices_of(short, np.append(0, np.cumsum(sent)))})

    return describe


def _is_first(table: pa.Table) -> np.ndarray:
    """Rows that are the first of their set; copies known as such never are."""
    keys = table["set_key"].to_pylist()
    new = np.fromiter((i == 0 or keys[i - 1] != k for i, k in enumerate(keys)), bool, len(keys))
    return new & table["size"].is_valid().to_numpy()


def _copies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, ["set_key"]):
        first = _is_first(table)
        doc, line = table["doc_id"].to_numpy(), table["line"].to_numpy()
        of_set = np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))
        later = (doc != doc[of_set]) | (line != line[of_set]) | table["size"].is_null().to_numpy()
        yield from table.filter(pa.array(later)).select(["doc_id", "line"]).to_batches()


def _prefix_words(buckets: int):
    """The prefix words of the first line of each set, packed into one row for each bucket of words."""
    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["set_key"]):
            first = table.filter(pa.array(_is_first(table)))
            length = pc.binary_length(first["prefix"]).to_numpy().astype(np.int64) // 4
            rows = np.zeros(length.sum(), MEETING)
            rows["word"] = np.frombuffer(b"".join(first["prefix"].to_pylist()), np.uint32)
            for name in ("doc_id", "line", "size"):
                rows[name] = np.repeat(first[name].to_numpy(), length)
            rows["at"] = runs(first["skipped"].to_numpy().astype(np.int64), length)
            rows["sketch"] = np.repeat(np.frombuffer(b"".join(first["sketch"].to_pylist()), "<u8").reshape(-1, 2), length, axis=0)
            bucket = rows["word"] % np.uint32(buckets)
            order = np.argsort(bucket, kind="stable")
            filled, begins = np.unique(bucket[order], return_index=True)
            yield pa.RecordBatch.from_pydict({"bucket": pa.array(filled.astype(np.int32)), "rows": pa.array(packed(rows[order], begins), pa.binary())})

    return deal


def spread(early: np.ndarray, late: np.ndarray, near: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that connect all near rows of a crowd, found from row to row; one row of each pair is an early one.

    A row that has been reached is not compared with others that have been, so lines of
    one template take one comparison each, not one for each pair.
    """
    ones, others, reached, reached_late = [early[:0]], [early[:0]], [], []
    while len(early) or reached:
        if reached_late and len(early):
            found, one = near(early, np.full(len(early), reached_late.pop()))
        else:
            if not reached:
                reached, early = [early[0]], early[1:]
            apart = np.concatenate([early, late])
            one, found = near(np.full(len(apart), reached.pop()), apart)
        if len(found):
            ones.append(one)
            others.append(found)
            is_early = np.isin(found, early)
            reached += found[is_early].tolist()
            reached_late += found[~is_early].tolist()
            early, late = (np.setdiff1d(x, found, assume_unique=True) for x in (early, late))
        if not len(early) and not len(late):
            break
    return np.concatenate(ones), np.concatenate(others)


def _with_partner(similarity: float):
    def near_lines(rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs at the same word that sizes, positions and sketches allow to be similar; enough of them to connect all such lines."""
        word, size, at, (one, two) = rows["word"].copy(), rows["size"].astype(np.int64), rows["at"].astype(np.int64), rows["sketch"].T.copy()
        folded, long = one ^ two, size > SHORT
        rest, share = size - at, similarity / (1 + similarity)
        # The smaller set shares one of its first words even with sets of its own size, which takes fewer.
        early = at <= size * (1 - similarity) / (1 + similarity) + 1e-6

        def near(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            least = share * (size[a] + size[b]) - 1e-6  # words that similar sets share
            apart = np.where(long[a] & long[b], np.bitwise_count(one[a] ^ one[b]) + np.bitwise_count(two[a] ^ two[b]),
                             np.bitwise_count(folded[a] ^ folded[b]))
            left = apart <= size[a] + size[b] - 2 * least
            a, b, least = a[left], b[left], least[left]
            left = np.minimum(size[a], size[b]) >= least
            left &= np.minimum(at[a], at[b]) + np.minimum(rest[a], rest[b]) >= least
            left &= np.where(size[a] <= size[b], early[a], early[b])
            return a[left], b[left]

        begins = np.flatnonzero(np.append(True, word[1:] != word[:-1])[:len(word)])
        count = np.diff(np.append(begins, len(word)))
        for begin, rows_there in zip(begins[count > CROWD].tolist(), count[count > CROWD].tolist()):
            crowd = np.arange(begin, begin + rows_there)
            yield spread(crowd[early[crowd]], crowd[~early[crowd]], near)
        left, step = np.flatnonzero(np.repeat(count <= CROWD, count)), 1
        while True:
            left = left[left + step < len(word)]
            left = left[word[left] == word[left + step]]
            if not len(left):
                return
            yield near(left, left + step)
            step += 1

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["bucket"]):
            rows = unpacked(table["rows"].to_pylist(), MEETING)
            rows = rows[np.argsort(rows["word"], kind="stable")]
            label = connected_rows(len(rows), near_lines(rows))
            # Lines that hang together are named by a sum over their places, alike at whatever word they met.
            found = np.flatnonzero(np.bincount(label, minlength=len(label))[label] > 1)
            doc, line, names = rows["doc_id"][found], rows["line"][found], np.zeros(len(rows), np.uint64)
            np.add.at(names, label[found], mixed(doc.astype(np.uint64) + mixed(line.astype(np.uint64))))
            yield pa.RecordBatch.from_pydict({"meeting": pa.array(names[label[found]].view(np.int64)), "doc_id": pa.array(doc), "line": pa.array(line)})

    return search


def _look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The whole content of wanted lines, once for each meeting."""
    for part in by_size(batches):
        rows = []
        for doc, text, wanted in zip(*(part[c].to_pylist() for c in ("doc_id", "text", "lines"))):
            if wanted:
                content = text.lower().split(b"\n")
                rows += [(x["meeting"], doc, x["line"], content[x["line"]]) for x in wanted if x["line"] < len(content)]
        types = (pa.int64(), pa.int64(), pa.int32(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)],
                                         ["meeting", "doc_id", "line", "content"])


def later_matches(lines: list[bytes], similarity: float) -> set[int]:
    """Positions of lines whose words are similar to those of any line before them.

    Words are kept only for lines that match none of the first ones.
    """
    matched: set[int] = set()
    waiting: dict[int, frozenset] | None = None
    for first, line in enumerate(lines):
        own, left = frozenset(line.split()), {}
        later = ((i, frozenset(lines[i].split())) for i in range(1, len(lines))) if waiting is None else waiting.items()
        for i, words in later:
            if i <= first:
                continue
            shared = len(own & words)
            if shared >= similarity * (len(own) + len(words) - shared) - 1e-9:
                matched.add(i)
            else:
                left[i] = words
        waiting = left
        if not waiting:
            break
    return matched


def _verify(similarity: float):
    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["meeting"]):
            place = [table[c].to_numpy() for c in ("meeting", "doc_id", "line")]
            table = table.filter(pa.array(np.append(True, np.any([c[1:] != c[:-1] for c in place], axis=0))))
            gone, start = [], 0
            for _, rows in groupby(table["meeting"].to_pylist()):
                stop = start + len(list(rows))
                if stop - start > 1:
                    gone += [start + i for i in later_matches(table["content"][start:stop].to_pylist(), similarity)]
                start = stop
            yield from table.take(pa.array(gone, pa.int64())).select(["doc_id", "line"]).to_batches()

    return verify


def repeated_lines(docs: DataFrame, similarity: float = 0.8, min_words: int = 1, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``doc_id, lines``: the numbers (from 0) of each document's lines that repeat an earlier line.

    Lines follow each other by doc_id and number. A line repeats an earlier one if
    the Jaccard similarity of their sets of words is ``similarity`` or more; it
    does not matter whether that one goes too. Documents that lose no line are
    not returned. See ``remove_repeated_lines`` for odd input.
    """
    return _repeated(texts_of(docs, id_col, text_col), similarity, min_words)


def _repeated(texts: DataFrame, similarity: float, min_words: int) -> DataFrame:
    """``repeated_lines`` of a table with ``doc_id, text``. Any other columns go along to where texts are looked up
    again, so that the caller's own join of the same table by ``doc_id`` can share one shuffle of it."""
    named = texts.select("doc_id", "text").filter("doc_id IS NOT NULL")
    words = count_words(named)
    counts = texts.sparkSession.sparkContext.broadcast(words)
    place = "doc_id long, line int"
    sets = named.mapInArrow(_describe(counts, similarity, min_words), LINES)
    sets = sets.repartition("set_key").sortWithinPartitions("set_key", "doc_id", "line")
    rows = sets.mapInArrow(_prefix_words(max(1024, words.total // BUCKET_WORDS)), "bucket int, rows binary")
    near = rows.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_with_partner(similarity), f"meeting long, {place}")
    near = near.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set(F.struct("line", "meeting")).alias("lines"))
    # A left join, so that this and the last join of the texts can share one shuffle of them.
    full = texts.join(near, F.col("doc_id") == F.col("_id"), "left")
    full = full.select("doc_id", *(F.when(F.col("lines").isNotNull(), F.col(c)).alias(c) for c in texts.columns if c != "doc_id"), "lines")
    full = full.mapInArrow(_look_up, f"meeting long, {place}, content binary")
    full = full.repartition("meeting").sortWithinPartitions("meeting", "doc_id", "line")
    gone = full.mapInArrow(_verify(similarity), place).unionByName(sets.mapInArrow(_copies, place))
    return gone.groupBy("doc_id").agg(F.sort_array(F.collect_set("line")).alias("lines"))


def _without_lines(text: pa.Array, gone: pa.Array) -> pa.Array:
    """Each text without the lines of the given numbers; null where there are none to remove."""
    kept = []
    for whole, numbers in zip(text.to_pylist(), gone.to_pylist()):
        dropped = set(numbers or ())
        kept.append(b"\n".join(x for i, x in enumerate(whole.split(b"\n")) if i not in dropped) if dropped else None)
    return pa.array(kept, pa.binary())


#: Called nondeterministic so that a filter on the result reads it: Spark would cut all texts again for the filter,
#: in a second Python worker for each task.
without_lines = F.arrow_udf(_without_lines, BinaryType()).asNondeterministic()


def remove_repeated_lines(docs: DataFrame, similarity: float = 0.8, min_words: int = 1, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Each document without the lines that repeat an earlier line of the corpus.

    Returns ``doc_id, kept_text, n_lines, removed_lines`` (numbers from 0), one
    row for each input row. Words are separated by ASCII white space and compared
    after lower-casing A-Z. Lines of fewer than ``min_words`` words always stay; by
    default these are only the blank ones. A null text is empty. Rows that repeat an
    id are copies of one document and lose the same lines; a document without an
    id is left whole and removes nothing from others.
    """
    gone = repeated_lines(docs, similarity, min_words, id_col, text_col).withColumnRenamed("doc_id", "_gone_id")
    texts = texts_of(docs, id_col, text_col)
    joined = texts.join(gone, F.col("doc_id") == F.col("_gone_id"), "left")
    text = F.col("text").cast("string")
    # Only texts that lose lines go through Python.
    kept = without_lines(F.when(F.col("lines").isNotNull(), F.col("text")), "lines").cast("string")
    return joined.select(
        "doc_id", F.coalesce(kept, text).alias("kept_text"),
        (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
        F.coalesce("lines", F.array().cast("array<int>")).alias("removed_lines"))


def cut_repeated_lines(docs: DataFrame, similarity: float = 0.8, min_words: int = 1, id_col: str = "doc_id",
                       text_col: str = "text", length_col: str | None = None) -> DataFrame:
    """The documents with all their columns, without lines that repeat an earlier line.

    Each row keeps its own text, cut as ``remove_repeated_lines`` says. Rows that lose
    all but white space go; those that lose nothing stay as they are. ``length_col``
    names a column that holds the text's length and is brought up to date.
    """
    others = F.struct(F.col(text_col).isNull().alias("no_text"), F.struct(*(F.col(c) for c in docs.columns if c != text_col)).alias("row"))
    whole = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_bytes(text_col).alias("text"), others.alias("others"))
    gone = _repeated(whole, similarity, min_words).withColumnRenamed("doc_id", "_gone_id")
    joined = whole.join(gone, F.col("doc_id") == F.col("_gone_id"), "left")
    cut = F.col("lines").isNotNull()
    kept = without_lines(F.when(cut, F.col("text")), "lines").cast("string")
    joined = joined.select("text", "others", cut.alias("cut"), kept.alias("kept")).filter(r"NOT cut OR kept RLIKE '[^ \\t-\\r]'")
    text = F.when(F.col("cut"), F.col("kept")).when(~F.col("others.no_text"), F.col("text").cast("string"))
    of_row = {c: F.col("others.row")[c] for c in docs.columns if c != text_col}
    if length_col in of_row:
        of_row[length_col] = F.when(F.col("cut"), F.length("kept")).otherwise(of_row[length_col])
    return joined.select(*((text if c == text_col else of_row[c]).cast(t).alias(c) for c, t in docs.dtypes))
