"""SentencePiece encoding and decoding by a weighted finite-state transducer.

The model file is compiled into one transducer. Its normaliser marks spaces and
puts one before the text. Its lexicon has an arc for every piece, and arcs that
spell other characters in bytes. A state remembers the last piece, and a step to
the next one weighs zero if byte-pair merging leaves the two side by side, and
infinity if it would merge across their border. Merging a text yields the only
sequence whose neighbours all fit, so the shortest path in the tropical semiring
is exactly the model's own segmentation.

No piece has a space mark after another character, so words are composed with
the transducer one by one, and each distinct word once.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.llm.batches import by_size, text_bytes

SPACE = "▁"
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6


class PieceTransducer:
    """Encodes and decodes texts with the pieces of a byte-pair SentencePiece model."""

    def __init__(self, model: bytes, limit: int = 300_000):
        from sentencepiece import sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules = spec.normalizer_spec
        if spec.trainer_spec.model_type != 2 or rules.precompiled_charsmap or rules.remove_extra_whitespaces \
                or not rules.escape_whitespaces or any(p.type == USER_DEFINED for p in spec.pieces):
            raise ValueError("only byte-pair models that leave characters as they are can be compiled")
        self.prefix = SPACE if rules.add_dummy_prefix else ""
        self.ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == NORMAL}
        self.scores = {p.piece: p.score for p in spec.pieces if p.type == NORMAL}
        self.bytes = [i for i, p in enumerate(spec.pieces) if p.type == BYTE]
        self.unknown = next(i for i, p in enumerate(spec.pieces) if p.type == UNKNOWN)
        self.long: dict[str, list[str]] = {}  # pieces by their first four characters, longest first
        for piece in sorted(self.ids, key=len, reverse=True):
            if len(piece) >= 4:
                self.long.setdefault(piece[:4], []).append(piece)
        self.arcs: dict[str, list[str]] = {}
        self.written = [p.piece.replace(SPACE, " ").encode() if p.type == NORMAL else b"" for p in spec.pieces]
        for value, i in enumerate(self.bytes):
            self.written[i] = bytes([value])
        self.written[self.unknown] = " ⁇ ".encode()
        # Where no piece goes on: after a word, or also between letters and other characters.
        cuts = (rf"{SPACE}*(?:[\p{{L}}\p{{M}}]+|[^{SPACE}\p{{L}}\p{{M}}]+)|{SPACE}+", rf"{SPACE}*[^{SPACE}]+|{SPACE}+", r"(?s:.+)")
        self.words = next(w for w in map(regex.compile, cuts) if all(w.fullmatch(p) for p in self.ids))
        self.fits: dict[str, dict[str, bool]] = {}  # whether a step from the one piece to the other weighs zero
        self.n_fits = 0
        self.spines: dict[str, tuple[list, list] | None] = {}
        self.known: dict[str, bytes] = {}
        self.limit = limit

    def halves(self, piece: str) -> tuple[str, str] | None:
        """The two pieces merged last when the best-scored neighbours of a piece's text are merged; None if
        merging does not end in the piece."""
        parts, last = list(piece), None
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                return None
            at = scores.index(best)
            last = (parts[at], parts[at + 1])
            parts[at:at + 2] = ["".join(last)]
        return last or ("", "")

    def spine(self, piece: str) -> tuple[list, list] | None:
        """How a piece grows at its left and right edge: what stands there, and the score of the merge that takes it in."""
        if piece not in self.spines:
            halves = self.halves(piece)
            if halves is None:
                self.spines[piece] = None
            elif not halves[0]:
                self.spines[piece] = [(piece, -np.inf)], [(piece, -np.inf)]
            else:
                score = self.scores[piece]
                edges = [[*self.spine(half)[side][:-1], (half, score), (piece, -np.inf)] for side, half in enumerate(halves)]
                self.spines[piece] = edges[0], edges[1]
        return self.spines[piece]

    def weigh(self, last: str, piece: str) -> bool:
        """Whether the step from one piece to the next weighs zero, noted in ``fits``."""
        if self.n_fits > 2 * self.limit:
            self.fits.clear()
            self.n_fits = 0
        self.n_fits += 1
        fit = self.fits.setdefault(last, {})[piece] = self._stay_apart(last, piece)
        return fit

    def _stay_apart(self, last: str, piece: str) -> bool:
        """Whether no merge across the border comes before those that complete both pieces, or after them."""
        right = self.spine(piece)
        left = self.spine(last) if last else ([], [])
        if left is None or right is None:
            return False
        if not last:
            return True
        a, b, i, j = left[1], right[0], 0, 0
        while True:
            (x, next_x), (y, next_y) = a[i], b[j]
            across = self.scores.get(x + y)
            # Of equal scores the leftmost merge comes first.
            if across is not None and across > next_x and across >= next_y:
                return False
            if next_x == next_y == -np.inf:
                return True
            if next_x >= next_y:
                i += 1
            else:
                j += 1

    def arcs_on(self, ahead: str) -> list[str]:
        """Pieces that may come where these four characters (fewer at a word's end) are next, longest first."""
        if len(self.arcs) > self.limit:
            self.arcs.clear()
        short = [ahead[:n] for n in range(min(3, len(ahead)), 0, -1) if n == 1 or ahead[:n] in self.ids]
        arcs = self.arcs[ahead] = self.long.get(ahead, []) + short
        return arcs

    def shortest_path(self, word: str) -> list[str]:
        """The pieces of a word: the only path of finite weight.

        The search goes depth first, longest pieces first, along steps of weight zero.
        Only one such path leads to any place in the word, so a place that leads
        nowhere is never tried again.
        """
        size, arcs, fits = len(word), self.arcs, self.fits
        stops, pieces, dead = [0], [""], set()
        while (start := stops[-1]) < size:
            last, ahead = pieces[-1], word[start:start + 4]
            known = fits.get(last) or {}
            for piece in arcs.get(ahead) or self.arcs_on(ahead):
                stop = start + len(piece)
                if stop in dead or stop > start + 4 and not word.startswith(piece, start):
                    continue
                fit = known.get(piece)
                if fit or fit is None and self.weigh(last, piece):
                    stops.append(stop)
                    pieces.append(piece)
                    break
            else:
                dead.add(start)
                stops.pop()
                pieces.pop()
        return pieces[1:]

    def spelt(self, character: str) -> list[int]:
        """A character without a piece, in bytes if the model has them."""
        return [self.bytes[b] for b in character.encode()] if self.bytes else [self.unknown]

    def _word_ids(self, word: str) -> bytes:
        pieces = self.shortest_path(word)
        try:
            return array("i", [self.ids[piece] for piece in pieces]).tobytes()
        except KeyError:  # a character without a piece
            spelt = ([self.ids[p]] if p in self.ids else self.spelt(p) for p in pieces)
            return array("i", chain.from_iterable(spelt)).tobytes()

    def encode(self, text: str) -> bytes:
        """Piece ids of a text as packed 32-bit integers."""
        if not text:
            return b""
        words = self.words.findall(self.prefix + text.replace(" ", SPACE))
        if len(self.known) > self.limit:
            self.known.clear()
        for word in set(words).difference(self.known):
            self.known[word] = self._word_ids(word)
        return b"".join(map(self.known.__getitem__, words))

    def decode(self, ids: Iterable[int]) -> str:
        text = b"".join(map(self.written.__getitem__, ids)).decode(errors="replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


def _compiled(docs: DataFrame, model_file: str):
    """A function giving each task its transducer; the model (under 10 MB) is broadcast."""
    with open(model_file, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    return lambda: _transducer(shared.value)


@lru_cache(maxsize=1)
def _transducer(model: bytes) -> PieceTransducer:
    """A worker's transducer: its tasks share the compiled pieces and the words known so far."""
    return PieceTransducer(model)


def _id_lists(encoded: list[bytes]) -> pa.Array:
    offsets = np.cumsum([0, *(len(x) // 4 for x in encoded)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(encoded), np.int32)))


def encode_pieces(docs: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """The documents with ``piece_ids`` (array of int), ``n_pieces`` and ``restored``.

    ``restored`` tells whether decoding the ids gives the text back; only texts
    that hold the space mark U+2581 itself don't come back. Null and empty texts
    have no pieces. Input columns of these three names are replaced; all other
    columns and all rows, repeated ones too, stay as they are.
    """
    compiled = _compiled(docs, model_file)
    rest = [c for c in docs.columns if c.lower() not in ("piece_ids", "n_pieces", "restored")]
    rows = docs.select(F.struct(*(docs[c] for c in rest)).alias("row"), text_bytes(text_col).alias("text"))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = compiled()
        for part in by_size(batches):
            texts = [t.decode() for t in part["text"].to_pylist()]
            ids = [transducer.encode(t) for t in texts]
            same = [transducer.decode(memoryview(i).cast("i") if i else ()) == t for i, t in zip(ids, texts)]
            yield pa.RecordBatch.from_arrays(
                [part["row"], _id_lists(ids), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(same, pa.bool_())],
                ["row", "piece_ids", "n_pieces", "restored"])

    row_type = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(encode, f"row {row_type}, piece_ids array<int>, n_pieces long, restored boolean").select(
        "row.*", "piece_ids", "n_pieces", "restored")


def decode_pieces(encoded: DataFrame, model_file: str, id_col: str = "doc_id", pieces_col: str = "piece_ids") -> DataFrame:
    """``doc_id, text`` from piece ids. A null list gives an empty text."""
    compiled = _compiled(encoded, model_file)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = compiled()
        for part in batches:
            texts = [transducer.decode(ids or ()) for ids in part["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    ids = encoded.select(F.col(id_col).cast("long").alias("doc_id"), F.col(pieces_col).alias("ids"))
    return ids.mapInArrow(decode, "doc_id long, text string")
