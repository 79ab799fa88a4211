"""Format conversations as training texts, assembled column by column.

A turn becomes ``<|im_start|>role``, a line break, its text and ``<|im_end|>``
with a line break. The pieces of all conversations in a batch are laid out
together: their lengths give offsets, the offsets give a target position for
every byte, and headers and contents are scattered into one buffer that becomes
the Arrow column without another copy.

A control string inside a text gets a backslash after its first character, so it
can't end a turn or start one. Control strings that already have backslashes
there get one more, which makes the step reversible for any text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.llm.batches import by_size, whole_groups

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
#: Strings that chat templates and tokenizers in common use read as control tokens.
CONTROL = ["<|im_start|>", "<|im_end|>", "<|endoftext|>", "<|begin_of_text|>", "<|end_of_text|>", "<|eot_id|>",
           "<|start_header_id|>", "<|end_header_id|>", "<s>", "</s>", "<unk>", "<<SYS>>", "<</SYS>>", "[INST]", "[/INST]"]
_REST = "|".join(re.escape(c[1:]) for c in sorted(CONTROL, key=len, reverse=True))
_ADD = re.compile(rf"([<\[])(\\*(?:{_REST}))")
_DROP = re.compile(rf"([<\[])\\(\\*(?:{_REST}))")

DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
FORMATTED = "conv_id long, formatted string, loss_spans array<struct<start:int,stop:int>>, n_turns long"


def escape(text: str) -> str:
    return _ADD.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _DROP.sub(r"\1\2", text)


def assemble(pieces: list[bytes], columns: int, ends: np.ndarray) -> pa.Array:
    """Join rows of pieces into one text for each group.

    ``pieces`` holds all rows of the first column, then those of the second, and
    so on. Group g has the rows before ``ends[g]`` and after those of group g - 1.
    """
    rows = len(pieces) // columns
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    in_order = lengths.reshape(columns, rows).T.ravel()
    piece_ends = np.cumsum(in_order)
    starts = (piece_ends - in_order).reshape(rows, columns).T.ravel()
    source = np.frombuffer(b"".join(pieces), np.uint8)
    target = np.empty(len(source), np.uint8)
    # Byte k of a piece goes to the piece's start plus k.
    target[np.arange(len(source)) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)] = source
    offsets = np.append(0, piece_ends[np.asarray(ends) * columns - 1]).astype(np.int64)
    texts = pa.Array.from_buffers(pa.large_string(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(target)])
    return texts.cast(pa.string())


def _format(learned_role: str):
    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["conv_id"]):
            conv = table["conv_id"].to_numpy()
            roles = table["role"].to_pylist()
            texts = [escape(t) for t in table["text"].to_pylist()]
            ends = np.append(np.flatnonzero(conv[1:] != conv[:-1]) + 1, len(conv))
            heads = [f"{OPEN}{escape(r)}\n" for r in roles]
            out = assemble([x.encode() for x in (*heads, *texts, *[CLOSE] * len(texts))], 3, ends)
            # The loss mask counts characters, as readers of the text column do.
            head, body = (np.fromiter(map(len, x), np.int64, len(x)) for x in (heads, texts))
            turn_ends = np.cumsum(head + body + len(CLOSE))
            first = np.append(0, ends[:-1])
            before = np.repeat(np.append(0, turn_ends)[first], ends - first)
            stop = turn_ends - len(CLOSE) - before
            spans = [{"start": a, "stop": b} for a, b in zip((stop - body).tolist(), stop.tolist())]
            learned = [[s for s, r in zip(spans[a:b], roles[a:b]) if r == learned_role] for a, b in zip(first.tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(conv[first]), out, pa.array(learned, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
                 pa.array(ends - first, pa.int64())], ["conv_id", "formatted", "loss_spans", "n_turns"])

    return build


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One training text for each conversation, with the spans that count for the loss.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.
    Returns ``conv_id, formatted, loss_spans, n_turns``. ``loss_spans`` covers the
    text of every turn by ``learned_role``, in characters (code points).

    Turns follow each other by ``turn``, ties by role and text; a null turn comes
    first. Null roles and texts are empty; a line break in a role becomes a space.
    A repeated row is one more turn. Rows with a null ``conv_id`` belong to no
    conversation and are left out. A conversation becomes one value, so its length
    is bound by what Spark can hold in one (2 GB).
    """
    rows = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.translate(F.coalesce("role", F.lit("")), "\n", " ").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    dealt = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return dealt.select("conv_id", "role", "text").mapInArrow(_format(learned_role), FORMATTED)


_TURN = re.compile(rf"{re.escape(OPEN)}([^\n]*)\n(.*?){re.escape(CLOSE)}", re.DOTALL)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in by_size(batches, "formatted"):
        rows = []
        for conv, text, spans in zip(*(part[c].to_pylist() for c in ("conv_id", "formatted", "loss_spans"))):
            turns = read_turns(text)
            loss = "".join(unescape(text[s["start"]:s["stop"]]) for s in spans)
            told = "".join(f"{role}\n{said}\n" for role, said in turns)
            rows.append((conv, len(turns), _sha256(told), len(loss), _sha256(loss), len(text)))
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[k] for r in rows], pa.string() if k in (2, 4) else pa.int64()) for k in range(6)],
            ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()


def formatted_digests(formatted: DataFrame) -> DataFrame:
    """Digests of what a reader gets back from formatted conversations.

    ``turns_sha256`` covers role, line break, text and line break of every turn.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text that counts for
    the loss, without anything in between. ``formatted_chars`` is the length as formatted.
    """
    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(_digest, DIGESTS)
