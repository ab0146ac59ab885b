"""Chat formatting: turns become marked training text with a loss mask over what the assistant says.

A turn reads ``<turn>role<text>text</turn>`` and a line break. Inside roles and texts, ``\\`` and ``<`` get a
backslash in front, so no text can pose as a mark and the original can be read back. The bytes of a whole
batch are laid out at once: segment lengths give offsets, offsets give the place of every byte, and headers,
roles and texts are scattered into one buffer that becomes the Arrow column.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.columnar import column_bytes, starts_of

OPEN, MIDDLE, CLOSE = b"<turn>", b"<text>", b"</turn>\n"
FORMATTED = "conv_id long, turn long, role string, formatted string, loss_start int, loss_end int"
TURN = re.compile(r"<turn>((?:[^\\<]|\\.)*)<text>((?:[^\\<]|\\.)*)</turn>\n", re.DOTALL)
ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def _escape(data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put a backslash before each ``\\`` and ``<``."""
    special = (data == ord("\\")) | (data == ord("<"))
    before = np.concatenate([[0], np.cumsum(special)])
    out = np.full(len(data) + int(before[-1]), ord("\\"), np.uint8)
    out[np.arange(len(data)) + before[1:]] = data
    starts = starts_of(lengths)
    return out, lengths + before[starts + lengths] - before[starts]


def _scatter(out: np.ndarray, at: np.ndarray, data: np.ndarray, lengths: np.ndarray) -> None:
    """Copy consecutive pieces of ``data`` to the places ``at``."""
    out[np.repeat(at - starts_of(lengths), lengths) + np.arange(len(data))] = data


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Formatted turns, and where the text of each begins and ends, in code points."""
    n = len(texts)
    role, role_len = _escape(*column_bytes(roles))
    text, text_len = _escape(*column_bytes(texts))
    total = role_len + text_len + len(OPEN) + len(MIDDLE) + len(CLOSE)
    start = starts_of(total)
    out = np.empty(int(total.sum()), np.uint8)
    at = start
    for piece, lengths in (
        (np.tile(np.frombuffer(OPEN, np.uint8), n), np.full(n, len(OPEN))),
        (role, role_len),
        (np.tile(np.frombuffer(MIDDLE, np.uint8), n), np.full(n, len(MIDDLE))),
        (text, text_len),
        (np.tile(np.frombuffer(CLOSE, np.uint8), n), np.full(n, len(CLOSE))),
    ):
        _scatter(out, at, piece, lengths)
        at = at + lengths
    points = np.concatenate([[0], np.cumsum((out & 0xC0) != 0x80)])  # code points before each byte
    text_start = start + len(OPEN) + role_len + len(MIDDLE)
    offsets = np.append(start, len(out)).astype(np.int64)
    column = pa.LargeStringArray.from_buffers(n, pa.py_buffer(offsets), pa.py_buffer(out))
    return column, points[text_start] - points[start], points[text_start + text_len] - points[start]


def format_conversations(turns: DataFrame) -> DataFrame:
    """Each turn (conv_id, turn, role, text) as formatted training text, in order within its partition.

    A conversation's text is the concatenation of its turns by ``turn``; all lie in one partition, sorted, so
    writing the result keeps them together without holding a whole conversation in memory. ``loss_start`` and
    ``loss_end`` bound the characters to learn from, which only assistant turns have. Null roles and texts count
    as empty, null turns come first, and turns with equal numbers are ordered by role and text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            formatted, start, end = assemble(batch["role"], batch["text"])
            says = np.array([r == "assistant" for r in batch["role"].to_pylist()], bool)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["conv_id"], batch["turn"], batch["role"], formatted.cast(pa.string()),
                    pa.array(np.where(says, start, 0).astype(np.int32)), pa.array(np.where(says, end, 0).astype(np.int32)),
                ],
                ["conv_id", "turn", "role", "formatted", "loss_start", "loss_end"],
            )

    columns = [F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string")]
    ordered = turns.select(*columns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(run, FORMATTED)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts that a formatted text holds."""
    return [(ESCAPED.sub(r"\1", role), ESCAPED.sub(r"\1", text)) for role, text in TURN.findall(formatted)]


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, turns, digests and sizes of what its formatted text holds, read back from that text."""
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = schema.replace(" long", "").replace(" string", "").split(", ")
        current, done = None, []

        def row() -> tuple:
            return current["id"], current["turns"], current["all"].hexdigest(), current["chars"], current["loss"].hexdigest(), current["size"]

        for batch in batches:
            done = []
            for conv, text, start, end in zip(*(batch[c].to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end")), strict=True):
                if current is None or current["id"] != conv:
                    if current is not None:
                        done.append(row())
                    current = {"id": conv, "turns": 0, "all": hashlib.sha256(), "chars": 0, "loss": hashlib.sha256(), "size": 0}
                learnt = ESCAPED.sub(r"\1", text[start:end])
                for role, said in read_turns(text):
                    current["all"].update(f"{role}\n{said}\n".encode())
                    current["turns"] += 1
                current["loss"].update(learnt.encode())
                current["chars"] += len(learnt)
                current["size"] += len(text)
            if done:
                yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in done])
        if current is not None:
            yield pa.RecordBatch.from_pylist([dict(zip(names, row(), strict=True))])

    return format_conversations(turns).mapInArrow(run, schema)
