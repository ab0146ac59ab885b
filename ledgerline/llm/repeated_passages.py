"""Exact removal of repeated passages: every byte inside a 100-byte string that also starts earlier goes.

A suffix array of the whole corpus would order all text in one sequential pass. This finds the same repeats by
content, so that shuffles can share the work: the smallest hash among the 32-byte pieces of a 100-byte window is
its anchor. Equal windows have equal anchors, and neighbouring windows mostly share theirs, so a text falls into
runs of windows with one anchor, about one per 35 bytes. Only runs are shuffled. Where a whole run repeats, all
but its first occurrence are repeats. Runs that share an anchor but differ mostly share a phrase too short to
matter: they are cut into groups of eight neighbouring windows. A group matters only if the 93 bytes common to its
windows occur elsewhere; equal groups are judged whole, and only the others by single windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.columnar import scramble
from ledgerline.llm.storage import stored

LENGTH = 100  # bytes that must repeat
PIECE = 32
SPAN = LENGTH - PIECE + 1  # pieces of a window
GROUP = 8  # neighbouring windows judged together first
BLOCK = 1 << 20  # bytes of a text hashed at once
_VALUES = np.random.default_rng(5).integers(1, 2**63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers = {}


def _power(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2^64, kept for the next text."""
    if len(_powers.get(base, ())) < n:
        factors = np.full(max(n, 1 << 14), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base][:n]


class _Hashes:
    """Hashes of any stretch of a text, from sums over its beginning."""

    def __init__(self, data: np.ndarray):
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[data] * _power(_BASE, len(data)), dtype=np.uint64)])
        self.back = _power(pow(_BASE, -1, 2**64), len(data) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return scramble((self.sums[end] - self.sums[start]) * self.back[start])

    def windows(self, size: int) -> np.ndarray:
        return scramble((self.sums[size:] - self.sums[:-size]) * self.back[: len(self.sums) - size])


def _sliding(x: np.ndarray, size: int, of: np.ufunc, fill: int) -> np.ndarray:
    """``of`` over each ``size`` neighbours, from running values within blocks of that size."""
    padded = np.concatenate([x, np.full(-len(x) % size, fill, x.dtype)]).reshape(-1, size)
    ahead = of.accumulate(padded, axis=1).ravel()
    behind = of.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(x) - size + 1
    return of(behind[:n], ahead[size - 1 : size - 1 + n])


def text_runs(data: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows with one anchor: anchor, first window, number of windows, digest, may repeat itself."""
    for begin in range(0, max(len(data) - LENGTH + 1, 0), BLOCK):
        part = data[begin : begin + BLOCK + LENGTH - 1]
        hashes = _Hashes(part)
        pieces = hashes.windows(PIECE)
        anchor = _sliding(pieces, SPAN, np.minimum, 2**64 - 1)
        first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        count = np.diff(np.append(first, len(anchor)))
        # places of anchors: pieces that are the smallest of some window
        edge = np.zeros(SPAN - 1, np.uint64)
        places = np.flatnonzero(_sliding(np.concatenate([edge, anchor, edge]), SPAN, np.maximum, 0) == pieces)
        twice = places[1:][(pieces[places[1:]] == pieces[places[:-1]]) & (np.diff(places) <= SPAN)]
        loops = np.isin(anchor[first], pieces[twice]) if len(twice) else np.zeros(len(first), bool)
        yield anchor[first], first + begin, count, hashes.of(first, first + count + LENGTH - 1), loops


def _bytes(value: pa.Scalar) -> np.ndarray:
    return np.frombuffer((value.as_py() or "").encode(), np.uint8)


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["anchor", "doc_id", "at", "windows", "digest", "loops"]
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
            for anchor, at, windows, digest, loops in text_runs(_bytes(text)):
                ids = pa.array(np.full(len(at), doc_id.as_py()), pa.int64())
                columns = [pa.array(anchor.view(np.int64)), ids, pa.array(at, pa.int64()), pa.array(windows, pa.int32()), pa.array(digest.view(np.int64)), pa.array(loops)]
                yield pa.RecordBatch.from_arrays(columns, names)


def _listed_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, _Hashes, pa.StructArray]]:
    """Stretches of the texts that hold listed runs: doc_id, where the stretch begins, its hashes and its runs."""
    for batch in batches:
        for doc_id, text, runs in zip(batch["doc_id"], batch["text"], batch["runs"], strict=True):
            if not runs.is_valid:
                continue
            data = _bytes(text)
            block = runs.values.field("at").to_numpy() // BLOCK
            for i in np.unique(block):
                begin = int(i) * BLOCK
                yield doc_id.as_py(), begin, _Hashes(data[begin : begin + BLOCK + LENGTH - 1]), runs.values.filter(pa.array(block == i))


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``counts`` items a row of its own: the index of its owner and its number there."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)


def _find_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of neighbouring windows of the listed runs, with hashes of the bytes common to all windows and of all bytes.

    Groups are counted back from the anchor, so equal windows of two texts lie in groups with the same common bytes.
    """
    for doc_id, begin, hashes, runs in _listed_runs(batches):
        at = runs.field("at").to_numpy() - begin
        anchor = runs.field("anchor").to_numpy().view(np.uint64)
        pieces = hashes.windows(PIECE)[at[:, None] + np.arange(SPAN)]
        farthest = np.argmax(pieces == anchor[:, None], axis=1)  # from the first window to the anchor
        nearest = farthest - runs.field("windows").to_numpy() + 1
        run, nth = _spread(farthest // GROUP - nearest // GROUP + 1)
        low = (nearest[run] // GROUP + nth) * GROUP
        high = np.minimum(low + GROUP, SPAN) - 1
        place = (at + farthest)[run]
        common = hashes.of(place - low, place - high + LENGTH)
        first, last = np.minimum(high, farthest[run]), np.maximum(low, nearest[run])
        digest = hashes.of(place - first, place - last + LENGTH)
        columns = [common.view(np.int64), digest.view(np.int64), np.full(len(run), doc_id), begin + place - first, first - last + 1]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor", "digest", "doc_id", "at", "windows"])


def _find_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of the listed runs with hashes of the whole and of its first half."""
    for doc_id, begin, hashes, runs in _listed_runs(batches):
        run, nth = _spread(runs.field("windows").to_numpy())
        at = runs.field("at").to_numpy()[run] - begin + nth
        whole, half = (hashes.of(at, at + size).view(np.int64) for size in (LENGTH, LENGTH // 2))
        columns = [whole, half, np.full(len(at), doc_id), begin + at]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["whole", "half", "doc_id", "at"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the bytes that repeated windows cover."""
    for batch in batches:
        rows = []
        for doc_id, text, repeats in zip(batch["doc_id"].to_pylist(), batch["text"], batch["repeats"], strict=True):
            data = _bytes(text)
            change = np.zeros(len(data) + 1, np.int64)
            if repeats.is_valid:
                at = np.array([(r["at"], r["at"] + r["windows"] + LENGTH - 1) for r in repeats.as_py()], np.int64)
                np.add.at(change, at[:, 0], 1)
                np.add.at(change, at[:, 1], -1)
            gone = np.cumsum(change[:-1]) > 0
            kept = data[~gone].tobytes()
            spans = int((gone & ~np.concatenate([[False], gone[:-1]])).sum()) if len(gone) else 0
            rows.append({"doc_id": doc_id, "n_bytes": len(data), "n_removed": int(gone.sum()), "n_spans": spans, "kept": kept})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))


def _compare(stretches: DataFrame) -> DataFrame:
    """Whether each stretch of windows occurs earlier as a whole, and whether others with its anchor differ."""
    place, anchor = F.struct("doc_id", "at"), Window.partitionBy("anchor")
    compared = (
        stretches.repartition("anchor")  # one shuffle and one sort serve both windows
        .withColumn("again", place != F.min(place).over(Window.partitionBy("anchor", "digest")))
        .withColumn("differ", F.min("digest").over(anchor) != F.max("digest").over(anchor))
    )
    return compared.withColumn("loops", F.max("loops").over(anchor)) if "loops" in stretches.columns else compared


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) without its repeated passages.

    Returns doc_id, n_bytes, n_removed, n_spans (removed stretches) and kept, the remaining UTF-8 bytes: a cut may
    fall inside a character. The occurrence that starts first, by doc_id and then place, stays. Null texts are
    empty; texts under 100 bytes stay whole. ``doc_id`` names one document.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    runs = docs.where("length(text) >= 25").mapInArrow(_find_runs, "anchor long, doc_id long, at long, windows int, digest long, loops boolean")
    marked = stored(_compare(runs).where("again or differ or loops").select("anchor", "doc_id", "at", "windows", "again", "loops"), "repeated-runs")
    wholly = marked.where("again").select("doc_id", "at", "windows")

    def with_texts(found: DataFrame) -> DataFrame:
        # left joins throughout, so that all of them read one shuffle of the texts
        return docs.join(found.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "at", "windows")).alias("runs")), "doc_id", "left")

    once = marked.where("not again")
    groups = with_texts(once.where("not loops")).mapInArrow(_find_groups, "anchor long, digest long, doc_id long, at long, windows long")
    judged = _compare(groups).where("again or differ").select("anchor", "doc_id", "at", "windows", "again")
    unsure = judged.where("not again").drop("again").union(once.where("loops").select("anchor", "doc_id", "at", "windows"))
    windows = with_texts(unsure).mapInArrow(_find_windows, "whole long, half long, doc_id long, at long")
    place = F.struct("doc_id", "at")
    first = F.min(place).over(Window.partitionBy("whole", "half"))
    partly = windows.select("doc_id", "at", (place != first).alias("again")).where("again").select("doc_id", "at", F.lit(1).alias("windows"))

    repeats = wholly.union(judged.where("again").select("doc_id", "at", "windows")).union(partly)
    repeats = repeats.groupBy("doc_id").agg(F.collect_list(F.struct("at", "windows")).alias("repeats"))
    return docs.join(repeats, "doc_id", "left").select("doc_id", "text", "repeats").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def repeated_passages_report(docs: DataFrame) -> DataFrame:
    """Per document its bytes, those removed, the removed stretches and a digest of what is left."""
    return remove_repeated_passages(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
