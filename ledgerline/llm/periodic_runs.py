"""Periodic runs: stretches of a text that repeat the same few words over and over.

A run of period q is found from minimizers, the smallest hashes among neighbouring word sequences. Inside a run
everything repeats q words later, minimizers too. At each scale, sequences of 16, 32, 64 ... words are hashed; those
of a scale are at least as long as its periods, so that a sequence recurs first after exactly one period. Two
neighbouring occurrences of one minimizer therefore give a place and a period, and comparing words in both
directions from there gives the whole run. Periods too short for that are found by comparing all words with those
a fixed distance ahead.

Many documents are searched at once: their words stand in one array of numbers, with a number of its own between
two documents, which no run can cross.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.columnar import chunks, scramble

SHORT_PERIODS = 8  # compared directly
MIN_WORDS, MIN_PERIODS = 6, 4  # the shortest run
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _of_period(words: np.ndarray, period: int) -> np.ndarray:
    """All maximal stretches of ``period`` long enough to be runs, as rows of start, length and period."""
    breaks = np.concatenate([[-1], np.flatnonzero(words[period:] != words[:-period]), [len(words) - period]])
    starts, lengths = breaks[:-1] + 1, np.diff(breaks) - 1 + period
    long = lengths >= max(MIN_WORDS, MIN_PERIODS * period)
    return np.stack([starts[long], lengths[long], np.full(long.sum(), period)], axis=1)


def _minimizers(hashes: np.ndarray, window: int) -> np.ndarray:
    """The places of the smallest hash of every ``window`` neighbours, the first one if there are several."""
    bits = np.uint64(len(hashes).bit_length())
    least, width = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64), 1
    while width < window:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    places = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    return places[np.diff(places, prepend=-1) != 0]


def _extent(words: np.ndarray, period: int, at: int) -> tuple[int, int, int]:
    """The maximal stretch of ``period`` around ``at``: start, length and period."""
    ahead, begin, end = words[period:], at, at
    step = 64
    while end < len(ahead):
        differ = ahead[end : end + step] != words[end : min(end + step, len(ahead))]
        if differ.any():
            end += int(differ.argmax())
            break
        end, step = min(end + step, len(ahead)), 2 * step
    step = 64
    while begin > 0:
        low = max(begin - step, 0)
        differ = np.flatnonzero(ahead[low:begin] != words[low:begin])
        if len(differ):
            begin = low + int(differ[-1]) + 1
            break
        begin, step = low, 2 * step
    return begin, end - begin + period, period


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """Rows of start, length and smallest period of all runs in ``words`` (numbers), by start and then period.

    No run is longer than ``longest``, the number of words of the longest document.
    """
    found = [_of_period(words, q) for q in range(1, min(SHORT_PERIODS, longest // MIN_PERIODS) + 1)]
    hashes, size = scramble(words.astype(np.uint64) + np.uint64(1)), 1
    while size < longest // MIN_PERIODS:  # the next scale has periods from here on
        hashes, size = scramble(hashes[:-size] * np.uint64(0x9E3779B97F4A7C15) + hashes[size:]), 2 * size
        if size <= SHORT_PERIODS:
            continue
        places = _minimizers(hashes, size // 2)
        order = np.argsort(hashes[places], kind="stable")
        first, second = places[order[:-1]], places[order[1:]]
        period = second - first
        fits = (hashes[first] == hashes[second]) & (2 * period > size) & (period <= size)
        seeds = np.stack([first[fits], period[fits]], axis=1)
        seeds = seeds[np.lexsort(seeds.T)]
        # a seed that begins within the sequence of the one before lies in the same stretch
        same = (np.diff(seeds[:, 0]) <= size) & (np.diff(seeds[:, 1]) == 0)
        runs = [_extent(words, int(q), int(at)) for at, q in seeds[~np.concatenate([[False], same])[: len(seeds)]]]
        found.append(np.array([r for r in runs if r[1] >= MIN_PERIODS * r[2]], np.int64).reshape(-1, 3))
    runs = np.concatenate([*found, np.empty((0, 3), np.int64)])
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # a multiple of the smallest period gives the same stretch again
    runs = runs[np.concatenate([[True], np.any(np.diff(runs[:, :2], axis=0) != 0, axis=1)])[: len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for texts in chunks(batch["text"]):
            split = pc.ascii_split_whitespace(texts.fill_null(""))
            counts = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
            values = split.flatten()
            real = pc.not_equal(values, "").to_numpy(zero_copy_only=False)  # blanks at the ends of a text leave empty words
            owner = np.repeat(np.arange(len(texts)), counts)[real]
            values = values.filter(pa.array(real))
            counts = np.bincount(owner, minlength=len(texts))
            ids = values.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
            # one number of its own after each document
            words = np.empty(len(ids) + len(texts), np.int64)
            places = np.arange(len(ids)) + owner
            words[places] = ids
            gaps = np.cumsum(counts) + np.arange(len(texts))
            words[gaps] = len(ids) + np.arange(len(texts))
            runs = find_runs(words, int(counts.max(initial=0)))

            begins = gaps - counts
            document = np.searchsorted(gaps, runs[:, 0])
            edges = np.zeros(len(words) + 1, np.int64)  # copies after the first begin and end here
            np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
            np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
            kept = (np.cumsum(edges) == 0)[places]
            offsets = np.concatenate([[0], np.cumsum(np.bincount(owner[kept], minlength=len(texts)))])
            collapsed = pc.binary_join(pa.ListArray.from_arrays(offsets.astype(np.int32), values.filter(pa.array(kept))), " ")
            starts = runs[:, 0] - begins[document]
            run_offsets = np.concatenate([[0], np.cumsum(np.bincount(document, minlength=len(texts)))]).astype(np.int32)
            structs = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in (starts, runs[:, 1], runs[:, 2])], fields=list(RUN))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"][at : at + len(texts)], pa.array(counts, pa.int64()), pa.ListArray.from_arrays(run_offsets, structs), collapsed],
                ["doc_id", "n_words", "runs", "collapsed"],
            )
            at += len(texts)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Runs of every row of ``docs`` (doc_id, text; other columns are ignored) and its text without their repeats.

    A run is a maximal stretch of words with smallest period q and at least max(6, 4 q) words. ``runs`` lists start
    (word number), length and period, by start and then period; ``collapsed`` keeps the first q words of each run
    and all words outside, joined by single blanks. Words are what blanks, tabs and line breaks separate. Null and
    blank texts have no words and an empty ``collapsed``. Repeated rows and rows without doc_id are searched alike.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _search, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    )


def runs_report(docs: DataFrame) -> DataFrame:
    """Number of runs of each document, its most repetitive one, and digests of all runs and of the collapsed text."""
    # quotients of different fractions differ as doubles for texts of up to 60 million words
    rank = F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("times"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length")))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (
        collapse_runs(docs)
        .withColumn("best", F.array_max(rank))
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            (-F.col("best.start")).alias("start"),
            F.col("best.length").alias("length"),
            (-F.col("best.period")).alias("period"),
            F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
            F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
