"""Quality scores learned from preferences: a Bradley-Terry model over pairs of a good and a bad document.

The model gives every document a strength, a weighted sum of its features. That the good document of a pair is
preferred has the probability 1 / (1 + exp(-(strength of good - strength of bad))); the weights make the given
preferences as likely as possible. Only differences of features enter, so the model ranks and has no threshold.
The threshold is a quantile of the strengths of all documents: the one that best parts the labelled documents.

Features describe how a text is written, not what it is about: the share of every ASCII character, how many words
differ or repeat the one before, how long words are, and how many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.columnar import PLAIN, chunks, column_bytes, word_hashes
from ledgerline.llm.storage import stored

CHARACTERS = 129  # ASCII, then all others
FEATURES = CHARACTERS + 4
QUANTILES = 1000


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for evaluation: a third of all ids."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def features(texts: pa.Array) -> np.ndarray:
    """One row per text; nulls count as empty."""
    data, lengths = column_bytes(texts)
    n = len(lengths)
    document = np.repeat(np.arange(n), lengths)
    # a character beyond ASCII counts once, at its first byte
    first = (data & 0xC0) != 0x80
    character = np.minimum(data, CHARACTERS - 1).astype(np.int64)
    shares = np.bincount((document * CHARACTERS + character)[first], minlength=n * CHARACTERS).reshape(n, CHARACTERS).astype(float)
    size = shares.sum(axis=1)
    shares /= np.maximum(size, 1)[:, None]

    words, counts = word_hashes(data, lengths, PLAIN)
    owner = np.repeat(np.arange(n), counts)
    again = np.bincount(owner[1:][(words[1:] == words[:-1]) & (owner[1:] == owner[:-1])], minlength=n)
    order = np.lexsort((words, owner))
    kinds = np.ones(len(words), bool)  # the first of each document's equal words
    kinds[1:] = (np.diff(owner[order]) != 0) | (words[order][1:] != words[order][:-1])
    different = np.bincount(owner[order][kinds], minlength=n)
    some = np.maximum(counts, 1)
    # rare characters matter as well: roots spread small shares
    return np.column_stack([np.sqrt(shares), different / some, np.sqrt(again / some), np.log1p(size / some), np.log1p(counts)])


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [features(part).astype(np.float32) for part in chunks(batch["text"])]
        flat = np.concatenate([*rows, np.empty((0, FEATURES), np.float32)]).ravel()
        offsets = np.arange(0, len(flat) + 1, FEATURES, dtype=np.int32)
        yield pa.RecordBatch.from_arrays([batch["good"], pa.ListArray.from_arrays(offsets, pa.array(flat))], ["good", "features"])


def fit_preferences(good: np.ndarray, bad: np.ndarray, pairs: int, penalty: float = 1e-3, rounds: int = 25) -> np.ndarray:
    """Weights of a Bradley-Terry model from ``pairs`` random pairs of rows, by Newton steps on the logistic loss."""
    pick = np.random.default_rng(5)
    difference = good[pick.integers(0, len(good), pairs)] - bad[pick.integers(0, len(bad), pairs)]
    weights = np.zeros(difference.shape[1])
    for _ in range(rounds):
        doubt = 1 / (1 + np.exp(np.clip(difference @ weights, -30, 30)))
        slope = penalty * weights - difference.T @ doubt / pairs
        curve = (difference * (doubt * (1 - doubt))[:, None]).T @ difference / pairs + penalty * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights -= step / max(1, np.abs(step).max() / 5)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _best_cut(cuts: np.ndarray, good: np.ndarray, bad: np.ndarray) -> float:
    """The quantile that parts most labelled strengths rightly; the middle one if several do."""
    cuts = np.unique(cuts)
    right = np.searchsorted(np.sort(bad), cuts) + len(good) - np.searchsorted(np.sort(good), cuts)
    best = cuts[right == right.max()]
    return float(best[0] + best[-1]) / 2


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = 20_000, pairs: int = 40_000) -> DataFrame:
    """Quality of each row of ``docs`` (doc_id, text): doc_id, held_out, score (0 to 1) and predicted (0 or 1).

    The model learns from at most ``sample`` rows of ``labels`` (doc_id, quality) that are not held out, those with
    the smallest hashes, and ``pairs`` preferences among them. The threshold comes from all documents. Null and
    blank texts are scored like others, by having no words. Repeated rows get repeated results. Without labels of
    both kinds nothing is preferred: every score is 0.5. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    known = known.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("quality").cast("int").alias("good"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    # the join partner has at most ``sample`` rows
    rows = docs.join(F.broadcast(known), "doc_id").select("good", "text").mapInArrow(_feature_rows, "good int, features array<float>").toArrow()
    x = rows["features"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, FEATURES).astype(float)
    label = rows["good"].to_numpy()
    good, bad = x[label == 1], x[label == 0]
    if not len(good) or not len(bad):
        return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.lit(0.5).alias("score"), F.lit(1).alias("predicted"))
    spread = np.maximum(x.std(axis=0), 1e-3)
    weights = fit_preferences(good / spread, bad / spread, pairs) / spread

    def strength(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [features(part) @ weights for part in chunks(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.concatenate([*values, np.empty(0)]))], ["doc_id", "strength"])

    scored = stored(docs.mapInArrow(strength, "doc_id long, strength double"), "quality-strengths")
    levels = [i / QUANTILES for i in range(1, QUANTILES)]
    cuts = scored.agg(F.percentile_approx("strength", levels, 10 * QUANTILES)).first()[0]
    score = 1 / (1 + F.exp(F.lit(_best_cut(np.array(cuts), good @ weights, bad @ weights)) - F.col("strength")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
