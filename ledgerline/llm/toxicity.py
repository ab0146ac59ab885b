"""Toxicity scores from weak supervision: many word and pattern voters, a label model, and a linear classifier.

A lexicon joins listed insults with words that labelled toxic documents use far more often than others. Its
words are dealt out to voters; further voters look at how many different ones a text has and how dense they
are. A generative label model is fitted by expectation maximisation to how often each combination of votes
occurs over all documents: it estimates each voter's accuracy and gives correlated voters less weight. A
logistic classifier over the lexicon then learns the posterior labels, and known labels where there are any.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import few_ids, stored

# common English insults
INSULTS = (
    "idiot", "stupid", "moron", "loser", "pathetic", "worthless", "disgusting", "scum", "trash", "clown", "dumb",
    "imbecile", "filthy", "vermin", "subhuman", "retard", "bastard", "asshole", "bitch", "jerk", "freak", "creep",
)
LEXICON_VOTERS = 8


def _distinct_words(text: Column) -> Column:
    return F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+"))


def _training(labels: DataFrame) -> DataFrame:
    """The labelled rows to learn from; a quarter of all ids is held out."""
    return labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for evaluation."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def _lexicon(docs: DataFrame, known: DataFrame) -> list[str]:
    """The insults and all words typical of toxic documents, each of which dozens of labelled documents hold."""
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return list(INSULTS)
    words = docs.join(known, "doc_id").select("toxic", F.explode(_distinct_words(F.col("text"))).alias("word")).where("length(word) > 1")
    # surprise grows with the odds and the number of documents, so words of a few copies stay out
    odds = F.log((F.col("hits") + 0.1) / totals[1]) - F.log((F.col("misses") + 0.5) / totals[0])
    rows = (
        words.groupBy("word")
        .agg(F.sum("toxic").alias("hits"), F.sum(1 - F.col("toxic")).alias("misses"))
        .select("word", (odds * F.sqrt("hits")).alias("surprise"), odds.alias("odds"))
        .where("odds > 2 and surprise > 12")
        .collect()
    )
    return sorted({*INSULTS, *(r["word"] for r in rows)})


def label_model(votes: np.ndarray, counts: np.ndarray, prior: float, rounds: int = 50) -> np.ndarray:
    """Posterior probability of the label for each combination of votes (rows of 0 and 1).

    Accuracies start from voters that are right more often than wrong. A voter that agrees with others beyond
    what the labels explain counts only for its own share of the agreement.
    """
    weight = counts / max(counts.sum(), 1)
    rate = votes.T @ weight
    hit, false = np.clip(rate * 4 + 0.2, 0.05, 0.9), np.clip(rate * 0.5, 1e-4, 0.5)
    share, posterior = np.ones(votes.shape[1]), np.full(len(votes), prior)
    for _ in range(rounds):
        evidence = votes * np.log(hit / false) + (1 - votes) * np.log((1 - hit) / (1 - false))
        posterior = 1 / (1 + np.exp(-np.clip(np.log(prior / (1 - prior)) + evidence @ share, -30, 30)))
        toxic, clean = weight * posterior, weight * (1 - posterior)
        hit = np.clip((votes.T @ toxic + 1e-4) / (toxic.sum() + 2e-4), 1e-3, 1 - 1e-3)
        false = np.clip((votes.T @ clean + 1e-6) / (clean.sum() + 1e-3), 1e-5, 1 - 1e-3)
        rest = votes - posterior[:, None] * hit - (1 - posterior[:, None]) * false
        covariance = (rest * weight[:, None]).T @ rest
        spread = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
        correlation = np.clip(covariance / np.outer(spread, spread), 0, 1)
        share = 1 / correlation.sum(axis=1).clip(1)
    return posterior


def _votes(hits: list[int], n_words: int) -> int:
    """The votes of a text as bits."""
    bits = 0
    for h in hits:
        bits |= 1 << (h % LEXICON_VOTERS)
    for at, vote in enumerate((len(hits) >= 2, len(hits) >= 4, len(hits) * 50 >= max(n_words, 1))):
        bits |= int(vote) << (LEXICON_VOTERS + at)
    return bits


def _fit(hits: list[np.ndarray], target: np.ndarray, size: int, steps: int = 400) -> np.ndarray:
    """Logistic regression by gradient steps; the last two weights are for the number of words found and the bias."""
    rows = np.repeat(np.arange(len(hits)), [len(h) for h in hits])
    columns = np.concatenate([*hits, np.empty(0, np.int64)]).astype(np.int64)
    found = np.log1p([len(h) for h in hits])
    weights, speed = np.zeros(size + 2), np.full(size + 2, 1e-8)
    for _ in range(steps):
        z = np.bincount(rows, weights[columns], len(hits)) + weights[size] * found + weights[-1]
        error = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - target
        slope = np.concatenate([np.bincount(columns, error[rows], size), [error @ found, error.sum()]]) / len(hits)
        slope[:size] += 1e-5 * weights[:size]
        speed += slope**2
        weights -= 0.3 * slope / np.sqrt(speed)
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 20_000, cut: float = 0.3) -> DataFrame:
    """Toxicity of each row of ``docs`` (doc_id, text): doc_id, held_out, score (0 to 1) and predicted (0 or 1).

    The lexicon counts the words of all ``labels`` (doc_id, toxic) that are not held out. The classifier learns
    from at most ``sample`` of them, those with the smallest hashes, and from as many rows again with posterior
    labels. Null and empty texts get the score of a text without any lexicon word. Without labels of both kinds the listed insults alone decide.
    """
    training = stored(_training(labels), "labels")
    lexicon = _lexicon(docs, training)
    known = stored(training.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample), "labels-sample")
    place = {word: i for i, word in enumerate(lexicon)}
    words = docs.select("doc_id", _distinct_words(F.col("text")).alias("words"))
    found = stored(
        words.select("doc_id", F.size("words").alias("n_words"), F.filter("words", lambda w: w.isin(lexicon)).alias("hits")), "lexicon-hits"
    )

    def vote(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"votes": [_votes([place[w] for w in hits], n) for hits, n in zip(frame["hits"], frame["n_words"], strict=True)]})

    patterns = found.mapInPandas(vote, "votes int").groupBy("votes").count().toPandas()  # at most 2048 rows
    votes = (patterns["votes"].to_numpy()[:, None] >> np.arange(LEXICON_VOTERS + 3)) & 1
    toxic = training.agg(F.avg("toxic")).first()[0] or 0.1
    posterior = dict(zip(patterns["votes"], label_model(votes, patterns["count"].to_numpy(), min(max(toxic, 0.01), 0.5)), strict=True))

    unlabelled = found.join(labels.select("doc_id"), "doc_id", "left_anti").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    teaching = pd.concat([found.join(known, "doc_id").toPandas(), unlabelled.toPandas()])
    if len(teaching):
        hits = [np.array([place[w] for w in h], np.int64) for h in teaching["hits"]]
        soft = np.array([posterior[_votes(list(h), n)] for h, n in zip(hits, teaching["n_words"], strict=True)])
        gold = teaching["toxic"].to_numpy(float, na_value=np.nan) if "toxic" in teaching else np.full(len(soft), np.nan)
        weights = _fit(hits, np.where(np.isnan(gold), soft, gold), len(lexicon))
    else:
        weights = np.zeros(len(lexicon) + 2)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            z = [weights[[place[w] for w in h]].sum() + weights[-2] * np.log1p(len(h)) + weights[-1] for h in frame["hits"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": 1 / (1 + np.exp(-np.clip(np.array(z, float), -30, 30)))})

    return found.select("doc_id", "hits").mapInPandas(score, "doc_id long, score double").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= cut).cast("int").alias("predicted")
    )


def drop_toxic_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those predicted to be toxic."""
    toxic = score_toxicity(docs, labels).where("predicted = 1").select("doc_id")
    return docs.join(few_ids(toxic), "doc_id", "left_anti").select(*docs.columns)
