"""Ranked lexical search: the best matching documents of every item of a query set, with exact integer scores.

Scoring is one matrix product per tile: the term weights of a block of items times what each term contributes in a
tile of documents. Only terms of the items have rows. Both factors are whole numbers in float64, so BLAS adds them
exactly as long as sums stay below 2^53; the vocabulary is cut into tiles for which that holds, and their sums are
added as 64-bit integers. Each task keeps its best documents per item, ties included in the order of doc_id.

Two passes read the documents: the first counts terms, the second scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored

# Terms are made of ASCII letters (lower-cased) and digits and of all characters beyond ASCII; other bytes separate.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
IMPACT = 1_000_000  # no term contributes more than its weight times this
DOCUMENTS, ITEMS, TERMS = 512, 256, 4096  # tile sizes
ITEMS_AT_ONCE = 4096  # of a pass over the documents
NO_ID = 2**63 - 1
SPREAD = 32  # groups in which the results of tasks are ranked first


def terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TERM_BYTES).split()


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[bytes]]]:
    """The doc_id and the terms of each document; a missing id is the greatest number."""
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].fill_null(NO_ID).to_pylist(), batch["text"].cast(pa.large_binary()), strict=True):
            yield doc_id, terms(text.as_py())


def _count(places: dict[bytes, int]):
    """Documents that hold each term, then (at -1 and -2) documents with terms and all their terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, total = np.zeros(len(places), np.int64), 0, 0
        for _, words in _texts(batches):
            documents += bool(words)
            total += len(words)
            holding[[places[w] for w in places.keys() & set(words)]] += 1
        found = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([found, [-1, -2]])), pa.array(np.concatenate([holding[found], [documents, total]]))], ["term", "n"]
        )

    return run


class _Best:
    """The best documents of each item so far."""

    def __init__(self, n_items: int, top: int):
        self.top, self.least = top, np.ones(n_items, np.int64)
        self.items = self.scores = self.ids = np.empty(0, np.int64)

    def add(self, first: int, scores: np.ndarray, ids: np.ndarray) -> None:
        """Scores of items from number ``first`` on (rows) for documents ``ids`` (columns)."""
        item, document = np.nonzero(scores >= self.least[first : first + len(scores), None])
        items, ids = np.concatenate([self.items, item + first]), np.concatenate([self.ids, ids[document]])
        found = np.concatenate([self.scores, scores[item, document]])
        order = np.lexsort((ids, -found, items))
        items, found, ids = items[order], found[order], ids[order]
        begins = np.searchsorted(items, items)
        kept = np.arange(len(items)) - begins < self.top
        self.items, self.scores, self.ids = items[kept], found[kept], ids[kept]
        # whoever ranks last in a full list is the one to beat or, with a smaller id, to equal
        last = np.arange(len(items)) - begins == self.top - 1
        self.least[items[last]] = found[last]


def _score(places: dict[bytes, int], queries: list[np.ndarray], weights: np.ndarray, documents: int, total: int, top: int):
    """(item number, doc_id, score) of the best documents of a partition."""
    width = max(1, min(TERMS, 2**53 // (IMPACT * int(weights.max(initial=1)))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, tile = _Best(len(queries), top), []

        def close() -> None:
            ids = np.array([doc_id for doc_id, _, _ in tile], np.int64)
            norm = np.array([50 + 50 * n * documents // total for _, n, _ in tile], np.int64)
            key = np.concatenate([found + i * len(places) for i, (_, _, found) in enumerate(tile)])
            key, tf = np.unique(key, return_counts=True)
            column, term = np.divmod(key, len(places))
            impact = 1_000_000_000 * tf // (1000 * tf + 20 * norm[column])
            present, row = np.unique(term, return_inverse=True)
            dense = np.zeros((len(present), len(tile)))
            dense[row, column] = impact
            for first in range(0, len(queries), ITEMS):
                block = queries[first : first + ITEMS]
                scores = np.zeros((len(block), len(tile)), np.int64)
                for low in range(0, len(present), width):
                    here = present[low : low + width]
                    weight = np.zeros((len(block), len(here)))
                    for i, query in enumerate(block):
                        at = np.searchsorted(here, query)
                        hit = here[np.minimum(at, len(here) - 1)] == query
                        weight[i, at[hit]] = weights[query[hit]]
                    scores += (weight @ dense[low : low + width]).astype(np.int64)
                best.add(first, scores, ids)
            tile.clear()

        for doc_id, words in _texts(batches):
            found = np.fromiter(map(places.get, words, repeat(-1)), np.int64, len(words))
            found = found[found >= 0]
            if len(found):
                tile.append((doc_id, len(words), found))
            if len(tile) == DOCUMENTS:
                close()
        if tile:
            close()
        ids = pa.array(best.ids, mask=best.ids == NO_ID)
        yield pa.RecordBatch.from_arrays([pa.array(best.items), ids, pa.array(best.scores)], ["item", "doc_id", "score"])

    return run


def _ranked(df: DataFrame, top: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _search(docs: DataFrame, items: list, top: int) -> DataFrame:
    wanted = [sorted(set(terms((r["text"] or "").encode()))) for r in items]
    places = {term: i for i, term in enumerate(sorted(set().union(*wanted)))}
    counts = docs.mapInArrow(_count(places), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    counts = {r["term"]: r["n"] for r in counts.collect()}  # one row for each term of these items
    documents, total = counts.get(-1, 0), counts.get(-2, 0)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * counts.get(i, 0) + 1))) for i in range(len(places))], np.int64)
    queries = [np.array([places[w] for w in words], np.int64) for words in wanted]
    found = docs.mapInArrow(_score(places, queries, weights, documents, total, top), "item long, doc_id long, score long")
    found = _ranked(found.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD))), top, "item", "part").drop("part", "rank")
    names = docs.sparkSession.createDataFrame([(i, r["item_id"]) for i, r in enumerate(items)], "item long, item_id long")
    return _ranked(found, top, "item").join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` documents (doc_id, text) for each row of ``items`` (item_id, text): item_id, rank, doc_id, score.

    A term weighs w = floor(1000 ln((2 N + 2) / (2 df + 1))), with N documents that have terms and df that have this
    one. A document of n terms, L / N on average, has m = 50 + 50 n N div L. Each term of the item that it holds tf
    times adds w * (10^9 tf div (1000 tf + 20 m)) to its score. Only scores above 0 are listed, equal ones by
    doc_id. Null and blank texts have no terms. Every row is a document or an item of its own, repeated ones too;
    documents without doc_id come after others of equal score. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    items = stored(items.select(F.col("item_id").cast("long"), F.col("text").cast("string")), "search-items")
    passes = 1 + items.count() // ITEMS_AT_ONCE
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    results = []
    for i in range(passes):
        block = items.where(part == i).orderBy("item_id", "text").collect()
        results.append(stored(_search(docs, block, top), "search-results"))
    out = results[0]
    for more in results[1:]:
        out = out.union(more)
    return out
