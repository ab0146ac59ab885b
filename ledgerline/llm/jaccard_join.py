"""Similarity join: link documents whose sets of five-word shingles overlap by at least four fifths.

The search is a T-occurrence problem over inverted lists (one per shingle). A document of n shingles shares at
least T = 0.8 n with any partner, so a partner missing from the n - T + 1 shortest lists cannot reach T.
Following DivideSkip, only these short lists are merged, by a sorted shuffle; the long lists, such as those of
passages found everywhere, are never merged but probed by binary search for each candidate that came up.

List lengths come from a fixed-size count sketch over all documents. Any order of lists gives the same result,
so its collisions cost time only. In each short list all documents are first compared with the list's first
one, then those still apart with one picked by hash, which joins large groups of copies in linear time. Lists
that still span several components are merged in full: pairs from different components that meet in enough
short lists to reach T are probed.

Most pairs share too little. Small counts of each document's shingles bound what a pair can share, so that only
texts of pairs within the bound travel.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.columnar import shingle_sets
from ledgerline.llm.storage import BROADCAST_IDS, few_ids, stored
from ledgerline.operators.components import connected_components

BUCKETS = 1 << 18  # counters of the list-length sketch
COUNTERS = 512  # bytes of a document's own sketch


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and digest of each document's shingle set, then this partition's counts by sketch bucket."""
    counts = np.zeros(BUCKETS, np.int64)
    names = ["doc_id", "n_shingles", "digest", "bucket", "count"]
    for batch in batches:
        sizes, digests = [], []
        for shingles in shingle_sets(batch["text"]):
            np.add.at(counts, (shingles & np.uint64(BUCKETS - 1)).astype(np.int64), 1)
            sizes.append(len(shingles))
            digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
        none = pa.nulls(len(batch), pa.int64())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), none, none], names)
    used = np.flatnonzero(counts)
    none = pa.nulls(len(used), pa.int64())
    yield pa.RecordBatch.from_arrays([none, none, pa.nulls(len(used), pa.binary()), pa.array(used), pa.array(counts[used])], names)


def _short_lists(lengths: np.ndarray) -> Callable:
    """Entries (shingle, doc_id, n) of each document of n shingles in its shortest inverted lists."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            picked, sizes = [], []
            for shingles in shingle_sets(batch["text"]):
                short = len(shingles) - (4 * len(shingles) + 4) // 5 + 1 if len(shingles) else 0
                order = np.argsort(lengths[(shingles & np.uint64(BUCKETS - 1)).astype(np.int64)], kind="stable")
                picked.append(shingles[order[:short]])
                sizes.append(len(shingles))
            entries = [len(p) for p in picked]
            ids = np.repeat(batch["doc_id"].to_numpy(zero_copy_only=False), entries)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(picked).view(np.int64) if picked else np.empty(0, np.int64)), pa.array(ids, pa.int64()), pa.array(np.repeat(sizes, entries), pa.int64())],
                ["shingle", "doc_id", "n"],
            )

    return run


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles of each document fall to each of its counters; null where a count needs more than a byte."""
    for batch in batches:
        counts = [np.bincount((s % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS) for s in shingle_sets(batch["text"])]
        sketches = pa.array([c.astype(np.uint8).tobytes() if c.max() < 256 else None for c in counts], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], sketches], ["doc_id", "sketch"])


def _within_bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs that may link: two documents share no more than the smaller of both counts, summed over the counters."""
    unknown = b"\0" * COUNTERS
    for batch in batches:
        x, y = (
            np.frombuffer(b"".join(s or unknown for s in batch[name].to_pylist()), np.uint8).reshape(-1, COUNTERS)
            for name in ("sketch_a", "sketch_b")
        )
        most = np.minimum(x, y).sum(axis=1, dtype=np.int64)
        both = batch["n_a"].to_numpy() + batch["n_b"].to_numpy()
        open_ended = [batch[name].is_null().to_numpy(zero_copy_only=False) for name in ("sketch_a", "sketch_b")]
        kept = (180 * most >= 80 * both) | open_ended[0] | open_ended[1]
        yield batch.select(["a", "b", "n_a", "n_b"]).filter(pa.array(kept))


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shared shingles of each pair; each shingle of the smaller set is probed in the larger by binary search."""
    last, held = None, np.empty(0, np.uint64)
    for batch in batches:
        shared = []
        for b, other, shingles in zip(batch["b"].to_pylist(), batch["text_b"], shingle_sets(batch["text_a"]), strict=True):
            if b != last:
                last, held = b, next(shingle_sets(pa.array([other.as_py()], pa.string())))
            small, large = (shingles, held) if len(shingles) < len(held) else (held, shingles)
            at = np.minimum(np.searchsorted(large, small), len(large) - 1)
            shared.append(int((large[at] == small).sum()) if len(small) else 0)
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(shared, pa.int64())], ["a", "b", "shared"])


def _texts_of(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Documents that are in a pair. Most are in none; where few are, only their texts are shuffled."""
    return docs.select("doc_id", "text").join(few_ids(pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))), "doc_id", "left_semi")


def _with_both(pairs: DataFrame, docs: DataFrame, column: str) -> DataFrame:
    """``pairs`` with ``column`` of both documents."""
    a, b = (docs.select(F.col("doc_id").alias(end), F.col(column).alias(f"{column}_{end}")) for end in ("a", "b"))
    return pairs.join(a, "a").join(b, "b")


def _linked(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of the stored ``pairs`` (a, b, n_a, n_b) that link, as (a, b)."""
    sketches = stored(_texts_of(pairs, docs).mapInArrow(_sketches, "doc_id long, sketch binary"), "sketches")
    pairs = stored(_with_both(pairs, sketches, "sketch").mapInArrow(_within_bound, "a long, b long, n_a long, n_b long"), "pairs")
    both = _with_both(pairs.select("a", "b"), _texts_of(pairs, docs), "text")
    shared = both.mapInArrow(_overlaps, "a long, b long, shared long")
    return shared.join(pairs, ["a", "b"]).where("100 * shared >= 80 * (n_a + n_b - shared)").select("a", "b")


def link_similar(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text) its n_shingles and component_id, the smallest doc_id that links reach.

    Documents link when their shingle sets have a Jaccard similarity of at least 0.8. Null and blank texts have
    no shingles and link with nothing. ``doc_id`` names one document; repeated rows get repeated results.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    measured = stored(
        docs.mapInArrow(_measure, "doc_id long, n_shingles long, digest binary, bucket long, count long"), "shingle-sets"
    )
    sets = measured.where("bucket is null").select("doc_id", "n_shingles", "digest")
    counts = measured.where("bucket is not null").groupBy("bucket").agg(F.sum("count").alias("count")).toPandas()
    lengths = np.zeros(BUCKETS, np.int64)
    lengths[counts["bucket"]] = counts["count"]

    # documents with equal sets are one class, named by its smallest document
    classes = sets.where("n_shingles > 0 and doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("n_shingles").alias("n"))
    members = stored(sets.join(classes, "digest").select("doc_id", "first", "n").distinct(), "classes")
    copies = members.where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))

    # entries of short lists that hold several documents, with the first one; a class is in them by its first document
    others = members.groupBy("doc_id").agg(F.max("first").alias("first")).where("first < doc_id").select("doc_id")
    firsts = docs.where("doc_id is not null").join(few_ids(others), "doc_id", "left_anti").select("doc_id", "text")
    lists = firsts.mapInArrow(_short_lists(lengths), "shingle long, doc_id long, n long")
    of_list = Window.partitionBy("shingle")
    head, last = F.min(F.struct("doc_id", "n")).over(of_list), F.max("doc_id").over(of_list)
    entries = lists.select("*", head.alias("head"), last.alias("last")).where("last > head.doc_id")
    entries = stored(entries.select("shingle", "doc_id", "n", F.col("head.doc_id").alias("b"), F.col("head.n").alias("n_b")).distinct(), "short-lists")

    stars = entries.where("doc_id <> b").select(F.col("doc_id").alias("a"), "b", F.col("n").alias("n_a"), "n_b").distinct()
    near = stored(stars.where(_of_similar_size("n_a", "n_b")), "pairs")
    components = stored(connected_components(copies.union(_linked(near, docs))), "components")

    for candidates in (_pivot_pairs, _merged_pairs):
        entries = _open_lists(entries, components)
        more = stored(_linked(stored(candidates(entries), "pairs"), docs), "links")
        if not more.isEmpty():
            known = components.select(F.col("node").alias("a"), F.col("component").alias("b"))
            components = connected_components(known.union(more))
    return sets.join(components, sets["doc_id"] == components["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def _open_lists(entries: DataFrame, components: DataFrame) -> DataFrame:
    """Entries of the lists that span several components, with the document's own one and marks of equal lists.

    Components only grow, so lists that are closed once stay closed.
    """
    few = components.count() <= BROADCAST_IDS
    own = components.select(F.col("node").alias("doc_id"), "component")
    placed = entries.select("shingle", "doc_id", "n").join(F.broadcast(own) if few else own, "doc_id", "left").select(
        "shingle", "doc_id", "n", F.coalesce("component", "doc_id").alias("own")
    )
    of_list = Window.partitionBy("shingle")
    marks = {
        "low": F.min("own"), "high": F.max("own"), "size": F.count("*"),
        "x": F.bit_xor(F.xxhash64("doc_id")), "y": F.bit_xor(F.xxhash64("doc_id", "n")),
    }
    lists = placed.select("*", *[mark.over(of_list).alias(name) for name, mark in marks.items()])
    return stored(lists.where("low <> high").drop("low", "high"), "open-lists")


def _different_lists(entries: DataFrame) -> DataFrame:
    """``entries`` of one list for all that hold the same documents."""
    one = entries.groupBy("size", "x", "y").agg(F.min("shingle").alias("shingle")).select("shingle")
    return entries.join(few_ids(one), "shingle", "left_semi").select("shingle", "doc_id", "n", "own")


def _of_similar_size(n: str, m: str) -> Column:
    return 5 * F.least(n, m) >= 4 * F.greatest(n, m)


def _pivot_pairs(entries: DataFrame) -> DataFrame:
    """Each document with one picked by hash from each of its lists, if that is in another component."""
    entries = _different_lists(entries)
    pivot = F.min_by(F.struct("doc_id", "n", "own"), F.xxhash64("doc_id", "shingle")).alias("p")
    pairs = entries.join(entries.groupBy("shingle").agg(pivot), "shingle").where("own <> p.own")
    return pairs.select(F.col("doc_id").alias("a"), F.col("p.doc_id").alias("b"), F.col("n").alias("n_a"), F.col("p.n").alias("n_b")).where(
        _of_similar_size("n_a", "n_b")
    ).distinct()


def _merged_pairs(entries: DataFrame) -> DataFrame:
    """Pairs from different components that share enough short lists.

    What two documents share lies in the short lists of both, or in the long lists of the one whose short lists
    end first. So the short lists must hold what the longer of both long parts leaves of the required overlap.
    """
    of_document = entries.groupBy("doc_id").agg(F.collect_list("shingle").alias("shared_lists"))
    entries = stored(_different_lists(entries).join(of_document, "doc_id"), "open-lists")
    x, y = entries.alias("x"), entries.alias("y")
    required = F.ceil(4 * (F.col("x.n") + F.col("y.n")) / 9 - 1e-9)
    in_long_lists = F.ceil(0.8 * F.greatest("x.n", "y.n") - 1e-9) - 1
    may_link = (
        (F.col("x.shingle") == F.col("y.shingle"))
        & (F.col("x.doc_id") > F.col("y.doc_id"))
        & (F.col("x.own") != F.col("y.own"))
        & _of_similar_size("x.n", "y.n")
        & (F.size(F.array_intersect("x.shared_lists", "y.shared_lists")) >= required - in_long_lists)
    )
    return x.join(y, may_link).select(
        F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"), F.col("x.n").alias("n_a"), F.col("y.n").alias("n_b")
    ).distinct()


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of similar ones, the one with the smallest doc_id."""
    others = link_similar(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(few_ids(others), "doc_id", "left_anti").select(*docs.columns)
