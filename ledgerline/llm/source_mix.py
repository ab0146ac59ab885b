"""Source mixing: take whole documents so that each source contributes its share of a word budget.

A budget is shared among sources by weight, no source giving more than twice its words. A source first gives
whole passes over all its documents. The rest of its target is a subset-sum problem over document lengths: the
documents of each length are counted, an even share of every length is taken, and a bounded knapsack over the
lengths fills what remains. Which documents of a length are taken follows a seeded hash, so reruns agree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored
from ledgerline.llm.text import row_key, words

WEIGHTS = (3.0, 1.0, 2.0)


def source_targets(sizes: list[int], weights: list[float], share: float, passes: float) -> list[float]:
    """``share`` times all words, split by weight; what exceeds ``passes`` times a source's words is shared anew."""
    caps = [passes * s for s in sizes]
    targets, open_, left = [0.0] * len(sizes), list(range(len(sizes))), share * sum(sizes)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * unit > caps[i]]
        for i in full or open_:
            targets[i] = caps[i] if full else weights[i] * unit
            left -= targets[i]
        open_ = [i for i in open_ if i not in set(full)] if full else []
    return targets


def fill_budget(lengths: np.ndarray, counts: np.ndarray, budget: int, exact_words: int = 50_000) -> np.ndarray:
    """How many documents of each length to take so that their words come as near below ``budget`` as possible.

    An even share of every length, then the longest that fit, bring the open budget under ``exact_words``; a
    bounded knapsack over the documents left solves the rest exactly.
    """
    total = int((lengths * counts).sum())
    if total <= budget:
        return counts.copy()
    taken = (counts * (budget / total)).astype(np.int64)
    left = budget - int((lengths * taken).sum())
    for i in np.argsort(-lengths, kind="stable"):
        if left <= exact_words:
            break
        more = min(int(counts[i] - taken[i]), (left - exact_words) // int(lengths[i]) + 1, left // int(lengths[i]))
        taken[i] += more
        left -= more * int(lengths[i])
    # by[s]: the bundle of documents with which sum s was first reached; bundles double, so any number is a sum of them
    by = np.full(left + 1, -1, np.int32)
    by[0] = 0
    bundles = [(0, 0)]
    for i in np.argsort(lengths, kind="stable"):
        open_, step = int(counts[i] - taken[i]), 1
        while open_ > 0 and by[left] < 0:
            many = min(step, open_)
            size = many * int(lengths[i])
            if size > left:
                break
            new = np.flatnonzero((by[:-size] >= 0) & (by[size:] < 0)) + size
            by[new] = len(bundles)
            bundles.append((i, many))
            open_, step = open_ - many, step * 2
    at = int(np.flatnonzero(by >= 0).max())
    while at:
        i, many = bundles[by[at]]
        taken[i] += many
        at -= many * int(lengths[i])
    return taken


def mix_sources(docs: DataFrame, share: float = 1.5, passes: int = 2, weights: tuple[float, ...] = WEIGHTS, seed: int = 7) -> DataFrame:
    """How often the mix takes each row of ``docs`` (doc_id, text, source).

    Returns doc_id, size (words of the text), source_size, target and copies (0 to ``passes``). Sources in order
    of code points, null last, have the ``weights`` in turn. Null and blank texts have size 0 and are not taken;
    repeated rows are documents of their own.
    """
    sized = stored(docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size")), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).collect()
    sources.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    totals = [r["source_size"] for r in sources]
    targets = source_targets(totals, [weights[i % len(weights)] for i in range(len(totals))], share, passes)
    plan = docs.sparkSession.createDataFrame(
        [(r["source"], s, float(t)) for r, s, t in zip(sources, totals, targets, strict=True)],
        "source string, source_size long, target double",
    )
    same = lambda a, b: a["source"].eqNullSafe(b["source"])

    lengths = sized.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n"))
    lengths = lengths.join(plan, same(lengths, plan)).select(lengths["source"], "size", "n", "source_size", "target")

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        size, target = int(rows["source_size"].iloc[0]), float(rows["target"].iloc[0])
        rows = rows.sort_values("size")
        whole = int(target // size)
        extra = fill_budget(rows["size"].to_numpy(), rows["n"].to_numpy(), round(target - whole * size))
        return rows[["source", "size"]].assign(whole=whole, extra=extra)

    chosen = stored(lengths.groupBy("source").applyInPandas(choose, "source string, size long, whole int, extra long"), "lengths")

    # the first ``extra`` documents of a length in hash order: whole hash groups by their counts, then ranks in one group
    order = F.xxhash64("doc_id", F.lit(seed))
    marked = sized.select("*", order.alias("order"), F.shiftrightunsigned(order, 52).cast("int").alias("group"))
    key = ["source", "size"]
    groups = marked.groupBy(*key, "group").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy(*key).orderBy("group")) - F.col("n")
    groups = groups.select(*key, "group", "n", before.alias("before"))
    on = lambda a, b, names: [a[k].eqNullSafe(b[k]) for k in names]
    groups = groups.join(chosen, on(groups, chosen, key)).select(
        *[groups[k] for k in (*key, "group")], "whole", (F.col("extra") - F.col("before")).alias("open"), "n"
    )
    rank = F.row_number().over(Window.partitionBy(*key, "group").orderBy("order", "doc_id"))
    ranked = marked.select("*", rank.alias("rank"))
    copies = F.col("whole") + F.when(F.col("rank") <= F.col("open"), 1).otherwise(0)
    taken = ranked.join(groups, on(ranked, groups, (*key, "group")), "left").select(
        "doc_id", ranked["source"], ranked["size"], F.coalesce(copies, F.lit(0)).alias("copies")
    )
    return taken.join(plan, same(taken, plan)).select("doc_id", taken["source"], "size", "source_size", "target", "copies")


def mix_report(docs: DataFrame) -> DataFrame:
    """Per document its size, its source's size and target, and the words that the mix takes of it."""
    return mix_sources(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: one row per copy, numbered from 1 in ``mix_copy``.

    Rows without a doc_id are told apart by text and source. Other columns may have any name; a ``mix_copy`` that
    ``docs`` has already, from an earlier mix, gives way to the new one.
    """
    key = row_key("text", "source")
    rows = docs.select(key.alias("key"), F.struct("*").alias("doc"))
    mix = mix_sources(docs.select(key.alias("doc_id"), "text", "source")).where("copies > 0")
    copies = mix.select(F.col("doc_id").alias("key"), "copies").dropDuplicates(["key"])
    columns = [F.col("doc")[name].alias(name) for name in docs.columns if name.lower() != "mix_copy"]
    return rows.join(copies, "key").select(*columns, F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("mix_copy"))
