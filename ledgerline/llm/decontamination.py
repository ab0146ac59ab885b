"""Benchmark decontamination: find documents that hold benchmark passages, also with other numbers or names.

Texts become templates: numbers, names and units turn into typed slots, the other words stay, in lower case and
without punctuation. Windows of eight template words are joined by hash. Where a document shares enough windows
with a benchmark item, each stretch of it is laid over one place of the item, and the slots of both must agree:
they are the same, or each value of the item stands for one value throughout, as in a question whose parameters
were swapped. What agrees must cover enough of the item, or hold a long passage of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.storage import few_ids, stored
from ledgerline.llm.text import bind

NUMBER, NAME, UNIT = "\u0001", "\u0002", "\u0003"  # marks in front of a slot's value
UNITS = "mm|cm|m|km|g|kg|mg|ml|l|s|ms|min|h|hours?|days?|weeks?|months?|years?|miles?|feet|inches|pounds?|dollars?|euros?|percent|°c|°f"


def template_words(text: Column) -> Column:
    """The words of a text in lower case, slots as their mark and value.

    A name is a capitalised word after a word that ends no sentence; a unit follows a number.
    """
    steps = (
        (rf"(?i)(?<=[0-9]\x20)({UNITS})(?![\p{{L}}\p{{N}}])", f"{UNIT}$1"),
        (r"(?<=[\p{Ll}\p{N},;]\x20)(\p{Lu}\p{Ll})", f"{NAME}$1"),
        (r"(?<![\p{L}\p{N}.,])([0-9])", f"{NUMBER}$1"),
        (r"(?<=[0-9])[.,](?=[0-9])", ""),
        (rf"[^\p{{L}}\p{{N}}{NUMBER}{NAME}{UNIT}]+", " "),
    )
    out = F.coalesce(text, F.lit(""))
    for pattern, replacement in steps:
        out = F.regexp_replace(out, pattern, replacement)
    out = F.btrim(F.lower(out))
    return F.when(out == "", F.array().cast("array<string>")).otherwise(F.split(out, " "))


def _mark(word: Column) -> Column:
    return F.when(word < "\u0004", F.substring(word, 1, 1)).otherwise(word)


def _window_hashes(tokens: Column, size: int) -> Column:
    """Hashes of all windows of template words; a shorter text is one window.

    Each word is hashed once, so that the overlapping windows combine numbers instead of strings.
    """
    return F.when(F.size(tokens) == 0, F.array().cast("array<bigint>")).otherwise(
        bind(
            F.transform(tokens, lambda word: F.xxhash64(_mark(word))),
            lambda t: F.transform(
                F.sequence(F.lit(1), F.greatest(F.size(t) - size + 1, F.lit(1))), lambda i: F.xxhash64(F.slice(t, i, size))
            ),
        )
    )


def find_benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, window: int = 8, min_coverage: float = 0.3, min_consistency: float = 0.8, passage: int = 30
) -> DataFrame:
    """Documents (doc_id, text) that hold passages of ``benchmark`` (item_id, text), one row per pair.

    A pair counts from ``min_coverage`` of the item's windows on, or from one unbroken stretch with as many
    different windows as ``passage`` words have. Returns doc_id, item_id, item_windows, shared_windows, coverage
    (their ratio) and slot_consistency (of the best stretch). Items and documents without words match nothing;
    items shorter than a window match only a text of the same words. Repeated rows count once. Windows of slots
    alone are ignored.
    """
    items = stored(
        benchmark.select("item_id", template_words(F.col("text")).alias("item_tokens")).distinct().where(F.size("item_tokens") > 0),
        "benchmark",
    )
    places = stored(
        _windows(items.withColumn("item_text", F.xxhash64("item_tokens")), ["item_id", "item_text"], "item_tokens", window)
        .withColumnsRenamed({"at": "item_at", "slots": "item_slots"}),
        "benchmark-windows",
    )
    sizes = places.groupBy("item_id").agg(F.countDistinct("hash").alias("item_windows"))
    coverage = F.col("shared_windows") / F.col("item_windows")
    long = max(passage - window + 1, 1)
    tokens = docs.select("doc_id", template_words(F.col("text")).alias("tokens"))
    shared = (
        tokens.select("doc_id", F.explode(F.array_distinct(_window_hashes(F.col("tokens"), window))).alias("hash"))
        .join(places.select("item_id", "hash").distinct(), "hash")
        .groupBy("doc_id", "item_id")
        .agg(F.countDistinct("hash").alias("shared_windows"))
        .join(sizes, "item_id")
        .where((coverage >= min_coverage) | (F.col("shared_windows") >= long))
        .select("doc_id", "item_id")
    )
    return (
        _agreeing_stretches(docs, places, stored(shared, "leaks"), window, min_consistency)
        .groupBy("doc_id", "item_id")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("hashes")))).cast("long").alias("shared_windows"),
            F.max(F.size("hashes")).alias("longest"),
            F.max("slot_consistency").alias("slot_consistency"),
        )
        .join(sizes, "item_id")
        .withColumn("coverage", coverage)
        .where((F.col("coverage") >= min_coverage) | (F.col("longest") >= long))
        .select("doc_id", "item_id", "item_windows", "shared_windows", "coverage", "slot_consistency")
    )


def _windows(texts: DataFrame, key: list[str], tokens: str, size: int) -> DataFrame:
    """Place, hash and slots of each window that has other words than slots."""
    return (
        texts.select(*key, tokens, F.posexplode(_window_hashes(F.col(tokens), size)).alias("at", "hash"))
        .select(*key, "at", "hash", F.slice(tokens, F.col("at") + 1, F.lit(size)).alias("words"))
        .where(F.exists("words", lambda w: w >= "\u0004"))
        .select(*key, "at", "hash", F.filter("words", lambda w: w < "\u0004").alias("slots"))
    )


def _agreeing_stretches(docs: DataFrame, places: DataFrame, shared: DataFrame, window: int, min_consistency: float) -> DataFrame:
    """Unbroken stretches of the ``shared`` pairs whose slots agree: doc_id, item_id, hashes and slot_consistency.

    Stretches at the same distance from their places in the item are one copy of it. A stretch agrees if all its
    slots have the item's values, or if enough of the copy's slot values stand for one value each.
    """
    copy = ["doc_id", "item_id", "item_text", "shift"]
    leaked = docs.join(few_ids(shared.select("doc_id")), "doc_id", "left_semi").select(
        "doc_id", template_words(F.col("text")).alias("tokens")
    )
    matches = (
        _windows(leaked, ["doc_id"], "tokens", window)
        .join(places, "hash")
        .join(shared, ["doc_id", "item_id"], "left_semi")
        .withColumn("shift", F.col("at") - F.col("item_at"))
    )
    # windows no further apart than their size leave no word between them
    order = Window.partitionBy(*copy).orderBy("item_at")
    matches = matches.withColumn("gap", (F.col("item_at") - F.lag("item_at").over(order) > window).cast("int"))
    stretches = stored(
        matches.withColumn("stretch", F.coalesce(F.sum("gap").over(order), F.lit(0)))
        .groupBy(*copy, "stretch")
        .agg(
            F.collect_set("hash").alias("hashes"),
            F.every(F.col("item_slots") == F.col("slots")).alias("same"),
            F.flatten(F.collect_list(F.arrays_zip("item_slots", "slots"))).alias("slots"),
        ),
        "stretches",
    )
    pairs = stretches.select(*copy, F.explode("slots").alias("slot")).groupBy(*copy, "slot.item_slots", "slot.slots").count()
    values = pairs.groupBy(*copy, "item_slots").agg(F.max("count").alias("usual"), F.sum("count").alias("all"))
    consistency = values.groupBy(*copy).agg((F.sum("usual") / F.sum("all")).alias("consistency"))
    return (
        stretches.join(consistency, copy, "left")
        .withColumn("slot_consistency", F.when(F.col("same"), 1.0).otherwise(F.col("consistency")))
        .where(F.col("slot_consistency") >= min_consistency)
        .select("doc_id", "item_id", "hashes", "slot_consistency")
    )


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark passage."""
    leaking = few_ids(find_benchmark_leaks(docs, benchmark).select("doc_id"))
    return docs.join(leaking, "doc_id", "left_anti").select(*docs.columns)
