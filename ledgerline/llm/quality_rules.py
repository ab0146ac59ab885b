"""Quality rules: length and repetition rules, then distance from the usual make-up of a language.

Each document has three histograms: characters by class, marks (punctuation and digits against other symbols),
and words by common function word. The references are the mean shares over all documents of each language, so one long document weighs no more than a short one.
A document passes if each histogram's Jensen-Shannon distance to its reference stays under its limit: that of its own language for characters and marks,
as scripts differ, and the nearest one for common words. Short texts scatter widely, so each test applies only from a minimum length on. Languages of few
documents have no reference, and only the length and repetition rules apply to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored
from ledgerline.llm.text import SPACE_CHARS, bind, words

# frequent function words of English, German, French and Spanish
COMMON_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for",
    "der", "die", "und", "zu", "den", "mit", "von", "ist",
    "le", "la", "les", "et", "des", "un", "du", "que",
    "de", "el", "los", "en", "y", "las", "del", "por",
)
# each class is counted in what the classes before it leave of the text
CHARACTER_CLASSES = (r"\p{Ll}+", r"[\x20\x09-\x0D]+", r"\p{L}+", r"[.,;:!?'\"()-]+", r"\p{N}+")


def _class_counts(text: Column) -> Column:
    """Characters of each class, and last those of none."""
    counts, rest = [], text
    for pattern in CHARACTER_CLASSES:
        left = F.regexp_replace(rest, pattern, "")
        counts.append((F.length(rest) - F.length(left)).cast("double"))
        rest = left
    return F.array(*counts, F.length(rest).cast("double"))


def _word_counts(tokens: Column) -> Column:
    """How often each common word occurs."""
    common = F.array(*[F.lit(w) for w in COMMON_WORDS])
    return bind(
        F.filter(tokens, lambda w: w.isin(*COMMON_WORDS)),
        lambda found: F.transform(common, lambda c: F.size(F.filter(found, lambda w: w == c)).cast("double")),
    )


def repeated_window_words(tokens: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text, first occurrences included.

    Windows are compared by 64-bit hash. Sorted by hash, repeated windows are neighbours; back in text order,
    each covers the words up to the next repeated window, three at most.
    """

    def covered(starts: Column) -> Column:
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("upto"), F.lit(0).cast("long").alias("n")),
            lambda a, i: F.struct((i + 3).alias("upto"), (a["n"] + i + 3 - F.greatest(i, a["upto"])).alias("n")),
            lambda a: a["n"],
        )

    def repeated(windows: Column) -> Column:
        same = lambda w, other: F.coalesce(F.get(windows, other)["hash"] == w["hash"], F.lit(False))
        kept = F.filter(windows, lambda w, i: same(w, i - 1) | same(w, i + 1))
        return covered(F.array_sort(F.transform(kept, lambda w: w["at"])))

    def windows(t: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(t) - 3),
            lambda i: F.struct(F.xxhash64(F.get(t, i), F.get(t, i + 1), F.get(t, i + 2)).alias("hash"), i.alias("at")),
        )

    return F.when(F.size(tokens) < 4, F.lit(0).cast("long")).otherwise(
        bind(F.sort_array(windows(tokens)), repeated)
    )


def document_measures(docs: DataFrame) -> DataFrame:
    """Counts and histograms of each row's text (doc_id, text, lang); a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE_CHARS)) != "")
    return docs.select("doc_id", "lang", text.alias("text"), words(text).alias("tokens")).select(
        "doc_id",
        "lang",
        F.size("tokens").cast("long").alias("n_words"),
        F.length(F.array_join("tokens", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("tokens")).alias("n_repeat_words"),
        _class_counts(F.col("text")).alias("classes"),
        _word_counts(F.transform("tokens", F.lower)).alias("common"),
    )


def _distance(counts: Column, shares: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) between a histogram and a reference distribution."""

    def information(pairs: Column) -> Column:
        part = lambda p, m: F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)
        return F.aggregate(
            pairs,
            F.lit(0.0),
            lambda s, x: s + (part(x["p"], (x["p"] + x["q"]) / 2) + part(x["q"], (x["p"] + x["q"]) / 2)) / 2,
        )

    total = F.aggregate(counts, F.lit(0.0), lambda s, x: s + x)
    return bind(
        total,
        lambda n: F.when(n == 0, 1.0).otherwise(
            F.sqrt(F.greatest(information(F.zip_with(counts, shares, lambda p, q: F.struct((p / n).alias("p"), q.alias("q")))), F.lit(0.0)))
        ),
    )


def _marks(classes: Column) -> Column:
    """Of the characters that are neither letters nor blanks, those usual in prose and the others."""
    return F.array(F.get(classes, F.lit(3)) + F.get(classes, F.lit(4)), F.get(classes, F.lit(5)))


def _references(measures: DataFrame, least_documents: int) -> dict[str, dict[str, Column]]:
    """By language, each histogram's mean shares over all its documents."""

    def means(name: str, n: int) -> Column:
        total = F.aggregate(name, F.lit(0.0), lambda s, x: s + x)
        return F.array(*[F.coalesce(F.avg(F.get(name, F.lit(i)) / F.nullif(total, F.lit(0.0))), F.lit(0.0)) for i in range(n)]).alias(name)

    rows = (
        measures.where(F.col("lang").isNotNull())
        .groupBy("lang")
        .agg(F.count("*").alias("n"), means("classes", len(CHARACTER_CLASSES) + 1), means("marks", 2), means("common", len(COMMON_WORDS)))
        .where(F.col("n") >= least_documents)
        .orderBy("lang")
        .collect()
    )
    return {r["lang"]: {name: F.array(*[F.lit(x) for x in r[name]]) for name in ("classes", "marks", "common")} for r in rows}


def apply_quality_rules(
    docs: DataFrame,
    limits: tuple[float, float, float] = (0.25, 0.35, 0.6),
    least: tuple[int, int, int] = (200, 20, 40),
    least_documents: int = 10,
) -> DataFrame:
    """Counts, base rule and verdict for each row of ``docs`` (doc_id, text, lang).

    ``base_failed``: fewer than 50 words, or more than half of them in repeated three-word windows. ``kept`` is
    false for these and for texts far from the reference. ``limits`` bound the distances of characters, marks and
    common words; each counts only in texts with at least as many of them as ``least`` says. Null texts count as
    empty and fail. Where ``lang`` is null or has fewer than ``least_documents`` rows, only the base rule counts
    and the distances are 0.
    """
    measures = stored(document_measures(docs).withColumn("marks", _marks(F.col("classes"))), "quality")
    references = _references(measures, least_documents)
    names = ("classes", "marks", "common")

    def distance(name: str, enough: int) -> Column:
        total = F.aggregate(name, F.lit(0.0), lambda s, x: s + x)
        if not references:
            return F.lit(0.0).alias(f"{name}_distance")
        if name == "common":
            far = F.array_min(F.transform(F.array(*[r[name] for r in references.values()]), lambda r: _distance(F.col(name), r)))
        else:
            far = _distance(F.col(name), F.create_map(*[x for lang, r in references.items() for x in (F.lit(lang), r[name])])[F.col("lang")])
        return F.when((total >= enough) & F.col("lang").isin(*references), far).otherwise(0.0).alias(f"{name}_distance")

    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    distances = [distance(name, enough) for name, enough in zip(names, least, strict=True)]
    scored = measures.select("doc_id", *counts, base_failed.alias("base_failed"), *distances)
    kept = ~F.col("base_failed")
    for name, limit in zip(names, limits, strict=True):
        kept = kept & (F.col(f"{name}_distance") <= limit)
    return scored.select("doc_id", *counts, "base_failed", kept.alias("kept"), *[f"{n}_distance" for n in names])
