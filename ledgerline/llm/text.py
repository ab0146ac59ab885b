"""Column expressions over texts that the native operators share: words, bound values and match positions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\x0c\r"
SPANS = "array<struct<start:int,end:int,text:string>>"
GROUP = 64  # matches placed together


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The runs of characters between blanks, tabs and line breaks; an empty array for null or blank texts."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE_CHARS))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, SPACE))


def row_key(*columns: str) -> Column:
    """What tells a document from others: its doc_id, or a digest of each of ``columns`` where that is null."""
    return F.struct("doc_id", *[F.when(F.col("doc_id").isNull(), F.sha2(c, 256)).alias(f"{c}_digest") for c in columns])


def find_spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` as (start, end, text), in code points, end exclusive.

    A match starts where the gaps and matches before it end, so lengths alone give every position. Appending to an
    array copies it: matches are therefore placed within groups of ``GROUP``, and the groups are then shifted by what
    lies before them, which keeps texts with hundreds of thousands of matches affordable.
    """
    pairs = F.zip_with(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        F.split(text, pattern, -1),
        lambda hit, gap: F.struct(hit.alias("hit"), F.length(gap).alias("gap")),
    )
    span = lambda start, end, hit: F.struct(start.alias("start"), end.alias("end"), hit.alias("text"))

    def place(done: Column, pair: Column) -> Column:
        start = done["at"] + pair["gap"]
        end = start + F.length(pair["hit"])
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span(start, end, pair["hit"]))).alias("spans"))

    def placed_groups(pairs: Column) -> Column:
        nothing = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
        firsts = F.sequence(F.lit(1), F.greatest(F.size(pairs), F.lit(1)), F.lit(GROUP))
        return F.transform(firsts, lambda first: F.aggregate(F.slice(pairs, first, GROUP), nothing, place))

    def shifted(groups: Column) -> Column:
        offsets = F.aggregate(
            groups, F.array(F.lit(0)), lambda done, g: F.concat(done, F.array(F.element_at(done, -1) + g["at"]))
        )
        shift = lambda g, by: F.transform(g["spans"], lambda s: span(s["start"] + by, s["end"] + by, s["text"]))
        return F.flatten(F.zip_with(groups, F.slice(offsets, 1, F.size(groups)), shift))

    matches = F.filter(pairs, lambda p: p["hit"].isNotNull())
    found = bind(bind(matches, placed_groups), shifted)
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(SPANS))


def labelled(spans: Column, kind: str, rank: int) -> Column:
    """Spans as (start, rank, end, kind), which sort by start and then by kind."""
    return F.transform(
        spans,
        lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")),
    )


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span in the given order, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def overlaps_any(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))
