"""Periodic runs against a search that compares all words at every distance. All texts are made up for the tests."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np

from ledgerline.llm.periodic_runs import collapse_runs, find_runs, runs_report


def plain_runs(words) -> list[tuple[int, int, int]]:
    found = {}
    for q in range(1, len(words) // 4 + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end + q - at >= max(6, 4 * q):
                found.setdefault((at, end + q - at), q)
            at = end + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def periodic_words(seed: int) -> list[int]:
    pick = random.Random(seed)
    words: list[int] = []
    for _ in range(pick.randint(1, 6)):
        words += [pick.randint(0, pick.choice((1, 3, 50))) for _ in range(pick.randint(0, 30))]
        unit = [pick.randint(0, pick.choice((1, 4, 1000))) for _ in range(pick.randint(1, 70))]
        words += (unit * 9)[: int(len(unit) * pick.uniform(1, 8))]
    return words


def test_runs_equal_plain_search():
    for seed in range(120):
        words = periodic_words(seed)
        assert [tuple(r) for r in find_runs(np.array(words, np.int64), len(words))] == plain_runs(words), seed


def test_documents_are_searched_apart(spark):
    texts = [" ".join(f"w{w}" for w in periodic_words(seed)) for seed in range(60)]
    texts += [None, "", " \t\n", "a a a a a a", " a a a a a ", "a a", "a  a\ta\na\x0ba\ra b"]
    rows = [(i, t, "x") for i, t in enumerate([*texts, *texts[:3]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    got = {r.doc_id: r for r in collapse_runs(docs).collect()}
    report = {r.doc_id: r for r in runs_report(docs).collect()}
    for i, text, _ in rows:
        words = (text or "").encode().split()
        runs = plain_runs(words)
        assert [tuple(r) for r in got[i].runs] == runs
        gone = {k for s, n, q in runs for k in range(s + q, s + n)}
        assert got[i].collapsed == b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        assert (got[i].n_words, report[i].n_runs) == (len(words), len(runs))
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None, None, None))
        assert (report[i].start, report[i].length, report[i].period) == best
        assert report[i].exponent_milli == (1000 * best[1] // best[2] if runs else None)


def test_very_long_text_and_empty_table(spark):
    words = [*range(200_000), *([*range(30_000)] * 5)]
    rows = [(1, " ".join(map(str, words))), (None, "b " * 300_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert [tuple(r) for r in got[1].runs] == [(200_000, 150_000, 30_000)]
    assert got[None].collapsed == "b"
    assert collapse_runs(docs.limit(0)).collect() == []
