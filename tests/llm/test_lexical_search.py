"""Ranked search against a direct evaluation of the score. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from ledgerline.llm import lexical_search
from ledgerline.llm.lexical_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in TERM.findall(text or "")]


def plain_ranking(docs, items, top):
    bags = [(i, Counter(terms(t))) for i, t in docs]
    n_docs = sum(bool(b) for _, b in bags)
    total = sum(sum(b.values()) for _, b in bags)
    df = Counter(w for _, b in bags for w in b)
    out = []
    for item_id, text in items:
        scored = []
        for doc_id, bag in bags:
            n = sum(bag.values())
            m = 50 + 50 * n * n_docs // total if n else 0
            score = 0
            for w in {*terms(text)} & bag.keys():
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1)))
                score += weight * (10**9 * bag[w] // (1000 * bag[w] + 20 * m))
            if score > 0:
                scored.append((-score, doc_id))
        out += [(item_id, k + 1, d, -s) for k, (s, d) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.fixture(scope="module")
def tables():
    pick = random.Random(3)
    vocabulary = ["The", "the", "Éa", "éa", "x9", "9", "ß", "İ", *(f"w{int(k**1.5)}" for k in range(60))]
    text = lambda n: "".join(pick.choice(vocabulary) + pick.choice([" ", "-", "_", "\n", "\x7f", "'"]) for _ in range(n))
    docs = [(i, text(pick.choice((0, 1, 3, 40, 300)))) for i in range(700)]
    docs += [(1000 + i, docs[5 + i % 3][1]) for i in range(90)] + [(2000, None), (2001, ""), (2002, "?! -"), (2003, "the " * 50_000)]
    pick.shuffle(docs)
    return docs, [(i, text(pick.choice((1, 5, 30)))) for i in range(20)] + [(20, None), (21, "unheard"), (22, "")]


def search(spark, docs, items, top):
    docs = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int").repartition(5)
    items = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, rank int")
    return sorted(tuple(r) for r in rank_documents(docs, items, top).collect())


def test_ranking_equals_direct_evaluation(spark, tables):
    assert search(spark, *tables, 50) == plain_ranking(*tables, 50)


def test_small_tiles_and_several_passes_change_nothing(spark, tables, monkeypatch):
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", 9)
    docs, items = tables
    assert search(spark, docs, items, 7) == plain_ranking(docs, items, 7)


def test_scores_stay_exact_beyond_one_vocabulary_tile():
    docs = [(1, " ".join(f"t{k}" for k in range(9000))), (2, "t1"), (3, "other")]
    import pyarrow as pa

    places = {f"t{k}".encode(): k for k in range(9000)}
    weights = lexical_search.np.full(9000, 30_000)
    run = lexical_search._score(places, [lexical_search.np.arange(9000)], weights, 3, 9002, 5)
    batch = pa.RecordBatch.from_arrays([pa.array([d for d, _ in docs]), pa.array([t for _, t in docs])], ["doc_id", "text"])
    rows = next(run([batch])).to_pylist()
    norm = lambda n: 50 + 50 * n * 3 // 9002
    expected = [(1, 9000 * 30_000 * (10**9 // (1000 + 20 * norm(9000)))), (2, 30_000 * (10**9 // (1000 + 20 * norm(1))))]
    assert [(r["doc_id"], r["score"]) for r in rows] == sorted(expected, key=lambda r: -r[1])


def test_empty_tables_repeated_rows_and_missing_ids(spark):
    assert search(spark, [], [(1, "a")], 5) == []
    assert search(spark, [(1, "a")], [], 5) == []
    docs = [(None, "a b"), (4, "a b"), (4, "a b"), (5, "c"), (6, "c"), (7, "c"), (8, "c")]
    got = search(spark, docs, [(1, "a"), (1, "a")], 5)
    assert sorted((r[1], r[2]) for r in got if r[2]) == [(1, 4), (1, 4), (2, 4), (2, 4)]
    assert [r[1] for r in got if r[2] is None] == [3, 3]
