"""Positions of matches in whole texts, very long ones included, and tables with columns of any name."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from ledgerline.llm.personal_data import redact_documents
from ledgerline.llm.secret_scan import ASSIGNED, secrets_report
from ledgerline.llm.source_mix import mixed_documents
from ledgerline.llm.text import GROUP, find_spans

# made up for the tests
TEXTS = [
    None, "", "7", "no digits", "7 8", " 12é34\U0001f600 5\n", "9 " * (GROUP - 1), "9 " * GROUP, "9 " * (GROUP + 1), "x" + " 10é" * (3 * GROUP),
]


def test_spans_equal_a_plain_search(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    found = docs.select("doc_id", find_spans(F.coalesce("text", F.lit("")), "[0-9]+").alias("spans")).collect()
    for row in found:
        expected = [(m.start(), m.end(), m.group()) for m in re.finditer("[0-9]+", TEXTS[row["doc_id"]] or "")]
        assert [tuple(s) for s in row["spans"]] == expected


def test_a_million_characters_of_numbers_hide_no_secret(spark):
    text = " ".join(f"{i * 7919 % 100_000:05d}" for i in range(170_000)) + " password = made-up-secret-1"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    spans = docs.select(find_spans(F.col("text"), "[0-9]+").alias("spans")).select(F.size("spans"), F.element_at("spans", -1)["end"]).first()
    assert tuple(spans) == (170_001, len(text))
    report = secrets_report(docs).first()
    start = re.search(ASSIGNED, text).start()
    assert report["n_assign"] == 1 and report["spans"] == f"assign:{start}:{len(text)}"


def test_columns_of_any_name_survive_redaction_and_mixing(spark):
    names = ["key", "spans", "doc", "copies", "_id", "_spans", "_copies", "mix_copy"]
    rows = [(i, f"write to user{i}@mail.example now", "a", *[f"{n}{i}" for n in names]) for i in (1, 2)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    clean = redact_documents(docs)
    assert clean.columns == docs.columns
    expected = Counter((r[0], "write to [email] now", *r[2:]) for r in rows)
    assert Counter(tuple(r) for r in clean.collect()) == expected
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns  # the new copy number takes the last place, as the old one had
    assert {tuple(r[:-1]) for r in mixed.collect()} <= {r[:-1] for r in rows}
    assert {r["mix_copy"] for r in mixed.collect()} <= {1, 2}
