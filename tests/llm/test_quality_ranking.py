"""Quality scores: accuracy on labels kept from training, and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from ledgerline.llm.quality_ranking import features, score_quality


def test_held_out_documents_are_ranked_and_parted(spark, small_folder):
    folder = small_folder.replace("sf0.001", "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumnRenamed("source", "score")
    rows = [r for r in score_quality(docs, labels).join(labels, "doc_id").collect() if r.held_out]
    good = np.array([r.score for r in rows if r.quality == 1])
    bad = np.array([r.score for r in rows if r.quality == 0])
    assert len(good) > 50 and len(bad) > 5
    assert (good[:, None] > bad).mean() > 0.98
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.97
    assert all((r.score >= 0.5) == r.predicted for r in rows)


def test_odd_rows_get_a_score(spark):
    pick = random.Random(8)
    prose = lambda: " ".join("".join(pick.choice("aeinrst") for _ in range(pick.randint(2, 8))) for _ in range(80))
    rows = [(i, prose() if i % 4 else prose().upper().replace(" ", "## ")) for i in range(200)]
    rows += [(200, None), (201, ""), (202, " \n"), (203, "word " * 200_000), (None, prose()), (1, rows[1][1])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, good string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)], "doc_id long, quality int")
    got = score_quality(docs, labels).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    assert all(r.predicted == int(r.doc_id % 4 > 0) for r in got if r.doc_id is not None and r.doc_id < 200)
    assert len({r.score for r in got if r.doc_id == 1}) == 1
    assert {r.score for r in score_quality(docs, labels.where("quality = 1")).collect()} == {0.5}
    assert score_quality(docs.limit(0), labels).collect() == []


def test_features_do_not_depend_on_neighbours():
    texts = ["a a b", None, "É!", "", "x" * 50, "a a b"]
    together = features(pa.array(texts))
    assert np.allclose(together, np.concatenate([features(pa.array([t], pa.string())) for t in texts]))
    assert np.isclose(together[0, -4], 2 / 3)
