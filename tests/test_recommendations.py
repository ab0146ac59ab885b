"""Recommendations on made-up shops with known tastes, and comparison of table versions."""

from __future__ import annotations

import random
from ledgerline.plans.comparison import compare_versions
from ledgerline.sources.sinks import read_table


def test_modified_rows_are_stored_for_review(spark, tmp_path):
    schema = "order_id long, a string, b int"
    old = spark.createDataFrame([(1, "x", 1), (2, None, 2), (3, "y", 3), (4, "z", None), (5, "r", 1), (5, "r", 1)], schema)
    new = spark.createDataFrame([(1, "x", 1), (2, None, 9), (4, "Z", 5), (5, "r", 1), (6, "n", 0)], schema)
    got = {(r.row_status, r.column_name): r.n_orders for r in compare_versions(old, new, "order_id", str(tmp_path / "review")).collect()}
    assert got == {
        ("identical", None): 1, ("modified", None): 2, ("removed", None): 1, ("added", None): 1, ("repeated", None): 1,
        ("modified", "a"): 1, ("modified", "b"): 2,
    }
    review = {r.order_id: r for r in read_table(spark, str(tmp_path / "review")).collect()}
    assert set(review) == {2, 4} and (review[2].old.b, review[2].new.b) == (2, 9)
