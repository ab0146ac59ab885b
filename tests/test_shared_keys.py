"""Cleaning compares only rows that share their key."""

import re

import pytest

from ledgerline.operators import dedupe
from ledgerline.operators.checks import column_tests

# made up for the test: order 2 twice alike, order 3 in two versions, two rows without an order
ROWS = [(1, "a"), (2, "b"), (2, "b"), (3, "c"), (3, "d"), (4, None), (None, "e"), (None, "f")]


@pytest.fixture
def table(spark, tmp_path):
    spark.createDataFrame(ROWS, "id bigint, status string").write.parquet(f"{tmp_path}/t")
    return spark.read.parquet(f"{tmp_path}/t")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("broadcast", [1_000_000, 0])
def test_every_row_is_kept_or_removed_with_its_reason(table, monkeypatch, broadcast):
    monkeypatch.setattr(dedupe, "BROADCAST_KEYS", broadcast)
    kept, lost = dedupe.split_winners(table, "id", ["status"])
    assert _rows(kept) == sorted([(1, "a"), (2, "b"), (3, "d"), (4, None), (None, "f")], key=str)
    assert _rows(lost) == sorted([(2, "b", "exact_repeat"), (3, "c", "superseded"), (None, "e", "superseded")], key=str)

    passing, quarantined = dedupe.validate_keyed_rows(table, "id", ["status"])
    assert _rows(passing) == [(1, "a"), (2, "b")]
    conflict = "conflicting_rows_for_id"
    assert _rows(quarantined) == sorted(
        [(2, "b", "exact_repeat"), (3, "c", conflict), (3, "d", conflict), (4, None, "null_status"), (None, "e", conflict), (None, "f", conflict)], key=str
    )


def test_rows_alone_with_their_key_come_straight_from_the_table(table):
    for kept in (dedupe.split_winners(table, "id", ["status"])[0], dedupe.validate_keyed_rows(table, "id", ["status"])[0]):
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert "FileScan parquet" in plan and "Exchange hashpartitioning" not in plan


def test_choosing_a_winner_carries_each_column_once(table):
    plan = dedupe.winners(table, "id", ["status"])._jdf.queryExecution().optimizedPlan().toString()
    carried = re.search(r"max\((?:named_)?struct\((.*?)\)", plan).group(1)
    assert carried.count("status#") == 1 and "id#" not in carried


def test_unique_test_deals_values_to_tasks_by_number_of_rows(table, monkeypatch):
    monkeypatch.setattr(dedupe, "KEYS_PER_TASK", 1)
    tests = column_tests(table, "t", not_null=["id"], unique=["id"])
    assert {(r.test_name, r.failures) for r in tests.collect()} == {("not_null", 2), ("unique", 2)}
    assert re.search(r"hashpartitioning\(key_value#\d+L, 9\)", tests._jdf.queryExecution().executedPlan().toString())
