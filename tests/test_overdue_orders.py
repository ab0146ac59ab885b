"""Alerts for orders that stay pending: raised by the clock, withdrawn by late records, the same after any stop."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F
from sql_compare import compare, duckdb_connection

from ledgerline.plans.duckdb_sql import STREAM_OVERDUE_ORDERS
from ledgerline.session import new_run_folder
from ledgerline.sources.tables import RawTables
from ledgerline.streaming import feed, overdue


@pytest.fixture()
def folder(spark):
    return new_run_folder(spark, f"test-{uuid.uuid4().hex[:6]}")


def day(n, hour=0):
    return dt.datetime(2025, 3, 1) + dt.timedelta(days=n, hours=hour)


def batch(spark, *records):
    """Made-up change records: seq_no, order_id, status, updated_at, emitted_at."""
    return spark.createDataFrame(
        list(records), "seq_no bigint, order_id bigint, status string, updated_at timestamp_ntz, emitted_at timestamp_ntz"
    )


def alerts(spark, path):
    return sorted(tuple(r) for r in overdue.read_overdue_orders(spark, path).collect())


def test_alerts_follow_the_clock_and_late_records(spark, folder):
    def apply(batch_id, *records):
        overdue.apply_overdue_batch(batch(spark, *records), batch_id, folder)

    apply(0, (1, 10, "pending", day(0), day(0)), (2, 20, " Pending", day(1), day(1)))
    assert alerts(spark, folder) == []
    apply(1, (3, 30, "completed", day(7), day(7)))  # exactly seven days are not too long
    assert alerts(spark, folder) == []
    apply(2, (4, 30, "returned", day(7, 1), day(7, 1)))  # another order's record moves the clock
    assert alerts(spark, folder) == [(10, day(0), None, None)]
    apply(3, (5, 20, "completed", day(9), day(9)))
    assert alerts(spark, folder) == [(10, day(0), None, None), (20, day(1), day(9), "completed")]
    late = (6, 10, "cancelled", day(2), day(9, 1))
    for _ in range(2):  # the second time as after a stop
        apply(4, late, late)
        assert alerts(spark, folder) == [(20, day(1), day(9), "completed")]
    changes = overdue.alert_changes(spark, folder).where("order_id = 10").orderBy("batch_id")
    assert [(r["batch_id"], r["action"]) for r in changes.collect()] == [(2, "raised"), (4, "withdrawn")]


def test_an_empty_batch_changes_nothing(spark, folder):
    overdue.apply_overdue_batch(batch(spark), 0, folder)
    assert alerts(spark, folder) == []
    overdue.apply_overdue_batch(batch(spark, (1, 1, "pending", day(0), day(8))), 1, folder)
    overdue.apply_overdue_batch(batch(spark), 2, folder)
    assert alerts(spark, folder) == [(1, day(0), None, None)]


def test_stream_of_shuffled_records_matches_sql(spark, odd_folder, folder):
    records = RawTables(spark, odd_folder).order_updates
    for part in range(3):
        records.where(F.abs(F.hash("seq_no", "order_id")) % 3 == part).write.mode("append").parquet(f"{folder}/landing")
        stream = feed.feed_stream(spark, f"{folder}/landing")
        overdue.start_overdue_alerts(stream, f"{folder}/alerts", f"{folder}/checkpoint").awaitTermination()
    result = overdue.read_overdue_orders(spark, f"{folder}/alerts")
    assert result.count() > 0
    assert compare(result, duckdb_connection(odd_folder), STREAM_OVERDUE_ORDERS) == []
