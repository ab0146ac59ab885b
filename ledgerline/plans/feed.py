"""Keeping the stored orders table current from the order change feed.

A merge never rewrites the stored table: it appends the change records that
beat what is stored, and readers take each order's winning row. Which row wins
is decided by one associative rule (``max`` over a precedence struct), so
merging batch by batch, in any order, or re-running a merge after a stop gives
the same table as one merge of everything. ``compact_orders_table`` folds the
appended rows into the table; run it between merges, say nightly.

The table is stored in the order of ``order_id``, so that Parquet's page statistics
let a merge read little more than the pages that hold the orders of its batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.dedupe import split_shared, winners
from ledgerline.sources.sinks import append_rows, read_table, write_table
from ledgerline.schemas import RAW_SCHEMAS

ORDER_COLUMNS = [f.name for f in RAW_SCHEMAS["raw_orders"].fields]
# Precedence of candidate rows for one order: latest change; on a tie a feed
# record beats a nightly row and a later record an earlier one; among nightly
# rows the greater status, then customer, then placement time.
MERGE_PRECEDENCE = ("updated_at", "_src", "_seq_no", "status", "customer_id", "created_at")
STORED_COLUMNS = [*ORDER_COLUMNS, "_src", "_seq_no"]
NIGHTLY, FEED = 0, 1
ID_CELLS = 256  # parts of a batch's id span that are read or skipped


def nightly_candidates(raw_orders: DataFrame, *others: Column) -> DataFrame:
    return raw_orders.select(*ORDER_COLUMNS, F.lit(NIGHTLY).alias("_src"), F.lit(None).cast("bigint").alias("_seq_no"), *others)


def feed_candidates(order_updates: DataFrame, *others: Column) -> DataFrame:
    return order_updates.select(*ORDER_COLUMNS, F.lit(FEED).alias("_src"), F.col("seq_no").alias("_seq_no"), *others)


def merge_winners(candidates: DataFrame) -> DataFrame:
    """One row per order_id: the winning candidate, with its source and sequence number."""
    return winners(candidates, "order_id", MERGE_PRECEDENCE, STORED_COLUMNS)


def latest_feed_records(order_updates: DataFrame) -> DataFrame:
    """Each order's latest feed record: greatest updated_at (NULL lowest), then greatest seq_no."""
    return winners(order_updates, "order_id", ("updated_at", "seq_no"), ORDER_COLUMNS)


def _by_order(df: DataFrame) -> DataFrame:
    return df.repartitionByRange("order_id").sortWithinPartitions("order_id")


def create_orders_table(raw_orders: DataFrame, path: str) -> None:
    """Store the nightly orders, one row per order, as the table that merges append to."""
    alone, shared = split_shared(nightly_candidates(raw_orders), "order_id")
    write_table(_by_order(alone.select(*STORED_COLUMNS).unionByName(merge_winners(shared))), path)


def near_ids(ids: DataFrame, key: str = "order_id") -> Column:
    """Whether ``key`` lies in a range that holds some of ``ids``: a filter that Parquet checks by statistics.

    The span of the ids is cut into cells, and neighbouring cells in use are joined to ranges.
    """
    low, high = ids.agg(F.min(key), F.max(key)).first()
    if low is None:
        return F.lit(False)
    width = (high - low) // ID_CELLS + 1
    cells = sorted(r[0] for r in ids.select(F.expr(f"({key} - {low}L) div {width}L")).distinct().collect() if r[0] is not None)
    ranges: list[list[int]] = []
    for cell in cells:
        if ranges and ranges[-1][1] == cell - 1:
            ranges[-1][1] = cell
        else:
            ranges.append([cell, cell])
    return reduce(Column.__or__, [F.col(key).between(low + first * width, low + (last + 1) * width - 1) for first, last in ranges])


def stored_rows_of(spark: SparkSession, path: str, order_updates: DataFrame) -> DataFrame:
    """The stored rows of the orders that ``order_updates`` mentions."""
    ids = order_updates.select("order_id").distinct()
    return read_table(spark, path).where(near_ids(ids)).join(ids, "order_id", "left_semi").select(*STORED_COLUMNS)


def merged_rows(stored: DataFrame, order_updates: DataFrame) -> DataFrame:
    """The winning row of each order among its ``stored`` rows and change records; ``_stored`` tells which it is."""
    stored = stored.withColumn("_stored", F.lit(True))
    incoming = feed_candidates(order_updates).withColumn("_stored", F.lit(False))
    # the precedence covers every column, so a record that is stored already ties and loses
    return winners(stored.unionByName(incoming), "order_id", (*MERGE_PRECEDENCE, "_stored"), [*STORED_COLUMNS, "_stored"])


def merge_feed(spark: SparkSession, path: str, order_updates: DataFrame, best: DataFrame | None = None) -> None:
    """Append the change records that beat the stored row of their order; existing files stay as they are.

    ``best`` are their ``merged_rows``, where they are computed already.
    """
    if best is None:
        best = merged_rows(stored_rows_of(spark, path, order_updates), order_updates)
    append_rows(best.where(~F.col("_stored")).select(*STORED_COLUMNS).sortWithinPartitions("order_id"), path)


def compact_orders_table(spark: SparkSession, path: str) -> None:
    """Rewrite the table with one row per order; its content as read stays the same."""
    write_table(_by_order(merge_winners(read_table(spark, path))), path)


def read_orders_table(spark: SparkSession, path: str) -> DataFrame:
    """The current row of every order."""
    return merge_winners(read_table(spark, path)).select(*ORDER_COLUMNS)


def new_orders_from_feed(raw_orders: DataFrame, order_updates: DataFrame) -> DataFrame:
    """Latest feed record of each order that the nightly table does not have."""
    known = raw_orders.select(F.col("order_id").alias("_known"))
    latest = latest_feed_records(order_updates)
    return latest.join(known, F.col("order_id") == F.col("_known"), "left_anti")


def append_new_orders(spark: SparkSession, orders_path: str, order_updates: DataFrame) -> int:
    """Append to the stored raw orders the feed orders it lacks; existing files stay.

    Safe to re-run: orders already present (from an earlier run too) are not
    appended again. The new rows are checkpointed before the append, so the
    table being extended is never read and written by the same job.
    """
    stored = read_table(spark, orders_path, RAW_SCHEMAS["raw_orders"])
    new = new_orders_from_feed(stored, order_updates).checkpoint(eager=True)
    n = new.count()
    if n:
        append_rows(new, orders_path)
    return n
