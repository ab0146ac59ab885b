"""Sinks round-trip exactly, merges are order-independent, streams end where batch jobs do."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections import Counter

import pytest
from conftest import data_dir
from pyspark.sql import functions as F
from sql_compare import compare, duckdb_connection

from ledgerline.plans import feed, incremental, storage
from ledgerline.plans.duckdb_sql import STREAM_REVENUE_BY_REGION_MONTH
from ledgerline.plans.models import ShopModels
from ledgerline.schemas import RAW_SCHEMAS
from ledgerline.session import new_run_folder
from ledgerline.sources.csv import load_csv
from ledgerline.sources import versions
from ledgerline.sources.sinks import delete_rows, read_snapshot, read_table, write_snapshot
from ledgerline.sources.tables import RawTables
from ledgerline.streaming import feed as streams


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture()
def folder(spark):
    return new_run_folder(spark, f"test-{uuid.uuid4().hex[:6]}")


def test_partitioned_orders_round_trip_and_prune(spark, small_folder, folder):
    orders = ShopModels(RawTables(spark, small_folder)).fct_orders
    storage.write_orders_partitioned(orders, f"{folder}/o")
    assert rows(storage.read_orders_partitioned(spark, f"{folder}/o")) == rows(orders)
    scan = storage.scan_orders_partitions(spark, f"{folder}/o", "EMEA", dt.date(2025, 1, 1), dt.date(2025, 4, 1))
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "geography" in plan and storage.MONTH_PARTITION in plan
    expected = orders.where(
        (F.col("geography") == "EMEA")
        & (F.col("order_date") >= F.lit(dt.date(2025, 1, 1)).cast("timestamp_ntz"))
        & (F.col("order_date") < F.lit(dt.date(2025, 4, 1)).cast("timestamp_ntz"))
    )
    assert rows(scan) == rows(expected)


def test_snapshots_replace_only_their_date(spark, folder):
    schema = "snapshot_date date, customer_id bigint, v int"
    base = spark.createDataFrame([(1, 1), (2, 1)], "customer_id bigint, v int")
    from pyspark.sql.types import StructType

    struct = StructType.fromJson(spark.createDataFrame([], schema).schema.jsonValue())
    write_snapshot(base, f"{folder}/s", "2026-01-31")
    write_snapshot(base.withColumn("v", F.lit(2)), f"{folder}/s", "2026-02-28")
    write_snapshot(base.withColumn("v", F.lit(3)), f"{folder}/s", "2026-01-31")
    got = read_snapshot(spark, f"{folder}/s", dt.datetime(2026, 2, 10, 12), struct).collect()
    assert {(r.snapshot_date, r.v) for r in got} == {(dt.date(2026, 1, 31), 3)}
    assert {r.v for r in read_snapshot(spark, f"{folder}/s", "2026-03-01", struct).collect()} == {2}
    assert read_snapshot(spark, f"{folder}/s", "2025-12-31", struct).count() == 0


def test_delete_keeps_rows_with_unknown_predicate(spark, folder):
    df = spark.createDataFrame(
        [(1, None, "x", dt.datetime(2022, 5, 1), None), (2, None, "y", None, None), (3, None, "z", dt.datetime(2024, 1, 1), None)],
        RAW_SCHEMAS["raw_orders"],
    )
    df.write.parquet(f"{folder}/orders")
    left = delete_rows(spark, f"{folder}/orders", F.col("created_at") < F.lit(dt.date(2023, 1, 1)).cast("timestamp_ntz"))
    assert sorted(r.order_id for r in left.collect()) == [2, 3]


def test_feed_merge_is_order_independent(spark, small_folder, folder):
    raw = RawTables(spark, small_folder)
    updates = raw.order_updates
    first, second = updates.where(F.col("seq_no") % 2 == 0), updates.where(F.col("seq_no") % 2 == 1)
    feed.create_orders_table(raw.orders, f"{folder}/a")
    feed.merge_feed(spark, f"{folder}/a", second)
    feed.merge_feed(spark, f"{folder}/a", first)
    feed.merge_feed(spark, f"{folder}/a", first)
    feed.create_orders_table(raw.orders, f"{folder}/b")
    feed.merge_feed(spark, f"{folder}/b", updates)
    assert rows(feed.read_orders_table(spark, f"{folder}/a")) == rows(feed.read_orders_table(spark, f"{folder}/b"))


def test_csv_load_round_trip_with_awkward_values(spark, folder):
    # made-up categories with commas, quotes, line breaks, non-ASCII text, empty and NULL values
    src = spark.createDataFrame(
        [(1, 'Networking, CDN & "Edge"', "line one\nline two"), (2, "Brünnwald Hōkawa ", ""), (3, "x" * 5000, None),
         (4, "  padded", " both ")],
        RAW_SCHEMAS["raw_product_categories"],
    )
    (
        src.write.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", None)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(f"{folder}/csv")
    )
    back = load_csv(spark, f"{folder}/csv", RAW_SCHEMAS["raw_product_categories"])
    assert rows(back) == rows(src)


def test_csv_load_fails_on_malformed_line(spark, folder):
    path = f"{folder}/bad"
    os.makedirs(path)
    with open(os.path.join(path, "t.csv"), "w") as fh:
        fh.write("category_id,name,description\n1,ok,fine\nnot-a-number,bad,row\n")
    with pytest.raises(Exception):
        load_csv(spark, path, RAW_SCHEMAS["raw_product_categories"]).collect()


def _land(spark, small_folder, landing, chunks=3):
    feed_rows = spark.read.parquet(os.path.join(small_folder, "order_updates.parquet"))
    positioned = feed_rows.withColumn("_pos", F.monotonically_increasing_id())
    bounds = positioned.agg(F.max("_pos")).first()[0] + 1
    for i in range(chunks):
        lo, hi = i * bounds // chunks, (i + 1) * bounds // chunks
        positioned.where((F.col("_pos") >= lo) & (F.col("_pos") < hi)).drop("_pos").coalesce(1).write.mode(
            "append"
        ).parquet(landing)
        yield


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_stream_revenue_equals_batch_over_whole_feed(spark, folder, data):
    source = data_dir(data)
    raw = RawTables(spark, source)
    for _ in _land(spark, source, f"{folder}/landing"):
        streams.start_revenue_by_region_month(
            streams.feed_stream(spark, f"{folder}/landing", 1), f"{folder}/states", f"{folder}/revenue", f"{folder}/ckpt", raw
        ).awaitTermination()
    streamed = streams.read_revenue_by_region_month(spark, f"{folder}/revenue")
    assert compare(streamed, duckdb_connection(source), STREAM_REVENUE_BY_REGION_MONTH) == []


def test_stream_revenue_survives_a_stop_between_its_writes(spark, small_folder, folder, monkeypatch):
    raw = RawTables(spark, small_folder)

    def run():
        streams.start_revenue_by_region_month(
            streams.feed_stream(spark, f"{folder}/landing", 1), f"{folder}/states", f"{folder}/revenue", f"{folder}/ckpt", raw
        ).awaitTermination()

    def stop(*_):
        raise RuntimeError("stopped for the test")

    for _ in _land(spark, small_folder, f"{folder}/landing", 2):
        for step in ("merge_winners", "merge_feed"):  # before the new revenue is stored, and after
            with monkeypatch.context() as patched:
                patched.setattr(feed, step, stop)
                with pytest.raises(Exception, match="stopped for the test"):
                    run()
        run()
    streamed = streams.read_revenue_by_region_month(spark, f"{folder}/revenue")
    assert compare(streamed, duckdb_connection(small_folder), STREAM_REVENUE_BY_REGION_MONTH) == []


def test_stream_revenue_follows_customers_who_move(spark, small_folder, folder, monkeypatch):
    raw = RawTables(spark, small_folder)
    regions = [r.region_code for r in raw.regions.collect()]
    moved = raw.replace(
        raw_customers=raw.customers.where("customer_id % 11 <> 0").withColumn(
            "aws_region", F.when(F.col("customer_id") % 3 == 0, F.lit(regions[0])).when(F.col("customer_id") % 3 == 1, F.lit(regions[-1])).otherwise(F.col("aws_region"))
        )
    )

    def run(tables):
        streams.start_revenue_by_region_month(
            streams.feed_stream(spark, f"{folder}/landing", 1), f"{folder}/states", f"{folder}/revenue", f"{folder}/ckpt", tables
        ).awaitTermination()

    def stop(*_):
        raise RuntimeError("stopped for the test")

    landing = _land(spark, small_folder, f"{folder}/landing", 2)
    next(landing)
    run(raw)
    next(landing)
    with monkeypatch.context() as patched:
        patched.setattr(feed, "merge_feed", stop)  # after the result is stored, before the orders are
        patched.setattr(streams, "move_customers", lambda *_: None)
        with pytest.raises(Exception, match="stopped for the test"):
            run(raw)
    run(moved)
    merged = feed.merge_winners(feed.nightly_candidates(raw.orders).unionByName(feed.feed_candidates(raw.order_updates)))
    orders = ShopModels(moved.replace(raw_orders=merged.select(*feed.ORDER_COLUMNS))).fct_orders.where("is_completed")
    rebuilt = orders.groupBy("order_month", "geography").agg(F.coalesce(F.sum("order_revenue"), F.lit(0)).cast("decimal(18,2)").alias("total_revenue"))
    assert rows(streams.read_revenue_by_region_month(spark, f"{folder}/revenue")) == rows(rebuilt)


def test_feed_merge_appends_and_compaction_keeps_the_content(spark, small_folder, folder):
    raw = RawTables(spark, small_folder)
    path = f"{folder}/orders"
    feed.create_orders_table(raw.orders, path)
    base = set(os.listdir(versions.current(spark, path)))
    feed.merge_feed(spark, path, raw.order_updates)
    merged, stored = rows(feed.read_orders_table(spark, path)), read_table(spark, path).count()
    assert base < set(os.listdir(versions.current(spark, path)))
    feed.merge_feed(spark, path, raw.order_updates)
    assert read_table(spark, path).count() == stored
    feed.compact_orders_table(spark, path)
    assert rows(feed.read_orders_table(spark, path)) == merged
    assert read_table(spark, path).count() == sum(merged.values())


def test_incremental_refresh_equals_full_rebuild(spark, small_folder, folder):
    raw = RawTables(spark, small_folder)
    path = f"{folder}/fct_orders"
    earlier = raw.replace(raw_orders=raw.orders.where(F.col("updated_at") < F.lit(dt.date(2026, 7, 1)).cast("timestamp_ntz")))
    incremental.refresh_fct_orders(earlier, path)
    report = incremental.refresh_fct_orders(raw, path).first()
    assert report.mode == "incremental"
    assert rows(incremental.read_fct_orders(spark, path)) == rows(ShopModels(raw).fct_orders)
    # a customer moves region: only that customer's orders change
    moved = raw.customers.withColumn(
        "aws_region", F.when(F.col("customer_id") == raw.customers.first().customer_id, F.lit("zz")).otherwise(F.col("aws_region"))
    )
    changed = raw.replace(raw_customers=moved)
    incremental.refresh_fct_orders(changed, path)
    assert rows(incremental.read_fct_orders(spark, path)) == rows(ShopModels(changed).fct_orders)


def test_one_changed_line_rewrites_one_month(spark, odd_folder, folder, monkeypatch):
    raw, path = RawTables(spark, odd_folder), f"{folder}/fct_orders"
    assert incremental.refresh_fct_orders(raw, path).first().mode == "full"
    assert tuple(incremental.refresh_fct_orders(raw, path).first()) == ("incremental", 0)
    dated = raw.orders.where("created_at is not null").groupBy("order_id").count().where("count = 1")
    line = raw.order_items.join(dated, "order_id", "left_semi").where("quantity is not null").agg(F.min("order_item_id")).first()[0]
    more = raw.replace(raw_order_items=raw.order_items.withColumn("quantity", F.when(F.col("order_item_id") == line, 77).otherwise(F.col("quantity"))))

    def stop(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patched:
        patched.setattr(incremental, "publish", stop)
        with pytest.raises(RuntimeError, match="stopped for the test"):
            incremental.refresh_fct_orders(more, path)
    assert rows(incremental.read_fct_orders(spark, path)) == rows(ShopModels(raw).fct_orders)
    assert tuple(incremental.refresh_fct_orders(more, path).first()) == ("incremental", 1)
    assert rows(incremental.read_fct_orders(spark, path)) == rows(ShopModels(more).fct_orders)
    # a month loses all its orders, and orders without a date are stored too
    month = more.orders.where("created_at is not null").agg(F.date_trunc("month", F.min("created_at"))).first()[0]
    fewer = more.replace(raw_orders=more.orders.where((F.date_trunc("month", "created_at") > F.lit(month)) | F.col("created_at").isNull()))
    assert incremental.refresh_fct_orders(fewer, path).first().rewritten_months == 1
    assert rows(incremental.read_fct_orders(spark, path)) == rows(ShopModels(fewer).fct_orders)


def scanned_rows(df) -> int:
    """Rows that the Parquet scan of ``df`` passed on."""
    node = df._jdf.queryExecution().executedPlan()
    df._jdf.queryExecution().toRdd().count()
    while node.children().size():
        node = node.children().apply(0)
    return node.metrics().get("numOutputRows").get().value()


def test_a_small_batch_reads_few_stored_orders(spark, folder):
    orders = spark.range(600_000).selectExpr(
        "id * 7 AS order_id", "id % 100 AS customer_id", "'pending' AS status", "timestamp_ntz'2026-01-01' AS created_at", "timestamp_ntz'2026-01-02' AS updated_at"
    )
    path = f"{folder}/orders"
    feed.create_orders_table(orders, path)
    batch = orders.where("order_id in (70, 77, 2100000)").selectExpr("order_id AS seq_no", "* except (status, updated_at)", "'completed' AS status", "timestamp_ntz'2026-01-03' AS updated_at")
    found = feed.stored_rows_of(spark, path, batch)
    assert found.count() == 3
    assert 3 <= scanned_rows(read_table(spark, path).where(feed.near_ids(batch))) < 60_000
    feed.merge_feed(spark, path, batch)
    assert feed.read_orders_table(spark, path).where("status = 'completed'").count() == 3


def test_partitioned_rewrite_replaces_whole_folder(spark, small_folder, folder):
    orders = ShopModels(RawTables(spark, small_folder)).fct_orders
    storage.write_orders_partitioned(orders, f"{folder}/o")
    only_emea = orders.where(F.col("geography") == "EMEA")
    storage.write_orders_partitioned(only_emea, f"{folder}/o")
    assert rows(storage.read_orders_partitioned(spark, f"{folder}/o")) == rows(only_emea)


def test_append_new_orders_once_and_only_once(spark, small_folder, folder):
    raw = RawTables(spark, small_folder)
    raw.orders.write.parquet(f"{folder}/raw_orders")
    first = feed.append_new_orders(spark, f"{folder}/raw_orders", raw.order_updates)
    second = feed.append_new_orders(spark, f"{folder}/raw_orders", raw.order_updates)
    stored = spark.read.parquet(f"{folder}/raw_orders")
    feed_ids = {r.order_id for r in raw.order_updates.select("order_id").distinct().collect()}
    raw_ids = {r.order_id for r in raw.orders.select("order_id").distinct().collect()}
    assert first == len(feed_ids - raw_ids) and second == 0
    assert stored.count() == raw.orders.count() + first


def test_core_build_keeps_descriptions(spark, small_folder, folder):
    from ledgerline.plans import build

    report = {r.model: r for r in build.build_platform_marts(ShopModels(RawTables(spark, small_folder)), folder).collect()}
    assert report["dim_products"].written and report["time_spine_day"].row_count == 2557
    catalog = spark.read.parquet(f"{folder}/{build.CATALOG}")
    tables = {r.table_name: r.table_description for r in catalog.where("column_name IS NULL").collect()}
    assert set(tables) == {m for m, r in report.items() if r.written}
    stored = read_table(spark, f"{folder}/dim_products")
    assert stored.schema["product_id"].metadata.get("comment") == "Catalog product key"


def test_csv_seed_round_trip_of_all_raw_tables(spark, odd_folder, folder):
    from ledgerline.sources.csv import load_raw_tables
    from ledgerline.sources.tables import RAW_TABLES

    raw = RawTables(spark, odd_folder)
    for name in RAW_TABLES:
        (
            raw.table(name)
            .write.option("header", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("nullValue", None)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
            .csv(f"{folder}/csv/{name}")
        )
    counts = {r.table_name: r.rows_loaded for r in load_raw_tables(spark, f"{folder}/csv", f"{folder}/raw").collect()}
    for name in RAW_TABLES:
        source = raw.table(name)
        loaded = RawTables(spark, f"{folder}/raw").table(name)
        assert counts[name] == source.count()
        assert rows(loaded) == rows(source), name


def test_clean_marts_hold_their_keys_whatever_rows_repeat(spark, small_folder, folder):
    from ledgerline.plans import build

    raw = RawTables(spark, small_folder)
    day = dt.date(2026, 12, 31)
    report = build.publish_clean_marts(raw, day, f"{folder}/once").collect()
    assert len(report) == 12 and all(r.written and r.key_failures == 0 for r in report)
    doubled = {name: raw.table(name).unionByName(raw.table(name)) for name in ("raw_customers", "raw_orders", "raw_order_items")}
    assert build.publish_clean_marts(raw.replace(**doubled), day, f"{folder}/twice").collect() == report
    removed = read_table(spark, f"{folder}/twice/raw_orders_quarantine")
    assert removed.count() == 2 * raw.orders.count() - raw.orders.select("order_id").distinct().count()
