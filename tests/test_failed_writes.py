"""A replacement that stops at any step leaves a whole table readable; filters reach every metric."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from ledgerline.operators.contracts import ContractViolation, enforce_contract
from ledgerline.plans import build, release
from ledgerline.plans.models import ShopModels
from ledgerline.plans.semantic import query_metrics
from ledgerline.sources import sinks, versions
from ledgerline.sources.sinks import delete_rows, read_table, table_exists, write_table
from ledgerline.sources.tables import RawTables


def test_failed_replace_keeps_the_old_table(spark, tmp_path):
    path = str(tmp_path / "table")
    write_table(spark.range(5), path)
    broken = spark.range(100).select(F.when(F.col("id") == 99, F.raise_error(F.lit("made up")).cast("long")).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="made up"):
        write_table(broken, path)
    assert read_table(spark, path).count() == 5
    with pytest.raises(Exception, match="made up"):
        delete_rows(spark, path, F.raise_error(F.lit("made up")).cast("boolean"))
    assert read_table(spark, path).count() == 5


def counted_rows(marts):
    return sum(r.row_count for r in marts.collect())


@pytest.mark.parametrize("step", ["write_version", "publish"])
def test_replacement_that_stops_keeps_the_old_table(spark, tmp_path, monkeypatch, step):
    path, parted = str(tmp_path / "table"), str(tmp_path / "parted")
    write_table(spark.range(5), path)
    sinks.write_partitioned(spark.range(5).withColumn("part", F.col("id") % 2), parted, ["part"])
    reader = read_table(spark, path)  # has listed its files

    def stop(*_, **__):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patched:
        patched.setattr(sinks, step, stop)
        replacements = [lambda: write_table(spark.range(9), path), lambda: delete_rows(spark, path, F.col("id") > 1)]
        if step == "publish":
            replacements.append(lambda: sinks.write_partitioned(spark.range(9).withColumn("part", F.col("id") % 2), parted, ["part"]))
        for replace in replacements:
            with pytest.raises(RuntimeError, match="stopped for the test"):
                replace()
    assert read_table(spark, path).count() == 5 and read_table(spark, parted).count() == 5
    assert versions.superseded(spark, path) == []
    write_table(spark.range(9), path)
    assert reader.count() == 5 and read_table(spark, path).count() == 9
    assert len(versions.superseded(spark, path)) == 1


def test_unpublished_versions_do_not_reach_readers(spark, tmp_path):
    path = str(tmp_path / "table")
    write_table(spark.range(1000), path)
    sinks.write_version(spark.range(10), path)  # never published
    assert read_table(spark, path).count() == 1000


def test_release_switches_all_marts_or_none(spark, small_folder, tmp_path, monkeypatch):
    root, raw = str(tmp_path / "marts"), RawTables(spark, small_folder)
    clean = build.clean_raw_tables(raw, str(tmp_path / "clean"))
    first, second = dt.date(2026, 11, 30), dt.date(2026, 12, 31)
    assert release.release_marts(clean, first, root)
    before = sorted(release.released_marts(spark, root).collect())
    reader = release.read_mart(spark, root, "fct_orders")
    assert len(before) == 12 and reader.count() == clean.orders.count()
    # repeated keys hold the night back
    assert not release.release_marts(raw, second, root)
    held = spark.read.parquet(f"{root}/{release.HELD_BACK}").where(F.col("night") == second)
    assert {"fct_orders", "dim_customers"} <= {r.model for r in held.select("model").distinct().collect()}

    def stop(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patched:
        patched.setattr(release, "publish", stop)
        with pytest.raises(RuntimeError, match="stopped for the test"):
            release.release_marts(clean, second, root)
    assert sorted(release.released_marts(spark, root).collect()) == before
    fewer = clean.replace(raw_orders=clean.orders.where("order_id % 2 = 0"))
    assert release.release_marts(fewer, second, root)
    after = release.released_marts(spark, root)
    assert {r.release_date for r in after.collect()} == {second}
    assert release.read_mart(spark, root, "fct_orders").count() == fewer.orders.count() < reader.count()
    assert counted_rows(after) == sum(release.read_mart(spark, root, r.model).count() for r in after.collect())


def test_a_table_can_be_replaced_from_itself(spark, tmp_path):
    path = str(tmp_path / "table")
    write_table(spark.range(5), path)
    write_table(read_table(spark, path).where("id > 2"), path)
    assert sorted(r.id for r in read_table(spark, path).collect()) == [3, 4]
    assert table_exists(spark, path) and not table_exists(spark, str(tmp_path / "none"))


def test_contract_refuses_what_would_cut_values(spark):
    fraction = spark.createDataFrame([(Decimal("2.70"),)], "x decimal(5,2)")
    with pytest.raises(ContractViolation):
        enforce_contract(fraction, StructType([StructField("x", LongType())]))
    moment = spark.createDataFrame([(dt.datetime(2025, 1, 1, 13),)], "x timestamp_ntz")
    with pytest.raises(ContractViolation):
        enforce_contract(moment, StructType([StructField("x", DateType())]))


def test_filters_reach_running_metrics_and_ungrouped_dimensions(spark, small_folder):
    models = ShopModels(RawTables(spark, small_folder), as_of="2026-12-31")
    orders = models.fct_orders.where("geography = 'EMEA' and order_date >= '2026-01-01' and order_date < '2027-01-01'")
    expected = orders.agg(F.sum("order_revenue")).first()[0]
    got = query_metrics(models, ["revenue_ytd", "order_count"], where="order__geography = 'EMEA'", end="2026-12-31").first()
    assert got["revenue_ytd"] == expected
    assert got["order_count"] == models.fct_orders.where("geography = 'EMEA' and order_date < '2027-01-01'").select("order_id").distinct().count()
    champions = query_metrics(models, ["total_revenue"], ["geography"], where="customer__ltv_segment = 'champion'")
    assert champions.columns == ["geography", "total_revenue"]
    with pytest.raises(ValueError):
        query_metrics(models, ["total_revenue"], where="customer__nothing = 1")
