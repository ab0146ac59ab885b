"""Data tests find planted faults; contract enforcement rejects what does not fit."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import checks
from ledgerline.operators.contracts import ContractViolation, enforce_contract
from ledgerline.plans.quality import DECLARED_TESTS, run_data_tests
from ledgerline.schemas import CONTRACTS, RAW_SCHEMAS
from ledgerline.sources.tables import RawTables


@pytest.fixture(scope="module")
def orders(spark):
    rows = [(1, 10, "completed", None, None), (1, 10, "completed", None, None), (2, 99, "Completed", None, None),
            (3, None, None, None, None), (4, 11, "completed ", None, None)]
    return spark.createDataFrame(rows, RAW_SCHEMAS["raw_orders"])


@pytest.fixture(scope="module")
def customers(spark):
    # made-up customers for the test
    rows = [(10, "A", "B", None, None, None, None, None, None), (11, "C", "D", "c@x.example", None, None, None, None, None),
            (11, "C", "D", "c2@x.example", None, None, None, None, None)]
    return spark.createDataFrame(rows, RAW_SCHEMAS["raw_customers"])


def test_planted_faults_are_found(orders, customers):
    assert [tuple(r) for r in checks.check_unique(orders, "order_id").collect()] == [(1, 2)]
    assert sorted(tuple(r) for r in checks.check_accepted_values(orders, "status", ["completed"]).collect()) == [
        ("Completed", 1), ("completed ", 1)]
    assert [tuple(r) for r in checks.check_relationships(orders, "customer_id", customers, "customer_id").collect()] == [(99, 1)]
    assert checks.check_not_null(customers, "email").count() == 1
    violations = checks.key_violations(customers, "customer_id").collect()
    assert [tuple(r) for r in violations] == [(11, 2)]


def test_declared_tests_count_eighty():
    assert sum(t.count for t in DECLARED_TESTS.values()) == 80


def test_report_counts_failures(spark, orders, customers):
    tables = {"raw_orders": orders, "raw_customers": customers}
    select = {k: DECLARED_TESTS[k] for k in tables}
    report = {(r.table_name, r.column_name, r.test_name): (r.failures, r.status)
              for r in run_data_tests(tables.__getitem__, select).collect()}
    assert report[("raw_orders", "order_id", "unique")] == (1, "fail")
    assert report[("raw_orders", "status", "accepted_values")] == (2, "fail")
    assert report[("raw_orders", "customer_id", "relationships")] == (1, "fail")
    assert report[("raw_orders", "customer_id", "not_null")] == (1, "fail")
    assert report[("raw_customers", "customer_id", "not_null")] == (0, "pass")
    assert len(report) == 11


def test_contract_orders_and_casts(spark, small_folder):
    from ledgerline.plans.models import ShopModels

    orders = ShopModels(RawTables(spark, small_folder)).fct_orders
    shuffled = orders.select(*reversed(orders.columns)).withColumn("order_revenue", F.col("order_revenue").cast("decimal(20,4)"))
    out = enforce_contract(shuffled, CONTRACTS["fct_orders"].schema, "fct_orders")
    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in CONTRACTS["fct_orders"].schema]
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, orders.collect()))


def test_contract_rejects_missing_extra_and_bad_types(spark):
    contract = CONTRACTS["dim_products"].schema
    good = spark.createDataFrame([], contract)
    with pytest.raises(ContractViolation, match="missing"):
        enforce_contract(good.drop("sku"), contract)
    with pytest.raises(ContractViolation, match="not in the contract"):
        enforce_contract(good.withColumn("extra", F.lit(1)), contract)
    with pytest.raises(ContractViolation, match="is_active"):
        enforce_contract(good.withColumn("is_active", F.lit("yes")), contract)


def test_contract_rounds_half_away_and_fails_on_overflow(spark):
    contract = CONTRACTS["fct_revenue_by_region"].schema
    row = spark.createDataFrame([(D("2.345"),), (D("-2.345"),)], "v decimal(20,3)")
    assert [r.v for r in row.select(F.col("v").cast("decimal(12,2)").alias("v")).collect()] == [D("2.35"), D("-2.35")]
    big = spark.createDataFrame([(D("12345678901.00"),)], "total_revenue decimal(20,2)")
    with pytest.raises(Exception):
        big.select(F.col("total_revenue").cast(contract["total_revenue"].dataType)).collect()


def test_report_for_selected_tables_by_name(spark, orders, customers):
    tables = {"raw_orders": orders, "raw_customers": customers}
    report = run_data_tests(tables.__getitem__, ["raw_customers"]).collect()
    assert {r.table_name for r in report} == {"raw_customers"} and len(report) == 5


def test_cleaning_accounts_for_every_input_row(spark, odd_folder):
    from ledgerline.plans import cleaning

    raw = RawTables(spark, odd_folder)
    for table, clean in (
        (raw.orders, cleaning.dedupe_raw_orders),
        (raw.customers, cleaning.dedupe_raw_customers),
        (raw.order_items, cleaning.quarantine_bad_order_lines),
    ):
        kept, lost = clean(table)
        key = table.columns[0]
        assert kept.count() + lost.count() == table.count()
        assert kept.count() == kept.select(key).distinct().count()
        assert set(lost.columns) == set(table.columns) | {"reason"}
