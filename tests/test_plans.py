"""Plan shape: no Python in the hot path, filters reach the scan, one shuffle per aggregation key."""

from __future__ import annotations

import pytest

from ledgerline import jobs
from ledgerline.plans import staging
from ledgerline.plans.models import ShopModels
from ledgerline.sources.tables import RawTables

LAZY_JOBS = [
    "fct_orders", "fct_customer_lifetime_value", "fct_product_performance", "mart_customer_segments",
    "fct_geography_pnl", "metric_revenue_trailing_3m", "metric_revenue_mom_growth", "customer_segment_performance",
    "executive_kpis", "run_data_tests", "product_affinity_pairs", "customer_cohort_retention",
    "approx_customers_by_region_month", "order_value_quantiles_by_geography", "churn_features",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_functions_in_plan(spark, small_folder, name):
    plan = plan_text(getattr(jobs, name)(spark, small_folder))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_filters_and_projection_reach_the_scan(spark, small_folder):
    plan = plan_text(jobs.metrics_where(spark, small_folder))
    assert "PushedFilters" in plan
    # the order scan reads only the columns the metric needs
    scan_lines = [line for line in plan.splitlines() if "raw_orders" in line and "ReadSchema" in line]
    assert scan_lines and all("updated_at" not in line for line in scan_lines)


@pytest.mark.parametrize("name", ["fct_geography_pnl", "metric_revenue_ytd", "metric_revenue_trailing_3m", "executive_kpis"])
def test_windows_over_fact_data_are_partitioned(spark, small_folder, name):
    plan = plan_text(getattr(jobs, name)(spark, small_folder))
    windows = [line for line in plan.splitlines() if line.strip().lstrip("+-: ").startswith("Window ")]
    assert all("], [], [" not in line for line in windows), windows


def test_partitioned_scan_prunes(spark, small_folder):
    import datetime as dt

    from ledgerline.plans import storage
    from ledgerline.session import new_run_folder

    path = new_run_folder(spark, "plan-test") + "/orders"
    storage.write_orders_partitioned(jobs.fct_orders(spark, small_folder), path)
    plan = plan_text(storage.scan_orders_partitions(spark, path, "EMEA", dt.date(2025, 1, 1), dt.date(2025, 4, 1)))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "PartitionFilters: [" in scan and "isnotnull(geography" in scan


def test_tasks_follow_the_number_of_order_lines(spark, small_folder, monkeypatch):
    monkeypatch.setattr(staging, "LINES_PER_TASK", 100)
    models = ShopModels(RawTables(spark, small_folder))
    n_lines = models.stg_order_items.count()
    lines, orders = staging.dealt_by_order(models.stg_order_items, models.stg_orders)
    assert lines.rdd.getNumPartitions() == orders.rdd.getNumPartitions() == n_lines // 100 + 1
    sold = models.stg_order_items.where("product_id IS NOT NULL").count()
    assert f", {sold // 100 + 1})" in plan_text(models.fct_product_performance)


def test_order_sums_are_made_in_tasks_that_follow_the_number_of_lines(spark, small_folder, monkeypatch):
    monkeypatch.setattr(staging, "LINES_PER_TASK", 100)
    raw = RawTables(spark, small_folder)
    tasks = raw.order_items.count() // 100 + 1
    for sums in (ShopModels(raw).int_orders_enriched, staging.order_totals(raw.order_items)):
        plan = plan_text(sums)
        dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning(order_id" in line]
        assert dealt and all(f", {tasks})" in line for line in dealt)
        # no sums while scanning: those would hold as many orders as the scan has lines
        assert plan.rindex("HashAggregate") < plan.rindex("Exchange")
