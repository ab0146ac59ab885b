"""Every job with a declarative statement of its result is compared with that statement, run in DuckDB."""

from __future__ import annotations

import pytest
from sql_compare import compare, duckdb_connection

from ledgerline import jobs
from ledgerline.plans import duckdb_sql

# job name -> SQL constant stating its result
PAIRS = {
    name: getattr(duckdb_sql, name.upper())
    for name in [
        "stg_customers", "stg_orders", "stg_order_items", "stg_products", "stg_aws_regions",
        "int_orders_enriched", "int_customer_orders", "dim_customers", "dim_products",
        "fct_customer_lifetime_value", "fct_orders", "fct_revenue_by_region", "fct_product_performance",
        "mart_customer_segments", "mart_region_performance", "fct_revenue_recognised", "fct_product_revenue",
        "fct_geography_pnl", "metric_total_revenue", "metric_order_count", "metric_avg_order_value",
        "metric_revenue_per_customer", "metric_active_customers", "metric_customer_count", "metric_avg_ltv",
        "metric_total_customer_revenue", "metric_product_revenue", "metric_units_sold",
        "metric_product_order_count", "metric_revenue_ytd", "metric_revenue_trailing_3m",
        "metric_revenue_mom_growth", "metrics_by_dimension", "metrics_by_time_grain", "metrics_entity_join",
        "metrics_where", "metrics_time_range", "metrics_multi_model", "revenue_by_geography",
        "customer_segment_performance", "product_category_revenue", "regional_customer_growth",
        "executive_kpis", "geography_quarter_revenue", "mom_growth_trend", "top_growth_region",
        "top_customer_segment", "top_product_categories", "check_not_null", "check_unique",
        "check_accepted_values", "check_relationships", "check_constraints", "dedupe_raw_orders",
        "dedupe_raw_customers", "quarantine_bad_order_lines",
        "refresh_orders_from_feed", "write_orders_partitioned", "scan_orders_partitions", "write_ltv_snapshot",
        "revenue_recognition_by_period", "reconcile_revenue", "customer_cohort_retention",
        "product_affinity_pairs", "churn_features", "run_data_tests", "revenue_by_category_month", "build_platform_marts",
        "product_return_rates", "order_status_history", "feed_latency_by_hour", "revenue_restatements",
        "customer_tier_migration", "resolve_customer_accounts", "champion_kpis_by_geography", "monthly_business_review",
        "customer_revenue_movements", "compare_order_marts", "churn_training_set",
    ]
}


@pytest.fixture(scope="module")
def small_db(small_folder):
    return duckdb_connection(small_folder)


@pytest.fixture(scope="module")
def odd_db(odd_folder):
    return duckdb_connection(odd_folder)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_sql(spark, small_folder, small_db, name):
    assert compare(getattr(jobs, name)(spark, small_folder), small_db, PAIRS[name]) == []


ODD_SUBSET = [
    "fct_orders", "fct_customer_lifetime_value", "fct_product_performance", "mart_customer_segments",
    "fct_geography_pnl", "metric_revenue_mom_growth", "metric_revenue_trailing_3m", "customer_segment_performance",
    "dedupe_raw_orders", "dedupe_raw_customers", "quarantine_bad_order_lines", "refresh_orders_from_feed",
    "product_affinity_pairs", "churn_features", "product_return_rates", "order_status_history", "feed_latency_by_hour",
    "revenue_restatements", "customer_tier_migration", "resolve_customer_accounts", "champion_kpis_by_geography",
    "monthly_business_review", "churn_training_set",
]


@pytest.mark.parametrize("name", ODD_SUBSET)
def test_matches_sql_on_odd_rows(spark, odd_folder, odd_db, name):
    assert compare(getattr(jobs, name)(spark, odd_folder), odd_db, PAIRS[name]) == []
