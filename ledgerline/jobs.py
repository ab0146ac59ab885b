"""Runnable jobs: one function per published table, metric, report or pipeline.

Every job takes ``(spark, folder)``, where ``folder`` holds the raw tables as
``<name>.parquet``, and returns a DataFrame. Jobs that store tables write
under a fresh folder inside the cluster's shared checkpoint folder and return
what they read back, so the result reflects what was actually stored.

The reporting date of all date-dependent jobs is ``AS_OF``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import MONEY
from ledgerline.operators import checks
from ledgerline.operators.dedupe import winners
from ledgerline.plans import accounts, analytics, build, change_history, churn_model, churn_training, cleaning, comparison, feed, quality, recommendations, reviews, storage
from ledgerline.plans import metrics as m
from ledgerline.plans import saved_queries as q
from ledgerline.plans.models import ShopModels
from ledgerline.schemas import CONTRACTS
from ledgerline.session import new_run_folder
from ledgerline.sources.sinks import read_snapshot, read_table, write_snapshot, write_table
from ledgerline.sources.tables import RAW_TABLES, RawTables

AS_OF = dt.date(2026, 12, 31)


def models(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> ShopModels:
    """The model graph over the raw tables of ``folder`` for the reporting date."""
    return ShopModels(RawTables(spark, folder), as_of)


# ---------------------------------------------------------------------------
# staging and intermediate models


def stg_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer export, typed, with full name and lower-cased email and tier; every row kept."""
    return models(spark, folder).stg_customers


def stg_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Nightly orders, typed, with lower-cased status, completed flag and order month; every row kept."""
    return models(spark, folder).stg_orders


def stg_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines, typed, with the exact line total; every row kept."""
    return models(spark, folder).stg_order_items


def stg_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product catalog with renamed, typed columns."""
    return models(spark, folder).stg_products


def stg_aws_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Hosting regions with the geography upper-cased."""
    return models(spark, folder).stg_aws_regions


def int_orders_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Each order row with its line count, units and revenue (NULL for an order without lines)."""
    return models(spark, folder).int_orders_enriched


def int_customer_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer row with count, revenue, mean and first and last time of completed orders."""
    return models(spark, folder).int_customer_orders


# ---------------------------------------------------------------------------
# marts


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension with the hosting region's name and geography."""
    return models(spark, folder).dim_customers


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension with category name, inactive products included."""
    return models(spark, folder).dim_products


def fct_customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer lifetime revenue, recency-boosted score and value segment."""
    return models(spark, folder).fct_customer_lifetime_value


def fct_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order fact table of every status with customer and region attributes."""
    return models(spark, folder).fct_orders


def fct_revenue_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly completed-order revenue, orders and customers by geography and region."""
    return models(spark, folder).fct_revenue_by_region


def fct_product_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Per product orders, units, revenue and mean selling price over completed orders."""
    return models(spark, folder).fct_product_performance


def mart_customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Marketing segment and win-back and upsell flags per customer."""
    return models(spark, folder).mart_customer_segments


def mart_region_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly regional revenue with active against all registered customers of the geography."""
    return models(spark, folder).mart_region_performance


def fct_revenue_recognised(spark: SparkSession, folder: str) -> DataFrame:
    """Per order, revenue recognised when completed and amount returned, by finance period."""
    return models(spark, folder).fct_revenue_recognised


def fct_product_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Per product revenue with the mean discount from list price."""
    return models(spark, folder).fct_product_revenue


def fct_geography_pnl(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly regional revenue with quarter label, previous row's revenue and growth fraction."""
    return models(spark, folder).fct_geography_pnl


# ---------------------------------------------------------------------------
# metrics


def metric_total_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Completed-order revenue by geography, the headline revenue metric."""
    return m.total_revenue(models(spark, folder).fct_orders, ["geography"])


def metric_order_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders of any status by geography."""
    return m.order_metrics(models(spark, folder).fct_orders, ["geography"], ["order_count"])


def metric_avg_order_value(spark: SparkSession, folder: str) -> DataFrame:
    """Mean order revenue over orders of any status by geography."""
    return m.order_metrics(models(spark, folder).fct_orders, ["geography"], ["avg_order_value"])


def metric_revenue_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Completed revenue divided by all customers (non-buyers included) by geography."""
    mm = models(spark, folder)
    return m.revenue_per_customer(mm.fct_orders, mm.fct_customer_lifetime_value, ["geography"])


def metric_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customers of the lifetime-value table by geography, buyers or not."""
    return m.customer_count(models(spark, folder).fct_customer_lifetime_value, ["geography"], "active_customers")


def metric_customer_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customers by geography, the divisor of revenue per customer."""
    return m.customer_count(models(spark, folder).fct_customer_lifetime_value, ["geography"], "customer_count")


def metric_avg_ltv(spark: SparkSession, folder: str) -> DataFrame:
    """Mean customer lifetime revenue by value segment."""
    return m.avg_ltv(models(spark, folder).fct_customer_lifetime_value, ["ltv_segment"])


def metric_total_customer_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of customer lifetime revenue by value segment."""
    return m.total_customer_revenue(models(spark, folder).fct_customer_lifetime_value, ["ltv_segment"])


def metric_product_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """All-time product revenue by category."""
    return m.product_metrics(models(spark, folder).fct_product_performance, ["category_name"], ["product_revenue"])


def metric_units_sold(spark: SparkSession, folder: str) -> DataFrame:
    """All-time units sold by category."""
    return m.product_metrics(models(spark, folder).fct_product_performance, ["category_name"], ["units_sold"])


def metric_product_order_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per category, the sum over products of their distinct completed orders."""
    return m.product_metrics(
        models(spark, folder).fct_product_performance, ["category_name"], ["product_order_count"]
    )


def metric_revenue_ytd(spark: SparkSession, folder: str) -> DataFrame:
    """Year-to-date order revenue (all statuses) for every calendar day."""
    return m.revenue_ytd(models(spark, folder).fct_orders)


def metric_revenue_trailing_3m(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing three-month order revenue (all statuses) for every calendar day."""
    return m.revenue_trailing_3m(models(spark, folder).fct_orders)


def metric_revenue_mom_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month growth of completed revenue, in percent."""
    return m.revenue_mom_growth(models(spark, folder).fct_orders)


# ---------------------------------------------------------------------------
# metric slicing


def metrics_by_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Headline order metrics by customer tier."""
    return m.order_metrics(
        models(spark, folder).fct_orders, ["customer_tier"], ["total_revenue", "order_count", "avg_order_value"]
    )


def metrics_by_time_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Order metrics by calendar quarter of the order date."""
    quarter = F.trunc(F.col("order_date").cast("date"), "quarter").alias("order__order_date__quarter")
    return m.order_metrics(models(spark, folder).fct_orders, [quarter], ["total_revenue", "order_count"])


def metrics_entity_join(spark: SparkSession, folder: str) -> DataFrame:
    """Completed order revenue by the ordering customer's value segment."""
    mm = models(spark, folder)
    return m.revenue_by_customer_attribute(mm.int_orders_enriched, mm.fct_customer_lifetime_value, "ltv_segment").select(
        F.col("ltv_segment").alias("customer__ltv_segment"), "total_revenue"
    )


def metrics_where(spark: SparkSession, folder: str) -> DataFrame:
    """Order metrics by month for enterprise customers in EMEA."""
    orders = models(spark, folder).fct_orders.where(
        (F.col("geography") == "EMEA") & (F.col("customer_tier") == "enterprise")
    )
    return m.order_metrics(orders, ["order_month"], ["total_revenue", "order_count"])


def metrics_time_range(spark: SparkSession, folder: str) -> DataFrame:
    """Daily order metrics for the first quarter of 2025."""
    orders = models(spark, folder).fct_orders.where(
        (F.col("order_date") >= F.lit(dt.date(2025, 1, 1)).cast("timestamp_ntz"))
        & (F.col("order_date") < F.lit(dt.date(2025, 4, 1)).cast("timestamp_ntz"))
    )
    day = F.col("order_date").cast("date").alias("metric_time__day")
    return m.order_metrics(orders, [day], ["total_revenue", "order_count"])


def metrics_multi_model(spark: SparkSession, folder: str) -> DataFrame:
    """Order and customer metrics side by side by geography."""
    mm = models(spark, folder)
    revenue = m.total_revenue(mm.fct_orders, ["geography"])
    customers = m.customer_metrics(mm.fct_customer_lifetime_value, ["geography"])
    both = m.side_by_side(revenue, customers, ["geography"])
    return both.select(
        "geography",
        F.coalesce(F.col("total_revenue"), F.lit(0)).cast(MONEY).alias("total_revenue"),
        F.coalesce(F.col("active_customers"), F.lit(0)).cast("bigint").alias("active_customers"),
        "avg_ltv",
    )


# ---------------------------------------------------------------------------
# saved queries and questions


def revenue_by_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Completed revenue, order count and mean order value by order month and geography."""
    return q.revenue_by_geography(models(spark, folder).fct_orders)


def customer_segment_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, customers, mean lifetime value and revenue per customer by value segment."""
    mm = models(spark, folder)
    return q.customer_segment_performance(mm.int_orders_enriched, mm.fct_customer_lifetime_value)


def product_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """All-time product revenue and units by category."""
    return q.product_category_revenue(models(spark, folder).fct_product_performance)


def regional_customer_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Customers by geography and sign-up month."""
    return q.regional_customer_growth(models(spark, folder).fct_customer_lifetime_value)


def executive_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """One-row snapshot of headline revenue, order and customer figures."""
    mm = models(spark, folder)
    return q.executive_kpis(mm.fct_orders, mm.fct_customer_lifetime_value, AS_OF)


def geography_quarter_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Completed revenue of EMEA in the first quarter of 2025 (one row)."""
    return q.geography_quarter_revenue(models(spark, folder).fct_revenue_by_region, "EMEA", 2025, 1)


def mom_growth_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month completed revenue growth for each month of 2025."""
    return q.mom_growth_trend(models(spark, folder).fct_orders, 2025)


def top_growth_region(spark: SparkSession, folder: str) -> DataFrame:
    """The hosting region and month of 2025 with the highest month-over-month growth."""
    return q.top_growth_region(models(spark, folder).fct_orders, 2025)


def top_customer_segment(spark: SparkSession, folder: str) -> DataFrame:
    """The value segment with the most completed revenue."""
    mm = models(spark, folder)
    return q.top_customer_segment(mm.int_orders_enriched, mm.fct_customer_lifetime_value)


def top_product_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The five product categories with the most revenue, ranked."""
    return q.top_product_categories(models(spark, folder).fct_product_performance, 5)


# ---------------------------------------------------------------------------
# data tests and contracts


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Customer rows without an email."""
    return checks.check_not_null(RawTables(spark, folder).customers, "email")


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids carried by more than one nightly order row."""
    return checks.check_unique(RawTables(spark, folder).orders, "order_id")


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order statuses outside the accepted list, compared exactly."""
    return checks.check_accepted_values(RawTables(spark, folder).orders, "status", quality.ORDER_STATUSES)


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Order customer ids missing from the customer export."""
    raw = RawTables(spark, folder)
    return checks.check_relationships(raw.orders, "customer_id", raw.customers, "customer_id")


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """NULL or repeated primary keys of the five keyed core marts."""
    mm = models(spark, folder)
    keyed = {name: c.key for name, c in CONTRACTS.items() if c.key}
    return checks.check_constraints({name: mm.model(name) for name in keyed}, keyed)


def _tested_table(mm: ShopModels, name: str) -> DataFrame:
    name = quality.SOURCE_TABLES.get(name, name)
    return mm.raw.table(name) if name in RAW_TABLES else mm.model(name)


def run_data_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Every declared column test over raw tables, staging models and marts.

    Models that others build on are computed once and stored; all tests then form one plan, so Spark runs
    independent stages side by side.
    """
    mm = models(spark, folder)
    mm.store_shared()
    return quality.run_data_tests(lambda name: _tested_table(mm, name))


# ---------------------------------------------------------------------------
# builds (stored under a fresh folder of the shared checkpoint folder)


def build_platform_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Build, check and store the six core marts and the calendar; one report row per mart."""
    return build.build_platform_marts(models(spark, folder), new_run_folder(spark, "marts"))


def build_marketing_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Core build, then build and store the two marketing marts from it."""
    mm, out = models(spark, folder), new_run_folder(spark, "marts")
    build.build_platform_marts(mm, out)
    return build.build_marketing_marts(mm, out)


def build_finance_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Core build, then build and store the three finance marts from it."""
    mm, out = models(spark, folder), new_run_folder(spark, "marts")
    build.build_platform_marts(mm, out)
    return build.build_finance_marts(mm, out)


def build_all_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Core, marketing and finance builds in order, then every data test; one row per mart."""
    return build.build_all_marts(models(spark, folder), new_run_folder(spark, "marts"))


def publish_clean_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the raw tables, then build, check and store every mart from the clean rows."""
    return build.publish_clean_marts(RawTables(spark, folder), AS_OF, new_run_folder(spark, "clean-marts"))


# ---------------------------------------------------------------------------
# cleaning


def dedupe_raw_orders(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order; losing rows go to a quarantine table."""
    out = new_run_folder(spark, "dedupe-orders")
    kept, lost = cleaning.dedupe_raw_orders(RawTables(spark, folder).orders)
    write_table(lost, f"{out}/raw_orders_quarantine")
    write_table(kept, f"{out}/raw_orders_clean")
    return read_table(spark, f"{out}/raw_orders_clean")


def dedupe_raw_customers(spark: SparkSession, folder: str) -> DataFrame:
    """One row per customer, the latest registration; other rows go to a quarantine table."""
    out = new_run_folder(spark, "dedupe-customers")
    kept, lost = cleaning.dedupe_raw_customers(RawTables(spark, folder).customers)
    write_table(lost, f"{out}/raw_customers_quarantine")
    write_table(kept, f"{out}/raw_customers_clean")
    return read_table(spark, f"{out}/raw_customers_clean")


def quarantine_bad_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines that pass their tests; failing lines and extra copies are quarantined."""
    out = new_run_folder(spark, "order-lines")
    good, bad = cleaning.quarantine_bad_order_lines(RawTables(spark, folder).order_items)
    write_table(bad, f"{out}/raw_order_items_quarantine")
    write_table(good, f"{out}/raw_order_items_clean")
    return read_table(spark, f"{out}/raw_order_items_clean")


# ---------------------------------------------------------------------------
# raw table maintenance and the change feed


def refresh_orders_from_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the whole change feed into the stored orders table, in place."""
    raw = RawTables(spark, folder)
    path = f"{new_run_folder(spark, 'orders')}/orders"
    feed.create_orders_table(raw.orders, path)
    feed.merge_feed(spark, path, raw.order_updates)
    return feed.read_orders_table(spark, path)


def write_orders_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Store fct_orders partitioned by geography and order month; return what reads back."""
    path = f"{new_run_folder(spark, 'orders')}/fct_orders"
    storage.write_orders_partitioned(models(spark, folder).fct_orders, path)
    return storage.read_orders_partitioned(spark, path)


def scan_orders_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """EMEA orders of Q1 2025, read from the partitioned order folder with partition pruning."""
    path = f"{new_run_folder(spark, 'orders')}/fct_orders"
    storage.write_orders_partitioned(models(spark, folder).fct_orders, path)
    return storage.scan_orders_partitions(spark, path, "EMEA", dt.date(2025, 1, 1), dt.date(2025, 4, 1))


def write_ltv_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Store the lifetime-value table as the snapshot of AS_OF and read that snapshot back."""
    root = f"{new_run_folder(spark, 'snapshots')}/fct_customer_lifetime_value"
    write_snapshot(models(spark, folder).fct_customer_lifetime_value, root, AS_OF)
    return read_snapshot(spark, root, AS_OF, storage.LTV_SNAPSHOT_SCHEMA)


# ---------------------------------------------------------------------------
# analytics


def revenue_recognition_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Recognised and returned revenue per finance period and geography."""
    return analytics.revenue_recognition_by_period(models(spark, folder).fct_revenue_recognised)


def reconcile_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Completed revenue as each mart and the headline metric see it, with each gap."""
    mm = models(spark, folder)
    return analytics.reconcile_revenue(
        mm.fct_customer_lifetime_value,
        mm.fct_revenue_by_region,
        mm.fct_product_performance,
        mm.fct_revenue_recognised,
        mm.fct_orders,
    )


def approx_customers_by_region_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buying customers per month and geography."""
    return analytics.approx_customers_by_region_month(models(spark, folder).fct_orders)


def order_value_quantiles_by_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of completed order revenue."""
    return analytics.order_value_quantiles_by_geography(models(spark, folder).fct_orders)


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly retention of customers by the month of their first completed order."""
    return analytics.customer_cohort_retention(models(spark, folder).stg_orders)


def product_affinity_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The 1000 product pairs bought together in the most completed orders."""
    mm = models(spark, folder)
    return analytics.product_affinity_pairs(mm.stg_orders, mm.stg_order_items, 1000)


def revenue_by_category_month(spark: SparkSession, folder: str) -> DataFrame:
    """Completed line revenue, units and orders per product category and order month."""
    mm = models(spark, folder)
    return analytics.revenue_by_category_month(mm.stg_orders, mm.stg_order_items, mm.dim_products)


def product_return_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Completed and returned revenue and the return rate per product and order month."""
    mm = models(spark, folder)
    return reviews.product_return_rates(mm.stg_order_items, mm.stg_orders, mm.dim_products)


def monthly_business_review(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue, growth, year-to-date and trailing revenue of enterprise customers by geography."""
    return reviews.monthly_business_review(models(spark, folder).fct_orders.where("customer_tier = 'enterprise'"))


def champion_kpis_by_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Headline and running metrics of champion customers by geography."""
    mm = models(spark, folder)
    return reviews.segment_kpis_by_geography(mm.int_orders_enriched, mm.fct_customer_lifetime_value, "champion", AS_OF)


def clean_tables(raw: RawTables) -> RawTables:
    """The raw tables with one row per customer, order and valid order line."""
    return raw.replace(
        raw_customers=cleaning.dedupe_raw_customers(raw.customers)[0],
        raw_orders=cleaning.dedupe_raw_orders(raw.orders)[0],
        raw_order_items=cleaning.quarantine_bad_order_lines(raw.order_items)[0],
    )


def customer_revenue_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly revenue per geography by new, returning, growing, shrinking and lost customers, from clean tables."""
    return reviews.customer_revenue_movements(ShopModels(clean_tables(RawTables(spark, folder)), AS_OF).fct_orders)


def compare_order_marts(spark: SparkSession, folder: str) -> DataFrame:
    """What changes in the order mart once it is built from clean tables with the change feed merged in."""
    raw = RawTables(spark, folder)
    both = feed.nightly_candidates(raw.orders).unionByName(feed.feed_candidates(raw.order_updates))
    new = raw.replace(
        raw_customers=cleaning.dedupe_raw_customers(raw.customers)[0],
        raw_orders=feed.merge_winners(both).select(*feed.ORDER_COLUMNS),
        raw_order_items=cleaning.quarantine_bad_order_lines(raw.order_items)[0],
    )
    review = f"{new_run_folder(spark, 'comparison')}/modified_orders"
    return comparison.compare_versions(ShopModels(raw, AS_OF).fct_orders, ShopModels(new, AS_OF).fct_orders, "order_id", review)


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products for every customer that they have not bought yet."""
    mm = models(spark, folder)
    return recommendations.recommend_products(
        mm.raw.customers, recommendations.purchases(mm.stg_orders, mm.stg_order_items, mm.stg_products)
    )


def order_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Status periods of every order, from the change feed."""
    return change_history.order_status_history(RawTables(spark, folder).order_updates)


def feed_latency_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Latency percentiles of the change feed per hour of change time."""
    return change_history.feed_latency_by_hour(RawTables(spark, folder).order_updates)


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue by geography that changes once the change feed is merged into the nightly orders."""
    raw = RawTables(spark, folder)
    published = winners(raw.orders, "order_id", cleaning.ORDER_PRECEDENCE)
    both = feed.nightly_candidates(raw.orders).unionByName(feed.feed_candidates(raw.order_updates))
    restated = feed.merge_winners(both).select(*feed.ORDER_COLUMNS)
    return change_history.revenue_restatements(
        ShopModels(raw.replace(raw_orders=published), AS_OF).fct_orders,
        ShopModels(raw.replace(raw_orders=restated), AS_OF).fct_orders,
    )


def customer_tier_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose tier changed between two registrations, per pair of tiers."""
    return accounts.customer_tier_migration(RawTables(spark, folder).customers)


def resolve_customer_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """The party of every customer account: accounts connected by shared emails."""
    return accounts.resolve_customer_accounts(RawTables(spark, folder).customers)


def churn_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per-customer recency, frequency and revenue features as of the reporting date."""
    mm = models(spark, folder)
    return analytics.churn_features(mm.raw.customers, mm.int_orders_enriched, AS_OF)


def churn_propensity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's probability of no completed order in the next 90 days."""
    mm = models(spark, folder)
    return churn_model.churn_propensity(mm.raw.customers, mm.int_orders_enriched, AS_OF)


def churn_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers' churn features at every past month end, as known then, with the outcome of the next 90 days."""
    raw = RawTables(spark, folder)
    return churn_training.churn_training_set(
        raw.customers, raw.orders, raw.order_items, raw.order_updates, dt.date(2022, 1, 1), dt.date(2026, 9, 30)
    )
