"""Intermediate models, the six contracted core marts and the daily calendar.

Design notes for scale:

* Lines are aggregated to one row per order *before* any join
  (``int_orders_enriched``), so the largest table is shuffled once, by
  ``order_id``, and the join with orders reuses that partitioning. They are
  dealt to tasks first and summed there: lines of an order lie far apart, so
  sums made while scanning would hold nearly every order and save no shuffle.
* Customer figures are aggregated per ``customer_id`` before joining the
  customer export; partial (map-side) aggregation absorbs the one account
  that places a large share of all orders.
* Order-to-customer joins are shuffle joins: customers grow with the data.
  A hot ``customer_id`` is split by adaptive execution's skew-join handling.
  Only the fixed reference tables (regions, categories) are broadcast, by
  Spark's own planned- and measured-size checks.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import as_date, days_between, dec, mean, midnight, ratio
from ledgerline.plans.staging import dealt_by_order, line_tasks, line_total
from ledgerline.schemas import CONTRACTS

# Lifetime-value rules: recency window, score boost and segment thresholds
# (revenue floors for champion, loyal and potential).
RECENCY_DAYS = 90
RECENCY_BOOST = Decimal("1.2")
SEGMENT_FLOORS = (("champion", Decimal("10000")), ("loyal", Decimal("3000")), ("potential", Decimal("500")))
DEFAULT_SEGMENT = "new"


def _contract_cols(name: str, df: DataFrame) -> DataFrame:
    schema = CONTRACTS[name].schema
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def int_orders_enriched(stg_orders: DataFrame, stg_order_items: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """One row per order row, any status, with line count, units and revenue (NULL without lines).

    Lines that are costly to count can be counted by the table that they come from, ``counted``.
    """
    tasks = line_tasks(counted or stg_order_items)
    lines = stg_order_items.where(F.col("order_id").isNotNull()).select(
        "order_id", F.col("order_item_id").isNotNull().alias("_has_id"), "quantity", "line_total"
    )
    totals = (
        lines.repartition(tasks, "order_id")
        .groupBy("order_id")
        .agg(
            F.count_if("_has_id").alias("item_count"),
            F.sum("quantity").cast("bigint").alias("total_units"),
            F.sum("line_total").cast("decimal(18,2)").alias("order_revenue"),
        )
    )
    return stg_orders.repartition(tasks, "order_id").join(totals, "order_id", "left").select(
        "order_id",
        "customer_id",
        "status",
        "is_completed",
        "created_at",
        "updated_at",
        "order_month",
        "item_count",
        "total_units",
        "order_revenue",
    )


def int_customer_orders(stg_customers: DataFrame, int_orders_enriched: DataFrame) -> DataFrame:
    """One row per customer row with completed-order count, revenue, mean and first/last time."""
    per_customer = (
        int_orders_enriched.where(F.col("is_completed") & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum("order_revenue").alias("_revenue"),
            mean(F.col("order_revenue"), 2).alias("_avg"),
            F.min("created_at").alias("first_order_at"),
            F.max("created_at").alias("last_order_at"),
        )
    )
    zero = F.lit(0)
    return stg_customers.join(per_customer, "customer_id", "left").select(
        "customer_id",
        "full_name",
        "email",
        "company",
        "country",
        "aws_region",
        "customer_tier",
        F.col("created_at").alias("customer_since"),
        F.coalesce(F.col("_n"), zero).cast("bigint").alias("total_orders"),
        F.coalesce(F.col("_revenue"), zero).cast("decimal(18,2)").alias("total_revenue"),
        "first_order_at",
        "last_order_at",
        F.coalesce(F.col("_avg"), zero).cast("decimal(18,2)").alias("avg_order_value"),
        F.coalesce(days_between(F.col("first_order_at"), F.col("last_order_at")), zero)
        .cast("bigint")
        .alias("order_tenure_days"),
    )


def _regions(stg_aws_regions: DataFrame) -> DataFrame:
    # a reference table: Spark's planned and measured size checks broadcast it
    return stg_aws_regions.select(
        F.col("region_code").alias("_region_code"),
        F.col("region_name"),
        F.col("geography"),
    )


def dim_customers(stg_customers: DataFrame, stg_aws_regions: DataFrame) -> DataFrame:
    """Customers with region_name and geography by exact region code; repeated rows stay."""
    joined = stg_customers.join(
        _regions(stg_aws_regions), F.col("aws_region") == F.col("_region_code"), "left"
    ).withColumn("customer_since", F.col("created_at"))
    return _contract_cols("dim_customers", joined)


def ltv_segment(total_revenue) -> F.Column:
    """Value segment from lifetime revenue: first floor reached wins."""
    expr = None
    for name, floor in SEGMENT_FLOORS:
        cond = total_revenue >= dec(floor)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(DEFAULT_SEGMENT))


def fct_customer_lifetime_value(
    int_customer_orders: DataFrame,
    stg_aws_regions: DataFrame,
    as_of: str | dt.date,
    recency_days: int = RECENCY_DAYS,
    boost: Decimal = RECENCY_BOOST,
) -> DataFrame:
    """Customer lifetime revenue with region data, recency-boosted score and segment."""
    cutoff = midnight(as_date(as_of) - dt.timedelta(days=recency_days))
    revenue = F.col("total_revenue")
    score = F.when(F.col("last_order_at") >= cutoff, F.round(revenue * dec(boost), 2)).otherwise(revenue)
    joined = int_customer_orders.join(
        _regions(stg_aws_regions), F.col("aws_region") == F.col("_region_code"), "left"
    ).select(
        "*",
        score.cast("decimal(18,2)").alias("ltv_score"),
        ltv_segment(revenue).alias("ltv_segment"),
    )
    return _contract_cols("fct_customer_lifetime_value", joined)


def fct_orders(int_orders_enriched: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Every order row matched to every customer row of its customer_id (NULLs when none)."""
    customers = dim_customers.select(
        "customer_id",
        F.col("full_name").alias("customer_name"),
        "company",
        "aws_region",
        "region_name",
        "geography",
        "customer_tier",
    )
    joined = int_orders_enriched.join(customers, "customer_id", "left").withColumn(
        "order_date", F.col("created_at")
    )
    return _contract_cols("fct_orders", joined)


def fct_revenue_by_region(fct_orders: DataFrame) -> DataFrame:
    """Completed orders by month, geography and region; NULL is its own group value."""
    keys = ["order_month", "geography", "aws_region", "region_name"]
    agg = (
        fct_orders.where(F.col("is_completed"))
        .groupBy(*keys)
        .agg(
            F.countDistinct("customer_id").alias("unique_customers"),
            F.count("order_id").alias("total_orders"),
            F.sum("order_revenue").alias("total_revenue"),
            mean(F.col("order_revenue"), 2).alias("avg_order_value"),
        )
        .withColumn(
            "revenue_per_customer",
            ratio(F.col("total_revenue"), F.col("unique_customers"), 2),
        )
    )
    return _contract_cols("fct_revenue_by_region", agg)


def dim_products(stg_products: DataFrame, raw_product_categories: DataFrame) -> DataFrame:
    """Products, inactive ones included, with the category name (NULL when unknown)."""
    categories = raw_product_categories.select(
        F.col("category_id").alias("_category_id"), F.col("name").alias("category_name")
    )
    joined = stg_products.join(categories, F.col("category_id") == F.col("_category_id"), "left")
    return _contract_cols("dim_products", joined)


def fct_product_performance(
    stg_order_items: DataFrame, stg_orders: DataFrame, dim_products: DataFrame
) -> DataFrame:
    """Per product, over lines of completed orders: distinct orders, units, revenue, mean price."""
    sold = stg_order_items.where(F.col("product_id").isNotNull()).select("order_id", "product_id", "quantity", "unit_price")
    lines, completed = dealt_by_order(sold, stg_orders.where(F.col("is_completed")).select("order_id"))
    per_product = (
        lines.join(completed, "order_id", "inner")
        .groupBy("product_id")
        .agg(
            F.countDistinct("order_id").alias("_orders"),
            F.sum("quantity").alias("_units"),
            F.sum(line_total(F.col("quantity"), F.col("unit_price"))).alias("_revenue"),
            mean(F.col("unit_price"), 2).alias("avg_selling_price"),
        )
    )
    zero = F.lit(0)
    joined = dim_products.join(per_product, "product_id", "left").select(
        "*",
        F.coalesce(F.col("_orders"), zero).alias("total_orders"),
        F.coalesce(F.col("_units"), zero).alias("total_units_sold"),
        F.coalesce(F.col("_revenue"), zero).alias("total_revenue"),
    )
    return _contract_cols("fct_product_performance", joined)


def time_spine_day(
    spark: SparkSession,
    as_of: str | dt.date,
    start: str | dt.date = "2020-01-01",
    end: str | dt.date = "2029-01-01",
    years_back: int = 5,
    years_ahead: int = 3,
) -> DataFrame:
    """One row per day in [start, end), kept where as_of - 5 years < day < as_of + 3 years."""
    first, last = as_date(start), as_date(end)
    n_days = (last - first).days
    day = F.date_add(F.lit(first), F.col("id").cast("int"))
    anchor = F.lit(as_date(as_of))
    return (
        spark.range(0, max(n_days, 0))
        .select(day.alias("date_day"))
        .where(
            (F.col("date_day") > F.add_months(anchor, -12 * years_back))
            & (F.col("date_day") < F.add_months(anchor, 12 * years_ahead))
        )
    )
