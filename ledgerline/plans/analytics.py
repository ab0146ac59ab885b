"""Analytics over the marts: finance close, reconciliation, sketches, cohorts, affinity and churn features."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import MONEY, as_date, midnight, ratio, sum_or_zero
from ledgerline.plans.staging import dealt_by_order


def revenue_recognition_by_period(fct_revenue_recognised: DataFrame) -> DataFrame:
    """Recognised and returned revenue per finance period and geography."""
    return fct_revenue_recognised.groupBy("finance_period", "geography").agg(
        sum_or_zero(F.col("recognised_revenue")).alias("recognised_revenue"),
        sum_or_zero(F.col("returned_amount")).alias("returned_amount"),
        F.count(F.lit(1)).alias("n_orders"),
    )


def reconcile_revenue(
    clv: DataFrame, revenue_by_region: DataFrame, product_performance: DataFrame, recognised: DataFrame, fct_orders: DataFrame
) -> DataFrame:
    """Completed revenue as five marts and the headline metric see it, and each one's gap to the regional mart.

    Five single-row sums are stacked; the gap is taken against the regional
    mart's row through a window over those five rows.
    """
    def total(df: DataFrame, source: str, col: str) -> DataFrame:
        return df.agg(sum_or_zero(F.col(col)).alias("completed_revenue")).select(
            F.lit(source).alias("source"), "completed_revenue"
        )

    parts = [
        total(clv, "fct_customer_lifetime_value", "total_revenue"),
        total(revenue_by_region, "fct_revenue_by_region", "total_revenue"),
        total(product_performance, "fct_product_performance", "total_revenue"),
        total(recognised, "fct_revenue_recognised", "recognised_revenue"),
        total(fct_orders.where(F.col("status") == "completed"), "metric_total_revenue", "order_revenue"),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    base = F.max(F.when(F.col("source") == "fct_revenue_by_region", F.col("completed_revenue"))).over(
        Window.partitionBy(F.lit(1))
    )
    return stacked.select("source", "completed_revenue", (F.col("completed_revenue") - base).cast(MONEY).alias("difference"))


def approx_customers_by_region_month(fct_orders: DataFrame, lg_size: int = 14) -> DataFrame:
    """Estimated distinct buying customers per order month and geography.

    Every group gets one HyperLogLog sketch of 2^``lg_size`` registers, merged map-side whatever the number
    of orders or the weight of one customer.
    """
    return (
        fct_orders.where(F.col("is_completed"))
        .groupBy("order_month", "geography")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", F.lit(lg_size))).alias("estimate"))
        .select("order_month", "geography", F.coalesce("estimate", F.lit(0)).cast("bigint").alias("approx_customers"))
    )


def order_value_quantiles_by_geography(fct_orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of completed order revenue per geography.

    ``percentile_approx`` keeps a mergeable quantile summary per group; its
    rank error is at most n / accuracy.
    """
    q = F.percentile_approx("order_revenue", [0.5, 0.9, 0.99], accuracy)
    return (
        fct_orders.where(F.col("is_completed") & F.col("order_revenue").isNotNull())
        .groupBy("geography")
        .agg(F.count(F.lit(1)).alias("n_orders"), q.alias("_q"))
        .select(
            "geography",
            "n_orders",
            F.col("_q")[0].cast("decimal(12,2)").alias("p50"),
            F.col("_q")[1].cast("decimal(12,2)").alias("p90"),
            F.col("_q")[2].cast("decimal(12,2)").alias("p99"),
        )
    )


def customer_cohort_retention(stg_orders: DataFrame) -> DataFrame:
    """Customers active in each month since their first completed order's month, per cohort.

    Orders are first reduced to distinct (customer, month) pairs, so a hot
    account contributes at most one row per month to the cohort join.
    """
    active = (
        stg_orders.where(F.col("is_completed") & F.col("customer_id").isNotNull() & F.col("created_at").isNotNull())
        .select("customer_id", F.col("order_month").alias("month"))
        .distinct()
    )
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months_since = F.months_between(F.col("month"), F.col("cohort_month")).cast("int")
    counts = (
        active.join(cohorts, "customer_id")
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return counts.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        ratio(F.col("active_customers"), F.col("cohort_size"), 6).alias("retention_rate"),
    )


def product_affinity_pairs(stg_orders: DataFrame, stg_order_items: DataFrame, top: int = 1000) -> DataFrame:
    """The product pairs bought together in the most completed orders (exact top ``top``).

    Every order's products are paired once, each pair in order of product id, and counted map-side.
    """
    lines, completed = dealt_by_order(
        stg_order_items.where(F.col("product_id").isNotNull()).select("order_id", "product_id"),
        stg_orders.where(F.col("is_completed")).select("order_id"),
    )
    baskets = lines.join(completed, "order_id", "left_semi").distinct()
    other = baskets.select("order_id", F.col("product_id").alias("product_b"))
    best = (
        baskets.withColumnRenamed("product_id", "product_a")
        .join(other, "order_id")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("n_orders"))
        .orderBy(F.desc("n_orders"), "product_a", "product_b")
        .limit(top)
    )
    orders = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    of = lambda side: orders.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}"))
    return best.join(of("a"), "product_a").join(of("b"), "product_b").select(
        "product_a", "product_b", "n_orders", "orders_a", "orders_b"
    )


def revenue_by_category_month(stg_orders: DataFrame, stg_order_items: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Completed line revenue, units and distinct orders per product category and order month.

    Lines pair with completed order rows as in the product mart (a repeated
    order row repeats its lines); lines of unknown products fall in the NULL
    category. Lines get their category first and then meet their orders, so each order
    counts once per category in the task that holds it.
    """
    products = dim_products.select(F.col("product_id").alias("_pid"), "category_name")
    named = stg_order_items.join(products, F.col("product_id") == F.col("_pid"), "left")
    lines, completed = dealt_by_order(
        named.select("order_id", "category_name", "quantity", "line_total"),
        stg_orders.where(F.col("is_completed")).select("order_id", "order_month"),
        counted=stg_order_items,
    )
    per_order = (
        lines.join(completed, "order_id", "inner")
        .groupBy("order_id", "order_month", "category_name")
        .agg(F.sum("line_total").alias("_rev"), F.sum("quantity").alias("_units"))
    )
    return per_order.groupBy("category_name", "order_month").agg(
        sum_or_zero(F.col("_rev")).alias("revenue"),
        F.coalesce(F.sum("_units"), F.lit(0)).cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("orders"),
    )


def churn_features(
    raw_customers: DataFrame, int_orders_enriched: DataFrame, as_of: str | dt.date, recent_months: int = 3
) -> DataFrame:
    """Recency, frequency and revenue features per customer as of a date.

    Only orders placed on or before ``as_of`` count, so the same job gives
    point-in-time features for any past date.
    """
    day = as_date(as_of)
    anchor = F.lit(day)
    recent_from = F.add_months(anchor, -recent_months)
    orders = int_orders_enriched.where(
        F.col("is_completed")
        & F.col("customer_id").isNotNull()
        & (F.col("created_at") < midnight(day + dt.timedelta(days=1)))
    )
    order_day = F.col("created_at").cast("date")
    recent = (order_day > recent_from) & (order_day <= anchor)
    per_customer = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders_total"),
        sum_or_zero(F.col("order_revenue")).alias("revenue_total"),
        F.count(F.when(recent, F.lit(1))).alias("orders_3m"),
        sum_or_zero(F.when(recent, F.col("order_revenue"))).alias("revenue_3m"),
        F.max(order_day).alias("_last"),
    )
    customers = raw_customers.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min(F.col("created_at").cast("date")).alias("_since")
    )
    joined = customers.join(per_customer, "customer_id", "left")
    zero = F.lit(0)
    return joined.select(
        "customer_id",
        F.coalesce(F.col("orders_total"), zero).cast("bigint").alias("orders_total"),
        F.coalesce(F.col("revenue_total"), zero).cast(MONEY).alias("revenue_total"),
        F.coalesce(F.col("orders_3m"), zero).cast("bigint").alias("orders_3m"),
        F.coalesce(F.col("revenue_3m"), zero).cast(MONEY).alias("revenue_3m"),
        F.datediff(anchor, F.col("_last")).cast("int").alias("days_since_last_order"),
        F.datediff(anchor, F.col("_since")).cast("int").alias("tenure_days"),
    )


def churn_labels(int_orders_enriched: DataFrame, as_of: str | dt.date, horizon_days: int = 90) -> DataFrame:
    """1.0 for customers with no completed order in the ``horizon_days`` after ``as_of``."""
    day = as_date(as_of)
    window = (F.col("created_at") >= midnight(day + dt.timedelta(days=1))) & (
        F.col("created_at") < midnight(day + dt.timedelta(days=1 + horizon_days))
    )
    buyers = (
        int_orders_enriched.where(F.col("is_completed") & F.col("customer_id").isNotNull() & window)
        .select("customer_id")
        .distinct()
        .withColumn("_bought", F.lit(True))
    )
    return buyers
