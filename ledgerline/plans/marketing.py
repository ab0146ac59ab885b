"""Marketing marts: customer segments with campaign flags, and regional activation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import as_date, midnight, ratio
from ledgerline.plans.core import RECENCY_DAYS
from ledgerline.schemas import MART_SCHEMAS


def _publish(name: str, df: DataFrame) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in MART_SCHEMAS[name].fields])


def marketing_segment(ltv_segment, recent, total_orders) -> F.Column:
    """First matching rule wins."""
    return (
        F.when((ltv_segment == "champion") & recent, "champion")
        .when(ltv_segment.isin("champion", "loyal") & recent, "loyal")
        .when(ltv_segment.isin("champion", "loyal"), "at_risk")
        .when(ltv_segment == "potential", "potential")
        .when(total_orders == 0, "never_purchased")
        .otherwise("lapsed")
    )


def mart_customer_segments(
    fct_customer_lifetime_value: DataFrame,
    int_orders_enriched: DataFrame,
    as_of: str | dt.date,
    recency_days: int = RECENCY_DAYS,
) -> DataFrame:
    """One row per lifetime-value row with recent activity, marketing segment and campaign flags.

    Recent orders are summed per customer before they meet any customer row, so a hot account joins as one row. The
    order mart repeats an order for each row of its customer, and the number of recent orders counts them all.
    """
    cutoff = midnight(as_date(as_of) - dt.timedelta(days=recency_days))
    recent_orders = (
        int_orders_enriched.where(F.col("is_completed") & (F.col("created_at") >= cutoff) & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.max("created_at").alias("last_order_date"), F.count(F.lit(1)).alias("_orders"))
    )
    rows = F.count(F.lit(1)).over(Window.partitionBy("customer_id"))
    joined = fct_customer_lifetime_value.withColumn("_rows", rows).join(recent_orders, "customer_id", "left")
    joined = joined.withColumn("_recent", F.col("_orders") * F.col("_rows")).drop("_orders", "_rows")
    orders_last_90d = F.coalesce(F.col("_recent"), F.lit(0))
    recent = orders_last_90d > 0
    seg = F.col("ltv_segment")
    out = joined.select(
        "*",
        orders_last_90d.alias("orders_last_90d"),
        marketing_segment(seg, recent, F.col("total_orders")).alias("marketing_segment"),
        (~recent & (F.col("total_revenue") > 0)).alias("is_winback_candidate"),
        ((seg == "potential") & (F.col("total_orders") >= 2)).alias("is_upsell_candidate"),
    ).drop("_recent")
    return _publish("mart_customer_segments", out)


def mart_region_performance(fct_revenue_by_region: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Regional monthly revenue with active against all registered customers of the geography."""
    registered = dim_customers.where(F.col("customer_id").isNotNull() & F.col("geography").isNotNull()).groupBy(
        F.col("geography").alias("_geography")
    ).agg(F.count(F.lit(1)).alias("total_registered_customers"))
    # one row per geography: adaptive execution sees the few rows and broadcasts them
    joined = fct_revenue_by_region.join(registered, F.col("geography") == F.col("_geography"), "left")
    out = joined.select(
        "order_month",
        "geography",
        "total_orders",
        "total_revenue",
        "avg_order_value",
        F.col("unique_customers").alias("active_customers"),
        "total_registered_customers",
        ratio(F.col("unique_customers"), F.col("total_registered_customers"), 6).alias("activation_rate"),
    )
    return _publish("mart_region_performance", out)
