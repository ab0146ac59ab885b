"""Finance marts: revenue recognition, product discounts and the geography P&L."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import quarter_label, ratio
from ledgerline.schemas import MART_SCHEMAS


def _publish(name: str, df: DataFrame) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in MART_SCHEMAS[name].fields])


def fct_revenue_recognised(fct_orders: DataFrame) -> DataFrame:
    """Per order row: revenue recognised when completed, amount returned, finance period."""
    revenue = F.col("order_revenue")
    zero = F.lit(0).cast("decimal(12,2)")
    out = fct_orders.select(
        "*",
        F.when(F.col("status") == "completed", revenue).otherwise(zero).alias("recognised_revenue"),
        F.when(F.col("status") == "returned", revenue).otherwise(zero).alias("returned_amount"),
        F.col("order_month").alias("finance_period"),
    )
    return _publish("fct_revenue_recognised", out)


def fct_product_revenue(fct_product_performance: DataFrame) -> DataFrame:
    """Per product revenue with the mean discount from list price (a fraction, may be negative)."""
    price = F.col("list_price")
    # (list - mean) / list is 1 - mean / list exactly; rounding the exact value once
    discount = F.when(price > 0, ratio(price - F.col("avg_selling_price"), price, 6)).otherwise(F.lit(0))
    out = fct_product_performance.select(
        "*",
        discount.alias("avg_discount_rate"),
        F.col("total_revenue").alias("gross_revenue"),
    )
    return _publish("fct_product_revenue", out)


def fct_geography_pnl(fct_revenue_by_region: DataFrame) -> DataFrame:
    """Regional monthly revenue with quarter label, previous row's revenue and growth fraction.

    The window is partitioned by (geography, aws_region) over an already
    aggregated monthly table: at most regions x months rows in total.
    """
    w = Window.partitionBy("geography", "aws_region").orderBy(F.col("order_month").asc_nulls_first())
    prev = F.lag("total_revenue").over(w)
    with_prev = fct_revenue_by_region.select("*", prev.alias("prev_month_revenue"))
    p = F.col("prev_month_revenue")
    growth = F.when(p > 0, ratio(F.col("total_revenue") - p, p, 6))
    out = with_prev.select(
        "*",
        quarter_label(F.col("order_month")).alias("fiscal_quarter"),
        growth.alias("mom_growth_rate"),
    )
    return _publish("fct_geography_pnl", out)
