"""Staging models: typed, lightly normalised projections of the raw tables.

Every staging model keeps every input row (no filter, no de-duplication), so
each is a pure projection that Catalyst fuses into the scan's codegen stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import month_start

LINES_PER_TASK = 500_000


def stg_customers(raw_customers: DataFrame) -> DataFrame:
    """Customers with full_name, lower-cased email and tier; one row per input row."""
    c = F.col
    return raw_customers.select(
        c("customer_id").cast("bigint").alias("customer_id"),
        c("first_name"),
        c("last_name"),
        # concat is NULL when either part is NULL
        F.concat(c("first_name"), F.lit(" "), c("last_name")).alias("full_name"),
        F.lower(c("email")).alias("email"),
        c("company"),
        c("country"),
        c("aws_region"),
        F.lower(c("customer_tier")).alias("customer_tier"),
        c("created_at").cast("timestamp_ntz").alias("created_at"),
    )


def stg_orders(raw_orders: DataFrame) -> DataFrame:
    """Orders with lower-cased status, completed flag and order month."""
    c = F.col
    status = F.lower(c("status"))
    return raw_orders.select(
        c("order_id").cast("bigint").alias("order_id"),
        c("customer_id").cast("bigint").alias("customer_id"),
        status.alias("status"),
        c("created_at").cast("timestamp_ntz").alias("created_at"),
        c("updated_at").cast("timestamp_ntz").alias("updated_at"),
        F.coalesce(status == F.lit("completed"), F.lit(False)).alias("is_completed"),
        month_start(c("created_at")).alias("order_month"),
    )


def line_total(quantity: Column, unit_price: Column) -> Column:
    return (quantity * unit_price).cast("decimal(18,2)")


def stg_order_items(raw_order_items: DataFrame) -> DataFrame:
    """Order lines with line_total = quantity x unit_price, exact in decimal."""
    c = F.col
    quantity = c("quantity").cast("int")
    unit_price = c("unit_price").cast("decimal(10,2)")
    return raw_order_items.select(
        c("order_item_id").cast("bigint").alias("order_item_id"),
        c("order_id").cast("bigint").alias("order_id"),
        c("product_id").cast("bigint").alias("product_id"),
        quantity.alias("quantity"),
        unit_price.alias("unit_price"),
        line_total(quantity, unit_price).alias("line_total"),
    )


def stg_products(raw_products: DataFrame) -> DataFrame:
    """Catalog with renamed columns; values unchanged."""
    c = F.col
    return raw_products.select(
        c("product_id").cast("bigint").alias("product_id"),
        c("name").alias("product_name"),
        c("category_id").cast("bigint").alias("category_id"),
        c("price").cast("decimal(10,2)").alias("list_price"),
        c("sku"),
        c("is_active").cast("boolean").alias("is_active"),
    )


def stg_aws_regions(cloud_regions: DataFrame) -> DataFrame:
    """Hosting regions with the geography upper-cased ('Emea' -> 'EMEA')."""
    c = F.col
    return cloud_regions.select(
        c("region_code"),
        c("region_name"),
        F.upper(c("geography")).alias("geography"),
        c("primary_az"),
    )


def line_tasks(lines: DataFrame) -> int:
    """Number of tasks that order lines are dealt to: it follows their count, so what one task holds does not grow with the tables."""
    return max(lines.sparkSession.sparkContext.defaultParallelism, lines.count() // LINES_PER_TASK + 1)


def order_totals(lines: DataFrame) -> DataFrame:
    """Line revenue per order."""
    priced = stg_order_items(lines).where(F.col("order_id").isNotNull()).select("order_id", "line_total")
    dealt = priced.repartition(line_tasks(lines), "order_id")
    return dealt.groupBy("order_id").agg(F.sum("line_total").cast("decimal(18,2)").alias("order_revenue"))


def dealt_by_order(lines: DataFrame, orders: DataFrame, counted: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Order lines and orders dealt to tasks by order_id, without NULLs, ready to be joined and grouped per order.

    Lines that are costly to count can be counted by the table that they come from, ``counted``.
    """
    tasks = line_tasks(counted or lines)
    dealt = lambda rows: rows.where(F.col("order_id").isNotNull()).repartition(tasks, "order_id")
    return dealt(lines), dealt(orders)
