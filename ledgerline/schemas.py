"""Declared schemas: the raw tables as loaded, and the published contracts.

Schemas are written as ``name type`` lists, the way a data team documents them,
and turned into Spark ``StructType`` objects. Every column is nullable: finding
NULLs is the data tests' job, not the loader's.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_SIMPLE: dict[str, DataType] = {
    "bigint": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
}


def _type(name: str) -> DataType:
    name = name.strip()
    if name.startswith("decimal("):
        precision, scale = name[len("decimal(") : -1].split(",")
        return DecimalType(int(precision), int(scale))
    return _SIMPLE[name]


def struct(columns: str) -> StructType:
    """``'a bigint, b decimal(10,2)'`` -> StructType (decimal commas are handled)."""
    fields, depth, cur = [], 0, ""
    for ch in columns:
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        if ch == "," and depth == 0:
            fields.append(cur)
            cur = ""
        else:
            cur += ch
    fields.append(cur)
    out = []
    for f in fields:
        name, typ = f.strip().split(" ", 1)
        out.append(StructField(name, _type(typ), True))
    return StructType(out)


# Raw tables as the loaders land them.
RAW_SCHEMAS: dict[str, StructType] = {
    "raw_customers": struct(
        "customer_id bigint, first_name string, last_name string, email string, company string, "
        "country string, aws_region string, customer_tier string, created_at timestamp_ntz"
    ),
    "raw_orders": struct(
        "order_id bigint, customer_id bigint, status string, created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "raw_order_items": struct(
        "order_item_id bigint, order_id bigint, product_id bigint, quantity int, unit_price decimal(10,2)"
    ),
    "raw_products": struct(
        "product_id bigint, name string, category_id bigint, price decimal(10,2), sku string, is_active boolean"
    ),
    "raw_product_categories": struct("category_id bigint, name string, description string"),
    "cloud_regions": struct("region_code string, region_name string, geography string, primary_az string"),
    "order_updates": struct(
        "seq_no bigint, order_id bigint, customer_id bigint, status string, created_at timestamp_ntz, "
        "updated_at timestamp_ntz, emitted_at timestamp_ntz"
    ),
}


@dataclass(frozen=True)
class Contract:
    """A published table's columns, key and documentation."""

    name: str
    schema: StructType
    key: str | None
    description: str
    column_docs: dict[str, str]


def _contract(name: str, columns: str, key: str | None, description: str, docs: dict[str, str] | None = None):
    return Contract(name, struct(columns), key, description, docs or {})


CONTRACTS: dict[str, Contract] = {
    c.name: c
    for c in [
        _contract(
            "dim_customers",
            "customer_id bigint, full_name string, email string, company string, country string, "
            "aws_region string, region_name string, geography string, customer_tier string, "
            "customer_since timestamp_ntz",
            "customer_id",
            "Customer dimension with hosting region name and geography.",
            {"customer_id": "Customer account key", "geography": "AMER, EMEA or APAC of the customer's region"},
        ),
        _contract(
            "fct_customer_lifetime_value",
            "customer_id bigint, full_name string, email string, company string, country string, "
            "aws_region string, region_name string, geography string, customer_tier string, "
            "customer_since timestamp_ntz, total_orders bigint, total_revenue decimal(18,2), "
            "avg_order_value decimal(18,2), first_order_at timestamp_ntz, last_order_at timestamp_ntz, "
            "order_tenure_days bigint, ltv_score decimal(18,2), ltv_segment string",
            "customer_id",
            "Per customer lifetime revenue over completed orders, recency-boosted score and value segment.",
            {
                "total_revenue": "Revenue of completed orders",
                "ltv_score": "total_revenue, boosted by 20% for a completed order in the last 90 days",
                "ltv_segment": "champion, loyal, potential or new, by total_revenue",
            },
        ),
        _contract(
            "fct_orders",
            "order_id bigint, customer_id bigint, customer_name string, company string, aws_region string, "
            "region_name string, geography string, customer_tier string, status string, is_completed boolean, "
            "order_date timestamp_ntz, order_month timestamp_ntz, item_count bigint, total_units bigint, "
            "order_revenue decimal(12,2)",
            "order_id",
            "Order fact table of every status with customer and region attributes.",
            {"order_revenue": "Sum of line totals; NULL for an order without lines"},
        ),
        _contract(
            "fct_revenue_by_region",
            "order_month timestamp_ntz, geography string, aws_region string, region_name string, "
            "unique_customers bigint, total_orders bigint, total_revenue decimal(12,2), "
            "avg_order_value decimal(12,2), revenue_per_customer decimal(12,2)",
            None,
            "Monthly completed-order revenue by geography and hosting region.",
        ),
        _contract(
            "dim_products",
            "product_id bigint, product_name string, sku string, category_id bigint, category_name string, "
            "list_price decimal(10,2), is_active boolean",
            "product_id",
            "Product dimension with category name, inactive products included.",
            {"product_id": "Catalog product key", "category_name": "Name of the product's category; NULL when unknown"},
        ),
        _contract(
            "fct_product_performance",
            "product_id bigint, product_name string, sku string, category_name string, list_price decimal(10,2), "
            "is_active boolean, total_orders bigint, total_units_sold bigint, total_revenue decimal(12,2), "
            "avg_selling_price decimal(10,2)",
            "product_id",
            "Per product orders, units, revenue and mean selling price over completed orders.",
            {
                "total_orders": "Distinct completed orders with the product",
                "avg_selling_price": "Unweighted mean unit price over completed order lines; NULL when unsold",
            },
        ),
    ]
}

# Marts outside the core build: columns as published, no enforced contract.
MART_SCHEMAS: dict[str, StructType] = {
    "mart_customer_segments": struct(
        "customer_id bigint, full_name string, email string, company string, aws_region string, "
        "region_name string, geography string, customer_tier string, total_orders bigint, "
        "total_revenue decimal(18,2), ltv_segment string, last_order_date timestamp_ntz, orders_last_90d bigint, "
        "marketing_segment string, is_winback_candidate boolean, is_upsell_candidate boolean"
    ),
    "mart_region_performance": struct(
        "order_month timestamp_ntz, geography string, total_orders bigint, total_revenue decimal(12,2), "
        "avg_order_value decimal(12,2), active_customers bigint, total_registered_customers bigint, "
        "activation_rate decimal(18,6)"
    ),
    "fct_revenue_recognised": struct(
        "order_id bigint, customer_id bigint, customer_name string, company string, aws_region string, "
        "region_name string, geography string, customer_tier string, status string, order_date timestamp_ntz, "
        "order_month timestamp_ntz, order_revenue decimal(12,2), recognised_revenue decimal(12,2), "
        "returned_amount decimal(12,2), finance_period timestamp_ntz"
    ),
    "fct_product_revenue": struct(
        "product_id bigint, product_name string, sku string, category_name string, list_price decimal(10,2), "
        "total_orders bigint, total_units_sold bigint, total_revenue decimal(12,2), "
        "avg_selling_price decimal(10,2), avg_discount_rate decimal(18,6), gross_revenue decimal(12,2)"
    ),
    "fct_geography_pnl": struct(
        "order_month timestamp_ntz, geography string, aws_region string, region_name string, total_orders bigint, "
        "total_revenue decimal(12,2), avg_order_value decimal(12,2), unique_customers bigint, "
        "fiscal_quarter string, prev_month_revenue decimal(12,2), mom_growth_rate decimal(18,6)"
    ),
}
