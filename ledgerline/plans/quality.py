"""The declared column tests of raw tables, staging models and marts, and their report.

Failures are counted as the tests define them: NOT NULL counts rows, unique
counts distinct repeated values, accepted values counts distinct values
outside the list, relationships counts distinct orphan keys. A failing test
never stops the run; the report is one small DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.checks import column_tests

# Accepted values of the categorical columns.
ORDER_STATUSES = ("pending", "completed", "returned", "cancelled")
GEOGRAPHIES = ("AMER", "EMEA", "APAC")
CUSTOMER_TIERS = ("starter", "growth", "enterprise")
LTV_SEGMENTS = ("champion", "loyal", "potential", "new")
MARKETING_SEGMENTS = ("champion", "loyal", "at_risk", "potential", "lapsed", "never_purchased")


@dataclass(frozen=True)
class TableTests:
    not_null: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    accepted: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    # column -> (parent table, parent column)
    relationships: Mapping[str, tuple[str, str]] = field(default_factory=dict)

    @property
    def count(self) -> int:
        return len(self.not_null) + len(self.unique) + len(self.accepted) + len(self.relationships)


# Declared tests by table. The hosting-region source is declared as aws_regions;
# its rows are the cloud_regions table (see SOURCE_TABLES).
DECLARED_TESTS: dict[str, TableTests] = {
    "raw_customers": TableTests(("customer_id", "email", "created_at"), ("customer_id", "email")),
    "raw_orders": TableTests(
        ("order_id", "customer_id", "status"),
        ("order_id",),
        {"status": ORDER_STATUSES},
        {"customer_id": ("raw_customers", "customer_id")},
    ),
    "raw_order_items": TableTests(("order_item_id", "order_id", "product_id"), ("order_item_id",)),
    "raw_products": TableTests(("product_id", "sku"), ("product_id", "sku")),
    "raw_product_categories": TableTests(("category_id",), ("category_id",)),
    "aws_regions": TableTests(("region_code", "geography"), ("region_code",), {"geography": GEOGRAPHIES}),
    "stg_customers": TableTests(
        ("customer_id", "email", "aws_region", "created_at"),
        ("customer_id", "email"),
        {"customer_tier": CUSTOMER_TIERS},
    ),
    "stg_orders": TableTests(("order_id", "customer_id"), ("order_id",), {"status": ORDER_STATUSES}),
    "stg_order_items": TableTests(("order_item_id",), ("order_item_id",)),
    "stg_products": TableTests(("product_id",), ("product_id",)),
    "stg_aws_regions": TableTests(("region_code", "geography"), ("region_code",), {"geography": GEOGRAPHIES}),
    "int_orders_enriched": TableTests(("order_id",), ("order_id",)),
    "int_customer_orders": TableTests(("customer_id",), ("customer_id",)),
    "dim_customers": TableTests(
        ("customer_id", "email"),
        ("customer_id", "email"),
        {"geography": GEOGRAPHIES, "customer_tier": CUSTOMER_TIERS},
    ),
    "fct_customer_lifetime_value": TableTests(
        ("customer_id", "total_revenue"), ("customer_id",), {"ltv_segment": LTV_SEGMENTS}
    ),
    "fct_orders": TableTests(("order_id",), ("order_id",)),
    "fct_revenue_by_region": TableTests(("order_month", "geography")),
    "dim_products": TableTests(("product_id", "sku"), ("product_id", "sku")),
    "fct_product_performance": TableTests(("product_id",), ("product_id",)),
    "mart_customer_segments": TableTests(
        ("customer_id",), ("customer_id",), {"marketing_segment": MARKETING_SEGMENTS}
    ),
    "mart_region_performance": TableTests(("order_month", "geography")),
    "fct_revenue_recognised": TableTests(("order_id", "recognised_revenue"), ("order_id",)),
    "fct_product_revenue": TableTests(("product_id",), ("product_id",)),
    "fct_geography_pnl": TableTests(("order_month", "geography")),
}


# declared source name -> table that holds its rows
SOURCE_TABLES = {"aws_regions": "cloud_regions"}


def run_data_tests(
    table: Callable[[str], DataFrame],
    select: Mapping[str, TableTests] | Iterable[str] | None = None,
    known_nulls: Mapping[str, Mapping[str, int]] | None = None,
) -> DataFrame:
    """Run the declared tests; ``table(name)`` supplies each tested table or model.

    ``select`` limits the run to some tables (their names, or name-to-tests
    mappings of one's own). ``known_nulls`` has NULL counts by table and column
    that are known from writing a table. Returns one row per test: table_name, column_name,
    test_name, failures, status.
    """
    if select is None:
        tests = DECLARED_TESTS
    elif isinstance(select, Mapping):
        tests = select
    else:
        tests = {name: DECLARED_TESTS[name] for name in select}
    parts = []
    for name, spec in tests.items():
        df = table(name)
        rels = {c: (table(parent), field_) for c, (parent, field_) in spec.relationships.items()}
        parts.append(column_tests(df, name, spec.not_null, spec.unique, spec.accepted, rels, (known_nulls or {}).get(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name",
        "column_name",
        "test_name",
        "failures",
        F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"),
    )
