"""The model graph: every staging model, intermediate model and mart as a lazy DataFrame.

``ShopModels`` wires the model functions together for one set of raw tables
and one ``as_of`` date. Nothing runs until an action; each property builds its
plan once, so downstream marts share the same upstream plan objects and
Catalyst sees one tree per query.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame

from ledgerline.functions import as_date
from ledgerline.plans import core, finance, marketing, staging
from ledgerline.sources.sinks import stage
from ledgerline.sources.tables import RawTables

DEFAULT_AS_OF = dt.date(2026, 12, 31)
ALL_MODELS = (
    "stg_customers",
    "stg_orders",
    "stg_order_items",
    "stg_products",
    "stg_aws_regions",
    "int_orders_enriched",
    "int_customer_orders",
    "dim_customers",
    "fct_customer_lifetime_value",
    "fct_orders",
    "fct_revenue_by_region",
    "dim_products",
    "fct_product_performance",
    "time_spine_day",
    "mart_customer_segments",
    "mart_region_performance",
    "fct_revenue_recognised",
    "fct_product_revenue",
    "fct_geography_pnl",
)
SHARED_MODELS = (
    "int_orders_enriched",
    "int_customer_orders",
    "dim_customers",
    "fct_orders",
    "fct_customer_lifetime_value",
    "fct_revenue_by_region",
    "fct_product_performance",
    "mart_customer_segments",
)


class ShopModels:
    """Lazy DataFrames for the whole model graph of one shop."""

    def __init__(self, raw: RawTables, as_of: str | dt.date = DEFAULT_AS_OF):
        self.raw = raw
        self.spark = raw.spark
        self.as_of = as_date(as_of)
        self.written: dict = {}  # marts that a build of this instance has stored, with what it counted

    def use(self, name: str, df: DataFrame) -> None:
        """Make downstream models read ``df`` for ``name``."""
        self.__dict__[name] = df

    # staging
    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.raw.customers)

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.raw.orders)

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return staging.stg_order_items(self.raw.order_items)

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.raw.products)

    @cached_property
    def stg_aws_regions(self) -> DataFrame:
        return staging.stg_aws_regions(self.raw.regions)

    # intermediate
    @cached_property
    def int_orders_enriched(self) -> DataFrame:
        return core.int_orders_enriched(self.stg_orders, self.stg_order_items)

    @cached_property
    def int_customer_orders(self) -> DataFrame:
        return core.int_customer_orders(self.stg_customers, self.int_orders_enriched)

    # core marts
    @cached_property
    def dim_customers(self) -> DataFrame:
        return core.dim_customers(self.stg_customers, self.stg_aws_regions)

    @cached_property
    def fct_customer_lifetime_value(self) -> DataFrame:
        return core.fct_customer_lifetime_value(self.int_customer_orders, self.stg_aws_regions, self.as_of)

    @cached_property
    def fct_orders(self) -> DataFrame:
        return core.fct_orders(self.int_orders_enriched, self.dim_customers)

    @cached_property
    def fct_revenue_by_region(self) -> DataFrame:
        return core.fct_revenue_by_region(self.fct_orders)

    @cached_property
    def dim_products(self) -> DataFrame:
        return core.dim_products(self.stg_products, self.raw.categories)

    @cached_property
    def fct_product_performance(self) -> DataFrame:
        return core.fct_product_performance(self.stg_order_items, self.stg_orders, self.dim_products)

    @cached_property
    def time_spine_day(self) -> DataFrame:
        return core.time_spine_day(self.spark, self.as_of)

    # marketing
    @cached_property
    def mart_customer_segments(self) -> DataFrame:
        return marketing.mart_customer_segments(self.fct_customer_lifetime_value, self.int_orders_enriched, self.as_of)

    @cached_property
    def mart_region_performance(self) -> DataFrame:
        return marketing.mart_region_performance(self.fct_revenue_by_region, self.dim_customers)

    # finance
    @cached_property
    def fct_revenue_recognised(self) -> DataFrame:
        return finance.fct_revenue_recognised(self.fct_orders)

    @cached_property
    def fct_product_revenue(self) -> DataFrame:
        return finance.fct_product_revenue(self.fct_product_performance)

    @cached_property
    def fct_geography_pnl(self) -> DataFrame:
        return finance.fct_geography_pnl(self.fct_revenue_by_region)

    def model(self, name: str) -> DataFrame:
        return getattr(self, name)

    def store_shared(self, names: tuple[str, ...] = SHARED_MODELS) -> None:
        """Compute models that others build on once, in dependency order; all further use reads the stored rows."""
        for name in names:
            self.use(name, stage(self.model(name)))

    def register_views(self, names: tuple[str, ...] = ALL_MODELS) -> None:
        """Expose models to SQL (``spark.sql("select ... from fct_orders")``) without storing them."""
        for name in names:
            self.model(name).createOrReplaceTempView(name)
