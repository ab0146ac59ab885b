"""Scans of the raw tables and of stored marts.

A folder holds one Parquet dataset per table (``<folder>/<name>.parquet``). The
reader projects to the declared schema, so a scan only ever carries declared
columns and Catalyst can prune and push filters into the Parquet reader.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from ledgerline.schemas import RAW_SCHEMAS
from ledgerline.sources.versions import current

RAW_TABLES = (
    "raw_customers",
    "raw_orders",
    "raw_order_items",
    "raw_products",
    "raw_product_categories",
    "cloud_regions",
)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one raw table of ``folder`` under its declared schema (no footer schema inference)."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(current(spark, table_path(folder, name)))


@dataclass
class RawTables:
    """The six raw tables of the shop, read lazily from one folder.

    Tables can be replaced by DataFrames (``RawTables.of``), which is how
    derived or cleaned inputs are fed to the same models.
    """

    spark: SparkSession
    folder: str | None = None
    overrides: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def of(cls, spark: SparkSession, folder: str | None = None, **tables: DataFrame) -> RawTables:
        return cls(spark, folder, dict(tables))

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        if self.folder is None:
            raise KeyError(f"no folder and no DataFrame given for {name}")
        return read_raw(self.spark, self.folder, name)

    def replace(self, **tables: DataFrame) -> RawTables:
        return RawTables(self.spark, self.folder, {**self.overrides, **tables})

    @property
    def customers(self) -> DataFrame:
        return self.table("raw_customers")

    @property
    def orders(self) -> DataFrame:
        return self.table("raw_orders")

    @property
    def order_items(self) -> DataFrame:
        return self.table("raw_order_items")

    @property
    def products(self) -> DataFrame:
        return self.table("raw_products")

    @property
    def categories(self) -> DataFrame:
        return self.table("raw_product_categories")

    @property
    def regions(self) -> DataFrame:
        return self.table("cloud_regions")

    @property
    def order_updates(self) -> DataFrame:
        return self.table("order_updates")
