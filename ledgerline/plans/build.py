"""Mart builds: compute, check, store and report, in dependency order.

Every mart is written once, as a new version of its table. One pass over its tested columns then counts its rows and
NULLs, another over its key column checks the key, and readers are switched to the new version. A core mart whose key is broken stays unpublished. Later builds of
the same run read what this run wrote, published or not, so they never mix in an older version.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.contracts import enforce_contract
from ledgerline.operators.dedupe import rows_per_key
from ledgerline.plans import cleaning
from ledgerline.plans.models import ShopModels
from ledgerline.plans.quality import DECLARED_TESTS, SOURCE_TABLES, run_data_tests
from ledgerline.schemas import CONTRACTS, MART_SCHEMAS
from ledgerline.sources.sinks import read_table, stage, table_exists, write_catalog, write_table, write_version
from ledgerline.sources.tables import RAW_TABLES, RawTables
from ledgerline.sources.versions import publish

CORE_MARTS = (
    "dim_customers",
    "fct_customer_lifetime_value",
    "fct_orders",
    "fct_revenue_by_region",
    "dim_products",
    "fct_product_performance",
    "time_spine_day",
)
MARKETING_MARTS = ("mart_customer_segments", "mart_region_performance")
MART_DESCRIPTIONS = {
    "mart_customer_segments": "Marketing segment and win-back and upsell flags per customer.",
    "mart_region_performance": "Monthly regional revenue with active against all registered customers of the geography.",
    "fct_revenue_recognised": "Per order, revenue recognised when completed and amount returned, by finance period.",
    "fct_product_revenue": "Per product revenue with the mean discount from list price.",
    "fct_geography_pnl": "Monthly regional revenue with quarter label, previous month's revenue and growth.",
}
FINANCE_MARTS = ("fct_revenue_recognised", "fct_product_revenue", "fct_geography_pnl")
MART_KEYS = {
    **{name: contract.key for name, contract in CONTRACTS.items()},
    "mart_customer_segments": "customer_id",
    "fct_revenue_recognised": "order_id",
    "fct_product_revenue": "product_id",
}
TEST_REPORT = "data_test_results"
CATALOG = "_catalog"


def mart_path(root: str, name: str) -> str:
    return os.path.join(root, name)


@dataclass(frozen=True)
class WrittenMart:
    """Rows, NULLs by tested column and revenue of a mart, and its rows whose key is NULL or repeated."""

    rows: int
    nulls: dict[str, int]
    total_revenue: Decimal | None
    key_failures: int


def _measure(mart: DataFrame, key: str | None, tested: Sequence[str]) -> WrittenMart:
    """All counts of a written mart from one pass over its columns, and its broken keys from the key column alone."""
    counts = {"rows": F.count(F.lit(1))} | {f"null_{c}": F.count(F.when(F.col(c).isNull(), 1)) for c in tested}
    if "total_revenue" in mart.columns:
        counts["revenue"] = F.sum("total_revenue")
    seen = mart.agg(*[value.alias(name) for name, value in counts.items()]).first().asDict()
    broken = 0
    if key is not None:
        violations = rows_per_key(mart, key, seen["rows"]).where("key_value IS NULL OR n_rows > 1")
        broken = violations.agg(F.sum("n_rows").alias("broken")).first()["broken"] or 0
    return WrittenMart(seen["rows"], {c: seen[f"null_{c}"] for c in tested}, seen.get("revenue"), broken)


def _store(models: ShopModels, out: str, name: str) -> WrittenMart:
    """Write one mart and publish it, unless its contract declares a key that does not hold."""
    contract = CONTRACTS.get(name)
    df, docs = models.model(name), {}
    if contract is not None:
        df, docs = enforce_contract(df, contract.schema, name), contract.column_docs
    elif name in MART_SCHEMAS:
        df = df.select([f.name for f in MART_SCHEMAS[name].fields])
    tested = DECLARED_TESTS[name].not_null if name in DECLARED_TESTS else ()
    version = write_version(df, mart_path(out, name), docs)
    written = models.spark.read.schema(df.schema).parquet(version)
    mart = _measure(written, MART_KEYS.get(name), tested)
    if contract is None or mart.key_failures == 0:
        publish(models.spark, mart_path(out, name), version)
    models.use(name, written)
    models.written[name] = mart
    return mart


def _report(models: ShopModels, rows: list[tuple], schema: str) -> DataFrame:
    return models.spark.createDataFrame(rows, schema)


def build_platform_marts(models: ShopModels, out: str) -> DataFrame:
    """Build, check and store the core marts and the calendar; one report row per mart.

    A mart is published only when its key holds.
    """
    models.use("int_orders_enriched", stage(models.int_orders_enriched))
    marts = {name: _store(models, out, name) for name in CORE_MARTS}
    described = {
        name: (CONTRACTS[name].description, CONTRACTS[name].column_docs) if name in CONTRACTS else ("One row per calendar day.", {})
        for name, mart in marts.items()
        if mart.key_failures == 0
    }
    write_catalog(models.spark, mart_path(out, CATALOG), described)
    rows = [(name, mart.rows, mart.key_failures, mart.key_failures == 0) for name, mart in marts.items()]
    return _report(models, rows, "model string, row_count bigint, key_failures bigint, written boolean")


def stored_or_built(models: ShopModels, out: str, names: Sequence[str]) -> None:
    """Point the model graph at stored marts, except for those that this run has built itself."""
    for name in names:
        path = mart_path(out, name)
        if name not in models.written and table_exists(models.spark, path):
            models.use(name, read_table(models.spark, path))


def build_marketing_marts(models: ShopModels, out: str) -> DataFrame:
    """Build and store the two marketing marts from the core marts."""
    stored_or_built(models, out, CORE_MARTS)
    marts = {name: _store(models, out, name) for name in MARKETING_MARTS}
    rows = [(name, mart.rows, mart.key_failures, True) for name, mart in marts.items()]
    write_catalog(models.spark, mart_path(out, CATALOG), {n: (MART_DESCRIPTIONS[n], {}) for n in MARKETING_MARTS})
    return _report(models, rows, "model string, row_count bigint, key_failures bigint, written boolean")


def build_finance_marts(models: ShopModels, out: str) -> DataFrame:
    """Build and store the three finance marts from the core marts."""
    stored_or_built(models, out, CORE_MARTS)
    marts = {name: _store(models, out, name) for name in FINANCE_MARTS}
    rows = [(name, mart.rows, mart.nulls.get("recognised_revenue", 0), True) for name, mart in marts.items()]
    write_catalog(models.spark, mart_path(out, CATALOG), {n: (MART_DESCRIPTIONS[n], {}) for n in FINANCE_MARTS})
    return _report(models, rows, "model string, row_count bigint, null_recognised bigint, written boolean")


def build_all_marts(models: ShopModels, out: str) -> DataFrame:
    """Core, marketing and finance builds in order, then every data test; one row per mart."""
    core = build_platform_marts(models, out).select("model", "row_count", "written")
    marketing = build_marketing_marts(models, out).select("model", "row_count", "written")
    finance = build_finance_marts(models, out).select("model", "row_count", "written")

    models.store_shared(("int_customer_orders",))  # the one tested model that is neither a projection nor stored

    def tested(name: str) -> DataFrame:
        name = SOURCE_TABLES.get(name, name)
        return models.raw.table(name) if name in RAW_TABLES else models.model(name)

    tests = run_data_tests(tested, known_nulls={name: mart.nulls for name, mart in models.written.items()})
    write_table(tests, mart_path(out, TEST_REPORT))
    write_catalog(models.spark, mart_path(out, CATALOG), {TEST_REPORT: ("Result of every declared column test.", {})})
    stored_tests = read_table(models.spark, mart_path(out, TEST_REPORT))
    failed = stored_tests.where(F.col("status") == "fail").groupBy(F.col("table_name").alias("model")).agg(
        F.count(F.lit(1)).alias("failed_tests")
    )
    marts = core.unionByName(marketing).unionByName(finance)
    # both sides are a handful of rows (one per mart)
    return marts.join(F.broadcast(failed), "model", "left").select(
        "model", "row_count", "written", F.coalesce(F.col("failed_tests"), F.lit(0)).cast("bigint").alias("failed_tests")
    )


def publish_clean_marts(raw: RawTables, as_of: dt.date, out: str) -> DataFrame:
    """Clean the raw tables, then build and store every mart from the clean rows; one row per mart.

    Rows that lose or fail are stored beside the marts with the reason. With one
    row per customer, order and line, every mart's key holds.
    """
    models = ShopModels(clean_raw_tables(raw, out), as_of)
    build_platform_marts(models, out)
    build_marketing_marts(models, out)
    build_finance_marts(models, out)
    rows = [
        (name, mart.rows, mart.total_revenue, mart.key_failures, mart.key_failures == 0)
        for name, mart in models.written.items()
    ]
    return _report(
        models, rows, "model string, row_count bigint, total_revenue decimal(18,2), key_failures bigint, written boolean"
    )


def clean_raw_tables(raw: RawTables, out: str) -> RawTables:
    """``raw`` with one row per customer, order and valid order line; removed rows are stored in ``out`` with the reason."""
    clean = {}
    for name, (kept, removed) in {
        "raw_customers": cleaning.dedupe_raw_customers(raw.customers),
        "raw_orders": cleaning.dedupe_raw_orders(raw.orders),
        "raw_order_items": cleaning.quarantine_bad_order_lines(raw.order_items),
    }.items():
        write_table(removed, mart_path(out, f"{name}_quarantine"))
        clean[name] = stage(kept)
    return raw.replace(**clean)
