"""Incremental refresh of the stored order fact table.

The table is stored by the month of ``order_date``; changes concentrate on recent months. Beside it lies one digest
for the rows of each order and month, for the lines of each order and for the attributes of each customer. A refresh
joins the digests of the current inputs with those of the last run. Keys whose digest differs lead to the months of
their orders, and only those months are computed and written again. The result equals a full rebuild whatever
changed: new, changed or deleted orders, lines, customers or regions.

Each refresh is a version of its own (``ledgerline.sources.versions``): the months that changed, the new digests and
a list of the folders that now make up the table, most of them in earlier versions. Readers switch to all of it at
once, and a refresh that stops halfway leaves table and digests as they were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.core import int_orders_enriched
from ledgerline.plans.models import ShopModels
from ledgerline.schemas import CONTRACTS
from ledgerline.sources.sinks import stage
from ledgerline.sources.tables import RawTables
from ledgerline.sources.versions import current, new_version, publish

FCT_SCHEMA = CONTRACTS["fct_orders"].schema
MONTH = "order_month_start"
NO_MONTH = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for rows without a month


def _month(ts: str) -> Column:
    return F.coalesce(F.trunc(F.col(ts).cast("date"), "month").cast("string"), F.lit(NO_MONTH))


def _digests(df: DataFrame, kind: str, key: str, month: Column | None = None) -> DataFrame:
    """(kind, id, month, digest): a digest of all rows of a key, whatever their order."""
    row = F.xxhash64(*df.columns).cast("decimal(38,0)")
    groups = df.groupBy(F.col(key).alias("id"), (F.lit("") if month is None else month).alias("month"))
    return groups.agg(F.xxhash64(F.sum(row), F.count(F.lit(1))).alias("digest")).select(F.lit(kind).alias("kind"), "id", "month", "digest")


def input_digests(raw: RawTables) -> DataFrame:
    customers = ShopModels(raw).dim_customers
    return (
        _digests(raw.orders, "order", "order_id", _month("created_at"))
        .unionByName(_digests(raw.order_items, "lines", "order_id"))
        .unionByName(_digests(customers, "customer", "customer_id"))
    )


def _changed_months(orders: DataFrame, now: DataFrame, before: DataFrame) -> set[str]:
    """Months of the orders whose own rows, lines or customer differ between two sets of digests."""
    keys = ["kind", "id", "month"]
    # null ids belong to one group like any other
    same = [now[k].eqNullSafe(before[k]) for k in keys]
    differ = ~now["digest"].eqNullSafe(before["digest"])
    changed = stage(now.join(before, same, "full").where(differ).select(*[F.coalesce(now[k], before[k]).alias(k) for k in keys]))
    of = lambda kind, key: changed.where(F.col("kind") == kind).select(F.col("id").alias(key)).distinct()
    placed = orders.select("order_id", "customer_id", _month("created_at").alias("month"))
    months = (
        changed.where("kind = 'order'").select("month")
        .union(placed.join(of("lines", "order_id"), "order_id", "left_semi").select("month"))
        .union(placed.join(of("customer", "customer_id"), "customer_id", "left_semi").select("month"))
    )
    return {r["month"] for r in months.distinct().collect()}  # as many rows as there are order months


def _folders(spark: SparkSession, path: str) -> dict[str, str] | None:
    """The folder of each month of the current table; None where nothing is stored."""
    version = current(spark, path)
    if version == path:
        return None
    return {r["month"]: r["folder"] for r in spark.read.parquet(f"{version}/months").collect()}


def refresh_fct_orders(raw: RawTables, path: str) -> DataFrame:
    """Bring the stored fct_orders at ``path`` up to date with ``raw``; returns a one-row report."""
    spark, version = raw.spark, new_version(path)
    folders = _folders(spark, path)
    input_digests(raw).write.parquet(f"{version}/digests")
    now = spark.read.parquet(f"{version}/digests")
    if folders is None:
        mode, folders, months = "full", {}, None
        orders = raw.orders
    else:
        mode = "incremental"
        months = _changed_months(raw.orders, now, spark.read.parquet(f"{current(spark, path)}/digests"))
        orders = raw.orders.where(_month("created_at").isin(sorted(months)))
        folders = {m: f for m, f in folders.items() if m not in months}
    if months is None or months:
        lines = raw.order_items if months is None else raw.order_items.join(orders.select("order_id").distinct(), "order_id", "left_semi")
        models = ShopModels(raw.replace(raw_orders=orders, raw_order_items=lines))
        models.use("int_orders_enriched", int_orders_enriched(models.stg_orders, models.stg_order_items, counted=raw.order_items))
        rebuilt = models.fct_orders.withColumn(MONTH, _month("order_date"))
        rebuilt.hint("rebalance", MONTH).write.partitionBy(MONTH).parquet(f"{version}/rows")
        # a month that lost all its orders has no folder any more
        written = [r["month"] for r in orders.select(_month("created_at").alias("month")).distinct().collect()]
        folders |= {m: f"{version}/rows/{MONTH}={m}" for m in written}
    listed = spark.createDataFrame(sorted(folders.items()), "month string, folder string")
    listed.coalesce(1).write.parquet(f"{version}/months")
    publish(spark, path, version)
    return spark.createDataFrame([(mode, len(folders) if months is None else len(months))], "mode string, rewritten_months int")


def read_fct_orders(spark: SparkSession, path: str) -> DataFrame:
    folders = sorted((_folders(spark, path) or {}).values())
    return spark.read.schema(FCT_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], FCT_SCHEMA)
