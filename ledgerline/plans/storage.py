"""Physical layouts of stored marts: orders partitioned for pruning, lifetime value as dated snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from ledgerline.functions import as_date
from ledgerline.schemas import CONTRACTS
from ledgerline.sources.sinks import read_table, write_partitioned

FCT_ORDERS_SCHEMA = CONTRACTS["fct_orders"].schema
# The month partition is a date: a timestamp partition value would be read
# back in the session time zone. order_month itself stays in the data files.
MONTH_PARTITION = "order_month_start"
ORDER_PARTITIONS = ("geography", MONTH_PARTITION)
LTV_SNAPSHOT_SCHEMA = StructType(
    [StructField("snapshot_date", DateType(), True), *CONTRACTS["fct_customer_lifetime_value"].schema.fields]
)


def _partitioned_schema() -> StructType:
    fields = [f for f in FCT_ORDERS_SCHEMA.fields if f.name != "geography"]
    return StructType([*fields, StructField("geography", StringType(), True), StructField(MONTH_PARTITION, DateType(), True)])


def write_orders_partitioned(fct_orders: DataFrame, path: str) -> None:
    """Replace ``path`` with fct_orders partitioned by geography and the month of order_date."""
    rows = fct_orders.withColumn(MONTH_PARTITION, F.trunc(F.col("order_date").cast("date"), "month"))
    write_partitioned(rows, path, ORDER_PARTITIONS)


def read_orders_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """Read the folder back with the declared column types (no partition type inference)."""
    return read_table(spark, path, _partitioned_schema()).select([f.name for f in FCT_ORDERS_SCHEMA.fields])


def scan_orders_partitions(
    spark: SparkSession, path: str, geography: str, start: str | dt.date, end_exclusive: str | dt.date
) -> DataFrame:
    """Orders of one geography with start <= order_date < end, reading only the matching partitions."""
    lo, hi = as_date(start), as_date(end_exclusive)
    month_lo = lo.replace(day=1)
    table = read_table(spark, path, _partitioned_schema())
    pruned = table.where(
        (F.col("geography") == geography)
        & (F.col(MONTH_PARTITION) >= F.lit(month_lo))
        & (F.col(MONTH_PARTITION) < F.lit(hi))
    )
    rows = pruned.where(
        (F.col("order_date") >= F.lit(lo).cast("timestamp_ntz")) & (F.col("order_date") < F.lit(hi).cast("timestamp_ntz"))
    )
    return rows.select([f.name for f in FCT_ORDERS_SCHEMA.fields])
