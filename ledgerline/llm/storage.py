"""Intermediate tables in the cluster's shared folder, which cut lineage and survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import new_run_folder

BROADCAST_IDS = 4_000_000  # about 64 MB


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and read back."""
    path = new_run_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def few_ids(ids: DataFrame) -> DataFrame:
    """Distinct ``ids``, stored; marked for broadcast if there are few enough, so that a join need not shuffle texts."""
    ids = stored(ids.distinct(), "ids")
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
