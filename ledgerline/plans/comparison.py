"""Comparing two versions of a keyed table before its readers move to the new one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.sinks import stage, write_table


def compare_versions(old: DataFrame, new: DataFrame, key: str, review_path: str) -> DataFrame:
    """How many keys were added, removed, modified, repeated or stayed identical, and which columns differ.

    Both tables have the same columns. One row per ``row_status`` with its number of keys (``column_name`` NULL),
    and one per column that differs in modified rows. The old and the new row of every modified key are stored at
    ``review_path``. A key that a version repeats is not compared.
    """
    columns = [c for c in old.columns if c != key]

    def by_key(df: DataFrame, side: str) -> DataFrame:
        # the greatest row of a key is its only one where it counts
        return df.groupBy(F.col(key).alias(f"{side}_key")).agg(F.count(F.lit(1)).alias(f"{side}_n"), F.max(F.struct(*columns)).alias(side))

    both = by_key(old, "old").join(by_key(new, "new"), F.col("old_key").eqNullSafe(F.col("new_key")), "full")
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns]))
    status = (
        F.when(F.greatest("old_n", "new_n") > 1, "repeated")
        .when(F.col("new_n").isNull(), "removed")
        .when(F.col("old_n").isNull(), "added")
        .when(F.size(differing) == 0, "identical")
        .otherwise("modified")
    )
    # rows that did not change are only counted, so they are stored without their columns
    marked = both.select(F.coalesce("old_key", "new_key").alias(key), "old", "new", status.alias("row_status"), differing.alias("differing"))
    modified = F.col("row_status") == "modified"
    compared = stage(marked.select(key, "row_status", *[F.when(modified, F.col(c)).alias(c) for c in ("old", "new", "differing")]))
    write_table(compared.where(modified).drop("row_status"), review_path)
    count = F.count(F.lit(1)).alias(f"n_{key.removesuffix('_id')}s")
    keys = compared.groupBy("row_status").agg(count).withColumn("column_name", F.lit(None).cast("string"))
    per_column = compared.where(modified).select("row_status", F.explode("differing").alias("column_name")).groupBy("row_status", "column_name").agg(count)
    return per_column.unionByName(keys)
