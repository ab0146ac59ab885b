"""Writers and readers of stored tables: full replace, append, delete, partitioned and dated snapshots.

Tables are Parquet folders. Writes go through Spark's committers, so a failed
task attempt leaves no partial output. A full replace writes the new rows once, as
a new version beside the old one, and then switches readers over in a single step
(``ledgerline.sources.versions``): a stop at any point leaves a whole table readable.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.functions import as_date
from ledgerline.session import new_run_folder
from ledgerline.sources.versions import current, new_version, publish

COMPRESSION = "zstd"  # smaller files than Spark's default


def with_docs(df: DataFrame, column_docs: Mapping[str, str]) -> DataFrame:
    """Attach column descriptions as column metadata (stored in the Parquet schema)."""
    for col, doc in column_docs.items():
        if col in df.columns:
            df = df.withMetadata(col, {**df.schema[col].metadata, "comment": doc})
    return df


def stage(df: DataFrame, column_docs: Mapping[str, str] | None = None) -> DataFrame:
    """``df`` computed once into a fresh folder, to be checked before it replaces a table."""
    df = with_docs(df, column_docs or {})
    folder = new_run_folder(df.sparkSession, "staged")
    df.write.option("compression", COMPRESSION).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def write_version(df: DataFrame, path: str, column_docs: Mapping[str, str] | None = None) -> str:
    """Write ``df`` as the next version of the table at ``path``, still unpublished; returns its folder."""
    version = new_version(path)
    with_docs(df, column_docs or {}).write.option("compression", COMPRESSION).parquet(version)
    return version


def write_table(df: DataFrame, path: str, column_docs: Mapping[str, str] | None = None) -> None:
    """Replace the table at ``path`` in full; column descriptions travel in the Parquet schema.

    ``df`` may also read from ``path``: the old rows stay where they are.
    """
    publish(df.sparkSession, path, write_version(df, path, column_docs))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table is stored at ``path``; errors other than its absence are raised."""
    try:
        spark.read.parquet(current(spark, path))
        return True
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The current rows of the table at ``path``."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(current(spark, path))


def write_catalog(spark: SparkSession, path: str, entries: Mapping[str, tuple[str, Mapping[str, str]]]) -> None:
    """Record table and column descriptions of stored tables in one small catalog table.

    ``entries`` maps a table name to (table description, column descriptions).
    The catalog is partitioned by table name, so each write replaces only the
    entries of the tables it names.
    """
    rows = [
        (table, description, column, doc)
        for table, (description, columns) in entries.items()
        for column, doc in ([(None, None)] + sorted(columns.items()))
    ]
    (
        spark.createDataFrame(rows, "table_name string, table_description string, column_name string, column_description string")
        .coalesce(1)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("table_name")
        .parquet(path)
    )


def append_rows(df: DataFrame, path: str) -> None:
    """Add rows to a table; existing files are left as they are."""
    df.write.mode("append").parquet(current(df.sparkSession, path))


def delete_rows(spark: SparkSession, path: str, predicate: Column, schema: StructType | None = None) -> DataFrame:
    """Remove the rows for which ``predicate`` is true and store the rest in place.

    A NULL predicate keeps the row.
    """
    remaining = read_table(spark, path, schema).where(~F.coalesce(predicate, F.lit(False)))
    write_table(remaining, path)
    return read_table(spark, path, schema)


def write_partitioned(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Replace the table at ``path`` in full by one partitioned by ``by``.

    Rows are rebalanced on the partition columns first: each folder gets few
    files, while adaptive execution still splits a hot partition across
    several tasks.
    """
    version = new_version(path)
    df.hint("rebalance", *by).write.partitionBy(*by).parquet(version)
    publish(df.sparkSession, path, version)


def write_snapshot(df: DataFrame, root: str, snapshot_date: str | dt.date, column: str = "snapshot_date") -> None:
    """Store ``df`` as the snapshot of one date; other dates stay untouched, the same date is replaced."""
    day = as_date(snapshot_date)
    (
        df.select(F.lit(day).alias(column), *df.columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(root)
    )


def read_snapshot(
    spark: SparkSession, root: str, at: str | dt.date | dt.datetime, schema: StructType, column: str = "snapshot_date"
) -> DataFrame:
    """The latest snapshot dated on or before ``at`` (empty before the first snapshot).

    Only the chosen date's partition is read: the date is resolved first from
    the partition column alone, then used as a literal partition filter.
    """
    day = at.date() if isinstance(at, dt.datetime) else as_date(at)
    snaps = read_table(spark, root, schema).select([f.name for f in schema.fields])
    latest = snaps.where(F.col(column) <= F.lit(day)).agg(F.max(column).alias("d")).first()["d"]
    if latest is None:
        return snaps.where(F.lit(False))
    return snaps.where(F.col(column) == F.lit(latest))
