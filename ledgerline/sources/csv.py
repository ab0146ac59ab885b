"""Loading raw tables from CSV exports with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerline.schemas import RAW_SCHEMAS
from ledgerline.sources.sinks import read_table, write_table
from ledgerline.sources.tables import RAW_TABLES


def load_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read UTF-8 CSV with a header under a declared schema; a malformed line fails the load.

    Quoted fields may hold commas, doubled quotes and line breaks; an empty
    unquoted field is NULL, an empty quoted field is an empty string; blanks
    around values are data and are kept.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
        .option("enforceSchema", False)
        .csv(path)
    )


def load_raw_tables(spark: SparkSession, csv_folder: str, raw_folder: str) -> DataFrame:
    """Load every raw table's CSV export and replace the stored raw table; one row per table.

    A malformed line fails the load before the stored table is touched.
    """
    counts = []
    for name in RAW_TABLES:
        target = os.path.join(raw_folder, f"{name}.parquet")
        write_table(load_csv(spark, os.path.join(csv_folder, name), RAW_SCHEMAS[name]), target)
        counts.append(
            read_table(spark, target).groupBy().count().selectExpr(f"'{name}' AS table_name", "count AS rows_loaded")
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
