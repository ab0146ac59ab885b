"""Column data tests. Each returns the failing rows (or values) as a DataFrame; empty means pass.

Value-level tests aggregate before anything else, so only one row per
distinct failing value leaves the map side.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.dedupe import rows_per_key


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL, all columns unchanged, repeats included."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` carried by more than one row, with ``n_rows``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, accepted: Iterable[str]) -> DataFrame:
    """Distinct non-NULL values outside ``accepted`` (exact, case-sensitive), with ``n_rows``."""
    values = list(accepted)
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(values))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Distinct non-NULL child keys with no parent row, with the number of child rows carrying each."""
    counts = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))
    parents = parent.select(F.col(field).alias("_parent_key"))
    return counts.join(parents, F.col(column) == F.col("_parent_key"), "left_anti")


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Key values that are NULL or carried by more than one row: ``key_value``, ``n_rows``."""
    return (
        df.groupBy(F.col(key).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("key_value").isNull() | (F.col("n_rows") > 1))
    )


def check_constraints(marts: Mapping[str, DataFrame], keys: Mapping[str, str]) -> DataFrame:
    """NULL or repeated primary keys of several marts: ``model``, ``key_value``, ``n_rows``."""
    parts = [
        key_violations(marts[name], key).select(
            F.lit(name).alias("model"), F.col("key_value").cast("bigint"), F.col("n_rows")
        )
        for name, key in keys.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_tests(
    df: DataFrame,
    table: str,
    not_null: Sequence[str] = (),
    unique: Sequence[str] = (),
    accepted: Mapping[str, Sequence[str]] | None = None,
    relationships: Mapping[str, tuple[DataFrame, str]] | None = None,
    known_nulls: Mapping[str, int] | None = None,
) -> DataFrame:
    """Failure counts of many column tests on one table, one row per test.

    The columns with accepted values are stacked and counted together. A column
    that is only tested for NULL is reduced to whether it is NULL, so it leaves
    each task as two rows at most, and one whose NULLs are counted already
    (``known_nulls``) is not read at all. Unique columns have about as many values
    as rows, so each is dealt by value to tasks whose number follows the rows.
    Columns: table_name, column_name, test_name, failures.
    """
    accepted, relationships, known_nulls = accepted or {}, relationships or {}, known_nulls or {}
    values = {c: F.col(c).cast("string") for c in accepted}
    for c in not_null:
        if c not in known_nulls:
            values.setdefault(c, F.when(F.col(c).isNotNull(), F.lit("")))

    column, value, n = F.col("column"), F.col("value"), F.col("n")
    failures = {f"not_null|{c}": F.lit(known_nulls[c]) if c in known_nulls else F.sum(F.when((column == c) & value.isNull(), n)) for c in not_null}
    failures |= {f"accepted_values|{c}": F.count(F.when((column == c) & ~value.isin(list(v)), 1)) for c, v in accepted.items()}
    if values:
        stacked = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), v.alias("value")) for c, v in values.items()])).alias("s"))
        counted = stacked.groupBy("s.column", "s.value").agg(F.count(F.lit(1)).alias("n"))
    else:
        counted = df.sparkSession.range(1)
    parts = []
    if failures:
        wide = counted.agg(*[F.coalesce(f, F.lit(0)).cast("bigint").alias(name) for name, f in failures.items()])
        parts.append(wide.unpivot([], wide.columns, "test", "failures").select(
            F.lit(table).alias("table_name"),
            F.split("test", r"\|")[1].alias("column_name"),
            F.split("test", r"\|")[0].alias("test_name"),
            "failures",
        ))
    rows = df.count() if unique else 0
    failing = [("unique", c, rows_per_key(df.where(F.col(c).isNotNull()), c, rows).where("n_rows > 1")) for c in unique]
    failing += [("relationships", c, check_relationships(df, c, parent, field)) for c, (parent, field) in relationships.items()]
    for test, c, found in failing:
        parts.append(found.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
            F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.lit(test).alias("test_name"), "failures"
        ))
    return reduce(DataFrame.unionByName, parts)
