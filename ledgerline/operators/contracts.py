"""Enforcement of a published table's column contract."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)


class ContractViolation(ValueError):
    """A DataFrame does not fit the declared columns of the table it would be published as."""


_NUMERIC = (DecimalType, IntegerType, LongType)


def _convertible(src: DataType, dst: DataType) -> bool:
    if src == dst:
        return True
    if isinstance(dst, (IntegerType, LongType)) and isinstance(src, DecimalType):
        return src.scale == 0  # a fraction would be cut off
    if isinstance(dst, _NUMERIC):
        return isinstance(src, _NUMERIC)
    if isinstance(dst, TimestampNTZType):
        return isinstance(src, DateType)  # the other way would cut off the time of day
    if isinstance(dst, StringType):
        return isinstance(src, StringType)
    if isinstance(dst, BooleanType):
        return isinstance(src, BooleanType)
    return False


def enforce_contract(df: DataFrame, contract: StructType, table: str = "table") -> DataFrame:
    """Check names and types against ``contract``; return the columns in contract order and types.

    Fails (``ContractViolation``) on a missing column, an extra column or a
    type that cannot be converted without changing its meaning. Decimal casts
    round half away from zero; a value too large for its type fails the job
    at run time, whatever the session's ANSI setting.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    want = [f.name for f in contract.fields]
    missing = [c for c in want if c not in have]
    if missing:
        raise ContractViolation(f"{table}: missing contract column(s) {missing}")
    extra = [c for c in have if c not in set(want)]
    if extra:
        raise ContractViolation(f"{table}: column(s) {extra} are not in the contract")
    for f in contract.fields:
        if not _convertible(have[f.name], f.dataType):
            raise ContractViolation(
                f"{table}: column {f.name} of type {have[f.name].simpleString()} "
                f"cannot become {f.dataType.simpleString()}"
            )

    def converted(name: str, to: DataType) -> Column:
        if have[name] == to:
            return F.col(name)
        value = F.col(name).try_cast(to)
        lost = F.col(name).isNotNull() & value.isNull()
        error = F.raise_error(F.lit(f"{table}: a value of {name} does not fit {to.simpleString()}"))
        return F.when(lost, error.cast(to)).otherwise(value).alias(name)

    return df.select([converted(f.name, f.dataType) for f in contract.fields])
