"""One winner per key, and an account of every row that lost.

The winner of a key is the greatest row under an ordering given as a list of
columns (NULL lowest, strings in byte order). It is found with
``max(struct(...))`` per key: an ordinary aggregate with a map-side partial
step, so a key that holds a large share of all rows is reduced on every
executor before the shuffle instead of landing whole in one task, as a
window over the key would.

Most keys of a table have one row, which needs no comparison. The rows per key
are therefore counted first, from the key column alone, and only rows that
share their key are grouped, joined and shuffled in full.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS_PER_TASK = 1_000_000
BROADCAST_KEYS = 1_000_000


def rows_per_key(df: DataFrame, key: str, rows: int) -> DataFrame:
    """(key_value, n_rows) for every value of ``key``, NULL included, in a table of ``rows`` rows.

    The number of tasks follows the number of rows, so what one task holds does not grow with the table.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, rows // KEYS_PER_TASK + 1)
    keys = df.select(F.col(key).alias("key_value")).repartition(tasks, "key_value")
    return keys.groupBy("key_value").agg(F.count(F.lit(1)).alias("n_rows"))


def split_shared(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(rows that have their ``key`` to themselves, rows that share it or have none)."""
    shared = rows_per_key(df.where(F.col(key).isNotNull()), key, df.count()).where("n_rows > 1")
    shared = shared.select(F.col("key_value").alias("_shared")).checkpoint(eager=True)
    if shared.count() <= BROADCAST_KEYS:
        shared = F.broadcast(shared)
    marked = df.join(shared, F.col(key) == F.col("_shared"), "left")
    alone = F.col(key).isNotNull() & F.col("_shared").isNull()
    return marked.where(alone).select(*df.columns), marked.where(~alone).select(*df.columns)


def winners(df: DataFrame, key: str, order: Sequence[str | Column], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the row greatest by ``order`` (then by the remaining columns).

    ``columns`` are the output columns (default: all of ``df``); identical rows
    count as one.
    """
    columns = list(columns or df.columns)
    # each column travels once: named order columns are output columns too, and the key is the group
    places = {c: f"_o{i}" for i, c in enumerate(order) if isinstance(c, str)} | {key: None}
    ranked = F.struct(
        *[(F.col(c) if isinstance(c, str) else c).alias(f"_o{i}") for i, c in enumerate(order)],
        *[F.col(c).alias(c) for c in columns if c not in places],
    )
    best = df.groupBy(F.col(key).alias("_key")).agg(F.max(ranked).alias("_best"))
    return best.select(*[F.col("_key" if c == key else f"_best.{places.get(c, c)}").alias(c) for c in columns])


def _row_equal(columns: Sequence[str], left: str, right: str) -> Column:
    cond = None
    for c in columns:
        eq = F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
        cond = eq if cond is None else cond & eq
    return cond


def split_winners(
    df: DataFrame, key: str, order: Sequence[str | Column], loser_reason: str = "superseded"
) -> tuple[DataFrame, DataFrame]:
    """(winners, losers): losers are every other input row, exact repeats of the winner included.

    Identical rows are first counted once per distinct content, so repeated
    copies never travel through the shuffle one by one. Losers carry a
    ``reason``: ``exact_repeat`` for extra copies of the winning row, else
    ``loser_reason``. For rows that share a key, both results come from one
    checkpointed intermediate, so the winner aggregation and its join run once
    for the two outputs.
    """
    columns = df.columns
    alone, shared = split_shared(df, key)
    best = winners(shared, key, order, columns)
    copies = shared.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    marked = (
        copies.alias("c")
        .join(best.alias("w"), F.col(f"c.{key}").eqNullSafe(F.col(f"w.{key}")), "left")
        .select(
            *[F.col(f"c.{c}").alias(c) for c in columns],
            F.col("_copies"),
            F.coalesce(_row_equal(columns, "c", "w"), F.lit(False)).alias("_is_winner"),
        )
        .checkpoint(eager=True)
    )
    kept = alone.unionByName(marked.where(F.col("_is_winner")).select(*columns))
    n_lost = F.when(F.col("_is_winner"), F.col("_copies") - 1).otherwise(F.col("_copies"))
    reason = F.when(F.col("_is_winner"), F.lit("exact_repeat")).otherwise(F.lit(loser_reason))
    losers = (
        marked.where(n_lost > 0)
        .select(*columns, reason.alias("reason"), F.explode(F.sequence(F.lit(1).cast("bigint"), n_lost.cast("bigint"))).alias("_copy"))
        .drop("_copy")
    )
    return kept, losers


def validate_keyed_rows(
    df: DataFrame, key: str, required: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """(passing, quarantined) rows of a table whose ``key`` must identify one row.

    A key fails when a ``required`` column is NULL in one of its rows or when
    its rows are not all identical; identical repeats of a passing row are
    kept once and the extra copies quarantined. Passing plus quarantined rows
    account for every input row.
    """
    columns = df.columns
    alone, shared = split_shared(df, key)
    copies = shared.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = copies.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_versions"))
    marked = copies.join(per_key, F.col(key).eqNullSafe(F.col("_k")), "left").drop("_k")
    null_reason = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in required])
    reason = F.coalesce(
        null_reason, F.when(F.col("_versions") > 1, F.lit(f"conflicting_rows_for_{key}"))
    )
    # both outputs of rows that share a key come from one checkpointed intermediate
    marked = marked.withColumn("_reason", reason).checkpoint(eager=True)
    passing = alone.where(null_reason.isNull()).unionByName(marked.where(F.col("_reason").isNull()).select(*columns))
    n_out = F.when(F.col("_reason").isNull(), F.col("_copies") - 1).otherwise(F.col("_copies"))
    quarantined = (
        marked.where(n_out > 0)
        .select(
            *columns,
            F.coalesce(F.col("_reason"), F.lit("exact_repeat")).alias("reason"),
            F.explode(F.sequence(F.lit(1).cast("bigint"), n_out.cast("bigint"))).alias("_copy"),
        )
        .drop("_copy")
    )
    return passing, quarantined.unionByName(alone.select(*columns, null_reason.alias("reason")).where("reason IS NOT NULL"))
