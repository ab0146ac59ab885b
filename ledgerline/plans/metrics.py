"""Governed business metrics over the marts.

Each metric is a plain aggregation over one mart with its own filter, grouped
by the dimensions a caller asks for. Metrics from different marts are
aggregated separately and only then put side by side (full outer join on
NULL-safe keys), so customer measures are never weighted by order rows.

Time metrics (year-to-date, trailing three months, month-over-month) first
reduce orders to one row per day or month, so the calendar work scales with
the number of days, not the number of orders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import MONEY, mean, month_start, ratio, sum_or_zero

GroupKeys = Sequence[str | Column]

# ---------------------------------------------------------------------------
# order model (fct_orders)


def completed_revenue(order_revenue: str = "order_revenue", status: str = "status") -> Column:
    """Aggregate: order revenue of rows whose status is exactly 'completed', 0.00 when none."""
    return sum_or_zero(F.when(F.col(status) == "completed", F.col(order_revenue)))


def order_count(order_id: str = "order_id") -> Column:
    """Aggregate: distinct non-NULL order ids, any status."""
    return F.countDistinct(order_id)


def avg_order_value(order_revenue: str = "order_revenue") -> Column:
    """Aggregate: mean of non-NULL order revenue, any status, rounded to cents."""
    return mean(F.col(order_revenue), 2)


def total_revenue(fct_orders: DataFrame, by: GroupKeys = ("geography",)) -> DataFrame:
    """Completed-order revenue by the given dimensions (only groups with completed rows)."""
    return (
        fct_orders.where(F.col("status") == "completed")
        .groupBy(*by)
        .agg(sum_or_zero(F.col("order_revenue")).alias("total_revenue"))
    )


def order_metrics(fct_orders: DataFrame, by: GroupKeys, metrics: Sequence[str]) -> DataFrame:
    """Several order metrics in one aggregation: every group present in any row appears."""
    exprs = {
        "total_revenue": completed_revenue(),
        "order_count": order_count(),
        "avg_order_value": avg_order_value(),
    }
    return fct_orders.groupBy(*by).agg(*[exprs[m].alias(m) for m in metrics])


# ---------------------------------------------------------------------------
# customer model (fct_customer_lifetime_value)


def customer_count(clv: DataFrame, by: GroupKeys = ("geography",), name: str = "customer_count") -> DataFrame:
    """Distinct customers of the lifetime-value table, buyers or not."""
    return clv.groupBy(*by).agg(F.countDistinct("customer_id").alias(name))


def avg_ltv(clv: DataFrame, by: GroupKeys = ("ltv_segment",)) -> DataFrame:
    """Mean lifetime revenue (not the score), zeros included, rounded to cents."""
    return clv.groupBy(*by).agg(mean(F.col("total_revenue"), 2).alias("avg_ltv"))


def total_customer_revenue(clv: DataFrame, by: GroupKeys = ("ltv_segment",)) -> DataFrame:
    return clv.groupBy(*by).agg(F.sum("total_revenue").cast(MONEY).alias("total_customer_revenue"))


def customer_metrics(clv: DataFrame, by: GroupKeys) -> DataFrame:
    """Distinct customers and mean lifetime revenue in one aggregation."""
    return clv.groupBy(*by).agg(
        F.countDistinct("customer_id").alias("active_customers"),
        mean(F.col("total_revenue"), 2).alias("avg_ltv"),
    )


# ---------------------------------------------------------------------------
# product model (fct_product_performance)


def product_metrics(perf: DataFrame, by: GroupKeys = ("category_name",), metrics: Sequence[str] = ()) -> DataFrame:
    exprs = {
        "product_revenue": sum_or_zero(F.col("total_revenue")),
        "units_sold": F.coalesce(F.sum("total_units_sold"), F.lit(0)).cast("bigint"),
        "product_order_count": F.coalesce(F.sum("total_orders"), F.lit(0)).cast("bigint"),
    }
    return perf.groupBy(*by).agg(*[exprs[m].alias(m) for m in metrics])


# ---------------------------------------------------------------------------
# combining models


def side_by_side(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join of two aggregates on NULL-safe keys; one row per key found on either side."""
    renamed = right.select([F.col(k).alias(f"_r_{k}") for k in keys] + [c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        eq = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = eq if cond is None else cond & eq
    joined = left.join(renamed, cond, "full")
    key_cols = [F.coalesce(F.col(k), F.col(f"_r_{k}")).alias(k) for k in keys]
    others = [c for c in left.columns if c not in keys] + [c for c in right.columns if c not in keys]
    return joined.select(*key_cols, *others)


def revenue_per_customer(fct_orders: DataFrame, clv: DataFrame, by: Sequence[str] = ("geography",)) -> DataFrame:
    """Completed revenue divided by all customers (non-buyers included) of each group."""
    num = total_revenue(fct_orders, by)
    den = customer_count(clv, by)
    both = side_by_side(num, den, by)
    return both.select(
        *by,
        ratio(F.coalesce(F.col("total_revenue"), F.lit(0)), F.col("customer_count"), 2).alias(
            "revenue_per_customer"
        ),
    )


def revenue_by_customer_attribute(orders: DataFrame, clv: DataFrame, attribute: str) -> DataFrame:
    """Completed order revenue by a lifetime-value attribute of the ordering customer.

    ``orders`` holds one row per order, not yet joined to customers, so a hot
    account is summed before the shuffle and joins as a single row. Orders of
    unknown or NULL customers land in the NULL group. ``fct_orders`` holds an
    order once per row of its customer, and each such row meets every
    lifetime-value row; revenue is multiplied to match.
    """
    per_customer = orders.where(F.col("status") == "completed").groupBy("customer_id").agg(F.sum("order_revenue").alias("_rev"))
    attrs = clv.where(F.col("customer_id").isNotNull()).select(
        "customer_id",
        F.col(attribute).alias("_attr"),
        F.count(F.lit(1)).over(Window.partitionBy("customer_id")).alias("_rows"),
    )
    revenue = (F.col("_rev") * F.coalesce("_rows", F.lit(1))).cast("decimal(28,2)")
    joined = per_customer.join(attrs, "customer_id", "left").select("_attr", revenue.alias("_rev"))
    return joined.groupBy(F.col("_attr").alias(attribute)).agg(sum_or_zero(F.col("_rev")).alias("total_revenue"))


# ---------------------------------------------------------------------------
# time metrics


def _daily_revenue(fct_orders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return (
        fct_orders.where(F.col("order_date").isNotNull())
        .groupBy(*by, F.col("order_date").cast("date").alias("day"))
        .agg(F.sum("order_revenue").alias("rev"))
    )


def _calendar(daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every date from the first to the last day present, for every group of ``by``.

    The two bounds come back to the driver as scalars; each group row then
    expands its own day range, so no join is needed to build the grid.
    """
    bounds = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    if bounds["lo"] is None:
        return daily.select(*by, "day").where(F.lit(False))
    days = F.explode(F.sequence(F.lit(bounds["lo"]), F.lit(bounds["hi"]))).alias("day")
    if not by:
        return daily.sparkSession.range(1).select(days)
    return daily.select(*by).distinct().select(*by, days)


def _fill_grid(grid: DataFrame, values: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Left-join per-day values onto the calendar grid on the day and NULL-safe group keys."""
    renamed = values.select(*[F.col(k).alias(f"_v_{k}") for k in by], F.col("day").alias("_v_day"), F.col(value))
    cond = F.col("day") == F.col("_v_day")
    for k in by:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_v_{k}"))
    return grid.join(renamed, cond, "left").select(*by, "day", value)


def revenue_ytd(fct_orders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Running order revenue (all statuses) from 1 January to each calendar day, per group of ``by``."""
    by = list(by)
    daily = _daily_revenue(fct_orders, by).checkpoint()  # the calendar reads it too
    days = _fill_grid(_calendar(daily, by), daily, by, "rev")
    w = (
        Window.partitionBy(*by, F.year("day"))
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return days.select(
        *by,
        F.col("day").alias("metric_time__day"),
        F.sum("rev").over(w).cast(MONEY).alias("revenue_ytd"),
    )


def revenue_trailing_3m(fct_orders: DataFrame, months: int = 3, by: Sequence[str] = ()) -> DataFrame:
    """Order revenue (all statuses) over d - 3 months < day <= d, for every calendar day d and group.

    Each day's sum is fanned out to the (at most about 93) days whose window
    contains it, then summed per day: an equi-aggregation instead of a range
    join, linear in the number of days.
    """
    by = list(by)
    daily = _daily_revenue(fct_orders, by).checkpoint()  # the calendar reads it too
    fan = daily.select(
        *by,
        F.explode(F.sequence(F.col("day"), F.date_add(F.add_months(F.col("day"), months), 3))).alias("d"),
        F.col("day").alias("_from"),
        F.col("rev"),
    ).where(F.add_months(F.col("d"), -months) < F.col("_from"))
    window_sums = fan.groupBy(*by, F.col("d").alias("day")).agg(F.sum("rev").alias("trailing"))
    return _fill_grid(_calendar(daily, by), window_sums, by, "trailing").select(
        *by,
        F.col("day").alias("metric_time__day"),
        F.col("trailing").cast(MONEY).alias("revenue_trailing_3m"),
    )


def revenue_mom_growth(fct_orders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Month-over-month growth of completed revenue, in percent, per group of ``by``.

    Months listed: those with completed rows and the month right after each,
    up to the group's latest month with completed rows. R(m) is 0 for a month
    without completed rows; growth is NULL when the previous month had none or
    its revenue is 0. Everything after the first aggregation works on one row
    per group and month.
    """
    keys = list(by) or ["_all"]
    source = fct_orders if by else fct_orders.withColumn("_all", F.lit(0))
    monthly = (
        source.where((F.col("status") == "completed") & F.col("order_date").isNotNull())
        .groupBy(*keys, month_start(F.col("order_date")).alias("m"))
        .agg(sum_or_zero(F.col("order_revenue")).alias("r"))
    )
    following = monthly.select(*keys, F.add_months(F.col("m"), 1).cast("timestamp_ntz").alias("m"))
    candidates = monthly.select(*keys, "m").unionByName(following).distinct()

    def on(prefix: str, extra: Column | None = None) -> Column:
        cond = extra
        for k in keys:
            eq = F.col(k).eqNullSafe(F.col(prefix + k))
            cond = eq if cond is None else cond & eq
        return cond

    cur = monthly.select(*[F.col(k).alias("_c_" + k) for k in keys], F.col("m").alias("_c_m"), F.col("r").alias("r_cur"))
    prev = monthly.select(*[F.col(k).alias("_p_" + k) for k in keys], F.col("m").alias("_p_m"), F.col("r").alias("r_prev"))
    last = monthly.groupBy(*[F.col(k).alias("_l_" + k) for k in keys]).agg(F.max("m").alias("_last"))
    joined = (
        candidates.join(cur, on("_c_", F.col("_c_m") == F.col("m")), "left")
        .join(prev, on("_p_", F.col("_p_m") == F.add_months(F.col("m"), -1)), "left")
        .join(last, on("_l_"), "inner")
    )
    r_prev = F.col("r_prev")
    growth = F.when(r_prev != 0, ratio((F.coalesce(F.col("r_cur"), F.lit(0)) - r_prev) * 100, r_prev, 6))
    return joined.where(F.col("m") <= F.col("_last")).select(
        *by,
        F.col("m").alias("metric_time__month"),
        growth.alias("revenue_mom_growth"),
    )
