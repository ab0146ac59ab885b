"""Ask for metrics by name, sliced by dimensions, filtered and limited to a date range.

``query_metrics(models, ["total_revenue", "active_customers"], group_by=["geography"])``
is the programmatic form of a metrics query. Each metric belongs to one mart
(orders, customers or products). Dimensions are named as

* a column of the metric's own mart (``"geography"``, ``"ltv_segment"``),
* ``"<entity>__<column>"`` — ``order__``, ``customer__`` or ``product__`` — where an
  order metric may reach customer columns through the customer entity
  (many orders to one customer), or
* ``"metric_time__<grain>"`` / ``"<entity>__<time column>__<grain>"`` with grain day, week,
  month, quarter or year (the period's first day, as a date).

Every mart is filtered and aggregated on its own and only then joined to the
others on NULL-safe group keys, so customer measures are never weighted by
order rows. Ratios are taken after the join; declared fills (0 for counts and
revenue sums) are applied last. Year-to-date, trailing-three-month and
month-over-month metrics need their time grain and are delegated to
``ledgerline.plans.metrics``.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import MONEY, as_date, mean, ratio, sum_or_zero
from ledgerline.plans import metrics as m
from ledgerline.plans.models import ShopModels

ENTITY_OF_MODEL = {"orders": "order", "customers": "customer", "products": "product"}
DEFAULT_TIME = {"orders": "order_date", "customers": "customer_since", "products": None}
GRAINS = ("day", "week", "month", "quarter", "year")


@dataclass(frozen=True)
class Metric:
    model: str
    aggregate: Callable[[], Column]
    fill_zero: bool = False


SIMPLE_METRICS: dict[str, Metric] = {
    "total_revenue": Metric("orders", lambda: sum_or_zero(F.when(F.col("status") == "completed", F.col("order_revenue"))), True),
    "order_count": Metric("orders", lambda: F.countDistinct("order_id"), True),
    "avg_order_value": Metric("orders", lambda: mean(F.col("order_revenue"), 2)),
    "active_customers": Metric("customers", lambda: F.countDistinct("customer_id"), True),
    "customer_count": Metric("customers", lambda: F.countDistinct("customer_id"), True),
    "avg_ltv": Metric("customers", lambda: mean(F.col("total_revenue"), 2)),
    "total_customer_revenue": Metric("customers", lambda: F.sum("total_revenue").cast(MONEY)),
    "product_revenue": Metric("products", lambda: sum_or_zero(F.col("total_revenue")), True),
    "units_sold": Metric("products", lambda: F.coalesce(F.sum("total_units_sold"), F.lit(0)).cast("bigint"), True),
    "product_order_count": Metric("products", lambda: F.coalesce(F.sum("total_orders"), F.lit(0)).cast("bigint"), True),
}
# ratio metrics: numerator and denominator metrics
RATIO_METRICS = {"revenue_per_customer": ("total_revenue", "customer_count")}
TIME_METRICS = {"revenue_ytd", "revenue_trailing_3m", "revenue_mom_growth"}


def _model_frame(models: ShopModels, model: str) -> DataFrame:
    if model == "orders":
        return models.fct_orders
    if model == "customers":
        return models.fct_customer_lifetime_value
    return models.fct_product_performance.withColumn("snapshot_date", F.lit(models.as_of))


def _period_start(col: Column, grain: str) -> Column:
    if grain not in GRAINS:
        raise ValueError(f"unknown time grain {grain!r}; use one of {GRAINS}")
    day = col.cast("date")
    return day if grain == "day" else F.trunc(day, grain)


def _resolve(models: ShopModels, model: str, frame: DataFrame, name: str) -> tuple[DataFrame, Column]:
    """(frame, column expression) for one group-by name on one mart; raises when unreachable."""
    own = ENTITY_OF_MODEL[model]
    parts = name.split("__")
    if parts[0] == "metric_time" and len(parts) == 2:
        time_col = DEFAULT_TIME[model] or "snapshot_date"
        return frame, _period_start(F.col(time_col), parts[1]).alias(name)
    if len(parts) == 1:
        if name not in frame.columns:
            raise ValueError(f"{name!r} is not a dimension of the {model} model")
        return frame, F.col(name).alias(name)
    entity, column = parts[0], parts[1]
    grain = parts[2] if len(parts) == 3 else None
    if entity == own:
        if column not in frame.columns:
            raise ValueError(f"{name!r} is not a dimension of the {model} model")
        expr = F.col(column) if grain is None else _period_start(F.col(column), grain)
        return frame, expr.alias(name)
    if entity == "customer" and model == "orders":
        # many orders to one customer: attach the customer's column, then aggregate
        clv = models.fct_customer_lifetime_value
        if column not in clv.columns:
            raise ValueError(f"{name!r} is not a customer dimension")
        # named as asked, so a where clause can refer to it too
        attr = name
        attrs = clv.where(F.col("customer_id").isNotNull()).select(F.col("customer_id").alias("_cid"), F.col(column).alias(attr))
        frame = frame.join(attrs, F.col("customer_id") == F.col("_cid"), "left").drop("_cid")
        expr = F.col(attr) if grain is None else _period_start(F.col(attr), grain)
        return frame, expr.alias(name)
    raise ValueError(f"{name!r} cannot be reached from the {model} model")


def _aggregate(
    models: ShopModels,
    model: str,
    names: Sequence[str],
    group_by: Sequence[str],
    where: Column | str | None,
    start: dt.date | None,
    end: dt.date | None,
) -> DataFrame:
    frame = _model_frame(models, model)
    keys = []
    for g in group_by:
        frame, expr = _resolve(models, model, frame, g)
        keys.append(expr)
    frame = _filtered(models, model, frame, where)
    time_col = DEFAULT_TIME[model] or "snapshot_date"
    if start is not None:
        frame = frame.where(F.col(time_col) >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        frame = frame.where(F.col(time_col) < F.lit(end + dt.timedelta(days=1)).cast("timestamp_ntz"))
    return frame.groupBy(*keys).agg(*[SIMPLE_METRICS[n].aggregate().alias(n) for n in names])


def _filtered(models: ShopModels, model: str, frame: DataFrame, where: Column | str | None) -> DataFrame:
    """Rows that meet ``where``; names such as ``customer__ltv_segment`` in a text filter need not be grouped by."""
    if where is None:
        return frame
    if isinstance(where, str):
        for name in sorted(set(re.findall(r"\b(?:order|customer|product|metric_time)__\w+", re.sub(r"'[^']*'", "", where)))):
            if name not in frame.columns:
                frame, value = _resolve(models, model, frame, name)
                frame = frame.withColumn(name, value)
    return frame.where(F.expr(where) if isinstance(where, str) else where)


def _order_dims(orders: DataFrame, names: Sequence[str]) -> list[str]:
    dims = []
    for g in names:
        column = g.split("__")[-1]
        if column not in orders.columns or g.startswith(("customer__", "product__", "metric_time__")):
            raise ValueError(f"{g!r} is not an order dimension")
        dims.append(column)
    return dims


def _time_metric(
    models: ShopModels, name: str, group_by: Sequence[str], where, start, end, period_agg: str = "last"
) -> DataFrame:
    if not group_by or not group_by[0].startswith("metric_time__"):
        # without a time grouping, the latest day or month in range stands for the whole
        time = "metric_time__month" if name == "revenue_mom_growth" else "metric_time__day"
        series = _time_metric(models, name, [time, *group_by], where, start, end)
        return series.groupBy(*group_by).agg(F.max_by(name, time).alias(name))
    orders = _filtered(models, "orders", models.fct_orders, where)
    if name in ("revenue_ytd", "revenue_trailing_3m"):
        grain = group_by[0].split("__")[1]
        dims = _order_dims(orders, group_by[1:])
        daily = m.revenue_ytd(orders, dims) if name == "revenue_ytd" else m.revenue_trailing_3m(orders, by=dims)
        daily = daily.select("metric_time__day", *[F.col(d).alias(g) for d, g in zip(dims, group_by[1:])], name)
        if start:
            daily = daily.where(F.col("metric_time__day") >= F.lit(start))
        if end:
            daily = daily.where(F.col("metric_time__day") <= F.lit(end))
        if grain == "day":
            return daily
        # a coarser period is represented by its last (or first) day in range
        pick = F.max_by if period_agg == "last" else F.min_by
        period = _period_start(F.col("metric_time__day"), grain).alias(group_by[0])
        return daily.groupBy(period, *group_by[1:]).agg(pick(F.col(name), F.col("metric_time__day")).alias(name))
    else:
        if group_by[0] != "metric_time__month":
            raise ValueError("revenue_mom_growth has no other time grain than 'metric_time__month'")
        dims = _order_dims(orders, group_by[1:])
        out = m.revenue_mom_growth(orders, dims)
        out = out.select(
            F.col("metric_time__month").cast("date").alias("metric_time__month"),
            *[F.col(d).alias(g) for d, g in zip(dims, group_by[1:])],
            "revenue_mom_growth",
        )
        time_col = "metric_time__month"
        lo = F.trunc(F.lit(start), "month") if start else None
        hi = F.lit(end) if end else None
    # a range cuts the output, so the first day or month still sees earlier data
    if lo is not None:
        out = out.where(F.col(time_col) >= lo)
    if hi is not None:
        out = out.where(F.col(time_col) <= hi)
    return out


def query_metrics(
    models: ShopModels,
    metrics: Sequence[str],
    group_by: Sequence[str] = (),
    where: Column | str | None = None,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    period_agg: str = "last",
) -> DataFrame:
    """Group keys (named as given) followed by one column per requested metric.

    ``period_agg`` ('last' or 'first') picks the day that stands for a period
    when a cumulative metric is grouped by a grain coarser than a day.
    """
    start = as_date(start) if start is not None else None
    end = as_date(end) if end is not None else None
    group_by = list(group_by)
    parts = [_time_metric(models, n, group_by, where, start, end, period_agg) for n in metrics if n in TIME_METRICS]

    needed: list[str] = []
    for n in metrics:
        if n in RATIO_METRICS:
            needed += [p for p in RATIO_METRICS[n] if p not in needed]
        elif n in SIMPLE_METRICS:
            if n not in needed:
                needed.append(n)
        elif n not in TIME_METRICS:
            raise ValueError(f"unknown metric {n!r}")
    by_model: dict[str, list[str]] = {}
    for n in needed:
        by_model.setdefault(SIMPLE_METRICS[n].model, []).append(n)

    parts = [_aggregate(models, model, names, group_by, where, start, end) for model, names in by_model.items()] + parts
    result = None
    for part in parts:
        if result is None:
            result = part
        elif group_by:
            result = m.side_by_side(result, part, group_by)
        else:
            # single-row aggregates: join on a constant key
            result = result.withColumn("_k", F.lit(1)).join(part.withColumn("_k", F.lit(1)), "_k").drop("_k")

    for n in needed:
        if SIMPLE_METRICS[n].fill_zero:
            result = result.withColumn(n, F.coalesce(F.col(n), F.lit(0)).cast(result.schema[n].dataType))
    for n in metrics:
        if n in RATIO_METRICS:
            num, den = RATIO_METRICS[n]
            result = result.withColumn(n, ratio(F.col(num), F.col(den), 2))
    return result.select(*group_by, *metrics)
