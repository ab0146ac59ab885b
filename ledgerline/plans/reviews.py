"""Management reviews that put headline and running metrics side by side."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import MONEY, RATE, as_date, midnight, ratio, sum_or_zero
from ledgerline.plans.metrics import customer_metrics, revenue_mom_growth, side_by_side


def product_return_rates(stg_order_items: DataFrame, stg_orders: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Completed and returned line revenue per product and order month, and the share that came back."""
    orders = stg_orders.where(F.col("status").isin("completed", "returned")).select("order_id", "status", "order_month")

    def revenue(status: str):
        return F.coalesce(F.sum(F.when(F.col("status") == status, F.col("line_total"))), F.lit(0)).cast(MONEY)

    sold = (
        stg_order_items.join(orders, "order_id")
        .groupBy("product_id", "order_month")
        .agg(revenue("completed").alias("total_revenue"), revenue("returned").alias("returned_amount"))
    )
    total = F.col("total_revenue") + F.col("returned_amount")
    return sold.join(dim_products.select("product_id", "product_name", "category_name"), "product_id").select(
        "product_id",
        "order_month",
        "product_name",
        "category_name",
        "total_revenue",
        "returned_amount",
        F.when(total > 0, ratio(F.col("returned_amount"), total, 6)).cast(RATE).alias("return_rate"),
    )


def monthly_business_review(fct_orders: DataFrame) -> DataFrame:
    """Revenue, growth, year-to-date and trailing revenue of every geography and calendar month of ``fct_orders``.

    Orders are reduced to one row per geography and day first. Running figures
    stand at the month's last calendar day, also where orders end earlier.
    """
    completed = F.col("status") == "completed"
    day = F.col("order_date").cast("date")
    daily = (
        fct_orders.where("order_date IS NOT NULL")
        .groupBy("geography", day.alias("day"))
        .agg(
            F.sum("order_revenue").alias("revenue"),
            F.sum(F.when(completed, F.col("order_revenue"))).alias("completed_revenue"),
            F.count(F.when(completed, 1)).alias("n_completed"),
        )
        .checkpoint()
    )
    first, last = daily.agg(F.min(F.trunc("day", "month")), F.max(F.trunc("day", "month"))).first()
    months = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH")))
    grid = daily.select("geography").distinct().select("geography", months.alias("month"))

    monthly = daily.groupBy("geography", F.trunc("day", "month").alias("month")).agg(
        F.sum("revenue").alias("revenue"), F.sum("completed_revenue").alias("total_revenue")
    )
    # a day counts at the end of its own month and of up to three following ones
    month_end = F.explode(F.array(*[F.last_day(F.add_months(F.trunc("day", "month"), k)) for k in range(4)]))
    trailing = (
        daily.select("geography", "day", "revenue", month_end.alias("month_end"))
        .where(F.add_months("month_end", -3) < F.col("day"))
        .groupBy("geography", F.trunc("month_end", "month").alias("month"))
        .agg(F.sum("revenue").alias("revenue_trailing_3m"))
    )
    growth = revenue_mom_growth(
        daily.where("n_completed > 0").select(
            "geography",
            F.lit("completed").alias("status"),
            F.col("day").cast("timestamp_ntz").alias("order_date"),
            F.col("completed_revenue").alias("order_revenue"),
        ),
        ["geography"],
    ).select("geography", F.col("metric_time__month").cast("date").alias("month"), "revenue_mom_growth")

    review = grid
    for part in (monthly, trailing, growth):
        part = part.withColumnsRenamed({"geography": "_geography", "month": "_month"})
        same = F.col("geography").eqNullSafe(F.col("_geography")) & (F.col("month") == F.col("_month"))
        review = review.join(part, same, "left").drop("_geography", "_month")
    year_so_far = Window.partitionBy("geography", F.year("month")).orderBy("month")
    return review.select(
        "geography",
        F.col("month").cast("timestamp_ntz").alias("metric_time__month"),
        F.coalesce("total_revenue", F.lit(0)).cast(MONEY).alias("total_revenue"),
        "revenue_mom_growth",
        F.sum("revenue").over(year_so_far).cast(MONEY).alias("revenue_ytd"),
        F.col("revenue_trailing_3m").cast(MONEY).alias("revenue_trailing_3m"),
    )


def segment_kpis_by_geography(
    int_orders_enriched: DataFrame, fct_customer_lifetime_value: DataFrame, segment: str, as_of: str | dt.date
) -> DataFrame:
    """Order and customer metrics of one value segment side by side, by geography.

    An order counts in the geography of each registration of its customer, once
    per registration in the segment. Those weights are worked out on the
    customer side, so orders meet one row per customer and geography.
    """
    in_segment = F.col("ltv_segment") == segment
    customers = (
        fct_customer_lifetime_value.where("customer_id IS NOT NULL")
        .groupBy("customer_id", "geography")
        .agg(F.count("*").alias("n"), F.count(F.when(in_segment, 1)).alias("n_segment"))
    )
    weight = F.col("n") * F.sum("n_segment").over(Window.partitionBy("customer_id"))
    customers = customers.select("customer_id", "geography", weight.alias("weight")).where("weight > 0")

    day = as_date(as_of)
    placed = F.col("created_at")
    revenue = F.col("order_revenue") * F.col("weight")
    until = placed < midnight(day + dt.timedelta(days=1))
    this_year = until & (placed >= midnight(day.replace(month=1, day=1)))
    last_3_months = until & (placed.cast("date") > F.add_months(F.lit(day), -3))
    orders = (
        int_orders_enriched.join(customers, "customer_id")
        .groupBy("geography")
        .agg(
            F.sum(F.when(F.col("is_completed"), revenue)).cast(MONEY).alias("total_revenue"),
            F.countDistinct("order_id").alias("order_count"),
            F.sum(F.when(this_year, revenue)).cast(MONEY).alias("revenue_ytd"),
            F.sum(F.when(last_3_months, revenue)).cast(MONEY).alias("revenue_trailing_3m"),
        )
    )
    both = side_by_side(orders, customer_metrics(fct_customer_lifetime_value.where(in_segment), ["geography"]), ["geography"])
    return both.select(
        "geography",
        F.coalesce("total_revenue", F.lit(0)).cast(MONEY).alias("total_revenue"),
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        "revenue_ytd",
        "revenue_trailing_3m",
        F.coalesce("active_customers", F.lit(0)).cast("bigint").alias("active_customers"),
        "avg_ltv",
    )


def customer_revenue_movements(fct_orders: DataFrame) -> DataFrame:
    """What moved each geography's revenue from one quarter to the next, and its net revenue retention.

    Expects one row per order. Orders are first summed per customer and quarter; a customer then adds to a quarter
    as a new, returning or continuing buyer, and to the quarter after the last purchase as a lost one.
    """
    quarter = F.trunc(F.col("order_date").cast("date"), "quarter")
    buyers = (
        fct_orders.where(F.col("is_completed") & F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_id", "geography", quarter.alias("quarter"))
        .agg(sum_or_zero(F.col("order_revenue")).alias("revenue"))
    )
    own = Window.partitionBy("customer_id").orderBy("quarter")
    latest = F.max("quarter").alias("latest")
    buyers = buyers.select(
        "*", F.lag("quarter").over(own).alias("last_quarter"), F.lag("revenue").over(own).alias("last_revenue"), F.lead("quarter").over(own).alias("next_quarter")
    )
    after = F.add_months("quarter", 3)
    stayed = F.col("last_quarter") == F.add_months("quarter", -3)
    change = F.when(stayed, F.col("revenue") - F.col("last_revenue"))
    nothing = F.lit(0)
    bought = buyers.select(
        "geography",
        "quarter",
        F.when(stayed, F.col("last_revenue")).alias("opening"),
        F.when(F.col("last_quarter").isNull(), F.col("revenue")).alias("new"),
        F.when(~stayed, F.col("revenue")).alias("returning"),
        F.greatest(change, nothing).alias("expansion"),
        F.greatest(-change, nothing).alias("contraction"),
        nothing.alias("lost"),
        F.col("revenue").alias("closing"),
    )
    left = buyers.where(F.col("next_quarter").isNull() | (F.col("next_quarter") > after)).select(
        "geography", after.alias("quarter"), F.col("revenue").alias("opening"), F.col("revenue").alias("lost")
    )
    # a single row: the last quarter with any buyer
    until = buyers.agg(latest)
    rows = bought.unionByName(left, allowMissingColumns=True).join(F.broadcast(until), F.col("quarter") <= F.col("latest"))
    parts = ("opening", "new", "returning", "expansion", "contraction", "lost", "closing")
    sums = rows.groupBy("geography", "quarter").agg(*[sum_or_zero(F.col(c)).alias(f"{c}_revenue") for c in parts])
    kept = F.col("closing_revenue") - F.col("new_revenue") - F.col("returning_revenue")
    return sums.select(
        "geography",
        F.col("quarter").cast("timestamp_ntz").alias("quarter_start"),
        *[f"{c}_revenue" for c in parts],
        F.when(F.col("opening_revenue") > 0, ratio(kept, F.col("opening_revenue"), 6)).alias("net_retention"),
    )
