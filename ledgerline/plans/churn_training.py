"""Training data for churn models: buyers at every past month end, as known then, with what followed.

An order changes after it is placed, so features computed from today's orders would tell a model what nobody knew at
the time. Building every month end from its own state of the orders would merge and sum the orders once per month.
Here each order is merged once, into the states it had and the months they lasted; a state changes its customer's
figures in the month it begins to count and back in the month it ceases to. Running sums over a customer's months then
give all month ends together, and a customer has at most one row per month, however many orders they place.

Months are numbered from year 0, which makes a month end and the month of anything known by then plain integers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import MONEY, as_date
from ledgerline.plans import feed
from ledgerline.plans.staging import order_totals

FOREVER = 12 * 10_000  # a month after all others
ORDERS, RECENT, NEXT, SEEN = "orders", "recent", "next", "seen"


def _month(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def _month_end(month: Column) -> Column:
    return F.last_day(F.make_date(F.floor(month / 12).cast("int"), month % 12 + 1, F.lit(1)))


def order_states(raw_orders: DataFrame, order_updates: DataFrame) -> DataFrame:
    """Every state of an order that some month end saw, from month ``since`` until before month ``until``.

    A nightly row is known from its last change, a feed record from when it was sent. The state that lasts
    ``FOREVER`` is the order as all rows together give it; those without a known time count for it alone.
    """
    nightly = feed.nightly_candidates(raw_orders, F.col("updated_at").alias("known_at"))
    records = feed.feed_candidates(order_updates, F.col("emitted_at").alias("known_at"))
    since = F.coalesce(_month(F.col("known_at")), F.lit(FOREVER - 1))
    by_month = nightly.unionByName(records).groupBy("order_id", since.alias("since")).agg(
        F.max(F.struct(*feed.MERGE_PRECEDENCE)).alias("row")
    )
    in_time = Window.partitionBy("order_id").orderBy("since")
    merged = by_month.select("order_id", "since", F.max("row").over(in_time).alias("row"))
    changed = merged.withColumn("before", F.lag("row").over(in_time)).where("NOT before <=> row")
    return changed.select(
        "order_id", "row.customer_id", "row.status", "row.created_at", "since",
        F.lead("since", 1, FOREVER).over(in_time).alias("until"),
    )


def _changes(first: int, last: int, horizon_days: int, recent_months: int) -> Column:
    """What a completed order's state changes, and in which months, as (month, what, sign)."""
    c = F.col
    placed = _month(c("day"))
    start = F.greatest(c("since"), placed, F.lit(first))
    end = F.least(c("until"), F.lit(last + 1))
    # the month end some months back has a smaller day where its own month is longer than the present one
    reaches = placed + recent_months
    forgotten = reaches + F.when(F.dayofmonth("day") > F.dayofmonth(_month_end(reaches)), 1).otherwise(0)
    change = lambda month, what, sign: F.struct(month.alias("month"), F.lit(what).alias("what"), F.lit(sign).alias("sign"))

    def during(what: str, begin: Column, stop: Column, counts: Column) -> Column:
        return F.when(counts & (begin < stop), F.array(change(begin, what, 1), change(stop, what, -1)))

    # the last order of a customer is a maximum, which cannot be undone: a passing state names its months instead
    passing = F.when((start < end) & (end <= last), F.transform(F.sequence(start, F.greatest(start, end - 1)), lambda m: change(m, SEEN, 0)))
    parts = (
        during(ORDERS, start, end, F.lit(True)),
        during(RECENT, start, F.least(end, forgotten), F.lit(True)),
        during(NEXT, F.greatest(_month(F.date_sub("day", horizon_days)), F.lit(first)), placed, c("until") == FOREVER),
        passing,
    )
    return F.flatten(F.array_compact(F.array(*parts)))


def churn_training_set(
    raw_customers: DataFrame,
    raw_orders: DataFrame,
    raw_order_items: DataFrame,
    order_updates: DataFrame,
    first_month: str | dt.date,
    last_month: str | dt.date,
    horizon_days: int = 90,
    recent_months: int = 3,
) -> DataFrame:
    """The churn features of every buyer at each month end from ``first_month`` to ``last_month``, and the outcome.

    Features use what was known at the month end (``cutoff``) only. ``churned`` says that no completed order follows
    within ``horizon_days``, as far as is known today. Customers without a completed order by then are left out.
    """
    first, last = (day.year * 12 + day.month - 1 for day in (as_date(first_month), as_date(last_month)))
    states = order_states(raw_orders, order_updates).where("lower(status) = 'completed' AND customer_id IS NOT NULL")
    states = states.join(order_totals(raw_order_items), "order_id", "left").select(
        "customer_id", "since", "until", F.col("created_at").cast("date").alias("day"), F.coalesce("order_revenue", F.lit(0)).alias("revenue")
    )
    changes = (
        states.where("day IS NOT NULL")
        .select("customer_id", "day", "revenue", "until", F.explode(_changes(first, last, horizon_days, recent_months)).alias("change"))
        .select("customer_id", "day", "revenue", "until", "change.*")
        .where(F.col("month") <= last)
    )
    count = lambda what: F.sum(F.when(F.col("what") == what, F.col("sign")).otherwise(0))
    money = lambda what: F.sum(F.when(F.col("what") == what, F.col("sign") * F.col("revenue")).otherwise(0)).cast("decimal(28,2)")
    stays = (F.col("what") == ORDERS) & (F.col("until") > last)
    monthly = changes.groupBy("customer_id", "month").agg(
        count(ORDERS).alias("orders_total"),
        money(ORDERS).alias("revenue_total"),
        count(RECENT).alias("orders_3m"),
        money(RECENT).alias("revenue_3m"),
        count(NEXT).alias("orders_next"),
        F.max(F.when(stays, F.col("day"))).alias("last_day"),
        F.max(F.when(F.col("what") == SEEN, F.col("day"))).alias("passing_day"),
    )
    in_time = Window.partitionBy("customer_id").orderBy("month")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = ("orders_total", "revenue_total", "orders_3m", "revenue_3m", "orders_next")
    running = monthly.select(
        "customer_id",
        "month",
        (F.lead("month", 1, last + 1).over(in_time) - 1).alias("through"),
        *[F.sum(name).over(so_far).alias(name) for name in totals],
        F.greatest(F.max("last_day").over(so_far), "passing_day").alias("last_day"),
    ).where("orders_total > 0")
    customers = raw_customers.groupBy("customer_id").agg(F.min(F.col("created_at").cast("date")).alias("signed_up"))
    # months without a change repeat the figures of the month before
    every_month = running.join(customers, "customer_id").withColumn("cutoff", F.explode(F.sequence("month", "through")))
    return every_month.withColumn("cutoff", _month_end(F.col("cutoff"))).select(
        "cutoff",
        "customer_id",
        F.col("orders_total").cast("bigint").alias("orders_total"),
        F.col("revenue_total").cast(MONEY).alias("revenue_total"),
        F.col("orders_3m").cast("bigint").alias("orders_3m"),
        F.col("revenue_3m").cast(MONEY).alias("revenue_3m"),
        F.datediff("cutoff", "last_day").alias("days_since_last_order"),
        F.datediff("cutoff", "signed_up").alias("tenure_days"),
        (F.col("orders_next") == 0).alias("churned"),
    )
