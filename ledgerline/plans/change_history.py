"""What the order change feed tells beyond the current orders: past states, its latency, restated revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import MONEY, hour_start, sum_or_zero
from ledgerline.plans.metrics import side_by_side

PERCENTILES = (50, 90, 99)


def order_status_history(order_updates: DataFrame) -> DataFrame:
    """Each order's periods of one status, without gaps or overlaps; the last one is current.

    Of several records with one change time the last sent counts, which also
    makes redelivered copies harmless.
    """
    status = F.lower(F.trim("status"))
    changes = order_updates.where("updated_at IS NOT NULL").groupBy("order_id", "updated_at").agg(
        F.max(F.struct("seq_no", status.alias("status")))["status"].alias("status")
    )
    by_time = Window.partitionBy("order_id").orderBy("updated_at")
    before = F.lag(F.struct("status")).over(by_time)
    starts = changes.withColumn("before", before).where(
        F.col("before").isNull() | ~F.col("before.status").eqNullSafe(F.col("status"))
    )
    periods = starts.select(
        "order_id", "status", F.col("updated_at").alias("valid_from"), F.lead("updated_at").over(by_time).alias("valid_to")
    )
    return periods.withColumn("is_current", F.col("valid_to").isNull())


def feed_latency_by_hour(order_updates: DataFrame) -> DataFrame:
    """Records and nearest-rank percentiles of their latency in seconds, per hour of the change time.

    Equal latencies of an hour are counted before they are ranked.
    """
    # the difference of two zoneless timestamps is an exact interval
    seconds = F.expr("CAST(CAST(emitted_at - updated_at AS INTERVAL SECOND) AS DECIMAL(18,6))")
    records = order_updates.where("updated_at IS NOT NULL").dropDuplicates(["seq_no"])
    counted = records.groupBy(hour_start(F.col("updated_at")).alias("window_start"), seconds.alias("seconds")).agg(F.count("*").alias("n"))
    counted = counted.withColumn("whole", F.floor("seconds"))
    # first whole seconds: how many records lie below each, and which of them hold a percentile
    hour = Window.partitionBy("window_start")
    wholes = counted.groupBy("window_start", "whole").agg(F.sum("n").alias("n_whole"), F.max("seconds").alias("longest"))
    wholes = wholes.select(
        "*", (F.sum("n_whole").over(hour.orderBy("whole")) - F.col("n_whole")).alias("below"), F.sum("n_whole").over(hour).alias("total")
    )
    reached = lambda count, p: count * 100 >= F.col("total") * p
    holds = [~reached(F.col("below"), p) & reached(F.col("below") + F.col("n_whole"), p) for p in PERCENTILES]
    boundary = wholes.where(holds[0] | holds[1] | holds[2]).select("window_start", "whole", "below", "total")
    # then the exact latencies, only within those seconds; a busy hour is shared by as many tasks as it has such seconds
    up_to = F.col("below") + F.sum("n").over(Window.partitionBy("window_start", "whole").orderBy("seconds"))
    ranked = counted.join(boundary, ["window_start", "whole"]).select("window_start", "seconds", "total", up_to.alias("up_to"))
    percentiles = ranked.groupBy("window_start").agg(
        *[F.min(F.when(reached(F.col("up_to"), p), F.col("seconds"))).alias(f"p{p}_seconds") for p in PERCENTILES]
    )
    totals = wholes.groupBy("window_start").agg(F.sum("n_whole").alias("n_records"), F.max("longest").alias("max_seconds"))
    return totals.join(percentiles, "window_start").select(
        "window_start", "n_records", *[f"p{p}_seconds" for p in PERCENTILES], "max_seconds"
    )


def revenue_restatements(published_orders: DataFrame, restated_orders: DataFrame) -> DataFrame:
    """Months and geographies whose completed revenue differs between two states of the order fact table."""

    def revenue(orders: DataFrame, name: str) -> DataFrame:
        return orders.where("is_completed").groupBy("order_month", "geography").agg(sum_or_zero(F.col("order_revenue")).alias(name))

    both = side_by_side(
        revenue(published_orders, "published_revenue"), revenue(restated_orders, "restated_revenue"), ["order_month", "geography"]
    ).fillna(0, ["published_revenue", "restated_revenue"])
    difference = (F.col("restated_revenue") - F.col("published_revenue")).cast(MONEY)
    return both.select(
        "order_month",
        "geography",
        F.col("published_revenue").cast(MONEY).alias("published_revenue"),
        F.col("restated_revenue").cast(MONEY).alias("restated_revenue"),
        difference.alias("difference"),
    ).where("difference <> 0")
