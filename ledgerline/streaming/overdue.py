"""Live alerts for orders that stay pending too long.

Time is the feed's own: the latest ``emitted_at`` seen. An alert is raised once that clock passes an order's deadline,
whether or not the order has sent anything since, and is withdrawn when a late record shows that the order had moved on.

Each micro-batch adds one folder to four tables under the stream's path:

* ``records``: the change records, in order of ``order_id``, so that a batch reads little more than its own orders;
* ``deadlines``: when the orders that are now pending fall due, by day, so that only the days the clock has passed are read;
* ``alerts``: what changed: alerts raised, updated and withdrawn;
* ``clock``: the feed's time after the batch.

A batch reads only folders of batches before it and its own, so one that runs again after a stop writes the same again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.plans.change_history import order_status_history
from ledgerline.plans.feed import near_ids
from ledgerline.sources.sinks import table_exists
from ledgerline.streaming.feed import start_query

PATIENCE_DAYS = 7
BATCH = "batch_id"
RECORDS = "order_id bigint, seq_no bigint, status string, updated_at timestamp_ntz"
DEADLINES = "order_id bigint, due_at timestamp_ntz, due_day date"
PERIODS = "order_id bigint, pending_since timestamp_ntz, resolved_at timestamp_ntz, resolved_status string"
ALERTS = f"{PERIODS}, action string"
CLOCK = "now timestamp_ntz"


def pending_periods(records: DataFrame) -> DataFrame:
    """Every period in which an order was pending, with when and how it ended."""
    periods = order_status_history(records)
    follower = periods.select("order_id", F.col("valid_from").alias("resolved_at"), F.col("status").alias("resolved_status"))
    pending = periods.where("status = 'pending'").select("order_id", F.col("valid_from").alias("pending_since"), F.col("valid_to").alias("resolved_at"))
    return pending.join(follower, ["order_id", "resolved_at"], "left").select("order_id", "pending_since", "resolved_at", "resolved_status")


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not table_exists(spark, path):
        return spark.createDataFrame([], f"{schema}, {BATCH} bigint")
    return spark.read.schema(f"{schema}, {BATCH} bigint").parquet(path)


def _literal(time: dt.datetime) -> Column:
    """A zoneless time, whatever the session's time zone."""
    return F.lit(time.isoformat(sep=" ")).cast("timestamp_ntz")


def _latest_alerts(alerts: DataFrame) -> DataFrame:
    """The last word on every alert, withdrawn ones left out."""
    last = alerts.groupBy("order_id", "pending_since").agg(F.max_by(F.struct("resolved_at", "resolved_status", "action"), BATCH).alias("last"))
    return last.where("last.action <> 'withdrawn'").select("order_id", "pending_since", "last.resolved_at", "last.resolved_status")


def apply_overdue_batch(batch: DataFrame, batch_id: int, path: str, patience_days: int = PATIENCE_DAYS) -> None:
    """Record what one micro-batch changes about overdue orders."""
    spark = batch.sparkSession
    part = lambda name: f"{path}/{name}/{BATCH}={batch_id}"
    earlier = lambda name, schema: _read(spark, f"{path}/{name}", schema).where(F.col(BATCH) < batch_id)

    slim = batch.select("order_id", "seq_no", "status", "updated_at", "emitted_at").repartitionByRange("order_id").sortWithinPartitions("order_id")
    slim.write.mode("overwrite").parquet(part("records"))
    new = spark.read.schema(f"{RECORDS}, emitted_at timestamp_ntz").parquet(part("records"))
    before = earlier("clock", CLOCK).agg(F.max("now")).first()[0]
    now = max((t for t in (before, new.agg(F.max("emitted_at")).first()[0]) if t is not None), default=None)
    if now is None:
        return
    clock = _literal(now)

    # orders to look at: those with new records, and those whose deadline the clock has passed since the last batch
    due = earlier("deadlines", DEADLINES).where((F.col("due_day") <= clock.cast("date")) & (F.col("due_at") < clock))
    if before is not None:
        last_clock = _literal(before)
        due = due.where((F.col("due_day") >= last_clock.cast("date")) & (F.col("due_at") >= last_clock))
    ids = new.select("order_id").union(due.select("order_id")).distinct().checkpoint()
    near = near_ids(ids)
    records = _read(spark, f"{path}/records", RECORDS).where((F.col(BATCH) <= batch_id) & near).join(ids, "order_id", "left_semi")
    periods = pending_periods(records).withColumn("due_at", F.col("pending_since") + F.make_dt_interval(F.lit(patience_days))).checkpoint()

    waiting = periods.where(F.col("resolved_at").isNull() & (F.col("due_at") >= clock))
    waiting = waiting.select("order_id", "due_at", F.col("due_at").cast("date").alias("due_day"))
    waiting.repartition("due_day").write.mode("overwrite").partitionBy("due_day").parquet(part("deadlines"))

    overdue = periods.where(F.coalesce("resolved_at", clock) > F.col("due_at")).drop("due_at")
    known = _latest_alerts(earlier("alerts", ALERTS).where(near).join(ids, "order_id", "left_semi"))
    raised = known.select("order_id", "pending_since", F.struct("resolved_at", "resolved_status").alias("was"))
    found = overdue.select("order_id", "pending_since", F.struct("resolved_at", "resolved_status").alias("is"))
    action = F.when(F.col("was").isNull(), "raised").when(F.col("is").isNull(), "withdrawn").otherwise("updated")
    changes = found.join(raised, ["order_id", "pending_since"], "full").where("NOT is <=> was")
    changes = changes.select("order_id", "pending_since", "is.resolved_at", "is.resolved_status", action.alias("action"))
    changes.sortWithinPartitions("order_id").write.mode("overwrite").parquet(part("alerts"))
    spark.range(1).select(clock.alias("now")).write.mode("overwrite").parquet(part("clock"))


def start_overdue_alerts(
    stream: DataFrame, path: str, checkpoint: str, patience_days: int = PATIENCE_DAYS, available_now: bool = True
) -> StreamingQuery:
    """Keep the alerts under ``path`` current from the feed; path and checkpoint belong together."""
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: apply_overdue_batch(batch, batch_id, path, patience_days))
    return start_query(writer, checkpoint, available_now)


def alert_changes(spark: SparkSession, path: str) -> DataFrame:
    """Alerts raised, updated and withdrawn, per micro-batch: what a notifier follows."""
    return _read(spark, f"{path}/alerts", ALERTS)


def read_overdue_orders(spark: SparkSession, path: str) -> DataFrame:
    """The alerts that stand, those of orders that have moved on since included."""
    return _latest_alerts(alert_changes(spark, path))
