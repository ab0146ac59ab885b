"""Structured Streaming jobs over the order change feed.

The feed arrives as Parquet files in a landing folder. Every job keeps its
progress in a checkpoint folder, and running a micro-batch again changes
nothing, so a stopped job resumes without loss or duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.plans import feed as feed_merge
from ledgerline.plans.staging import order_totals, stg_aws_regions, stg_customers, stg_orders
from ledgerline.functions import MONEY, hour_start
from ledgerline.schemas import RAW_SCHEMAS
from ledgerline.sources.sinks import read_table, stage, table_exists, write_table
from ledgerline.sources.tables import RawTables
from ledgerline.sources.versions import new_version

FEED_SCHEMA = RAW_SCHEMAS["order_updates"]
FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]


def feed_stream(spark: SparkSession, landing: str, files_per_trigger: int = 16) -> DataFrame:
    """The change feed as a stream, in the order its files landed."""
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing)
    )


def start_query(df_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Run the writer's stream over what has arrived, or every minute."""
    writer = df_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ---------------------------------------------------------------------------
# change log


def append_to_change_log(batch: DataFrame, log_path: str) -> None:
    """Append the batch's records whose seq_no the log does not hold yet.

    The log is probed only over the batch's seq_no range; since seq_no rises
    with arrival, Parquet statistics skip almost every file of an older log.
    """
    spark = batch.sparkSession
    records = batch.dropDuplicates(["seq_no"])
    if table_exists(spark, log_path):
        bounds = records.agg(F.min("seq_no").alias("lo"), F.max("seq_no").alias("hi")).first()
        if bounds["lo"] is None:
            return
        known = (
            read_table(spark, log_path, FEED_SCHEMA)
            .where(F.col("seq_no").between(bounds["lo"], bounds["hi"]))
            .select(F.col("seq_no").alias("_known"))
        )
        records = records.join(known, F.col("seq_no") == F.col("_known"), "left_anti")
    records.select(*FEED_COLUMNS).write.mode("append").parquet(log_path)


def start_feed_ingest(stream: DataFrame, log_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Land the feed into a change log with one row per seq_no; late records are kept."""
    return start_query(
        stream.writeStream.foreachBatch(lambda batch, _id: append_to_change_log(batch, log_path)),
        checkpoint,
        available_now,
    )


# ---------------------------------------------------------------------------
# orders table kept current


def start_orders_upsert(
    spark: SparkSession, stream: DataFrame, orders_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Merge each micro-batch into the stored orders table (see ``ledgerline.plans.feed``)."""
    return start_query(
        stream.writeStream.foreachBatch(lambda batch, _id: feed_merge.merge_feed(spark, orders_path, batch)),
        checkpoint,
        available_now,
    )


# ---------------------------------------------------------------------------
# status changes per hour


def count_changes(records: DataFrame) -> DataFrame:
    """Distinct records per hour of updated_at and lower-cased, blank-trimmed status."""
    status = F.lower(F.trim(F.col("status")))
    return records.groupBy(hour_start(F.col("updated_at")).alias("window_start"), status.alias("status")).agg(
        F.count(F.lit(1)).alias("n_changes")
    )


def apply_changes_batch(batch: DataFrame, log_path: str, sink_path: str) -> None:
    """Fold one micro-batch into the hourly change counts, exactly, however late its records are.

    New records (by seq_no) are appended to a change log partitioned by the
    month of updated_at; a redelivered copy carries the same updated_at, so it
    is found in the same month. The counts of every touched month are then
    recomputed from the log. Both steps are idempotent, so a re-run batch
    neither loses nor double counts, and no watermark ever drops a record.
    """
    spark = batch.sparkSession
    records = (
        batch.where(F.col("updated_at").isNotNull())
        .dropDuplicates(["seq_no"])
        .withColumn("month_key", F.trunc(F.col("updated_at").cast("date"), "month"))
    )
    touched = [r["month_key"] for r in records.select("month_key").distinct().collect()]
    if not touched:
        return
    if table_exists(spark, log_path):
        known = (
            read_table(spark, log_path)
            .where(F.col("month_key").isin(touched))
            .select(F.col("seq_no").alias("_known"))
        )
        records = records.join(known, F.col("seq_no") == F.col("_known"), "left_anti")
    records.select(*FEED_COLUMNS, "month_key").write.mode("append").partitionBy("month_key").parquet(log_path)
    counts = count_changes(read_table(spark, log_path).where(F.col("month_key").isin(touched))).withColumn(
        "month_key", F.trunc(F.col("window_start").cast("date"), "month")
    )
    counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month_key").parquet(
        sink_path
    )


def start_changes_per_hour(
    stream: DataFrame, sink_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep status changes per hour current; the change log lives beside the sink."""
    log_path = sink_path.rstrip("/") + "_change_log"
    writer = stream.writeStream.foreachBatch(lambda batch, _id: apply_changes_batch(batch, log_path, sink_path))
    return start_query(writer, checkpoint, available_now)


def read_changes_per_hour(spark: SparkSession, sink_path: str) -> DataFrame:
    return read_table(spark, sink_path).select("window_start", "status", "n_changes")


# ---------------------------------------------------------------------------
# completed revenue per month and geography


def _weighted(orders: DataFrame, weight: int) -> DataFrame:
    completed = stg_orders(orders).where("is_completed")
    return completed.select("order_id", "customer_id", "order_month", F.lit(weight).alias("weight"))


def customer_geographies(customers: DataFrame, regions: DataFrame) -> DataFrame:
    """The geography of every customer row, with how many rows of a customer have it."""
    geographies = stg_aws_regions(regions).select(F.col("region_code").alias("aws_region"), "geography")
    located = stg_customers(customers).where("customer_id IS NOT NULL").join(geographies, "aws_region", "left")
    return located.groupBy("customer_id", "geography").agg(F.count(F.lit(1)).alias("n_rows"))


def completed_revenue(orders: DataFrame, totals: DataFrame, geographies: DataFrame) -> DataFrame:
    """Revenue and number of completed orders per order month and geography, each order times its ``weight``.

    Totals and customers are first cut to those of ``orders``, so that a small
    batch shuffles little, and orders are summed per customer before they meet
    the customer rows, so that a hot account joins as a few rows.
    """
    totals = totals.join(orders.select("order_id").distinct(), "order_id", "left_semi")
    per_customer = (
        orders.join(totals, "order_id", "left")
        .groupBy("customer_id", "order_month")
        .agg(
            F.coalesce(F.sum(F.col("weight") * F.col("order_revenue")), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
            F.sum("weight").alias("n_orders"),
        )
    )
    located = geographies.join(orders.select("customer_id").distinct(), "customer_id", "left_semi")
    rows = F.coalesce(F.col("n_rows"), F.lit(1))  # an order of an unknown customer counts once, without geography
    return _by_group(
        per_customer.join(located, "customer_id", "left").select(
            "order_month", "geography", (F.col("revenue") * rows).alias("revenue"), (F.col("n_orders") * rows).alias("n_orders")
        )
    )


def _by_group(parts: DataFrame) -> DataFrame:
    return parts.groupBy("order_month", "geography").agg(
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"), F.sum("n_orders").alias("n_orders")
    )


def _store_revenue(revenue: DataFrame, sink_path: str, slot: int, batch_id: int, revision: int, geographies: str) -> None:
    """Store a result as a single small file: at most one row per month and geography.

    Every row names the last batch in it and the table of customer geographies it was computed with, so both
    change in one step. Groups without completed orders go; a row for the result itself keeps even an empty one
    readable.
    """
    marker = revenue.sparkSession.range(1).select(
        F.lit(None).cast("timestamp_ntz").alias("order_month"),
        F.lit(None).cast("string").alias("geography"),
        F.lit(0).cast("decimal(28,2)").alias("revenue"),
        F.lit(0).cast("bigint").alias("n_orders"),
    )
    rows = revenue.where("n_orders > 0").unionByName(marker).select(
        "*", F.lit(revision).cast("bigint").alias("revision"), F.lit(batch_id).cast("bigint").alias("batch_id"), F.lit(geographies).alias("geographies")
    )
    rows.coalesce(1).write.mode("overwrite").parquet(f"{sink_path}/slot={slot}")


def _latest(spark: SparkSession, sink_path: str) -> Row:
    """revision, batch_id, geographies and slot of the last stored result."""
    return read_table(spark, sink_path).agg(F.max(F.struct("revision", "batch_id", "geographies", "slot")).alias("last")).first()["last"]


def _change_revenue(spark: SparkSession, sink_path: str, last: Row, change: DataFrame, batch_id: int, geographies: str) -> None:
    """Add ``change`` to the last result and store the sum in the slot that the last one does not use."""
    previous = read_table(spark, f"{sink_path}/slot={last['slot']}").select("order_month", "geography", "revenue", "n_orders")
    _store_revenue(_by_group(previous.unionByName(change)), sink_path, 1 - last["slot"], batch_id, last["revision"] + 1, geographies)


def _records_path(state_path: str, slot: int) -> str:
    """The feed records of the batch whose result is in ``slot``."""
    return f"{state_path}/records/slot={slot}"


def apply_revenue_batch(batch: DataFrame, batch_id: int, state_path: str, sink_path: str) -> None:
    """Bring the stored revenue and the orders table up to date with one micro-batch.

    The revenue changes by what the batch's orders counted for after it less
    what they counted for before, so an order that is returned, or moves to
    another month or customer, leaves its former group. The batch's records and
    the new result are stored first, and only then do the records enter the
    orders table. A batch that is run again therefore either starts from the same
    two tables or finds its result stored and only merges its records.
    """
    spark = batch.sparkSession
    orders_path = f"{state_path}/orders"
    last, after = _latest(spark, sink_path), None
    if batch_id > last["batch_id"]:
        records = _records_path(state_path, 1 - last["slot"])
        batch.write.mode("overwrite").parquet(records)
        batch = spark.read.schema(batch.schema).parquet(records)
        # the orders table is read once: its rows of the batch serve the revenue and the merge
        before = stage(feed_merge.stored_rows_of(spark, orders_path, batch))
        after = stage(feed_merge.merged_rows(before, batch))
        orders = _weighted(feed_merge.merge_winners(before), -1).unionByName(_weighted(after, 1))
        change = completed_revenue(orders, read_table(spark, f"{state_path}/order_totals"), read_table(spark, last["geographies"]))
        _change_revenue(spark, sink_path, last, change, batch_id, last["geographies"])
    feed_merge.merge_feed(spark, orders_path, batch, after)


def move_customers(spark: SparkSession, state_path: str, sink_path: str, raw: RawTables) -> None:
    """Correct the stored revenue for customers whose geography differs in the current export.

    Their completed orders leave the old geographies and enter the new ones. Run it between batches, after each
    customer export; ``start_revenue_by_region_month`` does so too.
    """
    last = _latest(spark, sink_path)
    records = _records_path(state_path, last["slot"])
    if table_exists(spark, records):  # a stop may have kept them out of the orders table
        feed_merge.merge_feed(spark, f"{state_path}/orders", read_table(spark, records, FEED_SCHEMA))
    before, current = read_table(spark, last["geographies"]), customer_geographies(raw.customers, raw.regions)
    content = [F.count(F.lit(1)), F.expr("bit_xor(xxhash64(customer_id, geography, n_rows))")]
    if before.agg(*content).first() == current.agg(*content).first():
        return
    path = new_version(f"{state_path}/geographies")
    current.write.parquet(path)
    after = read_table(spark, path)
    moved = stage(before.exceptAll(after).union(after.exceptAll(before)).select("customer_id").distinct())
    theirs = feed_merge.read_orders_table(spark, f"{state_path}/orders").join(moved, "customer_id", "left_semi")
    totals = read_table(spark, f"{state_path}/order_totals")
    change = completed_revenue(_weighted(theirs, -1), totals, before).unionByName(completed_revenue(_weighted(theirs, 1), totals, after))
    _change_revenue(spark, sink_path, last, change, last["batch_id"], path)


def start_revenue_by_region_month(
    stream: DataFrame,
    state_path: str,
    sink_path: str,
    checkpoint: str,
    raw: RawTables,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep completed revenue per order month and geography current from the feed.

    The first start stores the nightly orders, the line total of every order,
    each customer's geography and the revenue they give; later ones first follow
    customers who have moved. State, sink and checkpoint belong together: start
    all three afresh or none.
    """
    spark = stream.sparkSession
    if table_exists(spark, sink_path):
        move_customers(spark, state_path, sink_path, raw)
    else:
        feed_merge.create_orders_table(raw.orders, f"{state_path}/orders")
        write_table(order_totals(raw.order_items), f"{state_path}/order_totals")
        geographies = new_version(f"{state_path}/geographies")
        customer_geographies(raw.customers, raw.regions).write.parquet(geographies)
        orders = _weighted(read_table(spark, f"{state_path}/orders"), 1)  # just stored with one row per order
        revenue = completed_revenue(orders, read_table(spark, f"{state_path}/order_totals"), read_table(spark, geographies))
        _store_revenue(revenue, sink_path, 0, -1, 0, geographies)
    writer = stream.writeStream.foreachBatch(lambda batch, batch_id: apply_revenue_batch(batch, batch_id, state_path, sink_path))
    return start_query(writer, checkpoint, available_now)


def read_revenue_by_region_month(spark: SparkSession, sink_path: str) -> DataFrame:
    """The result after the last finished batch."""
    rows = read_table(spark, f"{sink_path}/slot={_latest(spark, sink_path)['slot']}").where("n_orders > 0")
    return rows.select("order_month", "geography", F.col("revenue").cast(MONEY).alias("total_revenue"))
