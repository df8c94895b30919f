"""Structured Streaming jobs that keep results current as exports arrive.

Each job reads its tables as streams with declared schemas, keeps its state
in the state store under its checkpoint, and writes to a sink that survives
a restart without counting twice. No watermark is set: these jobs keep
every late row, so state is kept for every key seen (orders, windows,
couriers); the state store spreads it over partitions by key. ``run_*``
functions drive a job until the available input is consumed and return the
sink's content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenledger.functions.money import line_price
from kitchenledger.functions.text import is_missing
from kitchenledger.operators.cleaning import type_deliveries
from kitchenledger.plans.ratings import RATING_COLUMNS, rejection_reason
from kitchenledger.sources.catalog import publish_table
from kitchenledger.sources.schemas import MONEY_TYPE
from kitchenledger.streaming.sources import (batch_keyed, overwrite_each_batch, stream_paths,
                                             stream_table)

WINDOW = "15 minutes"


def _finish(*queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def _complete_to(df: DataFrame, path: str, checkpoint: str):
    """Start ``df`` in complete mode, replacing ``path`` with each new result."""
    return df.writeStream.outputMode("complete").foreachBatch(overwrite_each_batch(path)) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def _append_files(df: DataFrame, path: str, checkpoint: str):
    """Start ``df`` in append mode into a Parquet file sink at ``path``."""
    return df.writeStream.outputMode("append").format("parquet").option("path", path) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


# Order volume per 15-minute window

def window_orders(lines: DataFrame) -> DataFrame:
    """Lines of each order per window of order time."""
    return lines.groupBy(F.window("order_time", WINDOW).start.alias("window_start"), "order_id") \
        .agg(F.count(F.lit(1)).alias("n"))


def run_order_volume_windows(spark: SparkSession, root: str, database: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Each micro-batch is kept as counts per window and order; lines of one order may come in several."""
    lines = stream_table(spark, root, "order_lines", max_files_per_trigger)
    out, cp = stream_paths(spark, database, "stream_window_orders")
    keep = batch_keyed(out)
    _finish(lines.writeStream.foreachBatch(lambda batch, batch_id: keep(window_orders(batch), batch_id))
            .option("checkpointLocation", cp).trigger(availableNow=True).start())
    per_order = spark.read.parquet(out).groupBy("window_start", "order_id").agg(F.sum("n").alias("n"))
    return per_order.groupBy("window_start").agg(F.sum("n").alias("n_items"), F.count(F.lit(1)).alias("n_orders")).select(
        "window_start", (F.col("window_start") + F.expr(f"INTERVAL {WINDOW}")).alias("window_end"), "n_items", "n_orders")


# Deliveries, each order once

def delivery_dedup(deliveries: DataFrame) -> DataFrame:
    """Typed deliveries with re-sent rows dropped, however late they come."""
    return type_deliveries(deliveries).dropDuplicates(["order_id"])


def run_delivery_dedup(spark: SparkSession, root: str, database: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    deliveries = stream_table(spark, root, "deliveries", max_files_per_trigger)
    out, cp = stream_paths(spark, database, "stream_deliveries")
    _finish(_append_files(delivery_dedup(deliveries), out, cp))
    return spark.read.parquet(out)


# Live counts per courier

def courier_live_counts(deliveries: DataFrame) -> DataFrame:
    """Assigned, delivered and cancelled orders per courier, re-sent rows counted once."""
    return delivery_dedup(deliveries).groupBy("courier_id").agg(
        F.count(F.lit(1)).alias("n_assigned"),
        F.count_if(~F.col("cancelled")).alias("n_delivered"),
        F.count_if(F.col("cancelled")).alias("n_cancelled"))


def run_courier_live_counts(spark: SparkSession, root: str, database: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    deliveries = stream_table(spark, root, "deliveries", max_files_per_trigger)
    out, cp = stream_paths(spark, database, "stream_courier_counts")
    _finish(_complete_to(courier_live_counts(deliveries), out, cp))
    return spark.read.parquet(out)


# Rating submissions: record the valid, quarantine the rest

def recorded_submissions(ratings: DataFrame) -> DataFrame:
    return ratings.filter(rejection_reason().isNull()).select(*RATING_COLUMNS) \
        .dropDuplicates(RATING_COLUMNS)


def quarantined_submissions(ratings: DataFrame) -> DataFrame:
    return ratings.select(*RATING_COLUMNS, rejection_reason().alias("reason")) \
        .filter(F.col("reason").isNotNull())


def run_ratings_validation(spark: SparkSession, root: str, database: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    ratings = stream_table(spark, root, "ratings", max_files_per_trigger)
    valid_out, valid_cp = stream_paths(spark, database, "stream_recorded_ratings")
    bad_out, bad_cp = stream_paths(spark, database, "stream_rating_quarantine")
    _finish(_append_files(recorded_submissions(ratings), valid_out, valid_cp),
            _append_files(quarantined_submissions(ratings), bad_out, bad_cp))
    return spark.read.parquet(valid_out)


# Delivered revenue per order date from two streams

def order_takings(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Lines with their date and price, and delivered orders without lines, in one stream."""
    priced = lines.select("order_id", F.to_date("order_time").alias("order_date"), F.lit(1).alias("n"),
                          line_price(F.col("product_id")).alias("revenue"), F.lit(False).alias("delivered"))
    delivered = deliveries.filter(is_missing("cancellation")).select(
        "order_id", F.lit(None).cast("date").alias("order_date"), F.lit(0).alias("n"),
        F.lit(0).cast(MONEY_TYPE).alias("revenue"), F.lit(True).alias("delivered"))
    return priced.unionByName(delivered)


def order_totals_by_date(takings: DataFrame) -> DataFrame:
    return takings.groupBy("order_id", "order_date", "delivered").agg(F.sum("n").alias("n"), F.sum("revenue").alias("revenue"))


def run_daily_revenue(spark: SparkSession, root: str, database: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Each micro-batch is kept as totals per order, and orders that were delivered count.

    Either side of an order may come first, and re-sent delivery rows change
    nothing. No line waits in memory for its delivery.
    """
    takings = order_takings(stream_table(spark, root, "order_lines", max_files_per_trigger),
                            stream_table(spark, root, "deliveries", max_files_per_trigger))
    out, cp = stream_paths(spark, database, "stream_order_takings")
    keep = batch_keyed(out)
    _finish(takings.writeStream.foreachBatch(lambda batch, batch_id: keep(order_totals_by_date(batch), batch_id))
            .option("checkpointLocation", cp).trigger(availableNow=True).start())
    kept = spark.read.parquet(out)
    delivered = kept.filter("delivered").select("order_id").distinct()
    return kept.filter("not delivered").join(delivered, "order_id", "left_semi").groupBy("order_date").agg(
        F.sum("n").alias("n_items"), F.sum("revenue").cast(MONEY_TYPE).alias("revenue"))


# The current status of every order from two streams

STATUS_TABLE = "order_status"


def order_events(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """What each row says of its order: lines that it waits, delivery rows that it is finished."""
    status = F.when(is_missing("cancellation"), "delivered").otherwise("cancelled")
    waiting = lines.select("order_id", F.lit(False).alias("finished"), F.lit("waiting").alias("status"),
                           F.lit(None).cast("bigint").alias("courier_id"))
    return waiting.unionByName(deliveries.select("order_id", F.lit(True).alias("finished"), status.alias("status"), "courier_id"))


def latest_status(events: DataFrame) -> DataFrame:
    """One row per order. Finished beats waiting, so the order of arrival does not matter and repeats change nothing."""
    return events.groupBy("order_id").agg(F.max(F.struct("finished", "status", "courier_id")).alias("s")).select("order_id", "s.*")


def run_live_order_status(spark: SparkSession, root: str, database: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow both streams and publish the status table.

    A micro-batch is kept as one row per order that it mentions, under its own
    id, so no order stays in memory between batches, finished or not.
    """
    events = order_events(stream_table(spark, root, "order_lines", max_files_per_trigger),
                          stream_table(spark, root, "deliveries", max_files_per_trigger))
    out, cp = stream_paths(spark, database, "stream_order_status")
    keep = batch_keyed(out)
    _finish(events.writeStream.foreachBatch(lambda batch, batch_id: keep(latest_status(batch), batch_id))
            .option("checkpointLocation", cp).trigger(availableNow=True).start())
    return publish_table(latest_status(spark.read.parquet(out)).drop("finished"), STATUS_TABLE, database)
