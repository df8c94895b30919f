"""Order-grain facts built from order lines.

Lines are aggregated to one row per order before they meet order-grain tables
(deliveries, ratings). Partial aggregation runs before the shuffle, so an
order with very many lines reaches its reducer as one partial row per task,
and the join that follows sees one row per order on each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchenledger.functions.money import line_price
from kitchenledger.functions.time import whole_minutes


def order_totals(lines: DataFrame) -> DataFrame:
    """Per order: item count, earliest and latest line time, smallest customer id, revenue."""
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.min("order_time").alias("order_time"),
        F.max("order_time").alias("last_order_time"),
        F.min("customer_id").alias("customer_id"),
        F.sum(line_price(F.col("product_id"))).alias("revenue"))


def delivered_order_facts(lines: DataFrame, delivered: DataFrame) -> DataFrame:
    """Per delivered order with lines: courier, measures, size and preparation minutes.

    ``prep_minutes`` runs from the earliest line time to pickup and
    ``summed_minutes`` adds each line's own minutes; both are NULL when the
    pickup time is unknown. Lines are first counted per distinct order time,
    so the join carries one row per order and time, not one per line.
    """
    per_time = lines.groupBy("order_id", "order_time").agg(F.count(F.lit(1)).alias("n"))
    joined = per_time.join(delivered, "order_id")
    minutes = whole_minutes(F.col("order_time"), F.col("pickup_time"))
    facts = joined.groupBy("order_id", "courier_id", "pickup_time", "distance_km",
                           "duration_min").agg(
        F.sum("n").alias("n_items"),
        F.min("order_time").alias("order_time"),
        F.sum(minutes * F.col("n")).alias("summed_minutes"))
    return facts.withColumn("prep_minutes",
                            whole_minutes(F.col("order_time"), F.col("pickup_time")))
