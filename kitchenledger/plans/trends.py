"""Trend lines: preparation time against order size, speed against delivery count.

Regressions are computed from mergeable moments (count, means, co-moments),
which Spark's covariance and variance aggregates accumulate with numerically
stable updates and combine across tasks, so no group is ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kitchenledger.plans.couriers import order_prep


def prep_time_trend(lines: DataFrame, delivered: DataFrame) -> DataFrame:
    """Least-squares line of preparation minutes on order size, one point per order."""
    points = order_prep(lines, delivered).select(
        F.col("n_items").cast("double").alias("x"), F.col("prep_minutes").cast("double").alias("y"))
    m = points.agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("mx"), F.avg("y").alias("my"),
                   F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"),
                   F.covar_pop("x", "y").alias("cxy"))
    sloped = F.col("vx") > 0
    slope = F.when(sloped, F.col("cxy") / F.col("vx"))
    return m.select(
        "n", slope.alias("slope"),
        F.when(sloped, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(sloped & (F.col("vy") > 0),
               F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))).alias("r2")) \
        .withColumnRenamed("n", "n_orders")


def courier_speed_trend(delivered: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per courier: deliveries, mean speed, and the slope of speed on delivery number.

    Deliveries are numbered 1..n per courier by pickup time (ties by order).
    Instead of a window over each courier, which would sort a busy courier's
    deliveries in one task, the rows are range-partitioned on
    ``(courier_id, pickup_time, order_id)`` and sorted within partitions. A
    courier's deliveries then form contiguous runs (segments), possibly over
    several partitions. Each segment contributes its size, mean speed and
    co-moment of speed with row position; positions shift by a constant
    within a segment, which leaves the co-moment unchanged. Segment offsets
    come from a running count over the small segment table, and the segment
    moments merge into the courier's regression exactly as in a parallel
    variance computation.
    """
    usable = delivered.filter(F.col("pickup_time").isNotNull()
                              & F.col("distance_km").isNotNull()
                              & (F.col("duration_min") > 0)) \
        .select("courier_id", "order_id", "pickup_time",
                (F.col("distance_km").cast("double") * 60 / F.col("duration_min")).alias("speed"))
    keys = ["courier_id", "pickup_time", "order_id"]
    n_parts = partitions or int(delivered.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = usable.repartitionByRange(n_parts, *keys).sortWithinPartitions(*keys) \
        .select("courier_id", "speed", F.spark_partition_id().alias("part"),
                F.monotonically_increasing_id().cast("double").alias("pos"))
    segments = ordered.groupBy("courier_id", "part").agg(
        F.count(F.lit(1)).alias("n"), F.avg("speed").alias("m"),
        F.covar_pop("pos", "speed").alias("c"))
    by_courier = Window.partitionBy("courier_id")
    before = by_courier.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = segments.select(
        "courier_id", "n", "m", "c",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"),
        F.sum("n").over(by_courier).alias("total"),
        (F.sum(F.col("n") * F.col("m")).over(by_courier) / F.sum("n").over(by_courier))
        .alias("mean"))
    # Mean global position of a segment, and of all the courier's deliveries.
    seg_pos = F.col("offset") + (F.col("n") + 1) / 2.0
    all_pos = (F.col("total") + 1) / 2.0
    comoment = F.col("n") * F.col("c") + \
        F.col("n") * (seg_pos - all_pos) * (F.col("m") - F.col("mean"))
    merged = placed.groupBy("courier_id").agg(
        F.first("total").alias("n_deliveries"), F.first("mean").alias("avg_kmh"),
        F.sum(comoment).alias("cxy"))
    n = F.col("n_deliveries").cast("double")
    return merged.select(
        "courier_id", "n_deliveries", "avg_kmh",
        F.when(n > 1, F.col("cxy") / ((n * n * n - n) / 12.0)).alias("slope"))
