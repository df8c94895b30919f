"""Rank couriers by their ratings, allowing for strict and generous customers.

A rating is explained as the mean of all ratings plus one effect of its courier
and one of its customer. The effects make the squared errors plus the squares of
all effects smallest, so a courier or customer with few ratings stays near 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kitchenledger.session import checkpoint_root

DECIMALS = 8  # couriers whose adjusted ratings agree to this place share a rank


def courier_effects(current: DataFrame, base: float, precision: float = 1e-11, max_steps: int = 1000) -> DataFrame:
    """The effect of each courier, with its number of ratings and their mean.

    Given the couriers' effects, a customer's own is its summed error over its
    ratings plus one. What is left is a linear system over the couriers alone,
    solved by conjugate gradients: every step is two grouped sums over the pairs
    of courier and customer, and nothing but totals reaches the driver.
    """
    pairs = current.groupBy("courier_id", "customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("stars"))
    customers = pairs.groupBy("customer_id").agg(
        (1 / (F.sum("n") + 1)).alias("weight"), (F.sum("stars") - base * F.sum("n")).alias("above"))
    pairs = pairs.join(customers, "customer_id").checkpoint()
    error = F.col("stars") - base * F.col("n") - F.col("n") * F.col("above") * F.col("weight")
    state = pairs.groupBy("courier_id").agg(
        F.sum("n").alias("n_ratings"), (F.sum("stars") / F.sum("n")).alias("avg_rating"),
        F.lit(0.0).alias("effect"), F.sum(error).alias("left")) \
        .withColumn("size", F.col("n_ratings") + 1).withColumn("step", F.col("left") / F.col("size")).checkpoint()
    worth = (F.col("left") * F.col("left") / F.col("size"))
    before, worst = state.agg(F.sum(worth), F.max(F.abs(F.col("left") / F.col("size")))).first()
    for _ in range(max_steps):
        if not worst or worst < precision:
            break
        shared = pairs.join(state.select("courier_id", "step"), "courier_id") \
            .groupBy("customer_id").agg(F.sum(F.col("n") * F.col("step") * F.col("weight")).alias("shared"))
        taken = pairs.select("courier_id", "customer_id", "n").join(shared, "customer_id") \
            .groupBy("courier_id").agg(F.sum(F.col("n") * F.col("shared")).alias("taken"))
        tried = state.join(taken, "courier_id") \
            .withColumn("change", F.col("size") * F.col("step") - F.col("taken")).drop("taken").checkpoint()
        length = before / tried.agg(F.sum(F.col("step") * F.col("change"))).first()[0]
        moved = tried.withColumns({"effect": F.col("effect") + length * F.col("step"),
                                   "left": F.col("left") - length * F.col("change")}).drop("change")
        after, worst = moved.agg(F.sum(worth), F.max(F.abs(F.col("left") / F.col("size")))).first()
        state = moved.withColumn("step", F.col("left") / F.col("size") + after / before * F.col("step"))
        before = after
    return state.select("courier_id", "n_ratings", "avg_rating", "effect")


def ranked(rows: DataFrame, column: str) -> DataFrame:
    """Add ``rank``: 1 plus the number of rows with a higher value of ``column``.

    Rows are dealt to tasks by ranges of the value, so that equal values meet and
    each task only needs to know how many rows the tasks before it hold.
    """
    dealt = rows.repartitionByRange(F.desc(column)).withColumn("part", F.spark_partition_id()).checkpoint()
    earlier = F.sum("rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = dealt.groupBy("part").agg(F.count(F.lit(1)).alias("rows")) \
        .select("part", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    inside = F.rank().over(Window.partitionBy("part").orderBy(F.desc(column)))
    return dealt.withColumn("inside", inside).join(offsets, "part") \
        .withColumn("rank", (F.col("earlier") + F.col("inside")).cast("bigint")).drop("part", "inside", "earlier")


def courier_ranking(current: DataFrame) -> DataFrame:
    """One row per courier with a current rating: plain mean, adjusted rating and rank."""
    checkpoint_root(current.sparkSession)
    base = current.agg(F.avg("rating")).first()[0] or 0.0
    adjusted = F.round(base + F.col("effect"), DECIMALS)
    found = courier_effects(current, base).select("courier_id", "n_ratings", "avg_rating", adjusted.alias("adjusted_rating"))
    return ranked(found, "adjusted_rating")
