"""Approximate aggregates: sketch-based counts and quantiles.

Distinct counts use HyperLogLog++ and quantiles use Spark's percentile
sketch; both keep a fixed-size buffer per group, merge partial buffers before
the shuffle and so hold any group, however hot, in bounded memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchenledger.plans.ingredients import modifier_counts

# Relative standard deviation of the distinct-count sketch. At 1% the allowed
# 5% error is five standard deviations away.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_daily(lines: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customers and exact line count per order date."""
    return lines.groupBy(F.to_date("order_time").alias("order_date")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("n_customers_est"),
        F.count(F.lit(1)).alias("n_lines"))


def approx_duration_quantiles(delivered: DataFrame,
                              accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated median and 90th percentile of delivery minutes per courier."""
    known = delivered.filter(F.col("duration_min").isNotNull())
    q = F.percentile_approx("duration_min", [0.5, 0.9], accuracy)
    return known.groupBy("courier_id").agg(F.count(F.lit(1)).alias("n_deliveries"),
                                           q.alias("q")) \
        .select("courier_id", "n_deliveries", F.col("q")[0].alias("p50_min"),
                F.col("q")[1].alias("p90_min"))


def approx_top_extras(raw_lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most added extras with their counts.

    Ingredient ids come from a menu-sized domain, so the grouped count has as
    many groups as there are ingredients and aggregates map-side to a handful
    of rows per task; an exact count therefore costs no more than a sketch and
    its estimates carry no error.
    """
    counts = modifier_counts(raw_lines, "extras").withColumnRenamed("freq", "freq_est")
    return counts.orderBy(F.col("freq_est").desc(), F.col("ingredient_id").asc()).limit(k)
