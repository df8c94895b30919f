"""Courier and customer experience analyses.

``delivered`` comes from ``delivered_orders`` (one row per order, already
hash-partitioned on ``order_id``), so joining it to order lines on
``order_id`` shuffles only the lines. Per-order figures are computed once
and rolled up from there; means reported to two places are rounded once, in
integer arithmetic, from exact sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kitchenledger.functions.time import period_start, whole_minutes
from kitchenledger.operators.cleaning import courier_registry
from kitchenledger.operators.orders import delivered_order_facts
from kitchenledger.operators.rounding import hundredths, ratio_in_hundredths
from kitchenledger.sources.schemas import DISTANCE_TYPE, SPEED_TYPE


def weekly_signups(couriers: DataFrame) -> DataFrame:
    """Couriers registered per seven-day period counted from 2021-01-01."""
    registry = courier_registry(couriers).filter(F.col("registration_date").isNotNull())
    return registry.groupBy(period_start(F.col("registration_date")).alias("week_start")) \
        .agg(F.count(F.lit(1)).alias("n_couriers"))


def order_prep(lines: DataFrame, delivered: DataFrame) -> DataFrame:
    """Per delivered order with lines and a known pickup: size and preparation minutes.

    ``prep_minutes`` runs from the earliest line time to pickup;
    ``summed_minutes`` adds each line's own minutes, the line-weighted total.
    """
    return delivered_order_facts(lines, delivered).filter(F.col("pickup_time").isNotNull())


def prep_time_per_order(lines: DataFrame, delivered: DataFrame) -> DataFrame:
    return order_prep(lines, delivered).select(
        "order_id", "n_items", "prep_minutes", "summed_minutes")


def prep_time_by_size(lines: DataFrame, delivered: DataFrame) -> DataFrame:
    """Mean preparation minutes by order size."""
    return order_prep(lines, delivered).groupBy("n_items").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.avg("prep_minutes").alias("avg_prep_minutes"))


def avg_pickup_time(lines: DataFrame, delivered: DataFrame) -> DataFrame:
    """Mean order-to-pickup minutes per courier, each line weighing once."""
    return order_prep(lines, delivered).groupBy("courier_id").agg(
        (F.sum("summed_minutes") / F.sum("n_items")).alias("avg_minutes"))


def avg_pickup_time_by_order(lines: DataFrame, delivered: DataFrame) -> DataFrame:
    """Mean order-to-pickup minutes per courier, each order weighing once."""
    return order_prep(lines, delivered).groupBy("courier_id").agg(
        F.avg("prep_minutes").alias("avg_minutes"))


def _mean_km(hundredths_sum: str, count: str):
    return ratio_in_hundredths(F.col(hundredths_sum), F.col(count), DISTANCE_TYPE)


def avg_customer_distance(lines: DataFrame, delivered: DataFrame) -> DataFrame:
    """Mean delivery distance per customer over delivered lines, to two places.

    Lines are first counted per order and customer, so the join carries one
    row per order instead of one per line.
    """
    known = delivered.filter(F.col("distance_km").isNotNull()).select("order_id", "distance_km")
    per_order = lines.groupBy("order_id", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    return per_order.join(known, "order_id").groupBy("customer_id").agg(
        F.sum(hundredths(F.col("distance_km")) * F.col("n")).alias("s"),
        F.sum("n").alias("n")) \
        .select("customer_id", _mean_km("s", "n").alias("avg_km"))


def avg_customer_distance_by_order(lines: DataFrame, delivered: DataFrame) -> DataFrame:
    """Mean delivery distance per customer, each delivered order once, to two places."""
    known = delivered.filter(F.col("distance_km").isNotNull()).select("order_id", "distance_km")
    customers = lines.select("order_id", "customer_id").distinct()
    return customers.join(known, "order_id").groupBy("customer_id").agg(
        F.sum(hundredths(F.col("distance_km"))).alias("s"),
        F.count(F.lit(1)).alias("n")) \
        .select("customer_id", _mean_km("s", "n").alias("avg_km"))


def duration_spread(delivered: DataFrame) -> DataFrame:
    """Longest minus shortest known delivery duration."""
    return delivered.agg((F.max("duration_min") - F.min("duration_min")).alias("spread_minutes"))


def speed_kmh(distance_km, duration_min):
    """Speed in km/h rounded half up to two places; NULL when unknown or duration is 0."""
    return ratio_in_hundredths(hundredths(distance_km) * 60, duration_min, SPEED_TYPE)


def delivery_speed(delivered: DataFrame) -> DataFrame:
    """Speed of each delivered order, by courier and order."""
    return delivered.select("courier_id", "order_id",
                            speed_kmh(F.col("distance_km"), F.col("duration_min")).alias("kmh"))


def courier_counts(clean: DataFrame) -> DataFrame:
    """Assigned and delivered orders per courier from ``clean_deliveries``."""
    return clean.groupBy("courier_id").agg(
        F.count(F.lit(1)).alias("n_assigned"),
        F.count_if(~F.col("cancelled")).alias("n_delivered"),
        F.count_if(F.col("cancelled")).alias("n_cancelled"))


def courier_success_rate(clean: DataFrame) -> DataFrame:
    """Percent of each courier's assigned orders that were delivered."""
    return courier_counts(clean).select(
        "courier_id", "n_assigned", "n_delivered",
        (F.col("n_delivered") * 100.0 / F.col("n_assigned")).alias("success_pct"))


def courier_idle_gaps(delivered: DataFrame) -> DataFrame:
    """Minutes from each delivery's drop-off to the same courier's next pickup.

    A courier's deliveries are ordered within each day, and the last one of a
    day is followed by the first of the courier's next working day, so a very
    busy courier is never sorted in one task.
    """
    timed = delivered.filter(F.col("pickup_time").isNotNull()) \
        .withColumns({"day": F.to_date("pickup_time"), "this": F.struct("pickup_time", "order_id")})
    firsts = timed.groupBy("courier_id", "day").agg(F.min("this").alias("first"))
    next_day = firsts.select(
        F.col("courier_id").alias("of_courier"), F.col("day").alias("of_day"),
        F.lead("first").over(Window.partitionBy("courier_id").orderBy("day")).alias("next_first"))
    followed = timed.withColumn("next", F.lead("this").over(Window.partitionBy("courier_id", "day").orderBy("this"))) \
        .join(next_day, F.col("courier_id").eqNullSafe(F.col("of_courier")) & (F.col("day") == F.col("of_day"))) \
        .withColumn("next", F.coalesce("next", "next_first")).filter(F.col("next").isNotNull())
    dropoff = F.col("pickup_time") + F.make_dt_interval(mins=F.col("duration_min"))
    return followed.select(
        "courier_id", "order_id", dropoff.alias("dropoff_time"), F.col("next.order_id").alias("next_order_id"),
        F.col("next.pickup_time").alias("next_pickup_time"),
        whole_minutes(dropoff, F.col("next.pickup_time")).alias("idle_minutes"))


def peak_deliveries_by_hour(delivered: DataFrame) -> DataFrame:
    """The most deliveries on the road at one moment of each clock hour.

    Each delivery is cut at the hours it spans. Starts and ends are summed per
    second before they are put in order, so an hour has 3600 rows at most.
    """
    into_hour = F.minute("pickup_time") * 60 + F.second("pickup_time")
    seconds = F.col("duration_min").cast("bigint") * 60
    trips = delivered.filter(F.col("pickup_time").isNotNull() & (F.col("duration_min") > 0)).select(
        (F.col("pickup_time") - F.make_dt_interval(secs=into_hour)).alias("first_hour"),
        into_hour.cast("bigint").alias("start"), (into_hour + seconds).alias("end"))
    spans = trips.select("*", F.explode(F.sequence(F.lit(0), ((F.col("end") - 1) / 3600).cast("int"))).alias("i"))
    changes = spans.select(
        (F.col("first_hour") + F.make_dt_interval(hours=F.col("i"))).alias("hour_start"),
        F.explode(F.array(
            F.struct(F.greatest(F.col("start") - F.col("i") * 3600, F.lit(0)).alias("at"), F.lit(1).alias("change")),
            F.struct((F.col("end") - F.col("i") * 3600).alias("at"), F.lit(-1).alias("change")))).alias("e")) \
        .filter(F.col("e.at") < 3600).groupBy("hour_start", "e.at").agg(F.sum("e.change").alias("change"))
    level = F.sum("change").over(Window.partitionBy("hour_start").orderBy("at"))
    return changes.withColumn("level", level).groupBy("hour_start").agg(F.max("level").alias("peak_deliveries"))
