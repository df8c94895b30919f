"""Couriers on duty: unbroken duty periods, waiting time, and who is free when an order comes in.

Shifts of a courier may overlap, and so may runs. Both are merged into periods
that do not, first within each day and then across days, so a very busy courier
is never sorted in one task as a whole. As a courier's merged periods never
overlap, the couriers on duty at a moment are the periods begun minus those
ended: a running count, without pairing couriers and orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kitchenledger.functions.time import whole_minutes, whole_seconds
from kitchenledger.session import checkpoint_root
from kitchenledger.sources.schemas import MONEY_TYPE


def merge_periods(periods: DataFrame, *keys: str) -> DataFrame:
    """Join the periods of each key that overlap or touch; ``begin`` is part of a period, ``end`` is not."""
    in_order = Window.partitionBy(*keys).orderBy("begin", "end")
    earlier = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("begin") > earlier, F.lit(True)).cast("int")
    return periods.withColumn("starts", starts).withColumn("nth", F.sum("starts").over(in_order)) \
        .groupBy(*keys, "nth").agg(F.min("begin").alias("begin"), F.max("end").alias("end")).drop("nth")


def courier_periods(periods: DataFrame) -> DataFrame:
    """Each courier's periods, merged: by the day they begin, then across days."""
    by_day = merge_periods(periods.withColumn("day", F.to_date("begin")), "courier_id", "day")
    return merge_periods(by_day.drop("day"), "courier_id")


def duty_periods(shifts: DataFrame) -> DataFrame:
    """Unbroken periods on duty; shifts without a positive length are ignored."""
    return courier_periods(shifts.filter("shift_minutes > 0").select(
        "courier_id", F.col("shift_start").alias("begin"),
        (F.col("shift_start") + F.make_dt_interval(mins=F.col("shift_minutes"))).alias("end")))


def run_periods(delivered: DataFrame) -> DataFrame:
    """When each courier was on the road: from pickup to drop-off, overlapping runs merged."""
    return courier_periods(delivered.filter(F.col("pickup_time").isNotNull() & (F.col("duration_min") > 0)).select(
        "courier_id", F.col("pickup_time").alias("begin"),
        (F.col("pickup_time") + F.make_dt_interval(mins=F.col("duration_min"))).alias("end")))


def _hour(moment: Column) -> Column:
    """The clock hour of a wall-clock time."""
    into = F.extract(F.lit("SECOND"), moment)  # with its fraction
    return moment - F.make_dt_interval(mins=F.minute(moment), secs=into)


def by_hour(periods: DataFrame) -> DataFrame:
    """Periods cut at the clock hours they span."""
    first = _hour(F.col("begin"))
    last = F.floor((whole_seconds(first, F.col("end") - F.make_dt_interval(secs=F.lit(0.000001)))) / 3600).cast("int")
    hours = periods.withColumn("hour_start", first).withColumn("i", F.explode(F.sequence(F.lit(0), last))) \
        .withColumn("hour_start", F.col("hour_start") + F.make_dt_interval(hours=F.col("i")))
    hour_end = F.col("hour_start") + F.make_dt_interval(hours=F.lit(1))
    return hours.select("courier_id", "hour_start", F.greatest("begin", "hour_start").alias("begin"),
                        F.least(F.col("end"), hour_end).alias("end"))


def busy_on_duty(duty: DataFrame, runs: DataFrame) -> DataFrame:
    """The parts of runs that fall into their courier's duty; both are given cut by hour."""
    road = runs.select("courier_id", "hour_start", F.col("begin").alias("left"), F.col("end").alias("back"))
    both = duty.join(road, ["courier_id", "hour_start"]).filter("left < end and begin < back")
    return both.select("courier_id", "hour_start", F.greatest("begin", "left").alias("begin"), F.least("end", "back").alias("end"))


def courier_shifts(shifts: DataFrame, delivered: DataFrame) -> DataFrame:
    """One row per courier and duty period, with the deliveries picked up in it."""
    duty = duty_periods(shifts)
    days = duty.withColumn("day", F.explode(F.sequence(F.to_date("begin"), F.to_date("end"))))
    picked = delivered.select(F.col("courier_id"), "pickup_time", "distance_km", F.to_date("pickup_time").alias("day"))
    work = days.join(picked, ["courier_id", "day"]).filter("pickup_time >= begin and pickup_time < end") \
        .groupBy("courier_id", "begin").agg(F.count(F.lit(1)).alias("n"), F.sum("distance_km").alias("km"))
    return duty.join(work, ["courier_id", "begin"], "left").select(
        "courier_id", F.col("begin").alias("duty_start"), F.col("end").alias("duty_end"),
        whole_minutes(F.col("begin"), F.col("end")).alias("duty_minutes"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n_deliveries"),
        F.coalesce(F.col("km").cast(MONEY_TYPE), F.lit(0).cast(MONEY_TYPE)).alias("total_km"))


def idle_share_by_hour(shifts: DataFrame, delivered: DataFrame) -> DataFrame:
    """Minutes on duty and minutes waiting in every hour, summed over couriers."""
    length = F.col("end") - F.col("begin")
    minutes = F.extract(F.lit("HOUR"), length) * 60 + F.extract(F.lit("MINUTE"), length) \
        + F.extract(F.lit("SECOND"), length).cast("double") / 60
    duty = by_hour(duty_periods(shifts))
    busy = busy_on_duty(duty, by_hour(run_periods(delivered))).groupBy("hour_start").agg(F.sum(minutes).alias("busy"))
    total = duty.groupBy("hour_start").agg(F.sum(minutes).alias("duty_minutes"))
    waiting = F.greatest(F.col("duty_minutes") - F.coalesce("busy", F.lit(0.0)), F.lit(0.0))
    return total.join(busy, "hour_start", "left").select(
        "hour_start", "duty_minutes", waiting.alias("waiting_minutes"), (waiting / F.col("duty_minutes")).alias("idle_share"))


def free_couriers_per_order(lines: DataFrame, shifts: DataFrame, delivered: DataFrame) -> DataFrame:
    """How many couriers were on duty, and free, when each order was placed.

    Changes are summed per moment, and each hour starts from the sum of all hours
    before it, so the only sort without a key is over one row per hour. Duty periods
    and changes are needed twice each and are kept in the checkpoint folder.
    """
    checkpoint_root(lines.sparkSession)
    orders = lines.groupBy("order_id").agg(F.min("order_time").alias("order_time"))
    duty = by_hour(duty_periods(shifts).checkpoint())
    busy = busy_on_duty(duty, by_hour(run_periods(delivered)))

    def changes(periods: DataFrame, on_duty: int, free: int) -> DataFrame:
        return periods.select(F.explode(F.array(
            F.struct(F.col("begin").alias("at"), F.lit(on_duty).alias("on_duty"), F.lit(free).alias("free")),
            F.struct(F.col("end").alias("at"), F.lit(-on_duty).alias("on_duty"), F.lit(-free).alias("free")))).alias("c")).select("c.*")

    asked = orders.select(F.col("order_time").alias("at"), F.lit(0).alias("on_duty"), F.lit(0).alias("free"))
    moments = changes(duty, 1, 1).unionByName(changes(busy, 0, -1)).unionByName(asked).groupBy("at").agg(
        F.sum("on_duty").alias("on_duty"), F.sum("free").alias("free")).withColumn("hour", _hour(F.col("at"))).checkpoint()
    hours = moments.groupBy("hour").agg(F.sum("on_duty").alias("on_duty"), F.sum("free").alias("free"))
    before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("hour", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("on_duty", "free")])
    so_far = Window.partitionBy("hour").orderBy("at")
    levels = moments.select("hour", "at", *[F.sum(c).over(so_far).alias(c) for c in ("on_duty", "free")]).join(carried, "hour")
    return orders.join(levels, F.col("order_time") == F.col("at"), "left").select(
        "order_id", "order_time", (F.col("on_duty") + F.col("on_duty_before")).alias("n_on_duty"),
        (F.col("free") + F.col("free_before")).alias("n_free"))
