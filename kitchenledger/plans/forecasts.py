"""Estimates made ahead of time: how long a delivery will take, and what a week will use."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kitchenledger.functions.time import WEEK_DAYS
from kitchenledger.session import checkpoint_root
from kitchenledger.sources.catalog import publish, read_loaded, write_version

LINE_TABLE, OFFSETS_TABLE = "delivery_time_line", "delivery_time_offsets"
FIRST_LATER_PICKUP = dt.datetime(2023, 10, 1)
FIRST_FORECAST, LAST_FORECAST = dt.date(2023, 10, 6), dt.date(2023, 12, 29)
STEADINESS = 20  # deliveries that it takes until half of an hour's or courier's own deviation counts
FACTORS = [i / 20 for i in range(1, 20)]


def _timed(delivered: DataFrame) -> DataFrame:
    """Deliveries with known pickup, distance and non-zero duration."""
    return delivered.filter("pickup_time is not null and distance_km is not null and duration_min > 0") \
        .withColumns({"km": F.col("distance_km").cast("double"), "hour": F.hour("pickup_time").cast("bigint")})


def learn_delivery_times(past: DataFrame, database: str) -> None:
    """Learn from all past deliveries and save it as two tables.

    The minutes grow with the distance along a line of least squares. Hours of the
    day and couriers deviate from it by their mean difference, which counts little
    as long as it rests on few deliveries.
    """
    spark, timed = past.sparkSession, _timed(past)
    slope = F.coalesce(F.regr_slope("duration_min", "km"), F.lit(0.0))
    line = timed.agg(slope.alias("per_km"), F.coalesce(F.avg("duration_min") - slope * F.avg("km"), F.lit(0.0)).alias("start"))
    saved = write_version(line, LINE_TABLE, database)
    per_km, start = spark.read.parquet(saved.folder).first()
    left = F.col("duration_min") - (F.lit(start) + F.lit(per_km) * F.col("km"))
    own = F.sum(left) / (F.count(F.lit(1)) + STEADINESS)
    offsets = [timed.groupBy(F.lit(kind).alias("kind"), F.col(column).alias("id")).agg(own.alias("minutes"))
               for kind, column in (("hour", "hour"), ("courier", "courier_id"))]
    publish(spark, [saved, write_version(offsets[0].unionByName(offsets[1]), OFFSETS_TABLE, database)], database)


def estimate_delivery_times(later: DataFrame, database: str) -> DataFrame:
    """Estimated minutes of deliveries at their pickup, from what was saved; hours and couriers not seen before deviate by 0."""
    spark = later.sparkSession
    per_km, start = read_loaded(spark, LINE_TABLE, database).first()
    offsets = read_loaded(spark, OFFSETS_TABLE, database)
    found = _timed(later)
    for kind, column in (("hour", "hour"), ("courier", "courier_id")):
        of_kind = offsets.filter(F.col("kind") == kind).select(F.col("id").alias(column), F.col("minutes").alias(f"by_{kind}"))
        found = found.join(of_kind, column, "left")
    minutes = F.lit(start) + F.lit(per_km) * F.col("km") + F.coalesce("by_hour", F.lit(0.0)) + F.coalesce("by_courier", F.lit(0.0))
    return found.select("order_id", "courier_id", "pickup_time", "duration_min", F.greatest(minutes, F.lit(0.0)).alias("estimated_min"))


def delivery_time_estimates(delivered: DataFrame, database: str, since: dt.datetime = FIRST_LATER_PICKUP) -> DataFrame:
    """Learn from deliveries picked up before ``since`` and estimate the others."""
    later = F.col("pickup_time") >= F.lit(since.isoformat(" ")).cast("timestamp_ntz")
    learn_delivery_times(delivered.filter(~later), database)
    return estimate_delivery_times(delivered.filter(later), database)


def smoothed(series: Column, weeks: Column, factor: Column) -> Column:
    """The level after the first ``weeks`` of a series, each week moving it by ``factor`` of the difference."""
    return F.aggregate(F.slice(series, F.lit(1), weeks), F.get(series, F.lit(0)).cast("double"),
                       lambda level, quantity: level + factor * (quantity - level))


def ingredient_forecast(weekly: DataFrame, first: dt.date = FIRST_FORECAST, last: dt.date = LAST_FORECAST) -> DataFrame:
    """Forecast each week's use of each ingredient from the weeks before it by exponential smoothing.

    ``weekly`` holds week_start, ingredient_id and quantity. How fast the level
    follows the last weeks is chosen where it would have served best before
    ``first``. The last forecast week is not complete, so its quantity is unknown.
    A series has one entry per week, so it stays short however many orders there are.
    The weekly quantities are kept in the checkpoint folder, as they are needed
    several times and take a pass over all order lines.
    """
    checkpoint_root(weekly.sparkSession)
    begin, until = F.lit(first), F.lit(last)
    known = weekly.filter(F.col("week_start").isNotNull() & F.col("ingredient_id").isNotNull()).checkpoint()
    start = known.agg(F.min("week_start")).first()[0] or first
    used = known.groupBy("ingredient_id").agg(
        F.map_from_entries(F.collect_list(F.struct("week_start", "quantity"))).alias("by_week"),
        F.min("week_start").alias("first_use")).filter(F.col("first_use") < begin)
    weeks = F.sequence(F.lit(start), until, F.make_dt_interval(days=F.lit(WEEK_DAYS)))
    series = used.select("ingredient_id", F.transform(weeks, lambda w: F.coalesce(
        F.try_element_at("by_week", w), F.lit(0))).alias("series"))
    n_past = max(0, (first - start).days // WEEK_DAYS)
    tried = series.select("series", F.explode(F.array(*map(F.lit, FACTORS))).alias("factor"))
    missed = F.aggregate(F.sequence(F.lit(1), F.lit(max(1, n_past - 1))), F.lit(0.0), lambda total, week: total + F.abs(
        F.get("series", week) - smoothed(F.col("series"), week, F.col("factor"))))
    best = tried.groupBy("factor").agg(F.round(F.sum(missed), 6).alias("missed")).orderBy("missed", "factor").first()
    factor = F.lit(best.factor if best else FACTORS[0])
    ahead = series.select("ingredient_id", "series", F.explode(
        F.sequence(F.lit(n_past), F.lit(n_past + (last - first).days // WEEK_DAYS))).alias("week"))
    week_start = F.date_add(F.lit(start), F.col("week") * WEEK_DAYS)
    return ahead.select(
        week_start.alias("week_start"), "ingredient_id",
        smoothed(F.col("series"), F.col("week"), factor).alias("forecast"),
        F.when(week_start < until, F.get("series", F.col("week"))).cast("bigint").alias("quantity"))
