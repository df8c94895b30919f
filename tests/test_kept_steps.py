"""Steps that need a pass over large tables are worked out once and kept, however often they are used."""

import datetime as dt

from pyspark.sql import functions as F

from kitchenledger.plans.duty import free_couriers_per_order
from kitchenledger.plans.forecasts import ingredient_forecast
from test_plans import plan_text

NOON = dt.datetime(2023, 9, 1, 12)


def test_weekly_use_is_not_worked_out_again(spark):
    week = F.date_add(F.lit(dt.date(2023, 9, 1)), (F.col("id") * 7).cast("int"))
    weekly = spark.range(5).select(week.alias("week_start"), F.lit(3).cast("bigint").alias("ingredient_id"),
                                   F.lit(10).cast("bigint").alias("quantity"))
    found = ingredient_forecast(weekly)
    assert ") Range" not in plan_text(found)
    assert {r.forecast for r in found.filter("week_start = '2023-10-06'").collect()} == {10.0}


def test_duty_and_runs_are_not_worked_out_again(spark):
    lines = spark.createDataFrame([(1, NOON), (2, NOON + dt.timedelta(hours=3))], "order_id long, order_time timestamp_ntz")
    shifts = spark.range(4).select(F.col("id").alias("courier_id"), F.lit(NOON).cast("timestamp_ntz").alias("shift_start"),
                                   F.lit(60).alias("shift_minutes"))
    delivered = spark.range(1).select(F.col("id").alias("courier_id"), F.lit(NOON).cast("timestamp_ntz").alias("pickup_time"),
                                      F.lit(20).alias("duration_min"))
    found = free_couriers_per_order(lines, shifts, delivered)
    assert ") Range" not in plan_text(found)
    assert sorted((r.order_id, r.n_on_duty, r.n_free) for r in found.collect()) == [(1, 4, 3), (2, 0, 0)]
