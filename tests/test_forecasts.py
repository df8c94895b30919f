"""Estimates of delivery minutes and of weekly ingredient use, on exported and made-up rows."""

import datetime as dt
import statistics
from decimal import Decimal

import pytest

from helpers import data_root
from kitchenledger import jobs
from kitchenledger.operators.cleaning import delivered_orders
from kitchenledger.plans import forecasts
from kitchenledger.sources.raw import read_raw

DELIVERED = "order_id long, courier_id long, pickup_time timestamp_ntz, distance_km decimal(9,2), duration_min int"


@pytest.mark.parametrize("data", ["sf0.001", "sf0.01", "odd"])
def test_delivery_times_beat_the_median(spark, data):
    root = data_root(data)
    rows = jobs.delivery_time_estimates(spark, root).collect()
    past = delivered_orders(read_raw(spark, root, "deliveries")).filter(
        "pickup_time < timestamp_ntz'2023-10-01' and distance_km is not null and duration_min > 0")
    middle = statistics.median(r.duration_min for r in past.select("duration_min").collect())
    missed = sum(abs(r.estimated_min - r.duration_min) for r in rows)
    assert rows and missed <= 0.8 * sum(abs(middle - r.duration_min) for r in rows)
    assert min(r.estimated_min for r in rows) >= 0 and min(r.pickup_time for r in rows) >= dt.datetime(2023, 10, 1)


def test_later_durations_do_not_matter(spark):
    root = data_root("sf0.001")
    delivered, db = delivered_orders(read_raw(spark, root, "deliveries")), "later_durations"
    changed = delivered.selectExpr("order_id", "courier_id", "pickup_time", "distance_km", """case when
        pickup_time >= timestamp_ntz'2023-10-01' and duration_min > 0 then 500 else duration_min end as duration_min""")
    plain, moved = ({r.order_id: r.estimated_min for r in forecasts.delivery_time_estimates(d, db).collect()} for d in (delivered, changed))
    assert plain == pytest.approx(moved)


def test_saved_estimates_serve_new_orders(spark):
    past = [(i, i % 3, dt.datetime(2023, 1, 1, 12), Decimal(i % 9 + 1), 12 + 2 * (i % 9)) for i in range(90)]
    forecasts.learn_delivery_times(spark.createDataFrame(past, DELIVERED), "saved_times")
    new = spark.createDataFrame([(900, 77, dt.datetime(2024, 1, 1, 3), Decimal(20), 1), (901, None, None, Decimal(20), 1)], DELIVERED)
    found = forecasts.estimate_delivery_times(new, "saved_times").collect()
    assert [r.order_id for r in found] == [900] and found[0].estimated_min == pytest.approx(50)
    forecasts.learn_delivery_times(spark.createDataFrame([], DELIVERED), "no_times")
    assert forecasts.estimate_delivery_times(new, "no_times").first().estimated_min == 0


@pytest.mark.parametrize("data", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_the_week_before(spark, data):
    root = data_root(data)
    rows = jobs.ingredient_forecast(spark, root).collect()
    used = {(r.week_start, r.ingredient_id): r.quantity for r in jobs.ingredient_usage_weekly(spark, root).collect()}
    week = dt.timedelta(days=7)
    first, last = dt.date(2023, 10, 6), dt.date(2023, 12, 29)
    assert {(r.week_start, r.ingredient_id) for r in rows} == {
        (first + i * week, k) for i in range(13) for k in {k for w, k in used if w < first}} and len(rows) % 13 == 0
    assert all(r.quantity == (None if r.week_start == last else used.get((r.week_start, r.ingredient_id), 0)) for r in rows)
    known = [r for r in rows if r.quantity is not None]
    before = sum(abs(used.get((r.week_start - week, r.ingredient_id), 0) - r.quantity) for r in known)
    assert sum(abs(r.forecast - r.quantity) for r in known) < before


def test_forecast_sees_no_later_week(spark):
    first = dt.date(2023, 10, 6)
    rows = [(first + dt.timedelta(days=7 * i), k, 10 + (i * k) % 7) for i in range(-30, 13) for k in (1, 2)]
    schema = "week_start date, ingredient_id long, quantity long"

    def forecast(kept):
        return {(r.week_start, r.ingredient_id): r.forecast
                for r in forecasts.ingredient_forecast(spark.createDataFrame(kept, schema)).collect()}

    whole, cut = forecast(rows), forecast([r for r in rows if r[0] < first + dt.timedelta(days=21)])
    seen = [key for key in whole if key[0] <= first + dt.timedelta(days=21)]
    assert len(seen) == 8 and [whole[k] for k in seen] == pytest.approx([cut[k] for k in seen])
    assert forecasts.ingredient_forecast(spark.createDataFrame([], schema)).count() == 0
