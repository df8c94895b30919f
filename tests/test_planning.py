"""Hand-worked results on the seed exports of the analyses that plan offers and staff."""

import datetime as dt

import pytest

from kitchenledger import jobs
from seed import write_exports


def test_items_bought_together(spark, seed_root):
    # Ten orders: eight hold item 1, four hold item 2, two hold both.
    assert [tuple(r) for r in jobs.items_bought_together(spark, seed_root).collect()] == [(1, 2, 2, 0.625)]


def test_courier_idle_gaps(spark, seed_root):
    found = {r.order_id: (r.next_order_id, r.idle_minutes) for r in jobs.courier_idle_gaps(spark, seed_root).collect()}
    assert found == {1: (2, 23), 2: (3, 1714), 3: (10, 12617), 4: (7, 6177), 7: (8, 1579)}


def test_menu_item_margin(spark, seed_root):
    found = {r.product_id: r for r in jobs.menu_item_margin(spark, seed_root).collect()}
    assert (found[1].n_items, found[1].revenue, found[2].n_items, found[2].revenue) == (9, 108, 3, 30)
    assert found[1].courier_pay == pytest.approx(31.71) and found[2].margin == pytest.approx(30 - 11.85)


def test_peak_deliveries_by_hour(spark, scratch):
    # The first added delivery overlaps that of order 5 and ends before that of order 7;
    # the second is on the road for two hours after its own.
    root = write_exports(scratch, extra={"deliveries": [
        (11, 3, "2020-01-08 21:20:00", "1", "10", None), (12, 3, "2020-01-20 08:30:00", "1", "120", None)]})
    found = {r.hour_start: r.peak_deliveries for r in jobs.peak_deliveries_by_hour(spark, root).collect()}
    assert found[dt.datetime(2020, 1, 8, 21)] == 2 and found[dt.datetime(2020, 1, 1, 18)] == 1
    assert [found.get(dt.datetime(2020, 1, 20, hour)) for hour in (8, 9, 10, 11)] == [1, 1, 1, None]


def test_late_arrival_profile(spark, seed_root):
    found = {r.order_date: tuple(r)[1:] for r in jobs.late_arrival_profile(spark, seed_root).collect()}
    assert found[dt.date(2020, 1, 1)] == (2, 1, 3350, 0, 0, None)
    assert found[dt.date(2020, 1, 11)] == (2, 0, None, 1, 0, None)


def test_courier_scorecard(spark, seed_root):
    found = {r.courier_id: r for r in jobs.courier_scorecard(spark, seed_root).collect()}
    assert {i: (r.n_assigned, r.n_delivered, float(r.total_km)) for i, r in found.items()} == {
        1: (4, 4, 63.4), 2: (4, 3, 71.8), 3: (2, 1, 10.0), 4: (0, 0, 0.0)}
    assert found[3].avg_prep_minutes == 10 and found[4].success_pct is None and found[1].n_ratings == 1


def test_unreadable_delivery_values(spark, scratch):
    root = write_exports(scratch, extra={"deliveries": [(11, 3, "soon", "0km", "9 min", None)]})
    assert [tuple(r) for r in jobs.unreadable_delivery_values(spark, root).collect()] == [
        (11, 3, "0km", "9 min", True, True, False)]


def test_couriers_on_duty(spark, seed_root):
    evening = dt.datetime(2020, 1, 1, 18)
    found = {(r.courier_id, r.duty_start): (r.duty_minutes, r.n_deliveries, float(r.total_km))
             for r in jobs.courier_shifts(spark, seed_root).collect()}
    assert found == {(1, evening): (120, 2, 40.0), (3, evening.replace(minute=30)): (30, 0, 0.0)}
    # Courier 1 is on the road for 32 minutes of the first hour and 27 of the second.
    shares = {r.hour_start.hour: (r.duty_minutes, r.waiting_minutes) for r in jobs.idle_share_by_hour(spark, seed_root).collect()}
    assert shares == {18: (90, pytest.approx(58)), 19: (60, pytest.approx(33))}
    free = {r.order_id: (r.n_on_duty, r.n_free) for r in jobs.free_couriers_per_order(spark, seed_root).collect()}
    assert free == {1: (1, 1), 2: (1, 1), **{i: (0, 0) for i in range(3, 11)}}


def test_a_courier_on_the_road_is_not_free(spark, scratch):
    # Placed as the first run begins, as it ends, and as the duty ends.
    moments = [dt.datetime(2020, 1, 1, 18, 15, 34), dt.datetime(2020, 1, 1, 18, 47, 34), dt.datetime(2020, 1, 1, 20)]
    root = write_exports(scratch, extra={"order_lines": [(20 + i, 101, 1, "", "", at) for i, at in enumerate(moments)]})
    free = {r.order_id: (r.n_on_duty, r.n_free) for r in jobs.free_couriers_per_order(spark, root).collect()}
    assert [free[i] for i in (20, 21, 22)] == [(1, 0), (2, 2), (0, 0)]


def test_live_order_status(spark, seed_root):
    found = {r.order_id: (r.status, r.courier_id) for r in jobs.live_order_status(spark, seed_root).collect()}
    assert found[1] == ("delivered", 1) and found[6] == ("cancelled", 3) and len(found) == 10
