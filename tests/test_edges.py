"""Edge cases the seed rows do not cover, on small made-up exports."""

import datetime as dt
from decimal import Decimal

import pytest

from kitchenledger import jobs
from kitchenledger.plans.ingredients import line_ingredient_list
from kitchenledger.sources.raw import read_raw
from seed import DELIVERIES, ORDER_LINES, write_exports

T = dt.datetime


def test_durations_compare_as_numbers(spark, scratch):
    rows = [(1, 1, "2020-01-01 18:15:34", "5km", "5 mins", ""),
            (2, 1, "2020-01-01 19:10:54", "20km", "120 mins", "")]
    root = write_exports(scratch, replace={"deliveries": rows})
    assert jobs.duration_spread(spark, root).first().spread_minutes == 115


def test_zero_or_unreadable_measures_give_null_speed(spark, scratch):
    rows = [(1, 1, "2020-01-01 18:15:34", "20km", "0", ""),
            (2, 1, "2020-01-01 19:10:54", "n/a", "27 minutes", " NULL "),
            (3, 1, "garbage", ".5km", "twenty", None)]
    root = write_exports(scratch, replace={"deliveries": rows})
    speed = {r.order_id: r.kmh for r in jobs.delivery_speed(spark, root).collect()}
    assert speed == {1: None, 2: None, 3: None}
    flags = {r.order_id: (r.bad_pickup, r.bad_distance, r.bad_duration)
             for r in jobs.unreadable_delivery_values(spark, root).collect()}
    assert flags == {1: (False, False, True), 2: (False, True, False), 3: (True, True, True)}


def test_largest_cancelled_order_is_ignored(spark, scratch):
    big = [(11, 106, 1, "", "", T(2020, 1, 12, 12, 0, 0))] * 5
    cancelled = [(11, 1, "null", "null", "null", "Customer Cancellation")]
    root = write_exports(scratch, extra={"order_lines": big, "deliveries": cancelled})
    assert jobs.largest_order(spark, root).first().max_items == 3


def test_registration_before_anchor(spark, scratch):
    root = write_exports(scratch, replace={"couriers": [(1, dt.date(2020, 12, 29)),
                                                        (2, None), (2, None)]})
    weeks = {r.week_start: r.n_couriers for r in jobs.weekly_signups(spark, root).collect()}
    assert weeks == {dt.date(2020, 12, 25): 1}
    registry = jobs.courier_registry(spark, root).collect()
    assert sorted(r.courier_id for r in registry) == [1, 2]


def test_long_lists_and_one_sided_changes(spark, scratch):
    lines = [(1, 101, 1, None, "1, 2,3 , 4", T(2020, 1, 1, 18, 5, 2)),
             (2, 101, 1, "10", "4", T(2020, 1, 1, 19, 0, 52)),
             (3, 101, 2, "7", " Null ", T(2020, 1, 2, 10, 0, 0))]
    root = write_exports(scratch, replace={"order_lines": lines})
    mods = jobs.line_modifiers(spark, root).collect()
    assert sorted((r.order_id, r.position) for r in mods) == \
        [(1, 1), (1, 2), (1, 3), (1, 4), (2, 1), (3, 1)]
    revenue = {r.product_id: r.revenue for r in jobs.revenue_with_extras(spark, root).collect()}
    # Line 1 has ingredient 4 once, line 2 once: two surcharges on product 1.
    assert revenue == {1: Decimal("26.00"), 2: Decimal("10.00")}
    usage = {r.ingredient_id: r.quantity for r in jobs.ingredient_usage(spark, root).collect()}
    # Line 2 drops 10 from its recipe; line 3 drops 7, so 7 is not used at all.
    assert usage == {1: 3, 2: 3, 3: 3, 4: 5, 5: 2, 6: 3, 8: 2, 9: 1, 10: 1, 11: 1, 12: 1}


def test_exclusion_outside_recipe_changes_nothing(spark, scratch):
    lines = [(1, 101, 2, "1", "", T(2020, 1, 1, 18, 5, 2))]
    root = write_exports(scratch, replace={"order_lines": lines})
    usage = {r.ingredient_id: r.quantity for r in jobs.ingredient_usage(spark, root).collect()}
    assert usage == {4: 1, 6: 1, 7: 1, 9: 1, 11: 1, 12: 1}


def test_tied_extras_go_to_lowest_id(spark, scratch):
    lines = [(1, 101, 1, "", "5, 3", T(2020, 1, 1, 18, 5, 2)),
             (2, 102, 1, "", "3,5", T(2020, 1, 1, 19, 5, 2))]
    root = write_exports(scratch, replace={"order_lines": lines})
    assert tuple(jobs.top_extra(spark, root).first()) == (3, 2)


def test_courier_with_only_cancellations(spark, scratch):
    extra = [(11, 7, "null", "null", "null", "Restaurant Cancellation"),
             (12, 7, "", "", "", "customer  cancellation ")]
    root = write_exports(scratch, extra={"deliveries": extra})
    rate = {r.courier_id: r.success_pct for r in jobs.courier_success_rate(spark, root).collect()}
    assert rate[7] == 0.0
    reasons = {r.reason: r.n_orders for r in jobs.cancellation_reasons(spark, root).collect()}
    assert reasons == {"restaurant cancellation": 2, "customer cancellation": 2}


def test_resent_delivery_rows_count_once(spark, scratch):
    root = write_exports(scratch, extra={"deliveries": DELIVERIES[:3]})
    assert {r.product_id: r.n_items for r in jobs.delivered_per_product(spark, root).collect()} == \
        {1: 9, 2: 3}
    dupes = {r.order_id: (r.n_rows, r.n_distinct)
             for r in jobs.duplicate_delivery_rows(spark, root).collect()}
    assert dupes == {1: (2, 1), 2: (2, 1), 3: (2, 1)}
    profit = jobs.net_profit(spark, root).first()
    assert profit.courier_pay == Decimal("43.56")


def test_identical_lines_stay_separate(spark, scratch):
    lines = ORDER_LINES + [ORDER_LINES[4]] * 3
    root = write_exports(scratch, replace={"order_lines": lines})
    labels = [r.description for r in jobs.line_description(spark, root).collect()]
    assert labels.count("Meatlovers - Exclude Cheese") == 5
    quantities = {(r.order_id, r.product_id, tuple(r.exclusions)): r.quantity
                  for r in jobs.order_line_quantities(spark, root).collect()}
    assert quantities[(4, 1, (4,))] == 5


def test_hours_ignore_session_time_zone(spark, scratch):
    # A made-up order placed inside a daylight-saving gap of some zones.
    lines = [(1, 101, 1, "", "", T(2022, 3, 27, 1, 30, 0))]
    root = write_exports(scratch, replace={"order_lines": lines})
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/London")
        assert [tuple(r) for r in jobs.hourly_volume(spark, root).collect()] == [("01", 1)]
        assert jobs.daily_volume(spark, root).first().order_date == dt.date(2022, 3, 27)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


@pytest.mark.parametrize("common", [1, 3])
def test_rare_orderings_get_the_same_ingredient_lists(spark, seed_root, common):
    tables = [read_raw(spark, seed_root, t) for t in ("order_lines", "products", "recipes", "ingredients")]
    few, all_known = (sorted(map(str, line_ingredient_list(*tables, common=n).collect())) for n in (common, 1000))
    assert few == all_known
