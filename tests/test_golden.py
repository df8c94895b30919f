"""Hand-derived answers on the seed data set (see seed.py)."""

import datetime as dt
from decimal import Decimal

import pytest

from kitchenledger import jobs


def by_key(df, key, *cols):
    return {r[key]: (tuple(r[c] for c in cols) if len(cols) > 1 else r[cols[0]])
            for r in df.collect()}


def test_clean_deliveries(spark, seed_root):
    rows = {r.order_id: r for r in jobs.clean_deliveries(spark, seed_root).collect()}
    assert len(rows) == 10
    assert sum(r.distance_km for r in rows.values() if r.distance_km is not None) == Decimal("145.20")
    assert sum(r.duration_min for r in rows.values() if r.duration_min is not None) == 184
    for o in (6, 9):
        assert rows[o].distance_km is None and rows[o].duration_min is None
        assert rows[o].pickup_time is None and rows[o].cancelled
    assert rows[3].pickup_time == dt.datetime(2020, 1, 3, 0, 12, 37)
    assert rows[7].cancellation is None and not rows[7].cancelled


def test_clean_order_lines(spark, seed_root):
    rows = jobs.clean_order_lines(spark, seed_root).collect()
    assert len(rows) == 14
    assert sorted(x for r in rows for x in r.exclusions) == [2, 4, 4, 4, 4, 6]
    assert sorted(x for r in rows for x in r.extras) == [1, 1, 1, 1, 4, 5]
    assert all(r.exclusions is not None and r.extras is not None for r in rows)


def test_delivered_orders(spark, seed_root):
    ids = sorted(r.order_id for r in jobs.delivered_orders(spark, seed_root).collect())
    assert ids == [1, 2, 3, 4, 5, 7, 8, 10]


def test_reshaping(spark, seed_root):
    assert jobs.recipe_ingredients(spark, seed_root).count() == 14
    mods = jobs.line_modifiers(spark, seed_root).collect()
    assert len(mods) == 16
    line12 = sorted(((r.position, r.exclusion_id, r.extra_id) for r in mods if r.order_id == 9))
    assert line12 == [(1, 4, 1), (2, None, 5)]
    line14 = sorted(((r.position, r.exclusion_id, r.extra_id) for r in mods
                     if r.order_id == 10 and r.position is not None))
    assert line14 == [(1, 2, 1), (2, 6, 4)]


def test_order_volumes(spark, seed_root):
    assert jobs.items_ordered(spark, seed_root).first().n_items == 14
    assert jobs.unique_orders(spark, seed_root).first().n_orders == 10
    assert by_key(jobs.deliveries_per_courier(spark, seed_root), "courier_id", "n_orders") == \
        {1: 4, 2: 3, 3: 1}
    assert by_key(jobs.delivered_per_product(spark, seed_root), "product_id", "n_items") == \
        {1: 9, 2: 3}
    mix = {(r.product_id, r.customer_id): r.n_items
           for r in jobs.customer_product_mix(spark, seed_root).collect()}
    assert mix == {(1, 101): 2, (1, 102): 2, (1, 103): 3, (1, 104): 3,
                   (2, 101): 1, (2, 102): 1, (2, 103): 1, (2, 105): 1}
    assert jobs.largest_order(spark, seed_root).first().max_items == 3
    assert by_key(jobs.customer_change_counts(spark, seed_root), "customer_id",
                  "n_unchanged", "n_changed") == \
        {101: (2, 0), 102: (3, 0), 103: (0, 3), 104: (1, 2), 105: (0, 1)}
    assert jobs.delivered_with_both_changes(spark, seed_root).first().n_items == 1


def test_time_buckets(spark, seed_root):
    assert by_key(jobs.hourly_volume(spark, seed_root), "hour", "n_items") == \
        {"11": 1, "13": 3, "18": 3, "19": 1, "21": 3, "23": 3}
    daily = by_key(jobs.daily_volume(spark, seed_root), "order_date", "weekday", "n_items")
    assert {d.day: v for d, v in daily.items()} == \
        {1: (2, 2), 2: (3, 2), 4: (5, 3), 8: (2, 3), 9: (3, 1), 10: (4, 1), 11: (5, 2)}
    assert by_key(jobs.weekday_volume(spark, seed_root), "weekday", "n_items", "n_orders") == \
        {2: (5, 5), 3: (3, 2), 4: (1, 1), 5: (5, 2)}
    full = by_key(jobs.hourly_volume_full(spark, seed_root), "hour", "n_items")
    assert len(full) == 24 and full["00"] == 0 and full["21"] == 3
    grid = jobs.hour_weekday_grid(spark, seed_root).collect()
    assert len(grid) == 168 and sum(r.n_items for r in grid) == 14


def test_courier_experience(spark, seed_root):
    assert by_key(jobs.weekly_signups(spark, seed_root), "week_start", "n_couriers") == \
        {dt.date(2021, 1, 1): 2, dt.date(2021, 1, 8): 1, dt.date(2021, 1, 15): 1}
    prep = by_key(jobs.prep_time_per_order(spark, seed_root), "order_id",
                  "n_items", "summed_minutes", "prep_minutes")
    assert prep == {1: (1, 10, 10), 2: (1, 10, 10), 5: (1, 10, 10), 7: (1, 10, 10),
                    3: (2, 42, 21), 4: (3, 87, 29), 8: (1, 20, 20), 10: (2, 30, 15)}
    assert by_key(jobs.prep_time_by_size(spark, seed_root), "n_items", "n_orders",
                  "avg_prep_minutes") == {1: (5, 12.0), 2: (2, 18.0), 3: (1, 29.0)}
    by_line = by_key(jobs.avg_pickup_time(spark, seed_root), "courier_id", "avg_minutes")
    assert by_line[1] == pytest.approx(92 / 6) and by_line[2] == pytest.approx(23.4)
    assert by_line[3] == pytest.approx(10)
    by_order = by_key(jobs.avg_pickup_time_by_order(spark, seed_root), "courier_id", "avg_minutes")
    assert by_order[1] == pytest.approx(14) and by_order[2] == pytest.approx(59 / 3)
    km = by_key(jobs.avg_customer_distance(spark, seed_root), "customer_id", "avg_km")
    assert km == {101: Decimal("20.00"), 102: Decimal("16.73"), 103: Decimal("23.40"),
                  104: Decimal("10.00"), 105: Decimal("25.00")}
    km_order = by_key(jobs.avg_customer_distance_by_order(spark, seed_root), "customer_id", "avg_km")
    assert km_order[102] == Decimal("18.40")
    assert jobs.duration_spread(spark, seed_root).first().spread_minutes == 30
    speed = by_key(jobs.delivery_speed(spark, seed_root), "order_id", "kmh")
    assert speed == {1: Decimal("37.50"), 2: Decimal("44.44"), 3: Decimal("40.20"),
                     4: Decimal("35.10"), 5: Decimal("40.00"), 7: Decimal("60.00"),
                     8: Decimal("93.60"), 10: Decimal("60.00")}
    assert by_key(jobs.courier_success_rate(spark, seed_root), "courier_id", "success_pct") == \
        {1: 100.0, 2: 75.0, 3: 50.0}


def test_ingredients(spark, seed_root):
    std = by_key(jobs.standard_ingredients(spark, seed_root), "product_id", "ingredient_list")
    assert std == {
        1: "Bacon, BBQ Sauce, Beef, Cheese, Chicken, Mushrooms, Pepperoni, Salami",
        2: "Cheese, Mushrooms, Onions, Peppers, Tomato Sauce, Tomatoes"}
    assert tuple(jobs.top_extra(spark, seed_root).first()) == (1, 4)
    assert tuple(jobs.top_exclusion(spark, seed_root).first()) == (4, 4)
    labels = [r.description for r in jobs.line_description(spark, seed_root).collect()]
    assert len(labels) == 14
    assert labels.count("Meatlovers - Exclude Cheese") == 2
    assert "Meatlovers - Exclude BBQ Sauce, Mushrooms - Extra Bacon, Cheese" in labels
    assert "Meatlovers - Exclude Cheese - Extra Bacon, Chicken" in labels
    lists = [r.ingredient_list for r in jobs.line_ingredient_list(spark, seed_root).collect()]
    assert len(lists) == 14
    assert "Meatlovers: 2xBacon, Beef, 2xCheese, Chicken, Pepperoni, Salami" in lists
    usage = [(r.ingredient_id, r.quantity) for r in jobs.ingredient_usage(spark, seed_root).collect()]
    assert usage == [(1, 12), (6, 11), (4, 10), (3, 9), (5, 9), (8, 9), (10, 9), (2, 8),
                     (7, 3), (9, 3), (11, 3), (12, 3)]
    assert sum(q for _, q in usage) == 89


def test_money(spark, seed_root):
    assert by_key(jobs.revenue_per_product(spark, seed_root), "product_id", "revenue") == \
        {1: Decimal("108.00"), 2: Decimal("30.00")}
    assert by_key(jobs.revenue_with_extras(spark, seed_root), "product_id", "revenue") == \
        {1: Decimal("109.00"), 2: Decimal("30.00")}
    assert by_key(jobs.revenue_with_all_extras(spark, seed_root), "product_id", "revenue") == \
        {1: Decimal("111.00"), 2: Decimal("31.00")}
    profit = jobs.net_profit(spark, seed_root).first()
    assert (profit.revenue, profit.courier_pay, profit.profit) == \
        (Decimal("138.00"), Decimal("43.56"), Decimal("94.44"))
    per_order = jobs.profit_per_order(spark, seed_root).collect()
    assert sum(r.profit for r in per_order) == Decimal("94.44")


def test_ratings_and_report(spark, seed_root):
    derived = by_key(jobs.derive_ratings(spark, seed_root), "order_id", "rating")
    assert len(derived) == 10 and derived[6] == 1 and derived[9] == 1
    assert set(v for k, v in derived.items() if k not in (6, 9)) == {5}
    report = jobs.delivery_report(spark, seed_root).collect()
    assert len(report) == 1
    r = report[0]
    assert (r.order_id, r.rating, r.summed_minutes, r.prep_minutes, r.duration_min, r.kmh,
            r.n_items) == (10, 5, 30, 15, 10, Decimal("60.00"), 2)
    assert jobs.delivery_report_derived(spark, seed_root).count() == 8
    assert [tuple(x) for x in jobs.record_ratings(spark, seed_root).collect()] == \
        [(104, 10, 1, 5, dt.datetime(2020, 1, 12, 9, 0))]
