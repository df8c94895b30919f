"""Results worked out by hand from the seed exports, and from a few faulty rows added to them."""

import datetime as dt

import pytest

from kitchenledger import jobs
from seed import write_exports

SUNDAY = dt.datetime(2020, 1, 12, 12)


def rows(found, *columns):
    return {tuple(r) for r in found.select(*(columns or found.columns)).collect()}


@pytest.fixture(scope="module")
def faulty(tmp_path_factory):
    """Made-up faults: an order never dispatched, a delivery without lines, unknown ids, an early pickup, wrong ratings."""
    return write_exports(str(tmp_path_factory.mktemp("faulty")), extra={
        "order_lines": [(20, 106, 1, "", "", SUNDAY), (21, 106, 99, "77", "88, 88", SUNDAY)],
        "deliveries": [(21, 3, "2020-01-12 11:59:00", "5km", "5", None), (22, 3, "2020-01-12 15:00:00", "5km", "6", None)],
        "ratings": [(104, 10, 2, 4, SUNDAY), (999, 10, 1, 4, SUNDAY), (101, 6, 3, 2, SUNDAY), (101, 50, 1, 3, SUNDAY),
                    (101, 50, 1, 9, SUNDAY)]})


def test_customers(spark, seed_root):
    # Orders 6 (customer 101) and 9 (customer 103) were cancelled: they count as ordered and cost nothing.
    found = rows(jobs.customer_summary(spark, seed_root), "customer_id", "n_orders", "n_items", "n_delivered_items",
                 "n_changed_items", "spend")
    assert found == {(101, 3, 3, 2, 0, 24), (102, 2, 3, 3, 0, 34), (103, 2, 4, 3, 3, 34), (104, 2, 3, 3, 2, 36), (105, 1, 1, 1, 1, 10)}
    # Three customers have three delivered items each; the lower id comes first.
    assert [tuple(r) for r in jobs.top_customers(spark, seed_root).collect()] == [
        (1, 102, 3, 2), (2, 103, 3, 1), (3, 104, 3, 2), (4, 101, 2, 2), (5, 105, 1, 1)]
    # 101 (three orders) and 102 (two) began before Friday the third; then 103 and 104 (two each) and 105 (one).
    assert rows(jobs.customer_cohorts(spark, seed_root)) == {
        (dt.date(2019, 12, 27), 2, 2, 2.5), (dt.date(2020, 1, 3), 3, 2, 5 / 3)}


def test_orders(spark, seed_root):
    found = {r.order_id: (r.n_items, r["items"], r.status) for r in jobs.order_summary(spark, seed_root).collect()}
    assert len(found) == 10 and found[4] == (3, "Meatlovers, Meatlovers, Vegetarian", "delivered")
    assert found[6] == (1, "Vegetarian", "cancelled") and found[10] == (2, "Meatlovers, Meatlovers", "delivered")
    assert rows(jobs.cancelled_orders(spark, seed_root)) == {
        (6, 3, "restaurant cancellation", False), (9, 2, "customer cancellation", False)}
    found = {r.hour: (r.n_dispatched, r.n_cancelled, r.cancel_pct) for r in jobs.cancellation_rate_by_hour(spark, seed_root).collect()}
    assert found == {11: (1, 1, 100), 13: (1, 0, 0), 18: (2, 0, 0), 19: (1, 0, 0), 21: (3, 1, pytest.approx(100 / 3)), 23: (2, 0, 0)}


def test_changed_items(spark, seed_root):
    # Item 1: both lines of order 4 lack cheese, order 5 has an extra, and one line of order 10 has both.
    found = {r.product_id: tuple(r)[2:] for r in jobs.product_change_rate(spark, seed_root).collect()}
    assert found == {1: (9, 4, 3, 2, pytest.approx(400 / 9)), 2: (3, 2, 1, 1, pytest.approx(200 / 3))}


def test_courier_pay(spark, seed_root):
    # Order 3 was picked up after midnight, on the first day of the next period.
    found = {(r.courier_id, r.week_start.day): (r.n_delivered, float(r.total_km), float(r.pay))
             for r in jobs.courier_payout(spark, seed_root).collect()}
    assert found == {(1, 27): (2, 40, 12), (1, 3): (1, 13.4, 4.02), (1, 10): (1, 10, 3),
                     (2, 3): (2, 48.4, 14.52), (2, 10): (1, 23.4, 7.02), (3, 3): (1, 10, 3)}


def test_rows_without_a_partner(spark, faulty):
    assert rows(jobs.orders_without_delivery(spark, faulty)) == {(20, 106, SUNDAY, 1)}
    assert rows(jobs.deliveries_without_lines(spark, faulty), "order_id", "courier_id", "duration_min") == {(22, 3, 6)}
    assert rows(jobs.couriers_without_orders(spark, faulty)) == {(4, dt.date(2021, 1, 15))}
    # The line that names extra 88 twice counts once.
    assert rows(jobs.unknown_menu_references(spark, faulty)) == {("product", 99, 1), ("exclusion", 77, 1), ("extra", 88, 1)}


def test_contradictions(spark, faulty):
    assert rows(jobs.pickup_before_order(spark, faulty), "order_id", "courier_id", "gap_seconds") == {(21, 3, 60)}
    assert rows(jobs.ratings_mismatch(spark, faulty), "customer_id", "order_id", "courier_id", "problem") == {
        (104, 10, 2, "wrong courier"), (999, 10, 1, "wrong customer"), (101, 6, 3, "cancelled order"), (101, 50, 1, "unknown order")}
