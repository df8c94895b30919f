"""Dated prices, frequent sets of items and changes between loads, against plain versions."""

import collections
import datetime as dt
import itertools
import math
import random

import pytest

from kitchenledger.plans.orders import frequent_item_sets
from kitchenledger.plans.pricing import revenue_at_dated_prices
from kitchenledger.plans.quality import export_changes

NOON = dt.datetime(2022, 3, 5, 12)
LINES = "order_id long, product_id long, order_time timestamp_ntz"
PRICES = "product_id long, valid_from timestamp_ntz, price int"


def revenue(spark, lines, prices):
    delivered = spark.createDataFrame([(i,) for i in range(1, 100)] * 2, "order_id long")
    found = revenue_at_dated_prices(spark.createDataFrame(lines, LINES), delivered, spark.createDataFrame(prices, PRICES))
    return {r.product_id: (r.n_items, r.n_unpriced, float(r.revenue)) for r in found.collect()}


def test_prices_change_within_a_day(spark):
    second = dt.timedelta(seconds=1)
    lines = [(1, 1, NOON - second), (2, 1, NOON), (2, 1, NOON), (3, 1, NOON + dt.timedelta(days=40)),
             (4, 2, NOON), (5, 2, NOON - dt.timedelta(days=1)), (6, 3, NOON), (7, 1, None), (100, 1, NOON)]
    prices = [(1, NOON - dt.timedelta(days=900), 5), (1, NOON, 7), (1, NOON, 6), (1, NOON + dt.timedelta(days=30), 11),
              (2, NOON, 3), (1, None, 50), (None, NOON, 50), (1, NOON + dt.timedelta(hours=1), None)]
    # Order 100 was not delivered; the line without a time, and the early one of item 2, have no price.
    assert revenue(spark, lines, prices) == {1: (5, 1, 5 + 7 + 7 + 11), 2: (2, 1, 3), 3: (1, 1, 0)}
    assert revenue(spark, lines[:1], []) == {1: (1, 1, 0)} and revenue(spark, [], prices) == {}


def test_dated_prices_against_a_search(spark):
    draw = random.Random(5)

    def moment():
        return NOON + dt.timedelta(minutes=draw.randrange(-9000, 9000))

    lines = [(draw.randrange(1, 100), draw.randrange(3), moment()) for _ in range(300)]
    prices = [(draw.randrange(3), moment(), draw.randrange(1, 30)) for _ in range(40)]
    want = collections.defaultdict(lambda: (0, 0, 0))
    for _, item, at in lines:
        price = max(((since, price) for of, since, price in prices if of == item and since <= at), default=(None, None))[1]
        n, unpriced, total = want[item]
        want[item] = (n + 1, unpriced + (price is None), total + (price or 0))
    assert revenue(spark, lines, prices) == want


def test_frequent_item_sets(spark):
    draw = random.Random(3)
    baskets = {order: {min(int(draw.expovariate(0.4)), 7) for _ in range(draw.randrange(1, 10))} for order in range(200)}
    rows = [(order, item) for order, items in baskets.items() for item in items] * 2 + [(None, 1), (5, None)]
    found = frequent_item_sets(spark.createDataFrame(rows, "order_id long, product_id long"), least_share=0.05)
    counts = collections.Counter(s for items in baskets.values() for k in range(1, 9)
                                 for s in itertools.combinations(sorted(items), k))
    want = {s: (n, n / 200, n / 200 / math.prod(counts[i,] / 200 for i in s)) for s, n in counts.items() if len(s) > 2 and n >= 10}
    assert any(len(s) > 3 for s in want)
    assert {tuple(r.items): tuple(r)[1:] for r in found.collect()} == {s: pytest.approx(v) for s, v in want.items()}


def test_frequent_item_sets_without_orders(spark):
    assert frequent_item_sets(spark.createDataFrame([], "order_id long, product_id long")).collect() == []


def test_export_changes_account_for_every_copy(spark):
    before = [(1, "a")] * 3 + [(2, None), (3, "c"), (None, None)]
    after = [("a", 1), (None, 2), (None, 2), ("d", 3), (None, None)]
    found = export_changes(spark.createDataFrame(before, "id long, name string"), spark.createDataFrame(after, "name string, id long"))
    assert {tuple(r) for r in found.collect()} == {
        ("a", 1, "removed", 2), (None, 2, "added", 1), ("c", 3, "removed", 1), ("d", 3, "added", 1)}
