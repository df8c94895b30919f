"""Courier ranks against the least-squares solution worked out with plain matrices."""

import numpy as np
import pytest

from helpers import data_root
from kitchenledger import jobs
from kitchenledger.plans.ranking import courier_ranking
from kitchenledger.plans.ratings import latest_ratings, valid_submissions
from kitchenledger.sources.raw import read_raw

SCHEMA = "courier_id long, customer_id long, rating int"


def expected(rows):
    """Adjusted rating of each courier: one column per effect, and one row for each effect's own square."""
    couriers, customers = (sorted({r[i] for r in rows}) for i in (0, 1))
    at = {c: i for i, c in enumerate(couriers)}, {c: len(couriers) + i for i, c in enumerate(customers)}
    base, size = sum(r[2] for r in rows) / len(rows), len(couriers) + len(customers)
    squares, right = np.eye(size), np.zeros(size)
    for courier, customer, rating in rows:
        both = [at[0][courier], at[1][customer]]
        squares[np.ix_(both, both)] += 1
        right[both] += rating - base
    effects = np.linalg.solve(squares, right)
    return {c: base + effects[at[0][c]] for c in couriers}


def check(found, rows):
    right = expected(rows)
    assert {r.courier_id: r.adjusted_rating for r in found} == pytest.approx(right, abs=1e-7) and len(found) == len(right)
    for r in found:
        own = [rating for courier, _, rating in rows if courier == r.courier_id]
        assert (r.n_ratings, r.avg_rating) == (len(own), pytest.approx(sum(own) / len(own)))
        assert r["rank"] == 1 + sum(o.adjusted_rating > r.adjusted_rating for o in found)


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_exported_ratings(spark, data):
    root = data_root(data)
    current = latest_ratings(valid_submissions(read_raw(spark, root, "ratings")))
    check(jobs.courier_ranking(spark, root).collect(),
          [tuple(r) for r in current.select("courier_id", "customer_id", "rating").collect()])


def test_a_strict_customer_does_not_count_against_a_courier(spark):
    # Made-up ratings: customer 1 gives everyone two stars less, and rates courier 10 most.
    rows = [(c, u, s - 2 * (u == 1)) for c, s in ((10, 5), (11, 4), (12, 4)) for u in (1, 2, 3, 4)] + [(10, 1, 3)] * 9
    found = courier_ranking(spark.createDataFrame(rows, SCHEMA)).collect()
    check(found, rows)
    by_courier = {r.courier_id: r for r in found}
    assert by_courier[10].avg_rating < by_courier[11].avg_rating and by_courier[10]["rank"] == 1
    assert by_courier[11]["rank"] == by_courier[12]["rank"] == 2


def test_one_rating_and_none(spark):
    check(courier_ranking(spark.createDataFrame([(1, 1, 4)], SCHEMA)).collect(), [(1, 1, 4)])
    assert courier_ranking(spark.createDataFrame([], SCHEMA)).count() == 0
