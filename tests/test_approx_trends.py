"""Approximate aggregates against exact counts, trend lines against brute force."""

import numpy as np
import pytest

from helpers import data_root, duckdb_rows
from kitchenledger import jobs
from kitchenledger.operators.cleaning import delivered_orders
from kitchenledger.plans import trends
from kitchenledger.sources.raw import read_raw
from kitchenledger.plans.base_sql import DELIVERED_CTE


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_distinct_customers_within_five_percent(spark, data):
    root = data_root(data)
    est = {r.order_date: (r.n_customers_est, r.n_lines)
           for r in jobs.approx_distinct_customers_daily(spark, root).collect()}
    _, exact = duckdb_rows(root, "SELECT CAST(order_time AS DATE), count(DISTINCT customer_id), "
                                 "count(*) FROM order_lines GROUP BY 1")
    assert len(est) == len(exact)
    for day, n_distinct, n_lines in exact:
        got, lines = est[day]
        assert lines == n_lines
        assert abs(got - n_distinct) <= 0.05 * n_distinct


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_duration_quantiles_within_rank_tolerance(spark, data):
    root = data_root(data)
    got = {r.courier_id: r for r in jobs.approx_duration_quantiles(spark, root).collect()}
    _, rows = duckdb_rows(root, f"WITH {DELIVERED_CTE} SELECT courier_id, list(duration_min) "
                                "FROM delivered WHERE duration_min IS NOT NULL GROUP BY 1")
    assert len(got) == len(rows)
    for courier, values in rows:
        values = sorted(values)
        n = len(values)
        r = got[courier]
        assert r.n_deliveries == n
        for q, est in ((0.5, r.p50_min), (0.9, r.p90_min)):
            exact_rank = next(i for i in range(1, n + 1) if i >= q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, (courier, est)
            tolerance = max(1, 0.01 * n)
            assert min(abs(k - exact_rank) for k in ranks) <= tolerance


def test_top_extras_exact(spark):
    root = data_root("odd")
    got = [tuple(r) for r in jobs.approx_top_extras(spark, root).collect()]
    top = jobs.top_extra(spark, root).first()
    assert got[0] == tuple(top)
    assert len(got) == 10 and got == sorted(got, key=lambda x: (-x[1], x[0]))


@pytest.mark.parametrize("partitions", [1, 3, 64])
def test_speed_slope_matches_brute_force(spark, partitions):
    root = data_root("odd")
    delivered = delivered_orders(read_raw(spark, root, "deliveries"))
    got = {r.courier_id: r for r in trends.courier_speed_trend(delivered, partitions).collect()}
    rows = delivered.filter("pickup_time IS NOT NULL AND distance_km IS NOT NULL "
                            "AND duration_min > 0").toPandas()
    rows["speed"] = rows.distance_km.astype(float) * 60 / rows.duration_min
    assert len(got) == rows.courier_id.nunique()
    for courier, g in rows.groupby("courier_id"):
        g = g.sort_values(["pickup_time", "order_id"])
        r = got[courier]
        assert r.n_deliveries == len(g)
        assert r.avg_kmh == pytest.approx(g.speed.mean(), rel=1e-9)
        if len(g) == 1:
            assert r.slope is None
        else:
            slope = np.polyfit(np.arange(1, len(g) + 1), g.speed.to_numpy(), 1)[0]
            assert r.slope == pytest.approx(slope, rel=1e-6, abs=1e-9)


def test_prep_trend_degenerate_cases(spark, seed_root):
    r = jobs.prep_time_trend(spark, seed_root).first()
    assert r.n_orders == 8
    x = np.array([1, 1, 1, 1, 2, 3, 1, 2], dtype=float)
    y = np.array([10, 10, 10, 10, 21, 29, 20, 15], dtype=float)
    slope, intercept = np.polyfit(x, y, 1)
    assert r.slope == pytest.approx(slope) and r.intercept == pytest.approx(intercept)
    assert r.r2 == pytest.approx(np.corrcoef(x, y)[0, 1] ** 2)
