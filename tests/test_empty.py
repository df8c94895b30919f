"""Every job runs on exports that hold no rows at all."""

import inspect

import pytest

from kitchenledger import jobs
from seed import SEED, write_exports

NAMES = sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
               if fn.__module__ == jobs.__name__ and not name.startswith("_"))


@pytest.fixture(scope="module")
def empty_root(tmp_path_factory):
    return write_exports(str(tmp_path_factory.mktemp("empty")),
                         replace={name: [] for name in SEED})


@pytest.mark.parametrize("name", NAMES)
def test_runs_on_empty_exports(spark, empty_root, name):
    rows = getattr(jobs, name)(spark, empty_root).collect()
    if name in ("items_ordered", "unique_orders", "largest_order", "delivered_with_both_changes",
                "duration_spread", "net_profit", "prep_time_trend", "add_product",
                "load_raw_tables", "kitchen_refresh"):
        assert len(rows) >= 1
    elif name == "hourly_volume_full":
        assert len(rows) == 24 and all(r.n_items == 0 for r in rows)
    elif name == "hour_weekday_grid":
        assert len(rows) == 168
    else:
        assert rows == []
