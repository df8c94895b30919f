"""Every analysis that has a DuckDB statement of its result is compared with it."""

import importlib
import os
import pkgutil

import pytest

from helpers import assert_same_rows, data_root, duckdb_rows, spark_rows
import kitchenledger.plans as plans
from kitchenledger import jobs

# Analyses whose rows come back in a defined order.
ORDERED = {"ingredient_usage"}


def _checks():
    found = []
    modules = [f"kitchenledger.plans.{m.name}" for m in pkgutil.iter_modules(plans.__path__)
               if m.name.endswith("_sql") and m.name != "base_sql"]
    extra = ["kitchenledger.operators.cleaning_sql", "kitchenledger.streaming.jobs_sql"]
    for name in modules + extra:
        module = importlib.import_module(name)
        for name, sql in vars(module).items():
            if name.isupper() and isinstance(sql, str) and hasattr(jobs, name.lower()):
                found.append((name.lower(), sql))
    return sorted(found)


CHECKS = _checks()


# Set CHECK_DATA_SETS (comma-separated) to compare on other data sets, e.g. sf0.01.
DATA_SETS = os.environ.get("CHECK_DATA_SETS", "sf0.001,odd").split(",")


@pytest.mark.parametrize("data", DATA_SETS)
@pytest.mark.parametrize("name,sql", CHECKS, ids=[c[0] for c in CHECKS])
def test_matches_sql(spark, name, sql, data):
    root = data_root(data)
    result = getattr(jobs, name)(spark, root)
    assert_same_rows(spark_rows(result), duckdb_rows(root, sql), ordered=name in ORDERED)
