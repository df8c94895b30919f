"""The kitchen's regular refresh: load the exports, publish cleaned tables and daily figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kitchenledger.operators.cleaning import clean_deliveries, clean_order_lines, courier_registry
from kitchenledger.plans.pricing import daily_kpis
from kitchenledger.plans.ratings import rejected_ratings, valid_submissions
from kitchenledger.plans.tables import load_raw_tables
from kitchenledger.sources.catalog import publish, read_loaded, read_version, write_version

# What becomes of each export. Identical order lines are separate items, and menus have no copies.
CLEANING = {
    "order_lines": clean_order_lines, "deliveries": clean_deliveries, "couriers": courier_registry,
    "ratings": valid_submissions, "products": None, "recipes": None, "ingredients": None}
MAY_HOLD_COPIES = {"deliveries", "couriers", "ratings"}
QUARANTINE, FIGURES = "rejected_ratings", "daily_kpis"


def published_database(database: str) -> str:
    """Where the cleaned tables go; ``database`` itself holds the exports as loaded."""
    return f"{database}_published"


def kitchen_refresh(spark: SparkSession, root: str, database: str) -> DataFrame:
    """Load every export, publish its cleaned table, and account for every row.

    The loaded tables are published together, then the cleaned ones, the ratings
    rejected with their reasons, and the daily figures: a run that stops leaves
    the tables of the last complete one. Returns one row per export with the rows
    read, left out as copies, rejected and published.
    """
    load_raw_tables(spark, root, database)
    target, written, report = published_database(database), {}, []
    loaded = {name: read_loaded(spark, name, database) for name in CLEANING}
    for name, clean in CLEANING.items():
        written[name] = write_version(clean(loaded[name]) if clean else loaded[name], name, target)
    written[QUARANTINE] = write_version(rejected_ratings(loaded["ratings"]), QUARANTINE, target)
    figures = daily_kpis(read_version(spark, written["order_lines"]), read_version(spark, written["deliveries"]))
    written[FIGURES] = write_version(figures, FIGURES, target)
    n_rejected = read_version(spark, written[QUARANTINE]).count()
    for name in CLEANING:
        read, published = loaded[name].count(), read_version(spark, written[name]).count()
        rejected = n_rejected if name == "ratings" else 0
        copies = read - rejected - published
        if copies < 0 or copies and name not in MAY_HOLD_COPIES:
            raise RuntimeError(f"{name}: {read} rows read, but {published} to publish and {rejected} rejected")
        report.append((name, read, copies, rejected, published))
    publish(spark, list(written.values()), target)
    return spark.createDataFrame(report, "table_name string, n_read long, n_copies long, n_rejected long, n_published long")
