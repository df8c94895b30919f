"""Properties that hold on any data: partitioning, line counts and totals."""

import pytest

from helpers import assert_same_rows, data_root, spark_rows
from kitchenledger import jobs
from kitchenledger.functions.lists import effective_recipe
from kitchenledger.operators.cleaning import (clean_order_lines, delivered_lines, delivered_orders,
                                              recipe_lists)
from kitchenledger.sources.raw import read_raw
from pyspark.sql import functions as F

PARTITION_SENSITIVE = ["customer_change_counts", "line_description", "ingredient_usage",
                       "courier_speed_trend", "order_summary", "top_customers", "daily_kpis"]


@pytest.mark.parametrize("name", PARTITION_SENSITIVE)
def test_results_do_not_depend_on_partitioning(spark, name):
    root = data_root("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = spark_rows(getattr(jobs, name)(spark, root))
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        many = spark_rows(getattr(jobs, name)(spark, root))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(one, many)


def test_per_line_outputs_keep_every_line(spark):
    root = data_root("odd")
    n = read_raw(spark, root, "order_lines").count()
    assert jobs.clean_order_lines(spark, root).count() == n
    assert jobs.line_description(spark, root).count() == n
    assert jobs.line_ingredient_list(spark, root).count() == n
    assert jobs.line_modifiers(spark, root).select(
        "order_id", "customer_id", "product_id", "order_time").count() >= n
    assert jobs.order_line_quantities(spark, root).agg(F.sum("quantity")).first()[0] == n


def test_changed_plus_unchanged_is_delivered(spark):
    root = data_root("odd")
    counts = jobs.customer_change_counts(spark, root).agg(
        F.sum("n_unchanged"), F.sum("n_changed")).first()
    delivered = jobs.delivered_per_product(spark, root).agg(F.sum("n_items")).first()[0]
    assert counts[0] + counts[1] == delivered


def test_usage_totals_the_effective_recipes(spark):
    root = data_root("odd")
    lines = clean_order_lines(read_raw(spark, root, "order_lines"))
    delivered = delivered_orders(read_raw(spark, root, "deliveries"))
    recipes = recipe_lists(read_raw(spark, root, "recipes"))
    sizes = delivered_lines(lines, delivered).join(recipes, "product_id", "left").select(
        F.size(effective_recipe(F.coalesce("ingredient_ids", F.array().cast("array<bigint>")),
                                F.col("exclusions"), F.col("extras"))).alias("n"))
    expected = sizes.agg(F.sum("n")).first()[0]
    assert jobs.ingredient_usage(spark, root).agg(F.sum("quantity")).first()[0] == expected
    weekly = jobs.ingredient_usage_weekly(spark, root).agg(F.sum("quantity")).first()[0]
    assert weekly == expected


def test_daily_figures_add_up(spark):
    root = data_root("odd")
    daily = jobs.daily_kpis(spark, root).agg(F.sum("revenue"), F.sum("n_items")).first()
    revenue = jobs.revenue_per_product(spark, root).agg(F.sum("revenue")).first()[0]
    assert daily[0] == revenue
    assert daily[1] == read_raw(spark, root, "order_lines").count()
