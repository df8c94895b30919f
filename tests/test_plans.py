"""Plan properties: no Python in the hot path, no Cartesian products, pruned scans."""

import contextlib
import io
import re

import pytest

from helpers import data_root
from kitchenledger import jobs

# Jobs that only read and compute; writers and streams are covered elsewhere.
READ_ONLY = [
    "items_ordered", "unique_orders", "deliveries_per_courier", "delivered_per_product",
    "customer_product_mix", "largest_order", "customer_change_counts",
    "delivered_with_both_changes", "hourly_volume", "hourly_volume_full", "daily_volume",
    "weekday_volume", "hour_weekday_grid", "top_customers", "cancellation_rate_by_hour",
    "customer_cohorts", "weekly_signups",
    "prep_time_per_order", "prep_time_by_size", "avg_pickup_time", "avg_pickup_time_by_order",
    "avg_customer_distance", "avg_customer_distance_by_order", "duration_spread",
    "delivery_speed", "courier_success_rate", "recipe_ingredients", "line_modifiers",
    "standard_ingredients", "top_extra", "top_exclusion", "line_description",
    "line_ingredient_list", "ingredient_usage", "ingredient_usage_weekly",
    "revenue_per_product", "revenue_with_extras", "revenue_with_all_extras", "net_profit",
    "profit_per_order", "daily_kpis", "courier_payout", "rejected_ratings", "derive_ratings",
    "delivery_report_derived", "orders_without_delivery", "deliveries_without_lines",
    "couriers_without_orders", "unknown_menu_references", "pickup_before_order",
    "ratings_mismatch", "duplicate_delivery_rows", "cancelled_orders", "cancellation_reasons",
    "courier_scorecard", "customer_summary", "order_summary", "order_line_quantities",
    "product_change_rate", "approx_distinct_customers_daily", "approx_duration_quantiles",
    "approx_top_extras", "prep_time_trend", "courier_speed_trend", "items_bought_together",
    "courier_idle_gaps", "peak_deliveries_by_hour", "menu_item_margin",
    "courier_shifts", "idle_share_by_hour", "free_couriers_per_order", "ingredient_forecast",
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
             "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_and_no_cartesian(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_root("sf0.001")))
    for node in FORBIDDEN:
        assert node not in text, (name, node)


def read_schemas(text: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<(.*)>", text)


def test_scans_read_only_needed_columns(spark):
    root = data_root("sf0.001")
    schemas = read_schemas(plan_text(jobs.delivered_per_product(spark, root)))
    assert "order_id:bigint,product_id:bigint" in schemas
    assert all("exclusions" not in s and "extras" not in s for s in schemas)
    assert all("pickup_time" not in s and "distance" not in s for s in schemas)
    schemas = read_schemas(plan_text(jobs.hourly_volume(spark, root)))
    assert schemas == ["order_time:timestamp_ntz"]


def test_menu_tables_are_broadcast_not_lines(spark):
    text = plan_text(jobs.customer_product_mix(spark, data_root("sf0.001")))
    assert "BroadcastExchange" in text
    # Lines are aggregated before they meet the menu.
    assert text.index("HashAggregate") < text.index("BroadcastHashJoin") or "partial_count" in text


@pytest.mark.parametrize("name", ["line_description", "line_ingredient_list"])
def test_labels_do_not_shuffle_lines(spark, name):
    """Only the menu lookups, which are subqueries, and broadcasts of finished labels may exchange rows."""
    main = plan_text(getattr(jobs, name)(spark, data_root("sf0.001"))).split("===== Subqueries =====")[0]
    assert "Exchange" not in main.replace("BroadcastExchange", "")


@pytest.mark.parametrize("name", ["revenue_with_all_extras", "revenue_with_extras"])
def test_lists_of_extras_do_not_travel(spark, name):
    """Lines meet their orders with a finished fee only."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(getattr(jobs, name)(spark, data_root("sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    sent = re.findall(r"\) Exchange\s*\nInput \[\d+\]: \[(.*?)\]", text)
    assert any("order_id" in columns for columns in sent) and not any("extras" in columns for columns in sent)
