"""Entry points: each job reads the raw exports under ``root`` and runs one analysis.

Every function here takes ``(spark, root)`` and returns a DataFrame. Jobs that
must leave something behind (a cleaned table, a quarantine table, an appended
ratings table) write it to the session catalog, in the database kept for the
exports under ``root`` (``dataset_database``), and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kitchenledger.operators import cleaning
from kitchenledger.plans import (approximate, couriers, duty, forecasts, ingredients, menu, orders,
                                 pricing, quality, ranking, ratings, refresh, reports, tables, trends)
from kitchenledger.sources.catalog import dataset_database, publish_table
from kitchenledger.sources.raw import read_raw
from kitchenledger.streaming import jobs as streams


def _publish(df: DataFrame, name: str) -> DataFrame:
    """Name ``df`` as a session view for reuse by later queries."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_order_lines(read_raw(spark, root, "order_lines"))


def _delivered(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.delivered_orders(read_raw(spark, root, "deliveries"))


# Order volumes

def items_ordered(spark: SparkSession, root: str) -> DataFrame:
    return orders.items_ordered(read_raw(spark, root, "order_lines"))


def unique_orders(spark: SparkSession, root: str) -> DataFrame:
    return orders.unique_orders(read_raw(spark, root, "order_lines"))


def deliveries_per_courier(spark: SparkSession, root: str) -> DataFrame:
    return orders.deliveries_per_courier(_delivered(spark, root))


def delivered_per_product(spark: SparkSession, root: str) -> DataFrame:
    return orders.delivered_per_product(read_raw(spark, root, "order_lines"),
                                        _delivered(spark, root))


def customer_product_mix(spark: SparkSession, root: str) -> DataFrame:
    return orders.customer_product_mix(read_raw(spark, root, "order_lines"),
                                       read_raw(spark, root, "products"))


def largest_order(spark: SparkSession, root: str) -> DataFrame:
    return orders.largest_order(read_raw(spark, root, "order_lines"), _delivered(spark, root))


def customer_change_counts(spark: SparkSession, root: str) -> DataFrame:
    return orders.customer_change_counts(_lines(spark, root), _delivered(spark, root))


def delivered_with_both_changes(spark: SparkSession, root: str) -> DataFrame:
    return orders.delivered_with_both_changes(_lines(spark, root), _delivered(spark, root))


def hourly_volume(spark: SparkSession, root: str) -> DataFrame:
    return orders.hourly_volume(read_raw(spark, root, "order_lines"))


def hourly_volume_full(spark: SparkSession, root: str) -> DataFrame:
    return orders.hourly_volume_full(read_raw(spark, root, "order_lines"))


def daily_volume(spark: SparkSession, root: str) -> DataFrame:
    return orders.daily_volume(read_raw(spark, root, "order_lines"))


def weekday_volume(spark: SparkSession, root: str) -> DataFrame:
    return orders.weekday_volume(read_raw(spark, root, "order_lines"))


def hour_weekday_grid(spark: SparkSession, root: str) -> DataFrame:
    return orders.hour_weekday_grid(read_raw(spark, root, "order_lines"))


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    return orders.top_customers(read_raw(spark, root, "order_lines"), _delivered(spark, root))


def cancellation_rate_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return orders.cancellation_rate_by_hour(read_raw(spark, root, "order_lines"),
                                            _clean_deliveries(spark, root))


def customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return orders.customer_cohorts(read_raw(spark, root, "order_lines"))


# Courier and customer experience

def _clean_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_deliveries(read_raw(spark, root, "deliveries"))


def weekly_signups(spark: SparkSession, root: str) -> DataFrame:
    return couriers.weekly_signups(read_raw(spark, root, "couriers"))


def prep_time_per_order(spark: SparkSession, root: str) -> DataFrame:
    return couriers.prep_time_per_order(read_raw(spark, root, "order_lines"),
                                        _delivered(spark, root))


def prep_time_by_size(spark: SparkSession, root: str) -> DataFrame:
    return couriers.prep_time_by_size(read_raw(spark, root, "order_lines"), _delivered(spark, root))


def avg_pickup_time(spark: SparkSession, root: str) -> DataFrame:
    return couriers.avg_pickup_time(read_raw(spark, root, "order_lines"), _delivered(spark, root))


def avg_pickup_time_by_order(spark: SparkSession, root: str) -> DataFrame:
    return couriers.avg_pickup_time_by_order(read_raw(spark, root, "order_lines"),
                                             _delivered(spark, root))


def avg_customer_distance(spark: SparkSession, root: str) -> DataFrame:
    return couriers.avg_customer_distance(read_raw(spark, root, "order_lines"),
                                          _delivered(spark, root))


def avg_customer_distance_by_order(spark: SparkSession, root: str) -> DataFrame:
    return couriers.avg_customer_distance_by_order(read_raw(spark, root, "order_lines"),
                                                   _delivered(spark, root))


def duration_spread(spark: SparkSession, root: str) -> DataFrame:
    return couriers.duration_spread(_delivered(spark, root))


def delivery_speed(spark: SparkSession, root: str) -> DataFrame:
    return couriers.delivery_speed(_delivered(spark, root))


def courier_success_rate(spark: SparkSession, root: str) -> DataFrame:
    return couriers.courier_success_rate(_clean_deliveries(spark, root))


# Cleaning and reshaping

def clean_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Typed deliveries, written to their own table; the raw export is untouched."""
    return publish_table(_clean_deliveries(spark, root), "clean_deliveries",
                           dataset_database(root))


def clean_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed order lines, written to their own table; the raw export is untouched."""
    return publish_table(_lines(spark, root), "clean_order_lines", dataset_database(root))


def delivered_orders(spark: SparkSession, root: str) -> DataFrame:
    return _publish(_delivered(spark, root), "delivered_orders")


def recipe_ingredients(spark: SparkSession, root: str) -> DataFrame:
    return _publish(cleaning.recipe_ingredients(read_raw(spark, root, "recipes")),
                    "recipe_ingredients")


def line_modifiers(spark: SparkSession, root: str) -> DataFrame:
    return _publish(cleaning.line_modifiers(_lines(spark, root)), "line_modifiers")


def courier_registry(spark: SparkSession, root: str) -> DataFrame:
    return publish_table(cleaning.courier_registry(read_raw(spark, root, "couriers")),
                           "courier_registry", dataset_database(root))


# Ingredients

def standard_ingredients(spark: SparkSession, root: str) -> DataFrame:
    return ingredients.standard_ingredients(read_raw(spark, root, "recipes"),
                                            read_raw(spark, root, "ingredients"))


def top_extra(spark: SparkSession, root: str) -> DataFrame:
    return ingredients.top_extra(read_raw(spark, root, "order_lines"))


def top_exclusion(spark: SparkSession, root: str) -> DataFrame:
    return ingredients.top_exclusion(read_raw(spark, root, "order_lines"))


def line_description(spark: SparkSession, root: str) -> DataFrame:
    return ingredients.line_description(read_raw(spark, root, "order_lines"),
                                        read_raw(spark, root, "products"),
                                        read_raw(spark, root, "ingredients"))


def line_ingredient_list(spark: SparkSession, root: str) -> DataFrame:
    return ingredients.line_ingredient_list(
        read_raw(spark, root, "order_lines"), read_raw(spark, root, "products"),
        read_raw(spark, root, "recipes"), read_raw(spark, root, "ingredients"))


def ingredient_usage(spark: SparkSession, root: str) -> DataFrame:
    return ingredients.ingredient_usage(read_raw(spark, root, "order_lines"),
                                        _delivered(spark, root),
                                        read_raw(spark, root, "recipes"),
                                        read_raw(spark, root, "ingredients"))


def ingredient_usage_weekly(spark: SparkSession, root: str) -> DataFrame:
    return ingredients.ingredient_usage_weekly(read_raw(spark, root, "order_lines"),
                                               _delivered(spark, root),
                                               read_raw(spark, root, "recipes"))


# Revenue and profit

def revenue_per_product(spark: SparkSession, root: str) -> DataFrame:
    return pricing.revenue_per_product(read_raw(spark, root, "order_lines"),
                                       _delivered(spark, root))


def revenue_with_extras(spark: SparkSession, root: str) -> DataFrame:
    return pricing.revenue_with_extras(_lines(spark, root), _delivered(spark, root))


def revenue_with_all_extras(spark: SparkSession, root: str) -> DataFrame:
    return pricing.revenue_with_all_extras(_lines(spark, root), _delivered(spark, root))


def net_profit(spark: SparkSession, root: str) -> DataFrame:
    return pricing.net_profit(read_raw(spark, root, "order_lines"), _delivered(spark, root))


def profit_per_order(spark: SparkSession, root: str) -> DataFrame:
    return pricing.profit_per_order(read_raw(spark, root, "order_lines"), _delivered(spark, root))


def daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    return pricing.daily_kpis(read_raw(spark, root, "order_lines"), _clean_deliveries(spark, root))


def courier_payout(spark: SparkSession, root: str) -> DataFrame:
    return pricing.courier_payout(_delivered(spark, root))


# Ratings

def record_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Append valid submissions to the recorded ratings table; rejects to their table."""
    return ratings.record_ratings(read_raw(spark, root, "ratings"), dataset_database(root))


def rejected_ratings(spark: SparkSession, root: str) -> DataFrame:
    return ratings.rejected_ratings(read_raw(spark, root, "ratings"))


def latest_rating_per_order(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the current rating of each order into the current ratings table."""
    return ratings.latest_rating_per_order(read_raw(spark, root, "ratings"),
                                           dataset_database(root))


def courier_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Couriers ranked by their current ratings, allowing for strict and generous customers."""
    return ranking.courier_ranking(ratings.latest_ratings(ratings.valid_submissions(read_raw(spark, root, "ratings"))))


def derive_ratings(spark: SparkSession, root: str) -> DataFrame:
    return ratings.derive_ratings(read_raw(spark, root, "order_lines"),
                                  _clean_deliveries(spark, root))


def delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """The rated delivery report, written as a named table."""
    current = ratings.latest_ratings(ratings.valid_submissions(read_raw(spark, root, "ratings")))
    report = ratings.delivery_report(read_raw(spark, root, "order_lines"),
                                     _delivered(spark, root), current)
    return ratings.write_report(report, dataset_database(root))


def delivery_report_derived(spark: SparkSession, root: str) -> DataFrame:
    return ratings.delivery_report_derived(read_raw(spark, root, "order_lines"),
                                           _delivered(spark, root))


# Data quality

def orders_without_delivery(spark: SparkSession, root: str) -> DataFrame:
    return quality.orders_without_delivery(read_raw(spark, root, "order_lines"),
                                           read_raw(spark, root, "deliveries"))


def deliveries_without_lines(spark: SparkSession, root: str) -> DataFrame:
    return quality.deliveries_without_lines(read_raw(spark, root, "order_lines"),
                                            read_raw(spark, root, "deliveries"))


def couriers_without_orders(spark: SparkSession, root: str) -> DataFrame:
    return quality.couriers_without_orders(read_raw(spark, root, "couriers"),
                                           read_raw(spark, root, "deliveries"))


def unknown_menu_references(spark: SparkSession, root: str) -> DataFrame:
    return quality.unknown_menu_references(
        read_raw(spark, root, "order_lines"), read_raw(spark, root, "recipes"),
        read_raw(spark, root, "products"), read_raw(spark, root, "ingredients"))


def unreadable_delivery_values(spark: SparkSession, root: str) -> DataFrame:
    """Flagged delivered orders, written to a quarantine table."""
    flagged = quality.unreadable_delivery_values(read_raw(spark, root, "deliveries"))
    return publish_table(flagged, "delivery_quarantine", dataset_database(root))


def pickup_before_order(spark: SparkSession, root: str) -> DataFrame:
    return quality.pickup_before_order(read_raw(spark, root, "order_lines"),
                                       _delivered(spark, root))


def ratings_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return quality.ratings_mismatch(read_raw(spark, root, "ratings"),
                                    read_raw(spark, root, "order_lines"),
                                    read_raw(spark, root, "deliveries"))


def duplicate_delivery_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_delivery_rows(read_raw(spark, root, "deliveries"))


def cancelled_orders(spark: SparkSession, root: str) -> DataFrame:
    return quality.cancelled_orders(read_raw(spark, root, "deliveries"))


def cancellation_reasons(spark: SparkSession, root: str) -> DataFrame:
    return quality.cancellation_reasons(read_raw(spark, root, "deliveries"))


# Per-entity reports

def courier_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return reports.courier_scorecard(read_raw(spark, root, "couriers"),
                                     _clean_deliveries(spark, root),
                                     read_raw(spark, root, "order_lines"),
                                     read_raw(spark, root, "ratings"))


def customer_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_summary(_lines(spark, root), _delivered(spark, root))


def order_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.order_summary(read_raw(spark, root, "order_lines"),
                                 _clean_deliveries(spark, root),
                                 read_raw(spark, root, "products"))


def order_line_quantities(spark: SparkSession, root: str) -> DataFrame:
    return reports.order_line_quantities(_lines(spark, root))


def product_change_rate(spark: SparkSession, root: str) -> DataFrame:
    return reports.product_change_rate(_lines(spark, root), _delivered(spark, root),
                                       read_raw(spark, root, "products"))


# Tables and menu maintenance

def load_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    """Write the seven raw exports as named tables and report rows loaded."""
    return tables.load_raw_tables(spark, root, dataset_database(root))


def kitchen_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Load the exports, publish cleaned tables and daily figures, and account for every row."""
    return refresh.kitchen_refresh(spark, root, dataset_database(root))


def add_product(spark: SparkSession, root: str) -> DataFrame:
    """Add the all-ingredient menu item to the catalog menu tables, once."""
    return menu.add_product(read_raw(spark, root, "products"), read_raw(spark, root, "recipes"),
                            read_raw(spark, root, "ingredients"), dataset_database(root))


# Approximate aggregates and trends

def approx_distinct_customers_daily(spark: SparkSession, root: str) -> DataFrame:
    return approximate.approx_distinct_customers_daily(read_raw(spark, root, "order_lines"))


def approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approximate.approx_duration_quantiles(_delivered(spark, root))


def approx_top_extras(spark: SparkSession, root: str) -> DataFrame:
    return approximate.approx_top_extras(read_raw(spark, root, "order_lines"))


def prep_time_trend(spark: SparkSession, root: str) -> DataFrame:
    return trends.prep_time_trend(read_raw(spark, root, "order_lines"), _delivered(spark, root))


def courier_speed_trend(spark: SparkSession, root: str) -> DataFrame:
    return trends.courier_speed_trend(_delivered(spark, root))


# Streaming jobs: each runs until the available files are consumed and returns its sink

def stream_order_volume_windows(spark: SparkSession, root: str) -> DataFrame:
    return streams.run_order_volume_windows(spark, root, dataset_database(root))


def stream_delivery_dedup(spark: SparkSession, root: str) -> DataFrame:
    return streams.run_delivery_dedup(spark, root, dataset_database(root))


def stream_courier_live_counts(spark: SparkSession, root: str) -> DataFrame:
    return streams.run_courier_live_counts(spark, root, dataset_database(root))


def stream_ratings_validation(spark: SparkSession, root: str) -> DataFrame:
    return streams.run_ratings_validation(spark, root, dataset_database(root))


def stream_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    return streams.run_daily_revenue(spark, root, dataset_database(root))


def live_order_status(spark: SparkSession, root: str) -> DataFrame:
    return streams.run_live_order_status(spark, root, dataset_database(root))


# Planning offers and staff

def items_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return orders.items_bought_together(read_raw(spark, root, "order_lines"))


def frequent_item_sets(spark: SparkSession, root: str) -> DataFrame:
    return orders.frequent_item_sets(read_raw(spark, root, "order_lines"))


def courier_idle_gaps(spark: SparkSession, root: str) -> DataFrame:
    return couriers.courier_idle_gaps(_delivered(spark, root))


def peak_deliveries_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return couriers.peak_deliveries_by_hour(_delivered(spark, root))


def menu_item_margin(spark: SparkSession, root: str) -> DataFrame:
    return pricing.menu_item_margin(read_raw(spark, root, "order_lines"), _delivered(spark, root))


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_arrival_profile(read_raw(spark, root, "arrivals"))


# Couriers on duty

def courier_shifts(spark: SparkSession, root: str) -> DataFrame:
    return duty.courier_shifts(read_raw(spark, root, "shifts"), _delivered(spark, root))


def idle_share_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return duty.idle_share_by_hour(read_raw(spark, root, "shifts"), _delivered(spark, root))


def free_couriers_per_order(spark: SparkSession, root: str) -> DataFrame:
    return duty.free_couriers_per_order(read_raw(spark, root, "order_lines"), read_raw(spark, root, "shifts"),
                                        _delivered(spark, root))


# Estimates ahead of time

def delivery_time_estimates(spark: SparkSession, root: str) -> DataFrame:
    return forecasts.delivery_time_estimates(_delivered(spark, root), dataset_database(root))


def ingredient_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecasts.ingredient_forecast(ingredient_usage_weekly(spark, root))
