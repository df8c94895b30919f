"""One-row-per-entity reports: couriers, customers, orders and menu items.

Each report joins several per-entity aggregates that are all keyed (and so
hash-partitioned) on the same entity id, so the joins line up without extra
shuffles. Lines are reduced to order grain, or to order and product grain,
before they are grouped per customer or per order, which keeps any hot key
down to one partial row per task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchenledger.functions.lists import has_change
from kitchenledger.functions.money import line_price
from kitchenledger.functions.time import whole_minutes
from kitchenledger.operators.cleaning import courier_registry, delivered_lines
from kitchenledger.plans.ratings import latest_ratings, valid_submissions
from kitchenledger.sources.schemas import MONEY_TYPE

_ZERO = Decimal("0")


def courier_scorecard(couriers: DataFrame, clean: DataFrame, lines: DataFrame,
                      ratings: DataFrame) -> DataFrame:
    """Sign-up, assignments, success, distance, pickup time, speed and ratings per courier.

    ``clean`` is ``clean_deliveries``; couriers known from either the registry
    or the deliveries get a row.
    """
    delivered = ~F.col("cancelled")
    usable = delivered & (F.col("distance_km") > 0) & (F.col("duration_min") > 0)
    speed = F.col("distance_km").cast("double") * 60 / F.col("duration_min")
    placed = lines.groupBy("order_id").agg(F.min("order_time").alias("order_time"))
    work = clean.join(placed, "order_id", "left").groupBy("courier_id").agg(
        F.count(F.lit(1)).alias("n_assigned"), F.count_if(delivered).alias("n_delivered"),
        F.sum(F.when(delivered, F.col("distance_km"))).alias("km"),
        F.avg(F.when(usable, speed)).alias("avg_kmh"),
        F.avg(F.when(delivered, whole_minutes(F.col("order_time"), F.col("pickup_time")))).alias("avg_prep_minutes"))
    rated = latest_ratings(valid_submissions(ratings)).groupBy("courier_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"))
    joined = courier_registry(couriers).join(work, "courier_id", "full").join(rated, "courier_id", "left")
    n_assigned = F.coalesce("n_assigned", F.lit(0)).cast("bigint")
    n_delivered = F.coalesce("n_delivered", F.lit(0)).cast("bigint")
    return joined.select(
        "courier_id", "registration_date",
        n_assigned.alias("n_assigned"), n_delivered.alias("n_delivered"),
        F.when(n_assigned > 0, n_delivered * 100.0 / n_assigned).alias("success_pct"),
        F.coalesce("km", F.lit(_ZERO)).cast(MONEY_TYPE).alias("total_km"),
        "avg_prep_minutes", "avg_kmh",
        F.coalesce("n_ratings", F.lit(0)).cast("bigint").alias("n_ratings"),
        "avg_rating")


def customer_summary(lines: DataFrame, delivered: DataFrame) -> DataFrame:
    """Orders, items, delivered and changed items, spend and order span per customer."""
    changed = has_change(F.col("exclusions"), F.col("extras"))
    per_order = lines.groupBy("order_id", "customer_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count_if(changed).alias("n_changed"),
        F.sum(line_price(F.col("product_id"))).alias("spend"),
        F.min("order_time").alias("first_time"),
        F.max("order_time").alias("last_time"))
    flags = delivered.select("order_id", F.lit(True).alias("is_delivered"))
    joined = per_order.join(flags, "order_id", "left")
    d = F.col("is_delivered").isNotNull()
    return joined.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("n_items").alias("n_items"),
        F.coalesce(F.sum(F.when(d, F.col("n_items"))), F.lit(0)).cast("bigint")
        .alias("n_delivered_items"),
        F.coalesce(F.sum(F.when(d, F.col("n_changed"))), F.lit(0)).cast("bigint")
        .alias("n_changed_items"),
        F.coalesce(F.sum(F.when(d, F.col("spend"))), F.lit(_ZERO)).cast(MONEY_TYPE)
        .alias("spend"),
        F.min("first_time").alias("first_order_time"),
        F.max("last_time").alias("last_order_time"))


def order_summary(lines: DataFrame, clean: DataFrame, products: DataFrame) -> DataFrame:
    """Per order: customer, time, size, items by name, and delivery status.

    Lines are counted per order and product first, so the list built per order
    has at most one entry per menu item whatever the order's size.
    """
    per_product = lines.groupBy("order_id", "product_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("customer_id").alias("customer_id"),
        F.min("order_time").alias("order_time"))
    named = per_product.join(products.select("product_id", "product_name"),
                             "product_id", "left")
    entry = F.when(F.col("product_name").isNotNull(),
                   F.struct("product_id", "product_name", "n"))
    per_order = named.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("order_time").alias("order_time"),
        F.sum("n").alias("n_items"),
        F.array_sort(F.collect_list(entry)).alias("e"))
    names = F.flatten(F.transform("e", lambda s: F.array_repeat(s["product_name"],
                                                                s["n"].cast("int"))))
    status = clean.select("order_id", "cancelled")
    return per_order.join(status, "order_id", "left").select(
        "order_id", "customer_id", "order_time", "n_items",
        F.array_join(names, ", ").alias("items"),
        F.when(F.col("cancelled").isNull(), "not dispatched")
        .when(F.col("cancelled"), "cancelled").otherwise("delivered").alias("status"))


def order_line_quantities(lines: DataFrame) -> DataFrame:
    """Identical cleaned lines collapsed into one row with a quantity."""
    keys = ["order_id", "customer_id", "product_id", "order_time", "exclusions", "extras"]
    return lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("quantity"))


def product_change_rate(lines: DataFrame, delivered: DataFrame,
                        products: DataFrame) -> DataFrame:
    """Delivered lines per menu item and the share that carried a change."""
    excluded = F.size("exclusions") > 0
    extra = F.size("extras") > 0
    per_product = delivered_lines(lines, delivered).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_delivered"),
        F.count_if(excluded | extra).alias("n_changed"),
        F.count_if(excluded).alias("n_excluded"),
        F.count_if(extra).alias("n_extra"))
    menu = products.select("product_id", "product_name")
    return per_product.join(menu, "product_id", "left").select(
        "product_id", "product_name", "n_delivered", "n_changed", "n_excluded", "n_extra",
        (F.col("n_changed") * 100.0 / F.col("n_delivered")).alias("change_pct"))
