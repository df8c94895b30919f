"""Data-quality checks: orphans, unreadable values, clock errors and mismatches.

Each check is an anti join, a filter or a grouped count over whole tables.
Sides are reduced to the join key (and aggregated where the output needs one
row per key) before they meet, so the shuffles carry keys, not lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kitchenledger.functions.text import (id_list, is_missing, leading_decimal, leading_whole,
                                          squeeze_spaces, wall_clock)
from kitchenledger.functions.time import whole_seconds
from kitchenledger.operators.cleaning import clean_deliveries, courier_registry
from kitchenledger.operators.orders import delivered_order_facts, order_totals
from kitchenledger.plans.ratings import RATING_COLUMNS, valid_submissions
from kitchenledger.sources.schemas import DISTANCE_TYPE


def orders_without_delivery(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Orders with lines but no delivery row at all."""
    totals = order_totals(lines).select("order_id", "customer_id", "order_time", "n_items")
    return totals.join(deliveries.select("order_id").distinct(), "order_id", "left_anti")


def deliveries_without_lines(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Dispatched orders whose lines never arrived, typed, one row per order."""
    # The key side is de-duplicated (partially, before its shuffle), so an order
    # with very many lines does not make one reducer hot.
    ordered = lines.select("order_id").distinct()
    return clean_deliveries(deliveries).join(ordered, "order_id", "left_anti") \
        .select("order_id", "courier_id", "pickup_time", "distance_km", "duration_min",
                "cancelled")


def couriers_without_orders(couriers: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Registered couriers never assigned an order, cancelled or not."""
    assigned = deliveries.select("courier_id").distinct()
    return courier_registry(couriers).join(assigned, "courier_id", "left_anti")


def unknown_menu_references(raw_lines: DataFrame, recipes: DataFrame, products: DataFrame,
                            ingredients: DataFrame) -> DataFrame:
    """Ids used in raw order lines or recipes that the menu tables do not know, with counts."""
    known_products = products.select("product_id")
    known_ingredients = ingredients.select(F.col("ingredient_id").alias("id"))

    products_used = raw_lines.groupBy(F.col("product_id").alias("id")) \
        .agg(F.count(F.lit(1)).alias("n_rows")) \
        .join(known_products.withColumnRenamed("product_id", "id"), "id", "left_anti") \
        .select(F.lit("product").alias("kind"), "id", "n_rows")

    def ids_in(frame: DataFrame, column: str, kind: str) -> DataFrame:
        # Holders are counted per distinct list text, and each holder counts
        # once per id however often the id repeats in it.
        texts = frame.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        return texts.select("n", F.explode(F.array_distinct(id_list(column))).alias("id")) \
            .groupBy("id").agg(F.sum("n").alias("n_rows")) \
            .join(known_ingredients, "id", "left_anti") \
            .select(F.lit(kind).alias("kind"), "id", "n_rows")

    return products_used \
        .unionByName(ids_in(raw_lines, "exclusions", "exclusion")) \
        .unionByName(ids_in(raw_lines, "extras", "extra")) \
        .unionByName(ids_in(recipes, "toppings", "recipe"))


def unreadable_delivery_values(deliveries: DataFrame) -> DataFrame:
    """Delivered orders whose pickup, distance or duration is missing, unreadable or zero."""
    delivered = deliveries.filter(is_missing("cancellation")).dropDuplicates(["order_id"])
    return delivered.select(
        "order_id", "courier_id",
        F.col("distance").alias("raw_distance"), F.col("duration").alias("raw_duration"),
        wall_clock("pickup_time").isNull().alias("bad_pickup"),
        F.coalesce(leading_decimal("distance", DISTANCE_TYPE) == 0, F.lit(True)).alias("bad_distance"),
        F.coalesce(leading_whole("duration") == 0, F.lit(True)).alias("bad_duration")) \
        .filter(F.col("bad_pickup") | F.col("bad_distance") | F.col("bad_duration"))


def pickup_before_order(lines: DataFrame, delivered: DataFrame) -> DataFrame:
    """Delivered orders picked up before they were placed, with the gap in seconds."""
    facts = delivered_order_facts(lines, delivered)
    return facts.filter(F.col("pickup_time") < F.col("order_time")).select(
        "order_id", "courier_id", "order_time", "pickup_time",
        whole_seconds(F.col("pickup_time"), F.col("order_time")).alias("gap_seconds"))


def ratings_mismatch(ratings: DataFrame, lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Valid ratings naming another courier or customer, a missing order, or a cancelled one."""
    valid = valid_submissions(ratings)
    status = clean_deliveries(deliveries).select(
        "order_id", F.col("courier_id").alias("delivery_courier"), "cancelled")
    ordered = lines.select("order_id").distinct().withColumn("has_lines", F.lit(True))
    pairs = lines.select("order_id", "customer_id").distinct() \
        .withColumn("customer_matches", F.lit(True))
    joined = valid.join(status, "order_id", "left") \
        .join(ordered, "order_id", "left") \
        .join(pairs, ["order_id", "customer_id"], "left")
    problem = (F.when(F.col("delivery_courier").isNull() & F.col("cancelled").isNull(),
                      "unknown order")
               .when(F.col("courier_id") != F.col("delivery_courier"), "wrong courier")
               .when(F.col("has_lines") & F.col("customer_matches").isNull(), "wrong customer")
               .when(F.col("cancelled"), "cancelled order"))
    return joined.select(*RATING_COLUMNS, problem.alias("problem")) \
        .filter(F.col("problem").isNotNull())


def duplicate_delivery_rows(deliveries: DataFrame) -> DataFrame:
    """Orders with more than one delivery row, with copies and distinct rows counted.

    Identical rows are collapsed first (grouping treats NULLs as equal), so
    the per-order step sees one row per distinct version of a delivery.
    """
    versions = deliveries.groupBy(*deliveries.columns).agg(F.count(F.lit(1)).alias("copies"))
    return versions.groupBy("order_id").agg(
        F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")) \
        .filter(F.col("n_rows") > 1)


def cancelled_orders(deliveries: DataFrame) -> DataFrame:
    """Dispatched orders that were cancelled, with courier and normalised reason."""
    return clean_deliveries(deliveries).filter(F.col("cancelled")).select(
        "order_id", "courier_id", squeeze_spaces(F.col("cancellation")).alias("reason"),
        F.col("pickup_time").isNotNull().alias("picked_up"))


def cancellation_reasons(deliveries: DataFrame) -> DataFrame:
    """Cancelled orders per normalised reason, with each reason's share."""
    cancelled = cancelled_orders(deliveries)
    per_reason = cancelled.groupBy("reason").agg(F.count(F.lit(1)).alias("n_orders"))
    total = cancelled.agg(F.count(F.lit(1)))
    # The total is a one-row global count, evaluated once as a scalar subquery.
    return per_reason.select("reason", "n_orders",
                             (F.col("n_orders") * 100.0 / total.scalar()).alias("share_pct"))


def late_arrival_profile(arrivals: DataFrame) -> DataFrame:
    """Per order date, how many lines and ratings arrived after later-timed ones, and how late.

    The latest event time received before each moment is found within its day
    first, and then taken over from the days before, so no source is sorted
    as a whole.
    """
    moments = arrivals.filter(F.col("received_at").isNotNull()).groupBy("source", "received_at") \
        .agg(F.max("event_time").alias("newest")).withColumn("day", F.to_date("received_at"))
    days = moments.groupBy("source", "day").agg(F.max("newest").alias("newest"))

    def before(keys: list[str], order: str) -> Column:
        earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.max("newest").over(earlier)

    seen = moments.withColumn("today", before(["source", "day"], "received_at")) \
        .join(days.select("source", "day", before(["source"], "day").alias("earlier")), ["source", "day"]) \
        .select("source", "received_at", F.greatest("today", "earlier").alias("seen"))
    dates = arrivals.filter(F.col("source") == "order_lines").groupBy("order_id") \
        .agg(F.to_date(F.min("event_time")).alias("order_date"))
    rows = arrivals.join(seen, ["source", "received_at"], "left").join(dates, "order_id", "left")
    late = F.col("seen") > F.col("event_time")
    lateness = F.when(late, whole_seconds(F.col("event_time"), F.col("seen")))

    def figures(source: str, rows_name: str, lateness_name: str) -> list[Column]:
        own = F.col("source") == source
        return [F.count_if(own).alias(f"n_{rows_name}"), F.count_if(own & late).alias(f"n_late_{rows_name}"),
                F.max(F.when(own, lateness)).alias(f"max_{lateness_name}_lateness_s")]

    return rows.groupBy("order_date").agg(*figures("order_lines", "lines", "line"), *figures("ratings", "ratings", "rating"))


def export_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows added to or removed from a table between two loads of it, with how many copies.

    Identical rows are counted, not collapsed, and missing values equal each other:
    ``before`` without the removed copies and with the added ones is ``after``.
    A changed row is one removed and one added. Both loads have the same columns,
    in any order. One grouped sum compares them, so copies meet as partial counts.
    """
    balance = after.withColumn("copies", F.lit(1)).unionByName(before.withColumn("copies", F.lit(-1))) \
        .groupBy(*after.columns).agg(F.sum("copies").alias("copies")).filter("copies <> 0")
    return balance.select(*after.columns, F.when(F.col("copies") > 0, "added").otherwise("removed").alias("change"),
                          F.abs("copies").alias("copies"))
