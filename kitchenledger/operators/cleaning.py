"""Typing and reshaping of the raw exports.

Every operator is a projection, a filter or a keyed de-duplication; none
changes the number of order lines, which have no key and whose identical
rows are separate items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchenledger.functions.text import (id_list, is_missing, leading_decimal, leading_whole,
                                          present_text, wall_clock)
from kitchenledger.sources.schemas import DISTANCE_TYPE

LINE_COLUMNS = ["order_id", "customer_id", "product_id", "order_time"]


def type_deliveries(raw: DataFrame) -> DataFrame:
    """Raw delivery rows with typed measures; repeated rows are kept."""
    return raw.select(
        "order_id",
        "courier_id",
        wall_clock("pickup_time").alias("pickup_time"),
        leading_decimal("distance", DISTANCE_TYPE).alias("distance_km"),
        leading_whole("duration").alias("duration_min"),
        present_text("cancellation").alias("cancellation"),
        (~is_missing("cancellation")).alias("cancelled"),
    )


def clean_deliveries(raw: DataFrame) -> DataFrame:
    """One typed row per dispatched order.

    Rows of one order are identical copies of one export row, so keeping one
    row per ``order_id`` is the same as removing identical rows, and the result
    comes out hash-partitioned on ``order_id`` for the joins that follow.
    """
    return type_deliveries(raw).dropDuplicates(["order_id"])


def delivered_orders(raw: DataFrame) -> DataFrame:
    """Dispatched orders that were not cancelled, one typed row per order."""
    kept = raw.filter(is_missing("cancellation"))
    return type_deliveries(kept).dropDuplicates(["order_id"]) \
        .drop("cancellation", "cancelled")


def clean_order_lines(raw: DataFrame) -> DataFrame:
    """Order lines with exclusions and extras as id lists; every line kept."""
    return raw.select(
        "order_id", "customer_id", "product_id",
        id_list("exclusions").alias("exclusions"),
        id_list("extras").alias("extras"),
        "order_time",
    )


def delivered_lines(lines: DataFrame, delivered: DataFrame) -> DataFrame:
    """Lines whose order was delivered; repeated delivery rows do not repeat lines."""
    return lines.join(delivered.select("order_id"), "order_id", "left_semi")


def recipe_lists(recipes: DataFrame) -> DataFrame:
    """Each menu item's recipe as an id list (``ingredient_ids``)."""
    return recipes.select("product_id", id_list("toppings").alias("ingredient_ids"))


def recipe_ingredients(recipes: DataFrame) -> DataFrame:
    """One row per recipe entry with its 1-based position; repeats kept, no cap."""
    return recipe_lists(recipes).select(
        "product_id", F.posexplode("ingredient_ids").alias("pos", "ingredient_id")) \
        .select("product_id", (F.col("pos") + 1).cast("int").alias("position"),
                "ingredient_id")


def line_modifiers(lines: DataFrame) -> DataFrame:
    """Exclusions and extras of each cleaned line paired by position.

    A line gives one row per position up to its longer list, the shorter
    padded with NULL, and a line without changes gives one row of NULLs.
    """
    zipped = F.arrays_zip(F.col("exclusions"), F.col("extras"))
    return lines.select(*LINE_COLUMNS, F.posexplode_outer(zipped).alias("pos", "m")) \
        .select(*LINE_COLUMNS,
                (F.col("pos") + 1).cast("int").alias("position"),
                F.col("m")["exclusions"].alias("exclusion_id"),
                F.col("m")["extras"].alias("extra_id"))


def courier_registry(couriers: DataFrame) -> DataFrame:
    """One row per courier; repeated export rows are copies."""
    return couriers.dropDuplicates(["courier_id"])
