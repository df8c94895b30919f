"""Declared schemas of the raw exports and of the cleaned tables.

Raw tables are read with these schemas and never inferred: text stays text
until the cleaning operators type it.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_TS = T.TimestampNTZType()
_D = T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ORDER_LINES = _schema(
    ("order_id", _L), ("customer_id", _L), ("product_id", _L),
    ("exclusions", _S), ("extras", _S), ("order_time", _TS))

DELIVERIES = _schema(
    ("order_id", _L), ("courier_id", _L), ("pickup_time", _S),
    ("distance", _S), ("duration", _S), ("cancellation", _S))

COURIERS = _schema(("courier_id", _L), ("registration_date", _D))

RATINGS = _schema(
    ("customer_id", _L), ("order_id", _L), ("courier_id", _L),
    ("rating", _I), ("rating_date", _TS))

PRODUCTS = _schema(("product_id", _L), ("product_name", _S))

RECIPES = _schema(("product_id", _L), ("toppings", _S))

INGREDIENTS = _schema(("ingredient_id", _L), ("ingredient_name", _S))

ARRIVALS = _schema(("order_id", _L), ("source", _S), ("event_time", _TS), ("received_at", _TS))

SHIFTS = _schema(("courier_id", _L), ("shift_start", _TS), ("shift_minutes", _I))

RAW_SCHEMAS: dict[str, T.StructType] = {
    "order_lines": ORDER_LINES,
    "deliveries": DELIVERIES,
    "couriers": COURIERS,
    "ratings": RATINGS,
    "products": PRODUCTS,
    "recipes": RECIPES,
    "ingredients": INGREDIENTS,
}

# The intake log and the shifts are read where they are needed; they are not among the loaded tables.
LOG_SCHEMAS: dict[str, T.StructType] = {"arrivals": ARRIVALS, "shifts": SHIFTS}

DISTANCE_TYPE = T.DecimalType(9, 2)
SPEED_TYPE = T.DecimalType(10, 2)
MONEY_TYPE = T.DecimalType(18, 2)

CLEAN_DELIVERIES = _schema(
    ("order_id", _L), ("courier_id", _L), ("pickup_time", _TS),
    ("distance_km", DISTANCE_TYPE), ("duration_min", _I),
    ("cancellation", _S), ("cancelled", T.BooleanType()))

CLEAN_ORDER_LINES = _schema(
    ("order_id", _L), ("customer_id", _L), ("product_id", _L),
    ("exclusions", T.ArrayType(_L, True)), ("extras", T.ArrayType(_L, True)),
    ("order_time", _TS))
