"""The seed rows of a small delivery kitchen, written as Parquet exports.

They are the well-known rows of the case study that this library answers: fourteen order lines over ten orders with
every spelling of "missing", identical lines, lists of unequal length, unit
suffixes on measures and a pickup after midnight. ``write_exports`` writes
them (plus optional extra rows) under a folder in the export layout.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

T = dt.datetime

ORDER_LINES = [
    (1, 101, 1, "", "", T(2020, 1, 1, 18, 5, 2)),
    (2, 101, 1, "", "", T(2020, 1, 1, 19, 0, 52)),
    (3, 102, 1, "", "", T(2020, 1, 2, 23, 51, 23)),
    (3, 102, 2, "", None, T(2020, 1, 2, 23, 51, 23)),
    (4, 103, 1, "4", "", T(2020, 1, 4, 13, 23, 46)),
    (4, 103, 1, "4", "", T(2020, 1, 4, 13, 23, 46)),
    (4, 103, 2, "4", "", T(2020, 1, 4, 13, 23, 46)),
    (5, 104, 1, "null", "1", T(2020, 1, 8, 21, 0, 29)),
    (6, 101, 2, "null", "null", T(2020, 1, 8, 21, 3, 13)),
    (7, 105, 2, "null", "1", T(2020, 1, 8, 21, 20, 29)),
    (8, 102, 1, "null", "null", T(2020, 1, 9, 23, 54, 33)),
    (9, 103, 1, "4", "1, 5", T(2020, 1, 10, 11, 22, 59)),
    (10, 104, 1, "null", "null", T(2020, 1, 11, 18, 34, 49)),
    (10, 104, 1, "2, 6", "1, 4", T(2020, 1, 11, 18, 34, 49)),
]

DELIVERIES = [
    (1, 1, "2020-01-01 18:15:34", "20km", "32 minutes", ""),
    (2, 1, "2020-01-01 19:10:54", "20km", "27 minutes", ""),
    (3, 1, "2020-01-03 00:12:37", "13.4km", "20 mins", None),
    (4, 2, "2020-01-04 13:53:03", "23.4", "40", None),
    (5, 3, "2020-01-08 21:10:57", "10", "15", None),
    (6, 3, "null", "null", "null", "Restaurant Cancellation"),
    (7, 2, "2020-01-08 21:30:45", "25km", "25mins", "null"),
    (8, 2, "2020-01-10 00:15:02", "23.4 km", "15 minute", "null"),
    (9, 2, "null", "null", "null", "Customer Cancellation"),
    (10, 1, "2020-01-11 18:50:20", "10km", "10minutes", "null"),
]

COURIERS = [(1, dt.date(2021, 1, 1)), (2, dt.date(2021, 1, 3)), (3, dt.date(2021, 1, 8)),
            (4, dt.date(2021, 1, 15))]

PRODUCTS = [(1, "Meatlovers"), (2, "Vegetarian")]

RECIPES = [(1, "1, 2, 3, 4, 5, 6, 8, 10"), (2, "4, 6, 7, 9, 11, 12")]

INGREDIENTS = [(1, "Bacon"), (2, "BBQ Sauce"), (3, "Beef"), (4, "Cheese"), (5, "Chicken"),
               (6, "Mushrooms"), (7, "Onions"), (8, "Pepperoni"), (9, "Peppers"),
               (10, "Salami"), (11, "Tomatoes"), (12, "Tomato Sauce")]

RATINGS = [(104, 10, 1, 5, T(2020, 1, 12, 9, 0, 0))]

# Received as they happened, but for the line of order 1, which came hours late.
ARRIVALS = [(row[0], "order_lines", row[5], T(2020, 1, 2) if row[0] == 1 else row[5]) for row in ORDER_LINES] \
    + [(row[1], "ratings", row[4], row[4]) for row in RATINGS]

# Made up: two shifts that follow on directly, one beside them, and one without a recorded end.
SHIFTS = [(1, T(2020, 1, 1, 18), 60), (1, T(2020, 1, 1, 19), 60), (3, T(2020, 1, 1, 18, 30), 30), (2, T(2020, 1, 4, 13), None)]

SCHEMAS = {
    "order_lines": pa.schema([("order_id", pa.int64()), ("customer_id", pa.int64()),
                              ("product_id", pa.int64()), ("exclusions", pa.string()),
                              ("extras", pa.string()), ("order_time", pa.timestamp("us"))]),
    "deliveries": pa.schema([("order_id", pa.int64()), ("courier_id", pa.int64()),
                             ("pickup_time", pa.string()), ("distance", pa.string()),
                             ("duration", pa.string()), ("cancellation", pa.string())]),
    "couriers": pa.schema([("courier_id", pa.int64()), ("registration_date", pa.date32())]),
    "ratings": pa.schema([("customer_id", pa.int64()), ("order_id", pa.int64()),
                          ("courier_id", pa.int64()), ("rating", pa.int32()),
                          ("rating_date", pa.timestamp("us"))]),
    "products": pa.schema([("product_id", pa.int64()), ("product_name", pa.string())]),
    "recipes": pa.schema([("product_id", pa.int64()), ("toppings", pa.string())]),
    "ingredients": pa.schema([("ingredient_id", pa.int64()), ("ingredient_name", pa.string())]),
    "arrivals": pa.schema([("order_id", pa.int64()), ("source", pa.string()),
                           ("event_time", pa.timestamp("us")), ("received_at", pa.timestamp("us"))]),
    "shifts": pa.schema([("courier_id", pa.int64()), ("shift_start", pa.timestamp("us")), ("shift_minutes", pa.int32())]),
}

SEED = {
    "order_lines": ORDER_LINES, "deliveries": DELIVERIES, "couriers": COURIERS,
    "ratings": RATINGS, "products": PRODUCTS, "recipes": RECIPES, "ingredients": INGREDIENTS,
    "arrivals": ARRIVALS, "shifts": SHIFTS,
}


def table(name: str, rows: list[tuple]) -> pa.Table:
    schema = SCHEMAS[name]
    columns = list(zip(*rows)) if rows else [[] for _ in schema]
    return pa.table([pa.array(list(c), type=f.type) for c, f in zip(columns, schema)],
                    schema=schema)


def write_exports(folder: str, extra: dict[str, list[tuple]] | None = None,
                  replace: dict[str, list[tuple]] | None = None) -> str:
    """Write the seed tables (with ``extra`` rows added, or ``replace``d) under ``folder``."""
    os.makedirs(folder, exist_ok=True)
    for name, rows in SEED.items():
        rows = list((replace or {}).get(name, rows)) + list((extra or {}).get(name, []))
        pq.write_table(table(name, rows), os.path.join(folder, f"{name}.parquet"))
    return folder
