"""DuckDB SQL stating what each cleaning and reshaping step returns."""

from __future__ import annotations

from kitchenledger.plans.base_sql import (CLEAN_DELIVERIES_CTE, CLEAN_LINES_CTE, DELIVERED_CTE,
                                          RECIPE_ENTRIES_CTE)

CLEAN_DELIVERIES = f"WITH {CLEAN_DELIVERIES_CTE}\nSELECT * FROM clean_deliveries"

CLEAN_ORDER_LINES = f"WITH {CLEAN_LINES_CTE}\nSELECT * FROM clean_lines"

DELIVERED_ORDERS = f"WITH {DELIVERED_CTE}\nSELECT * FROM delivered"

COURIER_REGISTRY = "SELECT DISTINCT courier_id, registration_date FROM couriers"

RECIPE_INGREDIENTS = f"WITH {RECIPE_ENTRIES_CTE}\nSELECT * FROM recipe_entries"

LINE_MODIFIERS = f"""WITH {CLEAN_LINES_CTE},
sized AS (SELECT *, greatest(len(exclusions), len(extras)) AS n FROM clean_lines),
spread AS (SELECT *, unnest(generate_series(1, greatest(n, 1))) AS pos FROM sized)
SELECT order_id, customer_id, product_id, order_time,
       CAST(CASE WHEN n > 0 THEN pos END AS INTEGER) AS position,
       exclusions[pos] AS exclusion_id, extras[pos] AS extra_id
FROM spread"""
