"""DuckDB SQL for the cleaning steps, used as independent checks of the Spark jobs.

Each constant is a list of common table expressions over the raw tables
(registered as views under their own names). The analysis checks in the
sibling ``*_sql`` modules start with ``WITH`` and one of these prefixes.
"""

from __future__ import annotations


def _id_list(column: str) -> str:
    pieces = f"list_transform(string_split({column}, ','), lambda p: trim(p))"
    numbers = (f"list_transform(list_filter({pieces}, lambda p: regexp_full_match(p, '[0-9]+')), "
               f"lambda p: TRY_CAST(p AS BIGINT))")
    return f"coalesce(list_filter({numbers}, lambda x: x IS NOT NULL), []::BIGINT[])"


def _missing(column: str) -> str:
    return f"({column} IS NULL OR lower(trim({column})) IN ('', 'null'))"


CLEAN_LINES_CTE = f"""
clean_lines AS (
  SELECT order_id, customer_id, product_id,
         {_id_list('exclusions')} AS exclusions,
         {_id_list('extras')} AS extras,
         order_time
  FROM order_lines)"""

TYPED_DELIVERIES_CTE = f"""
typed_deliveries AS (
  SELECT order_id, courier_id,
         CASE WHEN regexp_full_match(trim(pickup_time),
                   '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
              THEN TRY_CAST(trim(pickup_time) AS TIMESTAMP) END AS pickup_time,
         CASE WHEN regexp_extract(trim(distance), '^([0-9]+(\\.[0-9]+)?)', 1) <> ''
              THEN TRY_CAST(round(TRY_CAST(regexp_extract(trim(distance), '^([0-9]+(\\.[0-9]+)?)', 1)
                                           AS DECIMAL(38, 10)), 2) AS DECIMAL(9, 2)) END AS distance_km,
         TRY_CAST(nullif(regexp_extract(trim(duration), '^([0-9]+)', 1), '') AS INTEGER) AS duration_min,
         CASE WHEN NOT {_missing('cancellation')} THEN trim(cancellation) END AS cancellation,
         NOT {_missing('cancellation')} AS cancelled
  FROM deliveries)"""

CLEAN_DELIVERIES_CTE = TYPED_DELIVERIES_CTE + """,
clean_deliveries AS (SELECT DISTINCT * FROM typed_deliveries)"""

DELIVERED_CTE = CLEAN_DELIVERIES_CTE + """,
delivered AS (
  SELECT order_id, courier_id, pickup_time, distance_km, duration_min
  FROM clean_deliveries WHERE NOT cancelled)"""

DELIVERED_LINES_CTE = CLEAN_LINES_CTE + "," + DELIVERED_CTE + """,
delivered_lines AS (
  SELECT * FROM clean_lines WHERE order_id IN (SELECT order_id FROM delivered))"""

RECIPE_LISTS_CTE = f"""
recipe_lists AS (SELECT product_id, {_id_list('toppings')} AS ingredient_ids FROM recipes)"""

RECIPE_ENTRIES_CTE = RECIPE_LISTS_CTE + """,
recipe_entries AS (
  SELECT product_id, CAST(s.pos AS INTEGER) AS position, s.id AS ingredient_id
  FROM (SELECT product_id,
               unnest(list_transform(ingredient_ids, lambda x, i: {'id': x, 'pos': i})) AS s
        FROM recipe_lists))"""


def half_up_hundredths(numerator: str, denominator: str, dtype: str = "DECIMAL(9, 2)") -> str:
    """``numerator / denominator`` rounded half up, numerator in hundredths, as SQL."""
    return (f"CAST(CAST(((2 * ({numerator}) + ({denominator})) // (2 * ({denominator}))) AS DECIMAL(38, 0))"
            f" / 100 AS {dtype})")
