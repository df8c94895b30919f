"""DuckDB SQL stating what each data-quality check returns."""

from __future__ import annotations

from kitchenledger.plans.base_sql import (CLEAN_DELIVERIES_CTE, CLEAN_LINES_CTE,
                                          DELIVERED_LINES_CTE, RECIPE_LISTS_CTE)
from kitchenledger.plans.ratings_sql import VALID_CTE

ORDERS_WITHOUT_DELIVERY = """
SELECT order_id, min(customer_id) AS customer_id, min(order_time) AS order_time, count(*) AS n_items
FROM order_lines WHERE order_id NOT IN (SELECT order_id FROM deliveries)
GROUP BY order_id"""

DELIVERIES_WITHOUT_LINES = f"""WITH {CLEAN_DELIVERIES_CTE}
SELECT order_id, courier_id, pickup_time, distance_km, duration_min, cancelled
FROM clean_deliveries WHERE order_id NOT IN (SELECT order_id FROM order_lines)"""

COURIERS_WITHOUT_ORDERS = """
SELECT DISTINCT courier_id, registration_date FROM couriers
WHERE courier_id NOT IN (SELECT courier_id FROM deliveries)"""

UNKNOWN_MENU_REFERENCES = f"""WITH {CLEAN_LINES_CTE}, {RECIPE_LISTS_CTE}
SELECT 'product' AS kind, product_id AS id, count(*) AS n_rows FROM order_lines
WHERE product_id NOT IN (SELECT product_id FROM products) GROUP BY product_id
UNION ALL
SELECT 'exclusion', id, count(*) FROM (SELECT unnest(list_distinct(exclusions)) AS id FROM clean_lines)
WHERE id NOT IN (SELECT ingredient_id FROM ingredients) GROUP BY id
UNION ALL
SELECT 'extra', id, count(*) FROM (SELECT unnest(list_distinct(extras)) AS id FROM clean_lines)
WHERE id NOT IN (SELECT ingredient_id FROM ingredients) GROUP BY id
UNION ALL
SELECT 'recipe', id, count(*) FROM (SELECT unnest(list_distinct(ingredient_ids)) AS id FROM recipe_lists)
WHERE id NOT IN (SELECT ingredient_id FROM ingredients) GROUP BY id"""

UNREADABLE_DELIVERY_VALUES = f"""WITH {CLEAN_DELIVERIES_CTE},
raw AS (SELECT DISTINCT order_id, distance AS raw_distance, duration AS raw_duration FROM deliveries),
f AS (SELECT c.order_id, c.courier_id, r.raw_distance, r.raw_duration,
             c.pickup_time IS NULL AS bad_pickup,
             coalesce(c.distance_km = 0, true) AS bad_distance,
             coalesce(c.duration_min = 0, true) AS bad_duration
      FROM clean_deliveries c JOIN raw r ON r.order_id = c.order_id
      WHERE NOT c.cancelled)
SELECT * FROM f WHERE bad_pickup OR bad_distance OR bad_duration"""

PICKUP_BEFORE_ORDER = f"""WITH {DELIVERED_LINES_CTE},
o AS (SELECT d.order_id, d.courier_id, min(l.order_time) AS order_time, d.pickup_time
      FROM delivered d JOIN clean_lines l ON l.order_id = d.order_id
      GROUP BY d.order_id, d.courier_id, d.pickup_time)
SELECT order_id, courier_id, order_time, pickup_time,
       CAST(date_sub('second', pickup_time, order_time) AS BIGINT) AS gap_seconds
FROM o WHERE pickup_time < order_time"""

RATINGS_MISMATCH = f"""WITH {CLEAN_DELIVERIES_CTE}, {VALID_CTE},
j AS (SELECT v.*, d.courier_id AS dc, d.cancelled,
             EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = v.order_id) AS has_lines,
             EXISTS (SELECT 1 FROM order_lines l
                     WHERE l.order_id = v.order_id AND l.customer_id = v.customer_id) AS cust_ok
      FROM valid v LEFT JOIN clean_deliveries d ON d.order_id = v.order_id),
p AS (SELECT customer_id, order_id, courier_id, rating, rating_date,
             CASE WHEN dc IS NULL THEN 'unknown order'
                  WHEN courier_id <> dc THEN 'wrong courier'
                  WHEN has_lines AND NOT cust_ok THEN 'wrong customer'
                  WHEN cancelled THEN 'cancelled order' END AS problem
      FROM j)
SELECT * FROM p WHERE problem IS NOT NULL"""

DUPLICATE_DELIVERY_ROWS = """
SELECT order_id, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM deliveries d2 WHERE d2.order_id = d.order_id))
         AS n_distinct
FROM deliveries d GROUP BY order_id HAVING count(*) > 1"""

CANCELLED_ORDERS = f"""WITH {CLEAN_DELIVERIES_CTE}
SELECT order_id, courier_id, lower(trim(regexp_replace(cancellation, '\\s+', ' ', 'g'))) AS reason,
       pickup_time IS NOT NULL AS picked_up
FROM clean_deliveries WHERE cancelled"""

CANCELLATION_REASONS = f"""WITH {CLEAN_DELIVERIES_CTE},
c AS (SELECT order_id, lower(trim(regexp_replace(cancellation, '\\s+', ' ', 'g'))) AS reason
      FROM clean_deliveries WHERE cancelled)
SELECT reason, count(DISTINCT order_id) AS n_orders,
       100.0 * count(DISTINCT order_id) / (SELECT count(DISTINCT order_id) FROM c) AS share_pct
FROM c GROUP BY reason"""

LATE_ARRIVAL_PROFILE = """WITH moments AS (
  SELECT source, received_at, max(event_time) AS newest FROM arrivals GROUP BY ALL),
seen AS (
  SELECT source, received_at, max(newest) OVER (
    PARTITION BY source ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM moments),
dates AS (
  SELECT order_id, CAST(min(event_time) AS DATE) AS order_date FROM arrivals WHERE source = 'order_lines' GROUP BY order_id),
r AS (
  SELECT order_date, source, seen > event_time AS late,
         CASE WHEN seen > event_time THEN CAST(date_sub('second', event_time, seen) AS BIGINT) END AS lateness
  FROM arrivals JOIN seen USING (source, received_at) LEFT JOIN dates USING (order_id))
SELECT order_date,
       count(*) FILTER (source = 'order_lines') AS n_lines, count(*) FILTER (source = 'order_lines' AND late) AS n_late_lines,
       max(lateness) FILTER (source = 'order_lines') AS max_line_lateness_s,
       count(*) FILTER (source = 'ratings') AS n_ratings, count(*) FILTER (source = 'ratings' AND late) AS n_late_ratings,
       max(lateness) FILTER (source = 'ratings') AS max_rating_lateness_s
FROM r GROUP BY order_date"""
