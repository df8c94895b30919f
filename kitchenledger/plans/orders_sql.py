"""DuckDB SQL stating what each order-volume analysis returns."""

from __future__ import annotations

from kitchenledger.plans.base_sql import CLEAN_DELIVERIES_CTE, DELIVERED_CTE, DELIVERED_LINES_CTE

ITEMS_ORDERED = "SELECT count(*) AS n_items FROM order_lines"

UNIQUE_ORDERS = "SELECT count(DISTINCT order_id) AS n_orders FROM order_lines"

DELIVERIES_PER_COURIER = f"""WITH {DELIVERED_CTE}
SELECT courier_id, count(DISTINCT order_id) AS n_orders FROM delivered GROUP BY courier_id"""

DELIVERED_PER_PRODUCT = f"""WITH {DELIVERED_LINES_CTE}
SELECT product_id, count(*) AS n_items FROM delivered_lines GROUP BY product_id"""

CUSTOMER_PRODUCT_MIX = """
SELECT l.customer_id, l.product_id, p.product_name, count(*) AS n_items
FROM order_lines l JOIN products p ON p.product_id = l.product_id
GROUP BY l.customer_id, l.product_id, p.product_name"""

LARGEST_ORDER = f"""WITH {DELIVERED_LINES_CTE}
SELECT max(n) AS max_items FROM (SELECT order_id, count(*) AS n FROM delivered_lines GROUP BY order_id)"""

CUSTOMER_CHANGE_COUNTS = f"""WITH {DELIVERED_LINES_CTE}
SELECT customer_id,
       count(*) FILTER (WHERE len(exclusions) = 0 AND len(extras) = 0) AS n_unchanged,
       count(*) FILTER (WHERE len(exclusions) > 0 OR len(extras) > 0) AS n_changed
FROM delivered_lines GROUP BY customer_id"""

DELIVERED_WITH_BOTH_CHANGES = f"""WITH {DELIVERED_LINES_CTE}
SELECT count(*) FILTER (WHERE len(exclusions) > 0 AND len(extras) > 0) AS n_items
FROM delivered_lines"""

HOURLY_VOLUME = """
SELECT strftime(order_time, '%H') AS hour, count(*) AS n_items FROM order_lines GROUP BY 1"""

HOURLY_VOLUME_FULL = """
SELECT lpad(CAST(h.h AS VARCHAR), 2, '0') AS hour, count(l.order_id) AS n_items
FROM range(24) h(h) LEFT JOIN order_lines l ON hour(l.order_time) = h.h
GROUP BY h.h"""

DAILY_VOLUME = """
SELECT CAST(order_time AS DATE) AS order_date, CAST(isodow(CAST(order_time AS DATE)) - 1 AS INTEGER) AS weekday,
       count(*) AS n_items
FROM order_lines GROUP BY 1, 2"""

WEEKDAY_VOLUME = """
SELECT CAST(isodow(order_time) - 1 AS INTEGER) AS weekday, count(*) AS n_items,
       count(DISTINCT order_id) AS n_orders
FROM order_lines GROUP BY 1"""

HOUR_WEEKDAY_GRID = """
SELECT CAST(w.w AS INTEGER) AS weekday, CAST(h.h AS INTEGER) AS hour, count(l.order_id) AS n_items
FROM range(7) w(w) CROSS JOIN range(24) h(h)
LEFT JOIN order_lines l ON isodow(l.order_time) - 1 = w.w AND hour(l.order_time) = h.h
GROUP BY w.w, h.h"""

TOP_CUSTOMERS = f"""WITH {DELIVERED_LINES_CTE}
SELECT CAST(row_number() OVER (ORDER BY n_items DESC, customer_id) AS INTEGER) AS rank,
       customer_id, n_items, n_orders
FROM (SELECT customer_id, count(*) AS n_items, count(DISTINCT order_id) AS n_orders
      FROM delivered_lines GROUP BY customer_id)
ORDER BY n_items DESC, customer_id LIMIT 10"""


CANCELLATION_RATE_BY_HOUR = f"""WITH {CLEAN_DELIVERIES_CTE},
o AS (SELECT order_id, hour(min(order_time)) AS hour FROM order_lines GROUP BY order_id)
SELECT CAST(o.hour AS INTEGER) AS hour, count(*) AS n_dispatched,
       count(*) FILTER (WHERE d.cancelled) AS n_cancelled,
       100.0 * count(*) FILTER (WHERE d.cancelled) / count(*) AS cancel_pct
FROM o JOIN clean_deliveries d ON d.order_id = o.order_id GROUP BY o.hour"""

CUSTOMER_COHORTS = """
WITH c AS (SELECT customer_id, CAST(min(order_time) AS DATE) AS first_day,
                  count(DISTINCT order_id) AS n_orders
           FROM order_lines GROUP BY customer_id)
SELECT CAST(DATE '2021-01-01' + CAST(7 * floor((first_day - DATE '2021-01-01') / 7.0) AS INTEGER) AS DATE)
         AS cohort_week,
       count(*) AS n_customers, count(*) FILTER (WHERE n_orders >= 2) AS n_repeat_customers,
       avg(n_orders) AS avg_orders
FROM c GROUP BY 1"""

ITEMS_BOUGHT_TOGETHER = """WITH held AS (
  SELECT DISTINCT order_id, product_id FROM order_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
counts AS (SELECT product_id, count(*) AS n FROM held GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_orders,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM order_lines)
         / (any_value(x.n)::DOUBLE * any_value(y.n)) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN counts x ON x.product_id = a.product_id JOIN counts y ON y.product_id = b.product_id
GROUP BY 1, 2"""
