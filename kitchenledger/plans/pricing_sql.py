"""DuckDB SQL stating what each revenue and profit analysis returns."""

from __future__ import annotations

from kitchenledger.plans.base_sql import (CLEAN_DELIVERIES_CTE, CLEAN_LINES_CTE, DELIVERED_CTE,
                                          DELIVERED_LINES_CTE)

_PRICE = "CAST(CASE WHEN product_id = 1 THEN 12 ELSE 10 END AS DECIMAL(18, 2))"

REVENUE_PER_PRODUCT = f"""WITH {DELIVERED_LINES_CTE}
SELECT product_id, CAST(sum({_PRICE}) AS DECIMAL(18, 2)) AS revenue
FROM delivered_lines GROUP BY product_id"""

REVENUE_WITH_EXTRAS = f"""WITH {DELIVERED_LINES_CTE}
SELECT product_id,
       CAST(sum({_PRICE} + len(list_filter(extras, lambda x: x = 4))) AS DECIMAL(18, 2)) AS revenue
FROM delivered_lines GROUP BY product_id"""

REVENUE_WITH_ALL_EXTRAS = f"""WITH {DELIVERED_LINES_CTE}
SELECT product_id, CAST(sum({_PRICE} + len(extras)) AS DECIMAL(18, 2)) AS revenue
FROM delivered_lines GROUP BY product_id"""

NET_PROFIT = f"""WITH {DELIVERED_LINES_CTE},
r AS (SELECT coalesce(sum({_PRICE}), 0) AS revenue FROM delivered_lines),
p AS (SELECT coalesce(sum(0.30 * distance_km), 0) AS pay FROM delivered)
SELECT CAST(round(r.revenue, 2) AS DECIMAL(18, 2)) AS revenue,
       CAST(round(p.pay, 2) AS DECIMAL(18, 2)) AS courier_pay,
       CAST(round(r.revenue - p.pay, 2) AS DECIMAL(18, 2)) AS profit
FROM r, p"""

PROFIT_PER_ORDER = f"""WITH {CLEAN_LINES_CTE}, {DELIVERED_CTE},
t AS (SELECT order_id, count(*) AS n_items, sum({_PRICE}) AS revenue FROM clean_lines GROUP BY order_id)
SELECT d.order_id, d.courier_id, coalesce(t.n_items, 0) AS n_items,
       CAST(coalesce(t.revenue, 0) AS DECIMAL(18, 2)) AS revenue,
       CAST(round(coalesce(0.30 * d.distance_km, 0), 2) AS DECIMAL(18, 2)) AS courier_pay,
       CAST(round(coalesce(t.revenue, 0) - round(coalesce(0.30 * d.distance_km, 0), 2), 2)
            AS DECIMAL(18, 2)) AS profit
FROM delivered d LEFT JOIN t ON t.order_id = d.order_id"""

DAILY_KPIS = f"""WITH {CLEAN_LINES_CTE}, {CLEAN_DELIVERIES_CTE},
t AS (SELECT order_id, count(*) AS n_items, min(order_time) AS order_time, sum({_PRICE}) AS revenue
      FROM clean_lines GROUP BY order_id),
j AS (SELECT t.*, d.cancelled, d.distance_km FROM t LEFT JOIN clean_deliveries d ON d.order_id = t.order_id),
g AS (SELECT CAST(order_time AS DATE) AS order_date, count(*) AS n_orders,
             CAST(sum(n_items) AS BIGINT) AS n_items,
             count(*) FILTER (WHERE cancelled = false) AS n_delivered,
             count(*) FILTER (WHERE cancelled) AS n_cancelled,
             coalesce(sum(revenue) FILTER (WHERE cancelled = false), 0) AS revenue,
             coalesce(sum(coalesce(0.30 * distance_km, 0)) FILTER (WHERE cancelled = false), 0) AS pay
      FROM j GROUP BY 1)
SELECT order_date, n_orders, n_items, n_delivered, n_cancelled,
       CAST(round(revenue, 2) AS DECIMAL(18, 2)) AS revenue,
       CAST(round(pay, 2) AS DECIMAL(18, 2)) AS courier_pay,
       CAST(round(revenue - pay, 2) AS DECIMAL(18, 2)) AS profit
FROM g"""

COURIER_PAYOUT = f"""WITH {DELIVERED_CTE},
w AS (SELECT courier_id,
             CAST(DATE '2021-01-01' + CAST(7 * floor((CAST(pickup_time AS DATE) - DATE '2021-01-01') / 7.0)
                                           AS INTEGER) AS DATE) AS week_start,
             distance_km FROM delivered)
SELECT courier_id, week_start, count(*) AS n_delivered,
       CAST(coalesce(sum(distance_km), 0) AS DECIMAL(18, 2)) AS total_km,
       CAST(round(0.30 * coalesce(sum(distance_km), 0), 2) AS DECIMAL(18, 2)) AS pay
FROM w GROUP BY courier_id, week_start"""

MENU_ITEM_MARGIN = f"""WITH {DELIVERED_LINES_CTE},
shares AS (
  SELECT l.product_id, CASE WHEN l.product_id = 1 THEN 12 ELSE 10 END AS price,
         coalesce(0.30 * d.distance_km, 0)::DOUBLE / count(*) OVER (PARTITION BY l.order_id) AS pay
  FROM delivered_lines l JOIN delivered d ON d.order_id = l.order_id)
SELECT product_id, count(*) AS n_items, CAST(sum(price) AS DECIMAL(18, 2)) AS revenue,
       sum(pay) AS courier_pay, sum(price)::DOUBLE - sum(pay) AS margin
FROM shares GROUP BY product_id"""
