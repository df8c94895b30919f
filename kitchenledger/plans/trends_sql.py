"""DuckDB SQL stating what the trend lines and the top-extras count return."""

from __future__ import annotations

from kitchenledger.plans.base_sql import CLEAN_LINES_CTE, DELIVERED_CTE
from kitchenledger.plans.couriers_sql import PREP_CTE

PREP_TIME_TREND = f"""WITH {PREP_CTE}
SELECT count(*) AS n_orders,
       CASE WHEN var_pop(n_items) > 0 THEN covar_pop(n_items, prep_minutes) / var_pop(n_items) END AS slope,
       CASE WHEN var_pop(n_items) > 0
            THEN avg(prep_minutes) - covar_pop(n_items, prep_minutes) / var_pop(n_items) * avg(n_items) END
         AS intercept,
       CASE WHEN var_pop(n_items) > 0 AND var_pop(prep_minutes) > 0
            THEN covar_pop(n_items, prep_minutes) * covar_pop(n_items, prep_minutes)
                 / (var_pop(n_items) * var_pop(prep_minutes)) END AS r2
FROM prep"""

COURIER_SPEED_TREND = f"""WITH {DELIVERED_CTE},
u AS (SELECT courier_id, CAST(distance_km AS DOUBLE) * 60 / duration_min AS speed,
             row_number() OVER (PARTITION BY courier_id ORDER BY pickup_time, order_id) AS rn
      FROM delivered
      WHERE pickup_time IS NOT NULL AND distance_km IS NOT NULL AND duration_min > 0)
SELECT courier_id, count(*) AS n_deliveries, avg(speed) AS avg_kmh,
       CASE WHEN count(*) > 1 THEN regr_slope(speed, rn) END AS slope
FROM u GROUP BY courier_id"""

APPROX_TOP_EXTRAS = f"""WITH {CLEAN_LINES_CTE}
SELECT ingredient_id, count(*) AS freq_est
FROM (SELECT unnest(extras) AS ingredient_id FROM clean_lines)
GROUP BY ingredient_id ORDER BY freq_est DESC, ingredient_id LIMIT 10"""

LOAD_RAW_TABLES = """
SELECT 'order_lines' AS table_name, count(*) AS n_rows FROM order_lines
UNION ALL SELECT 'deliveries', count(*) FROM deliveries
UNION ALL SELECT 'couriers', count(*) FROM couriers
UNION ALL SELECT 'ratings', count(*) FROM ratings
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'recipes', count(*) FROM recipes
UNION ALL SELECT 'ingredients', count(*) FROM ingredients"""

ADD_PRODUCT = """
SELECT CAST(25 AS BIGINT) AS product_id,
       coalesce((SELECT product_name FROM products WHERE product_id = 25), 'Supreme') AS product_name,
       CASE WHEN EXISTS (SELECT 1 FROM products WHERE product_id = 25)
            THEN (SELECT toppings FROM recipes WHERE product_id = 25)
            ELSE (SELECT string_agg(CAST(ingredient_id AS VARCHAR), ', ' ORDER BY ingredient_id)
                  FROM (SELECT DISTINCT ingredient_id FROM ingredients)) END AS toppings"""
