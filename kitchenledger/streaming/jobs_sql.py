"""DuckDB SQL stating the final content of each streaming job's sink.

Every streaming job must end where the batch computation over the whole
tables ends, so these are batch statements.
"""

from __future__ import annotations

from kitchenledger.plans.base_sql import CLEAN_DELIVERIES_CTE, DELIVERED_LINES_CTE
from kitchenledger.operators.cleaning_sql import CLEAN_DELIVERIES
from kitchenledger.plans.ratings_sql import RECORD_RATINGS

STREAM_ORDER_VOLUME_WINDOWS = """
SELECT time_bucket(INTERVAL '15 minutes', order_time) AS window_start,
       time_bucket(INTERVAL '15 minutes', order_time) + INTERVAL '15 minutes' AS window_end,
       count(*) AS n_items, count(DISTINCT order_id) AS n_orders
FROM order_lines GROUP BY 1, 2"""

STREAM_DELIVERY_DEDUP = CLEAN_DELIVERIES

STREAM_COURIER_LIVE_COUNTS = f"""WITH {CLEAN_DELIVERIES_CTE}
SELECT courier_id, count(*) AS n_assigned, count(*) FILTER (WHERE NOT cancelled) AS n_delivered,
       count(*) FILTER (WHERE cancelled) AS n_cancelled
FROM clean_deliveries GROUP BY courier_id"""

STREAM_RATINGS_VALIDATION = RECORD_RATINGS

STREAM_DAILY_REVENUE = f"""WITH {DELIVERED_LINES_CTE}
SELECT CAST(order_time AS DATE) AS order_date, count(*) AS n_items,
       CAST(sum(CASE WHEN product_id = 1 THEN 12 ELSE 10 END) AS DECIMAL(18, 2)) AS revenue
FROM delivered_lines GROUP BY 1"""

LIVE_ORDER_STATUS = f"""WITH {CLEAN_DELIVERIES_CTE},
seen AS (SELECT order_id FROM order_lines UNION SELECT order_id FROM deliveries)
SELECT s.order_id, CASE WHEN d.order_id IS NULL THEN 'waiting' WHEN d.cancelled THEN 'cancelled' ELSE 'delivered' END AS status,
       d.courier_id
FROM seen s LEFT JOIN clean_deliveries d ON d.order_id = s.order_id"""
