"""DuckDB SQL stating what each rating job returns."""

from __future__ import annotations

from kitchenledger.plans.base_sql import DELIVERED_LINES_CTE, half_up_hundredths

_REASON = """CASE WHEN customer_id IS NULL THEN 'customer_id missing'
            WHEN order_id IS NULL THEN 'order_id missing'
            WHEN courier_id IS NULL THEN 'courier_id missing'
            WHEN rating IS NULL THEN 'rating missing'
            WHEN rating < 1 OR rating > 5 THEN 'rating out of range' END"""

VALID_CTE = f"""
valid AS (
  SELECT DISTINCT customer_id, order_id, courier_id, rating, rating_date
  FROM ratings WHERE ({_REASON}) IS NULL)"""

CURRENT_CTE = VALID_CTE + """,
current_ratings AS (
  SELECT order_id, customer_id, courier_id, rating, rating_date
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id
                                     ORDER BY rating_date DESC, rating DESC, courier_id, customer_id) AS rn
        FROM valid)
  WHERE rn = 1)"""

RECORD_RATINGS = f"WITH {VALID_CTE}\nSELECT * FROM valid"

REJECTED_RATINGS = f"""
SELECT customer_id, order_id, courier_id, rating, rating_date, {_REASON} AS reason
FROM ratings WHERE ({_REASON}) IS NOT NULL"""

LATEST_RATING_PER_ORDER = f"WITH {CURRENT_CTE}\nSELECT * FROM current_ratings"

DERIVE_RATINGS = f"""WITH {DELIVERED_LINES_CTE}
SELECT DISTINCT l.customer_id, l.order_id, d.courier_id,
       CASE WHEN d.cancelled THEN 1 ELSE 5 END AS rating
FROM clean_lines l JOIN clean_deliveries d ON d.order_id = l.order_id"""

_FACTS_CTE = """
facts AS (
  SELECT d.order_id, d.courier_id, d.pickup_time, d.distance_km, d.duration_min,
         count(*) AS n_items, min(l.order_time) AS order_time,
         CAST(sum(date_sub('minute', l.order_time, d.pickup_time)) AS BIGINT) AS summed_minutes
  FROM delivered d JOIN clean_lines l ON l.order_id = d.order_id
  GROUP BY d.order_id, d.courier_id, d.pickup_time, d.distance_km, d.duration_min)"""

_REPORT_SELECT = f"""
SELECT r.customer_id, f.order_id, f.courier_id, r.rating, f.order_time, f.pickup_time,
       CAST(date_sub('minute', f.order_time, f.pickup_time) AS BIGINT) AS prep_minutes,
       f.summed_minutes, f.duration_min,
       CASE WHEN f.duration_min > 0 THEN
         {half_up_hundredths('CAST(f.distance_km * 100 AS BIGINT) * 60', 'f.duration_min', 'DECIMAL(10, 2)')}
       END AS kmh,
       f.n_items
FROM facts f JOIN rated r ON r.order_id = f.order_id AND r.courier_id = f.courier_id"""

DELIVERY_REPORT = f"""WITH {DELIVERED_LINES_CTE}, {CURRENT_CTE}, {_FACTS_CTE},
rated AS (
  SELECT c.* FROM current_ratings c
  WHERE EXISTS (SELECT 1 FROM clean_lines l WHERE l.order_id = c.order_id AND l.customer_id = c.customer_id))
{_REPORT_SELECT}"""

DELIVERY_REPORT_DERIVED = f"""WITH {DELIVERED_LINES_CTE}, {_FACTS_CTE},
rated AS (
  SELECT DISTINCT l.order_id, l.customer_id, d.courier_id, 5 AS rating
  FROM clean_lines l JOIN delivered d ON d.order_id = l.order_id)
{_REPORT_SELECT}"""

