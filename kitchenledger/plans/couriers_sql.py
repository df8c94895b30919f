"""DuckDB SQL stating what each courier and customer experience analysis returns."""

from __future__ import annotations

from kitchenledger.plans.base_sql import (CLEAN_DELIVERIES_CTE, DELIVERED_CTE,
                                          DELIVERED_LINES_CTE, half_up_hundredths)

PREP_CTE = DELIVERED_LINES_CTE + """,
prep AS (
  SELECT d.order_id, d.courier_id, count(*) AS n_items,
         CAST(date_sub('minute', min(l.order_time), d.pickup_time) AS BIGINT) AS prep_minutes,
         CAST(sum(date_sub('minute', l.order_time, d.pickup_time)) AS BIGINT) AS summed_minutes
  FROM delivered d JOIN clean_lines l ON l.order_id = d.order_id
  WHERE d.pickup_time IS NOT NULL
  GROUP BY d.order_id, d.courier_id, d.pickup_time)"""

WEEKLY_SIGNUPS = """
SELECT CAST(DATE '2021-01-01' + CAST(7 * floor((registration_date - DATE '2021-01-01') / 7.0) AS INTEGER)
            AS DATE) AS week_start,
       count(DISTINCT courier_id) AS n_couriers
FROM couriers WHERE registration_date IS NOT NULL GROUP BY 1"""

PREP_TIME_PER_ORDER = f"""WITH {PREP_CTE}
SELECT order_id, n_items, prep_minutes, summed_minutes FROM prep"""

PREP_TIME_BY_SIZE = f"""WITH {PREP_CTE}
SELECT n_items, count(*) AS n_orders, avg(prep_minutes) AS avg_prep_minutes FROM prep GROUP BY n_items"""

AVG_PICKUP_TIME = f"""WITH {DELIVERED_LINES_CTE}
SELECT d.courier_id, avg(date_sub('minute', l.order_time, d.pickup_time)) AS avg_minutes
FROM delivered d JOIN clean_lines l ON l.order_id = d.order_id
WHERE d.pickup_time IS NOT NULL GROUP BY d.courier_id"""

AVG_PICKUP_TIME_BY_ORDER = f"""WITH {PREP_CTE}
SELECT courier_id, avg(prep_minutes) AS avg_minutes FROM prep GROUP BY courier_id"""

AVG_CUSTOMER_DISTANCE = f"""WITH {DELIVERED_LINES_CTE}
SELECT customer_id, {half_up_hundredths('s', 'n')} AS avg_km
FROM (SELECT l.customer_id, sum(CAST(d.distance_km * 100 AS BIGINT)) AS s, count(*) AS n
      FROM delivered d JOIN clean_lines l ON l.order_id = d.order_id
      WHERE d.distance_km IS NOT NULL GROUP BY l.customer_id)"""

AVG_CUSTOMER_DISTANCE_BY_ORDER = f"""WITH {DELIVERED_LINES_CTE}
SELECT customer_id, {half_up_hundredths('s', 'n')} AS avg_km
FROM (SELECT c.customer_id, sum(CAST(d.distance_km * 100 AS BIGINT)) AS s, count(*) AS n
      FROM delivered d JOIN (SELECT DISTINCT order_id, customer_id FROM clean_lines) c
           ON c.order_id = d.order_id
      WHERE d.distance_km IS NOT NULL GROUP BY c.customer_id)"""

DURATION_SPREAD = f"""WITH {DELIVERED_CTE}
SELECT CAST(max(duration_min) - min(duration_min) AS INTEGER) AS spread_minutes FROM delivered"""

DELIVERY_SPEED = f"""WITH {DELIVERED_CTE}
SELECT courier_id, order_id,
       CASE WHEN duration_min > 0 THEN
         {half_up_hundredths('CAST(distance_km * 100 AS BIGINT) * 60', 'duration_min', 'DECIMAL(10, 2)')}
       END AS kmh
FROM delivered"""

COURIER_SUCCESS_RATE = f"""WITH {CLEAN_DELIVERIES_CTE}
SELECT courier_id, count(DISTINCT order_id) AS n_assigned,
       count(DISTINCT order_id) FILTER (WHERE NOT cancelled) AS n_delivered,
       100.0 * count(DISTINCT order_id) FILTER (WHERE NOT cancelled) / count(DISTINCT order_id)
         AS success_pct
FROM clean_deliveries GROUP BY courier_id"""

COURIER_IDLE_GAPS = f"""WITH {DELIVERED_CTE},
gaps AS (
  SELECT courier_id, order_id, pickup_time + to_minutes(duration_min) AS dropoff_time,
         lead(order_id) OVER w AS next_order_id, lead(pickup_time) OVER w AS next_pickup_time
  FROM delivered WHERE pickup_time IS NOT NULL
  WINDOW w AS (PARTITION BY courier_id ORDER BY pickup_time, order_id))
SELECT *, CAST(date_sub('minute', dropoff_time, next_pickup_time) AS BIGINT) AS idle_minutes
FROM gaps WHERE next_pickup_time IS NOT NULL"""

# The peak of an hour is reached at its start or at a pickup within it.
PEAK_DELIVERIES_BY_HOUR = f"""WITH {DELIVERED_CTE},
trips AS (
  SELECT pickup_time AS b, pickup_time + to_minutes(duration_min) AS e
  FROM delivered WHERE pickup_time IS NOT NULL AND duration_min > 0),
moments AS (
  SELECT b AS t FROM trips
  UNION SELECT unnest(generate_series(date_trunc('hour', b), e - INTERVAL 1 SECOND, INTERVAL 1 HOUR)) FROM trips),
levels AS (
  SELECT t, (SELECT count(*) FROM trips WHERE b <= t AND t < e) AS n FROM moments)
SELECT date_trunc('hour', t) AS hour_start, max(n) AS peak_deliveries FROM levels GROUP BY 1 HAVING max(n) > 0"""
