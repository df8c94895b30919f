"""DuckDB SQL stating what the duty analyses return; overlaps are found by comparing all pairs of a courier."""

from __future__ import annotations

from kitchenledger.plans.base_sql import DELIVERED_CTE

DUTY_CTE = DELIVERED_CTE + """,
spans AS (
  SELECT DISTINCT courier_id, shift_start AS b, shift_start + shift_minutes * INTERVAL 1 MINUTE AS e
  FROM shifts WHERE shift_minutes > 0),
marked AS (
  SELECT *, coalesce(b > max(e) OVER (PARTITION BY courier_id ORDER BY b, e
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS fresh FROM spans),
numbered AS (SELECT *, count(*) FILTER (fresh) OVER (PARTITION BY courier_id ORDER BY b, e) AS nth FROM marked),
duty AS (SELECT courier_id, min(b) AS b, max(e) AS e FROM numbered GROUP BY courier_id, nth),
runs AS (
  SELECT courier_id, pickup_time AS b, pickup_time + duration_min * INTERVAL 1 MINUTE AS e
  FROM delivered WHERE pickup_time IS NOT NULL AND duration_min > 0)"""

COURIER_SHIFTS = f"""WITH {DUTY_CTE}
SELECT d.courier_id, d.b AS duty_start, d.e AS duty_end, CAST(date_sub('minute', d.b, d.e) AS BIGINT) AS duty_minutes,
       count(v.order_id) AS n_deliveries, CAST(coalesce(sum(v.distance_km), 0) AS DECIMAL(18, 2)) AS total_km
FROM duty d LEFT JOIN delivered v ON v.courier_id = d.courier_id AND v.pickup_time >= d.b AND v.pickup_time < d.e
GROUP BY d.courier_id, d.b, d.e"""

# Duty is cut wherever an hour or a run begins or ends, so each piece is either waited or not.
IDLE_SHARE_BY_HOUR = f"""WITH {DUTY_CTE},
edges AS (
  SELECT d.courier_id, d.b AS duty_b, d.e AS duty_e, unnest(list_distinct(flatten([
           [d.b, d.e], range(date_trunc('hour', d.b) + INTERVAL 1 HOUR, d.e, INTERVAL 1 HOUR),
           coalesce((SELECT list(r.b) || list(r.e) FROM runs r
                     WHERE r.courier_id = d.courier_id AND r.e > d.b AND r.b < d.e), [])]))) AS cut
  FROM duty d),
pieces AS (
  SELECT courier_id, cut AS b, lead(cut) OVER (PARTITION BY courier_id, duty_b ORDER BY cut) AS e
  FROM edges WHERE cut BETWEEN duty_b AND duty_e),
judged AS (
  SELECT p.*, date_diff('microsecond', p.b, p.e) / 60000000.0 AS minutes,
         EXISTS (SELECT 1 FROM runs r WHERE r.courier_id = p.courier_id AND r.b <= p.b AND r.e > p.b) AS busy
  FROM pieces p WHERE e IS NOT NULL)
SELECT date_trunc('hour', b) AS hour_start, CAST(sum(minutes) AS DOUBLE) AS duty_minutes,
       CAST(coalesce(sum(minutes) FILTER (NOT busy), 0) AS DOUBLE) AS waiting_minutes,
       CAST(coalesce(sum(minutes) FILTER (NOT busy), 0) / sum(minutes) AS DOUBLE) AS idle_share
FROM judged GROUP BY 1"""

FREE_COURIERS_PER_ORDER = f"""WITH {DUTY_CTE},
placed AS (SELECT order_id, min(order_time) AS order_time FROM order_lines GROUP BY order_id),
there AS (
  SELECT o.order_id, d.courier_id, EXISTS (
           SELECT 1 FROM runs r WHERE r.courier_id = d.courier_id AND r.b <= o.order_time AND r.e > o.order_time) AS busy
  FROM placed o JOIN duty d ON d.b <= o.order_time AND d.e > o.order_time)
SELECT o.order_id, o.order_time, count(t.courier_id) AS n_on_duty, count(t.courier_id) FILTER (NOT busy) AS n_free
FROM placed o LEFT JOIN there t ON t.order_id = o.order_id GROUP BY o.order_id, o.order_time"""
