"""DuckDB SQL stating what each per-entity report returns."""

from __future__ import annotations

from kitchenledger.plans.base_sql import CLEAN_LINES_CTE, DELIVERED_CTE, DELIVERED_LINES_CTE
from kitchenledger.plans.ratings_sql import CURRENT_CTE

_PRICE = "CAST(CASE WHEN product_id = 1 THEN 12 ELSE 10 END AS DECIMAL(18, 2))"

COURIER_SCORECARD = f"""WITH {DELIVERED_LINES_CTE}, {CURRENT_CTE},
ids AS (SELECT courier_id FROM couriers UNION SELECT courier_id FROM deliveries),
reg AS (SELECT DISTINCT courier_id, registration_date FROM couriers),
cnt AS (SELECT courier_id, count(*) AS n_assigned, count(*) FILTER (WHERE NOT cancelled) AS n_delivered
        FROM clean_deliveries GROUP BY courier_id),
trv AS (SELECT courier_id, sum(distance_km) AS km,
               avg(CASE WHEN distance_km > 0 AND duration_min > 0
                        THEN CAST(distance_km AS DOUBLE) * 60 / duration_min END) AS avg_kmh
        FROM delivered GROUP BY courier_id),
prp AS (SELECT courier_id, avg(prep) AS avg_prep_minutes
        FROM (SELECT d.order_id, d.courier_id, date_sub('minute', min(l.order_time), d.pickup_time) AS prep
              FROM delivered d JOIN clean_lines l ON l.order_id = d.order_id
              WHERE d.pickup_time IS NOT NULL GROUP BY d.order_id, d.courier_id, d.pickup_time)
        GROUP BY courier_id),
rt AS (SELECT courier_id, count(*) AS n_ratings, avg(rating) AS avg_rating
       FROM current_ratings GROUP BY courier_id)
SELECT i.courier_id, reg.registration_date,
       coalesce(cnt.n_assigned, 0) AS n_assigned, coalesce(cnt.n_delivered, 0) AS n_delivered,
       CASE WHEN cnt.n_assigned > 0 THEN 100.0 * cnt.n_delivered / cnt.n_assigned END AS success_pct,
       CAST(coalesce(trv.km, 0) AS DECIMAL(18, 2)) AS total_km,
       prp.avg_prep_minutes, trv.avg_kmh,
       coalesce(rt.n_ratings, 0) AS n_ratings, rt.avg_rating
FROM ids i LEFT JOIN reg ON reg.courier_id = i.courier_id
LEFT JOIN cnt ON cnt.courier_id = i.courier_id
LEFT JOIN trv ON trv.courier_id = i.courier_id
LEFT JOIN prp ON prp.courier_id = i.courier_id
LEFT JOIN rt ON rt.courier_id = i.courier_id"""

CUSTOMER_SUMMARY = f"""WITH {CLEAN_LINES_CTE}, {DELIVERED_CTE},
f AS (SELECT l.*, l.order_id IN (SELECT order_id FROM delivered) AS d FROM clean_lines l)
SELECT customer_id, count(DISTINCT order_id) AS n_orders, count(*) AS n_items,
       count(*) FILTER (WHERE d) AS n_delivered_items,
       count(*) FILTER (WHERE d AND (len(exclusions) > 0 OR len(extras) > 0)) AS n_changed_items,
       CAST(coalesce(sum({_PRICE}) FILTER (WHERE d), 0) AS DECIMAL(18, 2)) AS spend,
       min(order_time) AS first_order_time, max(order_time) AS last_order_time
FROM f GROUP BY customer_id"""

ORDER_SUMMARY = f"""WITH {DELIVERED_CTE},
st AS (SELECT DISTINCT order_id, cancelled FROM clean_deliveries)
SELECT l.order_id, min(l.customer_id) AS customer_id, min(l.order_time) AS order_time,
       count(*) AS n_items,
       coalesce(string_agg(p.product_name, ', ' ORDER BY l.product_id, p.product_name)
                FILTER (WHERE p.product_name IS NOT NULL), '') AS items,
       CASE WHEN any_value(st.cancelled) IS NULL THEN 'not dispatched'
            WHEN any_value(st.cancelled) THEN 'cancelled' ELSE 'delivered' END AS status
FROM order_lines l LEFT JOIN products p ON p.product_id = l.product_id
LEFT JOIN st ON st.order_id = l.order_id
GROUP BY l.order_id"""

ORDER_LINE_QUANTITIES = f"""WITH {CLEAN_LINES_CTE}
SELECT order_id, customer_id, product_id, order_time, exclusions, extras, count(*) AS quantity
FROM clean_lines GROUP BY ALL"""

PRODUCT_CHANGE_RATE = f"""WITH {DELIVERED_LINES_CTE}
SELECT l.product_id, any_value(p.product_name) AS product_name, count(*) AS n_delivered,
       count(*) FILTER (WHERE len(exclusions) > 0 OR len(extras) > 0) AS n_changed,
       count(*) FILTER (WHERE len(exclusions) > 0) AS n_excluded,
       count(*) FILTER (WHERE len(extras) > 0) AS n_extra,
       100.0 * count(*) FILTER (WHERE len(exclusions) > 0 OR len(extras) > 0) / count(*) AS change_pct
FROM delivered_lines l LEFT JOIN products p ON p.product_id = l.product_id
GROUP BY l.product_id"""
