"""DuckDB SQL stating what each ingredient analysis returns.

Lines carry no key, so the per-line checks number the cleaned lines first;
DuckDB runs the check on one machine, where such numbering is well defined.
"""

from __future__ import annotations

from kitchenledger.plans.base_sql import CLEAN_LINES_CTE, DELIVERED_LINES_CTE, RECIPE_LISTS_CTE

STANDARD_INGREDIENTS = f"""WITH {RECIPE_LISTS_CTE},
entries AS (SELECT product_id, unnest(ingredient_ids) AS ingredient_id FROM recipe_lists)
SELECT r.product_id,
       coalesce(string_agg(i.ingredient_name, ', ' ORDER BY lower(i.ingredient_name), i.ingredient_name)
                FILTER (WHERE i.ingredient_name IS NOT NULL), '') AS ingredient_list
FROM recipe_lists r LEFT JOIN entries e ON e.product_id = r.product_id
LEFT JOIN ingredients i ON i.ingredient_id = e.ingredient_id
GROUP BY r.product_id"""

TOP_EXTRA = f"""WITH {CLEAN_LINES_CTE}
SELECT ingredient_id, count(*) AS freq
FROM (SELECT unnest(extras) AS ingredient_id FROM clean_lines)
GROUP BY ingredient_id ORDER BY freq DESC, ingredient_id LIMIT 1"""

TOP_EXCLUSION = f"""WITH {CLEAN_LINES_CTE}
SELECT ingredient_id, count(*) AS freq
FROM (SELECT unnest(exclusions) AS ingredient_id FROM clean_lines)
GROUP BY ingredient_id ORDER BY freq DESC, ingredient_id LIMIT 1"""

_NUMBERED = """numbered AS (SELECT row_number() OVER () AS rid, * FROM clean_lines)"""


def _names_in_order(column: str) -> str:
    return f"""
  SELECT rid, string_agg(i.ingredient_name, ', ' ORDER BY s.pos) AS names
  FROM (SELECT rid, unnest(list_transform({column}, lambda x, i: {{'id': x, 'pos': i}})) AS s
        FROM numbered) u
  JOIN ingredients i ON i.ingredient_id = u.s.id
  GROUP BY rid"""


LINE_DESCRIPTION = f"""WITH {CLEAN_LINES_CTE},
{_NUMBERED},
x AS ({_names_in_order('exclusions')}),
e AS ({_names_in_order('extras')})
SELECT n.order_id, n.customer_id, n.product_id, n.order_time,
       p.product_name || coalesce(' - Exclude ' || x.names, '') || coalesce(' - Extra ' || e.names, '')
         AS description
FROM numbered n LEFT JOIN products p ON p.product_id = n.product_id
LEFT JOIN x ON x.rid = n.rid LEFT JOIN e ON e.rid = n.rid"""


def _effective(lines: str) -> str:
    return (f"list_concat(list_filter(coalesce(r.ingredient_ids, []::BIGINT[]), "
            f"lambda x: NOT list_contains({lines}.exclusions, x)), {lines}.extras)")


LINE_INGREDIENT_LIST = f"""WITH {CLEAN_LINES_CTE}, {RECIPE_LISTS_CTE},
{_NUMBERED},
eff AS (SELECT n.rid, unnest({_effective('n')}) AS ingredient_id
        FROM numbered n LEFT JOIN recipe_lists r ON r.product_id = n.product_id),
cnt AS (SELECT rid, ingredient_id, count(*) AS c FROM eff GROUP BY rid, ingredient_id),
lab AS (SELECT cnt.rid,
               string_agg(CASE WHEN c >= 2 THEN CAST(c AS VARCHAR) || 'x' || i.ingredient_name
                               ELSE i.ingredient_name END, ', '
                          ORDER BY lower(i.ingredient_name), i.ingredient_name, c) AS names
        FROM cnt JOIN ingredients i ON i.ingredient_id = cnt.ingredient_id GROUP BY cnt.rid)
SELECT n.order_id, n.customer_id, n.product_id, n.order_time,
       p.product_name || ': ' || coalesce(lab.names, '') AS ingredient_list
FROM numbered n LEFT JOIN products p ON p.product_id = n.product_id
LEFT JOIN lab ON lab.rid = n.rid"""

INGREDIENT_USAGE = f"""WITH {DELIVERED_LINES_CTE}, {RECIPE_LISTS_CTE},
eff AS (SELECT unnest({_effective('l')}) AS ingredient_id
        FROM delivered_lines l LEFT JOIN recipe_lists r ON r.product_id = l.product_id)
SELECT e.ingredient_id, i.ingredient_name, count(*) AS quantity
FROM eff e LEFT JOIN ingredients i ON i.ingredient_id = e.ingredient_id
GROUP BY e.ingredient_id, i.ingredient_name
ORDER BY quantity DESC, e.ingredient_id"""

INGREDIENT_USAGE_WEEKLY = f"""WITH {DELIVERED_LINES_CTE}, {RECIPE_LISTS_CTE},
eff AS (SELECT CAST(DATE '2021-01-01' + CAST(7 * floor((CAST(l.order_time AS DATE) - DATE '2021-01-01') / 7.0)
                                             AS INTEGER) AS DATE) AS week_start,
               unnest({_effective('l')}) AS ingredient_id
        FROM delivered_lines l LEFT JOIN recipe_lists r ON r.product_id = l.product_id)
SELECT week_start, ingredient_id, count(*) AS quantity FROM eff GROUP BY week_start, ingredient_id"""
