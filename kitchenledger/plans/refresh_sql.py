"""DuckDB SQL stating how the regular refresh accounts for every row."""

KITCHEN_REFRESH = """
WITH counted AS (
  SELECT 'order_lines' AS table_name, count(*) AS n_read, 0 AS n_rejected, count(*) AS n_published FROM order_lines
  UNION ALL SELECT 'deliveries', count(*), 0, count(DISTINCT order_id) FROM deliveries
  UNION ALL SELECT 'couriers', count(*), 0, count(DISTINCT courier_id) FROM couriers
  UNION ALL SELECT 'products', count(*), 0, count(*) FROM products
  UNION ALL SELECT 'recipes', count(*), 0, count(*) FROM recipes
  UNION ALL SELECT 'ingredients', count(*), 0, count(*) FROM ingredients
  UNION ALL SELECT 'ratings', count(*), count(*) FILTER (NOT valid), count(DISTINCT r) FILTER (valid)
  FROM (SELECT r, coalesce(rating BETWEEN 1 AND 5 AND customer_id IS NOT NULL AND order_id IS NOT NULL
                           AND courier_id IS NOT NULL, false) AS valid FROM ratings r))
SELECT table_name, n_read, n_read - n_rejected - n_published AS n_copies, n_rejected, n_published FROM counted"""
