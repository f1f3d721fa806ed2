-- Pairs of products in one order, with the lift over chance.
WITH dl AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY sl) AS rn
    FROM (SELECT *, row_number() OVER () AS sl FROM order_lines)) WHERE rn = 1),
b AS (SELECT DISTINCT order_id, product_id FROM dl WHERE order_id IN (SELECT order_id FROM shop_orders)),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
p AS (
  SELECT x.product_id AS a, y.product_id AS b, count(*) AS together
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT a AS product_a, b AS product_b, CAST(together AS BIGINT) AS orders_together,
  CAST(na.n AS BIGINT) AS orders_a, CAST(nb.n AS BIGINT) AS orders_b,
  CAST(together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM b) / (CAST(na.n AS DOUBLE) * nb.n) AS lift
FROM p JOIN n na ON na.product_id = a JOIN n nb ON nb.product_id = p.b
