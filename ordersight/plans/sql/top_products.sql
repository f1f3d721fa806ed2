-- The 20 products with most items.
WITH dl AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY sl) AS rn
    FROM (SELECT *, row_number() OVER () AS sl FROM order_lines)) WHERE rn = 1),
kl AS (SELECT * FROM dl WHERE order_id IN (SELECT order_id FROM shop_orders)),
s AS (SELECT product_id, count(*) AS items, count(DISTINCT order_id) AS orders, sum(price) AS revenue FROM kl GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY items DESC, revenue DESC, product_id) AS INTEGER) AS position, product_id,
  CAST(items AS BIGINT) AS items, CAST(orders AS BIGINT) AS orders, CAST(revenue AS DECIMAL(18,2)) AS revenue
FROM s ORDER BY items DESC, revenue DESC, product_id LIMIT 20
