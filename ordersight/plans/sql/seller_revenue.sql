-- Items, orders, revenue and freight per seller, ranked by revenue.
WITH dl AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY sl) AS rn
    FROM (SELECT *, row_number() OVER () AS sl FROM order_lines)) WHERE rn = 1),
kl AS (SELECT * FROM dl WHERE order_id IN (SELECT order_id FROM shop_orders)),
s AS (SELECT seller_id, count(*) AS items, count(DISTINCT order_id) AS orders, sum(price) AS revenue,
        sum(coalesce(freight_value, 0)) AS freight FROM kl GROUP BY seller_id)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, seller_id) AS BIGINT) AS position, seller_id,
  CAST(items AS BIGINT) AS items, CAST(orders AS BIGINT) AS orders,
  CAST(revenue AS DECIMAL(18,2)) AS revenue, CAST(freight AS DECIMAL(18,2)) AS freight
FROM s
