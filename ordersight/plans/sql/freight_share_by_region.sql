-- Freight against item prices per customer region.
WITH dl AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY sl) AS rn
    FROM (SELECT *, row_number() OVER () AS sl FROM order_lines)) WHERE rn = 1),
kl AS (SELECT * FROM dl WHERE order_id IN (SELECT order_id FROM shop_orders)), cr AS (SELECT DISTINCT customer_id, customer_state AS region FROM shop_customers),
o AS (SELECT DISTINCT order_id, customer_id FROM shop_orders),
j AS (SELECT cr.region, kl.price, kl.freight_value FROM kl JOIN o USING (order_id) JOIN cr ON o.customer_id = cr.customer_id
      WHERE cr.region IS NOT NULL),
s AS (SELECT region, count(*) AS items, sum(price) AS pt, sum(coalesce(freight_value, 0)) AS ft FROM j GROUP BY region)
SELECT region, CAST(items AS BIGINT) AS items, CAST(pt AS DECIMAL(18,2)) AS price_total, CAST(ft AS DECIMAL(18,2)) AS freight_total,
  CASE WHEN pt + ft = 0 THEN 0.0 ELSE CAST(ft AS DOUBLE) / CAST(pt + ft AS DOUBLE) * 100 END AS freight_share,
  CAST(ft AS DOUBLE) / items AS freight_per_item
FROM s
