-- Per order: items plus freight against payments.
WITH dl AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY sl) AS rn
    FROM (SELECT *, row_number() OVER () AS sl FROM order_lines)) WHERE rn = 1),
o AS (SELECT DISTINCT order_id, order_status FROM shop_orders),
i AS (SELECT order_id, sum(price + coalesce(freight_value, 0)) AS it FROM dl GROUP BY order_id),
pt AS (SELECT order_id, sum(payment_value) AS paid FROM order_payments GROUP BY order_id)
SELECT o.order_id, o.order_status, CAST(coalesce(i.it, 0) AS DECIMAL(18,2)) AS items_total,
  CAST(coalesce(pt.paid, 0) AS DECIMAL(18,2)) AS paid_total,
  CAST(coalesce(pt.paid, 0) - coalesce(i.it, 0) AS DECIMAL(18,2)) AS difference
FROM o LEFT JOIN i USING (order_id) LEFT JOIN pt USING (order_id)
