-- From the payments export to the totals of the sales summary and of the dashboard trend. Totals come from the full joins, steps from the exports.
WITH o AS (SELECT *, row_number() OVER () AS so FROM shop_orders),
c AS (SELECT *, row_number() OVER () AS sc FROM shop_customers),
l AS (SELECT *, row_number() OVER () AS sl FROM order_lines),
p AS (SELECT * REPLACE (coalesce(payment_value, 0) AS payment_value), row_number() OVER () AS sp FROM order_payments),
timed AS (SELECT order_id FROM o WHERE regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
  AND try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
bought AS (SELECT order_id FROM o JOIN c USING (customer_id)),
counted AS (SELECT *, row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY sp) AS nth FROM p WHERE order_id IN (FROM timed)),
j AS (
  SELECT o.order_id, p.payment_value, row_number() OVER (PARTITION BY o.order_id, l.order_item_id, p.payment_sequential ORDER BY so, sc, sl, sp) AS rn
  FROM o LEFT JOIN c ON o.customer_id = c.customer_id LEFT JOIN l ON o.order_id = l.order_id LEFT JOIN p ON o.order_id = p.order_id),
amounts AS (SELECT
  (SELECT sum(payment_value) FROM p) AS export,
  (SELECT sum(payment_value) FROM p WHERE order_id NOT IN (SELECT order_id FROM o)) AS unknown,
  (SELECT sum(payment_value) FROM p WHERE order_id IN (SELECT order_id FROM o) AND order_id NOT IN (FROM bought)) AS no_customer,
  (SELECT sum(payment_value) FROM p WHERE order_id IN (FROM bought)) AS bought_once,
  (SELECT sum(payment_value) FROM bought JOIN p USING (order_id)) AS summary,
  (SELECT sum(payment_value) FROM p WHERE order_id IN (SELECT order_id FROM o) AND order_id NOT IN (FROM timed)) AS no_time,
  (SELECT sum(payment_value) FROM counted WHERE nth > 1) AS repeated,
  (SELECT sum(payment_value) FROM counted WHERE nth = 1) AS counted_once,
  (SELECT sum(payment_value) FROM j WHERE rn = 1 AND order_id IN (FROM timed)) AS trend)
SELECT report, CAST(position AS INTEGER) AS position, step, CAST(coalesce(amount, 0) AS DECIMAL(18, 2)) AS amount
FROM (
  SELECT 'sales_summary' AS report, 1 AS position, 'payments_export' AS step, export AS amount FROM amounts
  UNION ALL SELECT 'sales_summary', 2, 'unknown_order', -unknown FROM amounts
  UNION ALL SELECT 'sales_summary', 3, 'no_customer', -no_customer FROM amounts
  UNION ALL SELECT 'sales_summary', 4, 'repeated_rows', summary - bought_once FROM amounts
  UNION ALL SELECT 'sales_summary', 5, 'total', summary FROM amounts
  UNION ALL SELECT 'monthly_sales_trend', 1, 'payments_export', export FROM amounts
  UNION ALL SELECT 'monthly_sales_trend', 2, 'unknown_order', -unknown FROM amounts
  UNION ALL SELECT 'monthly_sales_trend', 3, 'no_purchase_time', -no_time FROM amounts
  UNION ALL SELECT 'monthly_sales_trend', 4, 'repeated_payments', -repeated FROM amounts
  UNION ALL SELECT 'monthly_sales_trend', 5, 'counted_per_item', trend - counted_once FROM amounts
  UNION ALL SELECT 'monthly_sales_trend', 6, 'total', trend FROM amounts)
