-- Repeated rows and conflicting keys per input table.
SELECT 'shop_orders' AS table_name, CAST(count(*) AS BIGINT) AS rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS BIGINT) AS distinct_rows,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS BIGINT) AS repeated_rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT order_id FROM shop_orders)) AS BIGINT) AS distinct_keys,
  CAST((SELECT count(*) FROM (SELECT order_id FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY order_id HAVING count(*) > 1)) AS BIGINT) AS conflicting_keys
FROM shop_orders
UNION ALL
SELECT 'shop_customers' AS table_name, CAST(count(*) AS BIGINT) AS rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM shop_customers)) AS BIGINT) AS distinct_rows,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_customers)) AS BIGINT) AS repeated_rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT customer_id FROM shop_customers)) AS BIGINT) AS distinct_keys,
  CAST((SELECT count(*) FROM (SELECT customer_id FROM (SELECT DISTINCT * FROM shop_customers) GROUP BY customer_id HAVING count(*) > 1)) AS BIGINT) AS conflicting_keys
FROM shop_customers
UNION ALL
SELECT 'order_lines' AS table_name, CAST(count(*) AS BIGINT) AS rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS BIGINT) AS distinct_rows,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS BIGINT) AS repeated_rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM order_lines)) AS BIGINT) AS distinct_keys,
  CAST((SELECT count(*) FROM (SELECT order_id, order_item_id FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id, order_item_id HAVING count(*) > 1)) AS BIGINT) AS conflicting_keys
FROM order_lines
UNION ALL
SELECT 'order_payments' AS table_name, CAST(count(*) AS BIGINT) AS rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)) AS BIGINT) AS distinct_rows,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)) AS BIGINT) AS repeated_rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT order_id, payment_sequential FROM order_payments)) AS BIGINT) AS distinct_keys,
  CAST((SELECT count(*) FROM (SELECT order_id, payment_sequential FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id, payment_sequential HAVING count(*) > 1)) AS BIGINT) AS conflicting_keys
FROM order_payments
UNION ALL
SELECT 'order_updates' AS table_name, CAST(count(*) AS BIGINT) AS rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM order_updates)) AS BIGINT) AS distinct_rows,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_updates)) AS BIGINT) AS repeated_rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT update_id FROM order_updates)) AS BIGINT) AS distinct_keys,
  CAST((SELECT count(*) FROM (SELECT update_id FROM (SELECT DISTINCT * FROM order_updates) GROUP BY update_id HAVING count(*) > 1)) AS BIGINT) AS conflicting_keys
FROM order_updates
