-- Rows whose references do not resolve across the exports.
SELECT 'orders_without_customer' AS check_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT customer_id) AS BIGINT) AS distinct_keys
FROM shop_orders o WHERE customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)
UNION ALL
SELECT 'customers_without_order', CAST(count(*) AS BIGINT), CAST(count(DISTINCT customer_id) AS BIGINT)
FROM shop_customers c WHERE customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = c.customer_id)
UNION ALL
SELECT 'lines_without_order', CAST(count(*) AS BIGINT), CAST(count(DISTINCT order_id) AS BIGINT)
FROM order_lines l WHERE order_id IS NULL OR NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id)
UNION ALL
SELECT 'payments_without_order', CAST(count(*) AS BIGINT), CAST(count(DISTINCT order_id) AS BIGINT)
FROM order_payments p WHERE order_id IS NULL OR NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = p.order_id)
UNION ALL
SELECT 'updates_without_order', CAST(count(*) AS BIGINT), CAST(count(DISTINCT order_id) AS BIGINT)
FROM order_updates u WHERE order_id IS NULL OR NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = u.order_id)
UNION ALL
SELECT 'orders_without_lines', CAST(count(*) AS BIGINT), CAST(count(DISTINCT order_id) AS BIGINT)
FROM shop_orders o WHERE order_id IS NULL OR NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = o.order_id)
