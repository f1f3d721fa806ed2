-- Rows, NULLs, unparsable time values and repeated rows per input column.
SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS unparsable_count,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS BIGINT) AS duplicate_rows
FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS unparsable_count,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS BIGINT) AS duplicate_rows
FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_status' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE order_status IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS unparsable_count,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS BIGINT) AS duplicate_rows
FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_purchase_timestamp' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE order_purchase_timestamp IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE order_purchase_timestamp IS NOT NULL AND (CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END) IS NULL) AS BIGINT) AS unparsable_count,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS BIGINT) AS duplicate_rows
FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_approved_at' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE order_approved_at IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE order_approved_at IS NOT NULL AND (CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') END) IS NULL) AS BIGINT) AS unparsable_count,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS BIGINT) AS duplicate_rows
FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_delivered_carrier_date' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE order_delivered_carrier_date IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE order_delivered_carrier_date IS NOT NULL AND (CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') END) IS NULL) AS BIGINT) AS unparsable_count,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS BIGINT) AS duplicate_rows
FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_delivered_customer_date' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE order_delivered_customer_date IS NOT NULL AND (CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END) IS NULL) AS BIGINT) AS unparsable_count,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS BIGINT) AS duplicate_rows
FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_estimated_delivery_date' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE order_estimated_delivery_date IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE order_estimated_delivery_date IS NOT NULL AND (CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END) IS NULL) AS BIGINT) AS unparsable_count,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS BIGINT) AS duplicate_rows
FROM shop_orders
UNION ALL
SELECT 'shop_customers' AS table_name, 'customer_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS unparsable_count,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_customers)) AS BIGINT) AS duplicate_rows
FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'customer_unique_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE customer_unique_id IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS unparsable_count,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_customers)) AS BIGINT) AS duplicate_rows
FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'customer_zip_code_prefix' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE customer_zip_code_prefix IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS unparsable_count,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_customers)) AS BIGINT) AS duplicate_rows
FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'customer_city' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE customer_city IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS unparsable_count,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_customers)) AS BIGINT) AS duplicate_rows
FROM shop_customers
UNION ALL
SELECT 'shop_customers' AS table_name, 'customer_state' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE customer_state IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS unparsable_count,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_customers)) AS BIGINT) AS duplicate_rows
FROM shop_customers
UNION ALL
SELECT 'order_lines' AS table_name, 'order_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS unparsable_count,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS BIGINT) AS duplicate_rows
FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'order_item_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE order_item_id IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS unparsable_count,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS BIGINT) AS duplicate_rows
FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'product_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS unparsable_count,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS BIGINT) AS duplicate_rows
FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'seller_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE seller_id IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS unparsable_count,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS BIGINT) AS duplicate_rows
FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'shipping_limit_date' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE shipping_limit_date IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE shipping_limit_date IS NOT NULL AND (CASE WHEN regexp_full_match(shipping_limit_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') END) IS NULL) AS BIGINT) AS unparsable_count,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS BIGINT) AS duplicate_rows
FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'price' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS unparsable_count,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS BIGINT) AS duplicate_rows
FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'freight_value' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE freight_value IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS unparsable_count,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS BIGINT) AS duplicate_rows
FROM order_lines
UNION ALL
SELECT 'order_payments' AS table_name, 'order_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS unparsable_count,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)) AS BIGINT) AS duplicate_rows
FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_sequential' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE payment_sequential IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS unparsable_count,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)) AS BIGINT) AS duplicate_rows
FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_type' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE payment_type IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS unparsable_count,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)) AS BIGINT) AS duplicate_rows
FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_installments' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE payment_installments IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS unparsable_count,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)) AS BIGINT) AS duplicate_rows
FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_value' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE payment_value IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS unparsable_count,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)) AS BIGINT) AS duplicate_rows
FROM order_payments
UNION ALL
SELECT 'order_updates' AS table_name, 'update_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE update_id IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS unparsable_count,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_updates)) AS BIGINT) AS duplicate_rows
FROM order_updates
UNION ALL
SELECT 'order_updates' AS table_name, 'order_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS unparsable_count,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_updates)) AS BIGINT) AS duplicate_rows
FROM order_updates
UNION ALL
SELECT 'order_updates' AS table_name, 'order_status' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE order_status IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS unparsable_count,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_updates)) AS BIGINT) AS duplicate_rows
FROM order_updates
UNION ALL
SELECT 'order_updates' AS table_name, 'order_delivered_customer_date' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE order_delivered_customer_date IS NOT NULL AND (CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END) IS NULL) AS BIGINT) AS unparsable_count,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_updates)) AS BIGINT) AS duplicate_rows
FROM order_updates
UNION ALL
SELECT 'order_updates' AS table_name, 'updated_at' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE updated_at IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS unparsable_count,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_updates)) AS BIGINT) AS duplicate_rows
FROM order_updates
UNION ALL
SELECT 'order_updates' AS table_name, 'received_at' AS column_name, CAST(count(*) AS BIGINT) AS row_count,
  CAST(count(*) FILTER (WHERE received_at IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS unparsable_count,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_updates)) AS BIGINT) AS duplicate_rows
FROM order_updates
