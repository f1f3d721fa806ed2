-- Bad rows of the exports per table, key and reason.
WITH marked AS (
  SELECT 'shop_orders' AS table_name, order_id AS id, CAST(NULL AS INTEGER) AS item_number,
    row_number() OVER (PARTITION BY order_id ORDER BY so) > 1 AS repeated_key, false AS unknown_order, (order_purchase_timestamp IS NOT NULL AND CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END IS NULL) OR (order_approved_at IS NOT NULL AND CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') END IS NULL) OR (order_delivered_carrier_date IS NOT NULL AND CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') END IS NULL) OR (order_delivered_customer_date IS NOT NULL AND CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END IS NULL) OR (order_estimated_delivery_date IS NOT NULL AND CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END IS NULL) AS bad_time
  FROM (SELECT *, row_number() OVER () AS so FROM shop_orders)
  UNION ALL SELECT 'shop_customers' AS table_name, customer_id AS id, CAST(NULL AS INTEGER) AS item_number,
    row_number() OVER (PARTITION BY customer_id ORDER BY so) > 1 AS repeated_key, false AS unknown_order, false AS bad_time
  FROM (SELECT *, row_number() OVER () AS so FROM shop_customers)
  UNION ALL SELECT 'order_lines' AS table_name, order_id AS id, CAST(order_item_id AS INTEGER) AS item_number,
    row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY so) > 1 AS repeated_key, order_id NOT IN (SELECT order_id FROM shop_orders) AS unknown_order, (shipping_limit_date IS NOT NULL AND CASE WHEN regexp_full_match(shipping_limit_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') END IS NULL) AS bad_time
  FROM (SELECT *, row_number() OVER () AS so FROM order_lines)
  UNION ALL SELECT 'order_payments' AS table_name, order_id AS id, CAST(payment_sequential AS INTEGER) AS item_number,
    row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY so) > 1 AS repeated_key, order_id NOT IN (SELECT order_id FROM shop_orders) AS unknown_order, false AS bad_time
  FROM (SELECT *, row_number() OVER () AS so FROM order_payments))
SELECT table_name, id, item_number, reason, count(*) AS rows FROM (
  SELECT table_name, id, item_number, 'repeated_key' AS reason FROM marked WHERE repeated_key
  UNION ALL SELECT table_name, id, item_number, 'unknown_order' FROM marked WHERE unknown_order
  UNION ALL SELECT table_name, id, item_number, 'bad_time' FROM marked WHERE bad_time) GROUP BY ALL
