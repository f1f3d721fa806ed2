-- Rows the refresh job writes per table: the counts of the three derived tables.
SELECT 'raw_orders' AS table_name, CAST((SELECT count(*) FROM (WITH o AS (SELECT *, row_number() OVER () AS so FROM shop_orders),
c AS (SELECT *, row_number() OVER () AS sc FROM shop_customers),
l AS (SELECT *, row_number() OVER () AS sl FROM order_lines),
p AS (SELECT *, row_number() OVER () AS sp FROM order_payments),
j AS (
  SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
         o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date,
         c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state,
         l.order_item_id, l.product_id, l.seller_id, l.shipping_limit_date, l.price, l.freight_value,
         p.payment_sequential, p.payment_type, p.payment_installments, p.payment_value,
         row_number() OVER (PARTITION BY o.order_id, l.order_item_id, p.payment_sequential
                            ORDER BY so, sc, sl, sp) AS rn
  FROM o LEFT JOIN c ON o.customer_id = c.customer_id
         LEFT JOIN l ON o.order_id = l.order_id
         LEFT JOIN p ON o.order_id = p.order_id)
SELECT order_id, customer_id, order_status,
  CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS order_purchase_timestamp,
  CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') END AS order_approved_at,
  CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') END AS order_delivered_carrier_date,
  CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS order_delivered_customer_date,
  CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS order_estimated_delivery_date,
  customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
  order_item_id, product_id, seller_id,
  CASE WHEN regexp_full_match(shipping_limit_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') END AS shipping_limit_date,
  CAST(coalesce(price, 0) AS DECIMAL(18,2)) AS price,
  CAST(coalesce(freight_value, 0) AS DECIMAL(18,2)) AS freight_value,
  payment_sequential, payment_type, payment_installments,
  CAST(coalesce(payment_value, 0) AS DECIMAL(18,2)) AS payment_value
FROM j WHERE rn = 1)) AS BIGINT) AS row_count
UNION ALL
SELECT 'sales_summary', CAST((SELECT count(*) FROM (WITH o AS (SELECT *, row_number() OVER () AS so FROM shop_orders),
pt AS (SELECT order_id, sum(payment_value) AS paid FROM order_payments GROUP BY order_id),
f AS (
  SELECT o.so, o.order_id, c.customer_id, c.customer_unique_id, c.customer_state,
    CASE WHEN regexp_full_match(o.order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS pu,
    coalesce(pt.paid, 0) AS paid
  FROM o JOIN shop_customers c ON o.customer_id = c.customer_id
  LEFT JOIN pt ON pt.order_id = o.order_id
  WHERE c.customer_unique_id IS NOT NULL)
SELECT customer_unique_id,
  arg_min(customer_id, so) FILTER (WHERE customer_id IS NOT NULL) AS customer_id,
  arg_min(customer_state, so) FILTER (WHERE customer_state IS NOT NULL) AS region,
  CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
  CAST(sum(paid) AS DOUBLE) AS total_sales,
  CAST(sum(paid) AS DOUBLE) / count(DISTINCT order_id) AS avg_order_value,
  max(pu) AS last_order_date
FROM f GROUP BY customer_unique_id)) AS BIGINT)
UNION ALL
SELECT 'delivery_performance', CAST((SELECT count(*) FROM (WITH f AS (
  SELECT o.order_id, c.customer_state AS region, o.order_status,
    CASE WHEN regexp_full_match(o.order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS pu,
    CASE WHEN regexp_full_match(o.order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(o.order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS de,
    CASE WHEN regexp_full_match(o.order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(o.order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS es
  FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
  WHERE c.customer_state IS NOT NULL),
g AS (
  SELECT region, count(DISTINCT order_id) AS total_orders,
    sum(CASE WHEN de IS NOT NULL THEN 1 ELSE 0 END) AS delivered_count,
    sum(CASE WHEN de IS NULL AND NOT coalesce(order_status IN ('delivered', 'canceled', 'unavailable'), false) THEN 1 ELSE 0 END) AS pending_count,
    sum(CASE WHEN de > es THEN 1 ELSE 0 END) AS total_late,
    sum(floor(date_diff('microsecond', pu, de) / 86400000000.0)) AS days_sum,
    count(de - pu) AS days_count
  FROM f GROUP BY region)
SELECT region, CAST(total_orders AS BIGINT) AS total_orders, CAST(delivered_count AS BIGINT) AS delivered_count,
  CAST(pending_count AS BIGINT) AS pending_count,
  CASE WHEN days_count > 0 THEN CAST(days_sum AS DOUBLE) / days_count END AS avg_delivery_days,
  CAST(total_late AS BIGINT) AS total_late,
  CASE WHEN delivered_count = 0 THEN 0.0 ELSE CAST(total_late AS DOUBLE) / delivered_count * 100 END AS percent_late,
  CASE WHEN total_orders = 0 THEN 0.0 ELSE CAST(pending_count AS DOUBLE) / total_orders * 100 END AS percent_pending
FROM g)) AS BIGINT)
