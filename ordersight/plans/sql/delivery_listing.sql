-- Delivery performance rows, all columns, unrounded.
WITH pt AS (SELECT order_id, sum(payment_value) AS paid FROM order_payments GROUP BY order_id),
f AS (
  SELECT o.order_id, c.customer_id, c.customer_unique_id, c.customer_state, o.order_status,
    CASE WHEN regexp_full_match(o.order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS pu,
    CASE WHEN regexp_full_match(o.order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(o.order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS de,
    CASE WHEN regexp_full_match(o.order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(o.order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS es,
    coalesce(pt.paid, 0) AS paid
  FROM shop_orders o LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
  LEFT JOIN pt ON pt.order_id = o.order_id),
g AS (
  SELECT customer_state, count(DISTINCT order_id) AS total_orders,
    sum(CASE WHEN de IS NOT NULL THEN 1 ELSE 0 END) AS delivered_count,
    sum(CASE WHEN de IS NULL AND NOT coalesce(order_status IN ('delivered', 'canceled', 'unavailable'), false) THEN 1 ELSE 0 END) AS pending_count,
    sum(CASE WHEN de > es THEN 1 ELSE 0 END) AS total_late,
    sum(floor(date_diff('microsecond', pu, de) / 86400000000.0)) AS days_sum,
    count(de - pu) AS days_count
  FROM f WHERE customer_state IS NOT NULL GROUP BY customer_state)
SELECT customer_state AS region, CAST(total_orders AS BIGINT) AS total_orders, CAST(delivered_count AS BIGINT) AS delivered_count,
  CAST(pending_count AS BIGINT) AS pending_count,
  CASE WHEN days_count > 0 THEN CAST(days_sum AS DOUBLE) / days_count END AS avg_delivery_days,
  CAST(total_late AS BIGINT) AS total_late,
  CASE WHEN delivered_count = 0 THEN 0.0 ELSE CAST(total_late AS DOUBLE) / delivered_count * 100 END AS percent_late,
  CASE WHEN total_orders = 0 THEN 0.0 ELSE CAST(pending_count AS DOUBLE) / total_orders * 100 END AS percent_pending
FROM g
