-- One row per order row x matching customer row, with paid total, delivery days and flags.
WITH pt AS (SELECT order_id, sum(payment_value) AS paid FROM order_payments GROUP BY order_id),
f AS (
  SELECT o.order_id, o.customer_id, c.customer_unique_id, c.customer_state, o.order_status,
    CASE WHEN regexp_full_match(o.order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS pu,
    CASE WHEN regexp_full_match(o.order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(o.order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS de,
    CASE WHEN regexp_full_match(o.order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(o.order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS es,
    coalesce(pt.paid, 0) AS paid
  FROM shop_orders o LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
  LEFT JOIN pt ON pt.order_id = o.order_id)
SELECT order_id, customer_id, customer_unique_id, customer_state, order_status,
  pu AS order_purchase_timestamp, de AS order_delivered_customer_date, es AS order_estimated_delivery_date,
  CAST(paid AS DOUBLE) AS paid_total,
  CAST(floor(date_diff('microsecond', pu, de) / 86400000000.0) AS BIGINT) AS delivery_days,
  CASE WHEN de IS NOT NULL THEN 1 ELSE 0 END AS is_delivered,
  CASE WHEN de > es THEN 1 ELSE 0 END AS is_late,
  CASE WHEN de IS NULL AND NOT coalesce(order_status IN ('delivered', 'canceled', 'unavailable'), false) THEN 1 ELSE 0 END AS is_pending
FROM f
