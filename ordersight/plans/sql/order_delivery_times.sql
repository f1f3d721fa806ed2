-- Whole hours / days between an order's milestones, rounded down.
WITH po AS (
  SELECT DISTINCT order_id, customer_id, order_status,
    CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS pu,
    CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') END AS ap,
    CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') END AS ca,
    CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS de,
    CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS es
  FROM shop_orders)
SELECT order_id,
  CAST(floor(date_diff('microsecond', pu, ap) / 3600000000.0) AS BIGINT) AS approval_hours,
  CAST(floor(date_diff('microsecond', ap, ca) / 86400000000.0) AS BIGINT) AS carrier_days,
  CAST(floor(date_diff('microsecond', pu, de) / 86400000000.0) AS BIGINT) AS delivery_days,
  CAST(floor(date_diff('microsecond', es, de) / 86400000000.0) AS BIGINT) AS days_past_estimate
FROM po
