-- Delivery against the promised date per region, in exact days.
WITH po AS (
  SELECT DISTINCT order_id, customer_id, order_status,
    CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS pu,
    CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') END AS ap,
    CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') END AS ca,
    CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS de,
    CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS es
  FROM shop_orders), cr AS (SELECT DISTINCT customer_id, customer_state AS region FROM shop_customers),
d AS (SELECT cr.region, date_diff('microsecond', es, de) AS us, de, es
      FROM po JOIN cr ON po.customer_id = cr.customer_id
      WHERE cr.region IS NOT NULL AND de IS NOT NULL AND es IS NOT NULL)
SELECT region, CAST(count(*) AS BIGINT) AS delivered_orders,
  CAST(sum(us) AS DOUBLE) / 1000000 / count(*) / 86400 AS mean_days_vs_estimate,
  CAST(count(*) FILTER (WHERE de > es) AS BIGINT) AS late_orders,
  CAST(max(us) AS DOUBLE) / 1000000 / 86400 AS max_days_late
FROM d GROUP BY region
