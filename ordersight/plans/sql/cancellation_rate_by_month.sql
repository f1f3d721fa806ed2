-- Canceled or unavailable share of orders per purchase month.
WITH po AS (
  SELECT DISTINCT order_id, customer_id, order_status,
    CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS pu,
    CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') END AS ap,
    CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') END AS ca,
    CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS de,
    CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS es
  FROM shop_orders)
SELECT CAST(date_trunc('month', pu) AS DATE) AS month, CAST(count(*) AS BIGINT) AS orders,
  CAST(count(*) FILTER (WHERE order_status = 'canceled') AS BIGINT) AS canceled,
  CAST(count(*) FILTER (WHERE order_status = 'unavailable') AS BIGINT) AS unavailable,
  CAST(count(*) FILTER (WHERE order_status IN ('canceled', 'unavailable')) AS DOUBLE) / count(*) * 100 AS cancel_rate
FROM po WHERE pu IS NOT NULL GROUP BY 1
