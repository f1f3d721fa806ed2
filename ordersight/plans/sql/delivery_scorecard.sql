-- Rounded delivery performance with bands, most delivered first.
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
  FROM f WHERE customer_state IS NOT NULL GROUP BY customer_state),
r AS (
  SELECT customer_state AS region, CAST(delivered_count AS BIGINT) AS delivered_count, CAST(pending_count AS BIGINT) AS pending_count,
    (CASE WHEN (days_count) <> 0 THEN sign((days_sum) * (days_count)) * floor((2 * abs(days_sum) * 10 + abs(days_count)) / (2.0 * abs(days_count))) / 10.0 END) AS avg_delivery_days,
    CASE WHEN delivered_count = 0 THEN 0.0 ELSE (CASE WHEN (delivered_count) <> 0 THEN sign((total_late * 100) * (delivered_count)) * floor((2 * abs(total_late * 100) * 100 + abs(delivered_count)) / (2.0 * abs(delivered_count))) / 100.0 END) END AS percent_late,
    CASE WHEN total_orders = 0 THEN 0.0 ELSE (CASE WHEN (total_orders) <> 0 THEN sign((pending_count * 100) * (total_orders)) * floor((2 * abs(pending_count * 100) * 100 + abs(total_orders)) / (2.0 * abs(total_orders))) / 100.0 END) END AS percent_pending
  FROM g)
SELECT CAST(row_number() OVER (ORDER BY delivered_count DESC, region) AS INTEGER) AS position, region, delivered_count, pending_count,
  CAST(avg_delivery_days AS DOUBLE) AS avg_delivery_days, CAST(percent_late AS DOUBLE) AS percent_late, CAST(percent_pending AS DOUBLE) AS percent_pending,
  CASE WHEN percent_late >= 20 THEN 'red' WHEN percent_late >= 10 THEN 'yellow' WHEN percent_late IS NOT NULL THEN 'green' END AS late_band,
  CASE WHEN percent_pending >= 5 THEN 'red' WHEN percent_pending >= 2 THEN 'yellow' WHEN percent_pending IS NOT NULL THEN 'green' END AS pending_band
FROM r
