-- Per region: late deliveries by whether the seller handed the order over in time.
WITH po AS (
  SELECT order_id, region, pu, ca, de, es FROM (
    SELECT DISTINCT order_id, customer_id,
      CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS pu,
      CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') END AS ca,
      CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS de,
      CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS es
    FROM shop_orders)
  JOIN (SELECT DISTINCT customer_id, customer_state AS region FROM shop_customers) USING (customer_id)
  WHERE region IS NOT NULL AND de IS NOT NULL),
dl AS (
  SELECT order_id, max(CASE WHEN regexp_full_match(shipping_limit_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') END) AS lim FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY sl) AS rn
    FROM (SELECT *, row_number() OVER () AS sl FROM order_lines)) WHERE rn = 1 GROUP BY order_id),
g AS (
  SELECT region, CASE WHEN ca > lim THEN 'late' WHEN ca <= lim THEN 'in_time' ELSE 'unknown' END AS handover,
    count(*) AS orders, count(*) FILTER (WHERE de > es) AS late_orders,
    avg(date_diff('second', es, de) / 86400.0::DOUBLE) FILTER (WHERE de > es) AS mean_days_late
  FROM po LEFT JOIN dl USING (order_id) WHERE es IS NOT NULL GROUP BY ALL)
SELECT region, handover, orders, late_orders, 100.0::DOUBLE * late_orders / orders AS late_rate,
  coalesce(100.0::DOUBLE * late_orders / nullif(sum(late_orders) OVER (PARTITION BY region), 0), 0) AS share_of_late, mean_days_late
FROM g
