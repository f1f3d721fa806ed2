-- Per region: the shortest promise that under 10 percent of earlier deliveries break, tried on later orders.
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
o AS (SELECT *, date_trunc('day', pu) AS d0, pu < TIMESTAMP '2023-07-01' AS earlier FROM po WHERE pu IS NOT NULL AND es IS NOT NULL),
tries AS (SELECT region, d FROM (SELECT DISTINCT region FROM o WHERE earlier), range(0, 1500) r(d)),
kept AS (
  SELECT region, min(d) AS promise_days FROM (
    SELECT region, d FROM tries JOIN (SELECT region, d0, de FROM o WHERE earlier) USING (region)
    GROUP BY region, d HAVING count(*) FILTER (WHERE de > d0 + to_days(CAST(d AS INTEGER))) * 10 < count(*)) GROUP BY region)
SELECT region, CAST(promise_days AS INTEGER) AS promise_days, count(o.order_id) AS test_orders,
  100.0::DOUBLE * count(*) FILTER (WHERE de > d0 + to_days(CAST(promise_days AS INTEGER))) / nullif(count(o.order_id), 0) AS promise_late_rate,
  100.0::DOUBLE * count(*) FILTER (WHERE de > es) / nullif(count(o.order_id), 0) AS estimate_late_rate,
  avg(date_diff('day', d0, es)) AS mean_estimate_days
FROM kept LEFT JOIN (SELECT * FROM o WHERE NOT earlier) o USING (region) GROUP BY region, promise_days
