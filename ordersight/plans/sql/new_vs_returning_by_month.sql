-- First-time and returning persons and orders per purchase month.
WITH pt AS (SELECT order_id, sum(payment_value) AS paid FROM order_payments GROUP BY order_id),
f AS (
  SELECT o.order_id, c.customer_id, c.customer_unique_id, c.customer_state, o.order_status,
    CASE WHEN regexp_full_match(o.order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS pu,
    CASE WHEN regexp_full_match(o.order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(o.order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS de,
    CASE WHEN regexp_full_match(o.order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(o.order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS es,
    coalesce(pt.paid, 0) AS paid
  FROM shop_orders o LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
  LEFT JOIN pt ON pt.order_id = o.order_id),
k AS (SELECT customer_unique_id AS p, CAST(date_trunc('month', pu) AS DATE) AS m, order_id FROM f
      WHERE customer_unique_id IS NOT NULL AND pu IS NOT NULL),
fm AS (SELECT p, min(m) AS first_m FROM k GROUP BY p)
SELECT k.m AS month,
  CAST(count(DISTINCT k.p) FILTER (WHERE k.m = fm.first_m) AS BIGINT) AS new_persons,
  CAST(count(DISTINCT k.p) FILTER (WHERE k.m > fm.first_m) AS BIGINT) AS returning_persons,
  CAST(count(DISTINCT k.order_id) AS BIGINT) AS orders
FROM k JOIN fm USING (p) GROUP BY k.m
