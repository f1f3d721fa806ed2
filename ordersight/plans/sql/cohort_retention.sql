-- Persons of each first-purchase cohort active k months later.
WITH pt AS (SELECT order_id, sum(payment_value) AS paid FROM order_payments GROUP BY order_id),
f AS (
  SELECT o.order_id, c.customer_id, c.customer_unique_id, c.customer_state, o.order_status,
    CASE WHEN regexp_full_match(o.order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS pu,
    CASE WHEN regexp_full_match(o.order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(o.order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS de,
    CASE WHEN regexp_full_match(o.order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(o.order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS es,
    coalesce(pt.paid, 0) AS paid
  FROM shop_orders o LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
  LEFT JOIN pt ON pt.order_id = o.order_id),
k AS (SELECT DISTINCT customer_unique_id AS p, CAST(date_trunc('month', pu) AS DATE) AS m FROM f
      WHERE customer_unique_id IS NOT NULL AND pu IS NOT NULL),
fm AS (SELECT p, min(m) AS cohort FROM k GROUP BY p),
a AS (SELECT fm.cohort, CAST(date_diff('month', fm.cohort, k.m) AS INTEGER) AS months_since, count(*) AS active_persons
      FROM k JOIN fm USING (p) GROUP BY 1, 2),
s AS (SELECT cohort, count(*) AS cohort_size FROM fm GROUP BY cohort)
SELECT a.cohort, a.months_since, CAST(a.active_persons AS BIGINT) AS active_persons, CAST(s.cohort_size AS BIGINT) AS cohort_size,
  CAST(a.active_persons AS DOUBLE) / s.cohort_size * 100 AS retention
FROM a JOIN s USING (cohort)
