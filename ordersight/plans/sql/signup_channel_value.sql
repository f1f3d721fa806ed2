-- Persons, buyers and their spending per sign-up channel; NULL: buyers who never signed up.
WITH pt AS (SELECT order_id, sum(payment_value) AS paid FROM order_payments GROUP BY order_id),
b AS (
  SELECT c.customer_unique_id AS person, count(DISTINCT o.order_id) AS n, sum(coalesce(pt.paid, 0)) AS sales
  FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
  LEFT JOIN pt ON pt.order_id = o.order_id GROUP BY 1),
s AS (
  SELECT DISTINCT customer_unique_id AS person,
    CASE WHEN coalesce(trim(signup_channel), '') = '' THEN 'unknown' ELSE lower(trim(signup_channel)) END AS signup_channel
  FROM shop_signups)
SELECT signup_channel, CAST(count(*) AS BIGINT) AS persons, CAST(count(n) AS BIGINT) AS buyers,
  CAST(coalesce(sum(n), 0) AS BIGINT) AS orders, CAST(coalesce(sum(sales), 0) AS DOUBLE) AS total_sales,
  CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeat_buyers,
  CASE WHEN count(n) = 0 THEN 0.0::DOUBLE ELSE 100.0::DOUBLE * count(*) FILTER (WHERE n >= 2) / count(n) END AS repeat_share
FROM s FULL JOIN b ON s.person = b.person GROUP BY 1
