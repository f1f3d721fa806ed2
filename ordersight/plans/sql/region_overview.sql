-- Buyers and revenue by person's first region next to delivery counts by order's region.
WITH o AS (SELECT *, row_number() OVER () AS so FROM shop_orders),
pt AS (SELECT order_id, sum(payment_value) AS paid FROM order_payments GROUP BY order_id),
f AS (
  SELECT o.so, o.order_id, c.customer_id, c.customer_unique_id, c.customer_state,
    CASE WHEN regexp_full_match(o.order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS pu,
    coalesce(pt.paid, 0) AS paid
  FROM o JOIN shop_customers c ON o.customer_id = c.customer_id
  LEFT JOIN pt ON pt.order_id = o.order_id),
ss AS (
  SELECT customer_unique_id,
    arg_min(customer_id, so) FILTER (WHERE customer_id IS NOT NULL) AS customer_id,
    arg_min(customer_state, so) FILTER (WHERE customer_state IS NOT NULL) AS region,
    CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
    sum(paid) AS sales_exact,
    CAST(sum(paid) AS DOUBLE) AS total_sales,
    CAST(sum(paid) AS DOUBLE) / count(DISTINCT order_id) AS avg_order_value,
    max(pu) AS last_order_date
  FROM f GROUP BY customer_unique_id),
b AS (SELECT region, count(*) AS persons, CAST(sum(sales_exact) AS DOUBLE) AS total_sales FROM ss WHERE region IS NOT NULL GROUP BY region),
df AS (
  SELECT o.order_id, c.customer_state, o.order_status,
    CASE WHEN regexp_full_match(o.order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(o.order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS pu,
    CASE WHEN regexp_full_match(o.order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(o.order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS de,
    CASE WHEN regexp_full_match(o.order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(o.order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS es
  FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id WHERE c.customer_state IS NOT NULL),
d AS (SELECT customer_state AS region, count(DISTINCT order_id) AS total_orders,
        sum(CASE WHEN de IS NOT NULL THEN 1 ELSE 0 END) AS delivered_count,
        sum(CASE WHEN de > es THEN 1 ELSE 0 END) AS total_late FROM df GROUP BY 1)
SELECT coalesce(b.region, d.region) AS region, CAST(coalesce(b.persons, 0) AS BIGINT) AS persons, b.total_sales,
  CAST(d.total_orders AS BIGINT) AS total_orders, CAST(d.delivered_count AS BIGINT) AS delivered_count,
  CASE WHEN d.region IS NULL THEN NULL WHEN d.delivered_count = 0 THEN 0.0 ELSE CAST(d.total_late AS DOUBLE) / d.delivered_count * 100 END AS percent_late
FROM b FULL OUTER JOIN d ON b.region = d.region
