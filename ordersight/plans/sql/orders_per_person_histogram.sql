-- Persons and revenue per number of orders.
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
  FROM f GROUP BY customer_unique_id)
SELECT total_orders, CAST(count(*) AS BIGINT) AS persons, CAST(sum(sales_exact) AS DOUBLE) AS total_sales FROM ss GROUP BY total_orders
