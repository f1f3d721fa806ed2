-- Top 20 persons by total paid, formatted for display.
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
t AS (SELECT *, row_number() OVER (ORDER BY total_sales DESC, customer_unique_id) AS position
      FROM ss ORDER BY total_sales DESC, customer_unique_id LIMIT 20),
v AS (SELECT *, CAST(sales_exact * 100 AS BIGINT) AS cents,
        CAST((CASE WHEN (total_orders) <> 0 THEN sign((CAST(sales_exact * 100 AS BIGINT)) * (total_orders)) * floor((2 * abs(CAST(sales_exact * 100 AS BIGINT)) * 1 + abs(total_orders)) / (2.0 * abs(total_orders))) / 1.0 END) AS BIGINT) AS avg_cents FROM t)
SELECT CAST(position AS INTEGER) AS position,
  substr(customer_unique_id, 1, 12) || '...' AS customer,
  coalesce(nullif(region, ''), 'N/A') AS region,
  total_orders,
  (CASE WHEN cents < 0 THEN '-' ELSE '' END) || '$' || format('{:,.2f}', abs(cents) / 100.0) AS total_sales,
  (CASE WHEN avg_cents < 0 THEN '-' ELSE '' END) || '$' || format('{:,.2f}', abs(avg_cents) / 100.0) AS avg_order_value,
  coalesce(CAST(month(last_order_date) AS VARCHAR) || '/' || CAST(day(last_order_date) AS VARCHAR) || '/' || CAST(year(last_order_date) AS VARCHAR), 'N/A') AS last_order_date
FROM v
