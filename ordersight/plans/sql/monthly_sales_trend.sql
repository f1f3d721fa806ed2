-- Payments per purchase month over the denormalised table (one repeat per item number).
WITH o AS (SELECT *, row_number() OVER () AS so FROM shop_orders),
c AS (SELECT *, row_number() OVER () AS sc FROM shop_customers),
l AS (SELECT *, row_number() OVER () AS sl FROM order_lines),
p AS (SELECT *, row_number() OVER () AS sp FROM order_payments),
j AS (
  SELECT o.order_purchase_timestamp, p.payment_value,
         row_number() OVER (PARTITION BY o.order_id, l.order_item_id, p.payment_sequential ORDER BY so, sc, sl, sp) AS rn
  FROM o LEFT JOIN c ON o.customer_id = c.customer_id
         LEFT JOIN l ON o.order_id = l.order_id
         LEFT JOIN p ON o.order_id = p.order_id),
r AS (SELECT CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS pu, coalesce(payment_value, 0) AS v FROM j WHERE rn = 1)
SELECT CAST(date_trunc('month', pu) AS DATE) AS time, CAST(sum(v) AS DOUBLE) AS total_sales
FROM r WHERE pu IS NOT NULL GROUP BY 1
