-- Payments by type: rows, orders, amount, mean instalments and share of amount.
WITH t AS (
  SELECT payment_type, count(*) AS payments, count(DISTINCT order_id) AS orders,
    coalesce(sum(payment_value), 0) AS total_value, avg(payment_installments) AS avg_installments
  FROM order_payments GROUP BY payment_type)
SELECT payment_type, CAST(payments AS BIGINT) AS payments, CAST(orders AS BIGINT) AS orders,
  CAST(total_value AS DECIMAL(18,2)) AS total_value, CAST(avg_installments AS DOUBLE) AS avg_installments,
  CASE WHEN sum(total_value) OVER () = 0 THEN 0.0 ELSE CAST(total_value AS DOUBLE) / CAST(sum(total_value) OVER () AS DOUBLE) * 100 END AS share
FROM t
