-- Paid sum, rows and NULL values per order id of the payments export.
SELECT order_id, CAST(coalesce(sum(payment_value), 0) AS DECIMAL(18,2)) AS payment_value,
  CAST(count(*) AS BIGINT) AS payment_rows, CAST(count(*) FILTER (WHERE payment_value IS NULL) AS BIGINT) AS null_values
FROM order_payments GROUP BY order_id
