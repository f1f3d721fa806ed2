-- Per order: line and payment rows, distinct numbers and its raw_orders rows.
WITH o AS (SELECT DISTINCT order_id FROM shop_orders),
l AS (SELECT order_id, count(*) AS line_rows, count(DISTINCT order_item_id) AS item_ids FROM order_lines GROUP BY order_id),
p AS (SELECT order_id, count(*) AS payment_rows, count(DISTINCT payment_sequential) AS payment_ids FROM order_payments GROUP BY order_id)
SELECT o.order_id, CAST(coalesce(line_rows, 0) AS BIGINT) AS line_rows, CAST(coalesce(payment_rows, 0) AS BIGINT) AS payment_rows,
  CAST(coalesce(item_ids, 0) AS BIGINT) AS item_ids, CAST(coalesce(payment_ids, 0) AS BIGINT) AS payment_ids,
  CAST(greatest(coalesce(item_ids, 0), 1) * greatest(coalesce(payment_ids, 0), 1) AS BIGINT) AS raw_rows
FROM o LEFT JOIN l USING (order_id) LEFT JOIN p USING (order_id)
