-- Periods in which an order kept one status, from its distinct events.
WITH ev AS (SELECT DISTINCT update_id, order_id, order_status, updated_at FROM order_updates),
c AS (
  SELECT *, order_status IS DISTINCT FROM lag(order_status) OVER w
            OR row_number() OVER w = 1 AS begins
  FROM ev WINDOW w AS (PARTITION BY order_id ORDER BY updated_at, update_id)),
p AS (SELECT *, sum(CAST(begins AS INT)) OVER (PARTITION BY order_id ORDER BY updated_at, update_id) AS period FROM c),
g AS (
  SELECT order_id, period, any_value(order_status) AS order_status, min(updated_at) AS valid_from,
    arg_min(update_id, (updated_at, update_id)) AS first_update_id, count(*) AS events
  FROM p GROUP BY 1, 2)
SELECT order_id, order_status, valid_from,
  lead(valid_from) OVER (PARTITION BY order_id ORDER BY period) AS valid_to,
  first_update_id, CAST(events AS BIGINT) AS events
FROM g
