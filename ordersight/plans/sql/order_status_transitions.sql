-- Status pairs between consecutive events of each order.
WITH ev AS (SELECT DISTINCT * FROM order_updates),
p AS (SELECT lag(order_status) OVER (PARTITION BY order_id ORDER BY updated_at, update_id) AS from_status,
        order_status AS to_status FROM ev)
SELECT from_status, to_status, CAST(count(*) AS BIGINT) AS transitions FROM p GROUP BY 1, 2
