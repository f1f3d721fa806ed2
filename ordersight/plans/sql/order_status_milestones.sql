-- Per order in the feed: first approval, shipment and delivery, events and last status.
WITH ev AS (SELECT DISTINCT * FROM order_updates), lt AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, update_id DESC) AS rn FROM ev) WHERE rn = 1)
SELECT ev.order_id,
  min(ev.updated_at) FILTER (WHERE ev.order_status = 'approved') AS approved_at,
  min(ev.updated_at) FILTER (WHERE ev.order_status = 'shipped') AS shipped_at,
  min(ev.updated_at) FILTER (WHERE ev.order_status = 'delivered') AS delivered_at,
  CAST(count(*) AS BIGINT) AS events,
  any_value(lt.order_status) AS last_status
FROM ev JOIN lt ON ev.order_id = lt.order_id GROUP BY ev.order_id
