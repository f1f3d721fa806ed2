-- Snapshot orders with each order's latest feed event applied.
WITH ev AS (SELECT DISTINCT * FROM order_updates), lt AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, update_id DESC) AS rn FROM ev) WHERE rn = 1), po AS (
  SELECT DISTINCT order_id, customer_id, order_status,
    CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS order_purchase_timestamp,
    CASE WHEN regexp_full_match(order_approved_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') END AS order_approved_at,
    CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') END AS order_delivered_carrier_date,
    CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS order_delivered_customer_date,
    CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS order_estimated_delivery_date
  FROM shop_orders), cur AS (
  SELECT po.order_id, po.customer_id,
    CASE WHEN lt.update_id IS NOT NULL THEN lt.order_status ELSE po.order_status END AS order_status,
    po.order_purchase_timestamp, po.order_approved_at, po.order_delivered_carrier_date,
    coalesce(CASE WHEN lt.update_id IS NOT NULL THEN CASE WHEN regexp_full_match(lt.order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(lt.order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END END, po.order_delivered_customer_date) AS order_delivered_customer_date,
    po.order_estimated_delivery_date, lt.update_id AS last_update_id,
    lt.updated_at AS last_event_at
  FROM po LEFT JOIN lt ON po.order_id = lt.order_id)
SELECT * EXCLUDE (last_event_at) FROM cur
