-- Delivery performance per region over the current order rows.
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
  FROM po LEFT JOIN lt ON po.order_id = lt.order_id),
f AS (SELECT cur.order_id, c.customer_state, cur.order_status, cur.order_purchase_timestamp AS pu,
        cur.order_delivered_customer_date AS de, cur.order_estimated_delivery_date AS es
      FROM cur JOIN shop_customers c ON cur.customer_id = c.customer_id WHERE c.customer_state IS NOT NULL),
g AS (
  SELECT customer_state AS region, count(DISTINCT order_id) AS total_orders,
    sum(CASE WHEN de IS NOT NULL THEN 1 ELSE 0 END) AS delivered_count,
    sum(CASE WHEN de IS NULL AND NOT coalesce(order_status IN ('delivered', 'canceled', 'unavailable'), false) THEN 1 ELSE 0 END) AS pending_count,
    sum(CASE WHEN de > es THEN 1 ELSE 0 END) AS total_late,
    sum(floor(date_diff('microsecond', pu, de) / 86400000000.0)) AS days_sum,
    count(de - pu) AS days_count
  FROM f GROUP BY 1)
SELECT region, CAST(total_orders AS BIGINT) AS total_orders, CAST(delivered_count AS BIGINT) AS delivered_count,
  CAST(pending_count AS BIGINT) AS pending_count,
  CASE WHEN days_count > 0 THEN CAST(days_sum AS DOUBLE) / days_count END AS avg_delivery_days,
  CAST(total_late AS BIGINT) AS total_late,
  CASE WHEN delivered_count = 0 THEN 0.0 ELSE CAST(total_late AS DOUBLE) / delivered_count * 100 END AS percent_late,
  CASE WHEN total_orders = 0 THEN 0.0 ELSE CAST(pending_count AS DOUBLE) / total_orders * 100 END AS percent_pending
FROM g
