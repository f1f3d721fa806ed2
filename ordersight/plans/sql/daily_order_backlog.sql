-- Orders purchased, delivered and open per region and day.
WITH po AS (
  SELECT DISTINCT order_id, customer_id, order_status,
    CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS pu,
    CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS de
  FROM shop_orders),
o AS (
  SELECT region, pu, de FROM po
  JOIN (SELECT DISTINCT customer_id, customer_state AS region FROM shop_customers) c ON po.customer_id = c.customer_id
  WHERE pu IS NOT NULL AND region IS NOT NULL
    AND (de IS NOT NULL OR NOT coalesce(order_status IN ('delivered', 'canceled', 'unavailable'), false))),
m AS (
  SELECT region, CAST(pu AS DATE) AS day, 1 AS bought, 0 AS arrived FROM o
  UNION ALL SELECT region, CAST(de AS DATE), 0, 1 FROM o WHERE de IS NOT NULL),
d AS (SELECT region, day, sum(bought) AS purchased, sum(arrived) AS delivered FROM m GROUP BY 1, 2)
SELECT region, day, CAST(purchased AS BIGINT) AS purchased, CAST(delivered AS BIGINT) AS delivered,
  CAST(sum(purchased - delivered) OVER (PARTITION BY region ORDER BY day) AS BIGINT) AS open_orders
FROM d
