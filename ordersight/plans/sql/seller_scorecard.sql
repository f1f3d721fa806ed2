-- Per seller: items, orders, revenue, freight share, late share and mean days past estimate.
WITH dl AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY sl) AS rn
    FROM (SELECT *, row_number() OVER () AS sl FROM order_lines)) WHERE rn = 1),
po AS (
  SELECT DISTINCT order_id,
    date_diff('microsecond', CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END, CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END) AS past_us
  FROM shop_orders),
j AS (SELECT dl.seller_id, dl.order_id, dl.price, dl.freight_value, po.past_us FROM dl JOIN po USING (order_id)),
so AS (SELECT seller_id, order_id, count(*) AS items, sum(price) AS revenue, sum(coalesce(freight_value, 0)) AS freight,
         any_value(past_us) AS past_us FROM j GROUP BY 1, 2),
s AS (SELECT seller_id, sum(items) AS items, count(*) AS orders, sum(revenue) AS revenue, sum(freight) AS freight,
        count(past_us) AS timed_orders, count(*) FILTER (WHERE past_us > 0) AS late_orders, sum(past_us) AS past_sum
      FROM so GROUP BY seller_id)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, seller_id) AS BIGINT) AS position, seller_id,
  CAST(items AS BIGINT) AS items, CAST(orders AS BIGINT) AS orders,
  CAST(revenue AS DECIMAL(18,2)) AS revenue, CAST(freight AS DECIMAL(18,2)) AS freight,
  CASE WHEN revenue + freight = 0 THEN 0.0 ELSE CAST(freight AS DOUBLE) / CAST(revenue + freight AS DOUBLE) * 100 END AS freight_share,
  CAST(timed_orders AS BIGINT) AS timed_orders, CAST(late_orders AS BIGINT) AS late_orders,
  CASE WHEN timed_orders = 0 THEN 0.0 ELSE CAST(late_orders AS DOUBLE) / timed_orders * 100 END AS late_rate,
  CASE WHEN timed_orders > 0 THEN CAST(past_sum AS DOUBLE) / 1000000 / timed_orders / 86400 END AS mean_days_past_estimate
FROM s
