-- Days on which a region's late share over 30 days changed its band.
WITH po AS (
  SELECT order_id, region, pu, ca, de, es FROM (
    SELECT DISTINCT order_id, customer_id,
      CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS pu,
      CASE WHEN regexp_full_match(order_delivered_carrier_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') END AS ca,
      CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS de,
      CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS es
    FROM shop_orders)
  JOIN (SELECT DISTINCT customer_id, customer_state AS region FROM shop_customers) USING (customer_id)
  WHERE region IS NOT NULL AND de IS NOT NULL),
days AS (SELECT DISTINCT region, CAST(de AS DATE) AS day FROM po),
judged AS (
  SELECT days.region, day, count(*) AS delivered, count(*) FILTER (WHERE de > es) AS late
  FROM days JOIN po ON po.region = days.region AND CAST(de AS DATE) BETWEEN day - 29 AND day GROUP BY ALL),
rounded AS (SELECT *, ((late * 20000 + delivered) // (2 * delivered)) / 100.0::DOUBLE AS percent_late FROM judged),
banded AS (SELECT *, CASE WHEN percent_late >= 20 THEN 'red' WHEN percent_late >= 10 THEN 'yellow' ELSE 'green' END AS band FROM rounded),
steps AS (SELECT *, lag(band) OVER (PARTITION BY region ORDER BY day) AS previous_band FROM banded)
SELECT region, day, previous_band, band, delivered, late, percent_late FROM steps WHERE band IS DISTINCT FROM previous_band
