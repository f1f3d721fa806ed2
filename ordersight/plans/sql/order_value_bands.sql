-- Orders and paid sum per money band of the order's paid amount.
WITH pt AS (SELECT order_id, sum(payment_value) AS paid FROM order_payments GROUP BY order_id),
o AS (SELECT DISTINCT order_id FROM shop_orders),
v AS (SELECT coalesce(pt.paid, 0) AS paid FROM o LEFT JOIN pt USING (order_id)),
b(band_low, band_high) AS (VALUES (0, 50), (50, 100), (100, 200), (200, 500), (500, 1000), (1000, NULL))
SELECT CAST(b.band_low AS DECIMAL(18,2)) AS band_low, CAST(b.band_high AS DECIMAL(18,2)) AS band_high,
  CAST(count(v.paid) AS BIGINT) AS orders, CAST(coalesce(sum(v.paid), 0) AS DECIMAL(18,2)) AS total_paid
FROM b LEFT JOIN v ON v.paid >= b.band_low AND (b.band_high IS NULL OR v.paid < b.band_high)
GROUP BY b.band_low, b.band_high
