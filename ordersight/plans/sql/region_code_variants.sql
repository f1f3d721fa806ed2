-- Region codes that differ from another only by case or surrounding white space.
WITH v AS (
  SELECT upper(regexp_replace(customer_state, '^\s+|\s+$', '', 'g')) AS normalized, customer_state AS variant, count(*) AS customers
  FROM shop_customers WHERE customer_state IS NOT NULL GROUP BY 1, 2)
SELECT normalized, variant, CAST(customers AS BIGINT) AS customers FROM v
WHERE normalized IN (SELECT normalized FROM v GROUP BY normalized HAVING count(*) >= 2)
