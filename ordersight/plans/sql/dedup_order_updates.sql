-- Each feed event once.
SELECT DISTINCT update_id, order_id, order_status, order_delivered_customer_date, updated_at, received_at FROM order_updates
