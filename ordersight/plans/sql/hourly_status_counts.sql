-- Events per UTC hour of updated_at and status.
WITH ev AS (SELECT DISTINCT * FROM order_updates),
h AS (SELECT CAST(floor(epoch_us(updated_at) / 3600000000.0) AS BIGINT) AS hr, order_status FROM ev)
SELECT make_timestamp(hr * 3600000000) AS window_start, make_timestamp((hr + 1) * 3600000000) AS window_end,
  order_status, CAST(count(*) AS BIGINT) AS events
FROM h GROUP BY hr, order_status
