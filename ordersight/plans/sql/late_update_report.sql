-- Per UTC day: events, late arrivals (over one hour), worst and mean lag.
WITH ev AS (SELECT DISTINCT * FROM order_updates),
l AS (SELECT CAST(floor(epoch_us(updated_at) / 86400000000.0) AS INTEGER) AS d,
        epoch_us(received_at) - epoch_us(updated_at) AS lag_us FROM ev)
SELECT CAST(DATE '1970-01-01' + d AS DATE) AS day, CAST(count(*) AS BIGINT) AS events,
  CAST(count(*) FILTER (WHERE lag_us > 3600000000) AS BIGINT) AS late_events,
  CAST(floor(max(lag_us) / 1000000.0) AS BIGINT) AS max_lag_seconds,
  CAST(sum(lag_us) AS DOUBLE) / count(*) / 1e6 AS mean_lag_seconds
FROM l GROUP BY d
