-- Distinct UTC days within one day of any refund time.
WITH t AS (SELECT DISTINCT (refund_time AT TIME ZONE 'UTC')::DATE AS d FROM refunds WHERE refund_time IS NOT NULL)
SELECT DISTINCT strftime(unnest(generate_series(d - INTERVAL 1 DAY, d + INTERVAL 1 DAY, INTERVAL 1 DAY)), '%Y%m%d') AS day_key
FROM t
ORDER BY 1
