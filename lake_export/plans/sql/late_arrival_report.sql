-- Per day key: rows, rows landing after their UTC event day, and the largest lag.
WITH l AS (SELECT created_at_date,
                  datediff('day', (updated_at AT TIME ZONE 'UTC')::DATE,
                           strptime(created_at_date::VARCHAR, '%Y%m%d')::DATE) AS lag
           FROM payments)
SELECT created_at_date::VARCHAR AS day_key, count(*) AS rows, count(*) FILTER (WHERE lag >= 1) AS late_rows,
       max(lag)::INT AS max_lag_days
FROM l GROUP BY 1
