-- Strict ISO text times of the payment log as UTC instant, day key and report date.
WITH p AS (
  SELECT payment_id, change_seq, created_at,
         CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})') THEN TRY_CAST(created_at AS TIMESTAMPTZ) END AS created_utc
  FROM payments)
SELECT payment_id, change_seq, created_at, created_utc,
       strftime(created_utc AT TIME ZONE 'UTC', '%Y%m%d') AS day_key,
       strftime(created_utc AT TIME ZONE 'UTC', '%Y-%m-%d') AS report_date
FROM p
