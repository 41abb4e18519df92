-- Pairs of valid requests for one dataset whose inclusive UTC day ranges share days.
WITH p AS (
  SELECT request_id, source_name,
         CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})') THEN TRY_CAST(start_date AS TIMESTAMPTZ) END AS s,
         CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})') THEN TRY_CAST(end_date AS TIMESTAMPTZ) END AS e
  FROM export_requests),
v AS (
  SELECT request_id, source_name, (s AT TIME ZONE 'UTC')::DATE AS lo, (e AT TIME ZONE 'UTC')::DATE AS hi
  FROM p
  WHERE s IS NOT NULL AND e IS NOT NULL
    AND epoch_us(s) % 3600000000 = 0 AND epoch_us(e) % 3600000000 = 0
    AND s <= TIMESTAMPTZ '2024-04-01 00:00:00+00' AND e <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
    AND s <= e)
SELECT a.source_name, a.request_id AS request_id_a, b.request_id AS request_id_b,
       (datediff('day', greatest(a.lo, b.lo), least(a.hi, b.hi)) + 1)::INT AS overlap_days
FROM v a JOIN v b
  ON a.source_name = b.source_name AND a.request_id < b.request_id
 AND greatest(a.lo, b.lo) <= least(a.hi, b.hi)
