-- Requests repeating an earlier request's source, window and key, with the first one's id.
WITH f AS (
  SELECT source_name, start_date, end_date, partition_key,
         arg_min(request_id, (requested_at, request_id)) AS first_request_id
  FROM export_requests GROUP BY ALL)
SELECT r.request_id, r.source_name, f.first_request_id
FROM export_requests r JOIN f
  ON r.source_name IS NOT DISTINCT FROM f.source_name AND r.start_date IS NOT DISTINCT FROM f.start_date
 AND r.end_date IS NOT DISTINCT FROM f.end_date AND r.partition_key IS NOT DISTINCT FROM f.partition_key
WHERE r.request_id <> f.first_request_id
