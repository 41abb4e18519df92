-- Requested days per dataset and key, each once, in unbroken runs.
WITH t AS (
  SELECT request_id, source_name, partition_key,
         CASE WHEN regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})') THEN try_cast(start_date AS TIMESTAMPTZ) END AS s,
         CASE WHEN regexp_full_match(end_date, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})') THEN try_cast(end_date AS TIMESTAMPTZ) END AS e
  FROM export_requests),
v AS (
  SELECT source_name, partition_key, (s AT TIME ZONE 'UTC')::DATE AS lo, (e AT TIME ZONE 'UTC')::DATE AS hi FROM t
  WHERE s = date_trunc('hour', s) AND e = date_trunc('hour', e) AND s <= e AND e <= TIMESTAMPTZ '2024-04-01 00:00:00Z'),
d AS (
  SELECT 'exchange_rates' AS source_name, 'conversion_date_date' AS k, strptime(conversion_date_date::VARCHAR, '%Y%m%d')::DATE AS day FROM exchange_rates
  UNION ALL SELECT 'invoices', 'created_at_date', strptime(created_at_date::VARCHAR, '%Y%m%d')::DATE FROM invoices
  UNION ALL SELECT 'payments', 'created_at_date', strptime(created_at_date::VARCHAR, '%Y%m%d')::DATE FROM payments
  UNION ALL SELECT 'payment_fees', 'created_at_date', strptime(created_at_date::VARCHAR, '%Y%m%d')::DATE FROM payment_fees
  UNION ALL SELECT 'delivery_items', 'created_at_date', strptime(created_at_date, '%Y%m%d')::DATE FROM delivery_items
  UNION ALL SELECT 'refunds', 'refund_time_date', refund_time_date::DATE FROM refunds
  UNION ALL SELECT 'aging_a', 'report_date', report_date FROM receivable_aging
  UNION ALL SELECT 'aging_b', 'report_date', strptime(report_date, '%Y%m%d')::DATE FROM platform_aging),
u AS (SELECT 'train_sales' AS source_name FROM train_sales UNION ALL SELECT 'fulfillment_mapping' FROM fulfillment_map),
e AS (SELECT DISTINCT v.source_name, v.partition_key, unnest(generate_series(lo::TIMESTAMP, hi::TIMESTAMP, INTERVAL 1 DAY))::DATE AS day
      FROM v JOIN (SELECT DISTINCT source_name, k FROM d) c ON c.source_name = v.source_name AND c.k = v.partition_key),
g AS (SELECT *, day - row_number() OVER (PARTITION BY source_name, partition_key ORDER BY day)::INT AS run FROM e),
m AS (SELECT source_name, partition_key, min(day) AS first_day, max(day) AS last_day FROM g GROUP BY source_name, partition_key, run)
SELECT source_name, partition_key, first_day, last_day,
       (SELECT count(*) FROM v WHERE v.source_name = m.source_name AND v.partition_key = m.partition_key AND lo BETWEEN first_day AND last_day) AS requests,
       (SELECT count(*) FROM d WHERE d.source_name = m.source_name AND day BETWEEN first_day AND last_day) AS row_count
FROM m
UNION ALL
SELECT source_name, NULL, NULL, NULL, count(*), (SELECT count(*) FROM u WHERE u.source_name = v.source_name)
FROM v WHERE source_name IN (SELECT source_name FROM u) GROUP BY source_name
