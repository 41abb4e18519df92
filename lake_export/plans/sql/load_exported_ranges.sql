-- Rows per dataset and day that some valid export request selects, each source row once.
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
u AS (SELECT 'train_sales' AS source_name FROM train_sales UNION ALL SELECT 'fulfillment_mapping' FROM fulfillment_map)
SELECT source_name, strftime(day, '%Y%m%d') AS day_key, count(*) AS row_count FROM d
WHERE EXISTS (SELECT 1 FROM v WHERE v.source_name = d.source_name AND v.partition_key = d.k AND d.day BETWEEN v.lo AND v.hi)
GROUP BY ALL
UNION ALL
SELECT source_name, NULL, count(*) FROM u WHERE source_name IN (SELECT source_name FROM v) GROUP BY ALL
