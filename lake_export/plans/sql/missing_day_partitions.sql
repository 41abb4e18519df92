-- Days of 2023-10-01 to 2024-03-31 on which a dataset has no row.
WITH days AS (SELECT strftime(unnest(generate_series(DATE '2023-10-01', DATE '2024-03-31', INTERVAL 1 DAY)), '%Y%m%d') AS day_key),
present AS (
  SELECT DISTINCT 'exchange_rates' AS dataset, conversion_date_date::VARCHAR AS day_key FROM exchange_rates
  UNION ALL SELECT DISTINCT 'invoices', created_at_date::VARCHAR FROM invoices
  UNION ALL SELECT DISTINCT 'payments', created_at_date::VARCHAR FROM payments
  UNION ALL SELECT DISTINCT 'delivery_items', created_at_date FROM delivery_items
  UNION ALL SELECT DISTINCT 'refunds', strftime(try_strptime(refund_time_date, '%Y-%m-%d'), '%Y%m%d') FROM refunds),
ds AS (SELECT unnest(['exchange_rates', 'invoices', 'payments', 'delivery_items', 'refunds']) AS dataset)
SELECT ds.dataset, days.day_key FROM ds CROSS JOIN days
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.dataset = ds.dataset AND p.day_key = days.day_key)
