-- Rows kept by each dataset's scan policy for 2024-01-09 to 2024-01-13.
SELECT 'fulfillment_map' AS dataset, count(*) AS row_count FROM fulfillment_map
UNION ALL
SELECT 'invoices', count(*) FROM invoices WHERE created_at_date BETWEEN 20240109 AND 20240113 AND tenant_id = 1
UNION ALL
SELECT 'payments', count(*) FROM payments WHERE created_at_date BETWEEN 20240109 AND 20240113 AND tenant_id = 1
UNION ALL
SELECT 'refunds', count(*) FROM refunds
WHERE try_strptime(refund_time_date, '%Y-%m-%d')::DATE BETWEEN DATE '2024-01-09' AND DATE '2024-01-13'
